"""An exact Jaccard similarity self-join that avoids comparing all pairs.

Two similar sets have a bounded symmetric difference. Tokens are hash-partitioned into a few *parts*, so by the
pigeonhole principle some part has fewer differing tokens than allocated *bits* (Arasu et al., VLDB 2006). In
that part, each token gets a label of that many bits, and every non-zero *mask* selects the tokens for which
``label & mask`` has odd parity. With fewer labels than bits, the differing tokens cannot span the label space,
so some mask selects none of them (Pagh, SODA 2016) and gives both sets the same *signature*.

A set's signatures depend only on its own tokens, and the probability of a false-positive candidate pair falls
exponentially with the number of differing tokens. A 64-bit bitmap filter (Sandes et al., Information Systems
2020) rejects most false positives inside the join.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    call_function,
    ceil,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    transform,
    xxhash64,
)

from mergewright.operators.skew import salted_join
from mergewright.workspace import materialize

# Part counts grow by this ratio, so each set needs signatures for only two or three different counts.
_PARTS_RATIO = 1.5
# The low bits of a token's hash are its label, and the remaining bits determine its part.
_MAX_MASK_BITS = 16


def find_similar_sets(
    sets: DataFrame, threshold: Fraction, *, mask_bits: int = 6
) -> DataFrame:
    """Find all pairs of sets whose Jaccard similarity is at least `threshold`.

    Input rows have an ``id`` and distinct ``tokens``. Returns ``left_id``, ``right_id`` (the higher id) and
    ``similarity``. `mask_bits` only affects performance: each extra bit can double the number of signatures,
    but gives larger sets fewer parts and far fewer candidate pairs.
    """
    hashed = materialize(hash_token_sets(sets))

    def select_tokens(side: str) -> DataFrame:
        return hashed.select(
            col("id").alias(f"{side}_id"), col("tokens").alias(f"{side}_tokens")
        )

    candidates = _find_candidate_pairs(hashed, threshold, mask_bits)
    pairs = candidates.join(select_tokens("left"), "left_id").join(
        select_tokens("right"), "right_id"
    )
    intersection_size = F.size(array_intersect("left_tokens", "right_tokens")).cast(
        "long"
    )
    union_size = F.size("left_tokens") + F.size("right_tokens") - intersection_size
    similar_pairs = pairs.filter(
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    )
    return similar_pairs.select(
        "left_id", "right_id", (intersection_size / union_size).alias("similarity")
    )


def hash_token_sets(sets: DataFrame) -> DataFrame:
    """Return the non-empty sets with their token ``hashes`` and a 64-bit bitmap of those hashes in ``bits``."""
    # The explode stops Spark from evaluating the tokens twice, once for the filter and once for the projection.
    non_empty = sets.select("id", explode(array("tokens")).alias("tokens")).filter(
        "size(tokens) > 0"
    )
    return non_empty.withColumn(
        "hashes", transform("tokens", lambda token: xxhash64(token))
    ).withColumn(
        "bits",
        expr(
            "aggregate(hashes, 0L, (bits, h) -> bits ^ shiftleft(1L, int(shiftright(h, 58)) & 63))"
        ),
    )


def build_join_signatures(
    hashed: DataFrame, threshold: Fraction, mask_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Return each set's signatures as the smaller side of a pair and as the larger side.

    The smaller set determines the part count. It must cover its most distant possible matches, and each
    extra bit doubles the masks per part, so this is the side that generates signatures for only one count.
    """
    if not 0 < threshold <= 1 or not 0 < mask_bits <= _MAX_MASK_BITS:
        raise ValueError(
            f"the threshold must be in (0, 1], and a mask have 1 to {_MAX_MASK_BITS} bits"
        )
    size = F.size("hashes")

    def get_max_match_size(smaller_size: Column) -> Column:
        return _floor_multiply(smaller_size, 1 / threshold)

    def get_part_count(smaller_size: Column) -> Column:
        min_parts = ceil(
            (get_max_match_size(smaller_size) - smaller_size + 1) / mask_bits
        )
        return floor(F.pow(_PARTS_RATIO, ceil(log(_PARTS_RATIO, min_parts)))).cast(
            "int"
        )

    # Keep the largest match size for each part count: it allows the most differences, so it covers the rest.
    smaller_match_sizes = F.filter(
        sequence(size - _floor_multiply(size, 1 - threshold), size),
        lambda match_size: (match_size == size)
        | (get_part_count(match_size) != get_part_count(match_size + 1)),
    )

    def build_join_side(match_sizes: Column) -> DataFrame:
        exploded = hashed.select(
            "id",
            "hashes",
            "bits",
            size.alias("size"),
            explode(match_sizes).alias("other"),
        )
        total_bits = _max_symmetric_difference(size + col("other"), threshold) + 1
        return _generate_signatures(
            exploded.withColumns(
                {"parts": get_part_count(least("size", "other")), "total": total_bits}
            ),
            mask_bits,
        )

    return build_join_side(array(get_max_match_size(size))), build_join_side(
        smaller_match_sizes
    )


def _generate_signatures(sets: DataFrame, mask_bits: int) -> DataFrame:
    """Generate one signature row per part and mask, dividing the ``total`` bits evenly among the ``parts``.

    The token hashes selected by a mask are combined with XOR. XOR is linear, so only single-bit masks need
    to be computed directly. Signatures do not compress, so they are limited to 32 bits. A hash collision only
    adds a candidate pair, and is far rarer than two unrelated sets matching under a mask.
    """
    set_parts = sets.withColumn(
        "part", expr("explode(sequence(0, least(parts, total) - 1))")
    ).selectExpr(
        "*",
        "int((total + parts - 1 - part) div parts) AS width",
        f"explode(array(filter(hashes, h -> pmod(shiftright(h, {_MAX_MASK_BITS}), parts) = part))) AS own",
    )
    basis_sql = "transform(sequence(0, width - 1), b -> aggregate(own, 0L, (x, h) -> x ^ (h * getbit(h, b))))"
    masked = set_parts.selectExpr(
        "id", "size", "bits", "parts", "part", f"{basis_sql} AS basis"
    ).withColumn("mask", expr("explode(sequence(1, shiftleft(1, size(basis)) - 1))"))
    xor_sql = " ^ ".join(
        f"if(getbit(mask, {bit}) = 1, basis[{bit}], 0L)" for bit in range(mask_bits)
    )
    return masked.selectExpr(
        f"hash(parts, part, mask, {xor_sql}) AS signature", "id", "size", "bits"
    )


def _find_candidate_pairs(
    hashed: DataFrame, threshold: Fraction, mask_bits: int
) -> DataFrame:
    """Return the pairs that share a signature and pass the size and bitmap filters. Hot signatures are salted."""
    small, large = (
        side.selectExpr(
            "signature",
            f"bits AS {prefix}_bits",
            f"id AS {prefix}_id",
            f"size AS {prefix}_size",
        )
        for prefix, side in zip(
            ("small", "large"),
            build_join_signatures(hashed, threshold, mask_bits),
            strict=True,
        )
    )
    min_difference = expr(
        "greatest(bit_count(small_bits ^ large_bits), large_size - small_size)"
    )
    is_candidate = min_difference <= _max_symmetric_difference(
        col("small_size") + col("large_size"), threshold
    )
    is_ordered = expr(
        "small_size < large_size OR small_size = large_size AND small_id < large_id"
    )
    # Spark's size estimates ignore explode, so without the hint it might broadcast the signatures.
    joined = salted_join(
        large.hint("merge"), small, ["signature"], spread_by=["large_id"]
    )
    return (
        joined.filter(is_candidate & is_ordered)
        .select(
            least("small_id", "large_id").alias("left_id"),
            greatest("small_id", "large_id").alias("right_id"),
        )
        .distinct()
    )


def _max_symmetric_difference(combined_size: Column, threshold: Fraction) -> Column:
    """Return the largest symmetric difference at which two sets of this combined size still meet `threshold`."""
    return _floor_multiply(combined_size, (1 - threshold) / (1 + threshold))


def _floor_multiply(count: Column, factor: Fraction) -> Column:
    """Compute ``floor(count * factor)`` with integer arithmetic, so pairs exactly at the threshold are kept."""
    return call_function(
        "div", count.cast("bigint") * factor.numerator, lit(factor.denominator)
    ).cast("int")
