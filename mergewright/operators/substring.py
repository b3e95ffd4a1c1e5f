"""Substring matching between a table of terms and a table of texts, using only equi-joins.

A term's anchor is its longest prefix of 1, 2, 4, 8, 16 or 32 characters. At each position in a text, the
anchor is used to look up candidate term lengths, and only substrings of those lengths are compared with the
terms. This avoids joining terms with a common prefix to every text that merely contains that prefix.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    contains,
    count,
    explode,
    expr,
    greatest,
    inline,
    left,
    lit,
    struct,
    when,
    xxhash64,
)

from mergewright.operators.skew import salted_join
from mergewright.operators.stacking import union_all
from mergewright.sizing import estimate_heavy_task_count
from mergewright.workspace import materialize

ANCHOR_WIDTHS = (1, 2, 4, 8, 16, 32)

# Anchor widths with at most this many terms use a broadcast join; the others use a shuffle join.
MAX_BROADCAST_TERMS = 200_000

# Seeking to a string position takes linear time, so texts are first split into overlapping chunks that each
# cover this many positions.
_PIECE = 128


def substring_join(
    rows: DataFrame, text: str, terms_df: DataFrame, *, spread_by: Sequence[str]
) -> DataFrame:
    """Join each row to every row of `terms_df` whose ``term`` is a substring of its `text` column.

    Terms must be distinct and non-empty.
    """
    terms_df = materialize(terms_df)
    length = F.length("term")
    width = greatest(
        *(when(length >= candidate, candidate) for candidate in ANCHOR_WIDTHS)
    )
    anchors_df = terms_df.select(
        width.alias("width"),
        left("term", width).alias("anchor"),
        length.alias("length"),
    )
    # Safe to collect: one row per anchor width.
    tiers = (
        anchors_df.groupBy("width")
        .agg(count("*").alias("terms"), F.max("length").alias("longest"))
        .collect()
    )

    texts = (
        rows.select(col(text).alias("text"))
        .distinct()
        .repartition(estimate_heavy_task_count(rows))
    )
    small_tiers = [tier for tier in tiers if tier.terms <= MAX_BROADCAST_TERMS]
    hit_dfs = [
        _explode_positions(texts, small_tiers).join(
            broadcast(_build_anchor_index(anchors_df, small_tiers)), "anchor"
        )
    ]
    if large_tiers := [tier for tier in tiers if tier not in small_tiers]:
        # Spark's size estimates ignore explode, so without the hint it might broadcast the positions.
        positions_df = _explode_positions(texts, large_tiers).hint("merge")
        hit_dfs.append(
            salted_join(
                positions_df,
                _build_anchor_index(anchors_df, large_tiers),
                ["anchor"],
                spread_by=["_text_hash"],
            )
        )
    exploded_df = union_all(hit_dfs).withColumn("length", explode("lengths"))
    candidates_df = materialize(
        exploded_df.select(
            "_text_hash", left("rest", "length").alias("term")
        ).distinct()
    )

    matches_df = salted_join(
        candidates_df, terms_df, ["term"], spread_by=["_text_hash"]
    )
    joined_df = salted_join(
        rows.withColumn("_text_hash", xxhash64(text)),
        matches_df,
        ["_text_hash"],
        spread_by=spread_by,
    )
    # The join key is a hash of the text, so recheck the text itself to rule out collisions.
    return joined_df.filter(contains(text, "term")).drop("_text_hash")


def _build_anchor_index(anchors_df: DataFrame, tiers: Sequence[Row]) -> DataFrame:
    tier_anchors_df = anchors_df.filter(
        col("width").isin([tier.width for tier in tiers])
    )
    return tier_anchors_df.groupBy("anchor").agg(collect_set("length").alias("lengths"))


def _explode_positions(texts: DataFrame, tiers: Sequence[Row]) -> DataFrame:
    """Explode texts into one row per tier and position.

    ``anchor`` and ``rest`` both start at that position; ``rest`` is truncated to the tier's maximum term length.
    """
    tier_array = array(*(struct(lit(tier.width), lit(tier.longest)) for tier in tiers))
    return (
        texts.select("text", xxhash64("text").alias("_text_hash"))
        .select("*", inline(tier_array.cast("array<struct<width: int, longest: int>>")))
        .filter("length(text) >= width")
        .withColumn(
            "skipped", expr(f"explode(sequence(0, length(text) - width, {_PIECE}))")
        )
        .withColumn("piece", expr(f"substr(text, skipped + 1, {_PIECE} + longest - 1)"))
        .withColumn(
            "start",
            expr(f"explode(sequence(1, least({_PIECE}, length(piece) - width + 1)))"),
        )
        .selectExpr(
            "_text_hash",
            "substr(piece, start, width) AS anchor",
            "substr(piece, start, longest) AS rest",
        )
    )
