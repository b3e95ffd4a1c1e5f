"""Mine (anchor, positive, hard negative) triplets for training embedding models.

A negative that scores far below the positive gives no training signal, and one that scores about as high is
often a mislabelled positive. Negatives are therefore selected from a score window relative to the positive's
score. Both positives and negatives are found by exact search of a single `WindowIndex`.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from mergewright.llm.vectors import HIGHEST, LOWEST, quantize_embedding, is_finite
from mergewright.llm.window_index import WindowIndex
from mergewright.workspace import materialize


@dataclass(frozen=True)
class MiningRule:
    """The number of `positives` per anchor and `negatives` per positive.

    Negatives must score between `lowest` and `highest` times the positive's score.
    """

    positives: int = 5
    negatives: int = 10
    lowest: Fraction = Fraction(30, 100)
    highest: Fraction = Fraction(90, 100)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    rule: MiningRule = MiningRule(),
    *,
    scale: int = 256,
    block_size: int = 4096,
    **index_options: int,
) -> DataFrame:
    """Mine triplets for each row of `embeddings` (``vec_id``, ``embedding``, ``label``) matching `is_anchor`.

    Returns ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. Scores are inner products of vectors quantized as
    floor(`scale` * component), ranked by descending score and then ascending id. Positives are other rows
    with the anchor's label, and negatives are rows with a different label. A positive with an empty window,
    such as one that scores below zero, produces no rows.

    Rows missing an id, a label or a finite vector are skipped, and empty input returns no rows. Duplicate
    rows and ids are treated as separate points. Vectors of different dimensions are truncated to the shorter
    one. Other columns are ignored. Raises an error if a score needed for the result overflows a bigint.
    """
    valid_df = embeddings.filter(
        isnotnull("vec_id") & isnotnull("label") & is_finite("embedding")
    )
    points = materialize(
        valid_df.select(
            monotonically_increasing_id().alias("row"),
            col("vec_id").cast("long"),
            # Hashing supports labels of any type, and is collision-free for integers.
            xxhash64("label").alias("label"),
            quantize_embedding("embedding", scale).alias("vector"),
            is_anchor.alias("is_anchor"),
        )
    )
    index = WindowIndex.build(points.drop("is_anchor"), **index_options)
    anchors = points.filter("is_anchor")

    positive_queries = anchors.withColumn(
        "windows", array(_score_window(lit(LOWEST), lit(HIGHEST)))
    )
    positives = index.search(
        positive_queries, rule.positives, same_label=True, block_size=block_size
    )
    positives_by_anchor = positives.groupBy(col("query").alias("row")).agg(
        sort_array(collect_list(struct("rank", "vec_id", "score"))).alias("positives")
    )
    windows = transform(
        "positives", lambda positive: _negative_score_window(positive["score"], rule)
    )
    negative_queries = materialize(
        anchors.join(positives_by_anchor, "row").withColumn("windows", windows)
    )

    negatives = index.search(
        negative_queries, rule.negatives, same_label=False, block_size=block_size
    )
    pairs = negative_queries.select(
        col("row").alias("query"),
        col("vec_id").alias("anchor_id"),
        posexplode("positives").alias("window", "positive"),
    )
    return negatives.join(pairs, ["query", "window"]).select(
        "anchor_id",
        col("positive.vec_id").alias("positive_id"),
        "rank",
        col("vec_id").alias("negative_id"),
        col("positive.score").alias("positive_score"),
        col("score").alias("negative_score"),
    )


def _score_window(low: Column, high: Column) -> Column:
    return struct(low.alias("low"), high.alias("high"))


def _negative_score_window(score: Column, rule: MiningRule) -> Column:
    """Return the integer range from `rule.lowest` to `rule.highest` times `score`, using exact arithmetic."""

    def scale_and_floor(ratio: Fraction) -> Column:
        scaled = score.cast("decimal(19,0)") * ratio.numerator
        floored = (scaled - pmod(scaled, lit(ratio.denominator))) / ratio.denominator
        return greatest(least(floored, lit(HIGHEST)), lit(-HIGHEST)).cast("long")

    return _score_window(-scale_and_floor(-rule.lowest), scale_and_floor(rule.highest))
