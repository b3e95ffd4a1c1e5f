"""Rank and number rows without shuffling a whole table or group to a single task.

A window function processes each window partition in one task. These operators instead either reduce each
group before the shuffle, or range-partition the rows and pass one summary row across each partition boundary.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from mergewright.workspace import materialize

SortOrder = Sequence[Column | str]


def get_top_row_per_key(
    rows: DataFrame, keys: Sequence[str], rank_by: SortOrder, *aggregates: Column
) -> DataFrame:
    """Return each key's row with the highest `rank_by` (nulls rank lowest), plus any per-key `aggregates`."""
    value_columns = [name for name in rows.columns if name not in keys]
    top_row = max_by(struct(*value_columns), struct(*rank_by)).alias("_best")
    grouped = rows.groupBy(*keys).agg(top_row, *aggregates)
    return grouped.select(
        *("_best.*" if name == "_best" else name for name in grouped.columns)
    )


def top_per_group(
    rows: DataFrame, within: SortOrder, order: SortOrder, limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based ``position`` column.

    For limits up to 1,000, Spark applies the group limit before the shuffle, so a large group
    shuffles at most `limit` rows per task.
    """
    position = row_number().over(Window.partitionBy(*within).orderBy(*order))
    return rows.withColumn("position", position).filter(col("position") <= limit)


def with_row_number(
    rows: DataFrame,
    order: SortOrder,
    output_column: str,
    *,
    within: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add a bigint row number by `order`, beginning at `start`, globally or `within` groups of any size.

    `order` must be a total ordering within each group; otherwise tied rows are numbered arbitrarily.
    """
    group_key = struct(*within) if within else lit(0)
    partitioned = _range_partition_and_sort(rows, [*within, *order]).withColumn(
        "_group", group_key
    )
    partition_stats = partitioned.groupBy("_group", "_slice").agg(
        count("*").alias("_rows"), F.min("_place").alias("_first")
    )
    running_count = F.sum("_rows").over(Window.partitionBy("_group").orderBy("_slice"))
    offsets = partition_stats.select(
        "_group",
        "_slice",
        (running_count - col("_rows") - col("_first")).alias("_shift"),
    )
    # Without groups there is exactly one offset per partition, so the offsets are safe to broadcast.
    joined = partitioned.join(
        offsets if within else broadcast(offsets), ["_group", "_slice"]
    )
    return joined.select(
        *rows.columns, (col("_place") + col("_shift") + start).alias(output_column)
    )


def with_adjacent_rows(
    rows: DataFrame, within: Sequence[str], order: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous`` and ``next`` structs with `columns` from the adjacent rows, null at group boundaries."""
    partitioned = _range_partition_and_sort(rows, [*within, *order])
    group_key = struct(*within)
    current_row = struct(group_key.alias("group"), struct(*columns).alias("values"))
    # Record each partition's first and last row so that lag and lead can cross partition boundaries.
    boundary_rows = partitioned.groupBy("_slice").agg(
        min_by(current_row, "_place").alias("_first"),
        max_by(current_row, "_place").alias("_last"),
    )
    global_window = Window.orderBy("_slice")
    partition_window = Window.partitionBy("_slice").orderBy("_place")
    adjacent_boundaries = boundary_rows.select(
        "_slice",
        lag("_last").over(global_window).alias("_before"),
        lead("_first").over(global_window).alias("_after"),
    )
    with_adjacent = partitioned.join(
        broadcast(adjacent_boundaries), "_slice"
    ).withColumns(
        {
            "previous": coalesce(lag(current_row).over(partition_window), "_before"),
            "next": coalesce(lead(current_row).over(partition_window), "_after"),
        }
    )
    same_group_values = [
        when(col(f"{side}.group") == group_key, col(f"{side}.values")).alias(side)
        for side in ("previous", "next")
    ]
    return with_adjacent.select(*rows.columns, *same_group_values)


def rank_by_count(rows: DataFrame, count_column: str, output_column: str) -> DataFrame:
    """Add a 1-based rank by descending `count_column`. As in SQL ``RANK``, ties share a rank and leave gaps.

    Only the distinct counts are ranked and broadcast. Counts that sum to n have fewer than
    sqrt(2n) + 1 distinct values: about 1.4 million for a trillion events.
    """
    histogram = rows.groupBy(count_column).agg(count("*").alias("_rows"))
    running_count = F.sum("_rows").over(Window.orderBy(desc(count_column)))
    ranks = histogram.select(
        count_column, (running_count - col("_rows") + 1).alias(output_column)
    )
    return rows.join(broadcast(ranks), count_column).select(
        *rows.columns, output_column
    )


def _range_partition_and_sort(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Sort globally, adding the ordered partition id ``_slice`` and ``_place``, consecutive within a partition.

    The result is materialized because Spark resamples the range boundaries on every evaluation.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_rows.withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
