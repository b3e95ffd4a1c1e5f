"""Cutover freshness checks: verify that row counts have not dropped and that writes have stopped."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from mergewright.operators.stacking import union_all
from mergewright.sources.target import Target

_BASELINE_TABLE = "baseline_census"


def last_modified_time() -> Column:
    return coalesce("updated_at", "created_at")


def compute_freshness_statistics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and last modified time of each table."""
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            F.max(last_modified_time()).alias("last_change"),
        )
        for name, df in tables.items()
    )


def store_baseline(tables: Mapping[str, DataFrame], target: Target) -> None:
    target.replace(_BASELINE_TABLE, compute_freshness_statistics(tables))


def compare_with_baseline(tables: Mapping[str, DataFrame], target: Target) -> DataFrame:
    """Compare current statistics with the stored baseline. A missing baseline row count defaults to zero."""
    baseline_df = (
        target.current()
        .read(_BASELINE_TABLE)
        .toDF("table_name", "baseline_rows", "baseline_change")
    )
    joined_df = (
        compute_freshness_statistics(tables)
        .join(baseline_df, "table_name", "left")
        .fillna({"baseline_rows": 0})
    )
    return joined_df.withColumns(
        {
            "not_shrunk": col("row_count") >= col("baseline_rows"),
            "quiet": col("last_change").eqNullSafe(col("baseline_change")),
        }
    )
