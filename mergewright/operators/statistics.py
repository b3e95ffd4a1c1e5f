"""Exact and approximate column statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    hll_sketch_estimate,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from mergewright.operators.stacking import union_all
from mergewright.sources.literals import create_small_dataframe

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_BITS = 14

# The frequent-items sketch has an error below 0.2% of the row count, so a 1.5% threshold keeps every value
# with a frequency of at least 2% and none below 1%.
HEAVY_HITTER_THRESHOLD = 0.015
_TOP_ITEMS, _TRACKED_ITEMS = 100, 2000

_MIN_MAX_TYPE = "decimal(22,2)"


def distinct_sketch(col_name: str) -> Column:
    """Aggregate the distinct non-null values of a column of any type into a mergeable HyperLogLog sketch."""
    return expr(
        f"hll_sketch_agg(IF(`{col_name}` IS NULL, NULL, xxhash64(`{col_name}`)), {SKETCH_BITS})"
    )


def compute_exact_statistics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute per-column row, null and distinct counts, numeric and temporal min/max, and max string length.

    Each table is scanned once, and duplicate values are pre-aggregated before the shuffle.
    """
    metadata, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        fields = list(enumerate(df.schema, start=len(metadata)))
        metadata += [
            (col_id, table_name, field.name, _classify_data_type(field.dataType))
            for col_id, field in fields
        ]
        stack_args = ", ".join(
            _build_unpivot_expr(col_id, field) for col_id, field in fields
        )
        unpivoted_dfs.append(
            df.selectExpr(
                f"stack({len(fields)}, {stack_args}) AS (number, whole, moment, text)"
            )
        )
    metadata_df = create_small_dataframe(
        unpivoted_dfs[0].sparkSession,
        metadata,
        "number int, table_name string, column_name string, kind string",
    )

    is_null = isnull("whole") & isnull("moment") & isnull("text")
    is_decimal = col("number").isin(
        [col_id for col_id, *_, kind in metadata if kind == "decimal"]
    )
    decimal_value = when(is_decimal, col("text").try_cast(_MIN_MAX_TYPE))
    value_counts_df = (
        union_all(unpivoted_dfs).groupBy("number", "whole", "moment", "text").count()
    )
    stats_df = value_counts_df.groupBy("number").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(is_null, col("count"))).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        coalesce(F.min("whole"), F.min(decimal_value))
        .cast(_MIN_MAX_TYPE)
        .alias("min_number"),
        coalesce(F.max("whole"), F.max(decimal_value))
        .cast(_MIN_MAX_TYPE)
        .alias("max_number"),
        F.min("moment").alias("min_time"),
        F.max("moment").alias("max_time"),
        F.max(length("text")).alias("max_length"),
    )
    # Both sides have at most one row per column. The left join keeps the columns of empty tables.
    return (
        metadata_df.join(broadcast(stats_df), "number", "left")
        .withColumn("max_length", when(col("kind") == "text", col("max_length")))
        .fillna(0, ["row_count", "null_count", "distinct_count"])
        .drop("number", "kind")
    )


def estimate_statistics(
    tables: Mapping[str, DataFrame], columns_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute exact row and null counts, approximate distinct counts and heavy hitters for the given columns.

    Each table is scanned once and only sketches are shuffled.
    """

    def sketch_table(table_name: str) -> DataFrame:
        column_stats = [
            struct(
                lit(name).alias("column_name"),
                count_if(isnull(name)).alias("null_count"),
                hll_sketch_estimate(distinct_sketch(name)).alias("distinct_estimate"),
                expr(f"approx_top_k(`{name}`, {_TOP_ITEMS}, {_TRACKED_ITEMS})")
                .cast("array<struct<item: string, count: bigint>>")
                .alias("frequent"),
            )
            for name in columns_by_table[table_name]
        ]
        stats_df = tables[table_name].agg(
            count("*").alias("row_count"), array(*column_stats).alias("columns")
        )
        return stats_df.select(
            lit(table_name).alias("table_name"), "row_count", inline("columns")
        )

    heavy_hitters = F.filter(
        "frequent",
        lambda x: x["item"].isNotNull()
        & (x["count"] >= col("row_count") * HEAVY_HITTER_THRESHOLD),
    )
    return union_all(map(sketch_table, columns_by_table)).select(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        "distinct_estimate",
        heavy_hitters["item"].alias("common_values"),
    )


def find_tables_without_statistics(
    tables: Mapping[str, DataFrame], stats_df: DataFrame
) -> list[str]:
    """Return the names of non-empty tables whose row count in `stats_df` is missing or zero."""
    profiled_tables = {
        row.table_name
        for row in stats_df.filter("row_count > 0").select("table_name").collect()
    }
    return [
        name
        for name, df in tables.items()
        if name not in profiled_tables and not df.isEmpty()
    ]


def _classify_data_type(data_type: DataType) -> str:
    match data_type:
        case IntegralType():
            return "whole"
        case DecimalType():
            return "decimal"
        case DateType() | TimestampNTZType() | TimestampType():
            return "moment"
        case StringType():
            return "text"
    return "other"


def _build_unpivot_expr(col_id: int, field: StructField) -> str:
    """Build the SQL ``stack`` arguments for a column: its id, then its value in one of three typed columns.

    The common schema lets all columns share one aggregation.
    """
    col_ref = f"`{field.name}`"
    kind = _classify_data_type(field.dataType)
    int_expr = col_ref if kind == "whole" else "NULL"
    time_expr = col_ref if kind == "moment" else "NULL"
    text_expr = col_ref if kind in ("text", "decimal") else "NULL"
    if kind == "other":
        text_expr = f"IF({col_ref} IS NULL, NULL, to_json(array({col_ref})))"
    return f"{col_id}, CAST({int_expr} AS bigint), CAST({time_expr} AS timestamp_ntz), CAST({text_expr} AS string)"
