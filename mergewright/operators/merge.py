"""Update-only merges into a master table that has two owners."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    exists,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from mergewright.functions.json import same_json, surely_same_json
from mergewright.workspace import materialize

_SOURCE = "_source"


def update_from(
    master: DataFrame, source: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Overwrite `columns` in matched master rows with the source values, including nulls.

    `source` must have at most one row per key. Other master rows and columns are unchanged, and unmatched
    source rows are dropped.
    """
    is_matched = col(_SOURCE).isNotNull()
    updates = {
        name: when(is_matched, col(_SOURCE)[name]).otherwise(col(name))
        for name in columns
    }
    joined = master.join(_pack_source_columns(source, key, columns), key, "left")
    return joined.withColumns(updates).select(*master.columns)


def compare_to_source(
    master: DataFrame,
    source: DataFrame,
    key: str,
    columns: Sequence[str],
    *,
    json_columns: Collection[str] = (),
) -> DataFrame:
    """Return the key and an array of ``differing`` column names for each master row matched in `source`.

    The comparison is null-safe. `json_columns` are compared as JSON values rather than as strings.
    """
    joined = master.join(_pack_source_columns(source, key, columns), key)

    def matches_source(name: str) -> Column:
        compare = (
            surely_same_json
            if name in json_columns
            else lambda left, right: left.eqNullSafe(right)
        )
        return compare(col(name), col(_SOURCE)[name]).alias(name)

    json_strings = array(*(array(name, col(_SOURCE)[name]) for name in json_columns))
    compared = joined.select(
        key, *map(matches_source, columns), json_strings.alias("_texts")
    )
    if json_columns:
        # Keep the JSON strings and fall back to Python only where the native comparison is inconclusive.
        is_inconclusive = exists(array(*json_columns), isnull)
        compared = materialize(
            compared.withColumn("_texts", when(is_inconclusive, col("_texts")))
        )
        json_pairs = {
            name: col("_texts")[index] for index, name in enumerate(json_columns)
        }
        json_comparisons = {
            name: same_json(pair[0], pair[1]) for name, pair in json_pairs.items()
        }
        python_compared = compared.filter("_texts IS NOT NULL").withColumns(
            json_comparisons
        )
        compared = compared.filter("_texts IS NULL").union(python_compared)
    differing = array_compact(array(*(when(~col(name), name) for name in columns)))
    return compared.select(key, differing.alias("differing"))


def count_changes(
    master: DataFrame, source: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Count, per column, the matched rows and the values that `update_from` would fill, replace or set to null."""

    def build_change_counts(name: str) -> Column:
        master_value = col(name)
        source_value = col(_SOURCE)[name]
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("matched_rows"),
            count_if(master_value.isNull() & source_value.isNotNull()).alias("filled"),
            count_if(master_value != source_value).alias("replaced"),
            count_if(master_value.isNotNull() & source_value.isNull()).alias("blanked"),
        )

    matched = master.join(_pack_source_columns(source, key, columns), key)
    return matched.agg(
        array(*map(build_change_counts, columns)).alias("effects")
    ).select(inline("effects"))


def _pack_source_columns(
    source: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    return source.select(key, struct(*columns).alias(_SOURCE))
