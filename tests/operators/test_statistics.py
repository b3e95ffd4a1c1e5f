from mergewright.operators.statistics import (
    estimate_statistics,
    compute_exact_statistics,
    find_tables_without_statistics,
)
from mergewright.sources.literals import create_small_dataframe
from tests.support import assert_rows


def test_array_and_boolean_columns_have_counts_but_no_min_max(spark):
    df = create_small_dataframe(
        spark,
        [(["a", "b"], True), (["a, b"], True), ([], False), (None, None)],
        "tags array<string>, flag boolean",
    )
    expected = [
        ("t", "tags", 4, 1, 3, *[None] * 5),
        ("t", "flag", 4, 1, 2, *[None] * 5),
    ]
    assert_rows(compute_exact_statistics({"t": df}), expected)


def test_only_non_empty_tables_are_reported_as_missing_statistics(spark):
    statistics_df = compute_exact_statistics(
        {"analyzed": spark.range(2), "grown": spark.range(0)}
    )
    tables = {
        "analyzed": spark.range(2),
        "grown": spark.range(1),
        "new": spark.range(1),
        "empty": spark.range(0),
    }
    assert find_tables_without_statistics(tables, statistics_df) == ["grown", "new"]


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(200_000).selectExpr(
        "CASE WHEN id % 50 = 0 THEN -1 WHEN id % 101 = 0 THEN -2 WHEN id % 3 > 0 THEN id END AS key"
    )
    column_stats = estimate_statistics({"t": df}, {"t": ["key"]}).first()
    assert column_stats.common_values == ["-1"]
    assert column_stats.null_count == df.filter("key IS NULL").count()
    assert (
        abs(column_stats.distinct_estimate / df.dropna().distinct().count() - 1) < 0.05
    )
