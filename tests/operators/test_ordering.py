import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    desc,
    desc_nulls_last,
    lag,
    lead,
    rank,
    row_number,
    struct,
)

from mergewright.operators.nesting import nest_children, paginate_children
from mergewright.operators.ordering import (
    get_top_row_per_key,
    with_row_number,
    rank_by_count,
    top_per_group,
    with_adjacent_rows,
)
from tests.support import physical_plan, collect_row_multiset

pytestmark = pytest.mark.usefixtures("at_scale")


@pytest.fixture
def rows(spark):
    """Return skewed data with a group spanning several slices, a null-key group, and many tied or null values."""
    return spark.range(600).selectExpr(
        "id",
        "CASE WHEN id % 3 < 2 THEN 5 WHEN id % 2 = 0 THEN id % 11 END AS team",
        "nullif(hash(id) % 7, 0) AS value",
    )


def team_window():
    return Window.partitionBy("team").orderBy("value", "id")


def test_global_row_number_matches_window_function(rows):
    order_by = [desc_nulls_last("value"), "id"]
    expected_df = rows.withColumn(
        "number", row_number().over(Window.orderBy(*order_by)) + 99
    )
    assert collect_row_multiset(
        with_row_number(rows, order_by, "number", start=100)
    ) == collect_row_multiset(expected_df)


def test_grouped_row_number_matches_window_function(rows):
    expected_df = rows.withColumn("number", row_number().over(team_window()))
    assert collect_row_multiset(
        with_row_number(rows, ["value", "id"], "number", within=["team"])
    ) == collect_row_multiset(expected_df)


def test_adjacent_rows_match_lag_and_lead(rows):
    row_struct = struct("id", "value")
    expected_df = rows.select(
        "*", lag(row_struct).over(team_window()), lead(row_struct).over(team_window())
    )
    assert collect_row_multiset(
        with_adjacent_rows(rows, ["team"], ["value", "id"], ["id", "value"])
    ) == collect_row_multiset(expected_df)


def test_rank_by_count_matches_window_rank(rows):
    counts_df = rows.filter("value > 0")
    expected_df = counts_df.withColumn(
        "rank", rank().over(Window.orderBy(desc("value")))
    )
    assert collect_row_multiset(
        rank_by_count(counts_df, "value", "rank")
    ) == collect_row_multiset(expected_df)


def test_top_row_per_key_uses_descending_order_with_nulls_last(rows):
    expected_df = top_per_group(
        rows, ["team"], [desc_nulls_last("value"), desc("id")], 1
    )
    assert collect_row_multiset(
        get_top_row_per_key(rows, ["team"], ["value", "id"])
    ) == collect_row_multiset(expected_df, "team", "id", "value")


def test_top_per_group_applies_partial_limit_before_shuffle(rows):
    assert "row_number(), 3, Partial" in physical_plan(
        top_per_group(rows, ["team"], ["id"], 3)
    )


def test_concatenated_pages_match_nested_array(rows):
    nested_df = nest_children(
        rows.select("team").dropna().distinct(),
        rows,
        "team",
        "members",
        ["value", "id"],
    )
    pages = (
        paginate_children(rows, "team", "members", ["value", "id"], page_size=7)
        .orderBy("page")
        .collect()
    )
    assert max(len(page.members) for page in pages) == 7
    for team, members in nested_df.collect():
        assert [
            member for page in pages if page.team == team for member in page.members
        ] == members
