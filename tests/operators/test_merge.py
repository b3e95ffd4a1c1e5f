import pytest

from mergewright.operators.merge import compare_to_source, count_changes, update_from
from mergewright.plans.merging.masters import MasterMerge
from mergewright.sources.literals import create_small_dataframe
from tests.support import assert_rows

OWNED_COLUMNS = ["state", "score"]


@pytest.fixture
def master(spark):
    rows = [
        (1, "a", None, 0),
        (2, "b", "old", 0),
        (3, "c", "old", 0),
        (4, "d", "old", 0),
    ]
    return create_small_dataframe(
        spark, rows, "id int, name string, state string, score int"
    )


@pytest.fixture
def winners(spark):
    trusted_df = create_small_dataframe(
        spark,
        [(1, "done", 7), (2, None, 0), (9, "done", 1)],
        "id int, state string, score int",
    )
    fallback_df = create_small_dataframe(
        spark,
        [(2, "stale", "x"), (3, "stale", "x")],
        "id int, state string, name string",
    )
    merge = MasterMerge.declared(
        "master", "id", ["trusted", "fallback"], "state string, score int"
    )
    return merge.winners(
        merge.source_rows({"trusted": trusted_df, "fallback": fallback_df}),
        *OWNED_COLUMNS
    )


def test_merge_updates_only_owned_columns_and_never_inserts(master, winners):
    merged_df = update_from(master, winners, "id", OWNED_COLUMNS)
    assert_rows(
        merged_df,
        [
            (1, "a", "done", 7),
            (2, "b", None, 0),
            (3, "c", "stale", None),
            (4, "d", "old", 0),
        ],
    )
    assert_rows(
        compare_to_source(merged_df, winners, "id", OWNED_COLUMNS),
        [(1, []), (2, []), (3, [])],
    )


def test_reports_changed_columns_and_counts_before_merge(master, winners):
    assert_rows(
        compare_to_source(master, winners, "id", OWNED_COLUMNS),
        [(1, OWNED_COLUMNS), (2, ["state"]), (3, OWNED_COLUMNS)],
    )
    assert_rows(
        count_changes(master, winners, "id", OWNED_COLUMNS),
        [("state", 3, 1, 1, 1), ("score", 3, 0, 1, 1)],
    )
