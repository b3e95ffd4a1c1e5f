from mergewright.operators.reconcile import diff_rows
from mergewright.sources.literals import create_small_dataframe
from tests.support import assert_rows


def test_dropped_null_array_element_is_reported_as_changed(spark):
    source_df, target_df = (
        create_small_dataframe(spark, [(1, tags)], "id int, tags array<string>")
        for tags in (["a", None], ["a"])
    )
    assert_rows(diff_rows(source_df, target_df, "id"), [(1, "changed", ["tags"])])
