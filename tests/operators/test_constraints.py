import pytest

from mergewright.errors import ColumnLeakError, LoadRejectedError
from mergewright.operators.conform import (
    add_missing_columns,
    conform,
    require_allowed_columns,
)
from mergewright.sources.literals import create_small_dataframe
from mergewright.sources.schemas import TableSpec
from tests.support import assert_rows

SPEC = TableSpec(
    "notes",
    "id bigint, Author string, state string",
    defaults={"Author": "nobody", "state": "new"},
)


def test_defaults_apply_only_to_missing_columns(spark):
    source_df = create_small_dataframe(spark, [(None, 1)], "state string, id int")
    assert_rows(conform(source_df, SPEC), [(1, "nobody", None)])
    assert_rows(add_missing_columns(source_df, SPEC), [(None, 1, "nobody")])


def test_column_case_mismatch_is_schema_drift(spark, caplog):
    source_df = create_small_dataframe(
        spark, [(1, "someone")], "id bigint, author string"
    )
    with pytest.raises(LoadRejectedError, match="author"):
        conform(source_df, SPEC)
    assert_rows(conform(source_df, SPEC, allow_drift=True), [(1, "nobody", "new")])
    assert "dropping the source-only columns ['author']" in caplog.text


def test_rejects_output_columns_not_in_allowlist(spark):
    with pytest.raises(ColumnLeakError, match="email"):
        require_allowed_columns(
            create_small_dataframe(spark, [], "id int, email string"), ["id", "name"]
        )
