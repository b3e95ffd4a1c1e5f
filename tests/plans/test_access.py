from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from mergewright.errors import ColumnLeakError, LoadRejectedError
from mergewright.plans.access import entitlements
from mergewright.plans.access.jobs import TEAM_READ_ACCESS
from mergewright.plans.access.publishing import publish_allowed
from mergewright.sources.literals import create_small_dataframe
from mergewright.sources.target import DraftRelease
from tests.support import assert_rows, table


@pytest.fixture
def tables(spark):
    return {
        "people": create_small_dataframe(
            spark, [(1, None), (1, None)], "id int, email string"
        ),
        "log": spark.range(1),
    }


def test_rerun_drops_tables_and_columns_removed_from_allowlist(tables, target, caplog):
    publish_allowed(tables, {"people": ["id", "email"], "log": ["id"]}, target)
    report_df = publish_allowed(tables, {"people": ["id", "Email"]}, target)
    assert target.current().tables.keys() == {"people"}
    assert_rows(target.current().read("people"), [(1,), (1,)])
    assert_rows(
        report_df.filter("outcome = 'missing'").select("column_name"), [("Email",)]
    )
    assert "people lacks the allowed columns ['Email']" in caplog.text


def test_revoked_column_is_absent_from_files_accessible_to_other_users(tables, target):
    for columns in (["id", "email"], ["id"]):
        publish_allowed(tables, {"people": columns}, target)
    accessible_files = [
        path
        for path in Path(target.root).rglob("*.parquet")
        if path.parent.stat().st_mode & 0o077
    ]
    assert {
        name for path in accessible_files for name in pq.read_schema(path).names
    } == {"id"}


def test_publish_refuses_to_overwrite_unrelated_tables(spark, tables, target):
    target.replace("people", spark.range(1))
    with pytest.raises(LoadRejectedError, match="target of their own"):
        publish_allowed(tables, {"people": ["id"]}, target)


def test_publish_rejects_column_not_in_allowlist(tables, target, monkeypatch):
    write = DraftRelease.write
    monkeypatch.setattr(
        DraftRelease,
        "write",
        lambda draft, name, df: write(draft, name, df.withColumn("stray", lit(1))),
    )
    with pytest.raises(ColumnLeakError, match="stray"):
        publish_allowed(tables, {"people": ["id"]}, target)
    assert not target.current().tables


def test_grants_are_stored_only_for_databases_with_enough_tables(spark, target):
    readable_entry = {
        "area": "main",
        "object_kind": "table",
        "acl": [{"grantee": "service_user", "privilege": "SELECT"}],
    }
    columns = [
        (1, "executives", "name"),
        (1, "executives", "document"),
        (1, "deals", "id"),
        (2, "deals", "id"),
        (2, "jobs", None),
        (3, "tickets", "id"),
    ]
    catalog_df = table(
        spark,
        "db_catalog",
        [
            readable_entry
            | {"db_id": db_id, "object_name": name, "column_name": column}
            for db_id, name, column in columns
        ],
    )
    entitlements.derive_grants(
        catalog_df, replace(TEAM_READ_ACCESS, to_roles=["reader"], min_tables=2), target
    )
    assert_rows(
        target.current().read("derived_grants"),
        [(1, "reader", "executives", "name"), (1, "reader", "deals", "id")],
    )
    assert_rows(
        target.current().read("database_verdicts"),
        [(1, 2, True), (2, 1, False), (3, 0, False)],
    )
