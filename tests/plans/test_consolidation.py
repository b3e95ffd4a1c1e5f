from dataclasses import replace
from datetime import datetime

import pytest
from mergewright.operators.stacking import union_all
from mergewright.plans.loading import freshness
from mergewright.plans.loading.incremental import IncrementalLoad
from mergewright.sizing import estimate_size_bytes
from mergewright.sources.schemas import TableSpec
from mergewright.sources.tables import read_table
from mergewright.sources.target import DraftRelease
from tests.support import assert_rows, table, write_tables

OWNERS = TableSpec("owners", "id bigint", serial="id")
PETS = TableSpec("pets", "id bigint", serial="id", parents=["owners"])


@pytest.fixture
def marketplace(spark, tmp_path):
    return write_tables(
        tmp_path / "data",
        executives=[{"id": 7}],
        profile_sources=[
            {"id": key, "source_table": "all", "enrichment_status": key}
            for key in ("7", "007", "8")
        ],
        deals=[{"id": 1, "crm_id": 9}],
        deal_versions=[{"id": 1, "deal_id": 9, "is_active": True, "utm_source": "ads"}],
        audit_log=[],
    )


def declare(target, *specs, **properties):
    draft = target.draft()
    for spec in specs:
        draft.declare(spec)
    draft.properties.update(properties)
    draft.publish()


def corrupt_writes(monkeypatch, table_name, corrupt_fn):
    """Patch `DraftRelease.append` to apply `corrupt_fn` to the data written to `table_name`."""
    append = DraftRelease.append
    monkeypatch.setattr(
        DraftRelease,
        "append",
        lambda draft, name, df, *args: append(
            draft, name, corrupt_fn(df) if name == table_name else df, *args
        ),
    )


def test_incremental_load_is_restartable_and_idempotent(spark, target, monkeypatch):
    load = IncrementalLoad(target, "deals")
    load.start_from(
        table(spark, "deals", [{"id": key, "title": "old"} for key in (1, 2, 3)]),
        datetime(2025, 1, 1),
    )
    source_df = table(
        spark,
        "deals",
        [
            {"id": 1, "updated_at": "2025-01-01 00:00:00"},
            {
                "id": 2,
                "updated_at": "2025-01-15 00:00:00",
                "deleted_at": "2025-01-15 00:00:00",
            },
            {"id": 3, "title": "new", "updated_at": "2025-02-01 00:00:00"},
        ],
    )
    with monkeypatch.context() as patch:
        patch.setattr(DraftRelease, "publish", lambda draft: None)
        load.load_until(source_df, datetime(2025, 2, 1))
    assert load.read().count() == 3
    for _ in range(2):
        load.load_until(source_df, datetime(2025, 2, 1))
        assert_rows(
            load.read().select("id", "title", "loaded_by"),
            [(1, None, 1), (3, "old", 0)],
        )
    load.load_until(source_df, datetime(2025, 3, 1))
    assert_rows(
        load.read().select("id", "title", "loaded_by"), [(1, None, 1), (3, "new", 2)]
    )


def test_small_incremental_load_into_large_table_is_immediately_visible_to_readers(
    spark, target
):
    load = IncrementalLoad(target, "deals")
    filler_df = spark.range(3, 400_000).selectExpr(
        "id", "sha2(string(id), 256) AS raw_payload"
    )
    load.start_from(
        union_all([table(spark, "deals", [{"id": 1}, {"id": 2}]), filler_df]),
        datetime(2025, 1, 1),
    )
    updated_fields = {"title": "new", "updated_at": "2025-01-02 00:00:00"}
    changes = [
        {"id": 1, **updated_fields},
        {"id": 2, "deleted_at": "2025-01-02 00:00:00", **updated_fields},
    ]
    load.load_until(table(spark, "deals", changes), datetime(2025, 2, 1))
    stored_df = read_table(spark, target.root, "deals")
    assert estimate_size_bytes(stored_df) > 20 * 2**20
    assert_rows(
        stored_df.filter("id < 4").select("id", "title"), [(1, "new"), (3, None)]
    )


def test_baseline_comparison_detects_row_loss_and_new_writes(spark, target):
    def make_deals(*days):
        return table(
            spark, "deals", [{"created_at": f"2025-01-0{day} 00:00:00"} for day in days]
        )

    freshness.store_baseline(
        {
            "same": make_deals(1),
            "shrunk": make_deals(1, 2),
            "written": make_deals(1),
            "empty": make_deals(),
        },
        target,
    )
    current_tables = {
        "same": make_deals(1),
        "shrunk": make_deals(2),
        "written": make_deals(1, 3),
        "empty": make_deals(),
        "new": make_deals(1),
    }
    assert_rows(
        freshness.compare_with_baseline(current_tables, target).select(
            "table_name", "not_shrunk", "quiet"
        ),
        [
            ("same", True, True),
            ("shrunk", False, True),
            ("written", True, False),
            ("empty", True, True),
            ("new", True, False),
        ],
    )
