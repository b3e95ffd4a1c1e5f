from datetime import date
from decimal import Decimal

import pytest
from mergewright.plans.merging import jobs
from mergewright.plans.merging.masters import DEAL_MERGE, PROFILE_MERGE
from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_rows, collect_row_multiset, table, write_tables


def test_merge_uses_entire_highest_priority_source_row_including_nulls(
    spark, tmp_path, target
):
    def make_source_row(key, source_table, quality, attractiveness):
        return {
            "id": key,
            "source_table": source_table,
            "quality_score": quality,
            "attractiveness_score": attractiveness,
        }

    data_dir = write_tables(
        tmp_path / "data",
        executives=[{"id": key, "quality_score": "9.00"} for key in (1, 2, 3, 4)],
        profile_sources=[
            make_source_row("1", "active", "88.50", 7.1),
            make_source_row("1", "all", "10.00", None),
            make_source_row("002", "active", None, None),
            make_source_row("2", "all", "5.00", None),
            make_source_row("3", "all", "60.30", 2.0),
            make_source_row("03", "all", "1.00", None),
            make_source_row("5", "active", "1.00", None),
        ],
    )
    merged_df = jobs.merge_profiles(spark, data_dir, target_dir=target.root)
    assert_rows(
        merged_df.select(
            "id", "quality_score", "attractiveness_score", "vectorization_status"
        ),
        [
            (1, Decimal("88.5"), 7.1, None),
            (2, None, None, None),
            (3, Decimal("60.3"), None, None),
            (4, 9, None, "pending"),
        ],
    )
    counts = target.current().tables["executives"].properties["merge"]
    assert (
        counts["source_rows"],
        counts["matched_rows"],
        counts["divergent_rows"],
    ) == (6, 5, 0)


@pytest.mark.parametrize(
    "merge", [PROFILE_MERGE, DEAL_MERGE], ids=lambda merge: merge.master
)
def test_merge_is_idempotent_and_preserves_unowned_columns(spark, target, merge):
    tables = generate_edge_case_tables(seed=2)
    master_df, source_df = (
        table(spark, name, tables[name]) for name in (merge.master, *merge.sources)
    )

    def run_merge(df):
        draft = target.draft()
        merge.write(draft, df, merge.stage(source_df))
        return draft.read(merge.master)

    merged_df = run_merge(master_df)
    assert collect_row_multiset(run_merge(merged_df)) == collect_row_multiset(merged_df)
    owned_columns = merge.owned.schema.names
    assert collect_row_multiset(merged_df.drop(*owned_columns)) == collect_row_multiset(
        master_df.drop(*owned_columns)
    )


@pytest.mark.parametrize(
    "job", [jobs.upsert_lead_candidates, jobs.upsert_landing_leads]
)
def test_upserts_are_independent_of_batch_boundaries_and_previous_runs(
    spark, tmp_path, target, job
):
    data_dir = write_tables(
        tmp_path / "data", deals=generate_edge_case_tables(seed=2)["deals"]
    )
    first_result, second_result = (
        collect_row_multiset(
            job(spark, data_dir, history_end=cutoff_date, target_dir=target.root)
        )
        for cutoff_date in (date(2000, 1, 1), date(2025, 6, 30))
    )
    assert first_result == second_result


def test_source_row_matching_two_master_rows_is_counted_once(spark, target):
    deals_df = table(spark, "deals", [{"id": key, "crm_id": 9} for key in (1, 2)])
    staged_df = DEAL_MERGE.stage(
        table(spark, "deal_versions", [{"id": 1, "deal_id": 9, "is_active": True}])
    )
    metrics = DEAL_MERGE.write(target.draft(), deals_df, staged_df)
    assert (metrics.matched_rows, metrics.discarded_rows, metrics.target_rows) == (
        1,
        0,
        2,
    )


def test_run_flags_are_not_persisted_and_new_version_preserves_deal_attributes(
    spark, tmp_path, target
):
    versions = [
        {"id": 1, "deal_id": 9, "version": 1, "is_active": True, "utm_source": "ads"},
        {
            "id": 2,
            "deal_id": 9,
            "version": 4,
            "is_active": False,
            "utm_source": "withdrawn",
        },
    ]
    deals = [{"id": 1, "crm_id": 9, "updated_at": "2025-06-02 00:00:00"}]
    data_dir = write_tables(tmp_path / "data", deals=deals, deal_versions=versions)
    jobs.merge_deals(spark, data_dir, target_dir=target.root)
    jobs.supersede_deal_versions(spark, data_dir, target_dir=target.root)
    release = target.current()
    assert "matched" not in release.read("deals").columns
    assert "action" not in release.read("deal_versions").columns
    assert_rows(
        release.read("deal_versions").filter("is_active").select("id", "version"),
        [(3, 5)],
    )
    assert_rows(
        jobs.merge_deals(spark, target.root).select("matched", "utm_source"),
        [(True, "ads")],
    )
