"""Tests that streaming jobs match their SQL definitions, even after failures around a commit."""

from datetime import date, datetime
from itertools import count, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from mergewright.errors import LoadRejectedError
from mergewright.jobs import all_jobs
from mergewright.operators.activity import ActivityRule
from mergewright.sources.keyed_table import get_staging_table_name
from mergewright.sources.schemas import TABLES
from mergewright.sources.tables import read_date_range, get_table_path
from mergewright.sources.target import DraftRelease, Target
from mergewright.sql import load_definitions
from mergewright.streaming import page_views, records
from mergewright.streaming.feeds import read_file_stream
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    table,
    write_tables,
)

STREAMING_JOBS = {
    name: job for name, job in all_jobs().items() if name.startswith("stream_")
}
# Source table for each streaming job. Jobs not listed here read page_views.
SOURCE_TABLE_BY_JOB = {
    "stream_profile_merge": "profile_sources",
    "stream_current_status": "audit_log",
    "stream_landing_leads": "deals",
    "stream_monthly_revenue": "invoices",
    "stream_orphan_watch": "deal_versions",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=3)
    )


@pytest.fixture
def deliver(spark, tmp_path, target):
    """Provide a helper that appends rows to the stream source, updates a live table and returns its result."""

    def append_and_process(live_table, table_name, rows):
        input_dir = str(tmp_path / "inbox")
        table(spark, table_name, rows).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        return live_table.catch_up(
            read_file_stream(spark, input_dir, table_name, files_per_batch=1), target
        )

    return append_and_process


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_processes_exactly_once_despite_failures_before_and_after_publish(
    spark, data_dir, target, monkeypatch, name
):
    original_publish = DraftRelease.publish
    attempts = count(1)
    published = []

    def publish_with_failures(draft):
        attempt = next(attempts) if draft.root == target.root else None
        release = None if attempt == 2 else original_publish(draft)
        if attempt and release:
            (batch_id,) = (
                value
                for key, value in release.properties.items()
                if key.startswith("stream.")
            )
            published.append(
                (
                    batch_id,
                    any(
                        get_staging_table_name(table_name) in release.tables
                        for table_name in release.tables
                    ),
                )
            )
        if attempt in (2, 3):
            raise RuntimeError("power cut")
        return release

    monkeypatch.setattr(DraftRelease, "publish", publish_with_failures)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="power cut"):
            STREAMING_JOBS[name](spark, data_dir, target_dir=target.root)
    assert_matches_sql(
        STREAMING_JOBS[name](spark, data_dir, target_dir=target.root),
        load_definitions()[name],
        data_dir,
    )
    # Expect one release per micro-batch, plus one more only if the last batch left staged changes to merge.
    assert [batch_id for batch_id, _ in published[:3]] == [0, 1, 2]
    assert published[3:] == ([(2, False)] if published[2] == (2, True) else [])
    assert target.current().number == len(published)


@pytest.mark.parametrize(
    ("name", "file_counts"),
    [
        *((name, (1, 2, 4)) for name in STREAMING_JOBS),
        ("stream_monthly_revenue", (3, 4)),
    ],
)
def test_processes_new_source_files_incrementally_into_same_target(
    spark, tmp_path, target, name, file_counts
):
    tables = generate_edge_case_tables(seed=4)
    source_table = SOURCE_TABLE_BY_JOB.get(name, "page_views")
    rows = tables.pop(source_table)
    data_dir = write_tables(tmp_path / "data", **tables)
    (source_dir := tmp_path / "data" / f"{source_table}.parquet").mkdir()
    for previous_count, file_count in pairwise((0, *file_counts)):
        for part in range(previous_count, file_count):
            pq.write_table(
                make_arrow_table(source_table, rows[part::4]),
                source_dir / f"{part}.parquet",
            )
        result_df = STREAMING_JOBS[name](
            spark, data_dir, batches=2, target_dir=target.root
        )
        assert_matches_sql(result_df, load_definitions()[name], data_dir)


@pytest.mark.parametrize(
    ("name", "file_counts"),
    [*((name, (4,)) for name in STREAMING_JOBS), ("stream_monthly_revenue", (1, 2, 4))],
)
def test_streams_from_published_target_regardless_of_file_count(
    spark, tmp_path, target, name, file_counts
):
    tables = generate_edge_case_tables(seed=4)
    source_table = SOURCE_TABLE_BY_JOB.get(name, "page_views")
    parts = [tables[source_table][part::4] for part in range(4)]
    source = Target(spark, tmp_path / "source")
    data_dir = write_tables(tmp_path / "data", **tables)
    draft = source.draft()
    for static_table in tables.keys() - {source_table}:
        draft.declare(TABLES[static_table], get_table_path(data_dir, static_table))
    for previous_count, file_count in pairwise((0, *file_counts)):
        for part in parts[previous_count:file_count]:
            draft.append(source_table, table(spark, source_table, part).coalesce(1))
        draft.publish()
        write_tables(tmp_path / "data", **{source_table: sum(parts[:file_count], [])})
        result_df = STREAMING_JOBS[name](
            spark, source.root, batches=2, target_dir=target.root
        )
        assert_matches_sql(result_df, load_definitions()[name], data_dir)
        draft = source.draft()
    source.replace(source_table, source.current().read(source_table))
    with pytest.raises(LoadRejectedError, match="rewritten"):
        STREAMING_JOBS[name](spark, source.root, target_dir=target.root)


def view(key, minute):
    return {
        "id": key,
        "exec_id": 1,
        "cookie_id": "c",
        "created_at": f"2025-06-01 10:{minute:02}:00",
    }


def test_late_view_merges_sessions_and_late_duplicate_is_ignored(deliver):
    live_table = page_views.VisitSessions()
    assert deliver(live_table, "page_views", [view(1, 0), view(2, 50)]).count() == 2
    merged_df = deliver(live_table, "page_views", [view(3, 25), view(1, 0)])
    assert_rows(
        merged_df, [(1, datetime(2025, 6, 1, 10, 0), datetime(2025, 6, 1, 10, 50), 3)]
    )


def test_late_view_corrects_past_counts_and_reporting_window_can_advance(
    deliver, target
):
    def make_views(*days):
        return [
            {"id": day, "exec_id": 1, "created_at": f"2025-01-{day:02} 10:00:00"}
            for day in days
        ]

    january = page_views.RollingActives(ActivityRule(date(2025, 1, 31), report_days=2))
    assert (
        deliver(january, "page_views", make_views(3, 31))
        .filter("active_executives > 0")
        .isEmpty()
    )
    corrected_df = deliver(january, "page_views", make_views(2))
    assert_rows(corrected_df, [(date(2025, 1, 30), 0, 0), (date(2025, 1, 31), 1, 0)])
    february = page_views.RollingActives(ActivityRule(date(2025, 2, 2), report_days=2))
    assert_rows(
        february.read(target.current()),
        [(date(2025, 2, 1), 1, 0), (date(2025, 2, 2), 0, 0)],
    )


def test_ingest_partitions_views_by_day_and_drops_tracking_columns(
    spark, deliver, target
):
    deliver(page_views.PageViewIngest(), "page_views", [view(1, 0)])
    (partition_dir,) = target.current().tables["page_views"].folders
    assert partition_dir.endswith("=2025-06-01")
    assert not set(spark.read.parquet(partition_dir).columns) & {
        "cookie_id",
        "user_agent",
    }


def test_single_day_read_prunes_other_partitions(spark, deliver, target):
    views = [
        {"id": day, "created_at": f"2025-06-0{day} 23:59:59.999999"}
        for day in (1, 2, 3)
    ]
    deliver(page_views.PageViewIngest(), "page_views", views)
    single_day_df = read_date_range(
        spark, target.root, "page_views", date(2025, 6, 2), date(2025, 6, 2)
    )
    assert_rows(single_day_df.select("id"), [(2,)])
    assert all("=2025-06-02/" in path for path in single_day_df.inputFiles())


def test_late_lower_priority_row_does_not_overwrite_merged_profile(
    spark, deliver, target
):
    live_table = records.MergedProfiles(
        table(
            spark,
            "executives",
            [{"id": 7, "name": "kept", "enrichment_status": "stale"}],
        )
    )
    deliver(
        live_table,
        "profile_sources",
        [{"id": "007", "source_table": "active"}, {"id": "x", "source_table": "all"}],
    )
    late_rows = [
        {"id": "7", "source_table": "all", "enrichment_status": "done"},
        {"id": "8", "source_table": "all"},
    ]
    merged_df = deliver(live_table, "profile_sources", late_rows)
    assert_rows(
        merged_df.select("id", "name", "won_by", "enrichment_status"),
        [(7, "kept", "active", None)],
    )
    assert live_table.discarded_rows(target.current()) == 3
