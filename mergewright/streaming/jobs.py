"""Streaming jobs. Each reads a stored table in `batches` micro-batches and returns the result once caught up.

Rerunning a job with the same `target_dir` resumes from its checkpoint. To stream a folder continuously,
pass the result of `feeds.read_file_stream` to the live table's ``start`` instead.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mergewright.operators.activity import ActivityRule
from mergewright.plans.settings import AS_OF
from mergewright.sources.tables import read_table, read_tables
from mergewright.sources.target import Target
from mergewright.streaming import page_views, records
from mergewright.streaming.feeds import read_backfill_stream
from mergewright.streaming.runner import LiveTable

log = logging.getLogger(__name__)

BATCHES = 3


def stream_page_view_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    target_dir: str | None = None,
) -> DataFrame:
    """Ingest deduplicated page views into daily partitions without tracking columns; return daily metrics."""
    views_df = _run_backfill(
        page_views.PageViewIngest(),
        data_dir,
        "page_views",
        batches,
        Target(spark, target_dir),
    )
    return page_views.summarize_ingest(views_df)


def stream_rolling_actives(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    batches: int = BATCHES,
    target_dir: str | None = None,
) -> DataFrame:
    """Maintain daily counts of active executives and companies. Late-arriving views update past days."""
    live_table = page_views.RollingActives(ActivityRule(as_of))
    return _run_backfill(
        live_table, data_dir, "page_views", batches, Target(spark, target_dir)
    )


def stream_visit_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    target_dir: str | None = None,
) -> DataFrame:
    """Sessionise executives' page views. A session ends after more than 30 minutes of inactivity."""
    return _run_backfill(
        page_views.VisitSessions(),
        data_dir,
        "page_views",
        batches,
        Target(spark, target_dir),
    )


def stream_profile_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    target_dir: str | None = None,
) -> DataFrame:
    """Merge incoming source profiles into a copy of the master table, independently of arrival order."""
    target = Target(spark, target_dir)
    live_table = records.MergedProfiles(read_table(spark, data_dir, "executives"))
    merged_df = _run_backfill(live_table, data_dir, "profile_sources", batches, target)
    log.info(
        "discarded %d source profiles", live_table.discarded_rows(target.current())
    )
    return merged_df.select(
        "id",
        "won_by",
        "enrichment_status",
        "is_deleted",
        "quality_score",
        "all_job_titles",
    )


def stream_current_status(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    target_dir: str | None = None,
) -> DataFrame:
    """Maintain each executive's latest status from the audit log."""
    return _run_backfill(
        records.CurrentStatus(),
        data_dir,
        "audit_log",
        batches,
        Target(spark, target_dir),
    )


def stream_landing_leads(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    target_dir: str | None = None,
) -> DataFrame:
    """Upsert landing page submissions as they arrive; a replayed batch is never counted twice."""
    return _run_backfill(
        records.LandingLeads(), data_dir, "deals", batches, Target(spark, target_dir)
    ).drop("org_name")


def stream_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    target_dir: str | None = None,
) -> DataFrame:
    """Update monthly revenue as invoices are synced, including those that arrive months late."""
    return _run_backfill(
        records.MonthlyRevenue(),
        data_dir,
        "invoices",
        batches,
        Target(spark, target_dir),
    )


def stream_orphan_watch(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    target_dir: str | None = None,
) -> DataFrame:
    """Record incoming deal versions that reference a missing deal or executive."""
    live_table = records.OrphanMonitor(
        "deal_versions", read_tables(spark, data_dir, "deals", "executives")
    )
    return _run_backfill(
        live_table, data_dir, "deal_versions", batches, Target(spark, target_dir)
    )


def _run_backfill(
    live_table: LiveTable, data_dir: str, table: str, batches: int, target: Target
) -> DataFrame:
    return live_table.catch_up(
        read_backfill_stream(data_dir, table, batches, target), target
    )
