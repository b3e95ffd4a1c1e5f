"""Merge and upsert jobs. Jobs that write data publish to `target_dir`, or to a new temporary target."""

import logging
from collections.abc import Iterator
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit

from mergewright.errors import VerificationError
from mergewright.functions.dates import timestamp_ntz_literal
from mergewright.operators.stacking import union_all
from mergewright.operators.upsert import get_current_versions, apply_scd2_changes
from mergewright.plans.merging import diagnostics, lead_tables
from mergewright.plans.merging.masters import (
    DEAL_MERGE,
    MERGES,
    PROFILE_MERGE,
    MasterMerge,
)
from mergewright.plans.results import fails_on
from mergewright.plans.settings import HISTORY_END
from mergewright.sources.tables import read_table, read_tables
from mergewright.sources.target import DraftRelease, Target
from mergewright.workspace import materialize_with_metrics

log = logging.getLogger(__name__)


def merge_profiles(
    spark: SparkSession, data_dir: str, *, target_dir: str | None = None
) -> DataFrame:
    """Merge the two ranked profile sources into the master profiles, updating only the owned columns."""
    merged_df = _publish_merge(PROFILE_MERGE, data_dir, Target(spark, target_dir))
    return merged_df.select(
        "id",
        "name",
        "status",
        "updated_at",
        "matched",
        *PROFILE_MERGE.owned.schema.names,
    )


def merge_deals(
    spark: SparkSession, data_dir: str, *, target_dir: str | None = None
) -> DataFrame:
    """Update each master deal's notes, files, origin and campaign from its current version (no inserts)."""
    merged_df = _publish_merge(DEAL_MERGE, data_dir, Target(spark, target_dir))
    return merged_df.select(
        "id",
        "crm_id",
        "title",
        "person_role",
        "updated_at",
        "matched",
        *DEAL_MERGE.owned.schema.names,
    )


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run both merges, counting the values that would be filled, replaced or cleared per column."""
    tables = read_tables(
        spark,
        data_dir,
        *(name for merge in MERGES for name in (merge.master, *merge.sources)),
    )
    return union_all(
        merge.preview(tables[merge.master], merge.source_rows(tables))
        for merge in MERGES
    )


def source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicts between the two profile sources, including values the preferred one would clear."""
    return diagnostics.source_conflicts(read_table(spark, data_dir, "profile_sources"))


def merge_discards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source profiles discarded by the merge and the reason for each."""
    return diagnostics.merge_discards(
        **read_tables(spark, data_dir, "profile_sources", "executives")
    )


@fails_on("status != 'OK'")
def fidelity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the master profiles that have drifted from their source since the last merge."""
    return diagnostics.check_merge_fidelity(
        **read_tables(spark, data_dir, "executives", "profile_sources")
    )


def upsert_lead_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    history_end: date = HISTORY_END,
    target_dir: str | None = None,
) -> DataFrame:
    """Rebuild lead candidates by upserting deals on company and contact; conflicts increment the version."""
    deals = read_table(spark, data_dir, "deals")
    target = Target(spark, target_dir)
    for draft, batch_df in _iter_initial_and_incremental_batches(
        deals, history_end, target, lead_tables.CANDIDATES.name
    ):
        lead_tables.upsert_candidates(draft, batch_df)
        draft.publish()
    return lead_tables.read_candidates(target.current())


def upsert_landing_leads(
    spark: SparkSession,
    data_dir: str,
    *,
    history_end: date = HISTORY_END,
    target_dir: str | None = None,
) -> DataFrame:
    """Rebuild the landing page leads by upserting on email and counting submissions per lead."""
    deals = read_table(spark, data_dir, "deals")
    target = Target(spark, target_dir)
    for draft, batch_df in _iter_initial_and_incremental_batches(
        deals, history_end, target, lead_tables.LANDING_LEADS.name
    ):
        lead_tables.upsert_submissions(draft, batch_df)
        draft.publish()
    return lead_tables.read_landing_leads(target.current())


def supersede_deal_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    changed_since: date = date(2025, 6, 1),
    now: datetime = datetime(2025, 7, 1),
    target_dir: str | None = None,
) -> DataFrame:
    """Add an active SCD2 version for each changed, non-deleted deal, retiring old ones in the same write."""
    deals, deal_versions = read_tables(
        spark, data_dir, "deals", "deal_versions"
    ).values()
    changed_deals_df = deals.filter(
        (col("updated_at") >= timestamp_ntz_literal(changed_since))
        & isnull("deleted_at")
    )
    changes_df = changed_deals_df.select(
        col("crm_id").alias("deal_id"),
        "person_role",
        timestamp_ntz_literal(now).alias("created_at"),
    )
    draft = Target(spark, target_dir).draft()
    retired_count = count_if(col("action") == "retired")
    history_df, metrics = materialize_with_metrics(
        apply_scd2_changes(deal_versions, changes_df, "deal_id", now),
        retired_rows=retired_count,
    )
    draft.write("deal_versions", history_df.drop("action"))
    draft.properties.update(metrics)
    draft.publish()
    log.info("retired %d deal versions", draft.properties["retired_rows"])
    return history_df.select(
        "id", "deal_id", "version", "is_active", "person_role", "updated_at", "action"
    )


def current_deal_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deal's current version and the number of its versions flagged as active."""
    columns = ("deal_id", "id", "version", "exec_id", "person_role")
    history_df = read_table(spark, data_dir, "deal_versions").select(
        *columns, "is_active"
    )
    return get_current_versions(history_df, "deal_id").select(*columns, "active_rows")


def _publish_merge(merge: MasterMerge, data_dir: str, target: Target) -> DataFrame:
    """Publish the merged master table and return it with a ``matched`` flag, which is not persisted."""
    tables = read_tables(target.spark, data_dir, merge.master, *merge.sources)
    draft = target.draft()
    staged = merge.stage(merge.source_rows(tables))
    outcome = merge.write(draft, tables[merge.master], staged)
    if outcome.status != "OK":
        raise VerificationError(str(outcome))
    match_flags_df = staged.winners.select(merge.key, lit(True).alias("matched"))
    return (
        draft.publish()
        .read(merge.master)
        .join(match_flags_df, merge.key, "left")
        .fillna(False, ["matched"])
    )


def _iter_initial_and_incremental_batches(
    deals: DataFrame, history_end: date, target: Target, table: str
) -> Iterator[tuple[DraftRelease, DataFrame]]:
    """Yield the two batches with their drafts. The first draft resets `table`, so reruns are idempotent."""
    is_historical = col("created_at") < timestamp_ntz_literal(history_end)
    initial_draft = target.draft()
    initial_draft.tables.pop(table, None)
    yield initial_draft, deals.filter(is_historical)
    yield target.draft(), deals.filter(~is_historical)
