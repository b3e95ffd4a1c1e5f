"""Live tables built from business records: profiles, statuses, leads, invoices and deal versions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from mergewright.functions.dates import month_of
from mergewright.functions.numbers import sum_or_zero
from mergewright.operators.conform import add_missing_columns
from mergewright.operators.constraints import Tables, implied_keys, orphan_rows
from mergewright.operators.ordering import get_top_row_per_key
from mergewright.operators.stacking import union_all
from mergewright.operators.upsert import Upsert
from mergewright.plans.engagement.changes import (
    build_change_pattern,
    extract_old_and_new_values,
    filter_profile_changes,
)
from mergewright.plans.finance import terms
from mergewright.plans.merging import lead_tables
from mergewright.plans.merging.masters import PROFILE_MERGE
from mergewright.plans.quality.rules import NAMING_CONVENTIONS
from mergewright.sources.keyed_table import KeyedTable
from mergewright.sources.target import DraftRelease, Release
from mergewright.streaming.runner import KeyedLiveTable, LiveTable


def _join_remaining_profile_columns(
    winners: DataFrame, profiles: DataFrame
) -> DataFrame:
    return winners.join(
        profiles.drop(*(name for name in winners.columns if name != "id")), "id"
    )


@dataclass
class MergedProfiles(KeyedLiveTable):
    """Source rows merged into a snapshot of the master profiles taken at the first batch.

    Each profile stores the rank of its source row, so a lower-ranked row arriving later cannot overwrite it.
    """

    executives: DataFrame
    name = "executives"
    table = KeyedTable(
        name,
        ["id"],
        lambda df: get_top_row_per_key(df, ["id"], ["rank"]),
        _join_remaining_profile_columns,
    )

    def changes(self, draft: DraftRelease, batch_df: DataFrame) -> DataFrame:
        merge_columns = PROFILE_MERGE.owned.schema.names
        candidates_df = PROFILE_MERGE.candidates(batch_df).withColumnRenamed(
            "source_table", "won_by"
        )
        updates_df = candidates_df.filter("id IS NOT NULL").select(
            "id", *merge_columns, "won_by", "rank"
        )
        if self.name in draft.tables:
            return updates_df
        master_df = add_missing_columns(self.executives, PROFILE_MERGE.owned)
        return union_all(
            [master_df, _join_remaining_profile_columns(updates_df, master_df)]
        )

    def apply(self, draft: DraftRelease, batch_df: DataFrame) -> None:
        super().apply(draft, batch_df)
        draft.properties["source_rows"] = (
            draft.properties.get("source_rows", 0) + batch_df.count()
        )

    def read(self, release: Release) -> DataFrame:
        return self.table.read(release).drop("rank")

    def discarded_rows(self, release: Release) -> int:
        """Count the source rows processed so far that matched no executive or were outranked."""
        return (
            release.properties["source_rows"]
            - self.read(release).filter("won_by IS NOT NULL").count()
        )


class CurrentStatus(KeyedLiveTable):
    """Each executive's latest status and status change count. No other audit diff fields are stored."""

    name = "current_status"
    _rule = Upsert(
        ["exec_id"],
        ["changed_at", "id"],
        on_insert=[],
        on_update=["status", "changed_at"],
        counter="changes",
    )
    table = KeyedTable(name, _rule.key, _rule.combine)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        _, new_status = extract_old_and_new_values("status")
        status_changes_df = filter_profile_changes(stream_df).filter(
            col("object_changes").rlike(build_change_pattern("status"))
        )
        return status_changes_df.select(
            "id",
            col("item_id").alias("exec_id"),
            new_status.alias("status"),
            col("created_at").alias("changed_at"),
        )

    def changes(self, draft: DraftRelease, batch_df: DataFrame) -> DataFrame:
        return self._rule.summarize(batch_df)

    def read(self, release: Release) -> DataFrame:
        return self.table.read(release).select(
            "exec_id", "status", "changed_at", "changes"
        )


class LandingLeads(KeyedLiveTable):
    """Landing page submissions, deduplicated by email address."""

    table = lead_tables.LANDING_LEADS
    name = table.name

    def changes(self, draft: DraftRelease, batch_df: DataFrame) -> DataFrame:
        return lead_tables.deduplicate_submissions(batch_df)

    def read(self, release: Release) -> DataFrame:
        return lead_tables.read_landing_leads(release)


class MonthlyRevenue(LiveTable):
    """Invoiced revenue per month. Spark's state store holds one row per month, so no eviction is needed."""

    name = "monthly_revenue"
    output_mode = "complete"
    # Each state partition writes files on every batch, so use few partitions for this small state.
    settings = {"spark.sql.shuffle.partitions": "2"}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        invoices_df = (
            terms.filter_valid_invoices(stream_df)
            .withColumn("month", month_of(terms.invoice_date()))
            .filter("month IS NOT NULL")
        )
        return invoices_df.groupBy("month").agg(
            sum_or_zero("amount").alias("revenue"),
            count("*").alias("invoice_count"),
            count_if(month_of(col("created_at")) > col("month")).alias("late_count"),
        )

    def apply(self, draft: DraftRelease, batch_df: DataFrame) -> None:
        draft.write(self.name, batch_df)


@dataclass
class OrphanMonitor(LiveTable):
    """Incoming `table` rows whose foreign keys have no match in `masters`. These never fail the stream."""

    table: str
    masters: Tables
    name = "broken_references"

    def apply(self, draft: DraftRelease, batch_df: DataFrame) -> None:
        batch_tables = {self.table: batch_df}
        foreign_keys = implied_keys(batch_tables, NAMING_CONVENTIONS)
        violations_df = union_all(
            orphan_rows({**self.masters, **batch_tables}, key) for key in foreign_keys
        ).select(
            col("row_id").alias("id"),
            "column_name",
            col("missing_key").alias("reference"),
            when(col("malformed"), "malformed").otherwise("orphan").alias("problem"),
        )
        draft.append(self.name, violations_df)
        draft.compact(self.name)
