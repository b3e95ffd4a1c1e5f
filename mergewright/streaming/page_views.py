"""Live tables built from the page view log, which contains duplicate and late-arriving events."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    lit,
    when,
)

from mergewright.functions.dates import to_calendar_date, month_of
from mergewright.operators.activity import (
    ActivityRule,
    count_active_per_day,
    merge_spans,
)
from mergewright.operators.skew import repartition_by_size
from mergewright.sources.keyed_table import KeyedTable
from mergewright.sources.tables import BY_CREATION_DAY
from mergewright.sources.target import DraftRelease, Release
from mergewright.streaming.runner import KeyedLiveTable, LiveTable

TRACKING_COLUMNS = ("user_agent", "cookie_id")
LATE_ARRIVAL_THRESHOLD = timedelta(hours=1)

_ACTIVE_COLUMNS = {"exec_id": "active_executives", "company_id": "active_companies"}

# State tables that track which rows the streams have already counted.
_VISITOR_DAYS = "visitor_days"
_COUNTED_VIEWS = "counted_views"

# Late rows touch hundreds of small partitions, so write them in parallel and list them in bulk.
_MANY_PARTITIONS_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}


def append_new_rows(
    draft: DraftRelease,
    table: str,
    df: DataFrame,
    key: Sequence[str],
    partition_col: Column,
) -> list[str]:
    """Deduplicate by `key`, append the rows not already in the table and return the new folders.

    Rows with the same key are exact duplicates, so they fall in the same partition. Only the partitions
    present in the batch therefore need to be checked, however late a duplicate arrives.
    """
    rows_per_partition = dict(df.groupBy(partition_col).count().collect())
    new_df = df.dropDuplicates(list(key))
    if table in draft.tables:
        draft.compact(table)
        new_df = new_df.join(
            draft.read(table, rows_per_partition), list(key), "left_anti"
        )
    return draft.append(
        table,
        repartition_by_size(new_df, partition_col, rows_per_partition, spread_by=key),
        partition_col,
    )


class PageViewIngest(LiveTable):
    """Deduplicated page views, partitioned by day, with personal tracking columns removed."""

    name = "page_views"
    settings = _MANY_PARTITIONS_SETTINGS

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.drop(*TRACKING_COLUMNS)

    def apply(self, draft: DraftRelease, batch_df: DataFrame) -> None:
        append_new_rows(
            draft, self.name, batch_df, ["id"], to_calendar_date("created_at")
        )
        draft.tables[self.name].properties[BY_CREATION_DAY] = True


def summarize_ingest(views_df: DataFrame) -> DataFrame:
    """Return daily ingestion metrics: total, signed-in and late-arriving view counts, and the ID range."""
    return views_df.groupBy(to_calendar_date("created_at").alias("view_date")).agg(
        count("*").alias("views"),
        count(coalesce("exec_id", "company_id")).alias("signed_in_views"),
        count_if(
            col("created_at") - col("event_at") > lit(LATE_ARRIVAL_THRESHOLD)
        ).alias("late_views"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


@dataclass
class RollingActives(LiveTable):
    """Daily counts of active executives and companies, updated incrementally.

    Each visitor's activity dates are stored as state. A batch computes activity only for visitors with new
    dates, before and after adding those dates, and applies the delta to the stored counts. The counts cover
    all dates, so the rule's reporting period can advance without recomputation.
    """

    rule: ActivityRule
    name = "rolling_actives"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        dated_df = stream_df.withColumn("day", to_calendar_date("created_at"))
        return dated_df.unpivot("day", list(_ACTIVE_COLUMNS), "kind", "visitor").filter(
            "visitor IS NOT NULL"
        )

    def apply(self, draft: DraftRelease, batch_df: DataFrame) -> None:
        is_first_batch = self.name not in draft.tables
        existing_days_df = (
            batch_df.limit(0) if is_first_batch else draft.read(_VISITOR_DAYS)
        )
        new_folders = append_new_rows(
            draft, _VISITOR_DAYS, batch_df, batch_df.columns, month_of(col("day"))
        )
        deltas_df = self._changes(
            existing_days_df, draft.scan(_VISITOR_DAYS, new_folders)
        )
        combined_df = (
            deltas_df
            if is_first_batch
            else draft.read(self.name).unionByName(deltas_df)
        )
        totals = [F.sum(name).alias(name) for name in _ACTIVE_COLUMNS.values()]
        draft.write(self.name, combined_df.groupBy("day").agg(*totals))

    def read(self, release: Release) -> DataFrame:
        return self.rule.reported(release.read(self.name)).withColumnRenamed(
            "day", "activity_date"
        )

    def _changes(
        self, existing_days_df: DataFrame, new_days_df: DataFrame
    ) -> DataFrame:
        """Return daily deltas that retract affected visitors' previous counts and add their updated ones."""
        # Dates more than one window away from every new date do not affect the delta.
        window_days = self.rule.window_days
        min_day, max_day = (
            lit(day).cast("date")
            for day in new_days_df.agg(F.min("day"), F.max("day")).first()
        )
        in_range_df = existing_days_df.filter(
            col("day").between(
                date_sub(min_day, window_days), date_add(max_day, window_days)
            )
        )
        affected_visitors_df = new_days_df.select("kind", "visitor").distinct()
        previous_df = in_range_df.join(
            affected_visitors_df, ["kind", "visitor"], "left_semi"
        )

        signed_previous_df = previous_df.withColumn("sign", explode(lit([-1, 1])))
        signed_df = signed_previous_df.unionByName(
            new_days_df.withColumn("sign", lit(1))
        )
        delta_columns = [
            when(col("kind") == kind, expr("sign * active")).otherwise(0).alias(name)
            for kind, name in _ACTIVE_COLUMNS.items()
        ]
        return count_active_per_day(signed_df, self.rule, by=["kind", "sign"]).select(
            "day", *delta_columns
        )


@dataclass
class VisitSessions(KeyedLiveTable):
    """Page view sessions per executive. A late-arriving view can extend a stored session or merge two."""

    gap: timedelta = timedelta(minutes=30)
    name = "visits"
    settings = _MANY_PARTITIONS_SETTINGS

    @property
    def table(self) -> KeyedTable:
        merge_sessions = partial(
            merge_spans, key="exec_id", gap=self.gap, weight="views"
        )
        return KeyedTable(self.name, ["exec_id"], merge_sessions)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        signed_in_df = stream_df.filter("exec_id IS NOT NULL")
        return signed_in_df.select(
            "id",
            "exec_id",
            "created_at",
            coalesce("event_at", "created_at").alias("seen_at"),
        )

    def changes(self, draft: DraftRelease, batch_df: DataFrame) -> DataFrame:
        new_folders = append_new_rows(
            draft, _COUNTED_VIEWS, batch_df, ["id"], to_calendar_date("created_at")
        )
        new_df = draft.scan(_COUNTED_VIEWS, new_folders)
        return new_df.selectExpr(
            "exec_id", "seen_at AS started_at", "seen_at AS ended_at", "1L AS views"
        )
