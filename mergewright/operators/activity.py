"""Rolling active-visitor counts and sessionization.

Window sizes are bounded by the time range rather than the event count, which limits skew from busy visitors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    date_add,
    date_sub,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    sequence,
)


@dataclass(frozen=True)
class ActivityRule:
    """A visitor is active on a day if seen on at least `min_days` of the `window_days` ending on that day.

    Activity is reported for the `report_days` ending on `as_of`.
    """

    as_of: date
    report_days: int = 241
    window_days: int = 31
    min_days: int = 3

    @property
    def first_day(self) -> date:
        return self.as_of - timedelta(self.report_days - 1)

    @property
    def first_relevant_day(self) -> date:
        """The earliest day on which a visit can still affect a reported day."""
        return self.first_day - timedelta(self.window_days - 1)

    def reported(self, daily_counts: DataFrame) -> DataFrame:
        """Return exactly one row per ``day`` of the reporting period, filling missing counts with 0."""
        offsets = daily_counts.sparkSession.range(self.report_days, numPartitions=1)
        date_spine = offsets.select(
            date_add(lit(self.first_day), col("id").cast("int")).alias("day")
        )
        # Filter first so the broadcast has at most one row per reported day.
        period_counts = daily_counts.filter(
            col("day").between(self.first_day, self.as_of)
        )
        return date_spine.join(broadcast(period_counts), "day", "left").fillna(0)


def count_active_per_day(
    visitor_days: DataFrame, rule: ActivityRule, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``active`` visitors per day from distinct ``visitor`` and ``day`` rows, omitting days with none.

    Instead of being exploded into every day it counts towards, each visit yields one span: from its day until
    the next visit, or until the oldest visit it depends on leaves the window. Identical spans are aggregated
    before they are exploded into days.
    """
    visitor_window = Window.partitionBy(*by, "visitor").orderBy("day")
    expiry_day = date_add(
        lag("day", rule.min_days - 1).over(visitor_window), rule.window_days - 1
    )
    visits = visitor_days.select(
        *by,
        "day",
        expiry_day.alias("lapses"),
        lead("day").over(visitor_window).alias("next_day")
    )
    span_end = least("lapses", date_sub("next_day", 1)).alias("last")
    spans = visits.filter("lapses IS NOT NULL").select(
        *by, col("day").alias("first"), span_end
    )
    span_counts = spans.filter("first <= last").groupBy(*by, "first", "last").count()
    span_days = span_counts.select(
        *by, explode(sequence("first", "last")).alias("day"), "count"
    )
    return span_days.groupBy(*by, "day").agg(F.sum("count").alias("active"))


def merge_spans(spans: DataFrame, key: str, gap: timedelta, weight: str) -> DataFrame:
    """Merge each key's spans (``started_at``, ``ended_at``) at most `gap` apart into sessions, summing `weight`.

    Spans that start in the same gap-sized time bucket always merge, so they are pre-aggregated. The window
    function then processes at most one row per bucket, however many rows a key has.
    """
    aggregations = (
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum(weight).alias(weight),
    )
    buckets = spans.groupBy(key, *_time_bucket(col("started_at"), gap)).agg(
        *aggregations
    )
    key_window = Window.partitionBy(key).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flag = buckets.withColumn(
        "opens", col("started_at") - max_previous_end > lit(gap)
    )
    with_session_id = with_start_flag.withColumn(
        "number", count_if("opens").over(key_window)
    )
    return with_session_id.groupBy(key, "number").agg(*aggregations).drop("number")


def _time_bucket(timestamp: Column, width: timedelta) -> tuple[Column, Column]:
    """Return the date of `timestamp` and its bucket index within that day. `width` must be at least a second."""
    day = timestamp.cast("date")
    seconds = (timestamp - day.cast("timestamp_ntz")).cast("bigint")
    return day.alias("day"), floor(seconds / int(width.total_seconds())).alias("slot")
