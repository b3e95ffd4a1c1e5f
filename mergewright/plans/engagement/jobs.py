"""Engagement jobs. Jobs that write output publish to `target_dir`, or to a new scratch target by default."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mergewright.operators.activity import ActivityRule
from mergewright.operators.conform import require_allowed_columns
from mergewright.plans.engagement import actives, changes, records, traffic
from mergewright.plans.settings import AS_OF
from mergewright.sources.tables import read_date_range, read_table, read_tables
from mergewright.sources.target import Target


def refresh_executive_actives(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    target_dir: str | None = None,
) -> DataFrame:
    """Rebuild the monthly average of executives who visited on at least three of the last 31 days."""
    rule = ActivityRule(as_of)
    summary = actives.compute_executive_actives(
        _read_views_in_window(spark, data_dir, rule), rule
    )
    return Target(spark, target_dir).replace("executive_actives", summary)


def refresh_company_active_share(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    carry_forward: bool = False,
    target_dir: str | None = None,
) -> DataFrame:
    """Rebuild the monthly average of active companies, and their share of the company base."""
    rule = ActivityRule(as_of)
    page_views = _read_views_in_window(spark, data_dir, rule)
    parties = read_table(spark, data_dir, "parties")
    summary = actives.compute_company_active_share(
        page_views, parties, rule=rule, carry_forward=carry_forward
    )
    return Target(spark, target_dir).replace("company_active_share", summary)


def cumulative_company_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative count of currently active companies by sign-up month."""
    return actives.compute_company_base(read_table(spark, data_dir, "parties"))


def daily_traffic_summary(
    spark: SparkSession, data_dir: str, *, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the daily counts of views, profile views, visiting companies and views per device type."""
    summary = traffic.summarize_daily_traffic(read_table(spark, data_dir, "page_views"))
    return Target(spark, target_dir).replace("daily_traffic", summary)


def profile_view_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = date.min,
    until: date = date.max,
    target_dir: str | None = None,
) -> DataFrame:
    """Rebuild the ranking of executives by profile views from companies in the given date range."""
    page_views = read_date_range(spark, data_dir, "page_views", since, until)
    ranking = traffic.rank_profiles_by_views(
        page_views=page_views, executives=read_table(spark, data_dir, "executives")
    )
    return Target(spark, target_dir).replace("profile_ranking", ranking)


def approx_monthly_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and all-time distinct executives, companies and browsers in a single scan."""
    return traffic.estimate_distinct_visitors(read_table(spark, data_dir, "page_views"))


def executive_engagement(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    target_dir: str | None = None,
) -> DataFrame:
    """Rebuild each executive's engagement record from visits, profile saves and status changes."""
    tables = read_tables(spark, data_dir, "executives", "page_views", "audit_log")
    return Target(spark, target_dir).replace(
        "engagement",
        records.build_engagement_records(**tables, rule=ActivityRule(as_of)),
    )


def activation_funnel(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Report approval funnel conversion and time to activation for each monthly sign-up cohort."""
    return records.activation_funnel(
        **read_tables(spark, data_dir, "executives", "audit_log"), as_of=as_of
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract executives' old and new statuses from the audit diffs, excluding all other diff fields."""
    return changes.extract_status_transitions(read_table(spark, data_dir, "audit_log"))


def top_status_transitions(
    spark: SparkSession, data_dir: str, *, limit: int = 12
) -> DataFrame:
    """Find the most frequent status changes."""
    return changes.get_top_transitions(status_transitions(spark, data_dir), limit)


def status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each executive's status changes into contiguous validity intervals."""
    return changes.build_status_periods(status_transitions(spark, data_dir))


def change_activity(
    spark: SparkSession, data_dir: str, *, target_dir: str | None = None
) -> DataFrame:
    """Publish profile save events without diffs or authors, and count them by event type."""
    saves = require_allowed_columns(
        changes.extract_profile_saves(read_table(spark, data_dir, "audit_log")),
        changes.SAVE_COLUMNS,
    )
    return changes.count_saves_by_event(
        Target(spark, target_dir).replace("profile_saves", saves)
    )


def _read_views_in_window(
    spark: SparkSession, data_dir: str, rule: ActivityRule
) -> DataFrame:
    return read_date_range(
        spark, data_dir, "page_views", rule.first_relevant_day, rule.as_of
    )
