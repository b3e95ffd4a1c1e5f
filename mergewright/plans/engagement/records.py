"""Per-executive engagement records and the activation funnel by monthly sign-up cohort."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnotnull,
    when,
)

from mergewright.functions.dates import to_calendar_date, month_of, in_date_range
from mergewright.functions.numbers import rounded_ratio
from mergewright.operators.activity import ActivityRule
from mergewright.plans.engagement.changes import (
    extract_old_and_new_values,
    filter_profile_changes,
)

# Each milestone is reached on the first transition to its status.
MILESTONES = {
    "submitted": "waiting_approval",
    "activated": "active",
    "rejected": "rejected",
}


def build_engagement_records(
    executives: DataFrame,
    page_views: DataFrame,
    audit_log: DataFrame,
    rule: ActivityRule,
) -> DataFrame:
    """Return each executive's recent visits, last visit, saves and first activation as of `rule.as_of`."""
    within_cutoff = in_date_range("created_at", None, rule.as_of)
    is_recent = in_date_range(
        "created_at", rule.as_of - timedelta(rule.window_days - 1), rule.as_of
    )
    # Only recent views are deduplicated by id, so older ones are aggregated per visitor before the shuffle.
    daily_views = (
        page_views.filter(within_cutoff & isnotnull("exec_id"))
        .groupBy(
            "exec_id",
            when(is_recent, to_calendar_date("created_at")).alias("recent_day"),
        )
        .agg(
            count_distinct(when(is_recent, col("id"))).alias("views"),
            F.max("created_at").alias("last"),
        )
    )
    visits = daily_views.groupBy("exec_id").agg(
        F.sum("views").alias("recent_views"),
        count("recent_day").cast("int").alias("recent_days"),
        F.max("last").alias("last_seen_at"),
    )
    _, new_status = extract_old_and_new_values("status")
    milestones = (
        filter_profile_changes(audit_log.filter(within_cutoff))
        .groupBy(col("item_id").alias("exec_id"))
        .agg(
            count_if(col("event") == "update").alias("saves"),
            F.min(when(new_status == "active", col("created_at"))).alias(
                "first_activated_at"
            ),
        )
    )
    executive_ids = executives.select(col("id").alias("exec_id"))
    records = executive_ids.join(visits, "exec_id", "left").join(
        milestones, "exec_id", "left"
    )
    return records.fillna(0, ["recent_views", "recent_days", "saves"]).select(
        "exec_id",
        "recent_views",
        "recent_days",
        (col("recent_days") >= rule.min_days).alias("is_engaged"),
        "last_seen_at",
        "saves",
        "first_activated_at",
    )


def activation_funnel(
    executives: DataFrame, audit_log: DataFrame, as_of: date
) -> DataFrame:
    """Compute milestone counts, activation rate and mean days to activation per monthly sign-up cohort."""
    _, new_status = extract_old_and_new_values("status")
    within_cutoff = in_date_range("created_at", None, as_of)
    changes = filter_profile_changes(audit_log.filter(within_cutoff)).withColumn(
        "reached", new_status
    )
    milestone_dates = [
        F.min(when(col("reached") == status, to_calendar_date("created_at"))).alias(
            name
        )
        for name, status in MILESTONES.items()
    ]
    milestones = changes.groupBy(col("item_id").alias("id")).agg(*milestone_dates)
    signups = executives.filter(within_cutoff).select(
        "id", to_calendar_date("created_at").alias("day")
    )
    total_days_to_activation = F.sum(datediff("activated", "day"))
    return (
        signups.join(milestones, "id", "left")
        .groupBy(month_of(col("day")).alias("month"))
        .agg(
            count("*").alias("signed_up"),
            *(count(name).alias(name) for name in MILESTONES),
            rounded_ratio(count("activated"), count("*"), 5, 4).alias(
                "activation_rate"
            ),
            rounded_ratio(total_days_to_activation, count("activated"), 9, 1).alias(
                "mean_days_to_activation"
            ),
        )
    )
