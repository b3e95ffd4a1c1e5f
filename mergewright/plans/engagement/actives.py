"""Monthly averages of daily active visitors, and the company base used to compute the active share."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    isnotnull,
    month,
    when,
    year,
)

from mergewright.functions.dates import to_calendar_date, month_of, in_date_range
from mergewright.functions.numbers import rounded_ratio
from mergewright.operators.activity import ActivityRule, count_active_per_day


def aggregate_monthly_activity(
    page_views: DataFrame, visitor_column: str, rule: ActivityRule
) -> DataFrame:
    """Count the reported ``days`` and sum the daily ``active`` visitor counts per month (``period``)."""
    filtered_views = page_views.filter(
        isnotnull(visitor_column)
        & in_date_range("created_at", rule.first_relevant_day, rule.as_of)
    )
    visitor_days = filtered_views.select(
        col(visitor_column).alias("visitor"),
        to_calendar_date("created_at").alias("day"),
    ).distinct()
    daily_counts = rule.reported(count_active_per_day(visitor_days, rule))
    by_month = daily_counts.groupBy(month_of(col("day")).alias("period"))
    return by_month.agg(count("*").alias("days"), F.sum("active").alias("active"))


def compute_executive_actives(page_views: DataFrame, rule: ActivityRule) -> DataFrame:
    """Compute average daily active executives per month. Days with none count as 0."""
    return aggregate_monthly_activity(page_views, "exec_id", rule).select(
        _month_label().alias("month"),
        rounded_ratio(col("active"), col("days"), 18, 2).alias("avg_active_users"),
    )


def compute_company_base(parties: DataFrame) -> DataFrame:
    """Count currently active companies by sign-up month, with a running total. Empty months are omitted."""
    companies = parties.filter((col("kind") == "company") & (col("status") == "active"))
    signups = companies.groupBy(month_of(col("created_at")).alias("month")).agg(
        count("*").alias("new_companies")
    )
    # An unpartitioned window is safe here: the input has one row per calendar month.
    return signups.withColumn(
        "total_companies", F.sum("new_companies").over(Window.orderBy("month"))
    )


def compute_company_active_share(
    page_views: DataFrame,
    parties: DataFrame,
    rule: ActivityRule,
    *,
    carry_forward: bool = False
) -> DataFrame:
    """Compute average daily active companies per month and their share of the company base.

    Months with no sign-ups in the company base have a null label, total and share, unless `carry_forward`
    is set to forward-fill the total from earlier months.
    """
    monthly_activity = aggregate_monthly_activity(page_views, "company_id", rule)
    company_base = compute_company_base(parties).withColumnRenamed("month", "period")
    if carry_forward:
        forward_filled_total = F.max("total_companies").over(Window.orderBy("period"))
        monthly_activity = (
            monthly_activity.join(company_base, "period", "full")
            .withColumn("total_companies", forward_filled_total)
            .filter("days IS NOT NULL")
        )
    else:
        monthly_activity = monthly_activity.join(company_base, "period", "left")
    active = col("active")
    days = col("days")
    total = col("total_companies")
    return monthly_activity.select(
        "period",
        when(total.isNotNull(), _month_label()).alias("month"),
        rounded_ratio(active, days, 20, 7).alias("avg_active_users"),
        "total_companies",
        rounded_ratio(active, days * total, 20, 7).alias("percent_active"),
    )


def _month_label() -> Column:
    return format_string("%d-%d", year("period"), month("period"))
