"""Traffic reports. Page views have at-least-once delivery, so they are deduplicated by ``id``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    left,
    lit,
    regexp_extract_all,
    when,
)

from mergewright.functions.dates import to_calendar_date, month_of
from mergewright.operators.ordering import rank_by_count
from mergewright.operators.statistics import distinct_sketch
from mergewright.workspace import materialize

PROFILE_PATH_PATTERN = r"\A/executives/([0-9]+)(?:[/?]|\z)"
DEVICES = ("desktop", "mobile", "tablet")

_VISITOR_COLUMNS = {
    "executives": "exec_id",
    "companies": "company_id",
    "browsers": "cookie_id",
}


def classify_device() -> Column:
    """Derive the device type from the user agent. Tablets also match "mobile", so they are checked first."""
    user_agent = col("user_agent")
    return (
        when(user_agent.rlike("(?i)tablet"), "tablet")
        .when(user_agent.rlike("(?i)mobile"), "mobile")
        .otherwise("desktop")
    )


def filter_company_profile_views(page_views: DataFrame) -> DataFrame:
    """Return profile views by companies, with ``viewed_id`` parsed from the path (null if invalid)."""
    path = col("path")
    viewed_id = get(regexp_extract_all(path, lit(PROFILE_PATH_PATTERN), 1), 0).try_cast(
        "bigint"
    )
    return page_views.filter(
        isnotnull("company_id") & path.startswith("/executives/")
    ).withColumn("viewed_id", viewed_id)


def summarize_daily_traffic(page_views: DataFrame) -> DataFrame:
    """Count views, profile views, visiting companies and views per device type for each day with traffic."""
    # Reduce paths and user agents to flags before deduplicating, so only a few bytes per row are shuffled.
    views = page_views.select(
        "id",
        to_calendar_date("created_at").alias("period"),
        "company_id",
        col("path").rlike(PROFILE_PATH_PATTERN).alias("is_profile"),
        classify_device().alias("device"),
    ).distinct()
    return views.groupBy("period").agg(
        count("*").alias("total_views"),
        count_if("is_profile").alias("profile_views"),
        count_distinct("company_id").alias("company_visitors"),
        *(
            count_if(col("device") == device).alias(f"{device}_views")
            for device in DEVICES
        ),
    )


def rank_profiles_by_views(page_views: DataFrame, executives: DataFrame) -> DataFrame:
    """Rank executives by profile views from companies, omitting those with none."""
    views = (
        filter_company_profile_views(page_views)
        .select("id", "viewed_id", "company_id")
        .distinct()
    )
    counts = views.groupBy("viewed_id").agg(
        count("*").alias("view_count"), count_distinct("company_id").alias("companies")
    )
    matched = counts.join(
        executives.select(col("id").alias("viewed_id")), "viewed_id", "left_semi"
    )
    return rank_by_count(materialize(matched), "view_count", "demand_rank")


def estimate_distinct_visitors(page_views: DataFrame) -> DataFrame:
    """Estimate distinct visitors per month, and merge the monthly HLL sketches into an ``ALL`` row."""
    sketches = [
        distinct_sketch(column).alias(name) for name, column in _VISITOR_COLUMNS.items()
    ]
    monthly_sketches = page_views.groupBy(
        month_of(col("created_at")).alias("month")
    ).agg(*sketches)
    overall_sketches = monthly_sketches.agg(
        lit("ALL").alias("period"),
        *(hll_union_agg(name).alias(name) for name in _VISITOR_COLUMNS),
    )
    labelled_sketches = monthly_sketches.select(
        left(col("month").cast("string"), lit(7)).alias("period"), *_VISITOR_COLUMNS
    )
    estimates = [hll_sketch_estimate(name).alias(name) for name in _VISITOR_COLUMNS]
    return labelled_sketches.unionByName(overall_sketches).select("period", *estimates)
