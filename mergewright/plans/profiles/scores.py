"""Score profiles on completeness and attractiveness to companies."""

from datetime import date, timedelta
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    datediff,
    least,
    lit,
    trim,
    when,
    zeroifnull,
)

from mergewright.functions.dates import to_calendar_date, in_date_range
from mergewright.functions.text import is_non_empty, split_list, strip_tags, words
from mergewright.plans.engagement.traffic import filter_company_profile_views
from mergewright.plans.profiles.views import has_vector
from mergewright.sources.target import Target

INTEREST_WINDOW = timedelta(days=180)
INTEREST_HALF_LIFE_DAYS = 30
# Interest level at which attractiveness is 5 out of 10. One unit is one company viewing the profile today.
INTEREST_MIDPOINT = 2.0

_SNAPSHOTS_TABLE = "profile_score_snapshots"


def quality_score(executives: DataFrame) -> Column:
    """Score profile completeness from 0 to 100, giving proportional credit for partially filled fields."""

    def score_field(max_points: int, amount: Column, cap: int = 1) -> Column:
        return least(coalesce(amount.cast("int"), lit(0)), lit(cap)) * (
            max_points / cap
        )

    def count_words(html_col: str) -> Column:
        return array_size(words(strip_tags(col(html_col))))

    field_scores = [
        score_field(5, is_non_empty(trim("name"))),
        score_field(5, is_non_empty(trim("document"))),
        score_field(10, is_non_empty(trim("chair"))),
        score_field(10, is_non_empty(trim("job_title"))),
        score_field(10, has_vector(executives)),
        score_field(10, array_size(split_list(col("industries_experience"))), cap=2),
        score_field(10, array_size(split_list(col("main_companies"))), cap=2),
        score_field(30, count_words("resume_experience"), cap=50),
        score_field(10, count_words("important_cases"), cap=10),
    ]
    return reduce(add, field_scores).cast("decimal(5,2)")


def compute_profile_scores(
    executives: DataFrame, page_views: DataFrame, as_of: date
) -> DataFrame:
    """Compute and classify the quality and attractiveness scores of each profile.

    Attractiveness starts at 0 and asymptotically approaches 10. Only each company's latest view counts, with
    exponential time decay, so a single visitor cannot inflate the score.
    """
    views = filter_company_profile_views(
        page_views.filter(in_date_range("created_at", as_of - INTEREST_WINDOW, as_of))
    )
    latest_views = views.groupBy("viewed_id", "company_id").agg(
        F.max(to_calendar_date("created_at")).alias("day")
    )
    decay_weight = F.pow(0.5, datediff(lit(as_of), "day") / INTEREST_HALF_LIFE_DAYS)
    interest_df = latest_views.groupBy(col("viewed_id").alias("id")).agg(
        F.sum(decay_weight).alias("interest")
    )

    interest = zeroifnull("interest")
    quality = quality_score(executives).alias("quality_score")
    scored = executives.select("id", quality).join(interest_df, "id", "left")
    scored = scored.withColumn(
        "attractiveness_score",
        F.round(10 * interest / (interest + INTEREST_MIDPOINT), 4),
    )
    quality = col("quality_score")
    attractiveness = col("attractiveness_score")
    return scored.select(
        lit(as_of).alias("snapshot_date"),
        col("id").alias("exec_id"),
        quality,
        when(quality >= 80, "complete")
        .when(quality >= 50, "partial")
        .otherwise("thin")
        .alias("quality_class"),
        attractiveness,
        when(attractiveness >= 5, "sought")
        .when(attractiveness > 0, "seen")
        .otherwise("unseen")
        .alias("attractiveness_class"),
    )


def upsert_snapshot(scores: DataFrame, as_of: date, target: Target) -> DataFrame:
    """Insert or overwrite only the snapshot for `as_of`, and return all stored snapshots."""
    draft = target.draft()
    draft.replace_period(_SNAPSHOTS_TABLE, scores, as_of)
    return draft.publish().read(_SNAPSHOTS_TABLE)
