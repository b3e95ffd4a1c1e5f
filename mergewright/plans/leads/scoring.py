"""Lead scoring rules: six components worth up to 100 points in total, computed per deal row."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    length,
    lower,
    regexp_replace,
    when,
)

from mergewright.functions.json import array_length
from mergewright.functions.numbers import rounded_ratio, sum_or_zero
from mergewright.functions.text import is_non_empty
from mergewright.operators.conform import add_missing_columns
from mergewright.operators.merge import update_from
from mergewright.plans.merging.masters import DEAL_MERGE

# Free and consumer email providers.
PERSONAL_EMAIL_PROVIDERS = (
    "gmail googlemail hotmail yahoo outlook live icloud msn aol protonmail "
    "uol bol terra ig r7 globo zipmail oi.com superig ibest"
).split()

# Words in the default titles that the CRM assigns to unnamed deals.
PLACEHOLDER_TITLE_WORDS = ("negócio", "negocio", "lead")

SCORE_PARTS = (
    "org_points",
    "contact_points",
    "email_points",
    "phone_points",
    "activity_points",
    "title_points",
)


def classify_email(email: Column) -> Column:
    """Classify an email as ``none``, ``personal`` (known provider) or ``corporate``, without validating it."""
    is_personal = lower(email).rlike(
        rf"@(?:{'|'.join(map(re.escape, PERSONAL_EMAIL_PROVIDERS))})\."
    )
    return (
        when(~is_non_empty(email), "none")
        .when(is_personal, "personal")
        .otherwise("corporate")
    )


def is_valid_phone(phone: Column) -> Column:
    """Check for a Brazilian phone number: 10 or 11 digits, excluding a leading country code."""
    digits = regexp_replace(phone, r"\A\+?55|[^0-9]", "")
    return phone.isNotNull() & length(digits).isin(10, 11)


def with_contact_classes(deals: DataFrame) -> DataFrame:
    """Add ``email_type`` and ``phone_valid``."""
    return deals.withColumns(
        {
            "email_type": classify_email(col("person_email")),
            "phone_valid": is_valid_phone(col("person_phone")),
        }
    )


def with_scores(deals: DataFrame) -> DataFrame:
    """Add the contact classifications, ``notes_count``, the six components and their sum as ``score``."""

    def points_if(condition: Column, points: int) -> Column:
        return when(condition, points).otherwise(0)

    email_type = col("email_type")
    phone_valid = col("phone_valid")
    components = {
        "org_points": points_if(is_non_empty(col("org_name")), 15),
        "contact_points": points_if(is_non_empty(col("person_name")), 15),
        "email_points": when(email_type == "corporate", 40)
        .when(email_type == "personal", 20)
        .otherwise(points_if(phone_valid, 15)),
        "phone_points": points_if(phone_valid, 10),
        "activity_points": points_if(
            (col("activities_count") > 0) | (col("notes_count") > 0), 10
        ),
        "title_points": points_if(
            ~lower("title").rlike("|".join(PLACEHOLDER_TITLE_WORDS)), 10
        ),
    }
    features_df = with_contact_classes(deals).withColumn(
        "notes_count", array_length(col("notes"))
    )
    return features_df.withColumns(components).withColumn(
        "score", expr(" + ".join(SCORE_PARTS))
    )


def aggregate_quality_by_campaign(
    deals: DataFrame, deal_versions: DataFrame
) -> DataFrame:
    """Merge in notes and campaign source, then aggregate mean score and won deals by channel and campaign."""
    merge_columns = ("notes", "utm_source")
    master_df = add_missing_columns(deals, DEAL_MERGE.owned)
    merged_df = update_from(
        master_df,
        DEAL_MERGE.winners(deal_versions, *merge_columns),
        DEAL_MERGE.key,
        merge_columns,
    )
    is_won = col("status") == "won"
    return (
        with_scores(merged_df)
        .groupBy("source_name", "utm_source")
        .agg(
            count("*").alias("deal_count"),
            rounded_ratio(F.sum("score"), count("*"), 5, 2).alias("avg_score"),
            count_if(is_won).alias("won_count"),
            sum_or_zero(when(is_won, col("amount"))).alias("won_amount"),
        )
    )
