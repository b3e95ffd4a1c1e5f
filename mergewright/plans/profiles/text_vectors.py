"""Build bag-of-words vectors as a fallback for profiles with a missing or stale embedding."""

from math import log1p

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    explode,
    lit,
    lower,
    pmod,
    sort_array,
    transform,
)

from mergewright.functions.portuguese import fold_case_and_accents
from mergewright.functions.text import words
from mergewright.plans.profiles import views
from mergewright.sizing import estimate_heavy_task_count
from mergewright.workspace import materialize_with_count


def build_text_vectors(executives: DataFrame, dimensions: int) -> DataFrame:
    """Return the ``id`` and feature-hashed ``vector`` of each executive whose text has at least one token.

    Each distinct token is hashed into one of `dimensions` buckets. A bucket that occurs in m of the n
    profiles gets the IDF weight ln(1 + n / m). Only the per-bucket counts are collected to the driver.
    """
    repartitioned = executives.repartition(estimate_heavy_task_count(executives), "id")
    tokens = array_distinct(
        words(fold_case_and_accents(lower(views.searchable_text())))
    )
    buckets = array_distinct(
        transform(tokens, lambda token: pmod(F.hash(token), lit(dimensions)))
    )
    hashed = repartitioned.select(
        "id", explode(array(sort_array(buckets))).alias("slots")
    )
    profiles, profile_count = materialize_with_count(hashed.filter("size(slots) > 0"))

    doc_freqs = dict(
        profiles.select(explode("slots").alias("slot"))
        .groupBy("slot")
        .count()
        .collect()
    )
    weights_sql = ", ".join(
        f"{log1p(profile_count / doc_freqs.get(bucket, 1)):.6f}F"
        for bucket in range(dimensions)
    )
    # Build a dense vector by zero-filling the gap before each occupied bucket.
    runs_sql = f"""transform(slots, (slot, n) -> array_append(
        array_repeat(0F, slot - coalesce(get(slots, n - 1), -1) - 1), array({weights_sql})[slot]))"""
    trailing_zeros_sql = f"array_repeat(0F, {dimensions} - 1 - element_at(slots, -1))"
    return profiles.selectExpr(
        "id", f"concat(flatten({runs_sql}), {trailing_zeros_sql}) AS vector"
    )
