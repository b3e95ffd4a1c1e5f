"""Filters and projections of the master profiles, used by other jobs and the migrated service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnotnull, trim

from mergewright.functions.text import split_list, collapse_whitespace, strip_tags
from mergewright.functions.vectors import is_valid_vector
from mergewright.sources.schemas import get_embedding_dimensions

# Variants of the active status value used across the two services.
ACTIVE_STATUSES = ("active", "ativo", "Active", "ACTIVE")


def is_active() -> Column:
    return isnotnull("status") & col("status").isin(*ACTIVE_STATUSES)


def filter_available(executives: DataFrame) -> DataFrame:
    """Return executives eligible as candidates: active, with ``is_deleted`` false rather than true or null."""
    return executives.filter(is_active() & ~col("is_deleted"))


def has_vector(df: DataFrame) -> Column:
    """Check that ``embedding`` is a valid non-zero vector with the session's configured dimensions."""
    return is_valid_vector(col("embedding"), get_embedding_dimensions(df.sparkSession))


def filter_valid_vectors(executives: DataFrame) -> DataFrame:
    """Return executives with a valid ``embedding``, renaming that column to ``vector``."""
    return executives.filter(has_vector(executives)).withColumnRenamed(
        "embedding", "vector"
    )


def searchable_text() -> Column:
    """Concatenate the resume, job title and cases into a single string without markup."""
    return concat_ws(
        " ",
        strip_tags(col("resume_experience")),
        "job_title",
        strip_tags(col("important_cases")),
    )


def normalize_executives(
    executives: DataFrame, *, active_only: bool = False
) -> DataFrame:
    """Convert profiles to the migrated service's schema: string keys, array columns and plain text."""
    return (executives.filter(is_active()) if active_only else executives).select(
        col("id").cast("string"),
        split_list(col("industries_experience")).alias("industries"),
        split_list(col("main_companies")).alias("companies"),
        trim(collapse_whitespace(strip_tags(col("resume_experience")))).alias(
            "resume_text"
        ),
        is_active().alias("is_active"),
    )
