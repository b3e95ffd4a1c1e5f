"""Profile change history from the audit log. The raw diffs contain PII, which must not be exposed."""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    row_number,
    trim,
)

from mergewright.operators.conform import require_allowed_columns
from mergewright.operators.ordering import with_adjacent_rows
from mergewright.workspace import materialize

TRANSITION_COLUMNS = (
    "id",
    "item_type",
    "item_id",
    "event",
    "created_at",
    "whodunnit",
    "old_status",
    "new_status",
)
SAVE_COLUMNS = ("item_id", "event", "created_at")


def build_change_pattern(field: str) -> str:
    """Build a regex that captures a field's old and new values in a YAML diff. A bare ``-`` means null."""
    return rf"\n{re.escape(field)}:\n-(?: ([^\n]*))?\n-(?: ([^\n]*))?"


def extract_old_and_new_values(field: str) -> tuple[Column, Column]:
    """Extract old and new values of a field's first change in ``object_changes``; null if blank or absent."""
    old, new = (
        trim(regexp_extract("object_changes", build_change_pattern(field), group))
        for group in (1, 2)
    )
    return nullif(old, lit("")), nullif(new, lit(""))


def filter_profile_changes(audit_log: DataFrame) -> DataFrame:
    return audit_log.filter(col("item_type") == "Executive")


def extract_status_transitions(audit_log: DataFrame) -> DataFrame:
    """Extract profile status changes. Both statuses are null if the diff format is not recognised."""
    old, new = extract_old_and_new_values("status")
    status_changes = filter_profile_changes(audit_log).filter(
        col("object_changes").contains("\nstatus:\n")
    )
    transitions = status_changes.select(
        "id",
        "item_type",
        "item_id",
        "event",
        "created_at",
        "whodunnit",
        old.alias("old_status"),
        new.alias("new_status"),
    )
    return require_allowed_columns(transitions, TRANSITION_COLUMNS)


def get_top_transitions(transitions: DataFrame, limit: int) -> DataFrame:
    """Return the most frequent (old, new) status pairs, treating null as a distinct status."""
    sort_order = (
        desc("transitions"),
        asc_nulls_last("old_status"),
        asc_nulls_last("new_status"),
    )
    top_pairs = (
        transitions.groupBy("old_status", "new_status")
        .agg(count("*").alias("transitions"))
        .orderBy(*sort_order)
        .limit(limit)
    )
    return top_pairs.select(
        row_number().over(Window.orderBy(*sort_order)).alias("position"), "*"
    )


def build_status_periods(transitions: DataFrame) -> DataFrame:
    """Build a validity interval for each status.

    ``chain_broken`` flags transitions whose old status differs from the previous transition's new status.
    """
    valid_transitions = transitions.filter(
        "created_at IS NOT NULL AND coalesce(old_status, new_status) IS NOT NULL"
    )
    # Sorting scans its input twice, so materialize first to avoid reparsing the diffs.
    changes = materialize(
        valid_transitions.select(
            "id", "item_id", "created_at", "old_status", "new_status"
        )
    )
    return with_adjacent_rows(
        changes, ["item_id"], ["created_at", "id"], ["created_at", "new_status"]
    ).select(
        "id",
        col("item_id").alias("exec_id"),
        col("new_status").alias("status"),
        col("created_at").alias("valid_from"),
        col("next.created_at").alias("valid_to"),
        (
            isnotnull("previous")
            & ~col("previous.new_status").eqNullSafe(col("old_status"))
        ).alias("chain_broken"),
    )


def extract_profile_saves(audit_log: DataFrame) -> DataFrame:
    """Extract profile save events, excluding diffs and authors."""
    return filter_profile_changes(audit_log).select("item_id", "event", "created_at")


def count_saves_by_event(profile_saves: DataFrame) -> DataFrame:
    return profile_saves.groupBy("event").agg(
        count("*").alias("changes"),
        count_distinct("item_id").alias("executives"),
        F.min("created_at").alias("first_change"),
        F.max("created_at").alias("last_change"),
    )
