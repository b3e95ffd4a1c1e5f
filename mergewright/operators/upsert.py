"""Upserts, surrogate keys and slowly changing dimension (SCD Type 2) history."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from mergewright.functions.dates import timestamp_ntz_literal
from mergewright.operators.ordering import (
    SortOrder,
    get_top_row_per_key,
    with_row_number,
)
from mergewright.operators.skew import salted_join
from mergewright.operators.stacking import union_all


@dataclass(frozen=True)
class Upsert:
    """Rules for merging changes into one row per key, like a series of ``INSERT ... ON CONFLICT DO UPDATE``.

    `on_insert` columns keep the first change's values and `on_update` columns take the last change's, including
    nulls; `counter` counts the changes. Changes are ordered by `order`, whose values are stored in each row, so
    the result is independent of batching and arrival order.
    """

    key: Sequence[str]
    order: Sequence[str]
    on_insert: Sequence[str]
    on_update: Sequence[str]
    counter: str

    def summarize(self, changes_df: DataFrame) -> DataFrame:
        """Return the result of upserting `changes_df` into an empty table."""
        sort_key = struct(*self.order)
        return self.combine(
            changes_df.withColumns(
                {self.counter: lit(1), "_first": sort_key, "_last": sort_key}
            )
        )

    def combine(self, summaries_df: DataFrame) -> DataFrame:
        """Merge a union of summaries, such as a stored table and a new batch, into one row per key."""
        merged_df = summaries_df.groupBy(*self.key).agg(
            F.min(struct("_first", *self.on_insert)).alias("first"),
            F.max(struct("_last", *self.on_update)).alias("last"),
            F.sum(self.counter).alias(self.counter),
        )
        return merged_df.select(*self.key, "first.*", "last.*", self.counter)


def get_next_key(df: DataFrame, key: str) -> int:
    """Return the maximum key plus 1, or 1 for an empty table. Gaps are never reused."""
    return df.agg(coalesce(F.max(key), lit(0))).first()[0] + 1


def assign_surrogate_keys(
    df: DataFrame, key: str, start_key: int, order_by: SortOrder
) -> DataFrame:
    """Assign consecutive surrogate keys starting at `start_key`, ordered by `order_by`."""
    return with_row_number(df, order_by, key, start=start_key)


def get_current_versions(history_df: DataFrame, key: str) -> DataFrame:
    """Return the active row and the count of active rows for each key.

    If several rows are active, select the one with the highest ``version``, then the highest ``id``.
    """
    active_df = history_df.filter("is_active")
    return get_top_row_per_key(
        active_df, [key], ["version", "id"], count("*").alias("active_rows")
    )


def apply_scd2_changes(
    history_df: DataFrame, changes_df: DataFrame, key: str, now: datetime
) -> DataFrame:
    """Expire the active rows of changed keys and append each change as its key's only active version.

    `history_df` must have ``id``, ``version``, ``is_active`` and ``updated_at``; `changes_df` must have one row
    per key. Returns the full history, with each row's ``action`` set to ``kept``, ``retired`` or ``added``.
    Columns missing from `changes_df` are carried forward from the key's current version, or from its latest
    version if none is active.
    """
    should_expire = col("is_active") & col("_changed")
    changed_keys_df = changes_df.select(key, lit(True).alias("_changed"))
    existing_df = salted_join(
        history_df, changed_keys_df, [key], "left", spread_by=["id"]
    ).withColumns(
        {
            "action": when(should_expire, "retired").otherwise("kept"),
            "is_active": when(should_expire, False).otherwise(col("is_active")),
            "updated_at": when(should_expire, timestamp_ntz_literal(now)).otherwise(
                col("updated_at")
            ),
        }
    )
    inherited_cols = [
        name
        for name in history_df.columns
        if name not in (*changes_df.columns, "id", "version")
    ]
    active_first_order = [col("is_active").eqNullSafe(True), "version", "id"]
    latest_df = get_top_row_per_key(
        history_df, [key], active_first_order, F.max("version").alias("_highest")
    )
    latest_df = latest_df.select(key, col("_highest").alias("version"), *inherited_cols)
    keyed_changes_df = assign_surrogate_keys(
        changes_df, "id", get_next_key(history_df, "id"), [key]
    )
    new_versions_df = keyed_changes_df.join(latest_df, key, "left").withColumns(
        {
            "action": lit("added"),
            "version": coalesce("version", lit(0)) + 1,
            "is_active": lit(True),
            "updated_at": timestamp_ntz_literal(now),
        }
    )
    return union_all([existing_df, new_versions_df]).select(
        *dict.fromkeys([*history_df.columns, "action"])
    )
