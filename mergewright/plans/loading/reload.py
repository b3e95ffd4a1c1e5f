"""Fully reload a table in a draft release and reconcile the written files against the source."""

import logging

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct

from mergewright.operators.conform import conform
from mergewright.operators.range_checksums import row_fingerprint, unmatched_rows
from mergewright.plans.results import TableOutcome
from mergewright.sizing import estimate_size_bytes
from mergewright.sources.schemas import TableSpec
from mergewright.sources.target import DraftRelease

log = logging.getLogger(__name__)

# Combining row hashes gives an order-independent checksum without a shuffle. Duplicate rows cancel out
# under XOR, so the high bits of each hash are also summed.
_CHECKSUM_EXPR = "array(bit_xor(_hash), sum(shiftright(_hash, 42))) AS checksum"


def reload_table(
    draft: DraftRelease,
    spec: TableSpec,
    source_df: DataFrame,
    *,
    allow_drift: bool = False,
) -> TableOutcome:
    """Copy and verify a table and store its statistics, scanning the source and the copy once each."""
    expected_df = conform(source_df, spec, allow_drift=allow_drift)
    observation = Observation()
    draft.declare(spec)
    observed_df = _with_row_hash(expected_df).observe(
        observation, expr(_CHECKSUM_EXPR), count("*").alias("rows")
    )
    written_df = draft.write(spec.name, observed_df.drop("_hash"))
    target_stats = record_statistics(draft, spec.name, expr(_CHECKSUM_EXPR))
    source_count = observation.get["rows"]
    mismatch_count = (
        0
        if target_stats.checksum == observation.get["checksum"]
        else _count_mismatched_rows(spec, expected_df, written_df)
    )
    outcome = TableOutcome(
        spec.name,
        source_count,
        source_count,
        source_count,
        target_stats.rows,
        mismatch_count,
    )
    log.info("reloaded %s", outcome)
    return outcome


def record_statistics(draft: DraftRelease, table_name: str, *aggregates: Column) -> Row:
    """Store ``row_count``, ``size_bytes``, ``null_counts`` and ``next_key`` as table properties.

    Additional `aggregates`, which may reference the row ``_hash``, are computed in the same pass and returned.
    """
    table = draft.tables[table_name]
    df = draft.read(table_name)
    null_counts_sql = ", ".join(
        f"count_if(`{column}` IS NULL)" for column in df.columns
    )
    max_key = F.max(table.spec.serial or lit(None)).alias("max_key")
    stats = (
        _with_row_hash(df)
        .agg(
            count("*").alias("rows"),
            expr(f"array({null_counts_sql}) AS nulls"),
            max_key,
            *aggregates,
        )
        .first()
    )
    table.properties.update(
        row_count=stats.rows,
        size_bytes=estimate_size_bytes(df),
        null_counts=dict(zip(df.columns, stats.nulls, strict=True)),
    )
    if table.spec.serial:
        table.properties["next_key"] = (stats.max_key or 0) + 1
    return stats


def _count_mismatched_rows(
    spec: TableSpec, expected_df: DataFrame, written_df: DataFrame
) -> int:
    """Count written rows with no match in the source, and log the affected key range."""
    key_columns = [spec.serial] if spec.serial else []
    key_bounds = (agg_fn(struct(*key_columns)) for agg_fn in (F.min, F.max))
    extra_count, min_key, max_key = (
        unmatched_rows(expected_df, written_df, key_columns)
        .agg(F.sum("extra_rows"), *key_bounds)
        .first()
    )
    if min_key:
        log.error(
            "%s differs from its source from %s %s to %s",
            spec.name,
            spec.serial,
            min_key[0],
            max_key[0],
        )
    return extra_count or 0


def _with_row_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("_hash", row_fingerprint(df.schema.fields))
