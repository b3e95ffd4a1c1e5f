"""Conform DataFrames to a table's declared schema, and validate output columns against an allowlist."""

import logging
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructField

from mergewright.errors import ColumnLeakError, LoadRejectedError
from mergewright.sources.schemas import TableSpec

log = logging.getLogger(__name__)


class ColumnDifference(NamedTuple):
    """Sorted column names found on one side only. Source-only columns are schema drift: a load would lose them."""

    source_only: list[str]
    target_only: list[str]


def compare_columns(
    source: Collection[str], target: Collection[str]
) -> ColumnDifference:
    """Compare column names case-sensitively, unlike Spark's default name resolution."""
    return ColumnDifference(
        sorted(set(source) - set(target)), sorted(set(target) - set(source))
    )


def conform(df: DataFrame, spec: TableSpec, *, allow_drift: bool = False) -> DataFrame:
    """Conform `df` to the columns, column order and types of `spec`.

    Target-only columns are filled with their defaults; nulls in shared columns are preserved. Source-only
    columns raise `LoadRejectedError`, or are dropped with a warning if `allow_drift` is set.
    """
    schema = spec.schema
    source_only, target_only = compare_columns(df.columns, schema.names)
    if source_only and not allow_drift:
        raise LoadRejectedError(
            f"{spec.name}: the target lacks the source columns {source_only}"
        )
    if source_only:
        log.warning("%s: dropping the source-only columns %s", spec.name, source_only)
    if target_only:
        log.info(
            "%s: filling the target-only columns %s with their defaults",
            spec.name,
            target_only,
        )

    source_types = {field.name: field.dataType for field in df.schema}

    def conform_column(field: StructField) -> Column:
        if field.name in target_only:
            return _default_value(spec, field).alias(field.name)
        source_column = col(f"`{field.name}`")
        return (
            source_column
            if source_types[field.name] == field.dataType
            else source_column.cast(field.dataType)
        )

    # Renaming by position keeps a dropped column from shadowing one that differs only in case.
    renamed_df = df.toDF(
        *(f"_dropped_{name}" if name in source_only else name for name in df.columns)
    )
    return renamed_df.select(*map(conform_column, schema))


def add_missing_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Append the columns of `spec` that are missing from `df`, filled with their defaults."""
    existing_columns = set(df.columns)
    return df.withColumns(
        {
            field.name: _default_value(spec, field)
            for field in spec.schema
            if field.name not in existing_columns
        }
    )


def require_allowed_columns(
    df: DataFrame, allowed_columns: Collection[str]
) -> DataFrame:
    """Return `df` unchanged, or raise `ColumnLeakError` if it has a column outside `allowed_columns`."""
    if extra_columns := compare_columns(df.columns, allowed_columns).source_only:
        raise ColumnLeakError(f"columns that must not be published: {extra_columns}")
    return df


def _default_value(spec: TableSpec, field: StructField) -> Column:
    default = spec.defaults.get(field.name)
    return (
        expr(default["sql"]) if isinstance(default, Mapping) else lit(default)
    ).cast(field.dataType)
