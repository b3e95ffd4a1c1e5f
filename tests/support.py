"""Helpers for building small tables and comparing results."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from mergewright.sources.literals import create_small_dataframe
from mergewright.sources.schemas import TABLES

# Disable automatic broadcast joins and AQE partition coalescing so small tables are planned like large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of the named marketplace table.

    Omitted columns are null. Dates and decimals may be given as strings.
    """
    rows, schema = list(rows), to_arrow_schema(TABLES[name].schema)
    assert all(row.keys() <= set(schema.names) for row in rows)

    def build_column(field: pa.Field) -> pa.Array:
        values = [row.get(field.name) for row in rows]
        if pa.types.is_temporal(field.type) or pa.types.is_decimal(field.type):
            return pa.array(
                [None if value is None else str(value) for value in values], pa.string()
            ).cast(field.type)
        return pa.array(values, field.type)

    return pa.Table.from_arrays(
        [build_column(field) for field in schema], schema=schema
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name].schema)


def evaluate(
    spark: SparkSession,
    column_fn: Callable[..., Column],
    values: Iterable,
    types: str = "string",
) -> list:
    """Apply a column function to each value and collect the results.

    If `types` lists multiple types separated by ``;``, each value is a tuple of arguments.
    """
    column_types = {
        f"argument{index}": data_type
        for index, data_type in enumerate(types.split(";"))
    }
    rows = [value if len(column_types) > 1 else (value,) for value in values]
    input_df = create_small_dataframe(
        spark, rows, ", ".join(map(" ".join, column_types.items()))
    )
    return [
        row[0] for row in input_df.select(column_fn(*map(col, column_types))).collect()
    ]


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write each table to `data_dir` as a Parquet file and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def collect_row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples.

    Arrays and structs become tuples, and doubles are rounded to nine decimal places.
    """
    return Counter(
        map(_normalize_value, (df.select(*columns) if columns else df).collect())
    )


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    assert collect_row_multiset(df) == Counter(map(_normalize_value, expected))


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that `df` has the same schema and rows as the result of running `sql` in DuckDB."""
    expected = run_sql(sql, data_dir)
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    actual_rows, expected_rows = (
        Counter(map(_normalize_value, rows.to_pylist()))
        for rows in (df.toArrow(), expected)
    )
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], []), "unexpected and missing rows"


def physical_plan(rows: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as buffer:
        rows.explain(mode)
    return buffer.getvalue()


def _normalize_value(value):
    if isinstance(value, Mapping):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return round(value, 9) if value == value else "NaN"
    return value
