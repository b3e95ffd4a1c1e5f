"""Spark utilities shared by the corpus operators."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, inline, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mergewright.llm.arrays import Columns, slice_by_bytes, to_record_batch
from mergewright.session import spark_settings
from mergewright.sizing import get_shuffle_parallelism
from mergewright.sources.files import Folder
from mergewright.workspace import new_folder

# Bytes of text a task processes at a time. A longer text gets its own slice.
SLICE_BYTES = 2**19

_KEY_TYPE = "struct<id: long, text_hash: long>"
TEXT_KEY_SCHEMA = f"key {_KEY_TYPE}"

# Spark's default maximum number of buckets per table.
_MAX_TABLE_BUCKETS = 100_000

_COMPACT_STORAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def compact_storage(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable zstd compression and shuffle file cleanup after each write."""
    return spark_settings(spark, _COMPACT_STORAGE_CONF)


def get_bucket_count(spark: SparkSession) -> int:
    """Return the number of buckets that `materialize_bucketed` writes."""
    return min(get_shuffle_parallelism(spark), _MAX_TABLE_BUCKETS)


def materialize_bucketed(df: DataFrame, *keys: str) -> DataFrame:
    """Write `df` to the shared folder, bucketed so later joins and aggregations on `keys` avoid a shuffle."""
    spark = df.sparkSession
    # Spark reads bucketing metadata only from the catalog, so register a short-lived table.
    table_name = f"bucketed_{uuid.uuid4().hex}"
    with compact_storage(spark):
        writer = df.write.bucketBy(get_bucket_count(spark), *keys)
        writer.saveAsTable(table_name, "parquet", path=new_folder(spark, "bucketed"))
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@cache
def ship_library(spark: SparkSession) -> None:
    """Make this package importable by Python tasks, even if it is not installed on the executors."""
    package = Path(__file__).parents[1]
    if not package.is_dir():
        return  # Imported from an archive, which spark-submit has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package.rglob("*.py"):
            archive.write(source, source.relative_to(package.parent))
    folder, _, name = f"{new_folder(spark, package.name)}.zip".rpartition("/")
    Folder(spark, folder).create_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder}/{name}")


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def columns_except(
    names: Iterable[str], excluded: Iterable[str], struct_name: str | None = None
) -> list[Column]:
    """Return the columns, or fields of `struct_name`, whose names are not in `excluded`, ignoring case."""
    excluded_lower = {name.lower() for name in excluded}
    prefix = f"{struct_name}." if struct_name else ""
    return [
        col(f"{prefix}`{name.replace('`', '``')}`")
        for name in names
        if name.lower() not in excluded_lower
    ]


def add_columns_from_text(
    df: DataFrame,
    text: Column | str,
    compute: Callable[[pa.Array], Columns],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the `output_ddl` columns by applying `compute` to slices of texts. Only text is sent to Python."""
    ship_library(df.sparkSession)
    schema = ddl_to_arrow_schema(output_ddl)

    @arrow_udf(StructType.fromDDL(output_ddl))
    def compute_columns(texts: pa.Array) -> pa.Array:
        parts = [
            to_record_batch(compute(texts[part]), schema)
            for part in slice_by_bytes(texts, slice_bytes)
        ]
        return pa.concat_arrays([part.to_struct_array() for part in parts])

    # Wrap the UDF in a Spark generator so it runs once, even if a later filter uses its result.
    return df.select(
        *columns_except(df.columns, schema.names), inline(array(compute_columns(text)))
    )


def map_batches(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns | Iterator[Columns]],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
    slice_rows: int = 10_000,
) -> DataFrame:
    """Apply `compute` to each slice of `df`, producing any number of output rows.

    A slice holds `slice_bytes` of ``text``, or `slice_rows` rows if there is no such column.
    `compute` may yield the output for one slice in several batches.
    """
    ship_library(df.sparkSession)
    schema = ddl_to_arrow_schema(output_ddl)

    def iter_slices(batch: pa.RecordBatch) -> Iterable[slice]:
        if "text" in batch.schema.names:
            return slice_by_bytes(batch["text"], slice_bytes)
        return (
            slice(start, start + slice_rows)
            for start in range(0, len(batch), slice_rows)
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in iter_slices(batch):
                output = compute(batch[part])
                for new_rows in output if isinstance(output, Iterator) else [output]:
                    yield to_record_batch(new_rows, schema)

    return df.mapInArrow(process_batches, output_ddl)


def text_key(id_column: str) -> Column:
    """Build a null-safe join key, named ``key``, from the row's id and a hash of its text."""
    return struct(id_column, xxhash64("text")).cast(_KEY_TYPE).alias("key")


def join_results(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join `results`, which must be unique by ``key``, onto `df`. Unmatched rows get nulls."""
    result_columns = [name for name in results.columns if name != "key"]
    joined_df = df.select(struct("*").alias("row"), key).join(results, "key", "left")
    return joined_df.select(
        *columns_except(df.columns, result_columns, "row"), *result_columns
    )
