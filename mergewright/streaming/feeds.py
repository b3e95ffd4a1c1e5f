"""Streaming sources for incoming Parquet files."""

import json
import re
import uuid
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from mergewright.errors import LoadRejectedError
from mergewright.sources.files import Folder
from mergewright.sources.schemas import TABLES
from mergewright.sources.tables import read_table
from mergewright.sources.target import Target

_MAX_ROWS_PER_FILE = 2_000_000
_MAX_FILES_PER_BATCH = 10_000

# Manifest in each staged delivery, listing the source files it was built from.
_INGESTED_MANIFEST = "_taken.json"


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream a marketplace table's files as they arrive in `folder`, using its declared schema."""
    return (
        spark.readStream.schema(TABLES[table].columns)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def read_backfill_stream(
    data_dir: str, table: str, batches: int, target: Target
) -> DataFrame:
    """Stream a stored table in roughly `batches` micro-batches, or more if it is very large.

    Later runs only pick up new files. The data is always split into files in a staging folder under `target`,
    because a checkpoint needs a stable source path, a published table's folders change between releases,
    and a file cannot span micro-batches.
    """
    spark = target.spark
    staging_dir = Folder(target.spark, f"{target.root}/feeds/{table}")
    _stage_new_files(spark, staging_dir, data_dir, table, batches)
    file_count = len(staging_dir.names("delivery-*/*.parquet"))
    files_per_batch = min(max(ceil(file_count / batches), 1), _MAX_FILES_PER_BATCH)
    return read_file_stream(
        spark, f"{staging_dir.path}/delivery-*", table, files_per_batch
    )


def _stage_new_files(
    spark: SparkSession, staging_dir: Folder, data_dir: str, table: str, min_files: int
) -> None:
    """Stage new source files, aiming for at least `min_files`. Data and manifest are committed atomically."""
    deliveries = staging_dir.names("delivery-*")
    ingested = {
        path
        for name in deliveries
        for path in json.loads(staging_dir.read_text(f"{name}/{_INGESTED_MANIFEST}"))
    }
    # Record paths relative to the table name so the data folder can be moved.
    source_files = {
        re.split(f"/{table}[./]", path)[-1]: path
        for path in read_table(spark, data_dir, table).inputFiles()
    }
    if ingested - source_files.keys() and Target(spark, data_dir).current().number:
        raise LoadRejectedError(
            f"{table} has been rewritten, so its rows would be streamed twice; use a new target"
        )
    new_files = {
        rel_path: path
        for rel_path, path in source_files.items()
        if rel_path not in ingested
    }
    if deliveries and not new_files:
        return
    df = spark.read.schema(TABLES[table].columns).parquet(*new_files.values())
    temp_name = f"pending-{uuid.uuid4().hex}"
    rows_per_file = min(ceil(df.count() / min_files), _MAX_ROWS_PER_FILE)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        f"{staging_dir.path}/{temp_name}"
    )
    staging_dir.create_text(
        f"{temp_name}/{_INGESTED_MANIFEST}", json.dumps(sorted(new_files))
    )
    staging_dir.rename(temp_name, f"delivery-{len(deliveries):09}")
