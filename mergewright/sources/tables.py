"""Read tables from a data folder: one ``<table>.parquet`` file or directory each, or a published target."""

import logging
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mergewright.errors import MergewrightError
from mergewright.functions.dates import timestamp_ntz_literal
from mergewright.sources.files import Folder
from mergewright.sources.keyed_table import get_staging_table_name
from mergewright.sources.schemas import TABLES
from mergewright.sources.target import Target, part_of

log = logging.getLogger(__name__)

# Table property marking a published table as partitioned by the date of ``created_at``.
BY_CREATION_DAY = "by_creation_day"

_SUFFIX = ".parquet"


def get_table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}{_SUFFIX}"


def table_names(spark: SparkSession, data_dir: str) -> list[str]:
    """List the names of all ``<table>.parquet`` entries in the folder, including undeclared tables."""
    return [
        name.removesuffix(_SUFFIX)
        for name in Folder(spark, data_dir).names(f"*{_SUFFIX}")
    ]


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read marketplace tables with their declared schemas. For a target, all come from the same release."""
    release = Target(spark, data_dir).current()
    if not release.number:
        return {
            name: spark.read.schema(TABLES[name].columns).parquet(
                get_table_path(data_dir, name)
            )
            for name in names
        }
    if missing_tables := sorted(set(names) - release.tables.keys()):
        raise MergewrightError(
            f"{data_dir} has not published {', '.join(missing_tables)}"
        )
    if stale_tables := [
        name for name in names if get_staging_table_name(name) in release.tables
    ]:
        log.warning(
            "reading %s without the changes that a stream has yet to settle",
            ", ".join(stale_tables),
        )
    return {name: release.read(name) for name in names}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_tables(spark, data_dir, name)[name]


def read_date_range(
    spark: SparkSession, data_dir: str, name: str, start: date, end: date
) -> DataFrame:
    """Read rows created from `start` to `end` inclusive, pruning partitions if partitioned by day."""
    release = Target(spark, data_dir).current()
    if name in release.tables and release.tables[name].properties.get(BY_CREATION_DAY):
        df = release.scan(
            name,
            [
                path
                for path in release.tables[name].folders
                if start <= part_of(path) <= end
            ],
        )
    else:
        df = read_table(spark, data_dir, name)
    return df.filter(
        col("created_at").between(
            timestamp_ntz_literal(start),
            timestamp_ntz_literal(datetime.combine(end, time.max)),
        )
    )
