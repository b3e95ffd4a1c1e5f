"""Publish multiple Parquet tables atomically.

A run writes its tables to new folders under ``<root>/data``, then commits a small manifest under
``<root>/releases`` listing each table's folders. Readers use the latest manifest, so an interrupted
run has no visible effect. Files are never overwritten or deleted. A target is designed for a single
writer at a time.
"""

import json
import uuid
from collections import Counter
from collections.abc import Container, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from mergewright.errors import PublishConflictError
from mergewright.sources.files import Folder
from mergewright.sources.literals import create_small_dataframe
from mergewright.sources.schemas import TableSpec
from mergewright.sources.spark_catalog import CatalogTable
from mergewright.workspace import new_folder

# Maximum number of folders in a table or date partition before it is compacted into one.
MAX_FOLDERS = 64

# A table can be partitioned by date or bucket number. Each partition has its own folders.
PartitionValue = date | int

# Maximum number of run records per release. Older ones are dropped and their folders reported as unused.
MAX_RECORDS = 100

# Release property naming the Spark catalog namespace in which its tables are analysed.
CATALOG = "catalog"

_PARTITION_COLUMN = "table_part"
_RECORDS = "run-records"


@dataclass
class StoredTable:
    """A table's data locations and metadata."""

    spec: TableSpec
    folders: list[str] = field(default_factory=list)
    properties: dict[str, Any] = field(default_factory=dict)

    def to_json(self, root: str) -> dict:
        """Serialise to a manifest entry. Paths under `root` are made relative so the target can be moved."""
        return asdict(self) | {
            "folders": [path.removeprefix(f"{root}/") for path in self.folders]
        }

    @classmethod
    def from_json(cls, entry: dict, root: str) -> "StoredTable":
        folders = [
            f"{root}/{path}" if path.startswith("data/") else path
            for path in entry["folders"]
        ]
        return cls(TableSpec(**entry["spec"]), folders, entry["properties"])


@dataclass
class Release:
    """A snapshot of a target's tables, as published by one run. Release 0 is the empty target.

    `records` holds the run records, which describe the changes each run made. They are published with the
    tables but tracked separately, so jobs do not read or export them by accident.
    """

    spark: SparkSession
    root: str
    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)
    records: dict[str, StoredTable] = field(default_factory=dict)

    def read(
        self, name: str, partitions: Container[PartitionValue] | None = None
    ) -> DataFrame:
        """Read the given partitions, or the whole table with its catalog statistics if available."""
        if partitions is None and CATALOG in self.properties:
            if (catalog_df := self.in_catalog(name).read()) is not None:
                return catalog_df
        folders = self.tables[name].folders
        return self.scan(
            name,
            [
                path
                for path in folders
                if partitions is None or part_of(path) in partitions
            ],
        )

    def read_record(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.records[name].spec.columns).parquet(
            *self.records[name].folders
        )

    def in_catalog(self, name: str) -> CatalogTable:
        table = self.tables[name]
        folders = Folder(self.spark, self.root).absolute_paths(table.folders)
        return CatalogTable(self.spark, self.properties[CATALOG], table.spec, folders)

    def scan(self, name: str, folders: Sequence[str]) -> DataFrame:
        """Read the given folders using the table's schema."""
        columns = self.tables[name].spec.columns
        if not folders:
            return create_small_dataframe(self.spark, [], columns)
        return self.spark.read.schema(columns).parquet(*folders)


class DraftRelease(Release):
    """The next release, initialised from the current one and invisible to readers until published."""

    def new_folder(self, name: str) -> str:
        """Return a new data path in the target, unique even across retries of this release."""
        return f"{self.root}/data/{name}/{self.number}-{uuid.uuid4().hex[:12]}"

    def new_location(self, name: str) -> str:
        """Return a unique absolute location for a catalog table, required even though it holds no files."""
        return f"{Folder(self.spark, self.root).absolute_path()}/catalog/{name}-{uuid.uuid4().hex[:12]}"

    def keep_record(self, name: str, df: DataFrame, **properties: Any) -> DataFrame:
        """Write `df` as the latest run record and read it back."""
        path = self.new_folder(_RECORDS)
        df.write.parquet(path)
        self.records[name] = StoredTable(
            TableSpec(name, df.schema.toNullable().toDDL()), [path], properties
        )
        return self.read_record(name)

    def declare(self, spec: TableSpec, *folders: str) -> None:
        """Register a table, empty or backed by Parquet folders (absolute paths), without copying data."""
        self.tables[spec.name] = StoredTable(spec, list(folders))

    def write(self, name: str, df: DataFrame, part: Column | None = None) -> DataFrame:
        """Create or overwrite a table with `df` and read it back."""
        self._reset(name, df)
        return self.scan(name, self.append(name, df, part))

    def append(self, name: str, df: DataFrame, part: Column | None = None) -> list[str]:
        """Append `df` and return the new folders: one per value of `part`, or one if unpartitioned."""
        if name not in self.tables:
            self._reset(name, df)
        path = self.new_folder(name)
        if part is None:
            df.write.parquet(path)
            folders = [path]
        else:
            df.withColumn(_PARTITION_COLUMN, part).write.parquet(
                path, partitionBy=_PARTITION_COLUMN
            )
            folders = [
                f"{path}/{child}"
                for child in Folder(self.spark, path).names(f"{_PARTITION_COLUMN}=*")
            ]
        self.tables[name].folders.extend(folders)
        return folders

    def clear(self, name: str, partitions: Container[PartitionValue]) -> None:
        """Drop the given partitions from a table without deleting their files."""
        table = self.tables[name]
        table.folders = [
            path for path in table.folders if part_of(path) not in partitions
        ]

    def replace_period(self, name: str, df: DataFrame, partition_date: date) -> None:
        """Overwrite one partition of a date-partitioned table with `df`."""
        if name not in self.tables:
            self._reset(name, df)
        path = f"{self.new_folder(name)}/{_PARTITION_COLUMN}={partition_date}"
        df.write.parquet(path)
        self.clear(name, {partition_date})
        self.tables[name].folders.append(path)

    def compact(self, name: str) -> None:
        """Compact each date partition, or an unpartitioned table, that exceeds `MAX_FOLDERS` folders."""
        for partition_date, folder_count in Counter(
            map(part_of, self.tables[name].folders)
        ).items():
            if folder_count > MAX_FOLDERS and partition_date:
                self.replace_period(
                    name, self.read(name, {partition_date}), partition_date
                )
            elif folder_count > MAX_FOLDERS:
                self.write(name, self.read(name))

    def publish(self) -> Release:
        """Commit all changes atomically. Fail if another run has published since this draft was created."""
        tables = {
            name: table.to_json(self.root)
            for name, table in sorted(self.tables.items())
        }
        retained_records = dict(list(self.records.items())[-MAX_RECORDS:])
        records = {
            name: record.to_json(self.root) for name, record in retained_records.items()
        }
        manifest = {"tables": tables, "properties": self.properties, "records": records}
        releases = Folder(self.spark, f"{self.root}/releases")
        if not releases.create_text(
            f"{self.number:012}.json", json.dumps(manifest, indent=1)
        ):
            raise PublishConflictError(
                f"release {self.number} of {self.root} was published by another run"
            )
        return Release(
            self.spark,
            self.root,
            self.number,
            self.tables,
            self.properties,
            retained_records,
        )

    def _reset(self, name: str, df: DataFrame) -> None:
        """Create or truncate a table with the schema of `df`, preserving the rest of its spec."""
        columns = df.schema.toNullable().toDDL()
        existing = self.tables.get(name)
        self.declare(
            replace(existing.spec, columns=columns)
            if existing
            else TableSpec(name, columns)
        )


class Target:
    """A folder of published tables. `root` defaults to a new folder in the shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_folder(spark, "target")

    def current(self) -> Release:
        """Return the latest release. The snapshot stays readable and unchanged after later releases."""
        releases = Folder(self.spark, f"{self.root}/releases")
        manifest_name = releases.last_name("[0-9]*.json")
        if manifest_name is None:
            return Release(self.spark, self.root)
        manifest = json.loads(releases.read_text(manifest_name))
        tables, records = (
            {
                name: StoredTable.from_json(entry, self.root)
                for name, entry in manifest.get(kind, {}).items()
            }
            for kind in ("tables", "records")
        )
        release_number = int(manifest_name.removesuffix(".json"))
        return Release(
            self.spark,
            self.root,
            release_number,
            tables,
            manifest["properties"],
            records,
        )

    def draft(self) -> DraftRelease:
        base = self.current()
        return DraftRelease(
            self.spark,
            self.root,
            base.number + 1,
            base.tables,
            base.properties,
            base.records,
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite one table with `df`, publish the release and return the stored data."""
        draft = self.draft()
        stored_df = draft.write(name, df)
        draft.publish()
        return stored_df

    def unused_folders(self) -> list[str]:
        """List folders of overwritten, dropped or unpublished data, for a retention policy to expire."""
        release = self.current()
        stored_tables = (*release.tables.values(), *release.records.values())
        folders = [path for table in stored_tables for path in table.folders]
        referenced_folders = {
            path if part_of(path) is None else path.rpartition("/")[0]
            for path in folders
        }
        all_folders = [
            f"{self.root}/data/{name}/{attempt}"
            for name in Folder(self.spark, f"{self.root}/data").names("*")
            for attempt in Folder(self.spark, f"{self.root}/data/{name}").names("*")
        ]
        return [path for path in all_folders if path not in referenced_folders]


def part_of(folder: str) -> PartitionValue | None:
    """Parse the partition value (date or bucket) from a folder path, or return None if unpartitioned."""
    _, separator, value = folder.rpartition("/")[2].partition("=")
    if not separator:
        return None
    return int(value) if value.isdigit() else date.fromisoformat(value)
