"""Register published tables in the Spark catalog so the optimiser can use their statistics.

For plain Parquet files, Spark only knows the file size. For an analysed catalog table it also has the row
count and each column's null count, distinct count and min/max, which drive join reordering and join strategy
selection when ``spark.sql.cbo.enabled`` is set. The catalog tables are external: they reference a release's
folders without copying or owning the data.
"""

import hashlib
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import AtomicType, VariantType

from mergewright.errors import VerificationError
from mergewright.sources.schemas import TableSpec

# Partition column for multi-folder tables. Each folder is registered as one numbered partition.
_FOLDER_COLUMN = "release_folder"


@dataclass(frozen=True)
class CatalogTable:
    """An external catalog table in `namespace`, backed by exactly the given `folders`."""

    spark: SparkSession
    namespace: str
    spec: TableSpec
    folders: Sequence[str]

    @property
    def view(self) -> str:
        """The name of the SQL view over the most recently analysed version of the table."""
        return f"`{self.namespace}`.{re.sub(r'[^A-Za-z0-9]', '_', self.spec.name)}"

    @property
    def name(self) -> str:
        """The versioned table name. Target folders are immutable, so their hash identifies the data."""
        version = hashlib.sha256(
            repr((self.spec.columns, list(self.folders))).encode()
        ).hexdigest()
        return f"{self.view}_{version[:16]}"

    def analyze(self, location: str) -> None:
        """Register the folders and compute their statistics in one scan. `location` must be an unused path.

        The table keeps a temporary name until its row count is verified, so readers never see partial data.
        """
        spark = self.spark
        columns = ", ".join(f"`{name}`" for name in self.spec.schema.names)
        expected_count = (
            spark.read.schema(self.spec.columns).parquet(*self.folders).count()
        )
        if not spark.catalog.tableExists(self.name):
            temp_name = f"{self.name}_{uuid.uuid4().hex[:8]}"
            self._register(temp_name, location)
            self._measure(temp_name, expected_count)
            spark.sql(f"ALTER TABLE {temp_name} RENAME TO {self.name}")
        elif self.row_count() != expected_count:
            # Folders outside the target are mutable and may contain new files.
            spark.catalog.refreshTable(self.name)
            self._measure(self.name, expected_count)
        spark.sql(
            f"CREATE OR REPLACE VIEW {self.view} AS SELECT {columns} FROM {self.name}"
        )

    def measurable_columns(self) -> list[str]:
        """Return the columns that support statistics: all except arrays, maps, structs and variants."""
        atomic_columns = (
            column
            for column in self.spec.schema
            if isinstance(column.dataType, AtomicType)
        )
        return [
            column.name
            for column in atomic_columns
            if not isinstance(column.dataType, VariantType)
        ]

    def read(self) -> DataFrame | None:
        """Read the table with its statistics, or return None if it is not in this session's catalog."""
        return (
            self.spark.table(self.name).drop(_FOLDER_COLUMN)
            if self.spark.catalog.tableExists(self.name)
            else None
        )

    def row_count(self) -> int:
        return _get_row_count(self.spark, self.name)

    def column_statistics(self, column: str) -> dict[str, str]:
        """Return a column's catalog statistics, such as ``num_nulls`` and ``distinct_count``, as strings."""
        return dict(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name} `{column}`").collect()
        )

    def _measure(self, name: str, expected_count: int) -> None:
        columns = ", ".join(f"`{column}`" for column in self.measurable_columns())
        self.spark.sql(
            f"ANALYZE TABLE {name} COMPUTE STATISTICS {columns and f'FOR COLUMNS {columns}'}"
        )
        if _get_row_count(self.spark, name) != expected_count:
            raise VerificationError(
                f"the catalog does not see all {expected_count} rows of {self.spec.name}"
            )

    def _register(self, name: str, location: str) -> None:
        columns = self.spec.schema.toDDL()
        if len(self.folders) == 1:
            self.spark.sql(
                f"CREATE TABLE {name} ({columns}) USING parquet LOCATION {_to_sql_literal(*self.folders)}"
            )
            return
        self.spark.sql(
            f"CREATE TABLE {name} ({columns}, {_FOLDER_COLUMN} int) USING parquet "
            f"PARTITIONED BY ({_FOLDER_COLUMN}) LOCATION {_to_sql_literal(location)}"
        )
        partition_clauses = [
            f"PARTITION ({_FOLDER_COLUMN} = {n}) LOCATION {_to_sql_literal(path)}"
            for n, path in enumerate(self.folders)
        ]
        if partition_clauses:
            self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(partition_clauses)}")


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION {_to_sql_literal(location)}"
    )


def _get_row_count(spark: SparkSession, table: str) -> int:
    metadata = {
        name: value
        for name, value, _ in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    }
    return int(re.search(r"(\d+) rows", metadata["Statistics"])[1])


def _to_sql_literal(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
