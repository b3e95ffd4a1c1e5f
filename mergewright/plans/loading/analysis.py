"""Collect statistics on target tables for Spark's optimiser."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from mergewright.session import map_concurrently
from mergewright.sources.literals import create_small_dataframe
from mergewright.sources.spark_catalog import create_namespace
from mergewright.sources.target import CATALOG, DraftRelease, Release

_REPORT_SCHEMA = """table_name string, column_name string,
    row_count bigint, null_count bigint, distinct_estimate bigint"""


def analyze(draft: DraftRelease, table_names: Iterable[str], namespace: str) -> None:
    """Register and analyse the tables in the catalog under `namespace`. Unchanged tables are not rescanned.

    Once the draft is published, every job that reads the target uses these statistics for query planning.
    They persist for the lifetime of the catalog: the current session, or indefinitely with a metastore.
    """
    draft.properties[CATALOG] = namespace
    create_namespace(draft.spark, namespace, draft.new_location(namespace))
    map_concurrently(
        draft.spark,
        lambda name: draft.in_catalog(name).analyze(draft.new_location(name)),
        table_names,
    )


def read_planner_statistics(release: Release, table_names: Iterable[str]) -> DataFrame:
    """Read the optimiser statistics for each analysed column from the catalog, without scanning data."""
    rows = []
    for table in map(release.in_catalog, table_names):
        row_count = table.row_count()
        for column in table.measurable_columns():
            stats = table.column_statistics(column)
            rows.append(
                (
                    table.spec.name,
                    column,
                    row_count,
                    int(stats["num_nulls"]),
                    int(stats["distinct_count"]),
                )
            )
    return create_small_dataframe(release.spark, rows, _REPORT_SCHEMA)
