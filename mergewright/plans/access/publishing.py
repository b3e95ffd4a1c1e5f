"""Publish table copies that contain only allowlisted columns."""

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergewright.errors import LoadRejectedError
from mergewright.operators.conform import compare_columns, require_allowed_columns
from mergewright.session import map_concurrently
from mergewright.sources.files import Folder
from mergewright.sources.literals import create_small_dataframe
from mergewright.sources.target import DraftRelease, Target

log = logging.getLogger(__name__)

_REPORT_SCHEMA = "table_name string, column_name string, outcome string, row_count bigint, filled_count bigint"


def publish_allowed(
    tables: Mapping[str, DataFrame],
    allowlist: Mapping[str, Collection[str]],
    target: Target,
) -> DataFrame:
    """Overwrite `target` with the allowlisted columns and report each column as published, missing or withheld.

    Anything not on the allowlist is withheld, so new tables and columns never leak by default, and those
    removed from the list are dropped from the next release. Earlier copies are then restricted to the
    target's owner but not deleted. On storage without permissions, expire the logged folders.
    """
    draft = target.draft()
    if draft.tables and not draft.properties.get("holds_allowed_copies"):
        raise LoadRejectedError(
            f"{target.root} holds other tables; the copies need a target of their own"
        )
    draft.properties["holds_allowed_copies"] = True
    draft.tables.clear()

    def publish_table(table_name: str) -> list[tuple]:
        source_columns = tables[table_name].columns if table_name in tables else []
        allowed_columns = allowlist.get(table_name, ())
        withheld, missing = compare_columns(source_columns, allowed_columns)
        if missing:
            log.warning("%s lacks the allowed columns %s", table_name, missing)
        report = [(table_name, column, "withheld", None, None) for column in withheld]
        report += [(table_name, column, "missing", None, None) for column in missing]
        if published := [
            column for column in source_columns if column in allowed_columns
        ]:
            row_count, *non_null_counts = _write_and_count(
                draft,
                table_name,
                tables[table_name].select(*published),
                allowed_columns,
            )
            report += [
                (table_name, column, "published", row_count, count)
                for column, count in zip(published, non_null_counts, strict=True)
            ]
        return report

    reports = map_concurrently(
        target.spark, publish_table, dict.fromkeys([*tables, *allowlist])
    )
    draft.publish()
    for folder in target.unused_folders():
        Folder(target.spark, folder).close_to_others()
        log.info("withdrew %s", folder)
    return create_small_dataframe(
        target.spark, (row for report in reports for row in report), _REPORT_SCHEMA
    )


def _write_and_count(
    draft: DraftRelease,
    table_name: str,
    df: DataFrame,
    allowed_columns: Collection[str],
) -> tuple[int, ...]:
    """Write a table, read the files back to validate its columns, and return its row and non-null counts."""
    draft.write(table_name, df)
    written_df = require_allowed_columns(
        draft.spark.read.parquet(*draft.tables[table_name].folders), allowed_columns
    )
    return tuple(
        written_df.agg(F.count("*"), *map(F.count, written_df.columns)).first()
    )
