"""Data quality jobs. Jobs that write output publish to `target_dir`, or to a new temporary target."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mergewright.operators.constraints import duplicate_keys, rule_violations
from mergewright.operators.statistics import (
    estimate_statistics,
    compute_exact_statistics,
    find_tables_without_statistics,
)
from mergewright.plans.loading.analysis import analyze, read_planner_statistics
from mergewright.plans.quality import integrity
from mergewright.plans.quality.rules import FOREIGN_KEYS, ROW_RULES, UNIQUE_KEYS
from mergewright.plans.results import fails_on
from mergewright.sources.files import Folder
from mergewright.sources.schemas import TABLES
from mergewright.sources.tables import read_tables, get_table_path
from mergewright.sources.target import Target

log = logging.getLogger(__name__)

AUDITED_TABLES = (
    "executives",
    "profile_sources",
    "deals",
    "deal_versions",
    "page_views",
    "parties",
)
ANALYZED_TABLES = ("page_views", "invoices", "ledger_entries", "parties")
JOIN_COLUMNS = {
    "page_views": ("exec_id", "company_id", "path"),
    "audit_log": ("item_id",),
    "invoices": ("customer_uuid", "contract_uuid"),
    "ledger_entries": ("party_uuid",),
}

_STATISTICS_TABLE = "column_statistics"


@fails_on("true")
def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate values of primary, composite and partial unique keys."""
    return duplicate_keys(
        read_tables(spark, data_dir, *{key.table for key in UNIQUE_KEYS}), UNIQUE_KEYS
    )


@fails_on("violations > 0")
def check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each not-null, value, range, length and cross-column rule."""
    return rule_violations(
        read_tables(spark, data_dir, *{rule.table for rule in ROW_RULES}), ROW_RULES
    )


@fails_on("true")
def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that violate a declared foreign key; any violation fails the check."""
    table_names = {name for key in FOREIGN_KEYS for name in (key.table, key.parent)}
    return integrity.check_foreign_keys(read_tables(spark, data_dir, *table_names)).rows


@fails_on("NOT passed")
def integrity_audit(
    spark: SparkSession, data_dir: str, *, exclude: Sequence[str] = ()
) -> DataFrame:
    """Audit a loaded target: fail on lagging key counters, warn on missing primary keys, and count orphan rows."""
    tables = read_tables(spark, data_dir, "db_catalog", *AUDITED_TABLES)
    catalog = tables.pop("db_catalog")
    return integrity.audit_integrity(catalog, tables, exclude=exclude)


def table_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = ANALYZED_TABLES,
    catalog: str | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Refresh the stored exact statistics for `tables` and warn about non-empty tables without statistics.

    If `catalog` is set, also run `analyze_tables` to compute statistics for Spark's optimizer.
    """
    if catalog:
        analyze_tables(
            spark, data_dir, tables=tables, catalog=catalog, target_dir=target_dir
        )
    loaded_tables = read_tables(spark, data_dir, *{*ANALYZED_TABLES, *tables})
    statistics = compute_exact_statistics(
        {name: loaded_tables[name] for name in tables}
    )
    draft = Target(spark, target_dir).draft()
    if _STATISTICS_TABLE in draft.tables:
        statistics = statistics.unionByName(
            draft.read(_STATISTICS_TABLE).filter(~col("table_name").isin(*tables))
        )
    stored_statistics = draft.write(_STATISTICS_TABLE, statistics)
    tables_without_statistics = sorted(
        find_tables_without_statistics(loaded_tables, stored_statistics)
    )
    draft.properties["tables_without_statistics"] = tables_without_statistics
    draft.publish()
    if tables_without_statistics:
        log.warning(
            "tables that have rows but no statistics: %s",
            ", ".join(tables_without_statistics),
        )
    return stored_statistics


def analyze_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = ANALYZED_TABLES,
    catalog: str = "mergewright",
    target_dir: str | None = None,
) -> DataFrame:
    """Compute and return Spark optimizer statistics for `tables`, for use by all later jobs that read them.

    If `data_dir` is a target, it is analyzed in place. If it is a plain data directory, tables missing from
    `target_dir` are first published there without copying data. Each table is exposed to SQL as a view in
    the `catalog` namespace.
    """
    is_target = Target(spark, data_dir).current().number > 0
    draft = Target(spark, data_dir if is_target else target_dir).draft()
    for name in read_tables(spark, data_dir, *tables).keys() - draft.tables.keys():
        draft.declare(
            TABLES[name], get_table_path(Folder(spark, data_dir).absolute_path(), name)
        )
    analyze(draft, tables, catalog)
    return read_planner_statistics(draft.publish(), tables)


def approx_column_statistics(
    spark: SparkSession, data_dir: str, *, target_dir: str | None = None
) -> DataFrame:
    """Store approximate distinct counts and most frequent values of the join keys to help detect skew."""
    estimates = estimate_statistics(
        read_tables(spark, data_dir, *JOIN_COLUMNS), JOIN_COLUMNS
    )
    return Target(spark, target_dir).replace("join_column_statistics", estimates)
