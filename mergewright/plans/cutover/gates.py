"""Cutover readiness checks. Each check is evaluated independently per ``db_id``."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    isnotnull,
    lit,
    size,
    sort_array,
    try_add,
    when,
)

from mergewright.operators.graph import compute_dependency_levels
from mergewright.operators.skew import salted_join, with_group_aggregates
from mergewright.operators.stacking import union_all
from mergewright.plans.cutover.catalog import counter_is_behind, is_object, max_key
from mergewright.plans.loading.manifest import BACKUP_ENDING, MIRROR_PREFIXES

SEED_MARKER = "106_step"

_TABLE = ["db_id", "table_name"]


def detect_schema_drift(catalog: DataFrame) -> DataFrame:
    """Find columns of manifest tables that exist only in the source (DRIFT) or only in the target (INFO)."""
    in_source = is_object("source", "table")
    in_target = is_object("target", "table")
    column_presence = (
        _with_table_name(
            catalog.filter((in_source | in_target) & isnotnull("column_name"))
        )
        .groupBy(*_TABLE, "column_name")
        .agg(
            bool_or(in_source).alias("in_source"), bool_or(in_target).alias("in_target")
        )
    )
    mismatches = column_presence.filter("in_source != in_target").select(
        *_TABLE,
        "column_name",
        when(col("in_source"), "DRIFT").otherwise("INFO").alias("status"),
    )
    return salted_join(
        mismatches,
        _get_manifest_tables(catalog),
        _TABLE,
        "left_semi",
        spread_by=["column_name"],
    )


def audit_manifest(catalog: DataFrame, *, allow_drift: bool = False) -> DataFrame:
    """Classify each source table and manifest load entry, and flag target tables with reserved names."""
    predicates = {
        "in_source": is_object("source", "table"),
        "in_target": is_object("target", "table"),
        "listed": is_object("manifest", "load"),
        "excluded": is_object("manifest", "exclude"),
    }
    entries = _with_table_name(catalog.filter(reduce(or_, predicates.values())))
    table_flags = entries.groupBy(*_TABLE).agg(
        *(bool_or(cond).alias(flag) for flag, cond in predicates.items())
    )
    in_source, in_target, listed, excluded = map(col, predicates)
    table_name = col("table_name")
    is_reserved = reduce(or_, map(table_name.startswith, MIRROR_PREFIXES), excluded)
    verdicts = table_flags.select(
        *_TABLE,
        when(~in_source, when(listed, "missing"))
        .when(listed, "loaded")
        .when(is_reserved, "excluded")
        .when(table_name.rlike(BACKUP_ENDING), "backup")
        .otherwise("undecided")
        .alias("source"),
        when(in_target & is_reserved, "reserved").alias("target"),
    ).unpivot(_TABLE, ["source", "target"], "area", "verdict")

    verdict = col("verdict")
    warning_verdicts = ["backup", "undecided"] if allow_drift else ["backup"]
    status = (
        when(verdict.isin("loaded", "excluded"), "OK")
        .when(verdict.isin(warning_verdicts), "WARN")
        .otherwise("ERROR")
    )
    return verdicts.filter(verdict.isNotNull()).select(
        "db_id", "area", "table_name", "verdict", status.alias("status")
    )


def find_blocked_tables(catalog: DataFrame) -> DataFrame:
    """Find manifest tables that cannot be truncated because a table outside the reload references them."""
    manifest_tables = _get_manifest_tables(catalog)
    external_refs = salted_join(
        _get_foreign_keys(catalog),
        manifest_tables,
        _TABLE,
        "left_anti",
        spread_by=["parent"],
    )
    return manifest_tables.join(
        external_refs.select("db_id", col("parent").alias("table_name")).distinct(),
        _TABLE,
        "left_semi",
    )


def compute_load_order(catalog: DataFrame) -> DataFrame:
    """Compute each manifest table's ``load_level`` (null if it depends on a cycle) and ``blocked`` flag."""
    manifest_tables = _get_manifest_tables(catalog)
    edges = (
        _get_foreign_keys(catalog)
        .filter("parent != table_name")
        .withColumnRenamed("table_name", "node")
    )
    for endpoint in ("node", "parent"):
        vertices = manifest_tables.withColumnRenamed("table_name", endpoint)
        edges = salted_join(
            edges,
            vertices,
            ["db_id", endpoint],
            "left_semi",
            spread_by=["node", "parent"],
        )
    levels = compute_dependency_levels(edges, ["db_id"]).select(
        "db_id",
        col("node").alias("table_name"),
        "level",
        lit(True).alias("has_parents"),
    )
    blocked = find_blocked_tables(catalog).withColumn("blocked", lit(True))
    return (
        manifest_tables.join(levels, _TABLE, "left")
        .join(blocked, _TABLE, "left")
        .select(
            *_TABLE,
            when(col("has_parents"), col("level")).otherwise(0).alias("load_level"),
            isnotnull("blocked").alias("blocked"),
        )
    )


def get_key_counters(catalog: DataFrame) -> DataFrame:
    """Return each target key counter with its reset value, flagging those below the table's maximum key."""
    counters = catalog.filter(is_object("target", "table")).dropna(
        subset=["column_name", "counter_value"]
    )
    return _with_table_name(counters).select(
        *_TABLE,
        "column_name",
        "counter_value",
        max_key().alias("max_key"),
        try_add(max_key(), lit(1)).alias("next_key"),
        when(counter_is_behind(), "ERROR").otherwise("OK").alias("status"),
    )


def build_key_counter_report(catalog: DataFrame) -> DataFrame:
    """Add the per-database count of lagging counters to each row of `get_key_counters`."""
    lagging_count = count_if(col("status") == "ERROR").alias("counters_behind")
    return with_group_aggregates(
        get_key_counters(catalog),
        ["db_id"],
        lagging_count,
        spread_by=["table_name", "column_name"],
    )


def compare_schema_versions(
    catalog: DataFrame, seed_version: str = SEED_MARKER
) -> DataFrame:
    """Compare source and target schema versions.

    A load keeps the target's version or falls back to `seed_version`. It never copies the source's version.
    """

    def concat_versions(area: str) -> Column:
        versions = sort_array(collect_set(area))
        return when(size(versions) > 0, array_join(versions, ",")).alias(
            f"{area}_marker"
        )

    version_columns = [
        when(is_object(area, "marker"), col("object_name")).alias(area)
        for area in ("source", "target")
    ]
    schema_versions = (
        catalog.select("db_id", *version_columns)
        .distinct()
        .groupBy("db_id")
        .agg(concat_versions("source"), concat_versions("target"))
    )
    return schema_versions.withColumns(
        {
            "status": when(
                col("source_marker") == col("target_marker"), "OK"
            ).otherwise("INFO"),
            "marker_after_load": coalesce("target_marker", lit(seed_version)),
        }
    )


def assess_readiness(catalog: DataFrame) -> DataFrame:
    """Count findings from all checks per database. The verdict is GO if there are none except warnings."""
    status = col("status")
    manifest_finding = when(status == "ERROR", "manifest_errors").when(
        status == "WARN", "backup_warnings"
    )
    check_results = [
        (catalog, lit(None)),
        (audit_manifest(catalog), manifest_finding),
        (detect_schema_drift(catalog).filter(status == "DRIFT"), lit("drift_columns")),
        (find_blocked_tables(catalog), lit("blocked_tables")),
        (get_key_counters(catalog).filter(status == "ERROR"), lit("counters_behind")),
    ]
    findings = union_all(
        df.select("db_id", finding.alias("finding")) for df, finding in check_results
    )
    categories = (
        "manifest_errors",
        "backup_warnings",
        "drift_columns",
        "blocked_tables",
        "counters_behind",
    )
    counts = findings.groupBy("db_id").agg(
        *(
            count_if(col("finding") == category).alias(category)
            for category in categories
        )
    )
    is_ready = expr(
        "manifest_errors + drift_columns + blocked_tables + counters_behind = 0"
    )
    return counts.withColumn("verdict", when(is_ready, "GO").otherwise("NO_GO"))


def _with_table_name(catalog: DataFrame) -> DataFrame:
    return catalog.withColumnRenamed("object_name", "table_name")


def _get_manifest_tables(catalog: DataFrame) -> DataFrame:
    return (
        _with_table_name(catalog.filter(is_object("manifest", "load")))
        .select(*_TABLE)
        .distinct()
    )


def _get_foreign_keys(catalog: DataFrame) -> DataFrame:
    foreign_keys = _with_table_name(
        catalog.filter(is_object("target", "table") & isnotnull("references_table"))
    )
    return foreign_keys.select(
        *_TABLE, col("references_table").alias("parent")
    ).distinct()
