"""Integrity checks that determine whether a load is accepted."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, lit, row_number, when

from mergewright.functions.numbers import rounded_ratio
from mergewright.operators.constraints import (
    ForeignKey,
    Tables,
    implied_keys,
    orphan_counts,
    orphan_rows,
)
from mergewright.operators.stacking import union_all
from mergewright.plans.cutover.catalog import counter_is_behind, is_object
from mergewright.plans.quality.rules import FOREIGN_KEYS, NAMING_CONVENTIONS
from mergewright.plans.results import CheckResult
from mergewright.workspace import materialize_with_count

# Failure status for each check class. Orphan rows also existed in the source, so they are informational only.
_FAILURE_STATUS_BY_CLASS = {"HARD": "ERROR", "INFO": "WARN", "AUDIT": "INFO"}


def check_foreign_keys(
    tables: Tables, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> CheckResult:
    """Find rows that violate a declared foreign key. The check passes only if there are none."""
    orphans, count = materialize_with_count(
        union_all(orphan_rows(tables, key) for key in foreign_keys).drop("malformed")
    )
    return CheckResult(orphans, passed=count == 0)


def audit_integrity(
    catalog: DataFrame,
    tables: Tables,
    conventions: Mapping[str, str] = NAMING_CONVENTIONS,
    exclude: Collection[str] = (),
) -> DataFrame:
    """Audit key counters, primary keys and implied foreign keys. Return one row per check, HARD checks first."""
    target = catalog.filter(is_object("target", "table"))
    key_counts = target.groupBy("db_id", "object_name").agg(
        count_if("is_key").alias("key_columns")
    )
    findings = [
        _build_finding(
            "counters",
            "HARD",
            target.agg(F.count("counter_value"), count_if(counter_is_behind())),
        ),
        _build_finding(
            "primary_keys",
            "INFO",
            key_counts.agg(F.count("*"), count_if(col("key_columns") == 0)),
        ),
    ]
    for key in implied_keys(tables, conventions, exclude):
        findings.append(
            _build_finding(
                f"{key.table}.{key.column}", "AUDIT", orphan_counts(tables, key)
            ).filter("checked > 0")
        )

    # Unpartitioned windows are safe here because there is only one row per check.
    ordered_window = Window.orderBy(col("check_class") != "HARD", "item")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return union_all(findings).select(
        "item",
        "check_class",
        "checked",
        "bad",
        rounded_ratio(col("bad") * 100, col("checked"), 4, 1).alias("bad_percent"),
        "status",
        row_number().over(ordered_window).alias("position"),
        bool_and(col("status") != "ERROR").over(unbounded_window).alias("passed"),
    )


def _build_finding(item: str, check_class: str, counts: DataFrame) -> DataFrame:
    status = when(col("bad") > 0, _FAILURE_STATUS_BY_CLASS[check_class]).otherwise("OK")
    return counts.toDF("checked", "bad").withColumns(
        {"item": lit(item), "check_class": lit(check_class), "status": status}
    )
