"""Reports on the grants in catalog exports. They describe access but do not enforce it."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    exists,
    explode,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from mergewright.operators.graph import find_ancestors, find_ancestors_of
from mergewright.operators.skew import salted_join, with_group_aggregates
from mergewright.operators.stacking import union_all
from mergewright.plans.cutover.catalog import is_object
from mergewright.sources.target import Target
from mergewright.workspace import materialize


@dataclass(frozen=True)
class GrantDerivationRule:
    """Copy SELECT grants from `from_role` to `to_roles`, excluding denied tables and (table, column) pairs.

    A database is rejected if fewer than `min_tables` tables retain a column grant, since that suggests the
    source role has not been set up there yet.
    """

    from_role: str
    to_roles: Sequence[str]
    denied_tables: Collection[str]
    denied_columns: Collection[tuple[str, str]]
    min_tables: int


class AccessCheck(NamedTuple):
    """A column privilege (table-level if `column` is None) and the only roles expected to have it."""

    privilege: str
    table: str
    column: str | None
    meant_for: Collection[str]


_ACCESS_CHECK_SCHEMA = "struct<privilege: string, table_name: string, column_name: string, meant_for: array<string>>"


def explode_grants(catalog: DataFrame, object_type: str = "table") -> DataFrame:
    """Explode the ACLs of the main area's tables or roles into one row per entry, keeping duplicates."""
    entries = catalog.filter(is_object("main", object_type)).select(
        "db_id", "object_name", "column_name", inline("acl")
    )
    return entries.dropna(subset=["grantee", "privilege"])


def summarize(catalog: DataFrame) -> DataFrame:
    """Summarize each role's direct privileges per table, with its total table and column counts."""
    role_key = ["db_id", "role_name"]
    # Each catalog row is one table or column, so exploding its distinct grantees counts a column once per role.
    valid_acl = F.filter(
        "acl",
        lambda entry: entry["grantee"].isNotNull() & entry["privilege"].isNotNull(),
    )
    role_grants = (
        catalog.filter(is_object("main", "table"))
        .select(
            "db_id",
            col("object_name").alias("table_name"),
            "column_name",
            valid_acl.alias("acl"),
        )
        .withColumn("role_name", explode(array_distinct("acl.grantee")))
        .withColumn(
            "held",
            F.filter("acl", lambda entry: entry["grantee"] == col("role_name"))[
                "privilege"
            ],
        )
    )

    def aggregate_privileges(condition: Column) -> Column:
        privileges = sort_array(
            array_distinct(flatten(collect_set(when(condition, col("held")))))
        )
        return when(size(privileges) > 0, array_join(privileges, ", "))

    table_grants = role_grants.groupBy(*role_key, "table_name").agg(
        aggregate_privileges(isnull("column_name")).alias("table_privileges"),
        aggregate_privileges(isnotnull("column_name")).alias("column_privileges"),
        count("column_name").alias("granted_columns"),
    )
    role_totals = (
        count("*").alias("role_tables"),
        F.sum("granted_columns").alias("role_columns"),
    )
    return with_group_aggregates(
        materialize(table_grants), role_key, *role_totals, spread_by=["table_name"]
    )


def resolve_inherited_roles(
    catalog: DataFrame, members: Collection[str] | None = None
) -> DataFrame:
    """Return each member's inherited roles with the shortest path length, optionally only for `members`."""
    inherit_grants = explode_grants(catalog, "role").filter(
        col("privilege") == "INHERIT"
    )
    edges = inherit_grants.select(
        "db_id", col("grantee").alias("node"), col("object_name").alias("parent")
    )
    if members is None:
        ancestors = find_ancestors(edges, ["db_id"])
    else:
        ancestors = find_ancestors_of(edges, col("node").isin(*members), ["db_id"])
    return ancestors.withColumnsRenamed(
        {"node": "member_name", "ancestor": "role_name"}
    )


def audit_access(
    catalog: DataFrame, roles: Sequence[str], checks: Sequence[AccessCheck]
) -> DataFrame:
    """Compare expected and actual access for every combination of database, role and check."""
    databases = catalog.select("db_id").distinct()
    role_checks = _explode_checks(
        databases.withColumn("role_name", explode(lit(list(roles)))), checks
    )
    granted_checks = _find_granted_checks(catalog, roles, checks).withColumn(
        "held", lit(True)
    )
    expected = array_contains("check.meant_for", col("role_name"))
    allowed = isnotnull("held")
    return role_checks.join(
        granted_checks, ["db_id", "role_name", "check_number"], "left"
    ).select(
        "db_id",
        "role_name",
        "check.privilege",
        "check.table_name",
        "check.column_name",
        expected.alias("expected"),
        allowed.alias("allowed"),
        when(allowed == expected, "PASS").otherwise("FAIL").alias("status"),
    )


def derive_grants(
    catalog: DataFrame, rule: GrantDerivationRule, target: Target
) -> DataFrame:
    """Return the derived grants for all databases, flagged by whether the database is ``accepted``.

    Publishes accepted grants as ``derived_grants`` and each database's decision as ``database_verdicts``.
    """
    table = col("object_name")
    column = col("column_name")
    is_denied = table.isin(*rule.denied_tables)
    for denied_table, denied_column in rule.denied_columns:
        is_denied |= (table == denied_table) & column.eqNullSafe(denied_column)
    is_readable = exists(
        "acl",
        lambda entry: (entry["grantee"] == rule.from_role)
        & (entry["privilege"] == "SELECT"),
    )
    eligible_grants = catalog.filter(
        is_object("main", "table") & ~is_denied & is_readable
    ).select("db_id", table.alias("table_name"), column)

    column_grants = union_all(
        [catalog.select("db_id"), eligible_grants.filter(column.isNotNull())]
    )
    table_counts = column_grants.groupBy("db_id").agg(
        count_distinct("table_name").alias("tables")
    )
    draft = target.draft()
    verdicts = draft.write(
        "database_verdicts",
        table_counts.withColumn("accepted", col("tables") >= rule.min_tables),
    )
    derived_grants = salted_join(
        eligible_grants, verdicts, ["db_id"], spread_by=["table_name", "column_name"]
    ).select(
        "db_id",
        explode(lit(list(rule.to_roles))).alias("role_name"),
        "table_name",
        "column_name",
        "accepted",
    )
    draft.write("derived_grants", derived_grants.filter("accepted").drop("accepted"))
    draft.publish()
    return derived_grants


def _explode_checks(df: DataFrame, checks: Sequence[AccessCheck]) -> DataFrame:
    """Expand each row into one row per check, adding ``check`` and ``check_number`` columns."""
    check_structs = [
        struct(lit(privilege), lit(table), lit(column), lit(list(expected_roles)))
        for privilege, table, column, expected_roles in checks
    ]
    check_array = array(*check_structs).cast(f"array<{_ACCESS_CHECK_SCHEMA}>")
    return df.select("*", posexplode(check_array).alias("check_number", "check"))


def _find_granted_checks(
    catalog: DataFrame, roles: Sequence[str], checks: Sequence[AccessCheck]
) -> DataFrame:
    """Return the ``check_number`` of each privilege granted to each of `roles`, directly or by inheritance."""
    relevant_grants = explode_grants(
        catalog.filter(col("object_name").isin([check.table for check in checks]))
    )
    # A table-level grant covers all of the table's columns.
    matching_grants = _explode_checks(relevant_grants, checks).filter(
        """privilege = check.privilege AND object_name = check.table_name
        AND (column_name IS NULL OR column_name = check.column_name)"""
    )
    direct = matching_grants.select(
        "db_id", col("grantee").alias("role_name"), "check_number"
    ).distinct()
    member_grants = direct.join(
        resolve_inherited_roles(catalog, roles), ["db_id", "role_name"]
    )
    inherited = member_grants.select(
        "db_id", col("member_name").alias("role_name"), "check_number"
    )
    return (
        direct.filter(col("role_name").isin(*roles)).unionByName(inherited).distinct()
    )
