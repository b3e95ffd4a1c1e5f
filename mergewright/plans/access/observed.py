"""Compare the privileges granted to roles with the usage observed in their sessions.

SQL statements are not parsed, only scanned for a table name following a keyword. This also matches inside
quotes and comments, so it errs towards marking a grant as needed. Statement text is never shuffled or stored.
Grants are shuffled as one row per role and table, with a flag for each privilege.

Broadcast joins are deliberately avoided. Every input grows with the number of databases, and the repetitive
names compress so well that the files look small to Spark regardless of row count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    get,
    inline,
    inline_outer,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    struct,
    substring_index,
    transform,
    when,
)

from mergewright.operators.skew import salted_join
from mergewright.operators.stacking import union_all
from mergewright.plans.access.entitlements import (
    explode_grants,
    resolve_inherited_roles,
)
from mergewright.plans.cutover.catalog import is_object
from mergewright.plans.workload.sessions import SESSION_KEY
from mergewright.sizing import get_shuffle_parallelism
from mergewright.workspace import materialize

PRIVILEGES = ("SELECT", "INSERT", "UPDATE", "DELETE")
VERDICTS = ("needed", "unused", "ungranted")

_ROLE_KEY = ["db_id", "role_name"]
_ACCESS_KEY = [*_ROLE_KEY, "table_name", "privilege"]
_PRIVILEGE_FLAG_COLUMNS = {
    privilege: f"holds_{privilege.lower()}" for privilege in PRIVILEGES
}


def review_privilege_usage(db_sessions: DataFrame, db_catalog: DataFrame) -> DataFrame:
    """Assign a ``verdict`` to each table privilege granted to or used by a role with client sessions.

    ``sightings`` counts the captured sessions that used the privilege, and ``last_seen_at`` is the latest
    capture time. The verdict is ``needed`` if granted and used, ``unused`` if granted but not used (a
    candidate for revocation), and ``ungranted`` if used without a grant.
    """
    client_sessions = db_sessions.filter(
        "backend_type = 'client backend' AND role_name IS NOT NULL"
    )
    sessions = client_sessions.select(
        *SESSION_KEY,
        "role_name",
        extract_table_accesses(col("query_text")).alias("uses"),
    )
    # inline_outer preserves the role of a session with no table accesses, as a row with a null table name.
    usage_stats = materialize(
        sessions.dropDuplicates(list(SESSION_KEY))
        .select(*_ROLE_KEY, "captured_at", inline_outer("uses"))
        .groupBy(*_ACCESS_KEY)
        .agg(count("*").alias("sightings"), F.max("captured_at").alias("last_seen_at"))
    )
    tables = db_catalog.filter(is_object("main", "table")).select(
        "db_id", col("object_name").alias("table_name")
    )
    table_usage = usage_stats.join(
        tables.distinct().hint("merge"), ["db_id", "table_name"], "left_semi"
    )
    grants = _get_effective_privileges(
        db_catalog, usage_stats.select(*_ROLE_KEY).distinct()
    )
    verdict = (
        when(~col("held"), "ungranted")
        .when(isnull("sightings"), "unused")
        .otherwise("needed")
    )
    return _combine_grants_and_usage(grants, table_usage).select(
        *_ACCESS_KEY,
        coalesce("sightings", lit(0)).alias("sightings"),
        "last_seen_at",
        verdict.alias("verdict"),
    )


def extract_table_accesses(statement: Column) -> Column:
    """Extract distinct (``table_name``, ``privilege``) pairs from SQL, with lowercase, unqualified names."""
    raw_tokens = regexp_extract_all(statement, lit("[A-Za-z0-9_.]+"), 0)
    tokens = transform(raw_tokens, lambda token: lower(substring_index(token, ".", -1)))

    def find_accesses(tokens: Column) -> Column:
        def to_access(token: Column, index: Column) -> Column:
            keyword = get(tokens, index - 1)
            privilege = (
                when(keyword == "into", "INSERT")
                .when(keyword == "update", "UPDATE")
                .when(
                    (keyword == "from") & (get(tokens, index - 2) == "delete"), "DELETE"
                )
                .when(keyword.isin("from", "join"), "SELECT")
            )
            return struct(token.alias("table_name"), privilege.alias("privilege"))

        return array_distinct(
            F.filter(
                transform(tokens, to_access),
                lambda access: access["privilege"].isNotNull(),
            )
        )

    # Bind the tokens to a lambda argument so the statement is tokenized once rather than once per token.
    return transform(array(tokens), find_accesses)[0]


def _get_effective_privileges(catalog: DataFrame, roles: DataFrame) -> DataFrame:
    """Return the direct and inherited privileges of `roles` on each table or any of its columns.

    A role has one row for each grantee through which it can access a table.
    """
    inherited = resolve_inherited_roles(catalog).selectExpr(
        "db_id", "member_name AS role_name", "role_name AS grantee"
    )
    inherited = inherited.join(roles.hint("merge"), _ROLE_KEY, "left_semi")
    grantees = union_all([roles.withColumn("grantee", col("role_name")), inherited])
    grants = explode_grants(catalog).filter(col("privilege").isin(*PRIVILEGES))
    flags = (
        bool_or(col("privilege") == privilege).alias(flag)
        for privilege, flag in _PRIVILEGE_FLAG_COLUMNS.items()
    )
    # Materialize because the salted join reads its left side twice, the first time to detect hot keys.
    table_grants = materialize(
        grants.groupBy("db_id", "grantee", col("object_name").alias("table_name")).agg(
            *flags
        )
    )
    return salted_join(
        table_grants,
        grantees,
        ["db_id", "grantee"],
        spread_by=["table_name"],
        may_broadcast=False,
    ).drop("grantee")


def _combine_grants_and_usage(grants: DataFrame, table_usage: DataFrame) -> DataFrame:
    """Return one row per role, table and privilege that is granted (``held``), used (``sightings``) or both."""

    def summarize_privilege(privilege: str) -> Column:
        matches_privilege = col("privilege") == privilege
        return struct(
            lit(privilege).alias("privilege"),
            coalesce(bool_or(_PRIVILEGE_FLAG_COLUMNS[privilege]), lit(False)).alias(
                "held"
            ),
            F.max(when(matches_privilege, col("sightings"))).alias("sightings"),
            F.max(when(matches_privilege, col("last_seen_at"))).alias("last_seen_at"),
        )

    # Repartition first: a role has few rows per table, so map-side aggregation would only take memory from
    # the join. The aggregated rows are wide, so use twice the usual number of partitions.
    group_key = [*_ROLE_KEY, "table_name"]
    return (
        union_all([grants, table_usage])
        .repartition(2 * get_shuffle_parallelism(grants.sparkSession), *group_key)
        .groupBy(*group_key)
        .agg(array(*map(summarize_privilege, PRIVILEGES)).alias("privileges"))
        .select(*group_key, inline("privileges"))
        .filter("held OR sightings IS NOT NULL")
    )
