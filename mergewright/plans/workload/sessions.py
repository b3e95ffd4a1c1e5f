"""Statement, connection and lock reports. Duplicate sessions within a snapshot are counted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    isnull,
    left,
    lit,
    percentile_approx,
    posexplode,
)

from mergewright.functions.dates import to_calendar_date, micros_between
from mergewright.functions.numbers import rounded_ratio, sum_or_zero
from mergewright.functions.text import collapse_whitespace
from mergewright.operators.graph import find_roots
from mergewright.operators.ordering import with_row_number, top_per_group
from mergewright.operators.skew import with_group_aggregates
from mergewright.workspace import materialize

CAPTURE_KEY = ("db_id", "captured_at")
SESSION_KEY = (*CAPTURE_KEY, "pid")

MAX_TOP_STATEMENTS = 200
MAX_STATEMENT_DISPLAY_LENGTH = 300
LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def get_top_statements(db_sessions: DataFrame, limit: int) -> DataFrame:
    """Return each database's top statements by total execution time, grouped by role and full query text."""
    calls = _deduplicate_sessions(
        db_sessions.dropna(subset=["exec_ms", "query_text"]),
        "role_name",
        "query_text",
        "exec_ms",
        "row_count",
    )
    totals = calls.groupBy("db_id", "role_name", "query_text").agg(
        count("*").alias("calls"),
        F.sum("exec_ms").alias("exec_ms"),
        sum_or_zero("row_count", "bigint").alias("total_rows"),
    )
    sort_order = (desc("exec_ms"), asc_nulls_last("role_name"), "query_text")
    return top_per_group(
        totals, ["db_id"], sort_order, min(max(limit, 1), MAX_TOP_STATEMENTS)
    ).select(
        "db_id",
        "position",
        "role_name",
        _format_statement(),
        "calls",
        col("exec_ms").cast("decimal(22,1)").alias("total_ms"),
        rounded_ratio(col("exec_ms"), col("calls"), 22, 2).alias("mean_ms"),
        "total_rows",
    )


def estimate_latency_quantiles(db_sessions: DataFrame) -> DataFrame:
    """Return call counts and approximate latency quantiles per day and role, across all databases."""
    calls = _deduplicate_sessions(
        db_sessions.filter("exec_ms IS NOT NULL"), "role_name", "exec_ms"
    )
    quantiles = percentile_approx(
        "exec_ms", list(LATENCY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return calls.groupBy(
        to_calendar_date("captured_at").alias("capture_date"), "role_name"
    ).agg(
        count("*").alias("calls"),
        *(quantiles[index].alias(name) for index, name in enumerate(LATENCY_QUANTILES)),
    )


def compute_session_ages(db_sessions: DataFrame) -> DataFrame:
    """Compute each client's elapsed time since query start, falling back to connection start.

    Rows are numbered within each snapshot by state and query start time.
    """
    age = micros_between(coalesce("query_start", "backend_start"), col("captured_at"))
    clients = _deduplicate_sessions(
        _filter_client_sessions(db_sessions),
        "role_name",
        "state",
        age.alias("age_micros"),
        _format_statement(),
        "query_start",
    )
    sort_order = (asc_nulls_last("state"), asc_nulls_last("query_start"), "pid")
    ranked_clients = with_row_number(
        clients, sort_order, "position", within=CAPTURE_KEY
    )
    return ranked_clients.withColumn("position", col("position").cast("int")).drop(
        "query_start"
    )


def count_connections(db_sessions: DataFrame) -> DataFrame:
    """Count total, active and idle-in-transaction client connections per snapshot, role and application."""
    state = col("state")
    clients = _deduplicate_sessions(
        _filter_client_sessions(db_sessions), "role_name", "application", "state"
    )
    return clients.groupBy(*CAPTURE_KEY, "role_name", "application").agg(
        count("*").alias("connections"),
        count_if(state == "active").alias("active"),
        count_if(state.startswith("idle in transaction")).alias("idle_in_transaction"),
    )


def lock_waits(db_sessions: DataFrame) -> DataFrame:
    """Return each pending lock request with the waiting session's first blocker."""
    pending_locks = db_sessions.select(
        "*", posexplode("locks").alias("index", "lock")
    ).filter("NOT lock.granted")
    return _deduplicate_sessions(
        pending_locks,
        (col("index") + 1).alias("lock_number"),
        "role_name",
        "lock.lock_type",
        "lock.relation",
        "lock.mode",
        get("blockers", 0).alias("waiting_for_pid"),
        _format_statement(),
    )


def find_root_blockers(db_sessions: DataFrame) -> DataFrame:
    """Find the root blocker of each waiting session, or flag the session as deadlocked."""
    waits = _deduplicate_sessions(
        db_sessions, get("blockers", 0).alias("parent")
    ).filter("parent IS NOT NULL")
    wait_chains = find_roots(
        materialize(waits.withColumnRenamed("pid", "node")), CAPTURE_KEY
    )
    chains_with_counts = with_group_aggregates(
        wait_chains,
        [*CAPTURE_KEY, "root"],
        count("*").alias("root_waiters"),
        spread_by=["node"],
    )
    return chains_with_counts.select(
        *CAPTURE_KEY,
        col("node").alias("pid"),
        col("root").alias("root_pid"),
        "depth",
        "root_waiters",
        isnull("root").alias("deadlocked"),
    )


def _deduplicate_sessions(db_sessions: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate sessions, shuffling only the columns that the report needs."""
    return db_sessions.select(*SESSION_KEY, *columns).distinct()


def _filter_client_sessions(db_sessions: DataFrame) -> DataFrame:
    return db_sessions.filter(col("backend_type") == "client backend")


def _format_statement() -> Column:
    """Collapse the query text to one line and truncate it for display."""
    return left(
        collapse_whitespace(col("query_text")), lit(MAX_STATEMENT_DISPLAY_LENGTH)
    ).alias("statement")
