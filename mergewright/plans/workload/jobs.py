"""Workload jobs that read the ``db_sessions`` snapshots."""

from pyspark.sql import DataFrame, SparkSession

from mergewright.plans.workload import sessions
from mergewright.sources.tables import read_table


def top_statements(spark: SparkSession, data_dir: str, *, limit: int = 20) -> DataFrame:
    """List each database's top statements by total execution time; `limit` is clamped between 1 and 200."""
    return sessions.get_top_statements(
        read_table(spark, data_dir, "db_sessions"), limit
    )


def approx_statement_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per role and day."""
    return sessions.estimate_latency_quantiles(
        read_table(spark, data_dir, "db_sessions")
    )


def session_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the elapsed time of each client's current statement in every snapshot."""
    return sessions.compute_session_ages(read_table(spark, data_dir, "db_sessions"))


def connection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count client connections per role and application in every snapshot."""
    return sessions.count_connections(read_table(spark, data_dir, "db_sessions"))


def lock_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pending lock requests and the sessions blocking them."""
    return sessions.lock_waits(read_table(spark, data_dir, "db_sessions"))


def blocking_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each lock wait chain to its root blocker and detect deadlocks."""
    return sessions.find_root_blockers(read_table(spark, data_dir, "db_sessions"))
