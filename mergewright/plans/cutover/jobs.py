"""Cutover jobs. Each reads the ``db_catalog`` export."""

from pyspark.sql import DataFrame, SparkSession

from mergewright.plans.cutover import gates
from mergewright.plans.results import fails_on
from mergewright.sources.tables import read_table


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the columns in each database that a reload would drop or fill with defaults."""
    return gates.detect_schema_drift(read_table(spark, data_dir, "db_catalog"))


def manifest_audit(
    spark: SparkSession, data_dir: str, *, allow_drift: bool = False
) -> DataFrame:
    """Check for source tables the manifest omits, missing source tables and reserved names in the target."""
    return gates.audit_manifest(
        read_table(spark, data_dir, "db_catalog"), allow_drift=allow_drift
    )


def load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dependency levels, parents first, and flag tables referenced from outside the reload."""
    return gates.compute_load_order(read_table(spark, data_dir, "db_catalog"))


def check_key_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag key counters that would generate a duplicate key, and report their reset values."""
    return gates.build_key_counter_report(read_table(spark, data_dir, "db_catalog"))


def compare_markers(
    spark: SparkSession, data_dir: str, *, seed: str = gates.SEED_MARKER
) -> DataFrame:
    """Report each database's source, target and expected post-load schema versions."""
    return gates.compare_schema_versions(
        read_table(spark, data_dir, "db_catalog"), seed
    )


@fails_on("verdict = 'NO_GO'")
def cutover_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all pre-load checks into a go/no-go verdict for each database."""
    return gates.assess_readiness(read_table(spark, data_dir, "db_catalog"))
