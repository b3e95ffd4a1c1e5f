"""Access governance jobs. Jobs that write output publish to `target_dir`, or to a new scratch target."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from mergewright.plans.access import entitlements, observed
from mergewright.plans.access.entitlements import AccessCheck, GrantDerivationRule
from mergewright.plans.access.publishing import publish_allowed
from mergewright.plans.results import fails_on
from mergewright.sources.tables import read_table, read_tables
from mergewright.sources.target import Target
from mergewright.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

SHARED_TABLES = ("page_views", "executives", "audit_log")
COLUMN_ALLOWLIST = {
    "page_views": ("exec_id", "company_id", "path", "event_at", "created_at"),
    "executives": ("id", "name", "status", "chair", "job_title", "approved_at"),
}

TEAM_READ_ACCESS = GrantDerivationRule(
    from_role="service_user",
    to_roles=("team_lead", "worker", "reader"),
    denied_tables=("bank_accounts", "tickets", "ticket_comments"),
    denied_columns=(
        ("executives", "document"),
        ("executives", "oauth_token"),
        ("executives", "oauth_expires"),
    ),
    min_tables=21,
)

AGENT_ROLES = ("agent_lead", "agent_worker", "agent_reader")
AGENT_CHECKS = (
    AccessCheck("SELECT", "executives", "name", meant_for=AGENT_ROLES),
    AccessCheck("SELECT", "campaigns", "id", meant_for=AGENT_ROLES),
    AccessCheck("SELECT", "executives", "document", meant_for=()),
    AccessCheck("SELECT", "tickets", None, meant_for=()),
    AccessCheck("DELETE", "executives", None, meant_for=()),
    AccessCheck("UPDATE", "deals", None, meant_for=("agent_lead",)),
)


def publish_allowed_columns(
    spark: SparkSession, data_dir: str, *, target_dir: str | None = None
) -> DataFrame:
    """Publish table copies with only allowlisted columns, so consumers never receive personal data."""
    return publish_allowed(
        read_tables(spark, data_dir, *SHARED_TABLES),
        COLUMN_ALLOWLIST,
        Target(spark, target_dir),
    )


def derive_entitlements(
    spark: SparkSession, data_dir: str, *, target_dir: str | None = None
) -> DataFrame:
    """Copy the service role's read grants to the team roles, excluding sensitive tables and columns."""
    target = Target(spark, target_dir)
    derived_grants = entitlements.derive_grants(
        read_table(spark, data_dir, "db_catalog"), TEAM_READ_ACCESS, target
    )
    if (
        rejected_count := target.current()
        .read("database_verdicts")
        .filter("NOT accepted")
        .count()
    ):
        log.warning(
            "%d databases keep too few tables and were refused; see database_verdicts in %s",
            rejected_count,
            target.root,
        )
    return derived_grants


@fails_on("status = 'FAIL'")
def audit_entitlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the agent roles' effective privileges against their required and forbidden access."""
    results = entitlements.audit_access(
        read_table(spark, data_dir, "db_catalog"), AGENT_ROLES, AGENT_CHECKS
    )
    is_passing = col("status") == "PASS"
    results, counts = materialize_with_metrics(
        results, passed=count_if(is_passing), failed=count_if(~is_passing)
    )
    log.log(
        logging.WARNING if counts["failed"] else logging.INFO,
        "access checks: %(passed)d passed, %(failed)d failed",
        counts,
    )
    return results


@fails_on("verdict = 'ungranted'")
def review_observed_access(
    spark: SparkSession, data_dir: str, *, target_dir: str | None = None
) -> DataFrame:
    """Compare each role's grants with its session activity to find unused and ungranted access."""
    draft = Target(spark, target_dir).draft()
    access_review = draft.write(
        "access_review",
        observed.review_privilege_usage(
            **read_tables(spark, data_dir, "db_sessions", "db_catalog")
        ),
    )
    counts = dict.fromkeys(observed.VERDICTS, 0) | dict(
        access_review.groupBy("verdict").count().collect()
    )
    draft.tables["access_review"].properties["verdicts"] = counts
    draft.publish()
    log.log(
        logging.WARNING if counts["ungranted"] else logging.INFO,
        "access review: %s",
        str(counts),
    )
    return access_review


def summarize_entitlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each role's direct privileges per table, with its total table and column counts."""
    return entitlements.summarize(read_table(spark, data_dir, "db_catalog"))


def role_inheritance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested role memberships into one row per member and inherited role."""
    return entitlements.resolve_inherited_roles(
        read_table(spark, data_dir, "db_catalog")
    )
