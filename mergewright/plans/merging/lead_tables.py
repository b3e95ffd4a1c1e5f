"""Upsert deals into the qualified lead candidate and landing page lead tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, lower, trim

from mergewright.operators.upsert import Upsert
from mergewright.sources.keyed_table import KeyedTable
from mergewright.sources.target import DraftRelease, Release

log = logging.getLogger(__name__)

_CANDIDATE_UPSERT = Upsert(
    key=["org_document", "person_name"],
    order=["created_at", "id"],
    on_insert=["org_name", "created_at"],
    on_update=["person_email", "person_role", "source_name", "is_active", "updated_at"],
    counter="version",
)
_LANDING_LEAD_UPSERT = Upsert(
    key=["dedupe_key"],
    order=["created_at", "id"],
    on_insert=["person_name", "org_name", "created_at"],
    on_update=["payload", "updated_at"],
    counter="submissions",
)
CANDIDATES = KeyedTable(
    "lead_candidates", _CANDIDATE_UPSERT.key, _CANDIDATE_UPSERT.combine
)
LANDING_LEADS = KeyedTable(
    "landing_leads", _LANDING_LEAD_UPSERT.key, _LANDING_LEAD_UPSERT.combine
)


def upsert_candidates(draft: DraftRelease, deals: DataFrame) -> None:
    """Upsert a batch of deals into the candidates. The ``rejected_rows`` property keeps a running total."""
    is_valid = expr(
        "org_document IS NOT NULL AND person_name IS NOT NULL AND org_name IS NOT NULL"
    )
    changes_df = deals.filter(is_valid).withColumns(
        {"is_active": lit(True), "updated_at": col("created_at")}
    )
    prior_rejected_count = (
        draft.properties["rejected_rows"] if CANDIDATES.name in draft.tables else 0
    )
    CANDIDATES.upsert(draft, _CANDIDATE_UPSERT.summarize(changes_df))
    rejected_count = deals.filter(~is_valid).count()
    draft.properties["rejected_rows"] = prior_rejected_count + rejected_count
    log.info("rejected %d deals for a null required column", rejected_count)


def read_candidates(release: Release) -> DataFrame:
    """Read the lead candidates, one row per company tax number and contact name."""
    return release.read(CANDIDATES.name).select(
        *_CANDIDATE_UPSERT.key,
        "org_name",
        "person_email",
        "person_role",
        "source_name",
        col("version").cast("int"),
        "is_active",
        "created_at",
        "updated_at",
    )


def upsert_submissions(draft: DraftRelease, deals: DataFrame) -> None:
    """Upsert the landing page submissions from a batch of deals."""
    LANDING_LEADS.upsert(draft, deduplicate_submissions(deals))


def deduplicate_submissions(deals: DataFrame) -> DataFrame:
    """Deduplicate landing page submissions by normalised email, dropping those without an email."""
    submissions_df = deals.filter(col("source_name") == "landing_page").withColumns(
        {
            "dedupe_key": lower(trim("person_email")),
            "payload": col("raw_payload"),
            "updated_at": col("created_at"),
        }
    )
    return _LANDING_LEAD_UPSERT.summarize(
        submissions_df.filter(col("dedupe_key") != "")
    )


def read_landing_leads(release: Release) -> DataFrame:
    """Read one lead per email address, with the earliest contact details and the latest payload."""
    return LANDING_LEADS.read(release).select(
        "dedupe_key",
        "person_name",
        "org_name",
        "payload",
        "submissions",
        "created_at",
        "updated_at",
    )
