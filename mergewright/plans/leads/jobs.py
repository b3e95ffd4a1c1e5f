"""Lead scoring jobs. All of them include soft-deleted deals."""

from pyspark.sql import DataFrame, SparkSession

from mergewright.plans.leads import scoring
from mergewright.sources.tables import read_table, read_tables


def classify_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each lead's email as personal, corporate or missing, and validate its phone number."""
    classified_df = scoring.with_contact_classes(read_table(spark, data_dir, "deals"))
    return classified_df.select("crm_id", "email_type", "phone_valid")


def lead_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's contact data score (0 to 100) and its six components."""
    scored_df = scoring.with_scores(read_table(spark, data_dir, "deals"))
    return scored_df.select("crm_id", "notes_count", *scoring.SCORE_PARTS, "score")


def lead_quality_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lead quality and won deals by channel and campaign."""
    return scoring.aggregate_quality_by_campaign(
        **read_tables(spark, data_dir, "deals", "deal_versions")
    )
