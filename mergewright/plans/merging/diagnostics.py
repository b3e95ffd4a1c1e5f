"""Profile merge diagnostics: source conflicts, discarded rows and stale master records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnull, lit, size, struct, when

from mergewright.functions.keys import is_digits, numeric_key
from mergewright.operators.merge import compare_to_source
from mergewright.plans.merging.masters import PROFILE_MERGE, PROFILE_SOURCES

CONFLICT_COLUMNS = (
    "enrichment_status",
    "is_deleted",
    "quality_score",
    "all_job_titles",
    "vectorization_status",
    "resume_combined",
)
FIDELITY_COLUMNS = (
    "all_job_titles",
    "enrichment_meta",
    "enrichment_status",
    "is_deleted",
    "quality_score",
)


def source_conflicts(profile_sources: DataFrame) -> DataFrame:
    """Return one row per raw id and column where the two sources differ, flagging any null side."""
    values = struct(*CONFLICT_COLUMNS)
    source_table = col("source_table")
    active_df, all_df = (
        profile_sources.filter(source_table == name).select("id", values.alias(name))
        for name in PROFILE_SOURCES
    )

    def compare_column(name: str) -> Column:
        active_value = col("active")[name]
        all_value = col("all")[name]
        conflict = (
            when(active_value.eqNullSafe(all_value), None)
            .when(active_value.isNull(), "active_null")
            .when(all_value.isNull(), "all_null")
            .otherwise("different")
        )
        return struct(lit(name).alias("column_name"), conflict.alias("conflict"))

    comparison_df = active_df.join(all_df, "id").select(
        "id", inline(array(*map(compare_column, CONFLICT_COLUMNS)))
    )
    return comparison_df.filter("conflict IS NOT NULL")


def merge_discards(profile_sources: DataFrame, executives: DataFrame) -> DataFrame:
    """Return the source rows discarded by the merge, each with the first applicable reason."""
    raw_id = col("id")
    invalid_reason = (
        when(~col("source_table").isin(*PROFILE_SOURCES), "unknown_source")
        .when(~is_digits(raw_id), "malformed_key")
        .when(numeric_key(raw_id).isNull(), "overflow")
    )
    validated_df = profile_sources.select(
        "id",
        "source_table",
        numeric_key(raw_id).alias("exec_id"),
        invalid_reason.alias("reason"),
    )

    top_ranked_df = PROFILE_MERGE.winners(profile_sources, "source_key", "source_table")
    applied_df = top_ranked_df.join(executives, "id", "left_semi").select(
        col("id").alias("exec_id"), array("source_key", "source_table").alias("applied")
    )
    discard_reason = when(isnull("applied"), "no_match").when(
        col("applied") != array("id", "source_table"), "outranked"
    )
    candidates_df = (
        validated_df.filter("reason IS NULL")
        .join(applied_df, "exec_id", "left")
        .withColumn("reason", discard_reason)
    )
    return validated_df.unionByName(candidates_df.drop("applied")).filter(
        "reason IS NOT NULL"
    )


def check_merge_fidelity(
    executives: DataFrame, profile_sources: DataFrame
) -> DataFrame:
    """For each executive with a source row, list the merged columns that no longer match the source."""
    top_ranked_df = PROFILE_MERGE.winners(profile_sources, *FIDELITY_COLUMNS)
    comparison_df = compare_to_source(
        executives,
        top_ranked_df,
        "id",
        FIDELITY_COLUMNS,
        json_columns={"enrichment_meta"},
    )
    return comparison_df.withColumn(
        "status", when(size("differing") == 0, "OK").otherwise("DIVERGE")
    )
