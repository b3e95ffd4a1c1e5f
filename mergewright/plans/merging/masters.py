"""Merge definitions and column ownership for the two master tables that both services write to."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    size,
    struct,
    when,
)

from mergewright.functions.keys import numeric_key
from mergewright.operators.conform import add_missing_columns
from mergewright.operators.merge import count_changes, update_from
from mergewright.operators.ordering import get_top_row_per_key
from mergewright.operators.stacking import union_all
from mergewright.plans.merging.journal import record_merge
from mergewright.plans.results import TableOutcome
from mergewright.session import map_concurrently
from mergewright.sources.schemas import TableSpec
from mergewright.sources.target import DraftRelease
from mergewright.workspace import materialize_with_metrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagedMerge:
    """Deduplicated source rows staged for a merge.

    `winners` holds the top-ranked row per key, with the number of raw key variants in ``_spellings``.
    `source_rows` is the total number of distinct source keys.
    """

    master: str
    key: str
    owned: Sequence[str]
    winners: DataFrame
    source_rows: int

    def verify(
        self, written_df: DataFrame, expected_count: int | None = None
    ) -> TableOutcome:
        """Count written rows, matched source keys and rows that differ from the staged values in one join."""
        expected_df = self.winners.select(
            self.key, "_spellings", struct(*self.owned).alias("_wanted")
        )
        is_mismatch = isnotnull("_spellings") & ~struct(*self.owned).eqNullSafe(
            col("_wanted")
        )
        grouped = written_df.join(expected_df, self.key, "left").groupBy(self.key)
        counts_df = grouped.agg(
            count("*"), F.max("_spellings"), count_if(is_mismatch)
        ).drop(self.key)
        totals = counts_df.toDF("rows", "matched", "divergent").groupBy().sum().first()
        row_count, matched_count, mismatch_count = (total or 0 for total in totals)
        expected_count = row_count if expected_count is None else expected_count
        return TableOutcome(
            self.master,
            self.source_rows,
            matched_count,
            expected_count,
            row_count,
            mismatch_count,
        )


@dataclass(frozen=True)
class MasterMerge:
    """An update-only merge of the `sources` tables, highest priority first, into one master table.

    `owned` names the master table and declares the columns that the merge may update. `candidates` maps
    source rows to rows with those columns, the master's `key`, the raw ``source_key`` and a ``rank``.
    For each key, all values are taken from the highest-ranked candidate row.
    """

    sources: Sequence[str]
    owned: TableSpec
    key: str
    candidates: Callable[[DataFrame], DataFrame]

    @classmethod
    def declared(
        cls,
        target: str,
        key: str,
        sources: Sequence[str],
        owned: str,
        source_key: str | None = None,
        numeric: bool = True,
        defaults: Mapping[str, object] | None = None,
    ) -> "MasterMerge":
        """Build a merge from a manifest entry. `owned` is a DDL string; columns missing in a source are null.

        The first source containing a key takes precedence. If `numeric` is set, string keys are parsed as
        numbers, and ties are broken by the shortest raw key.
        """
        spec = TableSpec(target, owned, defaults=defaults or {})

        def prepare_candidates(df: DataFrame) -> DataFrame:
            raw_key = col(source_key or key)
            conformed_df = add_missing_columns(df, TableSpec(target, owned))
            values = [col(field.name).cast(field.dataType) for field in spec.schema]
            needs_parsing = numeric and dict(df.dtypes)[source_key or key] == "string"
            rank = struct(
                -col("_priority"), -length(raw_key.cast("string")), struct(*values)
            )
            join_key = (numeric_key(raw_key) if needs_parsing else raw_key).alias(key)
            return conformed_df.select(
                join_key, raw_key.alias("source_key"), rank.alias("rank"), *values
            )

        return cls(tuple(sources), spec, key, prepare_candidates)

    @property
    def master(self) -> str:
        return self.owned.name

    def source_rows(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Union all sources, tagging each row with its table's ``_priority`` (0 is highest)."""
        return union_all(
            tables[name].withColumn("_priority", lit(priority))
            for priority, name in enumerate(self.sources)
        )

    def winners(self, source_df: DataFrame, *columns: str) -> DataFrame:
        """Return the key and `columns` of the top-ranked candidate for each non-null key."""
        candidates_df = self.candidates(source_df).filter(col(self.key).isNotNull())
        return get_top_row_per_key(
            candidates_df.select(self.key, "rank", *columns), [self.key], ["rank"]
        )

    def stage(self, source_df: DataFrame) -> StagedMerge:
        """Deduplicate the source by rank and materialise it once for both the write and its verification."""
        columns = self.owned.schema.names
        # Group invalid keys by their raw value so that each of them is also counted once.
        invalid_key = when(isnull(self.key), col("source_key")).alias("_unusable")
        candidates_df = self.candidates(source_df).select(
            self.key, invalid_key, "source_key", "rank", *columns
        )
        variant_count = greatest(size(collect_set("source_key")), lit(1)).alias(
            "_spellings"
        )
        top_ranked_df = get_top_row_per_key(
            candidates_df, [self.key, "_unusable"], ["rank"], variant_count
        )
        staged_df, metrics = materialize_with_metrics(
            top_ranked_df.select(self.key, *columns, "_spellings"),
            keys=F.sum("_spellings"),
        )
        return StagedMerge(
            self.master,
            self.key,
            columns,
            staged_df.filter(isnotnull(self.key)),
            metrics["keys"] or 0,
        )

    def preview(self, master_df: DataFrame, source_df: DataFrame) -> DataFrame:
        """Count the values that the merge would fill, replace or clear in each owned column."""
        columns = self.owned.schema.names
        conformed_df = add_missing_columns(master_df, self.owned)
        change_counts_df = count_changes(
            conformed_df, self.winners(source_df, *columns), self.key, columns
        )
        return change_counts_df.select(lit(self.master).alias("table_name"), "*")

    def write(
        self,
        draft: DraftRelease,
        master_df: DataFrame,
        staged: StagedMerge,
        operation: str | None = None,
    ) -> TableOutcome:
        """Write the merged master table to `draft` and verify it. Missing owned columns get their defaults.

        Changes are recorded for rollback under the name `operation`, which defaults to ``release-<number>``.
        """
        conformed_df, operation = (
            add_missing_columns(master_df, self.owned),
            operation or f"release-{draft.number}",
        )
        tasks = (
            lambda: draft.write(
                self.master,
                update_from(conformed_df, staged.winners, self.key, staged.owned),
            ),
            lambda: record_merge(
                draft,
                operation,
                self.master,
                conformed_df,
                staged.winners,
                self.key,
                staged.owned,
            ),
            master_df.count,
        )
        written_df, _, expected_count = map_concurrently(draft.spark, call, tasks)
        outcome = staged.verify(written_df, expected_count)
        draft.tables[self.master].properties["merge"] = {
            "operation": operation,
            "key": self.key,
            "owned": staged.owned,
            **asdict(outcome),
        }
        log.info("merged %s", outcome)
        return outcome


# Profile tables of the migrated service, highest priority first.
PROFILE_SOURCES = ("active", "all")


def _prepare_profile_candidates(profile_sources: DataFrame) -> DataFrame:
    source_table = col("source_table")
    raw_id = col("id")
    source_rank = -array_position(lit(list(PROFILE_SOURCES)), source_table)
    return profile_sources.filter(source_table.isin(*PROFILE_SOURCES)).withColumns(
        {
            "source_key": raw_id,
            "id": numeric_key(raw_id),
            # '7' and '007' identify the same executive; prefer the id without leading zeros.
            "rank": struct(
                source_rank.alias("trust"), (-length(raw_id)).alias("brevity")
            ),
            # Only active profiles are given an attractiveness score.
            "attractiveness_score": when(
                source_table == "active", col("attractiveness_score")
            ),
        }
    )


def _prepare_deal_candidates(deal_versions: DataFrame) -> DataFrame:
    return deal_versions.filter("is_active").withColumns(
        {
            "source_key": col("deal_id"),
            "crm_id": col("deal_id"),
            "rank": struct("version", "id"),
        }
    )


PROFILE_MERGE = MasterMerge(
    sources=("profile_sources",),
    owned=TableSpec(
        "executives",
        """enrichment_status string, is_deleted boolean, quality_score decimal(5,2),
        all_job_titles array<string>, enrichment_meta string, vectorization_status string,
        attractiveness_score double, resume_combined string""",
        defaults={
            "enrichment_status": "pending",
            "vectorization_status": "pending",
            "is_deleted": False,
        },
    ),
    key="id",
    candidates=_prepare_profile_candidates,
)

DEAL_MERGE = MasterMerge(
    sources=("deal_versions",),
    owned=TableSpec(
        "deals",
        "notes string, files string, origin string, utm_source string",
        defaults={"notes": "[]", "files": "[]"},
    ),
    key="crm_id",
    candidates=_prepare_deal_candidates,
)

MERGES = (PROFILE_MERGE, DEAL_MERGE)
