"""A published table that supports upserts, either applied immediately or staged for a later merge."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from mergewright.operators.stacking import union_all
from mergewright.sizing import estimate_size_bytes
from mergewright.sources.target import DraftRelease, Release
from mergewright.workspace import materialize_with_metrics

# Capped because each bucket is a directory that every release has to list.
MAX_BUCKETS = 4096

# Number of staging directories, each holding the same number of batches, that are compacted into one.
COMPACTED_FOLDERS = 16


def get_staging_table_name(table: str) -> str:
    """Return the name of the staging table that holds unmerged changes to `table`."""
    return f"{table}_staged"


@dataclass(frozen=True)
class KeyedTable:
    """A table whose rows and changes are reduced per `key` by an associative, commutative `combine` function.

    `complete` fills in columns missing from partial updates using the stored rows. As the table grows, it is
    split into more hash buckets of at most about `bucket_bytes` each.

    `upsert` rewrites every affected bucket, and a few thousand keys are enough to affect all of them. Writers
    with many small batches should therefore `stage` them and merge them together with `settle`.
    """

    name: str
    key: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]
    complete: Callable[[DataFrame, DataFrame], DataFrame] = (
        lambda changes, stored: changes
    )
    bucket_bytes: int = 64 * 2**20

    def read(self, release: Release) -> DataFrame:
        """Return the current rows with any staged changes applied."""
        stored = release.read(self.name)
        if self._staging not in release.tables:
            return stored
        return self._merged(stored, release.read(self._staging))

    def upsert(self, draft: DraftRelease, changes: DataFrame) -> None:
        """Merge `changes` immediately. The first batch creates the table and must contain all columns."""
        if self.name not in draft.tables:
            self._replace(draft, None, self.combine(changes), 1)
        else:
            num_buckets = self._buckets(draft)
            affected_buckets = None
            if num_buckets > 1:
                changes, metrics = materialize_with_metrics(
                    changes, buckets=collect_set(self._bucket(num_buckets))
                )
                affected_buckets = set(metrics["buckets"])
            self._replace(
                draft,
                affected_buckets,
                self._merged(draft.read(self.name, affected_buckets), changes),
                num_buckets,
            )
        self._split_if_outgrown(draft)

    def stage(self, draft: DraftRelease, changes: DataFrame) -> None:
        """Stage `changes` without reading or rewriting the main table, or create it from them if it is missing.

        Staged changes are merged once they are as large as the main table, at which point the merge costs
        at most about twice as much as staging them did.
        """
        if self.name not in draft.tables:
            self.upsert(draft, changes)
            return
        draft.append(self._staging, self.combine(changes))
        self._gather_staged(draft)
        if estimate_size_bytes(draft.read(self._staging)) >= self._bytes_per_bucket(
            draft
        ) * self._buckets(draft):
            self.settle(draft)

    def settle(self, draft: DraftRelease) -> bool:
        """Merge the staged changes into the table and return whether there were any."""
        if self._staging not in draft.tables:
            return False
        self.upsert(draft, draft.read(self._staging))
        del draft.tables[self._staging]
        return True

    @property
    def _staging(self) -> str:
        return get_staging_table_name(self.name)

    def _merged(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        return self.combine(union_all([stored, self.complete(changes, stored)]))

    def _gather_staged(self, draft: DraftRelease) -> None:
        """Compact staging directories to keep their count logarithmic in the number of batches."""
        staging_table = draft.tables[self._staging]
        num_batches = staging_table.properties["batches"] = (
            staging_table.properties.get("batches", 0) + 1
        )
        while num_batches % COMPACTED_FOLDERS == 0:
            recent_changes = draft.scan(
                self._staging, staging_table.folders[-COMPACTED_FOLDERS:]
            )
            staging_table.folders = staging_table.folders[:-COMPACTED_FOLDERS]
            draft.append(self._staging, self.combine(recent_changes))
            num_batches //= COMPACTED_FOLDERS

    def _split_if_outgrown(self, draft: DraftRelease) -> None:
        num_buckets = self._buckets(draft)
        size_ratio = self._bytes_per_bucket(draft) // self.bucket_bytes
        if size_ratio and num_buckets < MAX_BUCKETS:
            self._replace(
                draft,
                None,
                draft.read(self.name),
                min(4 * size_ratio * num_buckets, MAX_BUCKETS),
            )

    def _replace(
        self,
        draft: DraftRelease,
        affected_buckets: set[int] | None,
        df: DataFrame,
        num_buckets: int,
    ) -> None:
        bucket_id = self._bucket(num_buckets)
        if num_buckets > 1:
            df = (
                df.withColumn("_bucket", bucket_id)
                .hint("rebalance", "_bucket")
                .drop("_bucket")
            )
        if affected_buckets is None:
            draft.write(self.name, df, bucket_id)
        else:
            draft.clear(self.name, affected_buckets)
            draft.append(self.name, df, bucket_id)
        draft.tables[self.name].properties["buckets"] = num_buckets

    def _buckets(self, release: Release) -> int:
        return release.tables[self.name].properties.get("buckets", 1)

    def _bytes_per_bucket(self, release: Release) -> int:
        """Estimate the bucket size from the first bucket, since hashing distributes rows evenly."""
        sample_folders = release.tables[self.name].folders[:1]
        return (
            estimate_size_bytes(release.scan(self.name, sample_folders))
            if sample_folders
            else 0
        )

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(*self.key), lit(num_buckets))
