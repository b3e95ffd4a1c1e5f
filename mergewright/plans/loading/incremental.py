"""Incrementally load the rows that changed since a table's stored watermark."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from mergewright.functions.dates import timestamp_ntz_literal
from mergewright.operators.ordering import get_top_row_per_key
from mergewright.sources.keyed_table import KeyedTable
from mergewright.sources.target import DraftRelease, Target


@dataclass(frozen=True)
class IncrementalLoad:
    """An incremental load of one target table. ``loaded_by`` holds the run number that last wrote each row.

    The watermark is published in the same release as the rows it covers, so an interrupted run loses
    no data and reruns are idempotent.
    """

    target: Target
    table: str
    key: str = "id"
    changed_at: str = "updated_at"
    deleted_at: str = "deleted_at"

    def start_from(self, snapshot_df: DataFrame, watermark: datetime) -> None:
        """Load the initial snapshot as of `watermark` as run 0, unless the table is already initialised."""
        draft = self.target.draft()
        if self._progress not in draft.properties:
            self._publish(draft, snapshot_df, 0, watermark)

    def load_until(self, source_df: DataFrame, until: datetime) -> None:
        """Apply source changes from the watermark (inclusive) to `until` (exclusive).

        Soft-deleted rows remove their key from the target; all other rows are upserted.
        """
        draft = self.target.draft()
        checkpoint = draft.properties[self._progress]
        watermark = datetime.fromisoformat(checkpoint["watermark"])
        if until > watermark:
            changed_at = col(self.changed_at)
            changes_df = source_df.filter(
                (changed_at >= timestamp_ntz_literal(watermark))
                & (changed_at < timestamp_ntz_literal(until))
            )
            self._publish(draft, changes_df, checkpoint["run"] + 1, until)

    def read(self) -> DataFrame:
        return self.target.current().read(self.table)

    @property
    def _progress(self) -> str:
        return f"incremental.{self.table}"

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        """Return the latest version per key, dropping soft deletes except those in the initial snapshot."""
        latest_df = get_top_row_per_key(versions_df, [self.key], ["loaded_by"])
        return latest_df.filter((col("loaded_by") == 0) | isnull(self.deleted_at))

    def _publish(
        self,
        draft: DraftRelease,
        changes_df: DataFrame,
        run_id: int,
        watermark: datetime,
    ) -> None:
        keyed_table = KeyedTable(self.table, [self.key], self._latest)
        keyed_table.upsert(draft, changes_df.withColumn("loaded_by", lit(run_id)))
        draft.properties[self._progress] = {
            "run": run_id,
            "watermark": watermark.isoformat(),
        }
        draft.publish()
