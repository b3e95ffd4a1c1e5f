"""Apply streaming micro-batches to a target with exactly-once semantics."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mergewright.session import spark_settings
from mergewright.sources.keyed_table import KeyedTable
from mergewright.sources.target import DraftRelease, Release, Target


class LiveTable(ABC):
    """A table maintained by a streaming query. Subclasses define how each micro-batch is applied."""

    name: str
    output_mode = "append"
    # Spark config overrides for this stream only; a streaming query clones the session when it starts.
    settings: ClassVar[Mapping[str, str]] = {}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the Structured Streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, draft: DraftRelease, batch_df: DataFrame) -> None:
        """Write the changes from one micro-batch of the prepared stream to `draft`."""

    def settle(self, draft: DraftRelease) -> bool:
        """Run any work deferred by earlier batches and return whether there was any."""
        return False

    def read(self, release: Release) -> DataFrame:
        """Read the table as of `release`."""
        return release.read(self.name)

    def start(
        self,
        stream_df: DataFrame,
        target: Target,
        *,
        settle_every: int | None = None,
        **trigger,
    ) -> StreamingQuery:
        """Start or resume the stream; `trigger` is passed to ``DataStreamWriter.trigger``.

        The batch ID is committed atomically with the data. When Spark replays the last batch after a restart,
        it is skipped if it was already committed. If `settle_every` is set, deferred work runs at least once
        every `settle_every` batches.
        """
        batch_id_key = f"stream.{self.name}.batch"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            draft = Target(batch_df.sparkSession, target.root).draft()
            if batch_id <= draft.properties.get(batch_id_key, -1):
                # A stateful query only commits its state once the batch has been fully consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            self.apply(draft, batch_df)
            if settle_every and (batch_id + 1) % settle_every == 0:
                self.settle(draft)
            draft.properties[batch_id_key] = batch_id
            draft.publish()

        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        writer = writer.option(
            "checkpointLocation", f"{target.root}/checkpoints/{self.name}"
        )
        with spark_settings(stream_df.sparkSession, self.settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame, target: Target) -> DataFrame:
        """Process all available data, stop the stream, run any deferred work and return the stored result."""
        self.start(stream_df, target, availableNow=True).awaitTermination()
        if self.settle(draft := target.draft()):
            draft.publish()
        return self.read(target.current())


class KeyedLiveTable(LiveTable):
    """A live table updated by key, where each batch's cost depends only on the size of its changes.

    Batches only stage their changes. `read` includes staged changes immediately; jobs that read `table` as
    plain Parquet see them only after `settle` has merged them.
    """

    table: KeyedTable

    @abstractmethod
    def changes(self, draft: DraftRelease, batch_df: DataFrame) -> DataFrame:
        """Return the changes to `table` for one micro-batch of the prepared stream."""

    def apply(self, draft: DraftRelease, batch_df: DataFrame) -> None:
        self.table.stage(draft, self.changes(draft, batch_df))

    def settle(self, draft: DraftRelease) -> bool:
        return self.table.settle(draft)

    def read(self, release: Release) -> DataFrame:
        return self.table.read(release)
