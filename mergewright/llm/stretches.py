"""Partition a corpus so that identical windows share a size-bounded bucket, with minimal shuffling.

A *window* is a fixed number of consecutive tokens in one document. Its *anchor* is the minimum hash of
the shorter n-grams it contains (winnowing: Schleimer et al., 2003), and a *stretch* is a run of windows
with the same anchor. Identical windows have the same anchor, so a stretch whose anchor is unique in the
corpus has no duplicates and is not shuffled. The remaining stretches are partitioned by anchor.

Two measures limit bucket skew. Each shard deduplicates its stretches before the shuffle, and stretches
with a hot anchor (one that would fill a bucket alone) are split into single windows and partitioned by
window hash.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from math import ceil
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit

from mergewright.llm.arrays import (
    Columns,
    to_binary_array,
    changes,
    mix64,
    lengths_to_offsets,
    find_segment_indices,
    concat_ranges,
    find_true_runs,
)
from mergewright.llm.frames import compact_storage
from mergewright.llm.shards import Shard, ShardedDocuments, reduce_buckets
from mergewright.workspace import materialize_with_metrics

# Number of windows hashed per batch, sized so the working set fits in the CPU cache.
_WINDOW_BATCH_SIZE = 2**15


class Tokens(Protocol):
    """Texts concatenated into one token sequence; text i spans ``[bounds[i], bounds[i + 1])``."""

    bounds: np.ndarray

    def symbols(self) -> np.ndarray:
        """Return an unsigned integer per token. Equal tokens map to the same value in every task."""

    def contents(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the text of each token range."""


@dataclass(frozen=True)
class Stretches:
    """Columnar stretches: start offset, window count, anchor, and the min and max known document id."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    first_docs: np.ndarray
    last_docs: np.ndarray

    def __getitem__(self, index: np.ndarray) -> "Stretches":
        return Stretches(*(column[index] for column in vars(self).values()))

    def __add__(self, other: "Stretches") -> "Stretches":
        return Stretches(*map(np.append, vars(self).values(), vars(other).values()))

    def split(self, max_windows: int) -> "Stretches":
        """Split each stretch into runs of at most `max_windows` windows."""
        part_counts = -(-self.windows // max_windows)
        parents = self[np.repeat(np.arange(len(part_counts)), part_counts)]
        offsets = concat_ranges(0, part_counts) * max_windows
        window_counts = np.minimum(parents.windows - offsets, max_windows)
        return Stretches(
            parents.starts + offsets,
            window_counts,
            parents.anchors,
            parents.first_docs,
            parents.last_docs,
        )


@dataclass(frozen=True)
class DuplicateStretches:
    """Stretches dropped by shard-local deduplication, each paired with its retained first occurrence."""

    copies: Stretches
    originals: Stretches


@dataclass(frozen=True)
class RecurringAnchors:
    """Per-shard batches of each recurring ``anchor`` and its ``crowded`` (hot key) flag, plus a stretch count."""

    parcels: DataFrame
    stretches: int


@dataclass(frozen=True)
class WindowRouting:
    """Routes windows of `window` tokens to buckets. `anchor` and `bucket_windows` affect only performance."""

    tokenize: Callable[[pa.ChunkedArray], Tokens]
    window: int
    anchor: int
    bucket_windows: int

    def __post_init__(self):
        if not 1 <= self.anchor <= self.window:
            raise ValueError(
                "a window needs at least one token, and its anchor must fit into it"
            )

    @property
    def _reach(self) -> int:
        """The number of windows that contain a given n-gram of `anchor` tokens."""
        return self.window - self.anchor + 1

    def recurring_anchors(self, docs: ShardedDocuments) -> RecurringAnchors:
        """Count anchors across the corpus and return, for each shard, those that occur more than once."""
        num_buckets = self._buckets(docs, docs.total_bytes / self._reach)

        def count_anchors(shard: Shard) -> Columns:
            stretches = self._stretches(shard, self.tokenize(shard.texts))
            anchors, counts = np.unique(stretches.anchors, return_counts=True)
            return {"bucket": anchors % num_buckets, "anchor": anchors, "count": counts}

        def filter_recurring(anchor_counts: Columns) -> Columns:
            _, group_ids = np.unique(anchor_counts["anchor"], return_inverse=True)
            totals = np.bincount(group_ids, anchor_counts["count"])[group_ids]
            flagged = {
                **anchor_counts,
                "crowded": totals * self._reach > self.bucket_windows,
            }
            return {name: values[totals > 1] for name, values in flagged.items()}

        schema = "anchor long, count int"
        with compact_storage(docs.spark):
            recurring_df, metrics = materialize_with_metrics(
                reduce_buckets(
                    docs.send(count_anchors, schema),
                    filter_recurring,
                    f"{schema}, crowded boolean",
                ),
                stretches=F.sum(
                    aggregate("count", lit(0).cast("long"), lambda acc, x: acc + x)
                ),
            )
        return RecurringAnchors(recurring_df.drop("count"), metrics["stretches"] or 0)

    def send(self, docs: ShardedDocuments, recurring: RecurringAnchors) -> DataFrame:
        """Return batches of stretches with a recurring anchor, bucketed to co-locate identical windows.

        Each stretch carries its ``start`` offset in its ``shard``, its ``content``, the ``first_doc`` that
        contains it in that shard, and whether it ``recurs`` in another document of the same shard.
        """
        num_buckets = self._buckets(docs, recurring.stretches * (self._reach + 1) / 2)

        def emit_stretches(shard: Shard) -> Columns:
            tokens = self.tokenize(shard.texts)
            stretches, _ = self.outgoing(shard, tokens)
            return {
                "bucket": stretches.anchors % num_buckets,
                "start": stretches.starts,
                "content": pa.array(self._contents(tokens, stretches), pa.binary()),
                "first_doc": stretches.first_docs,
                "recurs": stretches.first_docs != stretches.last_docs,
            }

        return docs.send(
            emit_stretches,
            "start int, content binary, first_doc long, recurs boolean",
            recurring.parcels,
        )

    def outgoing(
        self, shard: Shard, tokens: Tokens
    ) -> tuple[Stretches, list[DuplicateStretches]]:
        """Return the stretches to shuffle and the duplicates dropped by each deduplication pass.

        The shard must already have received its recurring anchors.
        """
        stretches = self._stretches(shard, tokens)
        anchors = shard.received["anchor"]
        distinct, duplicates = self._fold(
            tokens, stretches[_is_in(stretches.anchors, anchors)]
        )
        is_hot = _is_in(distinct.anchors, anchors[shard.received["crowded"]])
        if not is_hot.any():
            return distinct, [duplicates]
        hot_windows, duplicate_windows = self._fold(tokens, distinct[is_hot].split(1))
        symbols = tokens.symbols()
        hashes = np.zeros(len(hot_windows.starts), np.uint64)
        for offset in range(self.window):
            hashes = mix64(hashes + symbols[hot_windows.starts + offset])
        return distinct[~is_hot] + replace(
            hot_windows, anchors=hashes.view(np.int64)
        ), [duplicates, duplicate_windows]

    def _buckets(self, docs: ShardedDocuments, estimated_load: float) -> int:
        return max(
            docs.spark.sparkContext.defaultParallelism,
            ceil(estimated_load / self.bucket_windows),
        )

    def _contents(self, tokens: Tokens, stretches: Stretches) -> list[bytes]:
        return tokens.contents(
            stretches.starts, stretches.starts + stretches.windows + self.window - 1
        )

    def _stretches(self, shard: Shard, tokens: Tokens) -> Stretches:
        """Group the shard's windows into stretches in text order, skipping documents with a null id."""
        run_starts, run_anchors = self._anchor_runs(tokens.symbols())
        start_limits = np.maximum(
            tokens.bounds[1:] - self.window + 1, tokens.bounds[:-1]
        )
        boundaries = np.sort(np.concatenate([run_starts, tokens.bounds, start_limits]))
        starts = boundaries[:-1]
        window_counts = np.diff(boundaries)
        starts = starts[window_counts > 0]
        window_counts = window_counts[window_counts > 0]
        text_indices = find_segment_indices(starts, tokens.bounds)
        is_valid = (starts < start_limits[text_indices]) & shard.has_id[text_indices]
        starts = starts[is_valid]
        doc_ids = shard.doc_ids[text_indices[is_valid]]
        anchors = run_anchors[find_segment_indices(starts, run_starts)]
        return Stretches(
            starts, window_counts[is_valid], anchors, doc_ids, doc_ids
        ).split(self._reach)

    def _anchor_runs(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and anchor of each run of windows that share an anchor."""
        starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        for batch_start in range(0, len(symbols) - self.window + 1, _WINDOW_BATCH_SIZE):
            batch = symbols[
                batch_start : batch_start + _WINDOW_BATCH_SIZE + self.window - 1
            ].astype(np.uint64)
            hashes = sliding_window_reduce(
                batch,
                self.anchor,
                lambda left, right: mix64(left) + right * np.uint64(3),
            )
            min_hashes = sliding_window_reduce(mix64(hashes), self._reach, np.minimum)
            changed = np.flatnonzero(changes(min_hashes))
            starts.append(batch_start + changed)
            anchors.append(min_hashes[changed])
        starts = np.concatenate(starts)
        anchors = np.concatenate(anchors)
        changed = changes(anchors)
        return starts[changed], anchors[changed].view(np.int64)

    def _fold(
        self, tokens: Tokens, stretches: Stretches
    ) -> tuple[Stretches, DuplicateStretches]:
        """Deduplicate stretches by content, keeping the first occurrence, which has the lowest document id."""
        contents = pa.array(self._contents(tokens, stretches), pa.large_binary())
        group_ids = pc.dictionary_encode(contents).indices.to_numpy()
        _, first_indices = np.unique(group_ids, return_index=True)
        distinct = stretches[first_indices]
        np.maximum.at(distinct.last_docs, group_ids, stretches.last_docs)
        is_duplicate = first_indices[group_ids] != np.arange(len(group_ids))
        return distinct, DuplicateStretches(
            stretches[is_duplicate], distinct[group_ids[is_duplicate]]
        )


def sliding_window_reduce(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of `width` values by repeatedly combining two halves, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def covered_ranges(
    start_mask: np.ndarray, window: int, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge the windows flagged in `start_mask` into maximal ranges; return text indices, starts and ends."""
    starts, ends = find_true_runs(start_mask)
    if window == 1:
        split_points = np.unique(bounds[(bounds > 0) & (bounds < len(start_mask))])
        split_points = split_points[
            start_mask[split_points - 1] & start_mask[split_points]
        ]
        starts = np.sort(np.append(starts, split_points))
        ends = np.sort(np.append(ends, split_points))
    text_indices = find_segment_indices(starts, bounds)
    ends = ends + window - 1
    is_range_start = changes(text_indices)
    is_range_start[1:] |= starts[1:] > ends[:-1]
    return (
        text_indices[is_range_start],
        starts[is_range_start],
        ends[np.roll(is_range_start, -1)],
    )


def clip_ranges(
    lower: int,
    upper: int,
    text_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Clip `covered_ranges` output to ``[lower, upper)``; return non-empty ranges relative to `lower`."""
    starts = starts.clip(lower, upper) - lower
    ends = ends.clip(lower, upper) - lower
    return text_indices[starts < ends], starts[starts < ends], ends[starts < ends]


def remove_ranges(
    data: bytes, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove byte ranges from the texts in `data`. Ranges must be sorted and must not span texts."""
    retained = b"".join(
        data[start:end]
        for start, end in zip([0, *ends.tolist()], [*starts.tolist(), len(data)])
    )
    return to_binary_array(
        retained,
        bounds - lengths_to_offsets(ends - starts)[np.searchsorted(starts, bounds)],
    )


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, value_set=pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )
