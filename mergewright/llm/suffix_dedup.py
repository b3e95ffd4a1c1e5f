"""Byte-level substring deduplication using a depth-limited suffix array.

Whether an n-byte window is duplicated depends only on the first n bytes of its suffix, so suffixes are
MSD radix sorted to that depth only. The groups still tied at that depth are exactly the duplicate
windows. The first digit is the suffix's bucket (see `stretches`), which Spark's shuffle sorts on. The
remaining digits are the bytes themselves, which each bucket sorts on in memory.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mergewright.llm.arrays import (
    Columns,
    changes,
    find_equal_runs,
    to_buffer_and_offsets,
    concat_ranges,
    to_struct_lists,
)
from mergewright.llm.frames import compact_storage
from mergewright.llm.long_texts import RangeColumnSpec, SplitRule
from mergewright.llm.shards import Shard, ShardedDocuments, reduce_buckets
from mergewright.llm.stretches import (
    DuplicateStretches,
    WindowRouting,
    covered_ranges,
    clip_ranges,
    remove_ranges,
)
from mergewright.workspace import materialize

_RESULT_SCHEMA = (
    "n_bytes long, removed array<struct<start: long, end: long>>, kept_bytes binary"
)


def remove_repeated_bytes(
    docs: DataFrame,
    *,
    window: int = 50,
    shard_bytes: int = 2**22,
    bucket_windows: int = 2**19
) -> DataFrame:
    """Remove every sequence of `window` bytes that also occurs in a document with a lower ``doc_id``.

    Windows are matched against the original input, may overlap, and never span documents. Adds ``n_bytes``
    (the input length), the maximal ``removed`` byte ranges and ``kept_bytes``. ``text`` is replaced with
    the remaining content, excluding any partially removed characters.

    Null text stays null and counts as empty. Rows with a null id are excluded from matching. Repeats
    within one text or across rows with the same id are not removed. Empty input returns an empty DataFrame.

    Each task handles about `shard_bytes` of text or `bucket_windows` suffixes; longer texts are split into
    overlapping chunks. Neither size affects the result. For a large corpus, increase both as memory allows.
    """
    routing = WindowRouting(_ByteTokens, window, (window + 1) // 2, bucket_windows)
    shards = ShardedDocuments(
        docs, shard_bytes, seams=SplitRule(_skip_bytes, window - 1)
    )
    recurring = routing.recurring_anchors(shards)
    stretches_df = routing.send(shards, recurring)
    with compact_storage(docs.sparkSession):
        duplicates_df = materialize(
            reduce_buckets(
                stretches_df,
                lambda bucket: _find_duplicate_windows(bucket, window),
                "start int, windows int",
            )
        )

    def deduplicate_shard(shard: Shard) -> Columns:
        tokens = _ByteTokens(shard.texts)
        is_duplicate = np.zeros(len(tokens.data), bool)
        is_duplicate[
            concat_ranges(shard.received["start"], shard.received["windows"])
        ] = True
        for duplicates in reversed(routing.outgoing(shard, tokens)[1]):
            _propagate_duplicate_flags(is_duplicate, duplicates)
        text_indices, starts, ends = covered_ranges(is_duplicate, window, tokens.bounds)
        if shard.own:
            text_indices, starts, ends = clip_ranges(
                *shard.own, text_indices, starts, ends
            )
            tokens = _ByteTokens(pa.array([shard.own_text]))
        text_starts = tokens.bounds[text_indices]
        return {
            "text": remove_ranges(
                tokens.data,
                tokens.bounds,
                *tokens.whole_characters(text_indices, starts, ends)
            ),
            "n_bytes": np.diff(tokens.bounds),
            "removed": to_struct_lists(
                text_indices,
                len(shard.texts),
                start=starts - text_starts,
                end=ends - text_starts,
            ),
            "kept_bytes": remove_ranges(tokens.data, tokens.bounds, starts, ends),
        }

    shard_inputs_df = duplicates_df.unionByName(
        recurring.parcels, allowMissingColumns=True
    )
    return shards.rewrite(
        deduplicate_shard,
        _RESULT_SCHEMA,
        shard_inputs_df,
        RangeColumnSpec("removed", "n_bytes"),
    )


def sort_suffixes(
    data: bytes, suffix_starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix-sort the suffixes of `data` at `suffix_starts` by their first `depth` bytes.

    Returns indices into `suffix_starts` in sorted order, and group ids shared by equal prefixes. A suffix
    is dropped as soon as its prefix is unique, so only repeated ones are returned.
    """
    uint64_view = np.ndarray(len(data), ">u8", data + bytes(7), strides=(1,))
    indices = np.arange(len(suffix_starts))
    group_ids = np.zeros(len(suffix_starts), np.uint64)
    sorted_depth = 0
    while sorted_depth < depth and len(indices):
        # Use the widest digit that fits alongside the group id in a 64-bit sort key.
        width = min((64 - int(group_ids[-1]).bit_length()) // 8, depth - sorted_depth)
        digits = uint64_view[suffix_starts[indices] + sorted_depth] >> np.uint64(
            64 - 8 * width
        )
        keys = (group_ids << np.uint64(8 * width)) | digits
        order = np.argsort(keys, kind="stable" if sorted_depth else "quicksort")
        is_group_start = changes(keys[order])
        is_repeated = ~(is_group_start & np.append(is_group_start[1:], True))
        indices = indices[order[is_repeated]]
        group_ids = np.cumsum(is_group_start[is_repeated], dtype=np.uint64)
        sorted_depth += width
    return indices, group_ids


class _ByteTokens:
    """Texts tokenized into UTF-8 bytes."""

    def __init__(self, texts: pa.ChunkedArray):
        self.data, self.bounds = to_buffer_and_offsets(texts)

    def symbols(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def contents(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        return [
            self.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def whole_characters(
        self, texts: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> list[np.ndarray]:
        """Expand sorted byte ranges to UTF-8 character boundaries. `texts` holds each range's text index."""
        symbols = self.symbols()
        for _ in range(3):
            starts = starts - (
                (symbols[starts] >> 6 == 0b10) & (starts > self.bounds[texts])
            )
            ends = ends + (
                (symbols.take(ends, mode="clip") >> 6 == 0b10)
                & (ends < self.bounds[texts + 1])
            )
        starts[1:] = np.maximum(starts[1:], ends[:-1])
        return [starts[starts < ends], ends[starts < ends]]


def _skip_bytes(text: memoryview, position: int, count: int) -> int:
    """Return the offset of the first character that starts at least `count` bytes after `position`."""
    position = min(position + count, len(text))
    for _ in range(3):
        position += position < len(text) and text[position] >> 6 == 0b10
    return position


def _find_duplicate_windows(stretches: Columns, window: int) -> Columns:
    """Return the runs of windows in a bucket's stretches that also occur in a document with a lower id."""
    data, bounds = to_buffer_and_offsets(stretches["content"])
    window_counts = np.diff(bounds) - window + 1
    suffix_starts = concat_ranges(bounds[:-1], window_counts)
    stretch_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    repeated_indices, group_ids = sort_suffixes(data, suffix_starts, window)
    doc_ids = stretches["first_doc"][stretch_indices[repeated_indices]]
    group_starts, group_sizes = find_equal_runs(group_ids)
    is_duplicate = np.zeros(len(suffix_starts), bool)
    is_duplicate[repeated_indices] = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, group_starts), group_sizes
    )

    run_starts, run_lengths = find_equal_runs(stretch_indices, is_duplicate)
    run_starts, run_lengths = (
        run_starts[is_duplicate[run_starts]],
        run_lengths[is_duplicate[run_starts]],
    )
    run_stretch_indices = stretch_indices[run_starts]
    starts = (
        stretches["start"][run_stretch_indices]
        + suffix_starts[run_starts]
        - bounds[run_stretch_indices]
    )
    return {
        "shard": stretches["shard"][run_stretch_indices],
        "start": starts,
        "windows": run_lengths,
    }


def _propagate_duplicate_flags(
    is_duplicate: np.ndarray, duplicates: DuplicateStretches
) -> None:
    """Update `is_duplicate` in place for stretches that were deduplicated before the shuffle.

    A copy with a higher document id than its original is fully flagged; others inherit the original's flags.
    """
    copies = duplicates.copies
    originals = duplicates.originals
    columns = (
        copies.starts,
        originals.starts,
        copies.windows,
        copies.first_docs > originals.first_docs,
    )
    for copy_start, original_start, num_windows, is_later_doc in zip(
        *(column.tolist() for column in columns)
    ):
        is_duplicate[copy_start : copy_start + num_windows] = (
            is_later_doc or is_duplicate[original_start : original_start + num_windows]
        )
