"""Word-level substring deduplication using Aho-Corasick automata.

1. *Confirm.* Candidate stretches are shuffled into buckets (see `stretches`), where their windows are
   compared word for word. A run of windows that occurs in multiple documents is a *passage*.
2. *Compile.* Each document shard receives the passages that can occur in it and compiles them into
   local automata. Each automaton holds a bounded subset of the corpus's passages.
3. *Match.* Every document is streamed through its shard's automata, which report all occurrences.
"""

import re
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from mergewright.llm.arrays import (
    Columns,
    to_binary_array,
    to_byte_strings,
    find_equal_runs,
    lengths_to_offsets,
    concat_ranges,
    to_struct_lists,
    find_true_runs,
)
from mergewright.llm.frames import compact_storage
from mergewright.llm.long_texts import RangeColumnSpec, SplitRule
from mergewright.llm.shards import Shard, ShardedDocuments, reduce_buckets
from mergewright.llm.stretches import (
    WindowRouting,
    covered_ranges,
    sliding_window_reduce,
    clip_ranges,
    remove_ranges,
)
from mergewright.workspace import materialize

_RESULT_SCHEMA = "n_words long, n_removed long, passages array<struct<start: long, end: long, first_doc_id: long>>"

# Word n-grams of this length rarely repeat by chance.
_ANCHOR_WORDS = 8
# The automaton scans a node's children linearly, so words are encoded in a small alphabet to limit fan-out.
_SYMBOL_BITS = 6


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = 50,
    shard_bytes: int = 2**22,
    bucket_windows: int = 2**18,
    automaton_words: int = 2**18,
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a lower ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization, and windows are matched against
    the original input. Duplicate words are removed from ``text``, preserving the surrounding whitespace.
    Adds ``n_words``, ``n_removed`` and ``passages``: the word ranges shared with any other document, each
    with the id of the first document that contains it.

    Null text stays null and counts as zero words. Rows with a null id are excluded from matching. Repeats
    within one text or across rows with the same id are not removed. Empty input returns an empty DataFrame.

    Each task handles about `shard_bytes` of text, `bucket_windows` windows and an automaton of
    `automaton_words` words; longer texts are split into overlapping chunks. These sizes do not affect the
    result. For a large corpus, increase them as memory allows.
    """
    routing = WindowRouting(
        _WordTokens, window, min(window, _ANCHOR_WORDS), bucket_windows
    )
    # A full window of overlap also determines whether the word after a chunk boundary is removed,
    # along with the whitespace before it.
    shards = ShardedDocuments(docs, shard_bytes, seams=SplitRule(_skip_words, window))
    stretches_df = routing.send(shards, routing.recurring_anchors(shards))
    confirmed_df = reduce_buckets(
        stretches_df,
        lambda bucket: _confirm_duplicate_passages(bucket, window),
        "start int, windows int, first_doc long",
    )
    with compact_storage(docs.sparkSession):
        passages_df = materialize(confirmed_df)

    def deduplicate_shard(shard: Shard) -> Columns:
        words = _WordTokens(shard.texts)
        is_shared, first_doc_ids = _find_duplicate_windows(
            shard, words, window, automaton_words
        )
        text_indices = np.repeat(np.arange(len(shard.texts)), np.diff(words.bounds))
        range_text_indices, starts, ends = covered_ranges(
            is_shared & (first_doc_ids < shard.doc_ids[text_indices]),
            window,
            words.bounds,
        )
        if shard.own:
            owned_start, owned_end = map(words.count_before, shard.own)
            crosses_boundary = np.any((starts < owned_end) & (owned_end < ends))
            range_text_indices, starts, ends = clip_ranges(
                owned_start, owned_end, range_text_indices, starts, ends
            )
            is_shared = is_shared[owned_start:owned_end]
            first_doc_ids = first_doc_ids[owned_start:owned_end]
            text_indices = text_indices[owned_start:owned_end]
            words = _WordTokens(
                pa.array(
                    [shard.own_text.rstrip() if crosses_boundary else shard.own_text]
                )
            )
        run_starts, run_lengths = find_equal_runs(
            is_shared, first_doc_ids, text_indices
        )
        run_starts, run_lengths = (
            run_starts[is_shared[run_starts]],
            run_lengths[is_shared[run_starts]],
        )
        offsets = run_starts - words.bounds[text_indices[run_starts]]
        passage_fields = {
            "start": offsets,
            "end": offsets + run_lengths + window - 1,
            "first_doc_id": first_doc_ids[run_starts],
        }
        return {
            "text": words.without(range_text_indices, starts, ends),
            "n_words": np.diff(words.bounds),
            "n_removed": np.bincount(
                range_text_indices, ends - starts, len(shard.texts)
            ),
            "passages": to_struct_lists(
                text_indices[run_starts], len(shard.texts), **passage_fields
            ),
        }

    range_spec = RangeColumnSpec(
        "passages", "n_words", overlap=window - 1, alike=("first_doc_id",)
    )
    return shards.rewrite(deduplicate_shard, _RESULT_SCHEMA, passages_df, range_spec)


class _WordTokens:
    """Texts tokenized into words on ASCII whitespace."""

    def __init__(self, texts: pa.ChunkedArray):
        self._texts = to_byte_strings(texts)
        self._spaced = b" ".join(self._texts)
        data = np.frombuffer(self._spaced, np.uint8)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        self._starts, self._ends = find_true_runs(in_word)
        self.bounds = np.searchsorted(
            self._starts, lengths_to_offsets([len(text) + 1 for text in self._texts])
        )
        encoded = pc.dictionary_encode(
            to_binary_array(
                data[in_word], lengths_to_offsets(self._ends - self._starts)
            )
        )
        self.codes = encoded.indices.to_numpy()
        self._vocabulary = encoded.dictionary

    @cached_property
    def _hashes(self) -> np.ndarray:
        return np.fromiter(
            map(xxh64_intdigest, self._vocabulary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )

    def symbols(self) -> np.ndarray:
        return self._hashes[self.codes]

    def contents(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        byte_ranges = zip(self._starts[starts].tolist(), self._ends[ends - 1].tolist())
        return [self._spaced[start:end] for start, end in byte_ranges]

    def count_before(self, position: int) -> int:
        """Count the words that start before byte offset `position` in the first text."""
        return int(np.searchsorted(self._starts, position))

    def spelling(self) -> tuple[str, int]:
        """Encode all words as fixed-width codes; return the encoded string and the characters per word.

        Each character also encodes its position within the word, which keeps matches word-aligned.
        """
        width = max(1, -(-len(self._vocabulary).bit_length() // _SYMBOL_BITS))
        code_units = np.empty((len(self.codes), width), "<u2")
        for position in range(width):
            digits = (self.codes >> _SYMBOL_BITS * position) % 2**_SYMBOL_BITS
            code_units[:, position] = digits + (position << _SYMBOL_BITS)
        return code_units.tobytes().decode("utf-16-le"), width

    def without(
        self, texts: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """Return the texts with the given word ranges removed. `texts` holds each range's text index."""
        bounds = lengths_to_offsets([len(text) for text in self._texts])
        byte_ranges = self._starts[starts] - texts, self._ends[ends - 1] - texts
        return remove_ranges(b"".join(self._texts), bounds, *byte_ranges)


def _skip_words(text: memoryview, position: int, count: int) -> int:
    """Skip the word at `position` and `count` more, and return the byte offset of the next word."""
    return (
        re.compile(rb"\S*+\s*+(?:\S++\s*+){0,%d}" % count).match(text, position).end()
    )


def _confirm_duplicate_passages(stretches: Columns, window: int) -> Columns:
    """Return a bucket's shared passages, each with its location in the source shard and first document id."""
    words = _WordTokens(stretches["content"])
    window_counts = np.diff(words.bounds) - window + 1
    offsets = concat_ranges(0, window_counts)
    stretch_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    # Prefix doubling gives two windows the same id if and only if they are equal (Karp et al., 1972).
    window_ids = sliding_window_reduce(words.codes, window, _encode_pairs)[
        words.bounds[stretch_indices] + offsets
    ]
    doc_ids = stretches["first_doc"][stretch_indices]
    min_doc_ids = np.full(len(words.codes), doc_ids.max())
    is_shared_by_id = np.zeros(len(words.codes), bool)
    np.minimum.at(min_doc_ids, window_ids, doc_ids)
    first_doc_ids = min_doc_ids[window_ids]
    is_shared_by_id[
        window_ids[(doc_ids > first_doc_ids) | stretches["recurs"][stretch_indices]]
    ] = True

    is_shared = is_shared_by_id[window_ids]
    run_starts, run_lengths = find_equal_runs(stretch_indices, is_shared, first_doc_ids)
    run_starts, run_lengths = (
        run_starts[is_shared[run_starts]],
        run_lengths[is_shared[run_starts]],
    )
    return {
        "shard": stretches["shard"][stretch_indices[run_starts]],
        "start": stretches["start"][stretch_indices[run_starts]] + offsets[run_starts],
        "windows": run_lengths,
        "first_doc": first_doc_ids[run_starts],
    }


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return pc.dictionary_encode(
        pa.array((left.astype(np.int64) << 32) | right)
    ).indices.to_numpy()


def _find_duplicate_windows(
    shard: Shard, words: _WordTokens, window: int, automaton_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """For the window starting at each word, return whether it is shared and, if so, its first document id."""
    encoded_text, width = words.spelling()
    is_shared = np.zeros(len(words.codes), bool)
    first_doc_ids = np.zeros(len(words.codes), np.int64)
    for automaton in _build_automata(
        shard.received, encoded_text, width, window, automaton_words
    ):
        for has_id, (start, end) in zip(shard.has_id, pairwise(words.bounds.tolist())):
            matches = (
                automaton.iter(encoded_text[start * width : end * width])
                if has_id
                else ()
            )
            for last_char_index, (num_windows, first_doc_id) in matches:
                run_end = start + last_char_index // width - window + 2
                is_shared[run_end - num_windows : run_end] = True
                first_doc_ids[run_end - num_windows : run_end] = first_doc_id
    return is_shared, first_doc_ids


def _build_automata(
    passages: Columns, encoded_text: str, width: int, window: int, automaton_words: int
) -> Iterator[ahocorasick.Automaton]:
    """Yield automata that together cover all `passages`. Each is cleared when the next one is requested."""
    automaton, word_count = ahocorasick.Automaton(), 0
    columns = (passages[name].tolist() for name in ("start", "windows", "first_doc"))
    for start, num_windows, first_doc_id in zip(*columns):
        if word_count >= automaton_words:
            automaton.make_automaton()
            yield automaton
            automaton.clear()
            word_count = 0
        length = num_windows + window - 1
        automaton.add_word(
            encoded_text[start * width : (start + length) * width],
            (num_windows, first_doc_id),
        )
        word_count += length
    if word_count:
        automaton.make_automaton()
        yield automaton
