"""Detect benchmark items in training documents using spaced seeds, which tolerate word substitutions.

A *seed* hashes the words at the 1s of a mask and ignores those at its 0s (Ma et al., 2002). The masks
are chosen so that, wherever the allowed substitutions fall in a window, at least one mask avoids them.
Document seeds are joined with benchmark seeds, and each hit is verified by comparing the surrounding words.
Shorter items use shorter masks and allow fewer substitutions, down to a single seed for the whole item.

The benchmark can be any size. A Bloom filter of its seeds, sized to the benchmark up to a limit, drops
nearly all corpus seeds before the shuffle.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from mergewright.llm.arrays import (
    GOLDEN_RATIO_64,
    Columns,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_strings,
)
from mergewright.llm.frames import (
    SLICE_BYTES,
    TEXT_KEY_SCHEMA,
    join_results,
    map_batches,
    text_key,
)
from mergewright.llm.words import Words, iter_overlapping_pieces
from mergewright.operators.skew import salted_join
from mergewright.workspace import materialize, materialize_with_metrics

_SEED_SCHEMA = f"{TEXT_KEY_SCHEMA}, seed long, mask int, start long, end long, n_words long, context array<long>"
# Bit offsets within a seed from which the Bloom filter's probe positions are taken.
_PROBE_SHIFTS = (0, 11, 22, 33)
# With four probes, this keeps the false positive rate below one in a million.
_FILTER_BITS_PER_SEED = 128


@dataclass(frozen=True)
class SeedScheme:
    """Seed `masks` that match `window` words with up to `substitutions`, for items at least that long."""

    window: int = 13
    substitutions: int = 2
    masks: Sequence[str] = ("1011111", "1110001101")

    def __post_init__(self):
        if any(
            set(mask) - set("01") or mask.strip("0") != mask or not mask
            for mask in self.masks
        ):
            raise ValueError(
                "a mask is a string of 0s and 1s that begins and ends with a 1"
            )
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(
                all(shift + position not in replaced for position in positions)
                for positions in self.places
                for shift in range(self.window - positions[-1])
            ):
                raise ValueError(f"no mask fits between substitutions at {replaced}")

    @property
    def places(self) -> list[list[int]]:
        """The positions that each mask hashes."""
        return [
            [position for position, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]


SCHEMES = (
    SeedScheme(),
    SeedScheme(9, 1, ("1101101",)),
    SeedScheme(6, 1, ("11011", "101101")),
    *(SeedScheme(n_words, 0, ("1" * n_words,)) for n_words in range(5, 0, -1)),
)


@dataclass(frozen=True)
class _SeedMask:
    """The word positions (`places`) to hash for items whose word count is in `lengths`."""

    places: Sequence[int]
    lengths: range


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    schemes: Sequence[SeedScheme] = SCHEMES,
    *,
    max_filter_bits: int = 2**29,
    piece_chars: int = SLICE_BYTES,
) -> DataFrame:
    """Add a ``contaminated`` flag and the ``overlaps`` with matching benchmark items (``item_id``, ``text``).

    An overlap is an aligned run of words as long as the widest scheme's window, or an entire shorter item.
    The widest scheme that fits the item sets the number of substitutions allowed. By default that is 2 in
    13 words, 1 for items of 6 to 12 words, and none for shorter items. An item such as "yes" therefore flags
    every text containing that word; only items with no words can never match. Case and punctuation are
    ignored. Each overlap reports the ``item_id``, the ``start`` and ``end`` of its verified seeds in code
    points, and the maximum number of matching words in one window.

    The result depends only on a row's text, so duplicate rows and null ids need no special handling. Null and
    empty texts are never flagged, an empty benchmark flags nothing, and empty input returns no rows. Items
    without an id are reported with a null id. Very long texts are read in overlapping chunks of
    `piece_chars`. That setting and `max_filter_bits`, which caps the size of the broadcast Bloom filter,
    affect only performance; the default suits a benchmark of up to five million words.
    """
    schemes = sorted(schemes, key=lambda scheme: -scheme.window)
    if schemes[-1].window != 1:
        raise ValueError(
            "without a scheme for one word, the shortest items could not be found"
        )
    window = schemes[0].window
    masks = _enumerate_masks(schemes)

    def extract_item_seeds(batch: pa.RecordBatch) -> Columns:
        return _extract_seeds(
            batch["key"], Words(to_strings(batch["text"])), masks, window
        )

    seeds = map_batches(
        benchmark.select(text_key("item_id"), "text"), extract_item_seeds, _SEED_SCHEMA
    )
    max_substitutions = coalesce(
        *(when(col("n_words") >= s.window, s.substitutions) for s in schemes)
    )
    item_seeds = seeds.withColumn(
        "needed", least("n_words", lit(window)) - max_substitutions
    ).selectExpr(
        "seed", "mask", "key.id AS item_id", "needed", "context AS item_context"
    )
    item_seeds, metrics = materialize_with_metrics(
        item_seeds.distinct(), seeds=count("*"), masks=collect_set("mask")
    )
    bloom_filter = _build_bloom_filter(
        item_seeds, min(metrics["seeds"] * _FILTER_BITS_PER_SEED, max_filter_bits)
    )
    # Hash the corpus only with masks that at least one benchmark item uses.
    used_masks = {
        mask_id: masks[mask_id] for mask_id in sorted(metrics["masks"]) or [0]
    }

    def extract_doc_seeds(batch: pa.RecordBatch) -> Iterator[Columns]:
        texts = to_strings(batch["text"])
        if len(texts) > 1:
            yield _extract_seeds(
                batch["key"], Words(texts), used_masks, window, bloom_filter
            )
            return
        for offset, words, core in iter_overlapping_pieces(
            texts[0], piece_chars, window
        ):
            chunk_seeds = _extract_seeds(
                batch["key"],
                words,
                used_masks,
                window,
                lambda hashes: core.start + bloom_filter(hashes[core]),
            )
            yield chunk_seeds | {
                "start": chunk_seeds["start"] + offset,
                "end": chunk_seeds["end"] + offset,
            }

    hits = materialize(
        map_batches(
            docs.select(text_key("doc_id"), "text"),
            extract_doc_seeds,
            _SEED_SCHEMA,
            piece_chars,
        )
    )
    overlaps = (
        salted_join(
            hits.drop("mask", "n_words"),
            item_seeds,
            ["seed"],
            spread_by=["key", "start"],
        )
        .withColumn("agreeing", _max_window_matches(window))
        .filter("agreeing >= needed")
        .groupBy("key", "item_id")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.max("agreeing").alias("agreeing"),
        )
        .groupBy("key")
        .agg(
            sort_array(
                collect_list(struct("item_id", "start", "end", "agreeing"))
            ).alias("overlaps")
        )
    )
    return join_results(docs, text_key("doc_id"), materialize(overlaps)).withColumns(
        {
            "overlaps": coalesce("overlaps", array()),
            "contaminated": col("overlaps").isNotNull(),
        }
    )


def _enumerate_masks(widest_first: Sequence[SeedScheme]) -> dict[int, _SeedMask]:
    limits = [2**62, *(scheme.window for scheme in widest_first)]
    length_ranges = map(range, limits[1:], limits)
    return dict(
        enumerate(
            _SeedMask(pos, r)
            for s, r in zip(widest_first, length_ranges)
            for pos in s.places
        )
    )


def _extract_seeds(
    keys: pa.Array,
    words: Words,
    masks: Mapping[int, _SeedMask],
    window: int,
    seed_filter: Callable | None = None,
) -> Columns:
    """Extract seeds with their context: all item seeds, or the document seeds at `seed_filter`'s indices.

    The context covers every window containing the seed. Items and documents use different padding values,
    so positions beyond the ends of a text never match.
    """
    padded_idx = np.arange(len(words)) + (words.texts + 1) * window
    n_words = np.diff(words.bounds)
    padded = np.full(
        len(words) + (len(keys) + 2) * window, seed_filter is not None, np.uint64
    )
    padded[padded_idx] = words.hashes()
    starts, spans, mask_ids, seeds = [], [], [], []
    for mask_id, mask in masks.items():
        hashes = np.full(len(padded) - window, mask_id, np.uint64)
        for position in mask.places:
            hashes *= GOLDEN_RATIO_64
            hashes += padded[position : position + len(hashes)]
        hashes = mix64(hashes[padded_idx])
        mask_applies = (n_words >= mask.lengths.start) & (n_words < mask.lengths.stop)
        selected = (
            seed_filter(hashes)
            if seed_filter
            else np.flatnonzero(mask_applies[words.texts])
        )
        selected = selected[
            selected + mask.places[-1] < words.bounds[words.texts[selected] + 1]
        ]
        starts.append(selected)
        spans.append(np.full(len(selected), mask.places[-1]))
        mask_ids.append(np.full(len(selected), mask_id))
        seeds.append(hashes[selected])
    starts = np.concatenate(starts)
    spans = np.concatenate(spans)
    widths = 2 * window - 1 - spans
    context = padded[
        concat_ranges(padded_idx[starts] + spans + 1 - window, widths)
    ].view(np.int64)
    return {
        "key": keys.take(words.texts[starts]),
        "seed": np.concatenate(seeds).view(np.int64),
        "mask": np.concatenate(mask_ids),
        "start": words.starts(starts),
        "end": words.ends(starts + spans),
        "n_words": n_words[words.texts[starts]],
        "context": pa.LargeListArray.from_arrays(lengths_to_offsets(widths), context),
    }


def _build_bloom_filter(
    seeds: DataFrame, n_bits: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that returns the indices of hashes present in `seeds`, plus a few false positives."""
    mask = 2 ** max(n_bits - 1, 63).bit_length() - 1
    probes = array(
        *(shiftrightunsigned("seed", shift).bitwiseAND(mask) for shift in _PROBE_SHIFTS)
    )
    nonzero_words = (
        seeds.select(explode(probes).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros((mask + 1) // 64, "<i8")
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_bitset = seeds.sparkSession.sparkContext.broadcast(bitset.view(np.uint8))

    def find_candidates(hashes: np.ndarray) -> np.ndarray:
        candidates = np.arange(len(hashes))
        for shift in _PROBE_SHIFTS:
            bit_idx = (hashes[candidates] >> np.uint64(shift)).view(np.int64) & mask
            candidates = candidates[
                (broadcast_bitset.value[bit_idx >> 3] >> (bit_idx & 7)) & 1 == 1
            ]
        return candidates

    return find_candidates


def _max_window_matches(window: int) -> Column:
    """Return the maximum number of matching words in any window of the document and item contexts."""

    def count_max_matches(matches: Column) -> Column:
        windows = (F.slice(matches, start, window) for start in range(1, window + 1))
        return array_max(
            array(*(size(array_remove(window, False)) for window in windows))
        )

    # Bind the comparison to a lambda argument so it is evaluated once rather than once per window.
    return transform(
        array(zip_with("context", "item_context", lambda a, b: a == b)),
        count_max_matches,
    )[0]
