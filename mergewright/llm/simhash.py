"""Near-duplicate detection with SimHash (Charikar, 2002), using Golay-code fuzzy hashes as blocking keys.

Each fingerprint is split into two 23-bit segments, which are decoded to nearby codewords, and two 9-bit
segments, which are used unchanged. Any distribution of three differing bits over these segments is
tolerated by one of six key tables, so the join has no false negatives. Unrelated fingerprints collide in
about one in twenty million pairs.
"""

import re
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from mergewright.llm import golay
from mergewright.llm.arrays import Columns, to_byte_strings, lengths_to_offsets
from mergewright.llm.frames import SLICE_BYTES, TEXT_KEY_SCHEMA, map_batches, text_key
from mergewright.operators.graph import connected_components
from mergewright.operators.skew import salted_join
from mergewright.sizing import estimate_heavy_task_count
from mergewright.workspace import materialize

SEGMENT_BITS = (golay.WORD_BITS, golay.WORD_BITS, 9, 9)
# The number of differing bits each table tolerates per segment; None means its keys ignore the segment.
KEY_TABLES = (
    (1, 1, 0, None),
    (1, 1, None, 0),
    (0, 2, None, None),
    (2, 0, None, None),
    (1, None, 0, 0),
    (None, 1, 0, 0),
)
MAX_DISTANCE = 3

_SHINGLE_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_WHITESPACE = re.compile(rb"\s")


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    block_size: int = 1024,
) -> DataFrame:
    """Return one row per document with its ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints are linked if their Hamming distance is at most `max_distance`, and ``component_id`` is the
    lowest id in the connected component. A null or blank text has fingerprint 0, which is linked like any
    other. Rows with a duplicate or null id are grouped by their own text; a component with only null ids
    has a null ``component_id``. Very long texts are processed in chunks, without truncation. Empty input
    produces an empty result.
    """
    components = _assign_components(docs, shingle_words, max_distance, block_size)
    return components.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    block_size: int = 1024,
) -> DataFrame:
    """Keep exactly one row per `group_near_duplicates` group: one with the lowest non-null id, if any."""
    components = _assign_components(docs, shingle_words, max_distance, block_size)
    min_id_rows = components.filter(col("doc_id").eqNullSafe(col("component_id")))
    canonical_keys = (
        min_id_rows.groupBy("group").agg(F.min("key").alias("key")).select("key")
    )
    rows = docs.select(struct("*").alias("row"), text_key("doc_id"))
    # Duplicate rows are reduced map-side before the only shuffle of the texts, which the join reuses.
    return rows.dropDuplicates(["key"]).join(canonical_keys, "key").select("row.*")


def compute_fingerprint(
    text: bytes, shingle_words: int, chunk_bytes: int = SLICE_BYTES
) -> int:
    """Return the SimHash as a signed 64-bit integer: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle counts as one.
    """
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for words in _iter_word_chunks(text, shingle_words, chunk_bytes):
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        hash_iter = map(
            xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SHINGLE_SEED)
        )
        num_shingles += len(hashes := np.fromiter(hash_iter, "<u8"))
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return (``node``, ``parent``) edges that connect distinct fingerprints as all matching pairs would.

    The fingerprints of each key are hashed into blocks of about `block_size`, and each block pair is
    verified independently, which spreads hot keys across the cluster. Each block pair emits a spanning
    forest of its matching pairs rather than every pair.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the key tables find fingerprints at most {MAX_DISTANCE} bits apart"
        )
    repartitioned = fingerprints.repartition(estimate_heavy_task_count(fingerprints))
    keys = map_batches(
        repartitioned, _build_blocking_keys, "key long, fingerprint long"
    )
    key_sizes = keys.groupBy("key").count().filter("count > 1")
    key_sizes = materialize(
        key_sizes.select("key", ceil(col("count") / block_size).alias("blocks"))
    )
    blocks = (
        salted_join(keys, key_sizes, ["key"], spread_by=["fingerprint"])
        .groupBy(
            "key", "blocks", pmod(xxhash64("fingerprint"), col("blocks")).alias("block")
        )
        .agg(collect_list("fingerprint").alias("members"))
    )
    blocks = materialize(blocks)
    left = blocks.selectExpr(
        "key",
        "block AS low",
        "explode(sequence(block, blocks - 1)) AS high",
        "members AS left",
    )
    right = blocks.selectExpr(
        "key",
        "explode(sequence(0L, block)) AS low",
        "block AS high",
        "members AS right",
    )
    block_pairs = left.join(right, ["key", "low", "high"]).select("left", "right")
    return map_batches(
        block_pairs,
        lambda batch: _verify_candidates(batch, max_distance),
        "node long, parent long",
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> Columns:
        fingerprints = [
            compute_fingerprint(text, shingle_words)
            for text in to_byte_strings(batch["text"])
        ]
        return {"key": batch["key"], "fingerprint": fingerprints}

    rows = map_batches(
        docs.select(text_key("doc_id"), "text"),
        hash_batch,
        f"{TEXT_KEY_SCHEMA}, fingerprint long",
    )
    rows = materialize(rows).withColumn("doc_id", col("key.id"))
    # Exact duplicates share a fingerprint, so the remaining steps process them only once.
    distinct = materialize(
        rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = link_fingerprints(distinct.select("fingerprint"), max_distance, block_size)
    roots = connected_components(edges).toDF("fingerprint", "root")
    members = distinct.join(roots, "fingerprint", "left")
    members = materialize(members.withColumn("group", coalesce("root", "fingerprint")))
    component_ids = members.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = salted_join(
        members, component_ids, ["group"], spread_by=["fingerprint"]
    )
    assignments = assignments.select("fingerprint", "group", "component_id")
    return salted_join(rows, assignments, ["fingerprint"], spread_by=["doc_id"])


def _iter_word_chunks(
    text: bytes, shingle_words: int, chunk_bytes: int
) -> Iterator[list[bytes]]:
    """Yield words in chunks of about `chunk_bytes`, overlapping so each shingle is in exactly one chunk."""
    start, words, is_first = 0, [], True
    while separator := _WHITESPACE.search(text, start + chunk_bytes):
        words += text[start : separator.start()].lower().split()
        start = separator.start()
        if len(words) >= shingle_words:
            yield words
            words = words[len(words) - shingle_words + 1 :]
            is_first = False
    words += text[start:].lower().split()
    if is_first or len(words) >= shingle_words:
        yield words


def _build_blocking_keys(batch: pa.RecordBatch) -> Columns:
    fingerprints = batch["fingerprint"].to_numpy()
    indices, keys = zip(
        *(_build_table_keys(fingerprints, table) for table in range(len(KEY_TABLES)))
    )
    return {
        "key": np.concatenate(keys),
        "fingerprint": fingerprints[np.concatenate(indices)],
    }


def _build_table_keys(
    fingerprints: np.ndarray, table: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (fingerprint indices, keys) for one table, with one key per combination of segment keys."""
    indices = np.arange(len(fingerprints))
    keys = np.zeros(len(fingerprints), np.int64)
    for shift, bits, tolerance in zip(
        lengths_to_offsets(SEGMENT_BITS), SEGMENT_BITS, KEY_TABLES[table]
    ):
        segments = (fingerprints >> shift) & (2**bits - 1)
        if tolerance == 0:
            keys = (keys << bits) | segments[indices]
        elif tolerance:
            segment_keys = golay.fuzzy_keys(segments, tolerance)[indices]
            rows, columns = np.nonzero(segment_keys != golay.NO_KEY)
            indices = indices[rows]
            keys = (keys[rows] << golay.INDEX_BITS) | segment_keys[rows, columns]
    return indices, keys * len(KEY_TABLES) + table


def _verify_candidates(block_pairs: pa.RecordBatch, max_distance: int) -> Columns:
    sides = (
        block_pairs[side].to_numpy(zero_copy_only=False) for side in ("left", "right")
    )
    edges = {
        edge
        for left, right in zip(*sides)
        for edge in _spanning_links(left, right, max_distance)
    }
    return {
        "node": [node for node, _ in edges],
        "parent": [parent for _, parent in edges],
    }


def _spanning_links(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[int, int]]:
    """Link each fingerprint to the lowest one in its connected component of the bipartite match graph."""
    distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
    adjacency = (distances > 0) & (distances <= max_distance)
    unvisited_left = adjacency.any(axis=1)
    while unvisited_left.any():
        frontier, visited_right, component = (
            [unvisited_left.argmax()],
            np.zeros(len(right), bool),
            set(),
        )
        while len(frontier):
            unvisited_left[frontier] = False
            neighbours = adjacency[frontier].any(axis=0) & ~visited_right
            visited_right |= neighbours
            component.update(left[frontier].tolist(), right[neighbours].tolist())
            frontier = np.flatnonzero(
                adjacency[:, neighbours].any(axis=1) & unvisited_left
            )
        root = min(component)
        yield from ((node, root) for node in component - {root})
