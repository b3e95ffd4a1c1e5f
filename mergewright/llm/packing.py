"""Pack tokenized documents into training sequences with little padding.

A document is split only if it exceeds the sequence length. The histogram of piece lengths, which has at
most one entry per possible length, is solved as a cutting-stock problem. Spark then ranks the pieces by
length, and each piece's rank alone determines its pattern and sequence.
"""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
)

from mergewright.llm.arrays import (
    Columns,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    to_strings,
)
from mergewright.llm.cutting_stock import Pattern, plan_bins, build_size_classes
from mergewright.llm.frames import columns_except, compact_storage, map_batches
from mergewright.llm.tokenizing import Encoder
from mergewright.operators.ordering import with_row_number
from mergewright.sources.literals import create_small_dataframe
from mergewright.workspace import materialize

ID_TYPE = np.dtype("<u4")

_ENCODE_BATCH_SIZE = 2**22


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str | Path, *, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into pieces of `capacity` ids plus any remainder.

    Each piece has a ``doc_id``, a ``start`` token offset within the document, a ``length``, the document's
    total ``doc_tokens``, and its ``ids`` as little-endian uint32. A null or empty text yields only `end_id`.
    Each row is processed independently, even if its id is null or duplicated. Very long texts are encoded
    in chunks, without truncation. Empty input produces no pieces.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
        Encoder(tokenizer_path)
    )

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = _encode_texts(broadcast_encoder.value, to_strings(batch["text"]))
        ids = np.insert(ids, offsets[1:], end_id).astype(ID_TYPE, copy=False)
        doc_tokens = np.diff(offsets) + 1
        num_pieces = -(-doc_tokens // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), num_pieces)
        starts = concat_ranges(0, num_pieces) * capacity
        lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": to_binary_array(ids, lengths_to_offsets(lengths) * ID_TYPE.itemsize),
        }

    output_ddl = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(
        docs.select("doc_id", "text"),
        tokenize_batch,
        output_ddl,
        slice_bytes=_ENCODE_BATCH_SIZE,
    )


def assign_sequences(
    pieces: DataFrame, *, capacity: int, max_sizes: int = 256
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    Pieces must have a ``doc_id``, a ``start`` and a ``length`` between 1 and `capacity`. The first two are
    only tie-breakers and may be null or duplicated. Lengths are grouped into at most `max_sizes` size
    classes; more classes reduce padding but slow down planning. Empty input produces no sequences.
    """
    spark = pieces.sparkSession
    with compact_storage(spark):
        materialized = materialize(
            pieces.select(
                monotonically_increasing_id().alias("piece"), struct("*").alias("row")
            )
        )
    lengths = materialized.select("piece", "row.doc_id", "row.start", "row.length")
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    histogram = np.array(
        sorted(lengths.groupBy(length_or_zero).count().collect()), np.int64
    ).reshape(-1, 2)
    if 0 in histogram[:, 0]:
        raise ValueError(f"every piece must hold from 1 to {capacity} tokens")
    sizes, counts = build_size_classes(*histogram.T, max_sizes)
    slots = _build_slots(plan_bins(sizes, counts, capacity), sizes, counts)

    # Safe to broadcast: both tables are bounded by `capacity` and `max_sizes`, regardless of the piece count.
    size_classes = zip(
        histogram[:, 0].tolist(),
        sizes[np.searchsorted(sizes, histogram[:, 0])].tolist(),
    )
    size_classes = broadcast(
        create_small_dataframe(spark, size_classes, "length long, size long")
    )
    slots = broadcast(
        create_small_dataframe(
            spark, slots, "size long, first long, last long, sequence long, share long"
        )
    )
    ranked = with_row_number(
        lengths, ["length", "doc_id", "start", "piece"], "rank", start=0
    )
    assigned = (
        ranked.join(size_classes, "length")
        .join(slots, "size")
        .filter("rank BETWEEN first AND last")
        .withColumn("sequence_id", expr("sequence + (rank - first) DIV share"))
    )
    running_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(desc("rank"))
    )
    positions = assigned.select(
        "piece", "sequence_id", (running_length - col("length")).alias("offset")
    )
    new_cols = ["sequence_id", "offset"]
    return materialized.join(positions, "piece").select(
        *columns_except(pieces.columns, new_cols, "row"), *new_cols
    )


def build_sequences(assigned: DataFrame, *, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with its ``n_tokens``, piece ``offsets`` and padded ``ids``."""
    pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = assigned.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    )
    pad_count = (padded_length(col("n_tokens"), capacity) - col("n_tokens")).cast("int")
    padding = unhex(repeat(lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_count))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        concat(ids, padding).alias("ids"),
    )


def padded_length(n_tokens: Column, capacity: int) -> Column:
    """Return `capacity`, or `n_tokens` if it is a power of two and can be batched without padding."""
    return when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)


def _encode_texts(encoder: Encoder, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    if len(texts) > 1:
        return encoder.encode(texts)
    ids = np.concatenate(
        [
            encoder.encode([chunk])[0]
            for chunk in encoder.pieces(texts[0], _ENCODE_BATCH_SIZE)
        ]
    )
    return ids, np.array([0, len(ids)])


def _build_slots(
    plan: Counter[Pattern], sizes: np.ndarray, counts: np.ndarray
) -> list[tuple[int, ...]]:
    """Return (size, first rank, last rank, first sequence id, pieces per sequence) per pattern and size."""
    next_rank = dict(zip(sizes.tolist(), lengths_to_offsets(counts).tolist()))
    slots, sequence_id = [], 0
    for pattern, num_seqs in sorted(plan.items(), reverse=True):
        for size, per_seq in Counter(pattern).items():
            slots.append(
                (
                    size,
                    next_rank[size],
                    next_rank[size] + per_seq * num_seqs - 1,
                    sequence_id,
                    per_seq,
                )
            )
            next_rank[size] += per_seq * num_seqs
        sequence_id += num_seqs
    return slots
