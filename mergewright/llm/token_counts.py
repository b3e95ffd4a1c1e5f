"""Compute exact token counts, encoding long documents in parallel as overlapping chunks.

A chunk's encoding can be wrong near its edges, where it lacks context. Adjacent chunks are therefore
merged at an offset where *both* start a new pre-token, away from either edge. This is safe because the
tokenizer scans left to right with no lookbehind. The left chunk is correct up to that offset, so a scan
of the full text also starts a new pre-token there. The right chunk's scan does too, and sees the same
text from then on. Token merges never cross a pre-token boundary. If any two adjacent chunks share no such
boundary, the document is retried with a larger overlap.
"""

from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    bool_and,
    coalesce,
    col,
    count,
    create_map,
    isnull,
    lead,
    length,
    lit,
    map_keys,
    monotonically_increasing_id,
    struct,
    when,
)
from tokenizers import Tokenizer

from mergewright.llm.arrays import Columns, changes, to_strings
from mergewright.llm.frames import add_columns_from_text, columns_except, map_batches
from mergewright.llm.tokenizing import Encoder
from mergewright.operators.stacking import union_all
from mergewright.workspace import materialize_with_metrics

_GROWTH_FACTOR = 8
_CHARS_PER_TASK = 2**22


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    *,
    chunk_chars: int = 2**15,
    overlap_chars: int = 128
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text without added special tokens.

    Texts longer than `chunk_chars` are split into chunks of that size, each extending `overlap_chars` into
    its neighbours; neither setting affects the count. Texts are not split unless chunk boundaries are
    provably safe for the tokenizer. Null text has zero tokens. The count depends only on a row's text, so
    duplicate rows and null ids need no special handling. Empty input returns an empty DataFrame.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps need at least one character")
    encoder = Encoder(tokenizer_path)
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def count_unchunked(texts: pa.Array) -> Columns:
        return {
            "n_tokens": np.diff(broadcast_encoder.value.encode(to_strings(texts))[1])
        }

    needs_chunking = coalesce(length("text") > chunk_chars, lit(False)) & lit(
        encoder.splits_words
    )
    result_dfs = [
        add_columns_from_text(
            docs.filter(~needs_chunking),
            "text",
            count_unchunked,
            "n_tokens long",
            slice_bytes=2**22,
        )
    ]
    long_docs_df = docs.filter(needs_chunking).select(
        monotonically_increasing_id().alias("doc"), struct("*").alias("row")
    )
    pending_df, pending_metrics = materialize_with_metrics(
        long_docs_df, chars=F.sum(length("row.text"))
    )
    while pending_metrics["chars"]:
        chunk_size = max(chunk_chars, 2 * overlap_chars)
        num_tasks = max(
            ceil(pending_metrics["chars"] / _CHARS_PER_TASK),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        merged_df = _merge_chunk_counts(
            _encode_chunks(
                pending_df, broadcast_encoder, chunk_size, overlap_chars, num_tasks
            )
        )
        unaligned_chars = when(isnull("n_tokens"), col("chunks") * chunk_size)
        counts_df, pending_metrics = materialize_with_metrics(
            merged_df, chars=F.sum(unaligned_chars)
        )
        aligned_df = pending_df.join(counts_df.dropna(), "doc")
        result_dfs.append(
            aligned_df.select(
                *columns_except(docs.columns, ["n_tokens"], "row"), "n_tokens"
            )
        )
        pending_df = pending_df.join(
            counts_df.filter(isnull("n_tokens")), "doc", "left_semi"
        )
        overlap_chars *= _GROWTH_FACTOR
    return union_all(result_dfs)


def _encode_chunks(
    docs: DataFrame, encoder: Broadcast, size: int, overlap: int, tasks: int
) -> DataFrame:
    """Split documents into overlapping chunks and encode them, returning one row per chunk.

    ``head`` and ``tail`` map each candidate merge offset to the number of the chunk's tokens before it.
    """

    def split_into_chunks(batch: pa.RecordBatch) -> Columns:
        chunks = [
            (
                doc_id,
                start,
                start + size >= len(text),
                text[max(start - overlap, 0) : start + size + overlap],
            )
            for doc_id, text in zip(batch["doc"].to_pylist(), to_strings(batch["text"]))
            for start in range(0, len(text), size)
        ]
        return dict(zip(("doc", "start", "is_last", "text"), zip(*chunks)))

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        heads, tails = [], []
        for chunk in batch.to_pylist():
            start, end = chunk["start"], chunk["start"] + size
            chunk_offset = max(start - overlap, 0)
            truncated_end = chunk_offset + len(chunk["text"]) == end + overlap
            offsets, tokens_before, total_tokens = _find_pretoken_boundaries(
                encoder.value.tokenizer, chunk["text"], start > 0, truncated_end
            )
            offsets += chunk_offset
            in_head = offsets < start + overlap
            in_tail = offsets >= end - overlap
            heads.append(
                list(zip(offsets[in_head].tolist(), tokens_before[in_head].tolist()))
                if start
                else []
            )
            tails.append(
                [(-1, total_tokens)]
                if chunk["is_last"]
                else list(
                    zip(offsets[in_tail].tolist(), tokens_before[in_tail].tolist())
                )
            )
        return {
            "doc": batch["doc"],
            "start": batch["start"],
            "head": heads,
            "tail": tails,
        }

    chunks_df = map_batches(
        docs.select("doc", "row.text"),
        split_into_chunks,
        "doc long, start long, is_last boolean, text string",
    )
    repartitioned_df = chunks_df.repartition(tasks, "doc", "start")
    return map_batches(
        repartitioned_df,
        encode_batch,
        "doc long, start long, head map<long, long>, tail map<long, long>",
    )


def _find_pretoken_boundaries(
    tokenizer: Tokenizer, chunk: str, truncated_start: bool, truncated_end: bool
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the chunk's stable pre-token offsets, the token count before each, and the total token count."""
    encoding = tokenizer.encode(chunk, add_special_tokens=False)
    tokens_before = np.flatnonzero(changes(np.array(encoding.word_ids)))
    offsets = np.array([start for start, _ in encoding.offsets], np.int64)[
        tokens_before
    ]
    # Special tokens and contractions that are split by a chunk boundary get tokenized as plain text.
    margin = max(
        [
            4,
            *(
                len(token.content)
                for token in tokenizer.get_added_tokens_decoder().values()
            ),
        ]
    )
    # Normalization can expand one character into several pre-tokens with the same offset.
    is_stable = changes(offsets)
    if truncated_start:
        is_stable &= offsets >= margin
    if truncated_end:
        # A pre-token's start can depend on its full content, so the next one must also start before the margin.
        is_stable &= (
            np.append(offsets[1:], len(chunk))[: len(offsets)] < len(chunk) - margin
        )
        return offsets[is_stable], tokens_before[is_stable], len(encoding)
    return (
        np.append(offsets[is_stable], len(chunk)),
        np.append(tokens_before[is_stable], len(encoding)),
        len(encoding),
    )


def _merge_chunk_counts(chunks_df: DataFrame) -> DataFrame:
    """Count ``chunks`` and ``n_tokens`` per document; the latter is null if adjacent chunks share no boundary."""
    # The last chunk has no successor, so its tail is matched to a sentinel head at offset -1.
    sentinel_head = create_map(lit(-1).cast("long"), lit(0).cast("long"))
    next_head = coalesce(
        lead("head").over(Window.partitionBy("doc").orderBy("start")), sentinel_head
    )
    overlaps_df = chunks_df.select("doc", "tail", next_head.alias("head"))
    merge_offset = array_min(array_intersect(map_keys("tail"), map_keys("head")))
    token_delta = col("tail")[merge_offset] - col("head")[merge_offset]
    n_tokens = when(bool_and(merge_offset.isNotNull()), F.sum(token_delta))
    return overlaps_df.groupBy("doc").agg(
        count("*").alias("chunks"), n_tokens.alias("n_tokens")
    )
