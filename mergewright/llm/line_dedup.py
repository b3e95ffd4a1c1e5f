"""Cross-document line deduplication using only built-in Spark functions.

Only a hash, a document key and a position are shuffled for each line. Rows are range-partitioned by hash and
sorted by document and position, so the occurrence to keep comes first in its group and one pass finds the
duplicates. To avoid skew, hot lines are salted (the ``stripe`` column) and each bucket's first row is compared.

The result is one *keep bitmap* per document, where bit i of word w represents line 64 w + i. All-ones words
are run-length encoded: an entry is a ``fill`` count of such words followed by one ``literal`` word, and all
words after the last entry are ones. A document with no dropped lines has no entries.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    bit_count,
    bitwise_not,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    dense_rank,
    expr,
    first,
    flatten,
    get,
    getbit,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    posexplode,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from mergewright.llm.frames import columns_except, compact_storage, text_key
from mergewright.operators.skew import find_hot_key_hashes
from mergewright.sizing import get_shuffle_parallelism
from mergewright.workspace import materialize, materialize_with_count

_WORD_BITS = 64
_KEEP_ALL_MASK = -1
# 128 bits of SHA-256. The collision probability across a trillion distinct lines is below 1e-14.
_HASH_DIGITS = 32


@dataclass(frozen=True)
class LineDedupRule:
    """Settings to deduplicate lines of at least `min_chars` code points in `min_documents` or more documents.

    The document with the lowest id keeps the line, or the highest with `keep_last`. It keeps all of its
    copies, or only the first with `keep_once`. Lines are compared after trimming ASCII whitespace and
    lowercasing A to Z.
    """

    min_chars: int = 40
    min_documents: int = 5
    keep_last: bool = False
    keep_once: bool = False

    def precedence(self) -> Column:
        """Return a sort key that is lowest for the document that keeps a line."""
        return bitwise_not("key.id") if self.keep_last else col("key.id")


def build_keep_bitmaps(
    docs: DataFrame,
    rule: LineDedupRule = LineDedupRule(),
    *,
    task_lines: int = 2_000_000,
) -> DataFrame:
    """Return the ``doc_id``, ``text_hash`` and ``keep`` bitmap of each document that has lines to drop.

    Text is split on line feeds. Rows sharing an id count as one document, but each distinct text gets its own
    bitmap. Rows with a null id are ignored, and empty input gives no bitmaps. Each task sorts about
    `task_lines` hashes, regardless of skew.
    """
    with compact_storage(docs.sparkSession):
        occurrences, count = materialize_with_count(
            _extract_line_occurrences(docs, rule)
        )
        num_partitions = max(
            get_shuffle_parallelism(docs.sparkSession), count // task_lines
        )
        candidates = materialize(
            _find_duplicate_candidates(
                _salt_hot_lines(occurrences, num_partitions), rule, num_partitions
            )
        )
    return _aggregate_bitmaps(_select_lines_to_drop(candidates, rule))


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter the lines of ``text`` by bitmap, adding ``n_lines`` (before filtering), ``n_dropped`` and ``keep``.

    Null or empty text counts as one empty line. Text is left unchanged if it has no bitmap or was modified
    after the bitmap was built. Time and memory are linear in the text length.
    """
    keyed_bitmaps = bitmaps.select(
        struct(col("doc_id").alias("id"), "text_hash").alias("key"), "keep"
    )
    # Bitmaps grow with the corpus, so never broadcast them; a shuffle hash join avoids sorting the texts.
    keyed_docs = docs.select(struct("*").alias("row"), text_key("doc_id"))
    joined = keyed_docs.join(keyed_bitmaps.hint("shuffle_hash"), "key", "left")
    text = col("row.text")
    bitmap = coalesce("keep", array())
    dropped_count = aggregate(
        bitmap, lit(0), lambda acc, entry: acc + bit_count(bitwise_not(entry.literal))
    )
    output_columns = {
        "text": when(isnull("keep"), text).otherwise(
            array_join(_kept(_split_lines(text), bitmap), "\n")
        ),
        "n_lines": size(_split_lines(text)).cast("long"),
        "n_dropped": dropped_count.cast("long"),
        "keep": bitmap,
    }
    return joined.withColumns(output_columns).select(
        *columns_except(docs.columns, output_columns, "row"), *output_columns
    )


def remove_common_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Deduplicate lines across documents by applying the bitmaps from `build_keep_bitmaps`."""
    return apply_keep_bitmaps(docs, build_keep_bitmaps(docs, rule))


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _extract_line_occurrences(docs: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return the ``hash``, document ``key`` and ``position`` of each line that meets the minimum length."""
    keyed_docs = docs.filter(isnotnull("doc_id")).select(text_key("doc_id"), "text")
    lines = keyed_docs.select(
        "key", posexplode(_split_lines(col("text"))).alias("position", "line")
    )
    stripped = btrim("line", lit(whitespace))
    digest = sha2(translate(stripped, ascii_uppercase, ascii_lowercase), 256)
    return lines.filter(length(stripped) >= rule.min_chars).select(
        unhex(substring(digest, 1, _HASH_DIGITS)).alias("hash"), "key", "position"
    )


def _salt_hot_lines(occurrences: DataFrame, num_partitions: int) -> DataFrame:
    """Add a ``stripe`` salt column: hot lines are spread over buckets from 1 up, and all others get 0."""
    is_hot = xxhash64("hash").isin(find_hot_key_hashes(occurrences, ["hash"]))
    salt = 1 + pmod(F.hash("key", "position"), lit(4 * num_partitions))
    return occurrences.withColumn("stripe", when(is_hot, salt).otherwise(0))


def _find_duplicate_candidates(
    salted: DataFrame, rule: LineDedupRule, num_partitions: int
) -> DataFrame:
    """Return the unsalted duplicates, plus all salted occurrences, which must be resolved across buckets.

    Each row gets its group's first occurrence (``head``), document count (``holders``) and rank (``holder``).
    """
    with_precedence = salted.withColumn("precedence", rule.precedence())
    sorted_occurrences = with_precedence.repartitionByRange(
        num_partitions, "hash", "stripe"
    ).sortWithinPartitions("hash", "stripe", "precedence", "position")
    window = Window.partitionBy("hash", "stripe")
    ranked = sorted_occurrences.withColumns(
        {
            "head": first(_occurrence_sort_key()).over(
                window.orderBy("precedence", "position")
            ),
            "holder": dense_rank().over(window.orderBy("precedence")),
        }
    )
    with_counts = ranked.withColumn("holders", F.max("holder").over(window))
    return with_counts.filter(
        (col("stripe") > 0) | _is_duplicate(col("head"), col("holders"), rule)
    )


def _select_lines_to_drop(candidates: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return the occurrences to drop, resolving salted lines from each bucket's top-ranked documents."""
    top_ranked = candidates.filter(
        (col("stripe") > 0) & (col("holder") <= max(rule.min_documents, 1))
    )
    hot_line_stats = top_ranked.groupBy("hash").agg(
        F.min("head").alias("overall_head"),
        count_distinct("precedence").alias("overall_holders"),
    )
    # Safe to broadcast: one row per hot line, and there are at most `skew.MOST_SHARES` of those.
    joined = candidates.join(broadcast(hot_line_stats), "hash", "left")
    first_occurrence = coalesce("overall_head", "head")
    doc_count = coalesce("overall_holders", "holders")
    return joined.filter(_is_duplicate(first_occurrence, doc_count, rule)).select(
        "key", "position"
    )


def _occurrence_sort_key() -> Column:
    return struct("precedence", "position")


def _is_duplicate(
    first_occurrence: Column, doc_count: Column, rule: LineDedupRule
) -> Column:
    is_later = (
        _occurrence_sort_key() != first_occurrence
        if rule.keep_once
        else col("precedence") != first_occurrence["precedence"]
    )
    return (doc_count >= rule.min_documents) & is_later


def _aggregate_bitmaps(dropped_lines: DataFrame) -> DataFrame:
    """Aggregate dropped positions into one bitmap per document, collecting at most one word per 64 lines."""
    words = dropped_lines.groupBy(
        "key", expr(f"int(position div {_WORD_BITS})").alias("word")
    ).agg(expr(f"~bit_or(shiftleft(1L, position % {_WORD_BITS}))").alias("literal"))
    words_by_doc = words.groupBy("key").agg(
        sort_array(collect_list(struct("word", "literal"))).alias("words")
    )

    def encode_entry(word: Column, previous_index: Column) -> Column:
        return struct(
            (word["word"] - previous_index - 1).alias("fill"),
            word["literal"].alias("literal"),
        )

    previous_indices = F.slice(array_prepend("words.word", -1), 1, size("words"))
    return words_by_doc.select(
        col("key.id").alias("doc_id"),
        "key.text_hash",
        zip_with("words", previous_indices, encode_entry).alias("keep"),
    )


def _kept(lines: Column, bitmap: Column) -> Column:
    def decode_entry(entry: Column) -> Column:
        return array_append(
            array_repeat(lit(_KEEP_ALL_MASK).cast("long"), entry["fill"]),
            entry["literal"],
        )

    def filter_lines(words: Column) -> Column:
        def is_kept(_: Column, position: Column) -> Column:
            word = coalesce(
                get(words, (position / _WORD_BITS).cast("int")), lit(_KEEP_ALL_MASK)
            )
            return getbit(word, position % _WORD_BITS) == 1

        return F.filter(lines, is_kept)

    # Bind the bitmap as a lambda argument so that it is decoded once rather than once per line.
    return transform(array(flatten(transform(bitmap, decode_entry))), filter_lines)[0]
