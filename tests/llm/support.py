"""Synthetic corpora and brute-force reference implementations of the operators."""

import random
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from mergewright.sources.literals import create_small_dataframe

# Intermediate column names used by the operators, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "shard",
    "place",
    "size",
    "others",
    "doc",
    "piece",
    "rank",
    "group",
    "document",
    "a.b",
)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns set to "extra" whose names collide with the operators' intermediate and output columns."""
    return df.withColumns(
        {name: lit("extra") for name in (*CONFLICTING_COLUMNS, *output_columns)}
    )


def assert_extra_columns_preserved(df: DataFrame) -> None:
    assert len(set(df.columns)) == len(df.columns)
    assert {row[name] for row in df.collect() for name in CONFLICTING_COLUMNS} == {
        "extra"
    }


def generate_words(rng: random.Random, count: int) -> list[str]:
    syllables = "ba do fi gu ke lá mo nu pé ri sa to vü wa".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(rng: random.Random, word_count: int) -> str:
    return " ".join(generate_words(rng, word_count))


def find_duplicate_positions(
    rows: Sequence[tuple[int | None, Sequence]], ngram_size: int
) -> list[set[int]]:
    """For each (ID, tokens) row, return the positions covered by an n-gram also found under a lower ID."""
    min_id_by_ngram = {}
    for doc_id, tokens in rows:
        for start in range(len(tokens) - ngram_size + 1) if doc_id is not None else ():
            ngram = tokens[start : start + ngram_size]
            min_id_by_ngram[ngram] = min(doc_id, min_id_by_ngram.get(ngram, doc_id))
    return [
        {
            position
            for start in range(len(tokens) - ngram_size + 1)
            if doc_id is not None
            and min_id_by_ngram[tokens[start : start + ngram_size]] < doc_id
            for position in range(start, start + ngram_size)
        }
        for doc_id, tokens in rows
    ]


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes: Sequence, has_edge: Callable) -> dict:
    """Map each node to the smallest node in its connected component by comparing all pairs."""
    components = {node: {node} for node in nodes}
    for a, b in combinations(components, 2):
        if components[a] is not components[b] and has_edge(a, b):
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(component) for node, component in components.items()}


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))
