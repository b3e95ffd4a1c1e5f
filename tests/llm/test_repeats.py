"""Test byte- and word-level deduplication against brute force, and their shared shuffle routing."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mergewright.llm import shards, substring_dedup, suffix_dedup
from mergewright.llm.frames import ddl_to_arrow_schema
from mergewright.llm.long_texts import SplitRule
from mergewright.llm.shards import ShardedDocuments, pack_for_reducers, volume_shards
from mergewright.llm.stretches import WindowRouting
from mergewright.llm.substring_dedup import remove_repeated_passages
from mergewright.llm.suffix_dedup import remove_repeated_bytes, sort_suffixes
from mergewright.session import spark_settings
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_documents_df,
    find_duplicate_positions,
    collect_multiset,
    generate_text,
    with_conflicting_columns,
)
from tests.support import physical_plan

# Small enough that a few documents span many shards and buckets, and frequent anchors count as hot keys.
SMALL_SHARD_OPTIONS = {"shard_bytes": 1500, "bucket_windows": 120}


def generate_overlapping_corpus(seed: int) -> list[tuple[int | None, str | None]]:
    """Generate overlapping documents, including duplicates, periodic text, irregular whitespace and edge-case IDs."""
    rng = random.Random(seed)
    sources = [generate_text(rng, 150) for _ in range(4)] + [
        "é" * 200,
        "a " * 200,
        "日本語 と ab " * 60,
    ]

    def generate_document() -> str:
        parts = []
        for source in rng.choices(sources, k=rng.randint(1, 4)):
            start = rng.randrange(len(source))
            parts += [
                source[start : start + rng.randint(30, 600)],
                generate_text(rng, rng.randint(0, 9)),
            ]
        return (
            rng.choice(["", " ", "\n", " \t\x0b"])
            .join(parts)
            .replace(" ", "  ", rng.randint(0, 2))
        )

    rows = [(doc_id, generate_document()) for doc_id in rng.sample(range(-20, 200), 45)]
    rows += [(300 + i, sources[0]) for i in range(25)]
    return rows + [
        (7000, None),
        (7001, ""),
        (None, sources[1]),
        (None, None),
        rows[0],
        (rows[1][0], sources[2]),
    ]


@pytest.mark.parametrize(
    "window, limits",
    [(50, {}), (50, SMALL_SHARD_OPTIONS), (7, SMALL_SHARD_OPTIONS), (1, {})],
)
def test_removed_bytes_match_brute_force(spark, window, limits):
    rows = generate_overlapping_corpus(window)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = Counter()
    for (doc_id, data), (_, text), removed in zip(
        encoded, rows, find_duplicate_positions(encoded, window)
    ):
        kept_bytes = bytes(
            byte for position, byte in enumerate(data) if position not in removed
        )
        end_offsets = np.cumsum([len(character.encode()) for character in text or ""])
        intact_chars = (
            c
            for c, end in zip(text or "", end_offsets)
            if removed.isdisjoint(range(end - len(c.encode()), end))
        )
        spans = zip(
            sorted(p for p in removed if p - 1 not in removed),
            sorted(p + 1 for p in removed if p + 1 not in removed),
        )
        expected[
            doc_id, text and "".join(intact_chars), len(data), tuple(spans), kept_bytes
        ] += 1

    result = remove_repeated_bytes(
        create_documents_df(spark, rows), window=window, **limits
    ).collect()
    actual = (
        (r.doc_id, r.text, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept_bytes))
        for r in result
    )
    assert Counter(actual) == expected


@pytest.mark.parametrize(
    "window, limits",
    [
        (50, {}),
        (50, SMALL_SHARD_OPTIONS | {"automaton_words": 200}),
        (5, SMALL_SHARD_OPTIONS),
        (1, {}),
    ],
)
def test_removed_words_match_brute_force(spark, window, limits):
    rows = generate_overlapping_corpus(window)
    tokenized = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    expected = Counter(
        (
            doc_id,
            len(words),
            len(removed),
            tuple(
                word for position, word in enumerate(words) if position not in removed
            ),
        )
        for (doc_id, words), removed in zip(
            tokenized, find_duplicate_positions(tokenized, window)
        )
    )
    result = remove_repeated_passages(
        create_documents_df(spark, rows), window=window, **limits
    ).collect()
    actual = (
        (r.doc_id, r.n_words, r.n_removed, tuple((r.text or "").encode().split()))
        for r in result
    )
    assert Counter(actual) == expected


def test_reports_every_passage_occurrence_with_first_doc_id(spark):
    rows = [
        (1, "a b c d"),
        (2, "x a b c y\na b c"),
        (3, "b  c d z"),
        (4, "z z z z z z"),
    ]
    result = (
        remove_repeated_passages(create_documents_df(spark, rows), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.passages)) for row in result] == [
        [(0, 4, 1)],
        [(1, 4, 1), (5, 8, 1)],
        [(0, 3, 1)],
        [],
    ]
    assert [row.text for row in result] == ["a b c d", "x  y\n", " z", "z z z z z z"]


def test_matches_do_not_cross_document_boundaries(spark):
    rows = [(1, "abc"), (2, "def"), (3, "abcdef")]
    result = remove_repeated_bytes(
        create_documents_df(spark, rows).coalesce(1), window=4
    )
    assert collect_multiset(result, "doc_id", "text") == Counter(rows)


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
class TestBothRemovers:
    def test_empty_input_returns_no_rows(self, spark, remove):
        assert remove(create_documents_df(spark, [])).collect() == []

    def test_preserves_extra_columns_and_does_not_shuffle_text(self, spark, remove):
        result = remove(
            with_conflicting_columns(
                create_documents_df(spark, [(1, "a"), (2, None)]), "removed", "passages"
            )
        )
        assert_extra_columns_preserved(result)
        exchanges = [
            node for node in physical_plan(result).split("\n\n") if ") Exchange" in node
        ]
        assert exchanges and not any("text#" in node for node in exchanges)

    def test_result_is_independent_of_shards_per_volume(
        self, spark, remove, monkeypatch
    ):
        def run_dedup(shards_per_volume):
            monkeypatch.setattr(
                shards, "volume_shards", lambda *args: shards_per_volume
            )
            docs = create_documents_df(spark, generate_overlapping_corpus(1)).coalesce(
                2
            )
            return Counter(
                map(repr, remove(docs, window=9, **SMALL_SHARD_OPTIONS).collect())
            )

        assert run_dedup(1) == run_dedup(5)

    @pytest.mark.parametrize("window", [1, 9])
    def test_result_is_independent_of_text_chunking(self, spark, remove, window):
        long_run_rows = [
            (8000, "é" * 900),
            (8001, " " * 900),
            (8002, f"  {'𝄞' * 200} a {'𝄞' * 200}\n"),
        ]
        docs = with_conflicting_columns(
            create_documents_df(
                spark, generate_overlapping_corpus(2)[25:] + long_run_rows * 2
            ),
            "own_start",
        )
        unchunked, chunked = (
            remove(docs, window=window, shard_bytes=size) for size in (2**20, 301)
        )
        assert unchunked.dtypes == chunked.dtypes
        assert Counter(map(repr, unchunked.collect())) == Counter(
            map(repr, chunked.collect())
        )

    def test_removes_duplicate_at_end_of_very_long_text(self, spark, remove):
        rng = random.Random(0)
        suffix = generate_text(rng, 60)
        filler = " ".join(f"w{i}" for i in range(300_000)) + " a" * 300_000
        result = remove(
            create_documents_df(spark, [(1, suffix), (2, f"{filler} {suffix}")]),
            shard_bytes=2**16,
        )
        assert result.filter("doc_id = 2").first().text == f"{filler} "


@pytest.mark.parametrize(
    "skip", [suffix_dedup._skip_bytes, substring_dedup._skip_words]
)
def test_long_text_is_split_into_shards_of_bounded_size(spark, skip):
    docs = create_documents_df(
        spark, [(1, generate_text(random.Random(0), 50_000)), (2, "short")]
    )
    map_output = ShardedDocuments(docs, 2**14, seams=SplitRule(skip, 49)).send(
        lambda shard: {"bucket": np.array([0]), "held": np.array([shard.texts.nbytes])},
        "held long",
    )
    shard_sizes = [size for row in map_output.collect() for size in row.held]
    assert len(shard_sizes) > 15 and max(shard_sizes) < 1.1 * 2**14


def test_radix_sort_orders_suffixes_and_groups_repeated_windows():
    data = bytes(random.Random(0).choices(b"\x00\xff", k=6000))
    depth = 13
    suffixes = np.arange(len(data) - depth + 1)
    repeated_suffixes, group_ids = sort_suffixes(data, suffixes, depth)
    windows = [data[s : s + depth] for s in repeated_suffixes]
    counts = Counter(data[s : s + depth] for s in suffixes)
    assert windows == sorted(
        window for window in counts.elements() if counts[window] > 1
    )
    assert len(set(zip(windows, group_ids))) == len(set(windows)) == len(set(group_ids))


def test_line_in_every_document_does_not_skew_buckets(spark):
    rng = random.Random(0)
    line = "all rights reserved by the owner"
    docs = ShardedDocuments(
        create_documents_df(
            spark,
            [
                (n, generate_text(rng, 9) + line + generate_text(rng, 9))
                for n in range(3000)
            ],
        ),
        2**15,
    )
    routing = WindowRouting(suffix_dedup._ByteTokens, 50, 25, bucket_windows=2000)
    map_output = routing.send(docs, routing.recurring_anchors(docs))
    bucket_sizes = [
        row[1]
        for row in map_output.groupBy("bucket").agg(F.sum(F.size("start"))).collect()
    ]
    assert (
        max(bucket_sizes) < 2 * sum(bucket_sizes) / len(bucket_sizes)
        and len(bucket_sizes) > 20
    )


@pytest.mark.parametrize("buckets", [100, 10**4, 10**9])
def test_shard_emits_one_row_per_reducer_regardless_of_bucket_count(spark, buckets):
    anchors = np.random.default_rng(0).integers(0, 2**62, 20_000)
    schema_ddl = "reducer int, shard long, buckets array<long>, bounds array<int>, anchor array<long>"
    values = {"bucket": anchors % buckets, "anchor": anchors}
    map_output = pack_for_reducers(
        values, shard=7, reducers=12, schema=ddl_to_arrow_schema(schema_ddl)
    )
    assert map_output["reducer"].to_pylist() == list(range(12))
    actual = Counter(
        (row["reducer"], bucket, anchor)
        for row in map_output.to_pylist()
        for bucket, start, end in zip(row["buckets"], row["bounds"], row["bounds"][1:])
        for anchor in row["anchor"][start:end]
    )
    assert actual == Counter(zip(anchors % buckets % 12, anchors % buckets, anchors))


def test_routing_to_buckets_uses_single_shuffle(spark):
    docs = ShardedDocuments(create_documents_df(spark, [(1, "a"), (2, "b")]), 2**15)
    map_output = docs.send(
        lambda shard: {"bucket": shard.doc_ids * 1000, "id": shard.doc_ids}, "id long"
    )
    reduce_output = shards.reduce_buckets(map_output, lambda values: values, "id long")
    assert physical_plan(reduce_output, "simple").count("Exchange") == 1
    assert sorted(doc_id for row in reduce_output.collect() for doc_id in row.id) == [
        1,
        2,
    ]


def test_shards_in_same_volume_are_written_to_one_file(spark):
    docs = spark.range(64, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('x', 936) AS text"
    )
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        stored = ShardedDocuments(docs, shard_bytes=1000, shards_per_volume=32)._stored
        assert len(stored.inputFiles()) == 2
    assert len({row.shard for row in stored.collect()}) == 64


def test_shards_per_volume_scales_with_corpus_size():
    assert volume_shards(10**14, 2**22, tasks=20_000) * 2**22 == 2**27
    assert volume_shards(10**8, 2**22, tasks=8) == 1
