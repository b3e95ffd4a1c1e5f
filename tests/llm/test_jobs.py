"""Validate the jobs and the pipeline on the sample tables against SQL, brute force or held-out labels."""

import hashlib
import html
import re
import zlib
from collections import Counter
from urllib.parse import urlsplit

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from mergewright.llm import jobs
from mergewright.sources.literals import create_small_dataframe
from mergewright.sql import load_definitions
from mergewright.workspace import materialize
from tests.llm.support import (
    assert_extra_columns_preserved,
    find_duplicate_positions,
    collect_multiset,
    reference_connected_components,
    reference_simhash,
    with_conflicting_columns,
)
from tests.support import assert_rows


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def column(data_dir: str, table: str, name: str = "text") -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table.column(0).to_pylist(), arrow_table[name].to_pylist()))


def brute_force_duplicate_groups(texts: dict[int, str]) -> dict[int, int]:
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    return reference_connected_components(
        texts, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )


def brute_force_substring_dedup(
    texts: dict[int, str],
) -> dict[int, tuple[bytes, set[int]]]:
    encoded = [(doc_id, text.encode()) for doc_id, text in texts.items()]
    return {
        doc_id: (
            bytes(
                byte for position, byte in enumerate(data) if position not in removed
            ),
            removed,
        )
        for (doc_id, data), removed in zip(
            encoded, find_duplicate_positions(encoded, 50)
        )
    }


def find_contaminated_doc_ids(
    texts: dict[int, str], benchmark_texts: dict[int, str]
) -> set[int]:
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[offset:] for offset in range(11))))

    benchmark_ngrams = set().union(*map(extract_ngrams, benchmark_texts.values()))
    return {
        doc_id
        for doc_id, text in texts.items()
        if extract_ngrams(text) & benchmark_ngrams
    }


@pytest.mark.parametrize(
    "job", [jobs.repeated_passages, jobs.nearest_vectors, jobs.common_lines]
)
def test_job_matches_reference_sql(spark, data_dir, job):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        assert_rows(
            job(spark, data_dir),
            connection.sql(load_definitions()[job.__name__]).fetchall(),
        )


def test_repeated_bytes_counts_and_hashes_match_brute_force(spark, data_dir):
    expected = [
        (
            doc_id,
            len(kept_bytes) + len(removed),
            len(removed),
            sum(p - 1 not in removed for p in removed),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (kept_bytes, removed) in brute_force_substring_dedup(
            column(data_dir, "documents")
        ).items()
    ]
    assert_rows(jobs.repeated_bytes(spark, data_dir), expected)


def test_near_duplicate_groups_match_brute_force(spark, data_dir):
    texts = column(data_dir, "documents")
    expected = [
        (doc_id, f"{reference_simhash(texts[doc_id]):016x}", group_id)
        for doc_id, group_id in brute_force_duplicate_groups(texts).items()
    ]
    assert_rows(jobs.near_duplicate_groups(spark, data_dir), expected)


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark, data_dir):
    labels = column(data_dir, "labels", "toxic")
    predictions = jobs.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in predictions
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] >= 2 * confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    )


def test_extracts_article_from_each_page(spark, data_dir):
    def extract_article(page: str) -> str:
        article_html = page.partition("<article>")[2].partition("</article>")[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    expected = [
        (page_id, extract_article(page))
        for page_id, page in column(data_dir, "pages", "html").items()
    ]
    assert_rows(jobs.page_texts(spark, data_dir).select("page_id", "text"), expected)


def test_url_verdict_without_links_uses_matching_rule_or_host_seed(spark, data_dir):
    urls = {
        page_id: urlsplit(url)
        for page_id, url in column(data_dir, "pages", "url").items()
    }
    rule_by_page, host_scores = {}, Counter()
    for page_id, url in urls.items():
        matching_rules = (
            rule
            for rule in jobs.URL_RULES
            if f".{rule}" in f".{url.netloc}{url.path[:4]}"
        )
        rule = rule_by_page[page_id] = max(
            matching_rules, key=lambda rule: len(str(rule)), default=None
        )
        host_scores[url.netloc] += 1 if rule and rule.verdict == "block" else -1
    blocked_hosts = {
        host
        for host in host_scores
        if host_scores[host] > 0
        or set(re.split("[.-]", host)) & set(jobs.SUSPECT_WORDS)
    }
    fallback_by_host = {
        host: (None, "block" if host in blocked_hosts else "allow")
        for host in host_scores
    }
    assert_rows(
        jobs.url_verdicts(spark, data_dir).select("page_id", "rule", "verdict"),
        [
            (
                n,
                *(
                    (str(rule), rule.verdict)
                    if rule
                    else fallback_by_host[urls[n].netloc]
                ),
            )
            for n, rule in rule_by_page.items()
        ],
    )


def test_flags_documents_with_benchmark_contamination(spark, data_dir):
    flagged_ids = {
        row.doc_id
        for row in jobs.benchmark_overlaps(spark, data_dir)
        .filter("contaminated")
        .collect()
    }
    assert (
        flagged_ids
        == find_contaminated_doc_ids(
            column(data_dir, "documents"), column(data_dir, "benchmark")
        )
        != set()
    )


def test_token_counts_match_tokenizers_library(spark, data_dir, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / jobs.COUNTING_TOKENIZER))
    counts = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in column(data_dir, "documents").items()
    ]
    assert_rows(
        jobs.token_counts(spark, data_dir), [(*row, row[2] > 512) for row in counts]
    )


def test_each_pipeline_stage_transforms_previous_stage_output(
    spark, data_dir, tokenizer_dir, monkeypatch
):
    stage_outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df: stage_outputs.append(materialize(df)) or stage_outputs[-1],
    )
    pieces = (
        corpus_pipeline.run(spark, data_dir).orderBy("sequence_id", "offset").collect()
    )
    for docs in stage_outputs[:-1]:
        assert docs.dtypes == jobs.read_corpus(spark, data_dir, "documents").dtypes
        assert docs.filter("n_chars != length(text)").isEmpty()
    non_toxic, doc_deduped, substring_deduped, decontaminated = (
        dict(docs.select("doc_id", "text").collect()) for docs in stage_outputs[:-1]
    )

    assert non_toxic.keys() == {
        row.doc_id
        for row in jobs.toxicity_scores(spark, data_dir)
        .filter("predicted = 0")
        .collect()
    }
    assert doc_deduped == {
        doc_id: non_toxic[doc_id]
        for doc_id in brute_force_duplicate_groups(non_toxic).values()
    }
    assert substring_deduped == {
        doc_id: kept_bytes.decode(errors="ignore")
        for doc_id, (kept_bytes, _) in brute_force_substring_dedup(doc_deduped).items()
        if kept_bytes
    }
    assert (
        decontaminated.keys()
        == substring_deduped.keys()
        - find_contaminated_doc_ids(substring_deduped, column(data_dir, "benchmark"))
    )

    tokenizer = Tokenizer.from_file(str(tokenizer_dir / jobs.TRAINING_TOKENIZER))
    sequence_lengths = Counter()
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 2], "<u4")
        for doc_id, text in decontaminated.items()
    }
    assert sorted((p.doc_id, p.start) for p in pieces) == [
        (doc_id, start)
        for doc_id in sorted(token_ids)
        for start in range(0, len(token_ids[doc_id]), 4096)
    ]
    for piece in pieces:
        expected_ids = token_ids[piece.doc_id][piece.start : piece.start + 4096]
        assert (piece.ids, piece.ids_crc32, piece.length) == (
            expected_ids.tobytes(),
            zlib.crc32(expected_ids),
            len(expected_ids),
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(
        sequence_lengths.values()
    ) <= 4096 and sequence_lengths.total() > 0.98 * 4096 * len(sequence_lengths)


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd rows", "no rows"])
def test_every_stage_handles_edge_case_rows(spark, data_dir, is_empty):
    long_text = " ".join(f"w{i}" for i in range(100_000))
    rows = [
        (1, None, None),
        (2, "", 0),
        (None, "nameless", 8),
        (3, long_text, 1),
        (3, long_text, 1),
        (4, long_text[:60] + "é", 61),
    ]
    docs = create_small_dataframe(
        spark, [] if is_empty else rows, "doc_id long, text string, n_chars long"
    )
    docs = with_conflicting_columns(
        docs, "score", "spans", "removed", "overlaps", "length"
    )
    *filtered, packed = (
        materialize(stage(spark, docs, data_dir)) for _, stage in corpus_pipeline.STAGES
    )
    assert [result.dtypes for result in filtered] == [docs.dtypes] * 4
    if is_empty:
        assert all(result.isEmpty() for result in (*filtered, packed))
        return
    doc_deduped = [rows[n] for n in (0, 2, 3, 5)]
    substring_deduped = [*rows[:5], (4, "é", 1)]
    for result, expected in zip(filtered, [rows, doc_deduped, substring_deduped, rows]):
        assert_extra_columns_preserved(result)
        assert collect_multiset(result, "doc_id", "text", "n_chars") == Counter(
            expected
        )
    assert_rows(
        packed.filter("doc_id < 3").select("length", F.hex("ids")),
        [(1, "02000000")] * 2,
    )
