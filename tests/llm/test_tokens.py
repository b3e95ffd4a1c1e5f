"""Tests for encoding and token counting, compared with tokenizing each full text directly."""

import json
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from mergewright.llm import token_counts
from mergewright.llm.token_counts import count_tokens
from mergewright.llm.tokenizing import Encoder
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_documents_df,
    collect_multiset,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"the The word ΟΔΟΣ İ é e\u0301 \u0301 \u0344 \u0958 × 日本語 😀 \u1100 \u1161 2024".split(),
    *"。 、 ， \ufeff \uf900 's 'll ' . , ... <|endoftext|> <| |>".split(),
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\r\n",
        "\t",
        "\xa0",
        "\x85",
        "\u3000",
        "\x00",
        "\x1c",
        "\x7f",
    ),
]


def generate_edge_case_texts(seed: int, count: int, max_fragments: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(
            fragment * rng.choice([1] * 30 + [2, 25])
            for fragment in rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments))
        )
        for _ in range(count)
    ]


def reference_token_ids(path, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(path))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_chunked_encoding_matches_full_text_encoding(tokenizer_path):
    encoder = Encoder(tokenizer_path)
    texts = generate_edge_case_texts(7, 60, 300)
    for text, expected in zip(texts, reference_token_ids(tokenizer_path, texts)):
        assert encoder.encode(list(encoder.pieces(text, 20)))[0].tolist() == expected
    assert max(map(len, encoder.pieces(generate_text(random.Random(0), 500), 20))) <= 20


def test_cached_word_encoding_matches_full_text_encoding(tokenizer_path, monkeypatch):
    monkeypatch.setattr("mergewright.llm.tokenizing._REMEMBERED_BYTES", 20_000)
    encoder = Encoder(tokenizer_path)
    assert encoder.splits_words
    for texts in [
        [""],
        ["a"],
        *(generate_edge_case_texts(seed, 1500, 12) for seed in range(4)),
    ]:
        ids, offsets = encoder.encode(texts)
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == reference_token_ids(tokenizer_path, texts)


@pytest.mark.parametrize("chunk, overlap", [(64, 24), (7, 1)])
def test_chunked_token_counts_match_full_text_counts(
    spark, tokenizer_path, chunk, overlap
):
    texts = generate_edge_case_texts(chunk, 400, 120)
    result = count_tokens(
        create_documents_df(spark, enumerate(texts)),
        tokenizer_path,
        chunk_chars=chunk,
        overlap_chars=overlap,
    )
    expected_counts = map(len, reference_token_ids(tokenizer_path, texts))
    assert collect_multiset(result, "doc_id", "n_tokens") == Counter(
        enumerate(expected_counts)
    )


def test_only_documents_with_misaligned_chunks_retry_with_larger_overlap(
    spark, tokenizer_dir, monkeypatch
):
    path = tokenizer_dir / "byte_bpe_50k.json"
    plain_text = generate_text(random.Random(0), 100_000)
    texts = [plain_text, plain_text[: 2**15 - 300] + "x" * 600 + plain_text[:5000]]
    calls = []
    original_encode = token_counts._encode_chunks

    def encode_spy(docs, encoder, size, overlap, tasks):
        calls.append((docs.count(), overlap))
        return original_encode(docs, encoder, size, overlap, tasks)

    monkeypatch.setattr(token_counts, "_encode_chunks", encode_spy)
    result = count_tokens(create_documents_df(spark, enumerate(texts)), path)
    assert collect_multiset(result, "doc_id", "n_tokens") == Counter(
        enumerate(map(len, reference_token_ids(path, texts)))
    )
    assert calls == [(2, 128), (1, 1024)]


def test_unknown_tokenizer_falls_back_to_full_text_encoding(
    spark, tokenizer_dir, tmp_path
):
    config = json.loads((tokenizer_dir / "byte_bpe_50k.json").read_text())
    config["pre_tokenizer"] |= {"add_prefix_space": True, "use_regex": False}
    (path := tmp_path / "other.json").write_text(json.dumps(config))
    texts = generate_edge_case_texts(0, 30, 60)
    result = count_tokens(
        create_documents_df(spark, enumerate(texts)), path, chunk_chars=20
    )
    assert collect_multiset(result, "doc_id", "n_tokens") == Counter(
        enumerate(map(len, reference_token_ids(path, texts)))
    )


def test_handles_null_empty_and_duplicate_rows_and_preserves_columns(
    spark, tokenizer_dir
):
    path = tokenizer_dir / "byte_bpe_50k.json"
    long_text = " the" * 300
    docs_df = create_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (None, long_text),
            (3, long_text),
            (3, long_text),
            (3, "the"),
        ],
    )
    result = count_tokens(
        with_conflicting_columns(docs_df, "n_tokens"), path, chunk_chars=400
    )
    assert_extra_columns_preserved(result)
    assert collect_multiset(result, "doc_id", "n_tokens") == Counter(
        [(1, 0), (2, 0), (None, 300), (3, 300), (3, 300), (3, 1)]
    )
    assert count_tokens(create_documents_df(spark, []), path).collect() == []
