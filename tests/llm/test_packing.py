import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from mergewright.llm.cutting_stock import (
    find_best_pattern,
    plan_bins,
    solve_lp_relaxation,
    build_size_classes,
)
from mergewright.llm.packing import (
    ID_TYPE,
    assign_sequences,
    build_sequences,
    tokenize_into_pieces,
)
from mergewright.sources.literals import create_small_dataframe
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def test_knapsack_finds_optimal_pattern():
    rng = np.random.default_rng(0)
    sizes = np.array([4, 7, 9, 15, 22])
    feasible_patterns = np.array(
        [
            p
            for p in product(*(range(30 // size + 1) for size in sizes))
            if sizes @ p <= 30
        ]
    )
    for prices in rng.normal(0.3, 0.4, (200, len(sizes))):
        pattern = find_best_pattern(sizes, prices, 30)
        assert pattern @ sizes <= 30 and pattern @ prices == pytest.approx(
            (feasible_patterns @ prices).max()
        )


def test_lp_relaxation_matches_textbook_optimum():
    # Chvátal, Linear Programming (1983), chapter 13.
    sizes = np.array([14, 31, 36, 45])
    counts = np.array([211, 395, 610, 97])
    patterns, bin_counts = solve_lp_relaxation(sizes, counts, 100, gap=0)
    assert bin_counts.sum() == pytest.approx(
        452.25
    ) and bin_counts @ patterns == pytest.approx(counts)
    assert plan_bins(sizes, counts, 100, gap=0).total() <= 454


@pytest.mark.parametrize("scale", [1, 10**7])
def test_plan_packs_all_pieces_with_low_waste_at_any_scale(scale):
    sampled_lengths = (
        np.random.default_rng(0).lognormal(6.3, 1, 20_000).astype(int) % 4096 + 1
    )
    lengths, counts = np.unique(sampled_lengths, return_counts=True)
    sizes, counts = build_size_classes(lengths, counts * scale, 256)
    plan = plan_bins(sizes, counts, 4096)
    packed_counts = Counter()
    for pattern, num_bins in plan.items():
        assert sum(pattern) <= 4096
        for size in pattern:
            packed_counts[size] += num_bins
    assert packed_counts == dict(zip(sizes, counts))
    assert plan.total() * 4096 < 1.015 * sampled_lengths.sum() * scale


def test_sequences_unpack_to_original_document_tokens(spark, tokenizer_dir, at_scale):
    rng = random.Random(0)
    path = tokenizer_dir / "word_bpe_49k.json"
    rows = [(doc_id, generate_text(rng, rng.randint(1, 30))) for doc_id in range(300)]
    rows += [
        rows[0],
        (1, "again"),
        (None, "nameless"),
        (900, None),
        (901, ""),
        (902, "the " * 63),
        (903, "the " * 99_999),
    ]
    assigned_pieces = assign_sequences(
        tokenize_into_pieces(
            create_documents_df(spark, rows), path, end_id=2, capacity=64
        ),
        capacity=64,
    ).cache()
    sequences = {
        row.sequence_id: row
        for row in build_sequences(
            assigned_pieces, capacity=64, pad_id=70_000
        ).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    actual = Counter()
    for piece in assigned_pieces.collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, ID_TYPE)[
            piece.offset : piece.offset + piece.length
        ]
        actual[piece.doc_id, piece.doc_tokens, piece.start, *ids.tolist()] += 1
    tokenizer = Tokenizer.from_file(str(path))
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, len(ids), start, *ids[start : start + 64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    )
    paddings = [
        np.frombuffer(row.ids, ID_TYPE)[row.n_tokens :].tolist()
        for row in sequences.values()
    ]
    assert paddings == [
        [70_000] * (64 - row.n_tokens) * (row.n_tokens.bit_count() > 1)
        for row in sequences.values()
    ]
    assert sum(map(len, paddings)) < 0.01 * 64 * len(sequences)


def test_assign_sequences_preserves_columns_and_rejects_invalid_lengths(spark):
    def create_pieces_df(*lengths):
        return create_small_dataframe(
            spark,
            [(1, 0, length) for length in lengths],
            "doc_id long, start long, length long",
        )

    assert_extra_columns_preserved(
        assign_sequences(
            with_conflicting_columns(create_pieces_df(3, 5), "offset"), capacity=8
        )
    )
    assert assign_sequences(create_pieces_df(), capacity=8).collect() == []
    for length in (9, None):
        with pytest.raises(ValueError, match="from 1 to 8"):
            assign_sequences(create_pieces_df(3, length), capacity=8)
