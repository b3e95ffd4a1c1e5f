import random
from itertools import combinations

import pytest

from mergewright.llm.decontamination import SeedScheme, find_contamination
from mergewright.sources.literals import create_small_dataframe
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_documents_df,
    generate_words,
    generate_text,
    with_conflicting_columns,
)

# A synthetic benchmark question.
QUESTION = "which of the seven rivers runs north past three old mills in winter"


def create_benchmark_df(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string")


def find_overlapping_item_ids(spark, texts, items, **options) -> list[set]:
    docs_df = create_documents_df(spark, enumerate(texts))
    result_df = find_contamination(
        docs_df, create_benchmark_df(spark, enumerate(items)), **options
    )
    rows = result_df.orderBy("doc_id").collect()
    assert all(row.contaminated == bool(row.overlaps) for row in rows)
    return [{overlap.item_id for overlap in row.overlaps} for row in rows]


def overlap(doc: list[str], item: list[str]) -> bool:
    min_matches = 11 if len(item) >= 13 else len(item) - (len(item) >= 6)
    for offset in range(-len(item), len(doc)):
        matches = [
            0 <= offset + index < len(doc) and doc[offset + index] == word
            for index, word in enumerate(item)
        ]
        if any(
            sum(matches[start : start + 13]) >= min_matches
            for start in range(len(item))
        ):
            return True
    return False


def test_allows_two_substitutions_at_any_position_but_not_three(spark):
    substitutions = [
        positions for count in (2, 3) for positions in combinations(range(13), count)
    ]
    texts = [
        " ".join(
            "x" if n in positions else word for n, word in enumerate(QUESTION.split())
        )
        for positions in substitutions
    ]
    assert find_overlapping_item_ids(spark, texts, [QUESTION]) == [
        {0} if len(positions) == 2 else set() for positions in substitutions
    ]


@pytest.mark.parametrize("length", [1, 5, 6, 8, 9, 12])
def test_short_items_match_in_full_and_allow_one_substitution_from_six_words(
    spark, length
):
    item = QUESTION.split()[:length]
    substitutions = [
        positions
        for count in (0, 1, 2)
        for positions in combinations(range(length), count)
    ]
    texts = [
        " ".join("x" if n in positions else word for n, word in enumerate(item))
        for positions in substitutions
    ]
    expected = [
        {0} if len(positions) <= (length >= 6) else set() for positions in substitutions
    ]
    assert find_overlapping_item_ids(spark, texts, [" ".join(item)]) == expected


def test_chunk_size_does_not_affect_overlaps(spark):
    rng = random.Random(5)
    items = [generate_text(rng, length) for length in (4, 7, 10, 13, 30) * 8]
    text = "".join(
        f"{item}{rng.choice([' ', ', ', ' 漢字', '.' * 300, 'z' * 400 + ' '])}"
        for item in items
    )
    docs_df = create_documents_df(spark, [(1, text)])
    benchmark_df = create_benchmark_df(spark, enumerate(items))
    unchunked, chunked = (
        find_contamination(docs_df, benchmark_df, piece_chars=size).first()
        for size in (10**6, 50)
    )
    assert unchunked.overlaps == chunked.overlaps and len(unchunked.overlaps) > 30


def test_overlaps_match_brute_force_alignment(spark, at_scale):
    rng = random.Random(0)
    items = [generate_words(rng, length) for length in (*range(2, 14), 20, 40)] + [
        ["la"] * 15
    ]
    docs = []
    for _ in range(250):
        excerpt = rng.choice(items)[rng.choice([0, 0, 1, 4]) :]
        perturbed = [word if rng.random() > 0.15 else "other" for word in excerpt]
        docs.append(
            generate_words(rng, rng.randint(0, 3))
            + perturbed
            + generate_words(rng, rng.randint(0, 3))
        )
    expected = [
        {item_id for item_id, item in enumerate(items) if overlap(doc, item)}
        for doc in docs
    ]
    assert 50 < sum(map(bool, expected)) < 200
    assert (
        find_overlapping_item_ids(spark, map(" ".join, docs), map(" ".join, items))
        == expected
    )


def test_locates_reformatted_passage_at_end_of_long_document(spark):
    prefix = generate_text(random.Random(1), 300_000) + "\n"
    passage = QUESTION.upper().replace(" ", ",\t")
    result_df = find_contamination(
        create_documents_df(spark, [(1, prefix + passage + "?")]),
        create_benchmark_df(spark, [(4, QUESTION)]),
    )
    assert list(map(tuple, result_df.first().overlaps)) == [
        (4, len(prefix), len(prefix + passage), 13)
    ]


def test_duplicate_null_and_empty_rows_are_checked_independently(spark):
    rows = [
        (1, QUESTION),
        (1, QUESTION),
        (1, "clean"),
        (None, QUESTION),
        (None, None),
        (2, ""),
    ]
    benchmark_df = create_benchmark_df(
        spark, [(1, QUESTION), (1, QUESTION), (None, QUESTION), (2, None), (3, "")]
    )
    result_df = find_contamination(
        with_conflicting_columns(
            create_documents_df(spark, rows), "overlaps", "contaminated"
        ),
        benchmark_df,
    )
    assert_extra_columns_preserved(result_df)
    actual = sorted(
        (row.text == QUESTION, [hit.item_id for hit in row.overlaps])
        for row in result_df.collect()
    )
    assert actual == [(False, [])] * 3 + [(True, [None, 1])] * 3


def test_saturated_seed_filter_does_not_affect_results(spark):
    filler_item, clean_text = (
        generate_text(random.Random(seed), 500) for seed in (2, 3)
    )
    assert find_overlapping_item_ids(
        spark, [clean_text, QUESTION], [filler_item, QUESTION], max_filter_bits=64
    ) == [set(), {1}]


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_overlapping_item_ids(spark, [QUESTION], []) == [set()]
    assert find_overlapping_item_ids(spark, [], [QUESTION]) == []


def test_seed_scheme_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask fits"):
        SeedScheme(masks=("111111",))
