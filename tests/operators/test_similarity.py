import random
from fractions import Fraction
from itertools import combinations

import pytest

from mergewright.operators import similarity, substring
from mergewright.sources.literals import create_small_dataframe
from tests.support import assert_rows, collect_row_multiset


def create_token_sets_df(spark, sets):
    rows = [(set_id, list(map(str, tokens))) for set_id, tokens in enumerate(sets)]
    return create_small_dataframe(spark, rows, "id bigint, tokens array<string>")


def generate_similar_sets():
    """Generate groups of near-duplicate sets, from one token up to sizes that split into many parts."""
    rng, sets = random.Random(5), []
    for size in (1, 2, 3, 4, 7, 10, 20, 36, 40, 44, 60):
        for _ in range(3):
            base_tokens = rng.sample(range(120), size)
            for _ in range(8):
                edit_counts = range(size // 4 + 2)
                retained_tokens = base_tokens[: max(1, size - rng.choice(edit_counts))]
                sets.append(
                    {*retained_tokens, *rng.sample(range(120), rng.choice(edit_counts))}
                )
    return sets


@pytest.mark.parametrize(
    ("threshold", "mask_bits"),
    [("0.7", 1), ("0.7", 3), ("0.7", 6), ("0.7", 9), ("0.5", 4), ("0.1", 6), ("1", 6)],
)
def test_similar_sets_match_brute_force_jaccard(spark, threshold, mask_bits):
    sets, threshold = generate_similar_sets(), Fraction(threshold)
    expected = [
        (left_id, right_id, len(left_set & right_set) / len(left_set | right_set))
        for (left_id, left_set), (right_id, right_set) in combinations(
            enumerate(sets), 2
        )
        if Fraction(len(left_set & right_set), len(left_set | right_set)) >= threshold
    ]
    assert expected
    assert_rows(
        similarity.find_similar_sets(
            create_token_sets_df(spark, sets), threshold, mask_bits=mask_bits
        ),
        expected,
    )


def test_threshold_is_inclusive_at_every_set_size(spark, at_scale):
    sets = []
    for scale in (*range(1, 13), 300):
        for num_left_only in (0, scale, 3 * scale // 2):
            tokens = [f"{len(sets)}:{n}" for n in range(10 * scale)]
            sets += [
                tokens[: 7 * scale + num_left_only],
                tokens[: 7 * scale] + tokens[7 * scale + num_left_only :],
            ]
    result_df = similarity.find_similar_sets(
        create_token_sets_df(spark, [*sets, [], []]), Fraction("0.7")
    )
    assert_rows(
        result_df, [(left_id, left_id + 1, 0.7) for left_id in range(0, len(sets), 2)]
    )


def test_signatures_are_independent_of_other_sets_and_rarely_collide(spark):
    rng = random.Random(6)
    hashed_df = similarity.hash_token_sets(
        create_token_sets_df(spark, [rng.sample(range(400), 24) for _ in range(2000)])
    )
    smaller_df, larger_df = similarity.build_join_signatures(
        hashed_df, Fraction("0.7"), 6
    )
    single_set_df, _ = similarity.build_join_signatures(
        hashed_df.filter("id = 7"), Fraction("0.7"), 6
    )
    assert collect_row_multiset(single_set_df) == collect_row_multiset(
        smaller_df.filter("id = 7")
    )
    candidates_df = smaller_df.toDF(
        "signature", "other", "other_size", "other_bits"
    ).join(larger_df, "signature")
    assert candidates_df.filter("other < id").count() < 2000 * 1999 / 2 / 1000


def test_smaller_side_uses_single_part_count_and_signatures_are_32_bit(spark):
    hashed_df = similarity.hash_token_sets(create_token_sets_df(spark, [range(25)]))
    smaller_df, larger_df = similarity.build_join_signatures(
        hashed_df, Fraction("0.7"), 6
    )
    # The set can differ by up to ten tokens from a larger match, and by up to eight from any other match.
    assert (smaller_df.count(), larger_df.count()) == (
        2**6 - 1 + 2**5 - 1,
        2**5 - 1 + 2**4 - 1,
    )
    assert (
        dict(smaller_df.dtypes)["signature"]
        == dict(larger_df.dtypes)["signature"]
        == "int"
    )


def test_finds_smallest_and_largest_match_at_every_set_size(spark):
    sets, expected = [], []
    for size in range(1, 100):
        for superset_size in (size * 10 // 7, size * 10 // 7 + 1):
            tokens = [f"{len(sets)}:{n}" for n in range(superset_size)]
            if 10 * size >= 7 * superset_size:
                expected.append((len(sets), len(sets) + 1, size / superset_size))
            sets += [tokens, tokens[:size]]
    assert_rows(
        similarity.find_similar_sets(
            create_token_sets_df(spark, sets), Fraction("0.7")
        ),
        expected,
    )


def test_null_and_empty_sets_never_match_and_duplicate_rows_yield_duplicate_pairs(
    spark,
):
    tokens = list("abcdefgh")
    rows = [
        (1, tokens),
        (1, tokens),
        (2, tokens[:6]),
        (None, tokens),
        (3, None),
        (4, None),
        (5, []),
        (6, []),
    ]
    sets_df = create_small_dataframe(spark, rows, "id bigint, tokens array<string>")
    result_df = similarity.find_similar_sets(sets_df, Fraction("0.7"))
    assert_rows(result_df.filter("left_id != right_id"), [(1, 2, 0.75)] * 2)


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("broadcast_terms", [0, 10, 1000])
def test_substring_join_matches_brute_force(spark, monkeypatch, broadcast_terms):
    monkeypatch.setattr(substring, "MAX_BROADCAST_TERMS", broadcast_terms)
    monkeypatch.setattr(substring, "_PIECE", 7)
    rng = random.Random(8)
    texts = (
        [
            "".join(rng.choices("ab%\n\U0001f600", k=rng.randrange(80)))
            for _ in range(60)
        ]
        + ["ab"] * 30
        + [""]
    )
    substrings = {
        text[start : start + rng.choice([1, 2, 3, 5, 15, 16, 33, 70])]
        for text in texts
        for start in (0, 9)
    }
    terms = (substrings | {substr + "_" for substr in substrings}) - {""}
    result_df = substring.substring_join(
        create_small_dataframe(
            spark, [*enumerate(texts), (-1, None)], "id int, body string"
        ),
        "body",
        create_small_dataframe(spark, [(term,) for term in terms], "term string"),
        spread_by=["id"],
    )
    assert_rows(
        result_df.select("id", "term"),
        [
            (text_id, term)
            for text_id, text in enumerate(texts)
            for term in terms
            if term in text
        ],
    )
