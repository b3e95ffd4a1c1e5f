import random
from itertools import product

import numpy as np
import pytest

from mergewright.llm.crf import ChainCrf, SequenceBatch
from mergewright.llm.toxicity import (
    SPANS_TYPE,
    _build_sequence_batch,
    fit_toxicity,
    score_toxicity,
)
from mergewright.llm.words import Words
from mergewright.sources.literals import create_small_dataframe
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_documents_df,
    generate_words,
    generate_text,
    with_conflicting_columns,
)

# Insults made up for these tests.
INSULTS = ("zorkhead", "blorg", "snivelwort")


def generate_toxic_text(rng: random.Random) -> str:
    words = generate_words(rng, 80)
    for position in rng.sample(range(80), 3):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    duplicated_text = generate_toxic_text(rng) + " quixotic juxtaposed zephyrs"
    texts = [generate_toxic_text(rng) for _ in range(60)] + [duplicated_text] * 40
    texts += [generate_text(rng, 80) for _ in range(500)] + [None, ""]
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(len(texts))] + [
        (0, 0),
        (None, 1),
        (7, None),
        (9999, 1),
    ]
    return fit_toxicity(
        create_documents_df(spark, enumerate(texts)),
        create_small_dataframe(spark, labels, "doc_id long, toxic int"),
    )


def test_crf_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = (1, 7, 2, 5)
    tagger = ChainCrf(rng.normal(size=20).astype(np.float32), bias=-0.5, transition=1.3)
    features = rng.integers(20, size=(2, sum(lengths)))
    expected = []
    for scores in np.split(
        tagger.bias + tagger.weights[features].sum(axis=0), np.cumsum(lengths)[:-1]
    ):
        tag_sequences = np.array(list(product((0, 1), repeat=len(scores))))
        weights = np.exp(
            tag_sequences @ scores
            + tagger.transition
            * (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
        )
        expected += list(weights @ tag_sequences / weights.sum())
    is_sequence_start = np.concatenate([np.arange(length) == 0 for length in lengths])
    assert tagger.marginals(
        SequenceBatch(features, is_sequence_start)
    ) == pytest.approx(expected, abs=1e-6)


def test_words_ignore_case_and_punctuation_in_any_script():
    texts = ["“ÉTÉ”—été, 42", "", "日本 ok"]
    words = Words(texts)
    word_indices = np.arange(len(words))
    actual = [
        texts[text_index][start:end]
        for text_index, start, end in zip(
            words.texts, words.starts(word_indices), words.ends(word_indices)
        )
    ]
    assert actual == ["ÉTÉ", "été", "42", "日", "本", "ok"]
    upper_hash, lower_hash, number_hash = words.hashes()[:3]
    assert (
        upper_hash
        == lower_hash
        == Words(["an étés"]).hashes(prefix=3)[1]
        != number_hash
    )


def test_classifies_unseen_documents_and_tags_toxic_spans(spark, model):
    rng = random.Random(1)
    texts = [generate_toxic_text(rng).title() for _ in range(30)] + [
        generate_text(rng, 80) for _ in range(30)
    ]
    for row in score_toxicity(
        create_documents_df(spark, enumerate(texts)), model
    ).collect():
        assert (row.score >= 0.7) == (row.doc_id < 30)
        tagged_words = (
            " ".join(row.text[start:end] for start, end in row.spans).lower().split()
        )
        assert tagged_words == [
            word for word in row.text.lower().split() if word in INSULTS
        ]


def test_does_not_overfit_rare_words_in_duplicated_toxic_document(model):
    assert model.judge(["quixotic juxtaposed zephyrs"])["score"][0] < 0.1


def test_detects_toxicity_at_end_of_long_text(model):
    rng = random.Random(2)
    clean_text = generate_text(rng, 300_000)
    predictions = model.judge([clean_text, f"{clean_text} {' '.join(INSULTS * 3)}"])
    assert predictions["score"][0] < 0.1 and predictions["score"][1] >= 0.7
    assert predictions["spans"].to_pylist()[1][0]["start"] == len(clean_text) + 1


@pytest.mark.parametrize("piece_chars", [100, 40_000])
def test_chunking_preserves_score_and_spans(model, piece_chars):
    rng = random.Random(8)
    parts = [
        rng.choice([generate_toxic_text(rng), generate_text(rng, 900)])
        for _ in range(40)
    ]
    for text in (" ".join(parts), " ".join([*parts, "blorg " * 9000, *parts])):
        unchunked, chunked = (
            model.judge([text], size) for size in (len(text), piece_chars)
        )
        assert (
            chunked["score"] == pytest.approx(unchunked["score"], abs=1e-12)
            and chunked["spans"] == unchunked["spans"]
        )


def test_scores_match_reference_forward_backward(spark, model):
    def reference_score(text: str) -> float:
        features = _build_sequence_batch(Words([text])).features.T
        tagger = model.tagger
        emissions = [
            np.array([1, np.exp(tagger.bias + sum(tagger.weights[row]))])
            for row in features
        ]
        transitions = np.array([[1, 1], [1, np.exp(tagger.transition)]])
        forward = [emissions[0]]
        backward = [np.ones(2)]
        for forward_emission, backward_emission in zip(emissions[1:], emissions[:0:-1]):
            forward.append(
                forward[-1] @ transitions * forward_emission / forward[-1].sum()
            )
            backward.append(
                transitions @ (backward[-1] * backward_emission) / backward[-1].sum()
            )
        squared_marginals = [
            (f[1] * b[1] / (f @ b)) ** 2 for f, b in zip(forward, backward[::-1])
        ]
        passage_score, page_score = (
            max(sum(squared_marginals[n : n + size]) for n in range(len(emissions)))
            for size in (200, 1000)
        )
        calibration_features = np.log1p(
            [
                np.e - 1,
                passage_score,
                page_score * 200 / min(max(len(emissions), 50), 1000),
            ]
        )
        return 1 / (1 + np.exp(-calibration_features @ model.calibration))

    rng = random.Random(9)
    texts = [
        "blorg",
        generate_toxic_text(rng),
        generate_text(rng, 300),
        f"{generate_text(rng, 700)} zorkhead {generate_text(rng, 700)}",
    ]
    scored = (
        score_toxicity(create_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in scored] == pytest.approx(
        list(map(reference_score, texts)), abs=1e-6
    )


def test_documents_without_words_score_low_and_preserve_columns(spark, model):
    docs_df = create_documents_df(spark, [(1, None), (2, ""), (None, "?!"), (2, "")])
    result = score_toxicity(with_conflicting_columns(docs_df, "Score", "spans"), model)
    assert_extra_columns_preserved(result)
    assert [(0 <= row.score < 0.1, row.spans) for row in result.collect()] == [
        (True, [])
    ] * 4


def test_learns_multiword_phrases_from_span_labels(spark):
    rng, phrase = random.Random(3), "go eat blorg"
    prefixes = [generate_text(rng, 20) + " " for _ in range(40)]
    texts = [f"{prefix}{phrase} {generate_text(rng, 9)}" for prefix in prefixes]
    texts += [
        f"go {generate_text(rng, 20)} eat {generate_text(rng, 9)}" for _ in range(160)
    ]
    labels = [
        (n, 1, [{"start": len(text), "end": len(text + phrase)}])
        for n, text in enumerate(prefixes)
    ]
    labels = create_small_dataframe(
        spark,
        labels + [(n, 0, []) for n in range(40, 200)],
        f"doc_id long, toxic int, spans {SPANS_TYPE}",
    )
    model = fit_toxicity(create_documents_df(spark, enumerate(texts)), labels)
    assert model.judge(["ba go eat blorg do", "go ba eat do"])["spans"].to_pylist() == [
        [{"start": 3, "end": 15}],
        [],
    ]


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_fits_with_zero_or_one_label(spark, labels):
    docs_df = create_documents_df(spark, [(1, "ba do")])
    model = fit_toxicity(
        docs_df, create_small_dataframe(spark, labels, "doc_id long, toxic int")
    )
    assert (score_toxicity(docs_df, model).first().score < 0.7) == (labels != [(1, 1)])
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []
