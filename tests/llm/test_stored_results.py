"""Test that models and bitmaps saved by one run can be loaded and applied by another."""

import numpy as np
import pytest

from mergewright.llm.line_dedup import (
    LineDedupRule,
    apply_keep_bitmaps,
    build_keep_bitmaps,
)
from mergewright.llm.whitening import Whitening, fit_whitening, whiten
from mergewright.sources.literals import create_small_dataframe
from tests.llm.support import create_documents_df
from tests.support import assert_rows


@pytest.mark.parametrize("fitted_rows", [0, 40])
def test_saved_whitening_model_projects_new_vectors_into_same_space(
    spark, tmp_path, fitted_rows
):
    vectors = 1e6 + np.random.default_rng(0).normal(size=(50, 5)) * [9, 5, 3, 1, 0.1]
    embeddings = create_small_dataframe(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<double>"
    )
    model = fit_whitening(
        embeddings.filter(f"vec_id < {fitted_rows}"), components=3, padding=1e6
    )
    model.save(spark, str(tmp_path / "model"))
    loaded_model = Whitening.load(spark, str(tmp_path / "model"))
    np.testing.assert_equal(vars(loaded_model), vars(model))

    actual = whiten(embeddings.filter("vec_id = 49"), loaded_model).first().whitened
    centered = vectors[49] - vectors[:40].mean(axis=0)
    expected = (
        model.directions @ centered / np.sqrt(model.variances) if fitted_rows else []
    )
    assert actual == pytest.approx(expected, abs=1e-8)


def test_saved_keep_bitmaps_apply_to_corpus_subset(spark, tmp_path):
    docs = create_documents_df(
        spark, [(doc_id, f"page {doc_id}\nfooter") for doc_id in range(4)]
    )
    build_keep_bitmaps(docs, LineDedupRule(min_chars=1, min_documents=4)).write.parquet(
        str(tmp_path / "bitmaps")
    )
    cleaned = apply_keep_bitmaps(
        docs.filter("doc_id < 2"), spark.read.parquet(str(tmp_path / "bitmaps"))
    )
    assert_rows(
        cleaned.select("doc_id", "text"), [(0, "page 0\nfooter"), (1, "page 1")]
    )
