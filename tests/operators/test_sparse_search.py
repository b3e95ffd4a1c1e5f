import numpy as np
import pyarrow as pa
import pytest

from mergewright.operators import neighbours, sparse_search
from mergewright.operators.sparse_math import find_sparse_matches, to_sparse_batch
from tests.operators.test_neighbours import (
    compute_cosine_similarities,
    validate_and_compute_recall,
)


def generate_bag_of_words_vectors(count: int) -> np.ndarray:
    """Generate synthetic IDF-weighted vectors with a few dozen common terms and many rare ones."""
    doc_frequencies = np.append(np.full(30, 0.3), np.full(370, 0.015))
    term_mask = (
        np.random.default_rng(5).random((count, len(doc_frequencies))) < doc_frequencies
    )
    term_mask[:, 0] = True
    return (term_mask * np.log1p(1 / doc_frequencies)).astype(np.float32)


def vectors(matrix: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"id": np.arange(len(matrix)), "vector": pa.array(list(matrix))}
    )


def test_sparse_search_matches_brute_force():
    matrix = generate_bag_of_words_vectors(700) * np.random.default_rng(6).normal(
        size=(700, 400)
    )
    sparse_batch = to_sparse_batch(vectors(matrix), 400)
    matches = pa.Table.from_batches(
        find_sparse_matches(sparse_batch, sparse_batch, 5, 400)
    )
    assert (
        matches["neighbor_id"].to_pylist()
        == np.argsort(-compute_cosine_similarities(matrix))[:, :5].ravel().tolist()
    )


@pytest.mark.parametrize(
    "copies", [0, 500], ids=["all different", "a third are copies"]
)
def test_vectors_are_shuffled_in_sparse_format_with_bounded_replication(
    spark, monkeypatch, copies
):
    monkeypatch.setattr(neighbours, "MAX_SPARSE_IN_CELLS", 1000)
    monkeypatch.setattr(sparse_search, "TILE_ENTRIES", 32 * 300)
    build_tiles = sparse_search.SparseVectorIndex.tiles
    tile_dfs = []
    monkeypatch.setattr(
        sparse_search.SparseVectorIndex,
        "tiles",
        lambda self, tail: tile_dfs.append(build_tiles(self, tail)) or tile_dfs[-1],
    )
    matrix = generate_bag_of_words_vectors(1500)
    # The last vector shares no terms with any other.
    matrix[:, -1], matrix[-1] = 0, np.eye(400)[-1]
    matrix[:copies] = matrix[0]
    points_df = spark.createDataFrame(pa.table(vectors(matrix)))
    calibration_ids = {
        row.id
        for row in neighbours.sample_calibration_queries(points_df, 300).collect()
    }
    result_df = neighbours.find_approximate_neighbours(
        points_df, 10, calibration_queries=300
    ).localCheckpoint()
    assert result_df.count() == 10 * len(matrix)
    assert (
        validate_and_compute_recall(
            result_df,
            range(len(matrix)),
            matrix.astype(float),
            10,
            left_out=calibration_ids,
        )
        >= 0.93
    )
    tile_sizes = [
        tile["count"] for tile in tile_dfs[0].groupBy("slot", "tile").count().collect()
    ]
    assert (
        "vector" not in tile_dfs[0].columns
        and sum(tile_sizes) < 8 * len(matrix)
        and max(tile_sizes) < 400
    )
