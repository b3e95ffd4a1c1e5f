import pickle
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext

from mergewright.operators import neighbours, subcells, vector_cells
from mergewright.operators.vector_codes import Quantizer
from mergewright.plans.profiles.jobs import (
    approx_similar_profiles,
    approx_similar_resumes,
    cosine_top_k,
)
from mergewright.plans.profiles.text_vectors import build_text_vectors
from mergewright.plans.profiles.views import filter_valid_vectors
from mergewright.session import spark_settings
from mergewright.sources.literals import create_small_dataframe
from mergewright.sources.tables import read_table
from tests.support import assert_rows, physical_plan, write_tables


def points(spark, matrix):
    return create_small_dataframe(
        spark, enumerate(matrix.tolist()), "id bigint, vector array<double>"
    )


def compute_cosine_similarities(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = (unit_vectors @ unit_vectors.T).round(12)
    np.fill_diagonal(similarities, -np.inf)
    return similarities


def validate_and_compute_recall(result_df, ids, matrix, k, left_out=()):
    """Validate the similarities and ranking, then return recall@k over the queries not in `left_out`."""
    similarities = compute_cosine_similarities(matrix)
    index_by_id = {key: index for index, key in enumerate(ids)}
    kth_similarities = np.sort(similarities, axis=1)[:, -k]
    hits = 0
    for query_id, rows in (
        result_df.toPandas().sort_values("position").groupby("query_id")
    ):
        assert list(rows.position) == list(range(1, len(rows) + 1)) and len(rows) <= k
        assert rows.neighbor_id.is_unique and rows.similarity.is_monotonic_decreasing
        expected = similarities[
            index_by_id[query_id], [index_by_id[key] for key in rows.neighbor_id]
        ]
        assert np.allclose(rows.similarity, expected, rtol=0, atol=1e-9)
        hits += (
            0
            if query_id in left_out
            else (expected >= kth_similarities[index_by_id[query_id]] - 1e-9).sum()
        )
    return hits / (k * (len(ids) - len(left_out)))


@pytest.mark.parametrize("scanned_queries", [1000, 3], ids=["scan", "tiles"])
def test_exact_search_matches_brute_force(spark, monkeypatch, scanned_queries):
    monkeypatch.setattr(neighbours, "MAX_SCANNED_QUERIES", scanned_queries)
    monkeypatch.setattr(vector_cells, "TILE_ROWS", 25)
    matrix = np.random.default_rng(1).normal(size=(90, 6))
    matrix[::3] = matrix[0] * np.arange(1, 31)[:, None]
    top_k_ids = np.argsort(-compute_cosine_similarities(matrix), axis=1, kind="stable")[
        :, :5
    ]
    result_df = neighbours.find_exact_neighbours(
        points(spark, matrix), points(spark, matrix), 5
    )
    expected = [
        (query_id, index + 1, neighbour_id)
        for (query_id, index), neighbour_id in np.ndenumerate(top_k_ids)
    ]
    assert_rows(result_df.select("query_id", "position", "neighbor_id"), expected)


def test_returns_all_neighbours_when_fewer_than_k_exist(spark):
    result_df = neighbours.find_approximate_neighbours(
        points(spark, np.array([[1.0, 0.0], [-2.0, 0.0]])), 10
    )
    assert_rows(result_df, [(0, 1, -1.0, 1), (1, 0, -1.0, 1)])


@pytest.mark.parametrize("copies", [0, 700], ids=["no structure", "a third are copies"])
def test_approximate_search_expands_to_reach_target_recall(spark, monkeypatch, copies):
    monkeypatch.setattr(vector_cells, "TILE_ROWS", 500)
    matrix = np.random.default_rng(2).normal(size=(2100, 32))
    matrix[:copies] = matrix[0]
    points_df = points(spark, matrix)
    calibration_ids = {
        row.id
        for row in neighbours.sample_calibration_queries(points_df, 300).collect()
    }
    result_df = neighbours.find_approximate_neighbours(
        points_df, 10, calibration_queries=300
    )
    assert (
        validate_and_compute_recall(
            result_df, range(len(matrix)), matrix, 10, left_out=calibration_ids
        )
        >= 0.93
    )


def test_similar_profiles_reach_target_recall(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    ids, vectors = zip(
        *filter_valid_vectors(read_table(spark, data_dir, "executives"))
        .select("id", "vector")
        .collect(),
        strict=True
    )
    assert (
        validate_and_compute_recall(
            approx_similar_profiles(spark, data_dir), ids, np.array(vectors), 10
        )
        >= 0.93
    )


def generate_high_dim_embeddings(count: int) -> np.ndarray:
    """Generate synthetic language model embeddings from a shared offset, low-rank topics and noise."""
    rng = np.random.default_rng(3)
    topics = rng.choice(rng.normal(size=(40, 48)), count) + 0.7 * rng.normal(
        size=(count, 48)
    )
    return (
        topics @ rng.normal(size=(48, 1536))
        + 10 * rng.normal(size=1536)
        + 3 * rng.normal(size=(count, 1536))
    )


def test_high_dim_vectors_are_quantized_for_shuffle_and_broadcast_size_is_bounded(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_cells, "TILE_ROWS", 300)
    monkeypatch.setattr(vector_cells, "CENTRE_BYTES", 2**20)
    broadcast = SparkContext.broadcast
    meet = vector_cells.VectorCells.meet
    broadcast_sizes = []
    join_inputs = []
    monkeypatch.setattr(
        SparkContext,
        "broadcast",
        lambda self, value: broadcast_sizes.append(len(pickle.dumps(value)))
        or broadcast(self, value),
    )
    monkeypatch.setattr(
        vector_cells.VectorCells,
        "meet",
        lambda self, *args: join_inputs.append(args[:2]) or meet(self, *args),
    )
    matrix = generate_high_dim_embeddings(3000)
    points_df = points(spark, matrix)
    calibration_ids = {
        row.id
        for row in neighbours.sample_calibration_queries(points_df, 200).collect()
    }
    result_df = neighbours.find_approximate_neighbours(
        points_df, 10, calibration_queries=200
    )
    assert (
        validate_and_compute_recall(
            result_df, range(len(matrix)), matrix, 10, left_out=calibration_ids
        )
        >= 0.93
    )
    (probes_df, quantized_df), (rerank_df, _) = join_inputs
    assert (
        "vector" not in probes_df.columns + quantized_df.columns
        and len(probes_df.first().code) == 194
    )
    assert rerank_df.count() < 2 * len(matrix) and max(broadcast_sizes) < 3 * 2**20


@pytest.mark.parametrize(
    "count", [1, 2, 900], ids=["one", "two", "no structure and a third copies"]
)
def test_quantized_search_reaches_target_recall_on_unstructured_vectors(spark, count):
    matrix = np.random.default_rng(4).normal(size=(count, 203))
    matrix[: count // 3] = matrix[0]
    result_df = neighbours.find_approximate_neighbours(
        points(spark, matrix), 10, calibration_queries=300
    )
    assert result_df.count() == count * min(count - 1, 10)
    assert (
        count < 10
        or validate_and_compute_recall(result_df, range(count), matrix, 10) >= 0.93
    )


@pytest.mark.parametrize("copies", [0, 800], ids=["topics", "a third are copies"])
def test_oversized_cells_are_searched_by_subcell(spark, monkeypatch, at_scale, copies):
    monkeypatch.setattr(vector_cells, "TILE_ROWS", 100)
    monkeypatch.setattr(vector_cells, "MAX_CELLS", 6)
    tiled_join = subcells.meet_in_tiles
    join_inputs = []
    monkeypatch.setattr(
        subcells,
        "meet_in_tiles",
        lambda *args: join_inputs.append(args[:2]) or tiled_join(*args),
    )
    matrix = generate_high_dim_embeddings(2400)[:, : 256 if copies else 1536]
    matrix[:copies] = matrix[0]
    points_df = points(spark, matrix)
    calibration_ids = {
        row.id
        for row in neighbours.sample_calibration_queries(points_df, 200).collect()
    }
    result_df = neighbours.find_approximate_neighbours(
        points_df, 10, calibration_queries=200, training_points=200
    )
    assert (
        validate_and_compute_recall(
            result_df, range(len(matrix)), matrix, 10, left_out=calibration_ids
        )
        >= 0.93
    )
    *routing_inputs, (probes_df, quantized_df), (rerank_df, _) = join_inputs
    assert not any(
        "vector" in df.columns
        for df in (*sum(routing_inputs, ()), probes_df, quantized_df)
    )
    # Without subcells, probing even one cell per query would compare a fifth of all pairs.
    assert probes_df.join(quantized_df, "region").count() < len(matrix) ** 2 / 8
    assert rerank_df.count() < 4 * len(matrix)
    assert (
        probes_df.groupBy("region", "rows")
        .count()
        .where("count > 100 * rows")
        .isEmpty()
    )


def test_quantization_approximately_preserves_vector_direction():
    unit_vectors = generate_high_dim_embeddings(1500)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    quantizer = Quantizer.fit(unit_vectors[:1000], unit_vectors[:50])
    decoded = quantizer.decode(quantizer.encode(pa.array(list(unit_vectors[1000:]))))
    assert np.einsum("ij,ij->i", decoded, unit_vectors[1000:]).min() > 0.85


def test_similar_resumes_match_on_rare_terms_without_embeddings(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    ids, vectors = zip(
        *build_text_vectors(read_table(spark, data_dir, "executives"), 1536).collect(),
        strict=True
    )
    assert (
        validate_and_compute_recall(
            approx_similar_resumes(spark, data_dir), ids, np.array(vectors), 10
        )
        >= 0.93
    )
    resumes = [
        "<p>Gestão de DÍVIDA</p>",
        "divida, gestao de",
        "gestão de vendas",
        "<br>",
        None,
    ]
    data_dir = write_tables(
        tmp_path,
        executives=[
            {"id": n, "resume_experience": resume} for n, resume in enumerate(resumes)
        ],
    )
    nearest_df = approx_similar_resumes(spark, data_dir, k=1)
    assert_rows(
        nearest_df.selectExpr("query_id", "neighbor_id", "similarity > 0.999"),
        [(0, 1, True), (1, 0, True), (2, 0, False)],
    )


def test_cosine_top_k_avoids_python_udfs_and_respects_dimensions_setting(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        executives=[{"id": n, "chair": "CFO", "embedding": [3, 4 * n]} for n in (0, 1)],
    )
    assert cosine_top_k(spark, data_dir).isEmpty()
    with spark_settings(spark, {"spark.mergewright.embeddingDimensions": "2"}):
        result_df = cosine_top_k(spark, data_dir)
    assert_rows(result_df, [(0, 1, "CFO", 1, 0.6)])
    assert not re.search("Python|Pandas|Arrow", physical_plan(result_df))
