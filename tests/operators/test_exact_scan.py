import numpy as np
import pyarrow as pa

from mergewright.operators import neighbours, vector_cells

WEIGHTS = (0.375, 0.25)


def generate_scored_rows(count: int, seed: int) -> tuple[pa.Table, np.ndarray]:
    """Generate random, unclustered rows and their unit vectors. 20% share one vector and 10% have none."""
    rng = np.random.default_rng(seed)
    matrix = rng.normal(size=(count, 16))
    tags = rng.integers(0, 4, (count, 2)) + [0, 10]
    matrix[::5] = 1
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    unit_vectors[1::10] = 0
    # These bonuses include differences too small to resolve in single precision.
    bonuses = rng.integers(0, 2, count) / 2 + rng.integers(0, 3, count) * 1e-10
    vectors = [list(vector) if vector.any() else None for vector in unit_vectors]
    return (
        pa.table(
            {
                "id": np.arange(count),
                "vector": vectors,
                "tags": list(tags),
                "bonus": bonuses,
            }
        ),
        unit_vectors,
    )


def test_top_k_is_exact_and_shuffles_bounded_number_of_candidates(spark, monkeypatch):
    monkeypatch.setattr(vector_cells, "TILE_ROWS", 50)
    original_top_per_group = vector_cells.top_per_group
    candidate_dfs = []
    monkeypatch.setattr(
        vector_cells,
        "top_per_group",
        lambda df, *args: candidate_dfs.append(df.localCheckpoint())
        or original_top_per_group(candidate_dfs[-1], *args),
    )
    (queries, query_vectors), (points, point_vectors) = generate_scored_rows(
        200, 1
    ), generate_scored_rows(1500, 2)
    result = neighbours.find_top_k_by_score(
        spark.createDataFrame(queries),
        spark.createDataFrame(points),
        40,
        tag_weights=WEIGHTS,
        groups=2,
    )
    result = result.toArrow().sort_by(
        [("query_id", "ascending"), ("position", "ascending")]
    )

    tag_matches = np.array(queries["tags"].to_pylist())[:, None] == np.array(
        points["tags"].to_pylist()
    )
    scores = (
        query_vectors @ point_vectors.T
        + points["bonus"].to_numpy()
        + tag_matches @ WEIGHTS
    ).round(12)
    expected_ids = np.argsort(-scores, axis=1, kind="stable")[:, :40]
    assert result["neighbor_id"].to_pylist() == expected_ids.ravel().tolist()
    num_shards = max(spark.sparkContext.defaultParallelism // 4, 2)
    assert sum(df.count() for df in candidate_dfs) <= num_shards * expected_ids.size
    assert np.allclose(
        result["cosine"],
        np.take_along_axis(query_vectors @ point_vectors.T, expected_ids, 1).ravel(),
    )
    assert (
        result["held"].to_pylist()
        == np.take_along_axis(tag_matches @ [1, 2], expected_ids, 1).ravel().tolist()
    )
