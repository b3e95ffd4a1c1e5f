from math import inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from mergewright.llm.m_tree import MTree, Search
from mergewright.llm.regions import Regions, choose_centres, nearest_centres
from mergewright.llm.top_k import VectorIndex, find_nearest_neighbours
from mergewright.sources.literals import create_small_dataframe
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows

RNG = np.random.default_rng(0)
VECTOR_DATASETS = {
    "clustered": RNG.choice(RNG.integers(-200, 200, (30, 8)), 3000)
    + RNG.integers(-4, 5, (3000, 8)),
    "uniform": RNG.integers(-50, 50, (1500, 32)),
    "tied": RNG.integers(-1, 2, (1500, 3)),
    "copies": np.vstack([np.full((1000, 4), 9), RNG.integers(-9, 9, (500, 4))]),
    "beyond doubles": 10**9 + RNG.integers(-3, 3, (500, 4)),
    "one outlier": np.vstack([RNG.integers(-9, 9, (499, 4)), [[2 * 10**9, 0, 0, 1]]]),
    "tiny": np.array([[1, 2], [0, 0], [-3, 1]]),
}


def brute_force_top_k(
    ids: np.ndarray, vectors: np.ndarray, query: int, k: int
) -> list[tuple[int, int]]:
    scored = zip((vectors @ vectors[query]).tolist(), ids.tolist())
    return [
        (neighbour_id, -neg_score)
        for neg_score, neighbour_id in sorted(
            (-s, i) for s, i in scored if i != ids[query]
        )[:k]
    ]


@pytest.mark.parametrize("cloud", VECTOR_DATASETS)
def test_m_tree_search_matches_brute_force(cloud):
    vectors = VECTOR_DATASETS[cloud]
    ids = np.random.default_rng(1).permutation(len(vectors)) - 5
    queries = np.arange(0, len(vectors), 25)
    tree = MTree.build(ids, vectors, page_size=16)
    assert max(len(page.targets) for page in tree.pages) <= 16
    query_indices, neighbour_ids, scores = Search(
        tree, vectors[queries], ids[queries], 5
    ).results()
    for i, query in enumerate(queries):
        hits = list(zip(neighbour_ids[query_indices == i], scores[query_indices == i]))
        assert hits == brute_force_top_k(ids, vectors, query, 5)


def test_bounds_prune_most_dot_products_on_clustered_vectors():
    vectors = VECTOR_DATASETS["clustered"]
    ids = np.arange(len(vectors))
    search = Search(MTree.build(ids, vectors, 16), vectors[:100], ids[:100], 5)
    assert search.computed < 0.15 * 100 * len(vectors)


@pytest.mark.parametrize("cloud", VECTOR_DATASETS)
def test_search_returns_hits_at_or_above_min_score(cloud):
    vectors = VECTOR_DATASETS[cloud]
    ids = np.arange(len(vectors))
    expected = brute_force_top_k(ids, vectors, 0, 5)
    min_score = expected[1][1]
    tree = MTree.build(ids, vectors, 16)
    _, neighbour_ids, scores = Search(
        tree, vectors[:1], ids[:1], 5, np.array([min_score])
    ).results()
    assert list(zip(neighbour_ids, scores)) == [
        hit for hit in expected if hit[1] >= min_score
    ]


@pytest.mark.parametrize("cloud", VECTOR_DATASETS)
@pytest.mark.parametrize("dimensions", [1, None])
def test_region_pruning_has_no_false_negatives(cloud, dimensions):
    vectors = VECTOR_DATASETS[cloud]
    truncated = vectors[:, :dimensions]
    norms = np.linalg.norm(vectors, axis=1)
    centres = choose_centres(truncated[::2], 20)
    assignments, distances = nearest_centres(truncated, norms, centres)
    for centre in np.unique(assignments):
        in_region = assignments == centre
        region_stats = (
            centre,
            distances[in_region].max(),
            norms[in_region].max(),
            in_region.sum(),
            1,
        )
        region = Regions(centres, *(np.array([value]) for value in region_stats))
        assert region.can_reach(
            truncated, norms, (vectors @ vectors[in_region].T).max(axis=1)
        ).all()


def test_queries_probe_few_trees_on_clustered_vectors(spark):
    vectors = VECTOR_DATASETS["clustered"]
    vectors_df = create_small_dataframe(
        spark, enumerate(vectors), "vec_id long, vector array<long>"
    )
    index = VectorIndex.build(vectors_df, tree_values=1600)
    min_scores = np.sort(vectors[:100] @ vectors.T)[:, -20]
    initial_probes = [
        (query, vectors[query], min_score, -1, 0)
        for query, min_score in enumerate(min_scores)
    ]
    probes_df = create_small_dataframe(
        spark,
        initial_probes,
        "vec_id long, vector array<long>, floor long, region long, tree long",
    )
    assert (
        100
        <= index.further_visits(probes_df).count()
        < 0.1 * 100 * index.regions.value.trees.sum()
    )


@pytest.mark.parametrize("cloud", ["tied", "clustered", "copies"])
def test_batched_index_search_matches_brute_force(spark, at_scale, cloud):
    vectors = VECTOR_DATASETS[cloud]
    ids = np.arange(len(vectors))
    vectors_df = create_small_dataframe(
        spark, enumerate(vectors), "vec_id long, vector array<long>"
    )
    index = VectorIndex.build(vectors_df, tree_values=3200, page_size=8)
    result = index.search(vectors_df.filter("vec_id % 50 = 0"), 5, block_size=7)
    ranked = (
        (query, enumerate(brute_force_top_k(ids, vectors, query, 5), 1))
        for query in range(0, len(ids), 50)
    )
    assert_rows(
        result, [(query, rank, *hit) for query, hits in ranked for rank, hit in hits]
    )


def test_skips_invalid_vectors_and_keeps_duplicate_and_ragged_vectors(spark):
    valid_rows = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, [0.0, 1.0, 7.0]),
        (2, [-1.0]),
        (3, []),
    ]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [nan]),
        (7, [inf, 1.0]),
        (None, [9.0]),
    ]
    embeddings_df = create_small_dataframe(
        spark, valid_rows + invalid_rows, "vec_id long, embedding array<float>"
    )
    result = find_nearest_neighbours(
        with_conflicting_columns(embeddings_df, "vector", "tree", "score"),
        col("vec_id") < 2,
        9,
    )
    first_query_hits = [
        (1, 256 * 128),
        (1, 256 * 128),
        (3, 0),
        (2, -256),
        (2, -256 * 256),
    ]
    duplicate_query_hits = [
        (0, 256 * 128),
        (1, 128 * 128),
        (2, 0),
        (3, 0),
        (2, -256 * 128),
    ]
    expected_hits = (
        (0, first_query_hits),
        (1, duplicate_query_hits),
        (1, duplicate_query_hits),
    )
    assert_rows(
        result,
        [
            (query, rank, *hit)
            for query, hits in expected_hits
            for rank, hit in enumerate(hits, 1)
        ],
    )


def test_large_magnitude_vectors_raise_only_when_returned_score_overflows(spark):
    rows = [(0, [1.0, 0.0]), (1, [2e7, 0.0]), (2, [0.5, 1.0]), (3, [-2e7, 0.0])]
    embeddings_df = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<float>"
    )
    score = 256 * 256 * 2 * 10**7
    assert_rows(
        find_nearest_neighbours(embeddings_df, col("vec_id") < 2, 1),
        [(0, 1, 1, score), (1, 1, 0, score)],
    )
    with pytest.raises(Exception, match="a score overflows"):
        find_nearest_neighbours(embeddings_df, col("vec_id") < 2, 3).collect()
    assert find_nearest_neighbours(embeddings_df.limit(0), lit(True), 3).collect() == []


def test_high_dimensional_outlier_does_not_pad_other_vectors(spark):
    rows = [(0, [1] * 2**21), *((vec_id, [vec_id, 1]) for vec_id in range(1, 3000))]
    vectors_df = create_small_dataframe(spark, rows, "vec_id long, vector array<long>")
    result = VectorIndex.build(vectors_df).search(vectors_df.filter("vec_id < 2"), 1)
    assert_rows(result, [(0, 1, 2999, 3000), (1, 1, 2999, 3000)])


def test_empty_index_or_queries_return_no_rows(spark):
    vectors_df = create_small_dataframe(
        spark, [(0, [1])], "vec_id long, vector array<long>"
    )
    assert VectorIndex.build(vectors_df.limit(0)).search(vectors_df, 5).collect() == []
    assert VectorIndex.build(vectors_df).search(vectors_df.limit(0), 5).collect() == []
