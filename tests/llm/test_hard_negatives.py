from fractions import Fraction
from math import floor, inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col, lit, size

from mergewright.llm import jobs
from mergewright.llm.gnat import Points, Split, ScoreWindows, WindowSearch, build_tree
from mergewright.llm.hard_negatives import MiningRule, mine_hard_negatives
from mergewright.llm.vectors import HIGHEST, LOWEST
from mergewright.llm.window_index import WindowIndex
from mergewright.sources.literals import create_small_dataframe
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows

RNG = np.random.default_rng(0)
VECTOR_DATASETS = {
    "clustered": RNG.choice(RNG.integers(-200, 200, (30, 8)), 3000)
    + RNG.integers(-4, 5, (3000, 8)),
    "uniform": RNG.integers(-50, 50, (1500, 32)),
    "tied": RNG.integers(-1, 2, (1500, 3)),
    "copies": np.vstack([np.full((1000, 4), 5), RNG.integers(-9, 9, (500, 4))]),
    "beyond doubles": 10**9 + RNG.integers(-3, 3, (500, 4)),
    "one outlier": np.vstack([RNG.integers(-9, 9, (499, 4)), [[10**15, 0, 0, 1]]]),
    "tiny": np.array([[1, 2], [0, 0], [-3, 1]]),
}


def make_points(vectors: np.ndarray) -> Points:
    rng = np.random.default_rng(1)
    rows = np.arange(len(vectors))
    return Points(
        rows, rng.permutation(rows) - 5, rng.integers(0, 3, len(rows)), vectors
    )


def create_embeddings_df(spark, rows, label_type: str = "int"):
    return create_small_dataframe(
        spark, rows, f"vec_id long, embedding array<double>, label {label_type}"
    )


def brute_force_triplets(
    rows: list[tuple], anchor_modulus: int, rule: MiningRule, scale: int = 1
) -> list[tuple]:
    rows, triplets = [
        (vec_id, [floor(scale * x) for x in vector], label)
        for vec_id, vector, label in rows
    ], []
    for index, (anchor_id, anchor_vector, anchor_label) in enumerate(rows):
        candidates = (
            rows[:index] + rows[index + 1 :] if anchor_id % anchor_modulus == 0 else []
        )
        ranked = sorted(
            (
                -sum(x * y for x, y in zip(anchor_vector, v)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, v, label in candidates
        )
        for pos_id, pos_score in [
            (vec_id, -score) for score, vec_id, same_label in ranked if same_label
        ][: rule.positives]:
            min_score, max_score = rule.lowest * pos_score, rule.highest * pos_score
            negatives = [
                (vec_id, -score)
                for score, vec_id, same_label in ranked
                if not same_label and min_score <= -score <= max_score
            ]
            triplets += [
                (anchor_id, pos_id, rank, neg_id, pos_score, neg_score)
                for rank, (neg_id, neg_score) in enumerate(
                    negatives[: rule.negatives], 1
                )
            ]
    return triplets


def test_split_points_store_distance_bounds_for_every_subtree():
    tree = build_tree(make_points(VECTOR_DATASETS["uniform"]), degree=5, leaf_size=20)

    def get_subtree_vectors(node: Points | Split) -> np.ndarray:
        return (
            node.vectors
            if isinstance(node, Points)
            else np.vstack([get_subtree_vectors(tree[n]) for n in node.children])
        )

    assert len(get_subtree_vectors(tree[0])) == 1500
    for node in (node for node in tree if isinstance(node, Split)):
        for index, child in enumerate(node.children):
            distances = np.linalg.norm(
                get_subtree_vectors(tree[child])[:, None] - node.vectors, axis=2
            )
            assert np.allclose(
                [distances.min(axis=0), distances.max(axis=0)],
                [node.nearest[:, index], node.farthest[:, index]],
            )


@pytest.mark.parametrize("same_label", [True, False])
@pytest.mark.parametrize("cloud", VECTOR_DATASETS)
def test_window_search_matches_brute_force(cloud, same_label):
    points = make_points(VECTOR_DATASETS[cloud])
    queries = points[np.arange(0, len(points.ids), 50)]
    scores = queries.vectors @ points.vectors.T
    bounds = [
        (query, *score_range)
        for query, query_scores in enumerate(scores)
        for score_range in [
            (LOWEST, HIGHEST),
            (query_scores[1], query_scores[1]),
            (1, 0),
            sorted(RNG.choice(query_scores, 2)),
        ]
    ]
    windows = ScoreWindows(*np.array(bounds).T)
    hit_windows, hit_ids, hit_scores = WindowSearch(
        build_tree(points, 4, 16), queries, windows, 5, same_label=same_label
    ).results()
    for window, (query, low, high) in enumerate(bounds):
        eligible = ((points.labels == queries.labels[query]) == same_label) & (
            points.rows != queries.rows[query]
        )
        eligible &= (scores[query] >= low) & (scores[query] <= high)
        expected = sorted(zip(-scores[query, eligible], points.ids[eligible]))[:5]
        assert (
            list(
                zip(-hit_scores[hit_windows == window], hit_ids[hit_windows == window])
            )
            == expected
        )


def test_search_prunes_subtrees_by_inner_and_outer_radius():
    points = make_points(VECTOR_DATASETS["clustered"])
    queries = points[np.arange(100)]
    tree = build_tree(points, 8, 16)
    medians = np.median(queries.vectors @ points.vectors.T, axis=1).astype(np.int64)
    search = WindowSearch(
        tree,
        queries,
        ScoreWindows(np.arange(100), medians - 50, medians),
        5,
        same_label=False,
    )
    assert search.computed < 0.3 * 100 * 3000


def test_queries_probe_few_zones_for_clustered_vectors(spark):
    vectors = VECTOR_DATASETS["clustered"]
    min_scores = np.sort(vectors @ vectors.T)[:, -20]
    rows = [
        (n, n, 0, vector, [(low, HIGHEST)])
        for n, (vector, low) in enumerate(zip(vectors, min_scores))
    ]
    schema = "row long, vec_id long, label long, vector array<long>"
    points_df = create_small_dataframe(
        spark, rows, f"{schema}, windows array<struct<low: long, high: long>>"
    )
    index = WindowIndex.build(points_df.drop("windows"), shard_values=1600)
    avg_zones_probed = (
        points_df.select(size(index.zones_to_visit()).alias("zones"))
        .agg(avg("zones"))
        .first()[0]
    )
    assert 1 <= avg_zones_probed < 0.2 * index.zones.count()


@pytest.mark.parametrize("cloud", ["tied", "clustered", "copies"])
def test_sharded_block_search_matches_brute_force(spark, at_scale, cloud):
    points = make_points(VECTOR_DATASETS[cloud])
    rule = MiningRule(3, 4, Fraction(1, 3), Fraction(7, 8))
    rows = list(
        zip(points.ids.tolist(), points.vectors.tolist(), points.labels.tolist())
    )
    options = {
        "scale": 1,
        "block_size": 7,
        "shard_values": 3200,
        "degree": 4,
        "leaf_size": 16,
    }
    triplets_df = mine_hard_negatives(
        create_embeddings_df(spark, rows), col("vec_id") % 60 == 0, rule, **options
    )
    assert_rows(triplets_df, brute_force_triplets(rows, 60, rule))


def test_handles_edge_case_rows_and_skips_invalid_rows(spark):
    valid = [
        (0, [1.0, 0.0], "a"),
        (0, [1.0, 0.0], "a"),
        (1, [2e7], "a"),
        (2, [-1.0], "a"),
        (10, [], "a"),
    ]
    valid += [
        (3, [0.5, 9.0, 9.0], "b"),
        (3, [0.9], "b"),
        (4, [1e7], "c"),
        (5, [0.0] * 5000, "b"),
    ]
    invalid = [
        (20, None, "a"),
        (6, [0.5, None], "b"),
        (7, [nan], "b"),
        (8, [inf], "a"),
        (30, [0.5], None),
    ]
    embeddings_df = with_conflicting_columns(
        create_embeddings_df(spark, [*valid, *invalid, (None, [0.5], "b")], "string"),
        "vector",
    )
    expected = brute_force_triplets(valid, 10, MiningRule(), scale=256)
    assert (0, 1, 1, 4, 256 * 256 * 2 * 10**7, 256 * 256 * 10**7) in expected
    assert_rows(mine_hard_negatives(embeddings_df, col("vec_id") % 10 == 0), expected)


def test_empty_input_returns_no_triplets(spark):
    assert (
        mine_hard_negatives(create_embeddings_df(spark, []), lit(True)).collect() == []
    )


def test_raises_when_score_overflows_bigint(spark):
    with pytest.raises(Exception, match="a score overflows"):
        mine_hard_negatives(
            create_embeddings_df(spark, [(0, [1e9], 1), (1, [1e9], 1)]), lit(True)
        ).collect()


def test_triplets_from_sample_embeddings_match_brute_force(spark, data_root):
    path = str(data_root / "sf0.01" / "embeddings.parquet")
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in pq.read_table(path).to_pylist()
    ]
    expected = brute_force_triplets(rows, 100, MiningRule(), scale=256)
    assert expected
    assert_rows(jobs.training_triples(spark.read.parquet(path)), expected)
