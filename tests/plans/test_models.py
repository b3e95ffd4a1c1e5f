"""Tests that evaluate the models on held-out data."""

import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from mergewright.plans.models import chairs, hires, jobs, wins
from mergewright.plans.models.store import load_model
from mergewright.plans.profiles.views import filter_valid_vectors
from mergewright.sources.tables import read_table
from tests.support import assert_rows, collect_row_multiset, table, write_tables

OLD = {"created_at": "2024-12-31 23:59:59"}
NEW = {"created_at": "2025-01-01 00:00:00"}


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.1")


def make_basis_vector(index):
    return [float(dim == index) for dim in range(32)]


def test_chair_model_meets_holdout_accuracy_and_saved_model_matches(
    spark, data_dir, target
):
    inferred_df = jobs.infer_chair(spark, data_dir, target_dir=target.root)
    labeled_pdf = inferred_df.toPandas().merge(
        pd.read_parquet(
            f"{data_dir}/executives.parquet", columns=["id", "chair"]
        ).dropna()
    )
    accuracy = (labeled_pdf.chair == labeled_pdf.chair_inferred).mean()
    assert accuracy >= 0.85 and labeled_pdf.confidence.between(0, 1).all()
    assert target.current().properties[chairs.MODEL_NAME]["accuracy"] == pytest.approx(
        accuracy
    )

    reloaded_predictions_df = chairs.predict(
        load_model(target.current(), chairs.MODEL_NAME),
        filter_valid_vectors(read_table(spark, data_dir, "executives")),
    )
    assert collect_row_multiset(inferred_df) <= collect_row_multiset(
        reloaded_predictions_df
    )


@pytest.mark.parametrize("taught", [[], ["CFO"], ["CFO", "cfo"]])
def test_inferred_chair_comes_from_training_labels_not_declared_chair(
    spark, tmp_path, taught
):
    train_rows = [
        {"id": key, "chair": chair, "embedding": make_basis_vector(key), **OLD}
        for key, chair in enumerate(taught)
    ]
    data_dir = write_tables(
        tmp_path,
        executives=[
            *train_rows,
            {"id": 9, "chair": "CEO", "embedding": make_basis_vector(0), **NEW},
        ],
    )
    (row,) = jobs.infer_chair(spark, data_dir).collect()
    assert row.chair_inferred == (taught[0] if taught else None)
    assert 0.5 < row.confidence <= 1 if taught else row.confidence is None


def test_infers_rare_chairs_with_high_label_cardinality(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(130, 32)).tolist()
    profiles = [
        {"chair": f"chair {index}", "embedding": vector}
        for index, vector in enumerate(vectors)
    ]
    holdout_rows = [
        {"id": key, **profile, **NEW} for key, profile in enumerate(profiles)
    ]
    train_rows = [
        {"id": key, **profile, **OLD}
        for key, profile in enumerate(profiles + profiles[:100], len(holdout_rows))
    ]
    inferred_df = jobs.infer_chair(
        spark, write_tables(tmp_path, executives=train_rows + holdout_rows)
    )
    assert_rows(
        inferred_df.select("id", "chair_inferred"),
        [(row["id"], row["chair"]) for row in holdout_rows],
    )


def test_win_probabilities_meet_auc_and_calibration_thresholds(spark, data_dir, target):
    predictions_pdf = jobs.deal_win_probability(
        spark, data_dir, target_dir=target.root
    ).toPandas()
    closed_pdf = predictions_pdf.merge(
        pd.read_parquet(f"{data_dir}/deals.parquet")
    ).query("status in ('won', 'lost')")
    won, lost = (
        closed_pdf.win_probability[closed_pdf.status == status].to_numpy()
        for status in ("won", "lost")
    )
    auc = (np.sign(won[:, None] - lost).mean() + 1) / 2
    assert auc >= 0.7
    assert closed_pdf.win_probability.mean() == pytest.approx(
        len(won) / len(closed_pdf), abs=0.03
    )
    assert target.current().properties[wins.MODEL_NAME][
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.001)

    unseen_values_df = table(
        spark,
        "deals",
        [{"crm_id": 1}, {"crm_id": 2, "source_name": "radio", "amount": -1}],
    )
    scores = wins.predict(
        load_model(target.current(), wins.MODEL_NAME), unseen_values_df
    ).collect()
    assert all(0 < row.win_probability < 1 for row in scores)


def test_holdout_deal_outcome_does_not_leak_into_training(spark, tmp_path):
    deals = [
        {"crm_id": key, "status": status, **created_at}
        for key, (status, created_at) in enumerate(
            [("won", OLD), ("lost", OLD), ("won", NEW)]
        )
    ]
    assert_rows(
        jobs.deal_win_probability(spark, write_tables(tmp_path, deals=deals)),
        [(2, 0.5)],
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_segments_are_compact_and_centroids_equal_member_means(
    spark, data_root, target, scale
):
    data_dir = str(data_root / scale)
    assignments_pdf = jobs.profile_segments(
        spark, data_dir, target_dir=target.root
    ).toPandas()
    assignments_pdf = assignments_pdf.merge(
        pd.read_parquet(f"{data_dir}/executives.parquet", columns=["id", "embedding"])
    )
    vectors = np.stack(assignments_pdf.embedding).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    centroids = {
        row.segment: np.array(row.centre)
        for row in target.current().read("segment_centres").collect()
    }

    assert centroids.keys() <= set(range(8))
    for segment, centroid in centroids.items():
        assert np.allclose(
            centroid, vectors[assignments_pdf.segment == segment].mean(axis=0)
        )
    assigned_sq_dist = (
        (vectors - np.stack(assignments_pdf.segment.map(centroids))) ** 2
    ).sum(axis=1)
    nearest_sq_dist = np.min(
        [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids.values()],
        axis=0,
    )
    assert np.allclose(assignments_pdf.squared_distance, assigned_sq_dist)
    assert (assigned_sq_dist <= nearest_sq_dist + 1e-12).mean() >= 0.98
    assert assigned_sq_dist.sum() <= 0.7 * ((vectors - vectors.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("axes", [[0], [0, 0, 0], [0, 1, 1]])
def test_centroid_distance_is_zero_with_fewer_distinct_profiles_than_segments(
    spark, tmp_path, axes
):
    executives = [
        {"id": key, "embedding": make_basis_vector(index)}
        for key, index in enumerate(axes)
    ]
    assignments_df = jobs.profile_segments(
        spark, write_tables(tmp_path, executives=executives)
    )
    assert_rows(assignments_df.select("squared_distance"), [(0.0,)] * len(axes))


def test_candidate_ranking_meets_hit_rate_and_mrr_thresholds_without_label_leakage(
    spark, data_dir, tmp_path, target
):
    ranked_df = jobs.rank_candidates_for_openings(
        spark, data_dir, target_dir=target.root
    )
    ranked_pdf = ranked_df.toPandas().sort_values(
        ["opening_id", "score", "exec_id"], ascending=[True, False, True]
    )
    openings_pdf, executives_pdf = (
        pd.read_parquet(f"{data_dir}/{name}.parquet")
        for name in ("job_openings", "executives")
    )
    candidates_pdf = executives_pdf.query(
        "status in ('active', 'ativo', 'Active', 'ACTIVE') and is_deleted == False"
    )
    assert (
        list(ranked_pdf.position) == list(range(1, 21)) * len(openings_pdf)
        and ranked_pdf.exec_id.isin(candidates_pdf.id).all()
    )

    holdout_pdf = openings_pdf[
        (openings_pdf.created_at >= "2025-01-01")
        & openings_pdf.hired_exec_id.isin(candidates_pdf.id)
    ]
    positions = (
        holdout_pdf.rename(columns={"hired_exec_id": "exec_id"})
        .merge(ranked_pdf, "left")
        .position
    )
    metrics = {
        "hired_in_first_ten": (positions <= 10).mean(),
        "mean_reciprocal_position": (1 / positions).fillna(0).mean(),
    }
    assert (
        metrics["hired_in_first_ten"] >= 0.58
        and metrics["mean_reciprocal_position"] >= 0.2
    )
    stored_metrics = target.current().properties[hires.MODEL_NAME]
    assert {name: stored_metrics[name] for name in metrics} == pytest.approx(
        metrics
    ) and stored_metrics["evaluated"] == len(holdout_pdf)

    masked_label = when(
        col("created_at") < "2025-01-01", col("hired_exec_id")
    ).otherwise(2)
    masked_openings_df = read_table(spark, data_dir, "job_openings").withColumn(
        "hired_exec_id", masked_label
    )
    masked_openings_df.write.parquet(str(tmp_path / "job_openings.parquet"))
    shutil.copy(f"{data_dir}/executives.parquet", tmp_path)
    assert collect_row_multiset(
        jobs.rank_candidates_for_openings(spark, str(tmp_path))
    ) == collect_row_multiset(ranked_df)


def test_ranks_full_candidate_pool_when_hires_or_embeddings_are_missing(
    spark, tmp_path
):
    active = {"status": "active", "is_deleted": False, **OLD}
    executives = [
        active | {"id": 1},
        active | {"id": 2, "embedding": make_basis_vector(0)},
        active | {"id": 3, "is_deleted": None},
    ]
    openings = [
        {"opening_id": 1, "embedding": make_basis_vector(0), **NEW},
        {"opening_id": 2, **NEW},
    ]
    ranked_df = jobs.rank_candidates_for_openings(
        spark, write_tables(tmp_path, executives=executives, job_openings=openings)
    )
    assert_rows(
        ranked_df.drop("score"),
        [(1, 1, 2, 1.0), (1, 2, 1, None), (2, 1, 1, None), (2, 2, 2, None)],
    )
