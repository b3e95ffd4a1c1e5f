"""Model jobs. Each publishes its model to `target_dir`, or to a new scratch target."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from mergewright.functions.dates import timestamp_ntz_literal
from mergewright.plans.models import chairs, hires, wins
from mergewright.plans.models.segments import publish_segments
from mergewright.plans.models.store import publish_with_metrics, save_model
from mergewright.plans.profiles.matching import rank_candidates
from mergewright.plans.profiles.views import filter_available, filter_valid_vectors
from mergewright.plans.settings import HISTORY_END
from mergewright.sources.tables import read_table, read_tables
from mergewright.sources.target import Target


def infer_chair(
    spark: SparkSession,
    data_dir: str,
    *,
    history_end: date = HISTORY_END,
    target_dir: str | None = None,
) -> DataFrame:
    """Train on labelled profiles created before `history_end` and predict a chair for the rest."""
    executives = read_table(spark, data_dir, "executives")
    profiles = filter_valid_vectors(executives)
    is_training = isnotnull("chair") & (
        col("created_at") < timestamp_ntz_literal(history_end)
    )
    draft = Target(spark, target_dir).draft()
    model = save_model(
        draft, chairs.MODEL_NAME, chairs.train(profiles.filter(is_training))
    )
    predictions = draft.write(
        "inferred_chairs", chairs.predict(model, profiles.filter(~is_training))
    )
    publish_with_metrics(
        draft, chairs.MODEL_NAME, chairs.evaluate(predictions, executives)
    )
    return predictions


def deal_win_probability(
    spark: SparkSession,
    data_dir: str,
    *,
    history_end: date = HISTORY_END,
    target_dir: str | None = None,
) -> DataFrame:
    """Train on closed deals created before `history_end` and predict the win probability of newer deals."""
    deals = read_table(spark, data_dir, "deals")
    is_training = col("created_at") < timestamp_ntz_literal(history_end)
    draft = Target(spark, target_dir).draft()
    model = save_model(draft, wins.MODEL_NAME, wins.train(deals.filter(is_training)))
    predictions = draft.write(
        "win_probabilities", wins.predict(model, deals.filter(~is_training))
    )
    publish_with_metrics(
        draft, wins.MODEL_NAME, wins.evaluate(predictions, deals.filter(~is_training))
    )
    return predictions


def rank_candidates_for_openings(
    spark: SparkSession,
    data_dir: str,
    *,
    keep: int = 20,
    shortlist: int = 100,
    history_end: date = HISTORY_END,
    target_dir: str | None = None,
) -> DataFrame:
    """Rank available executives for each opening using a model trained on past hires.

    Retrieves the top `shortlist` candidates by fit from the full pool, then re-ranks them with the model.
    """
    executives, openings = read_tables(
        spark, data_dir, "executives", "job_openings"
    ).values()
    is_training = col("created_at") < timestamp_ntz_literal(history_end)
    shortlists = rank_candidates(
        executives,
        openings,
        keep=max(shortlist, keep),
        available_only=True,
        details=[hires.candidate_details(executives)],
    )
    candidates = hires.with_ranking_features(shortlists, openings)
    weights = hires.train(candidates, openings.filter(is_training))
    draft = Target(spark, target_dir).draft()
    draft.properties[hires.MODEL_NAME] = {"weights": weights}
    ranked = draft.write("ranked_candidates", hires.rerank(candidates, weights, keep))
    metrics = hires.evaluate(
        ranked, openings.filter(~is_training), filter_available(executives)
    )
    publish_with_metrics(draft, hires.MODEL_NAME, metrics)
    return ranked


def profile_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = 8,
    target_dir: str | None = None,
) -> DataFrame:
    """Cluster profiles by vector and return each profile's segment and squared distance to its centroid."""
    return publish_segments(
        read_table(spark, data_dir, "executives"), segments, Target(spark, target_dir)
    )
