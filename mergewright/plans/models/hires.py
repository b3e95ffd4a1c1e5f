"""Re-rank each opening's shortlist with a pairwise learning-to-rank model trained on past hires.

The score is a weighted sum of features. A logistic regression learns the weights from the feature differences
between each hire and the other candidates on the same shortlist (Herbrich et al., 2000), so openings do not
need to be comparable.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    first,
    get,
    lit,
    pmod,
    size,
    struct,
    when,
    zip_with,
)

from mergewright.functions.text import split_list
from mergewright.operators.ordering import top_per_group
from mergewright.plans.profiles import views
from mergewright.plans.profiles.matching import normalize_text
from mergewright.workspace import materialize, materialize_with_metrics

MODEL_NAME = "hire_model"

# Prior log-odds weight of each feature, and the strength of the prior as an equivalent number of hires.
PRIOR_WEIGHTS = {
    "similarity": 8.0,
    "same_chair": 1.0,
    "held_title": 0.5,
    "knows_industry": 1.0,
    "main_industry": 1.0,
    "quality": 1.0,
    "signed_up_in_time": 3.0,
    "lacks_chair": 0.5,
    "lacks_industries": 0.5,
    "lacks_vector": 3.0,
}
_PRIOR_HIRES = 50
# Round the weights so that the order of gradient aggregation across tasks cannot change a ranking.
_WEIGHT_DECIMALS, _SCORE_DECIMALS = 2, 9


def candidate_details(executives: DataFrame) -> Column:
    """Build the struct of executive attributes that `with_ranking_features` needs on each shortlist row."""
    return _build_details_struct(
        executives, get(split_list(col("industries_experience")), 0)
    ).alias("offered")


def with_ranking_features(shortlists: DataFrame, job_openings: DataFrame) -> DataFrame:
    """Build the ``signals`` feature array for each row returned by `matching.rank_candidates`.

    ``similarity`` is null if either side has no valid vector. The input already includes `candidate_details`,
    so it stays partitioned by opening and is not shuffled here.
    """
    requirements = job_openings.select(
        "opening_id",
        _build_details_struct(job_openings, col("industry")).alias("asked"),
    )
    derived_features = {
        "main_industry": "offered.industry = asked.industry",
        "signed_up_in_time": "offered.created_at <= asked.created_at",
        "lacks_chair": "asked.has_chair AND NOT offered.has_chair",
        "lacks_industries": "offered.industry IS NULL AND asked.industry IS NOT NULL",
        "lacks_vector": "asked.has_vector AND NOT offered.has_vector",
    }
    features_sql = ", ".join(
        f"coalesce(double({derived_features.get(name, name)}), 0D)"
        for name in PRIOR_WEIGHTS
    )
    return materialize(
        shortlists.join(requirements, "opening_id").selectExpr(
            "opening_id",
            "exec_id",
            "IF(asked.has_vector AND offered.has_vector, similarity, NULL) AS similarity",
            f"array({features_sql}) AS signals",
        )
    )


def train(candidates: DataFrame, past_openings: DataFrame) -> dict[str, float]:
    """Learn feature weights from the `past_openings` whose hire appears among their `candidates`."""
    labelled = candidates.join(
        _extract_hires(past_openings).withColumnRenamed("exec_id", "hired_id"),
        "opening_id",
    )
    features_if_hired = when(col("exec_id") == col("hired_id"), col("signals"))
    # Each window partition contains a single shortlist.
    hired_features = first(features_if_hired, ignorenulls=True).over(
        Window.partitionBy("opening_id")
    )
    pairs = labelled.withColumn("hired_signals", hired_features).filter(
        "hired_signals IS NOT NULL"
    )
    # Negate about half of the differences because logistic regression needs both classes.
    label = pmod(F.hash("opening_id", "exec_id"), lit(2))
    feature_diff = zip_with(
        "hired_signals",
        "signals",
        lambda hired, other: (hired - other) * (2 * label - 1),
    )
    is_not_hired = (col("exec_id") != col("hired_id")).alias("is_rival")
    training_df, counts = materialize_with_metrics(
        pairs.select(
            label.alias("label"), feature_diff.alias("advantage"), is_not_hired
        ),
        hires=count_if(~col("is_rival")),
        labels=size(collect_set(when(col("is_rival"), col("label")))),
    )
    if counts["labels"] < 2:
        return dict(PRIOR_WEIGHTS)
    regression = LogisticRegression(
        fitIntercept=False, regParam=1e-4, maxIter=25, tol=1e-5
    )
    model = regression.fit(
        training_df.filter("is_rival").withColumn(
            "features", array_to_vector("advantage")
        )
    )
    blend_factor = counts["hires"] / (counts["hires"] + _PRIOR_HIRES)
    return {
        name: round(
            blend_factor * float(coefficient) + (1 - blend_factor) * prior,
            _WEIGHT_DECIMALS,
        )
        for (name, prior), coefficient in zip(
            PRIOR_WEIGHTS.items(), model.coefficients, strict=True
        )
    }


def rerank(candidates: DataFrame, weights: Mapping[str, float], k: int) -> DataFrame:
    """Return the top `k` candidates per opening by ``score``, breaking ties by lowest id."""
    score = sum(
        col("signals")[index] * weights[name]
        for index, name in enumerate(PRIOR_WEIGHTS)
    )
    scored = candidates.withColumn("score", F.round(score, _SCORE_DECIMALS))
    top_candidates = top_per_group(
        scored.drop("signals"), ["opening_id"], [desc("score"), "exec_id"], k
    )
    return top_candidates.select(
        "opening_id", "position", "exec_id", "score", "similarity"
    )


def evaluate(
    ranked: DataFrame, openings: DataFrame, candidate_pool: DataFrame
) -> dict[str, float | None]:
    """Compute hit rate at 10 and mean reciprocal rank over `openings` whose hire is in `candidate_pool`."""
    eligible_hires = _extract_hires(openings).join(
        candidate_pool.select(col("id").alias("exec_id")), "exec_id", "left_semi"
    )
    metrics = eligible_hires.join(ranked, ["opening_id", "exec_id"], "left").selectExpr(
        "count(*) AS evaluated",
        "avg(IF(position <= 10, 1D, 0D)) AS hired_in_first_ten",
        "avg(coalesce(1D / position, 0D)) AS mean_reciprocal_position",
    )
    return metrics.first().asDict()


def _build_details_struct(df: DataFrame, industry: Column) -> Column:
    return struct(
        "created_at",
        coalesce(views.has_vector(df), lit(False)).alias("has_vector"),
        normalize_text(col("chair")).isNotNull().alias("has_chair"),
        normalize_text(industry).alias("industry"),
    )


def _extract_hires(openings: DataFrame) -> DataFrame:
    return openings.select("opening_id", col("hired_exec_id").alias("exec_id")).dropna()
