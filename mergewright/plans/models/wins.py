"""Predict a lead's win probability from features available before it closes."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, log1p

from mergewright.plans.leads.scoring import SCORE_PARTS, with_scores
from mergewright.workspace import materialize_with_count

MODEL_NAME = "win_model"

_CATEGORICAL_FEATURES = ("source_name", "email_type")
_NUMERIC_FEATURES = ("amount", "activities_count", "notes_count")
# Feature hashing handles unseen values and high-cardinality categories without a vocabulary.
_NUM_HASH_BUCKETS = 1024
# Probabilities that round to the same value at this precision are treated as ties on the ROC curve.
_ROC_DECIMALS = 4


def label_closed_deals(deals: DataFrame) -> DataFrame:
    """Return closed deals with ``label`` set to 1 for won and 0 for lost."""
    status = col("status")
    return deals.filter(status.isin("won", "lost")).withColumn(
        "label", (status == "won").cast("double")
    )


def train(deals: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on the closed deals, or return None if there are none."""
    training_df, row_count = materialize_with_count(
        _prepare_features(label_closed_deals(deals), "label")
    )
    if not row_count:
        return None
    stages = [
        FeatureHasher(
            inputCols=list(_CATEGORICAL_FEATURES),
            outputCol="categories",
            numFeatures=_NUM_HASH_BUCKETS,
        ),
        VectorAssembler(
            inputCols=[*SCORE_PARTS, *_NUMERIC_FEATURES, "has_amount", "categories"],
            outputCol="features",
        ),
        LogisticRegression(regParam=0.01, maxIter=20, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(training_df)


def predict(model: PipelineModel | None, deals: DataFrame) -> DataFrame:
    """Return each deal's ``win_probability``, defaulting to 0.5 when there is no model."""
    if model is None:
        return deals.select("crm_id", lit(0.5).alias("win_probability"))
    predictions = model.transform(_prepare_features(deals, "crm_id"))
    return predictions.select(
        "crm_id", vector_to_array("probability")[1].alias("win_probability")
    )


def evaluate(predictions: DataFrame, deals: DataFrame) -> dict[str, float | None]:
    """Compute ROC AUC, mean predicted probability and actual win rate over scored deals that have closed."""
    labelled = predictions.join(
        label_closed_deals(deals).select("crm_id", "label"), "crm_id"
    )
    bins = labelled.groupBy(
        F.round("win_probability", _ROC_DECIMALS).alias("step")
    ).agg(
        F.sum("label").alias("won"),
        F.sum(1 - col("label")).alias("lost"),
        F.sum("win_probability").alias("expected"),
    )
    # The unpartitioned window processes only one row per probability bin.
    negatives_below = F.sum("lost").over(Window.orderBy("step")) - col("lost") / 2
    metrics = bins.withColumn("outranked", negatives_below).selectExpr(
        "bigint(coalesce(sum(won + lost), 0)) AS evaluated",
        "try_divide(sum(won * outranked), sum(won) * sum(lost)) AS area_under_roc",
        "try_divide(sum(expected), sum(won + lost)) AS mean_probability",
        "try_divide(sum(won), sum(won + lost)) AS share_won",
    )
    return metrics.first().asDict()


def _prepare_features(deals: DataFrame, passthrough_col: str) -> DataFrame:
    log_features = [
        log1p(greatest(name, lit(0))).alias(name) for name in _NUMERIC_FEATURES
    ]
    # This flag distinguishes a missing amount from a very small one.
    has_amount = coalesce(col("amount") > 0, lit(False)).alias("has_amount")
    return with_scores(deals).select(
        passthrough_col, *_CATEGORICAL_FEATURES, *SCORE_PARTS, *log_features, has_amount
    )
