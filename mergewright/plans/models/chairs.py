"""Predict an executive's chair (role) using only the normalized profile vector."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, avg, col, count

from mergewright.functions.vectors import unit_vector

MODEL_NAME = "chair_model"


def train(training_df: DataFrame) -> PipelineModel | None:
    """Fit a multinomial logistic regression that predicts ``chair`` from ``vector``.

    Returns None for empty input. Every distinct chair becomes a class and adds one coefficient vector to
    the model.
    """
    chairs = sorted(
        row.chair for row in training_df.select("chair").distinct().collect()
    )
    if not chairs:
        return None
    indexer = StringIndexerModel.from_labels(chairs, "chair", "label")
    regression = LogisticRegression(
        family="multinomial", regParam=0.02, maxIter=15, tol=1e-4
    )
    # Each task scores a block of rows against all classes at once, so more classes require smaller blocks.
    regression.setMaxBlockSizeInMB(min(1.0, 100 / len(chairs)))
    model = regression.fit(indexer.transform(_with_features(training_df)))
    return PipelineModel(
        [
            model,
            IndexToString(
                inputCol="prediction", outputCol="chair_inferred", labels=chairs
            ),
        ]
    )


def predict(model: PipelineModel | None, profiles: DataFrame) -> DataFrame:
    """Return the most likely chair and its probability for each (``id``, ``vector``) row."""
    if model is None:
        return profiles.selectExpr(
            "id", "string(NULL) AS chair_inferred", "double(NULL) AS confidence"
        )
    predictions = model.transform(_with_features(profiles.select("id", "vector")))
    return predictions.select(
        "id",
        "chair_inferred",
        array_max(vector_to_array("probability")).alias("confidence"),
    )


def evaluate(predictions: DataFrame, executives: DataFrame) -> dict[str, float | None]:
    """Compute prediction accuracy over executives with a declared chair."""
    labelled = predictions.join(executives.select("id", "chair").dropna(), "id")
    is_correct = (col("chair") == col("chair_inferred")).cast("int")
    return (
        labelled.agg(count("*").alias("evaluated"), avg(is_correct).alias("accuracy"))
        .first()
        .asDict()
    )


def _with_features(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("features", array_to_vector(unit_vector(col("vector"))))
