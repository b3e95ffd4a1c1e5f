"""Scratch space on shared storage for intermediate results that must survive executor loss.

The library never deletes these folders, because the returned DataFrames read from them lazily.
"""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from mergewright.errors import MergewrightError


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a single-machine session may go without."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise MergewrightError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mergewright-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared folder and read it back.

    This truncates the lineage like a checkpoint and gives the optimiser an accurate size for planning joins.
    """
    spark = df.sparkSession
    folder = new_folder(spark, "step")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also compute the named aggregates during the write, avoiding a second pass."""
    observation = Observation()
    metric_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(df.observe(observation, *metric_columns)), observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count."""
    materialized_df, metrics = materialize_with_metrics(df, row_count=count("*"))
    return materialized_df, metrics["row_count"]
