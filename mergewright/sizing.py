"""Estimate DataFrame sizes and task counts without triggering a Spark job."""

from pyspark.sql import DataFrame, SparkSession

_BYTES_PER_HEAVY_TASK = 8 * 2**20


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the maximum useful number of tasks for a post-shuffle stage."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a scan, this is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def estimate_heavy_task_count(df: DataFrame) -> int:
    """Estimate the task count for compute-intensive work on `df`, with at least one task per core."""
    spark = df.sparkSession
    tasks_by_size = min(
        estimate_size_bytes(df) // _BYTES_PER_HEAVY_TASK, get_shuffle_parallelism(spark)
    )
    return max(tasks_by_size, spark.sparkContext.defaultParallelism)
