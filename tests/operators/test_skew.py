from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from mergewright.operators.skew import (
    repartition_by_size,
    salted_join,
    with_group_aggregates,
)
from mergewright.session import spark_settings
from tests.support import physical_plan, collect_row_multiset


@pytest.fixture
def lopsided(spark):
    """Return skewed data: a third of the rows have key 0, a third have a null key, and the rest have unique keys."""
    return spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, 6000, 2).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS value"
    )


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(lopsided, lookup, how):
    assert collect_row_multiset(
        salted_join(lopsided, lookup, ["key"], how, spread_by=["id"])
    ) == collect_row_multiset(lopsided.join(lookup, "key", how))


@pytest.mark.usefixtures("at_scale")
def test_group_aggregates_split_hot_keys_across_partitions(spark, lopsided):
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        result_df = with_group_aggregates(
            lopsided, ["key"], count("*").alias("size"), spread_by=["id"]
        )
        partition_stats = (
            result_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("size"))
            .collect()
        )
    assert max(row_count for _, row_count, _ in partition_stats) < 6000 / 6
    assert max(group_size for *_, group_size in partition_stats) == 2000


@pytest.mark.usefixtures("at_scale")
def test_repartition_by_size_splits_only_hot_keys(spark):
    df = spark.range(1000).selectExpr("id", "IF(id < 800, 0, id % 20 + 1) AS day")
    row_counts = dict(df.groupBy("day").count().collect())
    repartitioned_df = repartition_by_size(df, col("day"), row_counts, spread_by=["id"])
    partition_counts = Counter(
        day
        for day, _ in collect_row_multiset(
            repartitioned_df.select("day", spark_partition_id())
        )
    )
    assert partition_counts.pop(0) > 1 and set(partition_counts.values()) == {1}


def test_broadcast_join_skips_salting(lopsided, lookup):
    plan = physical_plan(
        salted_join(lopsided, lookup, ["key"], "left", spread_by=["id"])
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_salted_join_rejects_full_outer_join(lopsided, lookup):
    with pytest.raises(ValueError, match="full"):
        salted_join(lopsided, lookup, ["key"], "full", spread_by=["id"])
