"""Detect potential duplicate executive profiles.

Records with the same normalized name form a group, identified by its minimum id. Only one name per group
enters the similarity join, so a placeholder name shared by thousands of records adds no extra cost there.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, struct

from mergewright.functions.text import is_non_empty, name_key, word_trigrams
from mergewright.operators.graph import connected_components
from mergewright.operators.similarity import find_similar_sets
from mergewright.operators.skew import salted_join, with_group_aggregates
from mergewright.operators.stacking import union_all
from mergewright.sizing import estimate_heavy_task_count
from mergewright.workspace import materialize

NAME_SIMILARITY_THRESHOLD = Fraction("0.7")


def find_similar_names(
    executives: DataFrame, threshold: Fraction = NAME_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return all pairs of executives whose names have a trigram similarity of at least `threshold`.

    The output is quadratic in the number of records sharing a name, whereas `cluster_duplicates` needs only
    one row per record.
    """
    members = _group_by_normalized_name(executives)
    duplicate_groups = members.filter("id != group").select("group").distinct()
    self_pairs = duplicate_groups.selectExpr(
        "group AS left_id", "group AS right_id", "1D AS similarity"
    )
    group_pairs = materialize(
        _find_similar_groups(members, threshold).unionByName(self_pairs)
    )

    left_members = members.select(col("group").alias("left_id"), col("id").alias("one"))
    right_members = members.select(
        col("group").alias("right_id"), col("id").alias("other")
    )
    left_expanded = salted_join(
        left_members, group_pairs, ["left_id"], spread_by=["one"]
    )
    repartitioned = left_expanded.repartition(estimate_heavy_task_count(members), "one")
    pairs = salted_join(repartitioned, right_members, ["right_id"], spread_by=["one"])
    return pairs.filter("left_id != right_id OR one < other").select(
        least("one", "other").alias("left_id"),
        greatest("one", "other").alias("right_id"),
        "similarity",
    )


def cluster_duplicates(
    executives: DataFrame, threshold: Fraction = NAME_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Cluster executives by similar name or shared tax ID and pick each cluster's oldest record to keep.

    Records sharing a name or tax ID are linked to the group's minimum id rather than pairwise.
    """
    name_groups = _group_by_normalized_name(executives)
    tax_ids = executives.select("id", "document").filter(is_non_empty(col("document")))
    tax_id_groups = _with_min_id(tax_ids, "document")
    edge_dfs = [
        name_groups.select("id", "group"),
        tax_id_groups.select("id", "group"),
        _find_similar_groups(name_groups, threshold).select("right_id", "left_id"),
    ]
    components = connected_components(
        union_all(edges.toDF("node", "parent") for edges in edge_dfs)
    )
    assignments = executives.join(
        components.withColumnRenamed("node", "id"), "id", "left"
    ).select("id", "created_at", coalesce("component", "id").alias("cluster_id"))
    aggregates = (
        count("*").alias("cluster_size"),
        F.min(struct("created_at", "id"))["id"].alias("keep_id"),
    )
    clustered = with_group_aggregates(
        assignments, ["cluster_id"], *aggregates, spread_by=["id"]
    )
    return clustered.select("id", "cluster_id", "cluster_size", "keep_id")


def _group_by_normalized_name(executives: DataFrame) -> DataFrame:
    """Return each executive's ``id``, normalized ``name`` and ``group``, skipping names with no words."""
    normalized = materialize(
        executives.select("id", name_key(col("name")).alias("name"))
    )
    return materialize(
        _with_min_id(normalized.filter(is_non_empty(col("name"))), "name")
    )


def _with_min_id(df: DataFrame, key: str) -> DataFrame:
    return with_group_aggregates(
        df, [key], F.min("id").alias("group"), spread_by=["id"]
    )


def _find_similar_groups(members: DataFrame, threshold: Fraction) -> DataFrame:
    distinct_names = members.filter("id = group").repartition(
        estimate_heavy_task_count(members), "id"
    )
    return find_similar_sets(
        distinct_names.select("id", word_trigrams(col("name")).alias("tokens")),
        threshold,
    )
