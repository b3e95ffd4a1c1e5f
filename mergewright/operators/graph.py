"""Graph traversals of arbitrary depth.

Edges are rows of ``node`` and ``parent``; the optional `scope` columns separate independent graphs.
Traversals from all nodes use pointer jumping, so a depth of d takes about log2(d) joins. Each iteration is
materialized to the shared directory, and nodes with a high in-degree are salted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from mergewright.operators.skew import salted_join
from mergewright.operators.stacking import union_all
from mergewright.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)


def find_roots(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the ``root`` and ``depth`` of each node that has a parent.

    Each node must have at most one outgoing edge; a root has none. Both columns are null if the path
    leads into a cycle.
    """
    reached_root = col("arrived")
    paths = edges.select(
        *scope, "node", "parent", lit(1).alias("depth"), lit(False).alias("arrived")
    )
    prev_resolved_count = 0
    while True:
        extended = _join_next_paths(
            paths.filter(~reached_root), paths, scope, "left"
        ).selectExpr(
            *scope,
            "node",
            "coalesce(onward.parent, parent) AS parent",
            "depth + coalesce(onward.depth, 0) AS depth",
            "coalesce(onward.arrived, true) AS arrived",
        )
        paths, metrics = materialize_with_metrics(
            paths.filter(reached_root).unionByName(extended),
            arrived=count_if(reached_root),
            total=count("*"),
        )
        # Depths are contiguous, so if no new node reached a root in this iteration, only cycles remain.
        if metrics["arrived"] in (prev_resolved_count, metrics["total"]):
            break
        prev_resolved_count = metrics["arrived"]
    return paths.select(
        *scope,
        "node",
        when(reached_root, col("parent")).alias("root"),
        when(reached_root, col("depth")).alias("depth"),
    )


def find_ancestors(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return every ``ancestor`` of each node, excluding itself, with the shortest path length as ``depth``."""
    not_self_loop = col("node") != col("parent")
    paths = (
        edges.filter(not_self_loop)
        .select(*scope, "node", "parent")
        .distinct()
        .withColumn("depth", lit(1))
    )
    paths, frontier_size = materialize_with_count(paths)
    max_depth = 1
    while frontier_size:
        # Any shortest path longer than max_depth has a prefix that is a shortest path of exactly that length.
        frontier = paths.filter(col("depth") == max_depth)
        extended = _join_next_paths(
            frontier, paths, scope, "inner", may_broadcast=False
        ).select(
            *scope,
            "node",
            "onward.parent",
            (col("onward.depth") + max_depth).alias("depth"),
        )
        max_depth *= 2
        grouped = paths.unionByName(extended.filter(not_self_loop)).groupBy(
            *scope, "node", "parent"
        )
        paths, metrics = materialize_with_metrics(
            grouped.agg(F.min("depth").alias("depth")),
            longest=count_if(col("depth") == max_depth),
        )
        frontier_size = metrics["longest"]
    return paths.withColumnRenamed("parent", "ancestor")


def find_ancestors_of(
    edges: DataFrame, start_condition: Column, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of `find_ancestors` whose ``node`` satisfies `start_condition`.

    This breadth-first search takes one iteration per level, but only builds paths from the start nodes.
    Prefer it when there are few of them.
    """
    edge_columns = [*scope, "node", "parent"]
    not_self_loop = col("node") != col("parent")
    edges, metrics = materialize_with_metrics(
        edges.filter(not_self_loop).select(*edge_columns).distinct(),
        new=count_if(start_condition),
    )
    levels = [edges.filter(start_condition).withColumn("depth", lit(1))]
    while metrics["new"]:
        reached = _join_next_paths(levels[-1], edges, scope, "inner").select(
            *scope, "node", "onward.parent"
        )
        unvisited = (
            reached.filter(not_self_loop)
            .distinct()
            .join(union_all(levels), edge_columns, "left_anti")
        )
        level, metrics = materialize_with_metrics(unvisited, new=count("*"))
        levels.append(level.withColumn("depth", lit(len(levels) + 1)))
    return union_all(levels).withColumnRenamed("parent", "ancestor")


def compute_dependency_levels(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the longest path length from each non-root node as ``level``, or null if it can reach a cycle."""
    # A completed path keeps its length and has a null parent.
    is_active = col("parent").isNotNull()
    paths = materialize(
        edges.select(*scope, "node", "parent").distinct().withColumn("depth", lit(1))
    )
    prev_unresolved_count = None
    while True:
        extended = _join_next_paths(
            paths.filter(is_active), paths, scope, "left"
        ).select(
            *scope,
            "node",
            "onward.parent",
            (col("depth") + coalesce("onward.depth", lit(0))).alias("depth"),
        )
        grouped = (
            paths.filter(~is_active)
            .unionByName(extended)
            .groupBy(*scope, "node", "parent")
        )
        paths = materialize(grouped.agg(F.max("depth").alias("depth")))
        unresolved_count = (
            paths.filter(is_active).select(*scope, "node").distinct().count()
        )
        # Levels are contiguous, so if no node was resolved in this iteration, the rest depend on cycles.
        if unresolved_count in (0, prev_unresolved_count):
            break
        prev_unresolved_count = unresolved_count
    return paths.groupBy(*scope, "node").agg(
        when(~bool_or(is_active), F.max("depth")).alias("level")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes with the smallest node in their undirected ``component``, omitting that node itself.

    Each iteration attaches every node to its smallest neighbour and contracts the resulting trees, which at
    least halves the number of connected nodes every two iterations.
    """
    edges, edge_count = _orient_edges(edges)
    contractions = []
    while edge_count or not contractions:
        tree_edges = edges.groupBy("node").agg(F.min("parent").alias("parent"))
        roots = find_roots(tree_edges).select("node", "root")
        contractions.append(roots)
        edges, edge_count = _orient_edges(_contract_edges(edges, roots))
    if len(contractions) > 1:
        roots = find_roots(union_all(contractions).withColumnRenamed("root", "parent"))
    return roots.select("node", col("root").alias("component"))


def _join_next_paths(
    paths: DataFrame,
    known_paths: DataFrame,
    scope: Sequence[str],
    how: str,
    *,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join each path to the known paths that start at its end node, added as the ``onward`` struct."""
    value_columns = [
        name for name in known_paths.columns if name not in (*scope, "node")
    ]
    next_paths = known_paths.select(
        *scope, col("node").alias("parent"), struct(*value_columns).alias("onward")
    )
    join_keys = [*scope, "parent"]
    return salted_join(
        paths,
        next_paths,
        join_keys,
        how,
        spread_by=["node"],
        may_broadcast=may_broadcast,
    )


def _orient_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Point each edge at its smaller node, drop self-loops, and return the distinct edges and their count."""
    endpoints = (
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )
    return materialize_with_count(
        edges.filter(col("node") != col("parent")).select(*endpoints).distinct()
    )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each edge endpoint with its root, if it has one."""
    endpoints = ("node", "parent")
    # Keep the original endpoints through both joins: nothing else distinguishes a hot cluster's edges for salting.
    for endpoint in endpoints:
        edges = salted_join(
            edges,
            roots.toDF(endpoint, f"{endpoint}_root"),
            [endpoint],
            "left",
            spread_by=endpoints,
        )
    return edges.select(
        *(
            coalesce(f"{endpoint}_root", endpoint).alias(endpoint)
            for endpoint in endpoints
        )
    )
