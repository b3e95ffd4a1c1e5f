"""A distributed GNAT index (see `gnat`) for exact top-k search within score windows.

The root is broadcast and used to route queries. Each of its subtrees, a *zone*, is hash-partitioned by row id
into as many *shards* as its size requires, so even duplicate vectors cannot cause skew. Each shard is an
independent tree, stored as one row per node. A query first searches one shard to narrow its windows, then
searches the remaining shards of the zones that still intersect the narrowed annuli.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from mergewright.llm.arrays import to_record_batch
from mergewright.llm.frames import ddl_to_arrow_schema, ship_library
from mergewright.llm.gnat import (
    Points,
    Split,
    Tree,
    ScoreWindows,
    WindowSearch,
    build_tree,
    choose_split_points,
    pairwise_distances,
    intersects_annulus,
)
from mergewright.llm.vectors import checked_score, l2_norms, to_matrix, padded_width
from mergewright.operators.ordering import top_per_group
from mergewright.sizing import get_shuffle_parallelism
from mergewright.workspace import materialize, materialize_with_metrics

_NODE_SCHEMA = (
    "zone long, shard long, node int, vectors array<long>, rows array<long>, ids array<long>, "
    "labels array<long>, children array<long>, nearest array<double>, farthest array<double>, "
    "shortest array<double>, longest array<double>"
)
_HIT_SCHEMA = "query long, window long, vec_id long, score long"
# Sentinel node id for the row that stores a shard's distance ranges from the root's split points.
_RANGES_NODE_ID = -1

# These limit the root to 4 MiB of split points, plus 4 MiB of ranges per padded vector width.
_ROOT_DEGREE, _ROOT_DIMENSIONS = 512, 1024
_ROUTING_BATCH_SIZE = 512


@dataclass(frozen=True)
class WindowIndex:
    """A sharded GNAT: all shards' `nodes`, a `root` whose children are zones, and shard counts in `zones`."""

    nodes: DataFrame
    root: Broadcast[Split]
    zones: DataFrame
    shard_values: int

    @classmethod
    def build(
        cls,
        points: DataFrame,
        *,
        shard_values: int = 2**20,
        degree: int = 16,
        leaf_size: int = 512
    ) -> "WindowIndex":
        """Index the materialized `points`, which have a unique ``row``, ``vec_id``, ``label`` and ``vector``.

        Each shard holds about `shard_values` vector elements. The root's split points are chosen from a sample
        of at most 3 * `_ROOT_DEGREE` vectors; they affect search cost but never the results.
        """
        if degree < 2 or leaf_size < 1:
            raise ValueError(
                "a node needs two subtrees, and a leaf room for one vector"
            )
        spark = points.sparkSession
        schema = ddl_to_arrow_schema(_NODE_SCHEMA)
        ship_library(spark)
        split_points = spark.sparkContext.broadcast(
            _choose_root_split_points(points, shard_values)
        )
        zoned_points = materialize(
            points.withColumn("zone", _assign_zone(split_points))
        )
        num_shards = least(
            count("*"), F.ceil(F.sum(padded_width("vector")) / shard_values)
        )
        zones, metrics = materialize_with_metrics(
            zoned_points.groupBy("zone").agg(num_shards.alias("shards")),
            shards=F.sum("shards"),
        )

        def build_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
            tree = build_tree(
                _rows_to_points(shard.sort_by("vec_id")), degree, leaf_size
            )
            indexed_nodes = [
                (
                    _RANGES_NODE_ID,
                    _compute_shard_ranges(shard["vector"], split_points.value),
                ),
                *enumerate(map(vars, tree)),
            ]
            shard_key = {"zone": key[0].as_py(), "shard": key[1].as_py()}
            node_rows = [
                shard_key | {"node": n} | {name: v.ravel() for name, v in node.items()}
                for n, node in indexed_nodes
            ]
            return pa.Table.from_pylist(node_rows, schema)

        sharded_points = zoned_points.join(broadcast(zones), "zone").withColumn(
            "shard", _assign_shard()
        )
        partitioned_points = sharded_points.repartition(
            2 * (metrics["shards"] or 1), "zone", "shard"
        )
        nodes = materialize(
            partitioned_points.groupBy("zone", "shard").applyInArrow(
                build_shard, _NODE_SCHEMA
            )
        )
        root = _build_root(
            nodes.filter(col("node") == _RANGES_NODE_ID), split_points.value
        )
        return cls(
            nodes.filter(col("node") != _RANGES_NODE_ID),
            spark.sparkContext.broadcast(root),
            zones,
            shard_values,
        )

    def search(
        self, queries: DataFrame, k: int, *, same_label: bool, block_size: int = 4096
    ) -> DataFrame:
        """Return the top `k` hits per window as ``query``, ``window``, ``rank``, ``vec_id`` and ``score``.

        The materialized `queries` are points with a list of ``windows``, each from ``low`` to ``high``. In the
        result, ``query`` is the query's ``row``, ``window`` is 0-based and ``rank`` is 1-based. See
        `WindowSearch` for which points are eligible. Each task searches one shard for one block of about
        `block_size` queries at a time.
        """
        queries = queries.select("row", "vec_id", "label", "vector", "windows")
        initial_probes = queries.withColumn("zone", get(self.zones_to_visit(), 0)).join(
            broadcast(self.zones), "zone"
        )
        initial_probes = materialize(
            initial_probes.withColumn("shard", _assign_shard())
        )
        initial_hits = materialize(
            self._visit(initial_probes, k, same_label, block_size)
        )

        narrowed_queries = _tighten_lower_bounds(
            initial_probes, initial_hits, k
        ).select(*queries.columns, struct("zone", "shard").alias("done"))
        routed_queries = materialize(
            narrowed_queries.withColumn("zones", self.zones_to_visit())
        )
        remaining_probes = (
            routed_queries.withColumn("zone", explode("zones"))
            .join(broadcast(self.zones), "zone")
            .withColumn("shard", explode(sequence(lit(0), col("shards") - 1)))
            .filter(struct("zone", "shard") != col("done"))
        )
        hits = initial_hits.unionByName(
            self._visit(remaining_probes, k, same_label, block_size)
        )
        top_hits = top_per_group(
            hits, ["query", "window"], [desc("score"), "vec_id"], k
        )
        return top_hits.select(
            "query",
            "window",
            col("position").alias("rank"),
            "vec_id",
            checked_score("score"),
        )

    def zones_to_visit(self) -> Column:
        """Return the zones that the root cannot prune for a ``vector`` and its ``windows``, nearest first."""
        broadcast_root = self.root

        def route_batch(vectors: pa.Array, window_lists: pa.Array) -> pa.Array:
            root = broadcast_root.value
            windows = _windows(window_lists)
            squared_norms = l2_norms(vectors) ** 2
            min_dist, max_dist = root.reach(
                to_matrix(vectors, root.vectors.shape[1]), squared_norms
            )
            owners = windows.owners
            bounds = (windows.lows[:, None], windows.highs[:, None])
            intersects = intersects_annulus(
                squared_norms[owners, None],
                bounds,
                (min_dist[owners], max_dist[owners]),
                (root.shortest, root.longest),
            )
            is_candidate = np.zeros(min_dist.shape, bool)
            np.logical_or.at(is_candidate, owners, intersects)
            query_indices, zone_indices = np.nonzero(is_candidate)
            offsets = np.searchsorted(
                query_indices, np.arange(len(vectors) + 1)
            ).astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets,
                root.children[
                    zone_indices[
                        np.lexsort(((min_dist + max_dist)[is_candidate], query_indices))
                    ]
                ],
            )

        @arrow_udf("array<long>")
        def find_candidate_zones(vectors: pa.Array, windows: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    route_batch(vectors[batch], windows[batch])
                    for batch in _parts(len(vectors))
                ]
            )

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for a downstream filter on its result.
        return find_candidate_zones.asNondeterministic()("vector", "windows")

    def _visit(
        self, probes: DataFrame, k: int, same_label: bool, block_size: int
    ) -> DataFrame:
        """Return the top hits per window in each shard its query probes. Unprobed zones are not shuffled."""
        schema = ddl_to_arrow_schema(_HIT_SCHEMA)
        shard_values = self.shard_values

        def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
            if not (len(nodes) and len(query_block)):
                return schema.empty_table()
            tree, hit_batches = _deserialize_tree(nodes), []
            dimensions = tree[0].vectors.shape[1]
            for batch in query_block.combine_chunks().to_batches(
                max(1, shard_values // dimensions)
            ):
                queries = _rows_to_points(batch, dimensions)
                windows = _windows(batch["windows"])
                window_indices, ids, scores = WindowSearch(
                    tree, queries, windows, k, same_label=same_label
                ).results()
                query_indices = windows.owners[window_indices]
                positions = window_indices - np.searchsorted(
                    windows.owners, query_indices
                )
                columns = {
                    "query": queries.rows[query_indices],
                    "window": positions,
                    "vec_id": ids,
                    "score": scores,
                }
                hit_batches.append(to_record_batch(columns, schema))
            return pa.Table.from_batches(hit_batches)

        blocks_per_zone = probes.groupBy("zone", "shards").agg(
            F.ceil(count("*") / col("shards") / block_size).alias("blocks")
        )
        block_counts, metrics = materialize_with_metrics(
            blocks_per_zone, tiles=F.sum(col("shards") * col("blocks"))
        )
        block_counts = broadcast(
            block_counts.drop("shards")
        )  # At most one row per zone.
        nodes = self.nodes.join(block_counts, "zone").withColumn(
            "block", expr("explode(sequence(0L, blocks - 1))")
        )
        salted_probes = probes.join(block_counts, "zone").withColumn(
            "block", expr("pmod(xxhash64(shard, row), blocks)")
        )
        tile_keys = ("zone", "shard", "block")
        sides = nodes.drop("blocks"), salted_probes.select(
            *tile_keys, "row", "vec_id", "label", "vector", "windows"
        )
        # The search is CPU-heavy for its input size, so set the partition count to stop AQE coalescing by size.
        num_partitions = min(
            2 * (metrics["tiles"] or 1), get_shuffle_parallelism(probes.sparkSession)
        )
        left, right = (
            side.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
            for side in sides
        )
        return left.cogroup(right).applyInArrow(search_shard, _HIT_SCHEMA)


def _tighten_lower_bounds(queries: DataFrame, hits: DataFrame, k: int) -> DataFrame:
    """Raise the lower bound of each query window that has `k` hits to its k-th best score."""
    window_stats = hits.groupBy("query", "window").agg(
        F.min("score").alias("floor"), count("*").alias("hits")
    )
    lower_bounds = (
        window_stats.filter(col("hits") == k)
        .groupBy(col("query").alias("row"))
        .agg(map_from_entries(collect_list(struct("window", "floor"))).alias("floors"))
    )

    def tighten_window(window: Column, index: Column) -> Column:
        return window.withField(
            "low", greatest(window["low"], try_element_at("floors", index.cast("long")))
        )

    return queries.join(lower_bounds, "row", "left").withColumn(
        "windows", transform("windows", tighten_window)
    )


def _choose_root_split_points(points: DataFrame, shard_values: int) -> np.ndarray:
    num_values = points.agg(F.sum(padded_width("vector"))).first()[0] or 1
    degree = min(ceil(2 * num_values / shard_values), _ROOT_DEGREE)
    truncated = points.select(
        "vec_id", F.slice("vector", 1, _ROOT_DIMENSIONS).alias("vector")
    )
    sample = truncated.orderBy(xxhash64("vec_id")).limit(3 * degree).toArrow()["vector"]
    return (
        choose_split_points(to_matrix(sample), degree)
        if len(sample)
        else np.zeros((1, 1), np.int64)
    )


def _assign_zone(split_points: Broadcast[np.ndarray]) -> Column:
    """Derive a zone id from a ``vector``'s nearest split point and its padded width.

    Width is part of the id because a shard pads all of its vectors to match the widest.
    """

    @arrow_udf("long")
    def find_nearest_split_point(vectors: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    dists.argmin(axis=1)
                    for dists in _iter_root_distances(vectors, split_points.value)
                ]
            )
        )

    return padded_width("vector") * _ROOT_DEGREE + find_nearest_split_point("vector")


def _assign_shard() -> Column:
    return pmod(xxhash64("row"), col("shards"))


def _parts(num_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _ROUTING_BATCH_SIZE)
        for start in range(0, num_rows, _ROUTING_BATCH_SIZE)
    )


def _iter_root_distances(
    vectors: pa.Array | pa.ChunkedArray, split_points: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the distances from the vectors to the root's split points, one batch of rows at a time."""
    for batch in _parts(len(vectors)):
        truncated = to_matrix(vectors[batch], split_points.shape[1])
        squared_norms = l2_norms(vectors[batch]) ** 2
        yield pairwise_distances(truncated, squared_norms, split_points)


def _compute_shard_ranges(
    vectors: pa.ChunkedArray, split_points: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute a shard's min and max distance to each root split point, and its min and max squared norm."""
    batch_ranges = np.array(
        [
            (dists.min(axis=0), dists.max(axis=0))
            for dists in _iter_root_distances(vectors, split_points)
        ]
    )
    squared_norms = l2_norms(vectors) ** 2
    return {
        "nearest": batch_ranges[:, 0].min(axis=0),
        "farthest": batch_ranges[:, 1].max(axis=0),
        "shortest": squared_norms.min(keepdims=True),
        "longest": squared_norms.max(keepdims=True),
    }


def _build_root(shard_ranges: DataFrame, split_points: np.ndarray) -> Split:
    """Build the root node by aggregating the shard ranges of each zone."""
    exploded_ranges = shard_ranges.select(
        "zone",
        "shortest",
        "longest",
        posexplode(arrays_zip("nearest", "farthest")).alias("point", "range"),
    )
    zone_ranges = exploded_ranges.groupBy("point", "zone").agg(
        F.min("range.nearest").alias("nearest"),
        F.max("range.farthest").alias("farthest"),
        F.min(get("shortest", 0)).alias("shortest"),
        F.max(get("longest", 0)).alias("longest"),
    )
    table = zone_ranges.toArrow().sort_by(
        [("point", "ascending"), ("zone", "ascending")]
    )
    matrices = {
        name: table[name].to_numpy().reshape(len(split_points), -1)
        for name in table.column_names
    }
    return Split(
        split_points,
        matrices["zone"][0],
        matrices["nearest"],
        matrices["farthest"],
        matrices["shortest"][0],
        matrices["longest"][0],
    )


def _rows_to_points(
    rows: pa.Table | pa.RecordBatch, dimensions: int | None = None
) -> Points:
    return Points(
        *(rows[name].to_numpy() for name in ("row", "vec_id", "label")),
        to_matrix(rows["vector"], dimensions)
    )


def _windows(window_lists: pa.Array) -> ScoreWindows:
    owners = np.repeat(
        np.arange(len(window_lists)), pc.list_value_length(window_lists).to_numpy()
    )
    return ScoreWindows(
        owners,
        *(
            pc.list_flatten(window_lists).field(name).to_numpy()
            for name in ("low", "high")
        )
    )


def _deserialize_tree(nodes: pa.Table) -> Tree:
    names = {field.name for node_type in (Points, Split) for field in fields(node_type)}
    nodes = nodes.sort_by("node")

    def deserialize_node(record: dict[str, np.ndarray | None]) -> Points | Split:
        if record["children"] is None:
            vectors = record["vectors"].reshape(len(record["ids"]), -1)
            return Points(record["rows"], record["ids"], record["labels"], vectors)
        nearest, farthest = (
            record[name].reshape(-1, len(record["children"]))
            for name in ("nearest", "farthest")
        )
        vectors = record["vectors"].reshape(len(nearest), -1)
        return Split(
            vectors,
            record["children"],
            nearest,
            farthest,
            record["shortest"],
            record["longest"],
        )

    return [
        deserialize_node(dict(zip(names, row)))
        for row in zip(*(nodes[name].to_numpy() for name in names))
    ]
