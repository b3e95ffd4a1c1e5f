"""An inverted file (IVF) index that clusters points by direction so that searches can prune clusters.

K-means produces about 4 sqrt(n) small *cells*, the unit of comparison. Neighbouring cells are grouped into
task-sized *regions*, the unit of shuffling: a query is sent once to each region containing a cell it probes.
A point's score is its cosine similarity to the query, plus its ``bonus``, plus a weight for each of the
query's ``tags`` that it shares.
"""

from collections.abc import Callable, Iterator, Sequence
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    xxhash64,
)

from mergewright.operators.ordering import top_per_group
from mergewright.operators.stacking import union_all
from mergewright.operators.vector_math import (
    MATCH_SCHEMA,
    TAG_SLOTS,
    CellSummaries,
    find_best_matches,
    iter_row_chunks,
    find_nearest_centroids,
    train_centroids,
    to_unit_matrix,
)
from mergewright.sizing import get_shuffle_parallelism
from mergewright.sources.literals import create_small_dataframe
from mergewright.workspace import materialize, materialize_with_metrics

# Approximate limits on the rows and vector elements on each side (queries and points) of a tile, the block
# that a task compares at one time.
TILE_ROWS, TILE_VALUES = 16_384, 2**22
# Limits on the number of cells and on the broadcast size of their centroids.
MAX_CELLS, CENTRE_BYTES = 65_536, 32 * 2**20
# Driver memory limit for the centroid training sample.
SAMPLE_BYTES = 128 * 2**20

_PROBES_SCHEMA = "visits array<struct<region: int, cells: array<int>>>"

# Returns a mask of the cells to probe for each query in a batch.
CellSelector = Callable[[CellSummaries, pa.RecordBatch], np.ndarray]
# Matches one tile's probes against its points.
BatchMatcher = Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]]


class VectorCells:
    """A materialized index of points with ``id``, ``vector``, ``bonus`` and bigint ``tags`` columns.

    A null vector has a cosine similarity of 0. Each cluster is split into `groups` cells by the hash of the
    first tag. Centroids are trained on a sample of `training_points` points each; poorly fitted centroids
    slow searches down but do not affect correctness.
    """

    def __init__(
        self,
        points: DataFrame,
        *,
        groups: int = 1,
        training_points: int = 20,
        seed: int = 7,
    ):
        points, metrics = materialize_with_metrics(
            points, count=F.count("vector"), width=F.max(array_size("vector"))
        )
        self.dimensions = metrics["width"] or 0
        vector_bytes = 8 * max(self.dimensions, 1)
        self.tile_rows = max(min(TILE_ROWS, 8 * TILE_VALUES // vector_bytes), 1)
        max_cells = min(
            4 * isqrt(metrics["count"]),
            min(MAX_CELLS, CENTRE_BYTES // vector_bytes) - 2 * groups,
        )
        num_centroids = max(max_cells, 0) // groups + 1
        sample_size = min(
            num_centroids * training_points, SAMPLE_BYTES // vector_bytes + 1
        )
        self.sample = to_unit_matrix(
            sample_vectors(points, metrics["count"], sample_size, seed)["vector"],
            self.dimensions,
        )
        self.centres = train_centroids(self.sample, num_centroids)
        cell = col("nearest.centre") * groups + pmod(
            F.hash(get("tags", 0)), lit(groups)
        )
        self.points = materialize(
            _with_nearest_centroid(points, self.centres).select(
                *points.columns, cell.alias("cell"), "nearest.angle"
            )
        )
        self.summaries = self._summarize(
            np.vstack([self.centres, np.zeros(self.dimensions)]), groups
        )

    def search(
        self,
        queries: DataFrame,
        cell_selector: CellSelector,
        k: int,
        *,
        exclude_self: bool,
        tag_weights: Sequence[float] = (),
    ) -> DataFrame:
        """Return each query's top `k` points from the cells chosen by `cell_selector`."""
        dimensions = self.dimensions
        if not len(self.summaries.cells):
            return select_top_k_matches(
                create_small_dataframe(queries.sparkSession, [], MATCH_SCHEMA), k
            )

        def match(tile_queries: pa.Table, points: pa.Table) -> Iterator[pa.RecordBatch]:
            return find_best_matches(
                tile_queries, points, k, exclude_self, tag_weights, dimensions
            )

        return select_top_k_matches(
            self.meet(
                self.plan_visits(queries, cell_selector, "vector", "tags"),
                self.points,
                match,
            ),
            k,
        )

    def plan_visits(
        self, queries: DataFrame, cell_selector: CellSelector, *carried: str
    ) -> DataFrame:
        """Return one row per query and probed ``region``, with its ``id``, `carried` columns and ``cells``."""
        # Broadcast only plain arrays, since executors may not have this package installed.
        broadcast_summaries = queries.sparkSession.sparkContext.broadcast(
            vars(self.summaries)
        )
        query_columns = ["id", *carried]

        def plan_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            summaries = CellSummaries(**broadcast_summaries.value)
            for batch in batches:
                for chunk in (
                    batch[rows]
                    for rows in iter_row_chunks(
                        len(batch), max(summaries.centres.shape)
                    )
                ):
                    yield chunk.select(query_columns).append_column(
                        "visits", summaries.visits(cell_selector(summaries, chunk))
                    )

        # Materialize before exploding, so each query is stored once and only replicated for the shuffle.
        schema = f"{queries.select(*query_columns).schema.toNullable().toDDL()}, {_PROBES_SCHEMA}"
        return materialize(queries.mapInArrow(plan_probes, schema)).select(
            *query_columns, inline("visits")
        )

    def meet(
        self,
        visits: DataFrame,
        points: DataFrame,
        match: BatchMatcher,
        columns: str = MATCH_SCHEMA,
    ) -> DataFrame:
        """Size each region's tile grid and match its probes against its points using `meet_in_tiles`."""
        spark = visits.sparkSession
        has_tile_column = "column" in visits.columns
        cell_regions = zip(
            self.summaries.cells.tolist(), self.summaries.regions.tolist(), strict=True
        )
        points = points.join(
            broadcast(
                create_small_dataframe(spark, cell_regions, "cell int, region int")
            ),
            "cell",
        )
        probe_counts = visits.groupBy(
            "region", "column" if has_tile_column else lit(None)
        ).count()
        # The collect below returns one row per region, so at most MAX_CELLS rows.
        region_sizes = np.bincount(self.summaries.regions, self.summaries.sizes)
        grid_shapes = [
            (
                region,
                max_probes // self.tile_rows + 1,
                int(region_sizes[region] - 1) // self.tile_rows + 1,
            )
            for region, max_probes in probe_counts.groupBy("region")
            .max("count")
            .collect()
        ]
        grid = broadcast(
            create_small_dataframe(
                spark, grid_shapes, "region int, rows int, columns int"
            )
        )
        tasks = min(
            1 + 2 * sum(rows * cols for _, rows, cols in grid_shapes),
            get_shuffle_parallelism(spark),
        )
        return meet_in_tiles(
            visits.join(grid, "region"),
            points.join(grid, "region"),
            tasks,
            match,
            columns,
        )

    def _summarize(self, centres: np.ndarray, groups: int) -> CellSummaries:
        point_tags = self.points.select(
            "cell", "angle", "bonus", posexplode_outer("tags").alias("place", "tag")
        )
        stats = point_tags.groupBy("cell").agg(
            count_if(coalesce("place", lit(0)) == 0).alias("size"),
            F.max("angle").alias("radius"),
            F.max("bonus").alias("bonus"),
            collect_set(pmod("tag", lit(TAG_SLOTS)).cast("short")).alias("slots"),
        )
        stats = stats.toArrow().sort_by("cell")
        tile_fractions = stats["size"].to_numpy() / self.tile_rows
        regions = _split_into_regions(
            centres[stats["cell"].to_numpy() // groups],
            tile_fractions,
            np.arange(len(stats)),
        )
        stats = stats.take(np.concatenate(regions)).combine_chunks()
        has_tag = np.zeros((TAG_SLOTS, len(stats)), bool)
        tag_slots = pc.list_flatten(stats["slots"])
        cell_indices = pc.list_parent_indices(stats["slots"])
        has_tag[tag_slots.to_numpy(), cell_indices.to_numpy()] = True
        return CellSummaries(
            cells=stats["cell"].to_numpy(),
            sizes=stats["size"].to_numpy(),
            regions=np.repeat(
                np.arange(len(regions), dtype=np.int32),
                [len(region) for region in regions],
            ),
            centres=centres[stats["cell"].to_numpy() // groups],
            radii=stats["radius"].to_numpy(),
            bonuses=stats["bonus"].to_numpy(),
            has_tag=has_tag,
        )


def meet_in_tiles(
    visits: DataFrame, points: DataFrame, tasks: int, match: BatchMatcher, columns: str
) -> DataFrame:
    """Apply `match` to the probes (`visits`) and points of each tile. Only points have a ``cell``.

    Within a ``region``, points are hash-partitioned across the tile grid's ``columns`` and probes across its
    ``rows``. Probes that do not specify a ``column`` are replicated to every column.
    """

    def assign_tiles(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        replica_index = explode(sequence(lit(0), col(f"{replica_axis}s") - 1))
        bucketed = df.withColumn(hash_axis, pmod(F.hash("id"), col(f"{hash_axis}s")))
        return (
            bucketed
            if replica_axis in df.columns
            else bucketed.withColumn(replica_axis, replica_index)
        )

    def match_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        sides = tile.filter(tile["cell"].is_null()), tile.filter(
            tile["cell"].is_valid()
        )
        if all(map(len, sides)):
            yield from match(*sides)

    tile_key = ("region", "row", "column")
    tiles = union_all(
        [assign_tiles(visits, "row", "column"), assign_tiles(points, "column", "row")]
    )
    return (
        tiles.repartition(tasks, *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(match_tile, columns)
    )


def select_top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_per_group(matches, ["query_id"], [desc("similarity"), "neighbor_id"], k)


def sample_vectors(points: DataFrame, count: int, size: int, seed: int) -> pa.Table:
    """Sample `size` of the `count` non-null vectors by lowest id hash, returning ``id`` and ``vector``."""
    id_hash = pmod(xxhash64("id", lit(seed)), lit(2**53)) / 2**53
    # Filter out most rows during the scan, so no task sorts more than its share of the sample.
    candidates = points.filter(
        isnotnull("vector") & (id_hash < (1.2 * size + 100) / max(count, 1))
    )
    return (
        candidates.orderBy(id_hash, "id").limit(size).select("id", "vector").toArrow()
    )


def _with_nearest_centroid(points: DataFrame, centres: np.ndarray) -> DataFrame:
    broadcast_centroids = points.sparkSession.sparkContext.broadcast(centres)

    @arrow_udf("struct<centre: int, angle: double>")
    def find_nearest(vectors: pa.Array) -> pa.Array:
        return find_nearest_centroids(vectors, broadcast_centroids.value)

    return points.withColumn("nearest", find_nearest("vector"))


def _split_into_regions(
    centres: np.ndarray, tile_fractions: np.ndarray, cells: np.ndarray
) -> list[np.ndarray]:
    """Bisect `cells` along the highest-variance dimension until each part fits a tile or is a single cell."""
    if len(cells) < 2 or tile_fractions[cells].sum() <= 1:
        return [cells]
    if centres.size:
        cells = cells[
            np.argsort(
                centres[cells, centres[cells].var(axis=0).argmax()], kind="stable"
            )
        ]
    return [
        region
        for half in np.array_split(cells, 2)
        for region in _split_into_regions(centres, tile_fractions, half)
    ]
