"""Second-level routing for high-dimensional datasets that need more centroids than fit in a broadcast.

At 1,536 dimensions a broadcast holds fewer than 3,000 centroids, so beyond a few million points the cells
just get larger. Each cell is then split into *subcells* by its own k-means model, fitted within a task. The
subcell centroids are stored in a table that is joined and never collected. A query's quantized code is first
compared with the centroids within its cells, and then only with the points in the nearest subcells.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from mergewright.operators.coded_search import QuantizedCells
from mergewright.operators.skew import salted_join
from mergewright.operators.vector_cells import (
    CellSelector,
    BatchMatcher,
    VectorCells,
    meet_in_tiles,
    select_top_k_matches,
)
from mergewright.operators.vector_codes import Quantizer
from mergewright.operators.vector_math import (
    MATCH_SCHEMA,
    iter_row_chunks,
    highest,
    train_centroids,
    to_unit_matrix,
)
from mergewright.sizing import get_shuffle_parallelism
from mergewright.sources.literals import create_small_dataframe
from mergewright.workspace import materialize

# Subcell sizes vary, so the target size is a fraction of a tile.
_SUBCELLS_PER_TILE = 4
# K-means sample size per cell: approximate points per centroid, minimum in points and maximum in tiles.
_TRAINING_POINTS = 20
_LEAST_SAMPLE = 100
_SAMPLE_TILES = 4


def needs_subdivision(cells: VectorCells) -> bool:
    """Return True if the mean cell size exceeds the target subcell size."""
    return cells.summaries.sizes.mean() * _SUBCELLS_PER_TILE > cells.tile_rows


class SubdividedCells(QuantizedCells):
    """Quantized cells that use subcells as regions. Each query searches its `probes` nearest subcells.

    `centres` has each subcell's ``id``, ``cell`` and ``centre``.
    `homes` maps each point's ``id`` to its subcell, stored as ``region``.
    """

    def __init__(self, cells: VectorCells, probes: int = 1):
        super().__init__(cells)
        self.probes, self.centres = probes, materialize(self._fit_centres())
        assignments_df = self._nearest_centres(
            self.points.withColumnRenamed("cell", "region"), 1
        )
        self.homes = materialize(
            assignments_df.selectExpr("query_id AS id", "int(neighbor_id) AS region")
        )

    def probes_needed(
        self,
        sample_df: DataFrame,
        cell_selector: CellSelector,
        truth_df: DataFrame,
        target_recall: float,
    ) -> int:
        """Return the number of subcells to probe to reach `target_recall` within the sample's selected cells.

        `truth_df` has a few ground-truth rows of ``query_id`` and ``neighbor_id`` for each sampled query.
        """
        queries_df = _explode_by_cell(super().visits(sample_df, cell_selector))
        ranked_df = select_top_k_matches(
            self._nearest_centres(queries_df, self.cells.tile_rows), 2**31 - 1
        )
        true_subcells_df = self.homes.join(
            broadcast(truth_df.selectExpr("query_id", "neighbor_id AS id")), "id"
        )
        probe_ranks_df = ranked_df.selectExpr(
            "query_id", "int(neighbor_id) AS region", "position"
        ).join(true_subcells_df, ["query_id", "region"])
        ranks = probe_ranks_df.select("position").toArrow()["position"].to_pylist()
        return int(np.quantile(ranks or [1], target_recall, method="higher"))

    def visits(self, queries: DataFrame, cell_selector: CellSelector) -> DataFrame:
        cell_probes_df = super().visits(queries, cell_selector)
        nearest_df = select_top_k_matches(
            self._nearest_centres(_explode_by_cell(cell_probes_df), self.probes),
            self.probes,
        )
        routes_df = (
            nearest_df.groupBy("query_id")
            .agg(collect_list("neighbor_id"))
            .toDF("id", "subcells")
        )
        routed_queries_df = materialize(
            cell_probes_df.select("id", "code").distinct().join(routes_df, "id")
        )
        parent_cell = expr(f"int(region DIV {self.cells.tile_rows})")
        regions = explode(col("subcells").cast("array<int>")).alias("region")
        return routed_queries_df.select("id", "code", regions).withColumn(
            "cells", array(parent_cell)
        )

    def _meet(
        self, probes_df: DataFrame, points: DataFrame, match: BatchMatcher, columns: str
    ) -> DataFrame:
        return self._in_tiles(
            probes_df, points.join(self.homes, "id"), self.homes, match, columns
        )

    def _fit_centres(self) -> DataFrame:
        """Fit up to ``tile_rows`` centroids per cell, with ids starting at ``cell * tile_rows``."""
        quantizer_broadcast = self.shared
        tile_rows = self.cells.tile_rows
        summaries = self.cells.summaries
        centroid_counts = np.minimum(
            -(-summaries.sizes * _SUBCELLS_PER_TILE // tile_rows), tile_rows
        )
        sample_sizes = np.minimum(
            centroid_counts * _TRAINING_POINTS, _SAMPLE_TILES * tile_rows
        ).clip(_LEAST_SAMPLE)
        sample_rates = sample_sizes / summaries.sizes
        # Safe to broadcast: one row per cell, so at most `vector_cells.MAX_CELLS`.
        plans = zip(
            summaries.cells.tolist(),
            centroid_counts.tolist(),
            sample_rates.tolist(),
            strict=True,
        )
        plans = broadcast(
            create_small_dataframe(
                self.points.sparkSession, plans, "cell int, wanted int, rate double"
            )
        )

        def fit_cell(sample: pa.Table) -> pa.Table:
            unit_vectors = Quantizer(**quantizer_broadcast.value).decode(
                sample.sort_by("draw")["code"]
            )
            centroids = train_centroids(unit_vectors, sample["wanted"][0].as_py())
            cell = sample["cell"][0]
            return pa.table(
                {
                    "id": cell.as_py() * tile_rows + np.arange(len(centroids)),
                    "cell": pa.repeat(cell, len(centroids)),
                    "centre": pa.array(list(centroids), pa.list_(pa.float32())),
                }
            )

        hashed_df = self.points.join(plans, "cell").withColumn(
            "draw", pmod(xxhash64("id"), lit(2**53))
        )
        sample_df = hashed_df.filter(col("draw") < col("rate") * 2**53)
        return sample_df.groupBy("cell").applyInArrow(
            fit_cell, "id bigint, cell int, centre array<float>"
        )

    def _nearest_centres(self, queries_df: DataFrame, count: int) -> DataFrame:
        """For each ``id`` and ``code``, find the `count` nearest subcells in the cell given by ``region``."""
        quantizer_broadcast = self.shared
        dimensions = self.cells.dimensions

        def match_centroids(
            queries: pa.Table, centroids: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            quantizer = Quantizer(**quantizer_broadcast.value)
            centroids = centroids.sort_by("id")
            subcell_ids = np.asarray(centroids["id"])
            unit_vectors = to_unit_matrix(centroids["centre"], dimensions)
            for chunk in (
                queries[rows]
                for rows in iter_row_chunks(len(queries), max(unit_vectors.shape))
            ):
                scores = quantizer.decode(chunk["code"]) @ unit_vectors.T
                query_idx, centroid_idx = np.nonzero(highest(scores, count))
                ids = {
                    "query_id": np.asarray(chunk["id"])[query_idx],
                    "neighbor_id": subcell_ids[centroid_idx],
                }
                yield pa.record_batch(
                    {**ids, "similarity": scores[query_idx, centroid_idx]}
                )

        centroids_df = self.centres.withColumn("region", col("cell"))
        return self._in_tiles(
            queries_df, centroids_df, centroids_df, match_centroids, MATCH_SCHEMA
        )

    def _in_tiles(
        self,
        probes_df: DataFrame,
        points: DataFrame,
        assignments_df: DataFrame,
        match: BatchMatcher,
        columns: str,
    ) -> DataFrame:
        """Match queries to points in tiles when there are too many regions to collect.

        `assignments_df` has one row per point, giving its ``region``.
        """
        num_tiles = ceil(F.max("count") / self.cells.tile_rows).cast("int")
        probe_counts_df = probes_df.groupBy(
            "region", "column" if "column" in probes_df.columns else lit(None)
        ).count()
        grid_widths_df = (
            assignments_df.groupBy("region")
            .count()
            .groupBy("region")
            .agg(num_tiles.alias("columns"))
        )
        grid_df = materialize(
            probe_counts_df.groupBy("region")
            .agg(num_tiles.alias("rows"))
            .join(grid_widths_df, "region")
        )
        sides = (
            salted_join(df, grid_df, ["region"], spread_by=["id"])
            for df in (probes_df, points)
        )
        return meet_in_tiles(
            *sides, get_shuffle_parallelism(probes_df.sparkSession), match, columns
        )


def _explode_by_cell(probes_df: DataFrame) -> DataFrame:
    return probes_df.select("id", "code", explode("cells").alias("region"))
