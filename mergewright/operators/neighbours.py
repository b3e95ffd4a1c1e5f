"""Nearest-neighbour search by cosine similarity over rows with a bigint ``id`` and a finite, non-zero ``vector``.

Every search returns ``query_id``, ``neighbor_id``, the exact ``similarity`` and a 1-based ``position``. Ties
are broken by the lower id. With `exclude_self`, a point with the same id as the query is skipped.
"""

import logging
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, inline, rint, xxhash64

from mergewright.functions.vectors import dot_product, unit_vector
from mergewright.operators.coded_search import QuantizedCells
from mergewright.operators.exact_scan import scan_cells
from mergewright.operators.ordering import top_per_group
from mergewright.operators.sparse_search import SparseVectorIndex
from mergewright.operators.subcells import SubdividedCells, needs_subdivision
from mergewright.operators.vector_cells import VectorCells, select_top_k_matches
from mergewright.operators.vector_codes import (
    TopKAccumulator,
    Quantizer,
    compute_cosine_similarities,
)
from mergewright.operators.vector_math import (
    DECIMALS,
    MATCH_SCHEMA,
    CellSummaries,
    iter_row_chunks,
    highest,
    to_unit_matrix,
)
from mergewright.sizing import estimate_heavy_task_count

log = logging.getLogger(__name__)

# Up to this many queries are inlined as literals in a single scan; larger query sets require a shuffle.
MAX_SCANNED_QUERIES = 64

# Vectors with at most this many dimensions are smaller than their shortlists would be, so they are not quantized.
MAX_UNQUANTIZED_DIMENSIONS = 128

# High-dimensional vectors are sparse if at most _SPARSE_SHARE of their values are non-zero. Up to
# MAX_SPARSE_IN_CELLS of them occupy few enough cell regions for a query to scan them all.
_SPARSE_SHARE, MAX_SPARSE_IN_CELLS = 1 / 4, 8192


def find_exact_neighbours(
    queries: DataFrame, points: DataFrame, k: int, *, exclude_self: bool = True
) -> DataFrame:
    """Return the exact `k` nearest points for each query."""
    query_rows = (
        queries.select("id", unit_vector(col("vector")))
        .limit(MAX_SCANNED_QUERIES + 1)
        .collect()
    )
    if len(query_rows) > MAX_SCANNED_QUERIES:
        matches = find_top_k_by_score(
            _with_scoring_defaults(queries),
            _with_scoring_defaults(points),
            k,
            exclude_self=exclude_self,
        )
        return matches.drop("cosine", "held")
    if not query_rows:
        log.warning(
            "no query has a usable vector; is spark.mergewright.embeddingDimensions right?"
        )
    structs_sql = ", ".join(
        f"struct({query_id}L, array({', '.join(f'{x!r}D' for x in vector)}))"
        for query_id, vector in query_rows
    )
    query_array = expr(f"array({structs_sql})").cast(
        "array<struct<query_id: bigint, query: array<double>>>"
    )
    unit_points = points.select(
        col("id").alias("neighbor_id"), unit_vector(col("vector")).alias("unit")
    )
    pairs = unit_points.select("*", inline(query_array)).filter(
        "query_id != neighbor_id" if exclude_self else "true"
    )
    cosine = (
        rint(dot_product(col("query"), col("unit")) * 10.0**DECIMALS) / 10.0**DECIMALS
    )
    return select_top_k_matches(
        pairs.select("query_id", "neighbor_id", cosine.alias("similarity")), k
    )


def find_top_k_by_score(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    *,
    tag_weights: Sequence[float] = (),
    groups: int = 1,
    exclude_self: bool = False,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return the exact top `k` points for each query by `VectorCells` score; either vector may be null.

    A query has one tag for each of the non-negative `tag_weights`, and only searches cells whose upper bound
    is at least its current k-th best score. To avoid joining back to either input, each match also includes
    the pair's ``cosine``, a ``held`` bitmask of the tags the point matched (least significant bit first),
    and the point's `carried` columns.
    """
    cells = VectorCells(points, groups=groups)
    return scan_cells(
        cells,
        queries,
        k,
        exclude_self=exclude_self,
        tag_weights=tag_weights,
        carried=carried,
    )


def find_approximate_neighbours(
    points: DataFrame,
    k: int,
    *,
    recall: float = 0.96,
    calibration_queries: int = 512,
    training_points: int = 20,
    seed: int = 7,
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of every point, excluding itself, at the target `recall`.

    Each point probes only its nearest cells. The probe count is calibrated on the exact neighbours of
    `calibration_queries` sampled points, so the sample determines which pairs are missed, and the actual
    recall is within about 1 / sqrt(k * `calibration_queries`) of the target. The cells are trained on
    `training_points` points each.

    High-dimensional vectors are quantized for the search, with subcells for very large inputs, and a
    shortlist is re-ranked exactly. The same sample calibrates the subcell probe count and the shortlist
    size, splitting the allowed recall loss equally between the stages.

    Large sets of sparse vectors use `SparseVectorIndex`, and the sample determines how many posting lists
    each vector is added to.
    """
    if dimensions := _detect_sparse_dimensions(points):
        sparse_index = SparseVectorIndex(points, k, dimensions)
        tail_threshold = sparse_index.tail_allowed(
            sample_calibration_queries(sparse_index.rows, calibration_queries), recall
        )
        log.info(
            "listing each point under its rarest dimensions, down to a tail of %.3f",
            tail_threshold,
        )
        return sparse_index.search(tail_threshold)

    # Ties are broken by the lower id, so only the first k + 1 points with the same direction can be neighbours.
    direction_hash = xxhash64(unit_vector(col("vector")).cast("array<float>"))
    candidates = top_per_group(
        points.withColumn("direction", direction_hash), ["direction"], ["id"], k + 1
    )
    cells = VectorCells(
        _with_scoring_defaults(candidates), training_points=training_points, seed=seed
    )
    is_quantized = cells.dimensions > MAX_UNQUANTIZED_DIMENSIONS
    is_subdivided = is_quantized and needs_subdivision(cells)
    recall **= 1 / (3 if is_subdivided else 2 if is_quantized else 1)

    sample = (
        sample_calibration_queries(_with_scoring_defaults(points), calibration_queries)
        .toArrow()
        .combine_chunks()
    )
    dimensions = cells.dimensions
    ground_truth = _brute_force_search(
        sample,
        cells.points.select("id", "vector"),
        lambda batch: to_unit_matrix(batch["vector"], dimensions),
        k,
    )
    # Safe to broadcast: there are at most k rows per sampled query.
    ground_truth = broadcast(
        ground_truth.select("query_id", col("neighbor_id").alias("id"))
    )
    ground_truth = (
        cells.points.join(ground_truth, "id")
        .selectExpr("query_id", "id AS neighbor_id", "cell")
        .toArrow()
    )
    num_probes = _calibrate_probe_count(cells.summaries, sample, ground_truth, recall)
    log.info(
        "searching %d of %d cells for each point",
        num_probes,
        len(cells.summaries.cells),
    )

    def select_nearest_cells(
        summaries: CellSummaries, query_batch: pa.RecordBatch
    ) -> np.ndarray:
        return highest(summaries.promise(query_batch, ()), num_probes)

    queries = _with_scoring_defaults(points).repartition(
        estimate_heavy_task_count(points)
    )
    if not is_quantized:
        return cells.search(queries, select_nearest_cells, k, exclude_self=True)
    quantized_cells = SubdividedCells(cells) if is_subdivided else QuantizedCells(cells)
    if is_subdivided:
        sample_df, ground_truth_df = map(
            points.sparkSession.createDataFrame, (sample, ground_truth)
        )
        quantized_cells.probes = quantized_cells.probes_needed(
            sample_df, select_nearest_cells, ground_truth_df, recall
        )
        log.info("searching %d of their subcells", quantized_cells.probes)
    shortlist_size = _calibrate_shortlist_size(
        quantized_cells, sample, ground_truth, k, recall
    )
    log.info("re-ranking %d points for each", shortlist_size)
    return quantized_cells.search(queries, select_nearest_cells, k, shortlist_size)


def sample_calibration_queries(points: DataFrame, size: int) -> DataFrame:
    return points.orderBy(xxhash64("id")).limit(size)


def _detect_sparse_dimensions(points: DataFrame) -> int | None:
    """Return the dimensionality if the vectors are high-dimensional, sparse and too numerous for cells.

    Returns None otherwise. Sparsity is estimated from the first rows only.
    """
    sizes = points.selectExpr("size(vector)", "size(array_remove(vector, 0))").take(
        MAX_SPARSE_IN_CELLS + 1
    )
    if len(sizes) <= MAX_SPARSE_IN_CELLS:
        return None
    dimensions, mean_nonzeros = np.mean(sizes, axis=0)
    return (
        int(dimensions)
        if dimensions > MAX_UNQUANTIZED_DIMENSIONS
        and mean_nonzeros <= _SPARSE_SHARE * dimensions
        else None
    )


def _brute_force_search(
    sample: pa.Table,
    points: DataFrame,
    to_unit_vectors: Callable[[pa.RecordBatch], np.ndarray],
    k: int,
) -> DataFrame:
    """Broadcast a small query sample and scan all points for each query's `k` nearest, excluding itself.

    `to_unit_vectors` converts a batch of queries or points to a matrix of unit vectors.
    """
    broadcast_queries = points.sparkSession.sparkContext.broadcast(
        (np.asarray(sample["id"]), to_unit_vectors(sample))
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = broadcast_queries.value
        top_k = TopKAccumulator(len(queries), k)
        for batch in batches:
            for chunk in (
                batch[row_slice]
                for row_slice in iter_row_chunks(len(batch), max(queries.shape))
            ):
                point_ids = np.asarray(chunk["id"])
                top_k.offer(
                    slice(None),
                    point_ids,
                    compute_cosine_similarities(
                        queries, query_ids, to_unit_vectors(chunk), point_ids
                    ),
                )
        yield top_k.matches(query_ids)

    return select_top_k_matches(points.mapInArrow(scan_partition, MATCH_SCHEMA), k)


def _calibrate_probe_count(
    summaries: CellSummaries, sample: pa.Table, ground_truth: pa.Table, recall: float
) -> int:
    """Return how many of the nearest cells must be probed to reach the target `recall` on the sample."""
    query_indices = pc.index_in(ground_truth["query_id"], sample["id"])
    cell_ranks = [[1]]
    for row_slice in iter_row_chunks(len(ground_truth), max(summaries.centres.shape)):
        cell_scores = summaries.promise(sample.take(query_indices[row_slice]), ())
        true_cell_scores = cell_scores[
            summaries.cells == ground_truth["cell"].to_numpy()[row_slice, None]
        ]
        cell_ranks.append((cell_scores >= true_cell_scores[:, None]).sum(axis=1))
    return int(np.quantile(np.concatenate(cell_ranks), recall, method="higher"))


def _calibrate_shortlist_size(
    quantized_cells: QuantizedCells,
    sample: pa.Table,
    ground_truth: pa.Table,
    k: int,
    recall: float,
) -> int:
    """Return how many candidates, ranked by quantized score, are needed to reach `recall` on the sample."""
    broadcast_params = quantized_cells.shared
    num_candidates = 16 * k
    sample = sample.append_column(
        "code", quantized_cells.quantizer.encode(sample["vector"])
    )
    while len(ground_truth):
        ranked = _brute_force_search(
            sample,
            quantized_cells.points,
            lambda batch: Quantizer(**broadcast_params.value).decode(batch["code"]),
            num_candidates,
        )
        ground_truth_df = broadcast(ranked.sparkSession.createDataFrame(ground_truth))
        positions = (
            ranked.join(ground_truth_df, ["query_id", "neighbor_id"])
            .select("position")
            .toArrow()["position"]
        )
        if len(positions) >= recall * len(ground_truth):
            return max(
                int(np.sort(positions)[int(np.ceil(recall * len(ground_truth))) - 1]), k
            )
        num_candidates *= 4
    return k


def _with_scoring_defaults(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "id", "vector", "CAST(array() AS array<bigint>) AS tags", "0D AS bonus"
    )
