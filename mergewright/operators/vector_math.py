"""Matrix operations that nearest-neighbour search tasks run on Arrow batches."""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MATCH_SCHEMA = "query_id bigint, neighbor_id bigint, similarity double"
# Size of each cell's tag bitmap, which is indexed by tag modulo this value.
TAG_SLOTS = 512

_KMEANS_ITERATIONS = 3
_MAX_PRODUCT_CELLS = 1 << 20
# Scores are rounded to this precision so that equal vectors tie despite floating-point error.
DECIMALS = 12
# Tolerance for rounding error in angles near zero.
_BOUND_MARGIN = 1e-6

Batch = pa.RecordBatch | pa.Table


@dataclass(frozen=True)
class CellSummaries:
    """Per-cell statistics that locate each cell and bound the scores of its points."""

    cells: np.ndarray
    sizes: np.ndarray
    regions: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    bonuses: np.ndarray
    has_tag: np.ndarray

    def promise(self, queries: Batch, tag_weights: Sequence[float]) -> np.ndarray:
        """Estimate a score for each query and cell from the cell's centroid, maximum bonus and tags."""
        matrix = to_unit_matrix(queries["vector"], self.centres.shape[1])
        return matrix @ self.centres.T + self._extras(queries, tag_weights)

    def bounds(self, matrix: np.ndarray) -> np.ndarray:
        """Return an upper bound on the cosine similarity between each unit vector and each cell's points."""
        angles = np.arccos((matrix @ self.centres.T).clip(-1, 1))
        cosines = np.cos((angles - self.radii).clip(0)) * np.outer(
            matrix.any(axis=1), self.centres.any(axis=1)
        )
        return cosines + _BOUND_MARGIN

    def visits(self, probe_mask: np.ndarray) -> pa.Array:
        """Convert each row of a cell mask to a list of probes, each with a ``region`` and its ``cells``."""
        rows, columns = np.nonzero(probe_mask)
        offsets = np.flatnonzero(
            np.diff(rows, prepend=-1) | np.diff(self.regions[columns], prepend=-1)
        )
        cells = pa.ListArray.from_arrays(
            np.append(offsets, len(rows)), self.cells[columns]
        )
        probes = pa.StructArray.from_arrays(
            [self.regions[columns[offsets]], cells], ["region", "cells"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(rows[offsets], np.arange(len(probe_mask) + 1)), probes
        )

    def of_cells(self, cells: np.ndarray) -> "CellSummaries":
        """Return the summaries for `cells`, in the given order."""
        indices = np.asarray(pc.index_in(pa.array(cells), pa.array(self.cells)))
        fields = {
            name: values[indices]
            for name, values in vars(self).items()
            if name != "has_tag"
        }
        return CellSummaries(**fields, has_tag=self.has_tag[:, indices])

    def _extras(self, queries: Batch, tag_weights: Sequence[float]) -> np.ndarray:
        slots = to_tag_matrix(queries, len(tag_weights)) % TAG_SLOTS
        return self.bonuses + sum(
            weight * self.has_tag[slots[:, i]] for i, weight in enumerate(tag_weights)
        )


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert a list column to a matrix of L2-normalized rows. Nulls become zero rows."""
    matrix = np.zeros((len(vectors), dimensions))
    is_valid = np.asarray(vectors.is_valid())
    if dimensions:
        valid_vectors = np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
            -1, dimensions
        )
        matrix[is_valid] = valid_vectors / np.linalg.norm(
            valid_vectors, axis=1, keepdims=True
        )
    return matrix


def find_nearest_centroids(vectors: pa.Array, centroids: np.ndarray) -> pa.Array:
    """Return each vector's nearest centroid index (``centre``) and ``angle`` to it, or -1 and 0 for a null."""
    nearest = np.full(len(vectors), -1, np.int32)
    angles = np.zeros(len(vectors))
    for chunk in iter_row_chunks(len(vectors), max(centroids.shape)):
        matrix = to_unit_matrix(vectors[chunk], centroids.shape[1])
        if len(nonzero_rows := np.flatnonzero(matrix.any(axis=1))):
            cosines = matrix[nonzero_rows] @ centroids.T
            rows = chunk.start + nonzero_rows
            nearest[rows], angles[rows] = cosines.argmax(axis=1), np.arccos(
                cosines.max(axis=1).clip(-1, 1)
            )
    return pa.StructArray.from_arrays([nearest, angles], ["centre", "angle"])


def assign_clusters(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each row's nearest centroid by Euclidean distance."""
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    chunks = iter_row_chunks(len(matrix), len(centroids))
    return np.concatenate(
        [
            (matrix[rows] @ centroids.T - half_squared_norms).argmax(axis=1)
            for rows in chunks
        ]
    )


def sum_by_group(
    matrix: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct group ids, along with the sum and count of each group's rows."""
    group_ids, counts = np.unique(groups, return_counts=True)
    return (
        group_ids,
        np.add.reduceat(
            matrix[np.argsort(groups, kind="stable")], counts.cumsum() - counts
        ),
        counts,
    )


def train_centroids(sample: np.ndarray, max_centroids: int) -> np.ndarray:
    """Train up to `max_centroids` distinct unit centroids with spherical k-means."""
    centroids = np.unique(sample[:max_centroids], axis=0)
    for _ in range(_KMEANS_ITERATIONS if len(sample) else 0):
        _, sums, _ = sum_by_group(sample, assign_clusters(sample, centroids))
        if len(nonzero_sums := sums[sums.any(axis=1)]):
            centroids = np.unique(
                nonzero_sums / np.linalg.norm(nonzero_sums, axis=1, keepdims=True),
                axis=0,
            )
    return centroids


def highest(values: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the top `k` values in each row."""
    mask = np.zeros(values.shape, bool)
    k = min(k, values.shape[1])
    np.put_along_axis(mask, values.argpartition(-k, axis=1)[:, -k:], True, axis=1)
    return mask


def top_k_indices(
    query_ids: np.ndarray, neighbour_ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top `k` scores, breaking ties by lowest neighbour id."""
    order = np.lexsort((neighbour_ids, -scores, query_ids))
    return order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]


def find_best_matches(
    queries: pa.Table,
    points: pa.Table,
    k: int,
    exclude_self: bool,
    tag_weights: Sequence[float],
    dimensions: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` points within its ``cells``, breaking ties by lowest id."""
    points = points.sort_by([("cell", "ascending"), ("id", "ascending")])
    query_ids = np.asarray(queries["id"])
    query_matrix = to_unit_matrix(queries["vector"], dimensions)
    point_ids = np.asarray(points["id"])
    point_matrix = to_unit_matrix(points["vector"], dimensions)
    point_cells = np.asarray(points["cell"])
    bonuses = np.asarray(points["bonus"])
    point_tags = points["tags"].combine_chunks()
    query_tags = to_tag_matrix(queries, len(tag_weights))
    probed_cells = queries["cells"].combine_chunks()
    order = np.argsort(probed_cells.flatten(), kind="stable")
    cells, offsets = np.unique(
        np.asarray(probed_cells.flatten())[order], return_index=True
    )
    query_rows_by_cell = np.split(
        np.asarray(probed_cells.value_parent_indices())[order], offsets[1:]
    )

    top_scores = np.full((len(queries), k), -np.inf)
    candidates = []
    for cell, query_rows in zip(cells, query_rows_by_cell):
        cell_slice = slice(*np.searchsorted(point_cells, [cell, cell + 1]))
        for rows in (
            query_rows[chunk]
            for chunk in iter_row_chunks(
                len(query_rows), cell_slice.stop - cell_slice.start
            )
        ):
            scores = (
                query_matrix[rows] @ point_matrix[cell_slice].T + bonuses[cell_slice]
            )
            for tag_index, weight in enumerate(tag_weights):
                scores += weight * _tag_membership_mask(
                    point_tags[cell_slice], query_tags[rows, tag_index]
                )
            scores = scores.round(DECIMALS)
            if exclude_self:
                scores[query_ids[rows, None] == point_ids[cell_slice]] = -np.inf
            top_scores[rows] = np.partition(
                np.hstack([top_scores[rows], scores]), -k, axis=1
            )[:, -k:]
            row, column = np.nonzero(
                (scores >= top_scores[rows, :1]) & (scores > -np.inf)
            )
            matches = rows[row], point_ids[cell_slice][column], scores[row, column]
            candidates.append(
                _top_k_per_query(*matches, k) if len(row) > k * len(rows) else matches
            )
    if candidates:
        rows, neighbour_ids, scores = map(np.concatenate, zip(*candidates))
        meets_cutoff = scores >= top_scores[rows, 0]
        rows, neighbour_ids, scores = _top_k_per_query(
            rows[meets_cutoff], neighbour_ids[meets_cutoff], scores[meets_cutoff], k
        )
        yield pa.record_batch(
            {
                "query_id": query_ids[rows],
                "neighbor_id": neighbour_ids,
                "similarity": scores,
            }
        )


def iter_row_chunks(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Yield row slices that bound the size of each chunk's matrix product with `num_columns` columns."""
    chunk_size = max(1, _MAX_PRODUCT_CELLS // max(num_columns, 1))
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )


def to_tag_matrix(queries: Batch, num_tags: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(queries["tags"])).reshape(len(queries), num_tags)


def _tag_membership_mask(
    point_tags: pa.ListArray, query_tags: np.ndarray
) -> np.ndarray:
    """Return a mask of whether each query tag appears in each point's tag list."""
    distinct_tags, inverse_indices = np.unique(query_tags, return_inverse=True)
    tag_indices = pc.index_in(point_tags.flatten(), pa.array(distinct_tags))
    mask = np.zeros((len(distinct_tags), len(point_tags)), bool)
    mask[
        tag_indices.drop_null(),
        point_tags.value_parent_indices().filter(tag_indices.is_valid()),
    ] = True
    return mask[inverse_indices]


def _top_k_per_query(
    query_ids: np.ndarray, neighbour_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    top_indices = top_k_indices(query_ids, neighbour_ids, scores, k)
    return query_ids[top_indices], neighbour_ids[top_indices], scores[top_indices]
