"""Product quantisation (Jegou et al., 2011): compress a vector to a centroid index plus a few bytes.

A unit vector's residual from its centroid is split into short subvectors, and each is replaced by the index
of the nearest of 256 trained codewords. A code is about a thirtieth of the vector's size.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from mergewright.operators.vector_math import (
    DECIMALS,
    iter_row_chunks,
    sum_by_group,
    assign_clusters,
    to_unit_matrix,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GROUP_DIMENSIONS, _PATTERNS = 8, 256
# Maximum sample size and number of k-means iterations for codebook training.
_TRAINING_ROWS, _TRAINING_STEPS = 4096, 4
# Number of points decoded and scored per block.
_BLOCK_ROWS = 1024


@dataclass(frozen=True)
class Quantizer:
    """A product quantizer with unit centroids (`centres`) and one codebook per subvector (`patterns`).

    The codebooks take one kilobyte per dimension.
    """

    centres: np.ndarray
    patterns: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, centroids: np.ndarray) -> "Quantizer":
        """Train the codebooks with k-means. `sample` must contain at least one unit vector."""
        centroids = centroids.astype(np.float32)
        sample = sample[-_TRAINING_ROWS:].astype(np.float32)
        codebooks = []
        for subvectors in _split_into_subvectors(
            sample - centroids[assign_clusters(sample, centroids)]
        ):
            distinct = np.unique(subvectors, axis=0)
            codebook = np.resize(
                np.random.default_rng(0).permutation(distinct),
                (_PATTERNS, GROUP_DIMENSIONS),
            )
            for _ in range(_TRAINING_STEPS):
                cluster_ids, sums, counts = sum_by_group(
                    subvectors, assign_clusters(subvectors, codebook)
                )
                codebook[cluster_ids] = sums / counts[:, None]
            codebooks.append(codebook)
        return cls(centroids, np.stack(codebooks))

    def encode(self, vectors: pa.Array) -> pa.Array:
        """Encode each vector as one binary value holding its centroid index and codeword indices."""
        unit_vectors = to_unit_matrix(vectors, self.centres.shape[1]).astype(np.float32)
        codes = np.zeros(len(unit_vectors), self._layout())
        codes["centre"] = assign_clusters(unit_vectors, self.centres)
        for subspace, subvectors in enumerate(
            _split_into_subvectors(unit_vectors - self.centres[codes["centre"]])
        ):
            codes["patterns"][:, subspace] = assign_clusters(
                subvectors, self.patterns[subspace]
            )
        return pa.array([code.tobytes() for code in codes], pa.binary())

    def decode(self, codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Reconstruct approximations of the original unit vectors from their codes."""
        codes = np.frombuffer(b"".join(codes.to_pylist()), self._layout())
        residuals = self.patterns[np.arange(len(self.patterns)), codes["patterns"]]
        dimensions = self.centres.shape[1]
        padded_dimensions = len(self.patterns) * GROUP_DIMENSIONS
        vectors = (
            self.centres[codes["centre"]]
            + residuals.reshape(len(codes), padded_dimensions)[:, :dimensions]
        )
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-30)

    def _layout(self) -> np.dtype:
        return np.dtype([("centre", "<u2"), ("patterns", "u1", (len(self.patterns),))])


class TopKAccumulator:
    """Tracks the `size` highest-scoring candidate ids for each of `count` queries."""

    def __init__(self, count: int, size: int):
        self._scores = np.full((count, size), -np.inf)
        self._ids = np.zeros((count, size), np.int64)

    def offer(
        self, query_indices: np.ndarray | slice, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        size = self._ids.shape[1]
        ids = np.hstack([self._ids[query_indices], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self._scores[query_indices], scores])
        top_indices = scores.argpartition(-size, axis=1)[:, -size:]
        self._scores[query_indices], self._ids[query_indices] = (
            np.take_along_axis(values, top_indices, 1) for values in (scores, ids)
        )

    def matches(self, query_ids: np.ndarray) -> pa.RecordBatch:
        is_match = self._scores > -np.inf
        columns = (
            query_ids[np.nonzero(is_match)[0]],
            self._ids[is_match],
            self._scores[is_match],
        )
        return pa.record_batch(
            list(columns), names=["query_id", "neighbor_id", "similarity"]
        )


def compute_cosine_similarities(
    queries: np.ndarray,
    query_ids: np.ndarray,
    points: np.ndarray,
    point_ids: np.ndarray,
) -> np.ndarray:
    """Return pairwise dot products of unit vectors, with self-matches set to negative infinity."""
    return np.where(query_ids[:, None] == point_ids, -np.inf, queries @ points.T)


def find_quantized_matches(
    queries: pa.Table, points: pa.Table, quantizer: Quantizer, size: int
) -> pa.RecordBatch:
    """Return each query's `size` nearest neighbours by quantized similarity, excluding self-matches.

    A query is only compared with the blocks of points whose cell range includes any of its ``cells``.
    """
    points = points.sort_by([("cell", "ascending"), ("id", "ascending")])
    query_ids = np.asarray(queries["id"])
    query_matrix = quantizer.decode(queries["code"])
    top_k = TopKAccumulator(len(queries), size)
    probed_cells = queries["cells"].combine_chunks()
    cells = np.asarray(probed_cells.flatten())
    query_indices = np.asarray(probed_cells.value_parent_indices())
    for start in range(0, len(points), _BLOCK_ROWS):
        block = points[start : start + _BLOCK_ROWS]
        ids = np.asarray(block["id"])
        decoded = quantizer.decode(block["code"])
        query_rows = np.unique(
            query_indices[
                (cells >= block["cell"][0].as_py())
                & (cells <= block["cell"][-1].as_py())
            ]
        )
        for rows in (
            query_rows[chunk]
            for chunk in iter_row_chunks(len(query_rows), _BLOCK_ROWS + size)
        ):
            top_k.offer(
                rows,
                ids,
                compute_cosine_similarities(
                    query_matrix[rows], query_ids[rows], decoded, ids
                ),
            )
    return top_k.matches(query_ids)


def rescore_candidates(
    queries: pa.Table, points: pa.Table, dimensions: int
) -> Iterator[pa.RecordBatch]:
    """Compute the exact cosine similarity between each query and the candidates listed by id in ``wanted``."""
    candidate_ids = queries["wanted"].combine_chunks()
    query_indices = np.asarray(candidate_ids.value_parent_indices())
    point_indices = np.asarray(pc.index_in(candidate_ids.flatten(), points["id"]))
    query_ids = np.asarray(queries["id"])
    query_matrix = to_unit_matrix(queries["vector"], dimensions)
    point_ids = np.asarray(points["id"])
    point_matrix = to_unit_matrix(points["vector"], dimensions)
    for chunk in iter_row_chunks(len(query_indices), dimensions):
        query_rows = query_indices[chunk]
        point_rows = point_indices[chunk]
        similarity = np.einsum(
            "ij,ij->i", query_matrix[query_rows], point_matrix[point_rows]
        ).round(DECIMALS)
        yield pa.record_batch(
            {
                "query_id": query_ids[query_rows],
                "neighbor_id": point_ids[point_rows],
                "similarity": similarity,
            }
        )


def _split_into_subvectors(matrix: np.ndarray) -> np.ndarray:
    """Split the matrix into groups of `GROUP_DIMENSIONS` columns, zero-padding the last group."""
    padded = np.pad(matrix, [(0, 0), (0, -matrix.shape[1] % GROUP_DIMENSIONS)])
    return np.ascontiguousarray(
        padded.reshape(len(matrix), -1, GROUP_DIMENSIONS).swapaxes(0, 1)
    )
