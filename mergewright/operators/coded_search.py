"""Nearest-neighbour search over `VectorCells` that shuffles quantized codes instead of wide vectors.

Only a query's code is sent to the regions it probes, which produces a shortlist of candidates. Its full vector
is then sent just to the tiles that hold those candidates, for exact reranking.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, inline, struct

from mergewright.operators.vector_cells import (
    CellSelector,
    BatchMatcher,
    VectorCells,
    select_top_k_matches,
)
from mergewright.operators.vector_codes import (
    Quantizer,
    find_quantized_matches,
    rescore_candidates,
)
from mergewright.operators.vector_math import MATCH_SCHEMA, iter_row_chunks
from mergewright.workspace import materialize


class QuantizedCells:
    """The points of `cells` as ``id``, ``cell`` and ``code``, encoded by a `quantizer` fitted to their sample."""

    def __init__(self, cells: VectorCells):
        self.cells = cells
        self.quantizer = Quantizer.fit(cells.sample, cells.centres)
        # Broadcast only plain arrays, since this package may not be installed on the executors.
        self.shared = cells.points.sparkSession.sparkContext.broadcast(
            vars(self.quantizer)
        )
        self.points = materialize(
            self._with_code(cells.points).select("id", "cell", "code")
        )

    def search(
        self, queries: DataFrame, selector: CellSelector, k: int, num_candidates: int
    ) -> DataFrame:
        """Return each query's `k` nearest neighbours, excluding itself.

        Only the `num_candidates` best quantized matches in the cells chosen by `selector` are reranked.
        """
        return select_top_k_matches(
            self._rerank(queries, self._shortlist(queries, selector, num_candidates)), k
        )

    def visits(self, queries: DataFrame, selector: CellSelector) -> DataFrame:
        """Return each query's ``id`` and ``code`` once per probed ``region``, with the ``cells`` to search."""
        return self.cells.plan_visits(self._with_code(queries), selector, "code")

    def _meet(
        self, probes: DataFrame, points: DataFrame, matcher: BatchMatcher, schema: str
    ) -> DataFrame:
        return self.cells.meet(probes, points, matcher, schema)

    def _shortlist(
        self, queries: DataFrame, selector: CellSelector, num_candidates: int
    ) -> DataFrame:
        """Return the candidate point ids (``wanted``) per query ``id``, ``region`` and tile ``column``."""
        broadcast_quantizer = self.shared

        def match_tile(
            tile_queries: pa.Table, points: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            matches = find_quantized_matches(
                tile_queries,
                points,
                Quantizer(**broadcast_quantizer.value),
                num_candidates,
            )
            for name in ("region", "column"):
                matches = matches.append_column(
                    name,
                    pa.array(np.full(len(matches), points[name][0].as_py(), np.int32)),
                )
            yield matches

        probes = self.visits(queries, selector)
        matches = self._meet(
            probes, self.points, match_tile, f"{MATCH_SCHEMA}, region int, column int"
        )
        candidates_by_tile = select_top_k_matches(matches, num_candidates).groupBy(
            col("query_id").alias("id"), "region", "column"
        )
        return candidates_by_tile.agg(collect_list("neighbor_id").alias("wanted"))

    def _rerank(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        dimensions = self.quantizer.centres.shape[1]
        candidates_by_query = candidates.groupBy("id").agg(
            collect_list(struct("region", "column", "wanted")).alias("homes")
        )
        routed_queries = materialize(
            queries.select("id", "vector").join(candidates_by_query, "id")
        )
        return self._meet(
            routed_queries.select("id", "vector", inline("homes")),
            self.cells.points.select("id", "cell", "vector"),
            lambda tile_queries, points: rescore_candidates(
                tile_queries, points, dimensions
            ),
            MATCH_SCHEMA,
        )

    def _with_code(self, df: DataFrame) -> DataFrame:
        broadcast_quantizer = self.shared

        @arrow_udf("binary")
        def encode_vectors(vectors: pa.Array) -> pa.Array:
            quantizer = Quantizer(**broadcast_quantizer.value)
            chunks = iter_row_chunks(len(vectors), quantizer.centres.shape[1])
            return pa.concat_arrays(
                [quantizer.encode(vectors[chunk]) for chunk in chunks]
            )

        return df.withColumn("code", encode_vectors("vector"))
