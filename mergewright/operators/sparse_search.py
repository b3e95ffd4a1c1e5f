"""Nearest-neighbour search for high-dimensional sparse vectors, such as bag-of-words features.

These vectors do not cluster, so a query would have to probe nearly every region of `VectorCells`. This module
uses an inverted index with one posting list per dimension instead (prefix filtering, Bayardo et al., 2007).
A vector is indexed under its rarest dimensions until only a low-weight *tail* remains, and is compared with
the other vectors in those posting lists. It is shuffled in sparse form, once per posting list unless that
list spans multiple tiles.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, count_if, explode, expr, lit

from mergewright.operators.ordering import top_per_group
from mergewright.operators.sparse_math import (
    Entries,
    find_sparse_matches,
    to_sparse_batch,
)
from mergewright.operators.vector_cells import select_top_k_matches
from mergewright.operators.vector_math import MATCH_SCHEMA
from mergewright.sizing import get_shuffle_parallelism
from mergewright.sources.literals import create_small_dataframe
from mergewright.workspace import materialize, materialize_with_count

# Approximate maximum number of non-zero entries on each side of a tile.
TILE_ENTRIES = 2**21


class SparseVectorIndex:
    """Index for a k-nearest-neighbour self-join over materialized `rows` of ``id``, ``slots`` and ``values``."""

    def __init__(self, points: DataFrame, k: int, dimensions: int):
        self.k, self.dimensions = k, dimensions
        schema = f"id bigint, slots array<int>, values {points.schema['vector'].dataType.simpleString()}"
        sparse_df = points.select("id", "vector").mapInArrow(
            lambda batches: (to_sparse_batch(batch, dimensions) for batch in batches),
            schema,
        )
        direction_hash = expr(
            "xxhash64(slots, transform(values, x -> float(x / abs(values[0]))))"
        )
        sparse_df, row_count = materialize_with_count(
            sparse_df.withColumn("direction", direction_hash)
        )
        # Ties are broken by lowest id, so only the first k + 1 points with the same direction can be neighbours.
        candidates_df = top_per_group(
            sparse_df.select("id", "direction"), ["direction"], ["id"], k + 1
        )
        flags_df = candidates_df.select("id", lit(True).alias("is_point")).distinct()
        flagged_df = sparse_df.drop("direction").join(
            flags_df.hint("merge"), "id", "left"
        )
        self.rows = materialize(flagged_df.fillna(False, ["is_point"]))

        slot_counts = (
            self.rows.select(explode("slots").alias("slot"))
            .groupBy("slot")
            .count()
            .toArrow()
        )
        self.holders = np.zeros(dimensions, np.int64)
        self.holders[slot_counts["slot"].to_numpy()] = slot_counts["count"].to_numpy()
        self.tile_rows = max(
            TILE_ENTRIES // max(int(self.holders.sum()) // row_count, 32), 1
        )

    def tail_allowed(self, sample: DataFrame, target_recall: float) -> float:
        """Return the largest tail weight that achieves `target_recall` on a `sample` of rows."""
        k = self.k
        dimensions = self.dimensions
        sample = sample.toArrow()
        sample_broadcast = self.rows.sparkSession.sparkContext.broadcast(sample)

        def find_exact_matches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from find_sparse_matches(
                    sample_broadcast.value, batch.sort_by("id"), k, dimensions
                )

        # At most k rows per sampled query. Neighbours with no overlap are arbitrary, so they are excluded.
        ground_truth = select_top_k_matches(
            self.rows.filter("is_point").mapInArrow(find_exact_matches, MATCH_SCHEMA), k
        )
        ground_truth = ground_truth.filter("similarity > 0").selectExpr(
            "query_id", "neighbor_id AS id"
        )
        ground_truth = self.rows.join(broadcast(ground_truth), "id").toArrow()
        if not len(ground_truth):
            return 0.0
        sides = Entries.of(
            sample.take(pc.index_in(ground_truth["query_id"], sample["id"]))
        ), Entries.of(ground_truth)
        _, query_idx, neighbor_idx = np.intersect1d(
            *(side.rows * dimensions + side.slots for side in sides),
            return_indices=True,
        )
        min_tails = np.minimum(
            sides[0].tails(self.holders)[query_idx],
            sides[1].tails(self.holders)[neighbor_idx],
        )
        tail_limits = np.zeros(len(ground_truth))
        np.maximum.at(tail_limits, sides[0].rows[query_idx], min_tails)
        return float(np.quantile(tail_limits, 1 - target_recall, method="lower"))

    def tiles(self, tail: float) -> DataFrame:
        """Replicate each row to its tiles within each ``slot``'s posting list.

        ``asks`` marks the row as a query in that ``tile``, and ``answers`` marks it as a candidate neighbour.
        """
        slot_frequencies = self.holders

        def assign_posting_lists(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                entries = Entries.of(batch)
                prefix_idx = np.flatnonzero(entries.tails(slot_frequencies) >= tail)
                offsets = np.searchsorted(prefix_idx, entries.starts)
                yield batch.append_column(
                    "lists",
                    pa.ListArray.from_arrays(offsets, entries.slots[prefix_idx]),
                )

        postings_df = self.rows.mapInArrow(
            assign_posting_lists, f"{self.rows.schema.toDDL()}, lists array<int>"
        )
        postings_df = postings_df.select(
            *self.rows.columns, explode("lists").alias("slot")
        )
        # Safe to collect: one row per dimension.
        list_sizes = (
            postings_df.groupBy("slot").agg(count("*"), count_if("is_point")).collect()
        )
        grid_shapes = [
            (slot, *(size // self.tile_rows + 1 for size in sizes))
            for slot, *sizes in list_sizes
        ]
        grid_df = create_small_dataframe(
            self.rows.sparkSession, grid_shapes, "slot int, rows int, columns int"
        )
        assigned_df = postings_df.join(broadcast(grid_df), "slot").selectExpr(
            "*", "pmod(hash(id), rows) AS row", "pmod(hash(id), columns) AS column"
        )
        row_tiles = "sequence(row * columns, row * columns + columns - 1)"
        column_tiles = (
            "IF(is_point, sequence(column, rows * columns - 1, columns), array())"
        )
        return assigned_df.withColumn(
            "tile", explode(expr(f"array_union({row_tiles}, {column_tiles})"))
        ).selectExpr(
            "slot",
            "tile",
            "id",
            "slots",
            "`values`",
            "tile DIV columns = row AS asks",
            "is_point AND tile % columns = column AS answers",
        )

    def search(self, tail: float) -> DataFrame:
        """Return each row's `k` nearest neighbours in its posting lists, padding short lists with the lowest ids."""
        k, dimensions = self.k, self.dimensions
        fallback = (
            self.rows.orderBy("id")
            .limit(k + 1)
            .select("id", "slots", "values")
            .toArrow()
        )

        def match_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tile = pa.Table.from_batches(batches).sort_by("id")
            vectors = tile.select(fallback.column_names)
            queries = vectors.filter(tile["asks"])
            points = vectors.filter(tile["answers"])
            if len(points) <= k:
                padding = fallback.filter(
                    pc.invert(pc.is_in(fallback["id"], points["id"].combine_chunks()))
                )
                points = pa.concat_tables(
                    [points, padding.cast(points.schema)]
                ).sort_by("id")
            if len(queries):
                yield from find_sparse_matches(queries, points, k, dimensions)

        tiles_df = self.tiles(tail).repartition(
            4 * get_shuffle_parallelism(self.rows.sparkSession), "slot", "tile"
        )
        matches_df = tiles_df.groupBy("slot", "tile").applyInArrow(
            match_tile, MATCH_SCHEMA
        )
        # Deduplicate: a pair is matched once per shared posting list, always with the same similarity.
        return select_top_k_matches(matches_df.repartition("query_id").distinct(), k)
