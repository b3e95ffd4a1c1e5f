"""Exact top-k search over `VectorCells`, with shuffle and file sizes that grow at most linearly with the input.

Even after pruning, a query may need a fixed fraction of all regions, and shuffling it to each of them would
cost O(queries * points). Instead, the points are written once, in tile-sized blocks. Each task holds one block
of queries in memory and streams through one partition of the point blocks (a *lane*). As a query's k-th best
score rises, more of the remaining points are pruned.
"""

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, pmod, spark_partition_id

from mergewright.operators.standings import (
    SCORED_COLUMNS,
    TopKMatches,
    serialize_table,
    deserialize_batch,
)
from mergewright.operators.vector_cells import VectorCells, select_top_k_matches
from mergewright.operators.vector_math import CellSummaries
from mergewright.sources.literals import create_small_dataframe
from mergewright.workspace import new_folder

# Query blocks are sized so that each retains at most about this many matches in total.
MAX_MATCHES_PER_BLOCK = 2**19
# Each lane emits k matches per query, so extra lanes are used only when blocks of `_FEW_QUERIES` queries would
# leave cores idle.
_FEWEST_LANES, _FEW_QUERIES = 2, 256


def scan_cells(
    cells: VectorCells,
    queries: DataFrame,
    k: int,
    *,
    exclude_self: bool,
    tag_weights: Sequence[float],
    carried: Sequence[str],
) -> DataFrame:
    """Return each query's top `k` points, with the columns of `TopKMatches.matches` and a ``position``."""
    spark = queries.sparkSession
    schema = ", ".join(
        [
            SCORED_COLUMNS,
            *(cells.points.select(name).schema.toDDL() for name in carried),
        ]
    )
    if not len(cells.summaries.cells) or not (num_queries := queries.count()):
        return select_top_k_matches(create_small_dataframe(spark, [], schema), k)
    num_cores = spark.sparkContext.defaultParallelism
    block_rows = min(cells.tile_rows, ceil(MAX_MATCHES_PER_BLOCK / k))
    num_blocks = max(
        ceil(num_queries / block_rows), min(num_cores, ceil(num_queries / _FEW_QUERIES))
    )
    # Broadcast only plain arrays, since this package may not be installed on the executors.
    broadcast_summaries = spark.sparkContext.broadcast(vars(cells.summaries))

    def serialize_queries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            yield pa.record_batch(
                {"queries": serialize_table(pa.Table.from_batches(batches))}
            )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = CellSummaries(**broadcast_summaries.value)
        top_k_by_block = {}
        for batch in batches:
            for block_id, query_block, point_block in zip(
                batch["block"].to_pylist(), batch["queries"], batch["points"]
            ):
                if block_id not in top_k_by_block:
                    top_k_by_block[block_id] = TopKMatches(
                        deserialize_batch(query_block),
                        summaries,
                        k,
                        exclude_self,
                        tag_weights,
                    )
                top_k_by_block[block_id].offer(deserialize_batch(point_block), carried)
        for top_k in top_k_by_block.values():
            yield from top_k.matches()

    # Queries with the same tags share most of their work, so co-locate them in one block.
    query_blocks = queries.select("id", "vector", "tags").repartitionByRange(
        num_blocks, "tags", "id"
    )
    query_blocks = query_blocks.mapInArrow(
        serialize_queries, "queries binary"
    ).withColumn("block", spark_partition_id())
    point_blocks = _serialize_point_blocks(cells, carried).coalesce(
        max(num_cores // num_blocks, _FEWEST_LANES)
    )
    # The hint forces a Cartesian product of the existing partitions, so the join needs no broadcast or shuffle.
    block_pairs = point_blocks.crossJoin(query_blocks.hint("shuffle_replicate_nl"))
    return select_top_k_matches(
        block_pairs.mapInArrow(scan_partition, schema).repartition("query_id"), k
    )


def _serialize_point_blocks(cells: VectorCells, carried: Sequence[str]) -> DataFrame:
    """Serialize each region into one binary ``points`` value, or several if it exceeds the tile size."""
    spark = cells.points.sparkSession
    summaries = cells.summaries
    blocks_per_region = np.ceil(
        np.bincount(summaries.regions, summaries.sizes) / cells.tile_rows
    ).astype(int)
    cell_lookup = np.column_stack(
        [summaries.cells, summaries.regions, blocks_per_region[summaries.regions]]
    )
    cell_lookup = create_small_dataframe(
        spark, map(tuple, cell_lookup.tolist()), "cell int, region int, pieces int"
    )
    point_columns = ["id", "vector", "tags", "bonus", "cell", *carried]

    def serialize_points(points: pa.Table) -> pa.Table:
        return pa.table(
            {"points": serialize_table(points.select(point_columns).sort_by("cell"))}
        )

    salted_points = cells.points.join(broadcast(cell_lookup), "cell").withColumn(
        "piece", pmod(F.hash("id"), "pieces")
    )
    blocks = salted_points.groupBy("region", "piece").applyInArrow(
        serialize_points, "points binary"
    )
    # Parquet reads and writes rows in batches, so write one block per file to hold only one in memory at a time.
    path = new_folder(spark, "step")
    blocks.write.option("maxRecordsPerFile", 1).parquet(path)
    return spark.read.schema(blocks.schema).parquet(path)
