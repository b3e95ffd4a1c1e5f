"""Exact top-k inner product search over a forest of M-trees stored as a DataFrame of pages.

Vectors are clustered into regions, and each region is sharded into trees according to its size. A query
first searches one tree in its most promising region. The k-th score from that tree is a lower bound used
for pruning: the query is then routed only to regions whose covering radius allows a score at least as high.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    inline,
    isnotnull,
    least,
    lit,
    log,
    pmod,
    struct,
    when,
    xxhash64,
)

from mergewright.llm.arrays import Columns, to_record_batch, to_struct_lists
from mergewright.llm.frames import ddl_to_arrow_schema, map_batches
from mergewright.llm.m_tree import NO_SCORE, MTree, Page, Search
from mergewright.llm.regions import Regions, choose_centres, nearest_centres
from mergewright.llm.vectors import (
    checked_score,
    quantize_embedding,
    is_finite,
    l2_norms,
    to_matrix,
    padded_width,
)
from mergewright.operators.ordering import with_row_number, top_per_group
from mergewright.operators.skew import salted_join
from mergewright.sizing import get_shuffle_parallelism
from mergewright.workspace import materialize, materialize_with_metrics

_PAGE_SCHEMA = (
    "region long, tree long, page int, longest_squared double, is_leaf boolean, targets array<long>, "
    "vectors array<long>, parent_distances array<double>, radii array<double>"
)
_VECTOR_SCHEMA = "vec_id long, vector array<long>"
_HIT_SCHEMA = "query_id long, vec_id long, score long"
# Vectors whose norms differ by more than about this factor are assigned to different regions.
_MAGNITUDE_RATIO = 4096.0
# Maximum dimensions of a cluster centre (the rest are zero), and minimum sampled vectors per centre.
_CENTRE_DIMENSIONS, _SAMPLED_PER_CENTRE = 2048, 4
_ROUTING_BATCH_SIZE = 1024


def find_nearest_neighbours(
    embeddings: DataFrame, is_query: Column, k: int, *, scale: int = 256
) -> DataFrame:
    """Return the top `k` neighbours of each row matching `is_query`, excluding the row itself.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the inner product
    of two ``embedding`` vectors over their shared dimensions, after quantizing each component to
    floor(`scale` * component). Ties are broken by the lower ``vec_id``.

    Rows with a null id or a null or non-finite vector are dropped, and empty input gives empty output. All
    remaining rows are treated as separate records, regardless of vector length or duplicate ids. Other
    columns are ignored. Raises an error if a returned score overflows a bigint.
    """
    valid_df = embeddings.filter(isnotnull("vec_id") & is_finite("embedding")).select(
        col("vec_id").cast("long").alias("id"),
        quantize_embedding("embedding", scale).alias("vector"),
        is_query.alias("asks"),
    )
    # Use the row number in id order as a surrogate key: it is unique and preserves the tie-break order.
    vectors = with_row_number(materialize(valid_df), ["id"], "vec_id")
    hits = (
        VectorIndex.build(vectors)
        .search(vectors.filter("asks"), k)
        .withColumnsRenamed({"query_id": "query", "vec_id": "hit"})
    )
    id_lookup = vectors.select("vec_id", "id")
    resolved_hits = salted_join(
        materialize(hits), id_lookup.toDF("hit", "vec_id"), ["hit"], spread_by=["query"]
    )
    return resolved_hits.join(id_lookup.toDF("query", "query_id"), "query").select(
        "query_id", "rank", "vec_id", "score"
    )


@dataclass(frozen=True)
class VectorIndex:
    """An M-tree index stored as `pages`. Each vector is in one tree of about `tree_values` components."""

    pages: DataFrame
    regions: Broadcast[Regions]
    tree_values: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        tree_values: int = 2**20,
        page_size: int = 256,
        sample_size: int = 4096,
    ) -> "VectorIndex":
        """Index each ``vector`` by its unique ``vec_id``, fitting cluster centres on `sample_size` vectors.

        A tree zero-pads its vectors to a common width and prunes poorly if one is far longer than the rest.
        Each cluster therefore has one region per width and magnitude bucket, regardless of its vector count.
        """
        if page_size < 2:
            raise ValueError("a page needs room for two entries")
        spark = vectors.sparkSession
        schema = ddl_to_arrow_schema(_PAGE_SCHEMA)
        vectors, metrics = materialize_with_metrics(
            vectors.select("vec_id", "vector"), values=F.sum(padded_width("vector"))
        )
        num_centres = min(
            (metrics["values"] or 1) / tree_values, sample_size / _SAMPLED_PER_CENTRE
        )
        centres = _fit_centres(vectors, ceil(num_centres), sample_size)
        bucket_columns = {
            "width": padded_width("vector"),
            "magnitude": floor(log(_MAGNITUDE_RATIO, col("length") + 1)),
        }
        clustered_df = materialize(
            _assign_nearest_centre(vectors, centres).withColumns(bucket_columns)
        )
        region_keys = [*bucket_columns, "centre"]
        regions = clustered_df.groupBy(*region_keys).agg(
            F.max("distance").alias("radius"),
            F.max("length").alias("longest"),
            count("*").alias("members"),
            least(count("*"), F.ceil(F.sum("width") / tree_values)).alias("trees"),
        )
        regions = regions.toArrow().sort_by(
            [(name, "ascending") for name in region_keys]
        )
        region_lookup = spark.createDataFrame(
            regions.append_column("region", pa.array(np.arange(len(regions))))
        )
        sharded_df = clustered_df.join(broadcast(region_lookup), region_keys).select(
            "vec_id", "vector", "region", _assign_tree().alias("tree")
        )

        def build_tree_pages(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("vec_id")
            tree = MTree.build(
                rows["vec_id"].to_numpy(), to_matrix(rows["vector"]), page_size
            )
            tree_metadata = {name: rows[name][0].as_py() for name in ("region", "tree")}
            tree_metadata["longest_squared"] = tree.longest_squared
            pages = [
                vars(page)
                | tree_metadata
                | {"page": page_index, "vectors": page.vectors.ravel()}
                for page_index, page in enumerate(tree.pages)
            ]
            return pa.Table.from_pylist(pages, schema)

        pages = materialize(
            sharded_df.groupBy("region", "tree").applyInArrow(
                build_tree_pages, _PAGE_SCHEMA
            )
        )
        routing_table = Regions(
            centres,
            **{name: regions[name].to_numpy() for name in regions.column_names[2:]},
        )
        return cls(pages, spark.sparkContext.broadcast(routing_table), tree_values)

    def search(
        self, queries: DataFrame, k: int, *, block_size: int = 4096
    ) -> DataFrame:
        """Return the top `k` hits per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        Queries have the same schema as the indexed rows. Ties are broken by the lower id, self-matches are
        excluded, and vectors of different sizes are scored over their shared dimensions. Each unit of work
        searches one tree for a block of about `block_size` queries.
        """
        queries = queries.select("vec_id", "vector").filter(
            lit(len(self.regions.value.trees) > 0)
        )
        first_visits = materialize(self._first_visits(queries, k))
        first_hits = materialize(
            self._visit(first_visits.withColumn("floor", lit(NO_SCORE)), k, block_size)
        )
        lower_bounds = first_hits.groupBy(col("query_id").alias("vec_id")).agg(
            when(count("*") == k, F.min("score")).alias("floor")
        )
        bounded_visits = first_visits.join(lower_bounds, "vec_id", "left")
        remaining_visits = self.further_visits(
            bounded_visits.withColumn("floor", coalesce("floor", lit(NO_SCORE)))
        )
        hits = first_hits.unionByName(self._visit(remaining_visits, k, block_size))
        top_hits = top_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
        return top_hits.select(
            "query_id", col("position").alias("rank"), "vec_id", checked_score("score")
        )

    def further_visits(self, visits: DataFrame) -> DataFrame:
        """Route each query to every unvisited ``region`` and ``tree`` that could score at least ``floor``."""
        regions_broadcast = self.regions
        visit_schema = f"{_VECTOR_SCHEMA}, floor long, region long, tree long"
        visit_columns = ddl_to_arrow_schema(visit_schema).names

        def route_batch(batch: pa.RecordBatch) -> Columns:
            regions = regions_broadcast.value
            vectors = batch["vector"]
            matrix = to_matrix(vectors, regions.centres.shape[1])
            lower_bounds = batch["floor"].to_numpy()
            query_indices, region_ids = regions.can_reach(
                matrix, l2_norms(vectors), lower_bounds
            ).nonzero()
            candidates = to_struct_lists(
                query_indices,
                len(batch),
                region=region_ids,
                trees=regions.trees[region_ids],
            )
            return {name: batch[name] for name in visit_columns} | {
                "onward": candidates
            }

        routed_df = map_batches(
            visits.select(*visit_columns),
            route_batch,
            f"{visit_schema}, onward array<struct<region: long, trees: long>>",
            slice_rows=_ROUTING_BATCH_SIZE,
        )
        return (
            materialize(routed_df)
            .select(
                "vec_id",
                "vector",
                "floor",
                struct("region", "tree").alias("done"),
                inline("onward"),
            )
            .withColumn("tree", expr("explode(sequence(0L, trees - 1))"))
            .filter(struct("region", "tree") != col("done"))
            .drop("done")
        )

    def _first_visits(self, queries: DataFrame, k: int) -> DataFrame:
        """Route each query to one ``tree`` among the ``trees`` of its most promising ``region``."""
        regions_broadcast = self.regions

        def route_batch(batch: pa.RecordBatch) -> Columns:
            regions = regions_broadcast.value
            vectors = batch["vector"]
            best_regions = regions.most_promising(
                to_matrix(vectors, regions.centres.shape[1]), k
            )
            assignments = {"region": best_regions, "trees": regions.trees[best_regions]}
            return {"vec_id": batch["vec_id"], "vector": vectors, **assignments}

        output_schema = f"{_VECTOR_SCHEMA}, region long, trees long"
        routed_df = map_batches(
            queries, route_batch, output_schema, slice_rows=_ROUTING_BATCH_SIZE
        )
        return routed_df.withColumn("tree", _assign_tree())

    def _visit(self, visits: DataFrame, k: int, block_size: int) -> DataFrame:
        """Return each query's top hits in every tree it visits. Unvisited regions are not shuffled."""
        schema = ddl_to_arrow_schema(_HIT_SCHEMA)
        tree_values = self.tree_values

        def search_tree(pages: pa.Table, query_block: pa.Table) -> pa.Table:
            if not (len(pages) and len(query_block)):
                return schema.empty_table()
            tree, hits = _deserialize_tree(pages), []
            dimensions = tree.pages[0].vectors.shape[1]
            for batch in query_block.to_batches(max(1, tree_values // dimensions)):
                query_ids = batch["vec_id"].to_numpy()
                queries = to_matrix(batch["vector"], dimensions)
                query_indices, hit_ids, scores = Search(
                    tree, queries, query_ids, k, batch["floor"].to_numpy()
                ).results()
                hits.append(
                    to_record_batch(
                        {
                            "query_id": query_ids[query_indices],
                            "vec_id": hit_ids,
                            "score": scores,
                        },
                        schema,
                    )
                )
            return pa.Table.from_batches(hits)

        visit_counts = visits.groupBy("region", "trees", "tree").count()
        block_counts, metrics = materialize_with_metrics(
            visit_counts.groupBy("region", "trees").agg(
                F.ceil(F.max("count") / block_size).alias("blocks")
            ),
            searches=F.sum(col("trees") * col("blocks")),
        )
        block_counts = broadcast(
            block_counts.drop("trees")
        )  # At most one row per region.
        pages = self.pages.join(block_counts, "region").selectExpr(
            *self.pages.columns, "explode(sequence(0L, blocks - 1)) AS block"
        )
        # This hash must be independent of the one that assigned the query to its first tree.
        query_blocks = visits.join(block_counts, "region").selectExpr(
            "region",
            "tree",
            "vec_id",
            "vector",
            "floor",
            "pmod(xxhash64(vec_id, tree), blocks) AS block",
        )
        # Searches are expensive for their input size, so set the partition count to prevent AQE coalescing.
        num_partitions = min(
            2 * (metrics["searches"] or 1), get_shuffle_parallelism(visits.sparkSession)
        )
        keys = ("region", "tree", "block")
        left, right = (
            df.repartition(num_partitions, *keys).groupBy(*keys)
            for df in (pages, query_blocks)
        )
        return left.cogroup(right).applyInArrow(search_tree, _HIT_SCHEMA)


def _assign_tree() -> Column:
    """Hash the id to one of the region's ``trees``, so that duplicate vectors do not cause skew."""
    return pmod(xxhash64("vec_id"), col("trees"))


def _fit_centres(vectors: DataFrame, num_centres: int, sample_size: int) -> np.ndarray:
    truncated_df = vectors.withColumn(
        "vector", F.slice("vector", 1, _CENTRE_DIMENSIONS)
    )
    sample = (
        truncated_df.orderBy(xxhash64("vec_id")).limit(sample_size).toArrow()["vector"]
    )
    return (
        choose_centres(to_matrix(sample), num_centres)
        if len(sample)
        else np.zeros((1, 1))
    )


def _assign_nearest_centre(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add each vector's L2 norm (``length``), nearest ``centre`` and ``distance`` to that centre."""
    centres_broadcast = vectors.sparkSession.sparkContext.broadcast(centres)

    def assign_batch(batch: pa.RecordBatch) -> Columns:
        matrix = to_matrix(batch["vector"], centres_broadcast.value.shape[1])
        norms = l2_norms(batch["vector"])
        centre_ids, distances = nearest_centres(matrix, norms, centres_broadcast.value)
        assignments = {"length": norms, "centre": centre_ids, "distance": distances}
        return {"vec_id": batch["vec_id"], "vector": batch["vector"], **assignments}

    output_schema = f"{_VECTOR_SCHEMA}, length double, centre long, distance double"
    return map_batches(
        vectors, assign_batch, output_schema, slice_rows=_ROUTING_BATCH_SIZE
    )


def _deserialize_tree(rows: pa.Table) -> MTree:
    rows = rows.sort_by("page")
    columns = (
        rows[name].to_numpy()
        for name in ("is_leaf", "targets", "vectors", "parent_distances", "radii")
    )
    pages = [
        Page(
            is_leaf, targets, vectors.reshape(len(targets), -1), parent_distances, radii
        )
        for is_leaf, targets, vectors, parent_distances, radii in zip(*columns)
    ]
    return MTree(pages, rows["longest_squared"][0].as_py())
