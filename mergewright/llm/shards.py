"""Run multiple passes over the same documents without shuffling their text.

Documents are written once to shared storage, in *shards* small enough to process in memory. Consecutive
shards form a *volume*, and the table is bucketed by volume to keep files large. A text larger than a shard
is split across several shards (see `long_texts`); only its results are shuffled in order to merge them.

Stages exchange *messages*: a single row that batches all values for one destination, which is much cheaper
than one row per value. A shard sends one message per reducer task, regardless of how many buckets that task
handles, and the message is only exploded into buckets after the shuffle.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    shiftleft,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from mergewright.llm.arrays import (
    Columns,
    to_byte_strings,
    find_equal_runs,
    lengths_to_offsets,
    to_record_batch,
)
from mergewright.llm.frames import (
    ddl_to_arrow_schema,
    columns_except,
    materialize_bucketed,
    ship_library,
    get_bucket_count,
)
from mergewright.llm.long_texts import RangeColumnSpec, SplitRule, merge_piece_results
from mergewright.operators.stacking import union_all
from mergewright.sizing import estimate_size_bytes, get_shuffle_parallelism

# Per-row overhead added to the text size, so that empty documents also count towards the shard size.
_ROW_BYTES = 64

# Target text size per volume, reduced if there would be too few volumes to balance the load across tasks.
_VOLUME_BYTES, _VOLUMES_PER_TASK = 2**27, 16

# The buckets in a message, in the same order as its values, and the start and end offsets of their values.
_BUCKET_INDEX_SCHEMA = "buckets array<long>, bounds array<int>"


@dataclass(frozen=True)
class Shard:
    """The documents of one shard, sorted by id, and the values it received from earlier stages.

    If the shard is a piece of a long text, `own` is the byte range it owns, excluding the overlap margins.
    """

    number: int
    doc_ids: np.ndarray
    has_id: np.ndarray
    texts: pa.ChunkedArray
    received: Columns
    own: tuple[int, int] | None

    @property
    def own_text(self) -> bytes:
        return to_byte_strings(self.texts)[0][slice(*self.own)]


class ShardedDocuments:
    """A materialized copy of `docs` in shards of about `shard_bytes`, regardless of ids and contents.

    `shards_per_volume` defaults to a value derived from the estimated size of `docs`. If the split rule
    `seams` is given, oversized texts are split into pieces, each stored as a shard with a negative number.
    """

    def __init__(
        self,
        docs: DataFrame,
        shard_bytes: int,
        shards_per_volume: int | None = None,
        seams: SplitRule | None = None,
    ):
        spark = self.spark = docs.sparkSession
        ship_library(spark)
        self._columns = docs.columns
        self._table_buckets = get_bucket_count(spark)
        shards_per_volume = shards_per_volume or volume_shards(
            estimate_size_bytes(docs), shard_bytes, self._table_buckets
        )
        self._volume = expr(f"shard - (shard & {2**32 - 1}) % {shards_per_volume}")
        with_size = docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("text").alias("text"),
            struct(*columns_except(docs.columns, ["text"])).alias("others"),
            (coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_BYTES).alias(
                "size"
            ),
        )
        sharded = with_size.withColumns(
            {
                "shard": shiftleft(spark_partition_id().cast("long"), 32)
                + _make_shard_assigner(shard_bytes)("size"),
                "place": monotonically_increasing_id(),
            }
        )
        self._stored = self._store(sharded)
        self._pieces = None
        is_oversized = F.col("size") > shard_bytes + _ROW_BYTES
        total_bytes, has_oversized = self._stored.agg(
            F.sum("size"), bool_or(is_oversized)
        ).first()
        self.total_bytes = total_bytes or 0
        if seams and has_oversized:
            pieces = seams.cut(self._stored.filter(is_oversized), shard_bytes)
            self._pieces = self._store(
                pieces.withColumn("shard", -1 - monotonically_increasing_id())
            )
            self._stored = self._stored.filter(~is_oversized)

    def send(
        self,
        map_fn: Callable[[Shard], Columns],
        fields_ddl: str,
        messages: DataFrame | None = None,
    ) -> DataFrame:
        """Apply `map_fn` to each shard and shuffle its `fields_ddl` output as messages keyed by ``bucket``."""
        output_ddl = f"reducer int, shard long, {_BUCKET_INDEX_SCHEMA}, {_to_array_ddl(fields_ddl)}"
        schema = ddl_to_arrow_schema(output_ddl)
        reducers = get_shuffle_parallelism(self.spark)

        def map_shard(rows: pa.Table) -> pa.Table:
            shard = _build_shard(_extract_documents(rows), rows)
            return pack_for_reducers(map_fn(shard), shard.number, reducers, schema)

        sent = union_all(
            [
                group.applyInArrow(map_shard, output_ddl)
                for group in self._shards(messages, "others")
            ]
        )
        return _explode_buckets(
            sent.repartitionById(reducers, "reducer"),
            StructType.fromDDL(fields_ddl).names,
        )

    def rewrite(
        self,
        rewrite_fn: Callable[[Shard], Columns],
        columns: str,
        messages: DataFrame,
        range_spec: RangeColumnSpec,
    ) -> DataFrame:
        """Return the documents with the ``text`` and `columns` from `rewrite_fn`. Null texts stay null.

        For a piece, `rewrite_fn` must cover only the owned tokens, with ranges relative to the first one.
        """
        output_ddl = f"text string, {columns}"
        schema = ddl_to_arrow_schema(output_ddl)

        def rewrite_shard(rows: pa.Table) -> pa.Table:
            docs = _extract_documents(rows)
            results = pa.table(
                to_record_batch(rewrite_fn(_build_shard(docs, rows)), schema)
            )
            text = pc.if_else(docs["text"].is_valid(), results["text"], None)
            results = results.set_column(0, "text", text).append_column(
                "others", docs["others"]
            )
            if "piece" not in docs.column_names:
                return results
            return results.append_column("place", docs["place"]).append_column(
                "piece", docs["piece"]
            )

        text_schema = StructType.fromDDL(output_ddl).add(self._stored.schema["others"])
        piece_schema = StructType(
            [*text_schema, *StructType.fromDDL("place long, piece int")]
        )
        texts, *pieces = self._shards(messages)
        merged = (
            merge_piece_results(
                group.applyInArrow(rewrite_shard, piece_schema), range_spec
            )
            for group in pieces
        )
        results = union_all([texts.applyInArrow(rewrite_shard, text_schema), *merged])
        new_cols = schema.names[1:]
        with_text = results.withColumn(
            "others", F.col("others").withField("text", F.col("text"))
        )
        return with_text.select(
            *columns_except(self._columns, new_cols, "others"), *new_cols
        )

    def _store(self, sharded: DataFrame) -> DataFrame:
        bucketed = materialize_bucketed(
            sharded.withColumn("stored_volume", self._volume), "stored_volume"
        )
        # Rename the column, because a union loses the partitioning of one still qualified by its table name.
        return bucketed.withColumnRenamed("stored_volume", "volume")

    def _shards(
        self, messages: DataFrame | None, *drop_cols: str
    ) -> Iterator[GroupedData]:
        """Yield the unsplit texts, then any pieces, grouped by shard together with their incoming messages."""
        for docs, shard_filter in (
            (self._stored, "shard >= 0"),
            (self._pieces, "shard < 0"),
        ):
            if docs is None:
                continue
            rows = docs.drop("size", *drop_cols)
            if messages is not None:
                incoming = messages.filter(shard_filter).withColumn(
                    "volume", self._volume
                )
                # Spark unions co-partitioned inputs without an extra shuffle.
                copartitioned = incoming.repartition(self._table_buckets, "volume")
                rows = rows.unionByName(copartitioned, allowMissingColumns=True)
            yield rows.groupBy("volume", "shard")


def volume_shards(corpus_bytes: int, shard_bytes: int, tasks: int) -> int:
    """Return the number of shards to store per volume."""
    return max(
        min(_VOLUME_BYTES, corpus_bytes // (tasks * _VOLUMES_PER_TASK)) // shard_bytes,
        1,
    )


def reduce_buckets(
    messages: DataFrame, reduce_fn: Callable[[Columns], Columns], fields_ddl: str
) -> DataFrame:
    """Apply `reduce_fn` to each bucket and return its `fields_ddl` output as messages keyed by ``shard``."""
    output_ddl = f"shard long, {_to_array_ddl(fields_ddl)}"
    schema = ddl_to_arrow_schema(output_ddl)

    def reduce_bucket(rows: pa.Table) -> pa.Table:
        source_shards = np.repeat(rows["shard"].to_numpy(), rows["values"].to_numpy())
        values = reduce_fn({**_unpack_messages(rows), "shard": source_shards})
        order = np.argsort(values["shard"], kind="stable")
        starts, lengths = find_equal_runs(values["shard"][order])
        payload = {
            name: _to_list_array(pc.take(values[name], order), lengths)
            for name in schema.names[1:]
        }
        return pa.table(
            to_record_batch(
                {"shard": values["shard"][order[starts]], **payload}, schema
            )
        )

    return messages.groupBy("reducer", "bucket").applyInArrow(reduce_bucket, output_ddl)


def pack_for_reducers(
    values: Columns, shard: int, reducers: int, schema: pa.Schema
) -> pa.Table:
    """Pack `values` into at most one message per reducer, assigning buckets to reducers round-robin."""
    order = np.lexsort((values["bucket"], values["bucket"] % reducers))
    bucket_starts, bucket_sizes = find_equal_runs(values["bucket"][order])
    buckets = values["bucket"][order[bucket_starts]]
    reducer_starts, bucket_counts = find_equal_runs(buckets % reducers)
    bucket_ends = (
        bucket_starts
        + bucket_sizes
        - np.repeat(bucket_starts[reducer_starts], bucket_counts)
    )
    lengths = np.diff(bucket_starts[reducer_starts], append=len(order))
    messages = {
        "reducer": buckets[reducer_starts] % reducers,
        "shard": np.full(len(reducer_starts), shard),
        "buckets": _to_list_array(buckets, bucket_counts),
        "bounds": _to_list_array(
            np.insert(bucket_ends, reducer_starts, 0), bucket_counts + 1
        ),
        **{
            name: _to_list_array(pc.take(values[name], order), lengths)
            for name in values
            if name != "bucket"
        },
    }
    return pa.table(to_record_batch(messages, schema))


def _explode_buckets(messages: DataFrame, fields: list[str]) -> DataFrame:
    """Explode each message into one row per ``bucket``, with its ``values`` count and slice of each field."""
    exploded = messages.select("*", posexplode("buckets").alias("number", "bucket"))
    start = F.col("bounds")[F.col("number")]
    size = F.col("bounds")[F.col("number") + 1] - start
    slices = (F.slice(name, start + 1, size).alias(name) for name in fields)
    return exploded.select("reducer", "bucket", "shard", size.alias("values"), *slices)


def _make_shard_assigner(shard_bytes: int) -> Callable:
    """Return a UDF that assigns task-local shard numbers from the cumulative row size."""

    @arrow_udf("long")
    def assign_shards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cumulative_bytes = 0
        for sizes in batches:
            offsets = cumulative_bytes + lengths_to_offsets(sizes.to_numpy())
            cumulative_bytes = offsets[-1]
            yield pa.array(offsets[:-1] // shard_bytes)

    return assign_shards.asNondeterministic()


def _extract_documents(rows: pa.Table) -> pa.Table:
    """Return a shard's document rows, sorted by id. Message rows have a null ``place`` and sort last."""
    order = pc.sort_indices(rows, [("doc_id", "ascending"), ("place", "ascending")])
    return rows.take(order[: len(rows) - rows["place"].null_count])


def _build_shard(docs: pa.Table, rows: pa.Table) -> Shard:
    is_piece = "piece" in docs.column_names
    return Shard(
        number=docs["shard"][0].as_py(),
        doc_ids=docs["doc_id"].fill_null(0).to_numpy(),
        has_id=docs["doc_id"].is_valid().to_numpy(),
        texts=docs["text"],
        received=_unpack_messages(rows),
        own=(
            (docs["own_start"][0].as_py(), docs["own_end"][0].as_py())
            if is_piece
            else None
        ),
    )


def _to_array_ddl(ddl: str) -> str:
    return ", ".join(
        f"{field.name} array<{field.dataType.simpleString()}>"
        for field in StructType.fromDDL(ddl)
    )


def _to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def _unpack_messages(rows: pa.Table) -> Columns:
    """Flatten the messages in `rows` into one array per field: Arrow for binary fields, NumPy otherwise."""
    fields = {
        col.name: pc.list_flatten(rows[col.name])
        for col in rows.schema
        if pa.types.is_list(col.type)
    }
    return {
        name: values if values.type == pa.binary() else values.to_numpy()
        for name, values in fields.items()
    }
