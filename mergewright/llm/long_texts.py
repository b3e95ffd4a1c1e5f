"""Split texts that are too long for a single task into pieces, and merge the per-piece results.

Each token is owned by exactly one piece. A piece also overlaps its neighbours by a *margin* of tokens on
each side, so it contains every window that covers one of its owned tokens. Pieces keep their document's
id, so pieces of the same document are not deduplicated against each other.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    flatten,
    get,
    sort_array,
    struct,
    transform,
    zip_with,
)
from pyspark.sql.types import LongType, StructType

from mergewright.llm.arrays import to_record_batch
from mergewright.llm.frames import ddl_to_arrow_schema

_PIECE_SCHEMA = (
    "doc_id long, place long, piece int, text string, own_start int, own_end int"
)


@dataclass(frozen=True)
class SplitRule:
    """Rule for splitting a text into overlapping pieces with margins of at least `margin` tokens.

    `skip` takes a text, a byte offset and a token count. It returns a valid split offset at least that many
    tokens ahead, or the end of the text if there is none.
    """

    skip: Callable[[memoryview, int, int], int]
    margin: int

    def limits(
        self, text: memoryview, piece_bytes: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the byte offsets of each piece as (start, owned start, owned end, end)."""
        start = own_start = 0
        while own_start < len(text):
            next_start = self.skip(text, own_start + piece_bytes, 0)
            own_end = self.skip(text, next_start, self.margin)
            yield start, own_start, own_end, self.skip(text, own_end, self.margin)
            start, own_start = next_start, own_end

    def cut(self, docs: DataFrame, piece_bytes: int) -> DataFrame:
        """Split non-empty texts into rows numbered by ``piece``. Only the first piece keeps ``others``."""
        schema = ddl_to_arrow_schema(_PIECE_SCHEMA)

        def split_document(doc: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            text = memoryview(doc["text"][0].as_buffer()).cast("B")
            for index, (start, own_start, own_end, end) in enumerate(
                self.limits(text, piece_bytes)
            ):
                piece = {
                    "doc_id": doc["doc_id"],
                    "place": doc["place"],
                    "piece": [index],
                    "text": pa.array([bytes(text[start:end])]),
                    "own_start": [own_start - start],
                    "own_end": [own_end - start],
                }
                others = doc["others"].take(
                    pa.array([None if index else 0], pa.int32())
                )
                yield to_record_batch(piece, schema).append_column("others", others)

        def split_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    yield from split_document(batch.slice(row, 1))

        return docs.mapInArrow(
            split_batches, StructType.fromDDL(_PIECE_SCHEMA).add(docs.schema["others"])
        )


@dataclass(frozen=True)
class RangeColumnSpec:
    """Names a result `column` of token ranges and the `length` column holding the text's token count.

    A range is merged with the previous one if it starts `overlap` tokens before that range ends and both
    have equal values for the fields listed in `alike`.
    """

    column: str
    length: str
    overlap: int = 0
    alike: tuple[str, ...] = ()

    def shifted(self) -> Column:
        """Convert a piece's ranges to offsets relative to the start of its document."""
        offset = F.sum(self.length).over(
            Window.partitionBy("place").orderBy("piece")
        ) - col(self.length)

        def add_offset(span: Column) -> Column:
            return span.withField("start", span["start"] + offset).withField(
                "end", span["end"] + offset
            )

        return transform(self.column, add_offset)

    def merged(self) -> Column:
        """Return a document's ranges, merging those that were split at a piece boundary."""

        def continues_previous(index: Column) -> Column:
            previous = get(self.column, index - 1)
            current = get(self.column, index)
            previous_end = struct(
                previous["end"] - self.overlap, *(previous[name] for name in self.alike)
            )
            return previous_end == struct(
                current["start"], *(current[name] for name in self.alike)
            )

        run_starts = F.filter(self.column, lambda _, index: ~continues_previous(index))
        run_ends = F.filter(
            self.column, lambda _, index: ~continues_previous(index + 1)
        )
        return zip_with(
            run_starts,
            run_ends,
            lambda first, last: first.withField("end", last["end"]),
        )


def merge_piece_results(results: DataFrame, range_spec: RangeColumnSpec) -> DataFrame:
    """Aggregate piece `results` to one row per document: sum counts, and concatenate texts and ranges."""

    def aggregate_column(name: str) -> Column:
        if name == "others":
            return F.first(name, ignorenulls=True)
        if name == range_spec.column:
            return flatten(sort_array(collect_list(struct("piece", name)))[name])
        if results.schema[name].dataType == LongType():
            return F.sum(name)
        return expr(f"listagg({name}) WITHIN GROUP (ORDER BY piece)")

    value_columns = [name for name in results.columns if name not in ("place", "piece")]
    shifted = results.withColumn(range_spec.column, range_spec.shifted())
    aggregated = shifted.groupBy("place").agg(
        *(aggregate_column(name).alias(name) for name in value_columns)
    )
    return aggregated.withColumn(range_spec.column, range_spec.merged()).drop("place")
