"""Vectorized Arrow and NumPy conversions and array helpers for use inside Spark tasks."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Columns = Mapping[str, pa.Array | np.ndarray | Sequence]

# 2**64 divided by the golden ratio: an odd multiplier that mixes low bits into high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def cast_column(field: pa.Field) -> pa.Array:
        values = columns[field.name]
        if not isinstance(values, pa.Array):
            return pa.array(values, field.type)
        # Spark strings may contain invalid UTF-8.
        return values.cast(options=pc.CastOptions(field.type, allow_invalid_utf8=True))

    return pa.record_batch([cast_column(field) for field in schema], schema=schema)


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of at most `max_bytes` bytes. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_byte_strings(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return [
        text or b""
        for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]


def to_strings(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode each text, treating null as empty. Invalid UTF-8 becomes the replacement character."""
    return [text.decode(errors="replace") for text in to_byte_strings(texts)]


def to_buffer_and_offsets(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts into one buffer and return it with their boundary offsets."""
    parts = to_byte_strings(texts)
    return b"".join(parts), lengths_to_offsets([len(part) for part in parts])


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the bytes between consecutive `offsets`, without copying `data`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_struct_lists(
    row_indices: np.ndarray, count: int, **fields: np.ndarray
) -> pa.Array:
    """Group structs into `count` per-row lists. `row_indices` gives each struct's row and must be sorted."""
    offsets = np.searchsorted(row_indices, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields.values(), list(fields))
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `lengths` with a leading 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_segment_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment, delimited by `offsets`, that contains each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every start and length into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and wherever any column differs from the previous row."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(changes(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit values."""
    values = values * GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    return values
