"""NumPy helpers for Arrow batches: size-bounded slicing and vectorized ragged array operations.

A ragged array is flat values plus *offsets*: the start of each row, followed by the total length.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20

Transform = Callable[[pa.RecordBatch], Sequence]


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_slices(
    df: DataFrame,
    transform: Transform,
    schema: str,
    by: str = "text",
    keep: Sequence[str] = (),
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``transform`` to slices of about ``size`` bytes or elements of the column ``by``.

    ``transform`` must return one array per column of ``schema``. If it returns one row per input
    row, ``keep`` can name input columns to prepend to the output. Rows are never split.
    """
    output_schema = arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slice_ids = lengths_to_offsets(_row_sizes(batch[by]))[:-1] // size
            slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
            for start, end in pairwise([*slice_starts, len(batch)]):
                chunk = batch.slice(start, end - start)
                columns = pa.record_batch(
                    list(transform(chunk)), schema=output_schema
                ).columns
                passthrough = [chunk[name] for name in keep]
                yield pa.record_batch(
                    passthrough + columns, names=[*keep, *output_schema.names]
                )

    fields = [df.schema[name] for name in keep] + StructType.fromDDL(schema).fields
    return df.mapInArrow(transform_batches, StructType(fields))


def _row_sizes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        column = pc.list_value_length(column)
    elif not pa.types.is_integer(column.type):
        column = pc.binary_length(column)
    return column.fill_null(0).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def positions_to_rows(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row index of each position in the flat values."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` into one array."""
    offsets = lengths_to_offsets(ends - starts)
    return np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row. Returns sorted rows, starts and ends."""
    if not len(rows):
        return rows, starts, ends
    order = np.lexsort((starts, rows))
    rows = rows[order]
    starts = starts[order]
    ends = ends[order]
    row_shift = np.cumsum(np.diff(rows, prepend=rows[0]) != 0) * (int(ends.max()) + 1)
    running_max_end = np.maximum.accumulate(ends + row_shift)
    group_starts = np.flatnonzero(
        np.append(True, (starts + row_shift)[1:] > running_max_end[:-1])
    )
    return (
        rows[group_starts],
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
    )


def uncovered_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of size ``length`` that is True outside the given sorted, disjoint spans."""
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [length]]
    )
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string array that has no nulls."""
    strings = strings.cast(pa.large_binary())
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array that shares memory with ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract each span of ``data`` as a binary string."""
    return from_bytes(
        data[concat_ranges(starts, ends)], lengths_to_offsets(ends - starts)
    )


def to_lists(rows: np.ndarray, num_lists: int, **fields) -> pa.Array:
    """Build ``num_lists`` lists of structs, assigned by the ascending list indices in ``rows``."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(num_lists + 1)), structs
    )


def from_lists(lists: pa.Array, *fields: str) -> list[np.ndarray]:
    """Flatten lists into row indices, followed by the elements or their named struct ``fields``."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    elements = lists.flatten()
    values = [elements.field(name) for name in fields] or [elements]
    rows = np.repeat(np.arange(len(lists)), lengths)
    return [rows, *(column.to_numpy(zero_copy_only=False) for column in values)]
