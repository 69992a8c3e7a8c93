"""Utilities for processing Arrow batches in size-bounded slices within Spark tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

WHITESPACE = b" \t\n\v\f\r"
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    By default, a batch of texts can reach 64 MB and is copied several times. This setting does not
    affect results.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "4m")


def sliced_udf(
    func: Callable[..., pa.Array], return_type: str, slice_size: int = 2**20
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to size-bounded slices of each batch.

    Each slice holds about `slice_size` bytes or list elements of the first argument. Spark sizes
    batches by row count, which is a poor proxy for the memory usage of text.
    """

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            is_list = pa.types.is_nested(columns[0].type)
            sizes = (pc.list_value_length if is_list else pc.binary_length)(columns[0])
            for row_slice in slice_by_size(sizes.fill_null(0).to_numpy(), slice_size):
                yield func(*(column[row_slice] for column in columns))

    # Mark as nondeterministic so Spark does not re-evaluate the UDF for each filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into slices of total size at most `limit`, excluding each slice's first item."""
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(sizes)])
        if start < end
    ]


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by `key` to about `target_rows` rows without splitting a key group."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        group_starts = run_starts(pending[key].to_numpy())
        start = 0
        for end in group_starts[
            np.diff(group_starts // target_rows, prepend=0) > 0
        ].tolist():
            yield pending[start:end]
            start = end
        pending = pending[start:]
    if pending is not None and len(pending):
        yield pending


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    return np.repeat(starts - lengths_to_offsets(lengths)[:-1], lengths) + np.arange(
        lengths.sum()
    )


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` marking positions covered by any of the half-open ranges."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:size], dtype=np.int32) > 0


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first appearance."""
    values = pa.array(values) if isinstance(values, np.ndarray) else values
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, num_lists: int
) -> pa.Array:
    """Group `values` into `num_lists` lists by `parent_indices`, which must be sorted ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def byte_lookup_table(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry lookup table that is true for the given bytes."""
    return np.isin(np.arange(256), list(byte_values))


class ByteRuns(NamedTuple):
    """Maximal runs of selected bytes in a batch of texts, such as words or lines."""

    values: pa.Array
    starts: np.ndarray
    lengths: np.ndarray
    text_no: np.ndarray


def find_runs(data: np.ndarray, offsets: np.ndarray, mask: np.ndarray) -> ByteRuns:
    """Find runs of bytes selected by `mask` in flattened texts, splitting at text boundaries."""
    starts, ends = run_bounds(mask, offsets)
    lengths = ends - starts
    text_no = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
    )
    return ByteRuns(
        binary_array(data[mask], lengths_to_offsets(lengths)), starts, lengths, text_no
    )


def run_bounds(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of runs of true values, split at `boundaries`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )
