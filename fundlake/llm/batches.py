"""Helpers for running NumPy code over a text column in size-bounded chunks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Small chunks keep intermediate arrays in the CPU cache.
SMALL_CHUNK_BYTES = 1 << 20
# Large chunks amortize work that runs once per distinct word in a chunk.
LARGE_CHUNK_BYTES = 8 << 20


def sanitize_text(text: Column | str = "text") -> Column:
    """Return ``text`` as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_chunks(values: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive chunks of at most ``max_bytes``. An oversized value gets its own chunk."""
    offsets = prefix_sums(pc.binary_length(values).to_numpy())
    start = 0
    while start < len(values):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield values[start:end]
        start = end
        # Arrow's pool retains freed memory that NumPy cannot use and an idle worker does not need.
        if max_bytes >= LARGE_CHUNK_BYTES or end == len(values):
            pa.default_memory_pool().release_unused()


def map_chunks(
    values: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SMALL_CHUNK_BYTES,
) -> Column:
    """Map ``func`` over chunks of a non-null string or binary column, with one result per value."""

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_chunks(batch, max_bytes)]
        )

    return F.arrow_udf(process_batch, return_type)(values)


def broadcast_with_class[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a size-bounded object with its class, so executors need not install this package.

    Python workers reuse the object across tasks, along with any state it has cached.
    """
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: Any

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length ``fields``."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def prefix_sums(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``counts`` with a leading zero."""
    totals = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=totals[1:])
    return totals


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = prefix_sums(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def get_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return each element's segment index, for segments delimited by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a non-null string or binary array."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    binary = values.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of ``values`` into one binary value, preserving dtype and byte order."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(values: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of :func:`to_binary` into its original values and offsets."""
    data, offsets = get_bytes_and_offsets(values)
    return data.view(dtype), offsets // dtype.itemsize
