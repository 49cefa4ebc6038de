"""Helpers for running NumPy code on Arrow batches in Spark tasks, in size-bounded text chunks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from edgeloom.plans.sessions import add_to_worker_pythonpath

TEXT_CHUNK_BYTES = 4 * 2**20


def working_name(label: str) -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{label}_{uuid.uuid4().int}"


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = TEXT_CHUNK_BYTES
) -> Iterator[slice]:
    """Split ``texts`` into one or more slices of at most ``chunk_bytes`` plus one whole text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    split_points = (
        np.flatnonzero(np.diff(sizes_to_bounds(sizes)[:-1] // chunk_bytes)) + 1
    )
    return map(slice, [0, *split_points], [*split_points, len(texts)])


def map_texts(
    spark: SparkSession,
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``func`` to ``text`` chunk by chunk, as an Arrow UDF returning ``return_type``.

    Only the text column is serialized to Python; the other columns stay in the JVM.
    """
    add_to_worker_pythonpath(spark)

    def apply(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_text_chunks(texts)]
        )
        pa.default_memory_pool().release_unused()
        return values

    # Mark as nondeterministic so Spark does not duplicate the UDF call in filters on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(text)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with these ``sizes``, then the final end."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1`` for each start and size."""
    offsets = sizes_to_bounds(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def as_binary(values: np.ndarray | bytes, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap ``values`` as an Arrow binary array split at ``offsets``, measured in elements."""
    byte_offsets = np.asarray(offsets, np.int64) * getattr(values, "itemsize", 1)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def as_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array; nulls become empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return b"", np.zeros(1, np.int64)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]
