"""Training-ready token matrices, packed with best-fit decreasing (Ding et al., 2024).

Only documents longer than the context length are split, and no tokens are dropped. Each sequence
includes the attention metadata for packed documents: cumulative segment lengths and position ids
that reset at each segment.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from edgeloom.llm.tasks import as_binary, as_bytes, sizes_to_bounds, concat_ranges
from edgeloom.llm.tokens import POOL_TOKENS, DocumentPool, Tokenizer, pack_pools

_SEQUENCES_SCHEMA = (
    "sequence_id long, item_bytes int, input_ids binary, position_ids binary,"
    " cu_seqlens array<int>, doc_ids array<long>, doc_starts array<long>"
)


class TokenBatch(NamedTuple):
    """A training batch. ``cu_seqlens`` holds offsets into the flat matrix, padding included."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: np.ndarray
    n_tokens: np.ndarray


class FreeSpaceTree:
    """Index of open bins by free space, backed by a range-maximum segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def add(self, bin_id: int, free_space: int) -> None:
        """Register bin ``bin_id`` with ``free_space`` remaining."""
        self._bins[free_space].append(bin_id)
        self._set(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` and return its id and free space, if any bin fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._set(free_space, 0)
        return bin_id, free_space

    def _set(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node //= 2


def best_fit_decreasing(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id and offset. All ``lengths`` must be from 1 to ``capacity``."""
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    tree, num_bins = FreeSpaceTree(capacity), 0
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        bin_id, free_space = tree.take_tightest(lengths[item]) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        bins[item], offsets[item] = bin_id, capacity - free_space
        tree.add(bin_id, free_space - lengths[item])
    return bins, offsets


def pack_best_fit(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    context: int = 2048,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Pack ``docs`` into sequences of ``context`` tokens and return one row per sequence.

    ``input_ids`` and ``position_ids`` are little-endian unsigned integers of ``item_bytes`` each:
    two if all values fit, otherwise four. Segment i spans ``cu_seqlens[i]`` to
    ``cu_seqlens[i + 1]`` and starts at token offset ``doc_starts[i]`` of document ``doc_ids[i]``.
    The remainder is padded with ``end_id``. Positions reset to 0 at the start of each segment and
    of the padding.

    Every input row is treated as a document, including duplicates and rows with a null id. Each
    document ends with ``end_id``, so a null or empty text yields only that token. Long documents
    are split without dropping tokens. Other columns are ignored, and empty input yields no rows.
    """
    if context < 1:
        raise ValueError("a sequence holds at least one token")
    dtype = np.dtype(
        "<u2" if max(tokenizer.largest_id(), end_id, context - 1) < 2**16 else "<u4"
    )

    def pack_pool(pool: DocumentPool) -> dict[str, np.ndarray | pa.Array]:
        return _build_sequence_columns(pool, context, end_id, dtype)

    return pack_pools(
        docs, tokenizer, end_id, pack_pool, _SEQUENCES_SCHEMA, pool_tokens
    )


def write_matrices(sequences: DataFrame, path: str) -> DataFrame:
    """Write the output of :func:`pack_best_fit` as Parquet to a new ``path`` and read it back.

    Spark only commits files from successful tasks, so a lost executor leaves no partial output.
    """
    # Sequences are almost always unique, so dictionary encoding would only waste memory.
    sequences.write.option("parquet.enable.dictionary", "false").parquet(path)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path)


def read_matrices(file: str | BinaryIO, batch_size: int = 64) -> Iterator[TokenBatch]:
    """Read one Parquet file in batches of ``batch_size`` sequences. Does not require Spark."""
    for batch in pq.ParquetFile(file).iter_batches(batch_size):
        dtype = f"<u{batch['item_bytes'][0].as_py()}"
        input_ids, position_ids = (
            np.frombuffer(as_bytes(batch[name])[0], dtype).reshape(len(batch), -1)
            for name in ("input_ids", "position_ids")
        )
        cu_seqlens = np.append(
            np.flatnonzero(position_ids == 0), input_ids.size
        ).astype(np.int32)
        n_tokens = np.array([ends[-1] for ends in batch["cu_seqlens"].to_pylist()])
        yield TokenBatch(input_ids, position_ids, cu_seqlens, n_tokens)


def _build_sequence_columns(
    pool: DocumentPool, context: int, pad_id: int, dtype: np.dtype
) -> dict:
    doc_lengths = np.diff(pool.bounds)
    segment_counts = -(-doc_lengths // context)
    doc_idx = np.repeat(np.arange(len(segment_counts)), segment_counts)
    starts = concat_ranges(np.zeros_like(segment_counts), segment_counts) * context
    lengths = np.minimum(doc_lengths[doc_idx] - starts, context)
    rows, offsets = best_fit_decreasing(lengths.tolist(), context)
    order = np.lexsort((offsets, rows))
    doc_idx, starts, lengths, rows, offsets = (
        arr[order] for arr in (doc_idx, starts, lengths, rows, offsets)
    )

    input_ids = np.full((rows[-1] + 1, context), pad_id, dtype)
    position_ids = np.empty_like(input_ids)
    position_range = np.arange(context, dtype=dtype)
    for pool_offset, size, row, offset in zip(
        pool.bounds[doc_idx] + starts, lengths, rows, offsets
    ):
        input_ids[row, offset : offset + size] = pool.ids[
            pool_offset : pool_offset + size
        ]
        position_ids[row, offset : offset + size] = position_range[:size]
    row_bounds = sizes_to_bounds(np.bincount(rows))
    ends = offsets + lengths
    for row, end in enumerate(ends[row_bounds[1:] - 1]):
        position_ids[row, end:] = position_range[: context - end]

    row_idx = np.arange(len(input_ids) + 1)
    cu_seqlens = np.insert(ends, row_bounds[:-1], 0).astype(np.int32)
    return {
        "sequence_id": row_idx[:-1],
        "item_bytes": np.full(len(input_ids), dtype.itemsize, np.int32),
        "input_ids": as_binary(input_ids.ravel(), row_idx * context).cast(pa.binary()),
        "position_ids": as_binary(position_ids.ravel(), row_idx * context).cast(
            pa.binary()
        ),
        "cu_seqlens": pa.ListArray.from_arrays(row_bounds + row_idx, cu_seqlens),
        "doc_ids": pa.ListArray.from_arrays(row_bounds, pool.doc_ids.take(doc_idx)),
        "doc_starts": pa.ListArray.from_arrays(row_bounds, starts),
    }
