"""Harmonic bin packing (Lee and Lee, 1985) of documents into training sequences.

A piece longer than 1/(k + 1) and at most 1/k of the capacity belongs to size class k, and a
sequence of that class holds exactly k pieces. No search or coordination between workers is needed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from edgeloom.llm.tasks import as_binary, sizes_to_bounds
from edgeloom.llm.tokens import POOL_TOKENS, DocumentPool, Tokenizer, pack_pools

MIXED_SIZE_CLASS = 0

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long,"
    " sequence_id long, offset long, size_class int"
)


class Placement(NamedTuple):
    """Each piece's start in the concatenated documents, and its sequence, offset and size class."""

    begin: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    size_class: np.ndarray


def pack_harmonic(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int = 4096,
    classes: int = 12,
    slack: float = 0.05,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Pack documents into sequences, returning one row per piece; each token is in exactly one.

    A piece holds ``length`` token ids from offset ``start`` of document ``doc_id``, which has
    ``doc_tokens`` in total. They are stored in ``ids`` as little-endian 32-bit integers. The piece
    is placed at ``offset`` in ``sequence_id``, which holds at most ``capacity`` ids without gaps.
    See :func:`place` for ``size_class``.

    Every row counts as a document, including duplicates and rows without an id. Each document ends
    with ``end_id``, which is the only token of a null or empty text. Long documents are split, not
    truncated. Other columns are ignored, and empty input gives empty output.
    """
    if capacity < 1 or classes < 2 or not 0 <= slack <= 1:
        raise ValueError("need capacity >= 1, classes >= 2 and 0 <= slack <= 1")

    def pack_pool(pool: DocumentPool) -> dict[str, np.ndarray | pa.Array]:
        pieces = place(pool.bounds, capacity, classes, slack)
        doc_idx = np.searchsorted(pool.bounds, pieces.begin, "right") - 1
        piece_bounds = np.append(pieces.begin, pool.bounds[-1])
        return {
            "doc_id": pool.doc_ids.take(doc_idx),
            "start": pieces.begin - pool.bounds[doc_idx],
            "length": np.diff(piece_bounds),
            "ids": as_binary(pool.ids.astype("<u4", copy=False), piece_bounds).cast(
                pa.binary()
            ),
            "doc_tokens": np.diff(pool.bounds)[doc_idx],
            "sequence_id": pieces.sequence,
            "offset": pieces.offset,
            "size_class": pieces.size_class.astype(np.int32),
        }

    return pack_pools(docs, tokenizer, end_id, pack_pool, _PIECES_SCHEMA, pool_tokens)


def place(bounds: np.ndarray, capacity: int, classes: int, slack: float) -> Placement:
    """Split and pack the non-empty documents delimited by ``bounds``; return pieces in input order.

    If a document would leave more than ``slack`` of its size class's slot empty, a piece that
    exactly fills a slot of the next class is split off, and the same rule applies to the remainder.
    With a slack of 1, only documents longer than the capacity are split to fit a class.

    Pieces of at most ``1 / classes`` of the capacity, and leftovers that do not complete a sequence
    of their class, are concatenated and split at sequence boundaries. Their class is
    ``MIXED_SIZE_CLASS``.
    """
    starts, lengths = _split_into_pieces(bounds, capacity, classes, slack)
    size_class = capacity // lengths
    is_mixed = np.ones(len(starts), bool)
    placements, num_sequences = [], 0
    for k in range(1, classes):
        class_idx = np.flatnonzero(size_class == k)
        bins = class_idx[: len(class_idx) - len(class_idx) % k].reshape(-1, k)
        is_mixed[bins] = False
        offsets = np.cumsum(lengths[bins], axis=1) - lengths[bins]
        sequence_ids = num_sequences + np.arange(bins.size) // k
        placements.append(
            (starts[bins].ravel(), sequence_ids, offsets.ravel(), np.full(bins.size, k))
        )
        num_sequences += len(bins)

    mixed_bounds = sizes_to_bounds(lengths[is_mixed])
    splits = np.union1d(mixed_bounds[:-1], np.arange(0, mixed_bounds[-1], capacity))
    piece_idx = np.searchsorted(mixed_bounds, splits, "right") - 1
    mixed_starts = starts[is_mixed][piece_idx] + splits - mixed_bounds[piece_idx]
    placements.append(
        (
            mixed_starts,
            num_sequences + splits // capacity,
            splits % capacity,
            np.full(len(splits), MIXED_SIZE_CLASS),
        )
    )

    columns = [np.concatenate(column) for column in zip(*placements)]
    order = np.argsort(columns[0])
    return Placement(*(column[order] for column in columns))


def _split_into_pieces(
    bounds: np.ndarray, capacity: int, classes: int, slack: float
) -> tuple[np.ndarray, np.ndarray]:
    """Split documents to fit the size classes, returning the start and length of each piece."""
    split_arrays = [bounds]
    starts, ends = bounds[:-1], bounds[1:]
    while len(starts):
        lengths = ends - starts
        size_class = capacity // lengths
        exceeds_slack = (size_class < classes) & (
            lengths < (1 - slack) * (capacity // np.maximum(size_class, 1))
        )
        head_lengths = capacity // (size_class + 1)
        should_split = (
            ((size_class == 0) | exceeds_slack)
            & (head_lengths > 0)
            & (head_lengths < lengths)
        )
        starts = (starts + head_lengths)[should_split]
        ends = ends[should_split]
        split_arrays.append(starts)
    splits = np.sort(np.concatenate(split_arrays))
    return splits[:-1], np.diff(splits)
