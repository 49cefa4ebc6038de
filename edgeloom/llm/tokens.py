"""Tokenize text inside Spark tasks using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8, spark_partition_id

from edgeloom.llm.tasks import (
    as_binary,
    as_bytes,
    sizes_to_bounds,
    add_to_worker_pythonpath,
    iter_text_chunks,
)
from edgeloom.plans.sizing import estimated_bytes

CACHE_BYTES = 48 * 2**20
POOL_TOKENS = 4 * 2**20
MIN_PARTITION_BYTES = 2**21
TEXTS_PER_CALL = 256

# Normalizer and pre-tokenizer configs, as serialized in tokenizer files, for byte-level BPE and
# lowercased BPE with end-of-word suffixes. Neither produces tokens that span a boundary returned by
# `_find_word_boundaries`.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LOCAL_PIPELINES = (
    (None, {**_BYTE_LEVEL, "use_regex": True}),
    (
        {
            "type": "Sequence",
            "normalizers": [
                {"type": "NFC"},
                {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
                {"type": "Lowercase"},
            ],
        },
        {
            "type": "Sequence",
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {"Regex": _WORD_PATTERN},
                    "behavior": "Removed",
                    "invert": True,
                },
                {**_BYTE_LEVEL, "use_regex": False},
            ],
        },
    ),
)


@dataclass(frozen=True)
class Tokenizer:
    """The contents of a tokenizer file, serialized to the executors with the job.

    If ``specials_as_text`` is set, special tokens in the input are encoded as ordinary text.
    """

    definition: str = field(repr=False)
    specials_as_text: bool = True

    @classmethod
    def load(
        cls, name: str, folder: str | None = None, specials_as_text: bool = True
    ) -> Tokenizer:
        """Load the tokenizer file ``name`` from ``folder``, which defaults to ``TOKENIZER_DIR``."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        return cls(path.read_text(encoding="utf-8"), specials_as_text)

    def largest_id(self) -> int:
        """Return the largest token id in the vocabulary."""
        return max(tokenizers.Tokenizer.from_str(self.definition).get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts yield no tokens."""
        return _get_encoder(self).encode(texts)


class DocumentPool(NamedTuple):
    """Documents packed together. The tokens of document i are ``ids[bounds[i]:bounds[i + 1]]``."""

    doc_ids: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def sanitize_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8("text")


def pack_pools(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    pack_fn: Callable[[DocumentPool], dict[str, np.ndarray | pa.Array]],
    schema: str,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Tokenize ``docs``, append ``end_id`` to each, and return the columns built by ``pack_fn``.

    No shuffle is needed: each task sorts its own rows, so retries are deterministic, and packs them
    in pools of about ``pool_tokens``. ``pack_fn`` numbers ``sequence_id`` from 0, and this function
    makes the ids globally unique. Very small partitions are coalesced because each partition ends
    with a partially filled sequence.
    """
    add_to_worker_pythonpath(docs.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = 0
        for partition_id, pool in _iter_pools(batches, tokenizer, end_id, pool_tokens):
            columns = pack_fn(pool)
            sequence_ids = columns["sequence_id"] + next_sequence_id
            next_sequence_id = int(sequence_ids.max()) + 1
            yield pa.record_batch(
                columns | {"sequence_id": sequence_ids + (partition_id << 32)}
            )
        pa.default_memory_pool().release_unused()

    texts = docs.select(
        col("doc_id").cast("bigint"), sanitize_utf8_text().alias("text")
    )
    max_partitions = min(estimated_bytes(texts) // MIN_PARTITION_BYTES + 1, 2**31 - 1)
    sorted_df = texts.coalesce(max_partitions).sortWithinPartitions("doc_id", "text")
    return sorted_df.withColumn("part", spark_partition_id()).mapInArrow(
        pack_partition, schema
    )


def _iter_pools(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Tokenizer,
    end_id: int,
    pool_tokens: int,
) -> Iterator[tuple[int, DocumentPool]]:
    """Yield ``(partition_id, pool)`` for each document pool in the partition."""
    doc_ids, token_ids, lengths = [], [], []

    def flush() -> DocumentPool:
        pool = DocumentPool(
            pa.concat_arrays(doc_ids),
            np.concatenate(token_ids),
            sizes_to_bounds(np.hstack(lengths)),
        )
        for buffer in (doc_ids, token_ids, lengths):
            buffer.clear()
        return pool

    for batch in filter(len, batches):
        partition_id = batch["part"][0].as_py()
        for chunk in iter_text_chunks(batch["text"], pool_tokens):
            encoded, bounds = tokenizer.encode(batch["text"][chunk])
            doc_ids.append(pa.concat_arrays([batch["doc_id"][chunk]]))
            token_ids.append(np.insert(encoded, bounds[1:], end_id))
            lengths.append(np.diff(bounds) + 1)
            if sum(map(len, token_ids)) >= pool_tokens:
                yield partition_id, flush()
    if token_ids:
        yield partition_id, flush()


@lru_cache(maxsize=1)
def _get_encoder(tokenizer: Tokenizer) -> _Encoder:
    """Return the worker process's shared encoder, so its word cache is reused across tasks."""
    return _Encoder(tokenizer)


class _Encoder:
    """Encodes with a per-word cache when that yields identical ids; otherwise encodes full texts."""

    _LISTS = pa.large_list(pa.uint32())

    def __init__(self, tokenizer: Tokenizer):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(tokenizer.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = tokenizer.specials_as_text
        self._by_words = _is_word_local(json.loads(tokenizer.definition))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = as_bytes(texts)
        if self._by_words:
            word_bounds = _find_word_boundaries(data, bounds)
            words = as_binary(data, word_bounds).dictionary_encode()
            id_lists = self._recall(words.dictionary).take(words.indices)
            offsets = id_lists.offsets.to_numpy()[np.searchsorted(word_bounds, bounds)]
        else:
            id_lists = self._encode_each(as_binary(data, bounds))
            offsets = id_lists.offsets.to_numpy()
        return id_lists.values.to_numpy(), offsets

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], self._LISTS
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of the distinct ``words``, encoding only the cache misses."""
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        # Probe the input words with the cache, not the reverse, to build the smaller hash table.
        matches = pc.index_in(self._words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        self._words, self._ids = (
            pa.concat_arrays([self._words, new_words]),
            pa.concat_arrays([self._ids, self._encode_each(new_words)]),
        )
        return self._ids.take(cache_idx)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        strings = texts.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        id_lists = [pa.array([], self._LISTS)]
        for start in range(0, len(strings), TEXTS_PER_CALL):
            batch = strings[start : start + TEXTS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists.append(
                pa.array([encoding.ids for encoding in encodings], self._LISTS)
            )
        return pa.concat_arrays(id_lists)


def _find_word_boundaries(data: bytes, bounds: np.ndarray) -> np.ndarray:
    """Return the distinct ``bounds`` plus the offsets of ASCII word boundaries between them."""
    codes = np.frombuffer(data, np.uint8)
    is_space = codes == ord(" ")
    is_letter = (codes | 32) - ord("a") < 26
    is_visible = codes - ord("!") <= ord("~") - ord("!")
    is_boundary = np.zeros(len(codes) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_space | (codes == ord("\n")))[1:]
    is_boundary[1:-1] |= (
        is_letter[:-1] & ((codes == ord(".")) | (codes == ord(",")))[1:]
    )
    is_boundary[:-2] |= is_space[:-1] & is_letter[1:]
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


def _is_word_local(definition: dict) -> bool:
    """Return whether splitting at :func:`_find_word_boundaries` leaves the token ids unchanged."""

    def is_split_safe(token: dict) -> bool:
        content = token["content"].encode()
        is_unsplit = (
            len(_find_word_boundaries(content, np.array([0, len(content)]))) == 2
        )
        is_plain = not (token["single_word"] or token["lstrip"] or token["rstrip"])
        return (
            is_unsplit
            and is_plain
            and token["content"].isascii()
            and content.split() == [content]
        )

    return (
        (definition["normalizer"], definition["pre_tokenizer"]) in _WORD_LOCAL_PIPELINES
        and not definition["model"].get("dropout")
        and all(map(is_split_safe, definition["added_tokens"]))
    )
