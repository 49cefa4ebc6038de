"""Exact counts of all frequent phrases (n-grams), computed from one sorted stream of word windows.

Each word in the corpus starts one window of consecutive words. A phrase's count is the number of
windows that have it as a prefix, and sorting makes windows with a common prefix adjacent (Berberich
and Bedathur, 2013). One range-partitioned sort therefore counts phrases of all lengths, and a very
common phrase is spread over several tasks instead of causing skew. Windows are shuffled in sorted
bundles, which compress well and are split only at partition boundaries.

A window is truncated before the first word or bigram known to be infrequent. A first pass finds
these by counting hashes. Hash collisions can only cause false positives (an infrequent item treated
as frequent), which make a window longer than necessary but do not affect the counts.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from edgeloom.llm.tasks import (
    as_binary,
    as_bytes,
    add_to_worker_pythonpath,
    iter_text_chunks,
)
from edgeloom.llm.words import split_words
from edgeloom.plans.sizing import MAX_STEP_PARTITIONS, parallelism, width_for
from edgeloom.plans.storage import materialize, tidy

# Phrases never span a phrase delimiter; word delimiters separate the words within a phrase.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_DELIMITERS = b" \t"

# Maximum size of the frequent-slot bitmap, which is all that is collected and broadcast.
LARGEST_FILTER_BITS = 2**28
COUNTERS_PER_BUCKET = 2**22
TEXT_BYTES_PER_BUCKET = 16 * 2**20
WINDOW_BYTES = 256
# Buffer size for the map-side combine of identical windows across a task's chunks.
COMBINE_BUFFER_BYTES = 32 * 2**20
WINDOWS_PER_BUNDLE = 512
WINDOWS_PER_BATCH = 2**16

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_MIXER = np.uint64(0x9E3779B97F4A7C15)
_BUNDLE_SCHEMA = "windows binary, counts binary"
_IS_PHRASE_DELIMITER = bytes(code in PHRASE_DELIMITERS for code in range(256))


class _TokenizedChunk(NamedTuple):
    """A chunk's words and their groups; ``goes_on`` is false for the last word of a phrase."""

    groups: pa.DictionaryArray
    words: pa.DictionaryArray
    goes_on: np.ndarray

    def slots(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash each unigram and each bigram, with its group, into one of ``count`` slots."""
        unigrams = _hash_words(self.groups) * _MIXER ^ _hash_words(self.words)
        bigrams = unigrams * _MIXER + np.roll(unigrams, -1)
        return tuple(
            ((hashes >> 16) % count).astype(np.int64) for hashes in (unigrams, bigrams)
        )


@tidy
def count_phrases(texts: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """Return ``(path, count)`` for the phrases that occur at least ``min_count`` times.

    ``texts`` has the columns ``(group, text)``, and ``group`` must not be null. A path is the group
    followed by up to ``max_words`` ASCII-lowercased words. A path with no words holds the group's
    total word count. Occurrences may overlap.
    """
    spark = texts.sparkSession
    add_to_worker_pythonpath(spark)
    # A URL-encoded group has no spaces, so it can be used as the first token of a window.
    texts = texts.selectExpr(
        "url_encode(`group`) AS `group`", "make_valid_utf8(text) AS text"
    )
    total_bytes = texts.agg(expr("sum(octet_length(text))")).first()[0] or 1
    num_slots = COUNTERS_PER_BUCKET * min(
        math.ceil(total_bytes / TEXT_BYTES_PER_BUCKET), MAX_STEP_PARTITIONS
    )
    num_bits = min(LARGEST_FILTER_BITS, 64 * math.ceil(total_bytes / min_count / 16))
    bitmap = spark.sparkContext.broadcast(
        _build_frequent_slot_bitmap(texts, num_slots, num_bits, min_count)
    )

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _tokenize_batches(batches):
            bit_indices = (slot % num_bits for slot in chunk.slots(num_slots))
            unigram_mask, bigram_mask = (
                bitmap.value[i >> 6] >> (i & 63) & 1 == 1 for i in bit_indices
            )
            yield from _count_windows(
                chunk, unigram_mask, bigram_mask & chunk.goes_on, max_words
            )

    def count_prefixes(bundles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _count_frequent_prefixes(_merge_bundles(bundles), min_count)

    bundled = materialize(
        texts.mapInArrow(
            lambda batches: map(
                _bundle_windows, _combine_window_counts(generate_windows(batches))
            ),
            f"sample binary, {_BUNDLE_SCHEMA}",
        ),
        windows=expr("coalesce(sum(length(counts) DIV 8), 0)"),
    )
    bitmap.unpersist()
    num_ranges = width_for(parallelism(spark), bundled.metrics["windows"], WINDOW_BYTES)
    samples_df = bundled.frame.select("sample").repartitionByRange(num_ranges, "sample")
    lower_bounds_df = (
        samples_df.withColumn("part", spark_partition_id())
        .groupBy("part")
        .agg(F.min("sample"))
    )
    boundaries = sorted(
        bytes(lower_bound) for _, lower_bound in lower_bounds_df.collect()
    )[1:]
    counts_df = (
        bundled.frame.mapInArrow(
            lambda batches: _range_partition_bundles(batches, boundaries),
            f"part long, {_BUNDLE_SCHEMA}",
        )
        .repartition(4 * num_ranges, "part")
        .groupBy("part")
        .applyInArrow(count_prefixes, "phrase string, count long")
        .groupBy("phrase")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= min_count)
    )
    path_expr = "transform(split(phrase, ' '), (word, n) -> if(n = 0, url_decode(word), word)) AS path"
    return materialize(counts_df.selectExpr(path_expr, "count")).frame


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_TokenizedChunk]:
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            data, offsets = as_bytes(batch["text"][chunk])
            delimiter_offsets = np.flatnonzero(
                np.frombuffer(data.translate(_IS_PHRASE_DELIMITER), bool)
            )
            split_points = np.sort(np.concatenate([offsets, delimiter_offsets]))
            segments = split_words(
                as_binary(data, split_points), PHRASE_DELIMITERS + WORD_DELIMITERS
            )
            if len(segments.values):
                words_per_text = np.diff(
                    segments.bounds[np.searchsorted(split_points, offsets)]
                )
                text_indices = np.repeat(np.arange(len(words_per_text)), words_per_text)
                has_next = np.ones(len(text_indices), bool)
                has_next[segments.bounds - 1] = False
                groups = batch["group"][chunk].dictionary_encode().take(text_indices)
                yield _TokenizedChunk(
                    groups,
                    segments.values.cast(pa.string()).dictionary_encode(),
                    has_next,
                )
        pa.default_memory_pool().release_unused()


def _hash_words(encoded: pa.DictionaryArray) -> np.ndarray:
    values = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
    return hashes[encoded.indices.to_numpy()]


def _build_frequent_slot_bitmap(
    texts: DataFrame, num_slots: int, num_bits: int, min_count: int
) -> np.ndarray:
    """Return a bitmap, in 64-bit words, with a bit set for each frequent unigram or bigram slot.

    Each chunk is pre-aggregated before the shuffle, so a common word is sent only once per chunk.
    Each bucket streams its partial counts into a fixed-size array of counters.
    """

    def count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _tokenize_batches(batches):
            unigram_slots, bigram_slots = chunk.slots(num_slots)
            slots, counts = np.unique(
                np.append(unigram_slots, bigram_slots[chunk.goes_on]),
                return_counts=True,
            )
            buckets, counters = np.divmod(slots, COUNTERS_PER_BUCKET)
            starts = np.flatnonzero(np.diff(buckets, prepend=-1))
            offsets = np.append(starts, len(slots))
            packed = (
                as_binary(values.astype(np.uint32), offsets)
                for values in (counters, counts)
            )
            columns = [
                buckets[starts],
                *(values.cast(pa.binary()) for values in packed),
            ]
            yield pa.record_batch(columns, ["bucket", "counters", "counts"])

    def find_frequent_bits(
        partial_counts: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COUNTERS_PER_BUCKET, np.int64)
        first_slot = 0
        for batch in partial_counts:
            first_slot = batch["bucket"][0].as_py() * COUNTERS_PER_BUCKET
            counters, counts = (
                np.frombuffer(as_bytes(batch[name])[0], np.uint32).astype(np.int64)
                for name in ("counters", "counts")
            )
            np.add.at(totals, counters, counts)
        yield pa.record_batch(
            {"bit": (first_slot + np.flatnonzero(totals >= min_count)) % num_bits}
        )

    nonzero_words = (
        texts.mapInArrow(count_slots, "bucket long, counters binary, counts binary")
        .repartition(num_slots // COUNTERS_PER_BUCKET, "bucket")
        .groupBy("bucket")
        .applyInArrow(find_frequent_bits, "bit long")
        .groupBy(expr("bit DIV 64 AS place"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS word"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
    return bitmap


def _count_windows(
    chunk: _TokenizedChunk,
    can_start: np.ndarray,
    can_extend: np.ndarray,
    max_words: int,
) -> Iterator[pa.RecordBatch]:
    """Count the distinct windows in a chunk. A window's group and words each end with a space."""
    lengths = can_start.astype(np.int32)
    is_active = can_start
    for step in range(max_words - 1):
        is_active = is_active & np.roll(can_extend, -step)
        lengths += is_active
    group_ids = chunk.groups.indices.to_numpy()
    word_ids = chunk.words.indices.to_numpy()
    for length in range(max_words + 1):
        starts = np.flatnonzero(lengths == length)
        keys = {"group": group_ids[starts]} | {
            f"word_{n}": word_ids[starts + n] for n in range(length)
        }
        grouped = pa.table(keys).group_by(list(keys), use_threads=False)
        for batch in grouped.aggregate([([], "count_all")]).to_batches():
            words = [
                chunk.words.dictionary.take(batch[f"word_{n}"]) for n in range(length)
            ]
            group = chunk.groups.dictionary.take(batch["group"]).cast(pa.string())
            window = pc.binary_join_element_wise(group, *words, "", " ")
            yield pa.record_batch({"window": window, "count": batch["count_all"]})


def _combine_window_counts(
    windows: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the counts of identical ``windows`` within a bounded buffer (map-side combine)."""
    buffer, buffered_bytes = [], 0
    for batch in chain(windows, [None]):
        if batch is not None:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
        if buffer and (batch is None or buffered_bytes >= COMBINE_BUFFER_BYTES):
            grouped = pa.Table.from_batches(buffer).group_by(
                "window", use_threads=False
            )
            for summed in grouped.aggregate([("count", "sum")]).to_batches():
                yield pa.record_batch(
                    {"window": summed["window"], "count": summed["count_sum"]}
                )
            buffer, buffered_bytes = [], 0


def _bundle_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Sort a batch into bundles of newline-delimited ``windows``, ``counts`` and one ``sample``."""
    batch = batch.sort_by("window")
    offsets = np.append(np.arange(0, len(batch), WINDOWS_PER_BUNDLE), len(batch))
    # Sample at random: a fixed position in every bundle would leave some ranges too wide.
    sample_indices = np.random.default_rng(len(batch)).integers(
        offsets[:-1], offsets[1:]
    )
    windows = batch["window"].cast(pa.binary())
    return pa.record_batch(
        {
            "sample": pc.binary_slice(windows.take(sample_indices), 0, WINDOW_BYTES),
            "windows": pc.binary_join(
                pa.ListArray.from_arrays(offsets, windows), b"\n"
            ),
            "counts": as_binary(batch["count"].to_numpy(), offsets).cast(pa.binary()),
        }
    )


def _range_partition_bundles(
    bundles: Iterator[pa.RecordBatch], boundaries: list[bytes]
) -> Iterator[pa.RecordBatch]:
    """Split ``bundles`` at ``boundaries`` and tag each split with its range index, ``part``."""
    for batch in bundles:
        splits = []
        for lines, counts in zip(batch["windows"], batch["counts"]):
            windows, counts = lines.as_py().split(b"\n"), counts.as_py()
            first_part, last_part = (
                bisect_right(boundaries, windows[i]) for i in (0, -1)
            )
            split_points = [
                bisect_left(windows, boundary)
                for boundary in boundaries[first_part:last_part]
            ]
            splits += (
                {
                    "part": part,
                    "windows": b"\n".join(windows[start:end]),
                    "counts": counts[8 * start : 8 * end],
                }
                for part, (start, end) in enumerate(
                    pairwise([0, *split_points, len(windows)]), first_part
                )
                if start < end
            )
        if splits:
            yield pa.RecordBatch.from_pylist(splits)


def _merge_bundles(bundles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack the ``bundles`` of one range and yield their windows and counts in sorted order."""
    unpacked = (
        {
            "window": pc.split_pattern(
                batch["windows"].cast(pa.string()), "\n"
            ).flatten(),
            "count": np.frombuffer(as_bytes(batch["counts"])[0], np.int64),
        }
        for batch in bundles
    )
    windows = pa.Table.from_batches(map(pa.record_batch, unpacked)).combine_chunks()
    yield from windows.sort_by("window").to_batches(WINDOWS_PER_BATCH)


def _count_frequent_prefixes(
    batches: Iterator[pa.RecordBatch], min_count: int
) -> Iterator[pa.RecordBatch]:
    """Count the prefixes of sorted windows, keeping those that are frequent or may span batches."""
    for batch in batches:
        tokens = pc.split_pattern(batch["window"], " ")
        offsets = tokens.offsets.to_numpy()
        counts = batch["count"].to_numpy()
        token_ids = tokens.values.dictionary_encode().indices.to_numpy()
        lengths = np.diff(offsets) - 1
        is_new_prefix = np.arange(len(batch)) == 0
        for length in range(1, lengths.max(initial=0) + 1):
            last_ids = np.where(
                lengths >= length,
                token_ids.take(offsets[:-1] + length - 1, mode="clip"),
                -1,
            )
            is_new_prefix[1:] |= last_ids[1:] != last_ids[:-1]
            starts = np.flatnonzero(is_new_prefix)
            totals = np.add.reduceat(counts, starts)
            keep_mask = totals >= min_count
            keep_mask[[0, -1]] = True
            keep_mask &= lengths[starts] >= length
            phrases = pc.binary_join(
                pc.list_slice(tokens.take(starts[keep_mask]), 0, length), " "
            )
            yield pa.record_batch({"phrase": phrases, "count": totals[keep_mask]})
