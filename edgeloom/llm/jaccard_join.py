"""An exact Jaccard self-join on word shingles, using prefix filtering (Xiao et al., 2008).

Shingles are ordered by ascending corpus frequency. Two similar sets must share one of their first
few shingles, so only those prefixes are joined, subject to the length and positional filters. Each
remaining candidate pair goes through the suffix filter and is then verified once.

Shingles unique to one document sort first and can never match. They are only counted, and a
document with too many of them is excluded from the join.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from edgeloom.llm.groups import link_buckets
from edgeloom.llm.tasks import (
    as_binary,
    as_bytes,
    sizes_to_bounds,
    add_to_worker_pythonpath,
    concat_ranges,
    working_name,
)
from edgeloom.llm.words import WHITESPACE, split_words
from edgeloom.plans.joins import lookup_join
from edgeloom.plans.sizing import MAX_STEP_PARTITIONS
from edgeloom.plans.storage import cleanup_unused_shuffles, materialize, tidy

BLOCK_BYTES = 32 * 2**20
DEFAULT_BLOCK_BYTES = 6 * 2**20
MIN_BLOCK_BYTES = 2**18
# Each block sends partial counts (a report) to every bucket. With less text than this per report,
# the per-row overhead dominates.
TEXT_BYTES_PER_REPORT = 100
SUFFIX_PROBES = 32

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_MIXER = np.uint64(0x9E3779B97F4A7C15)
_FREQUENCY_STEPS_PER_DOUBLING = 3


class _ShingleSets(NamedTuple):
    """The distinct shingle hashes of each document in a block; document i has ``sizes[i]`` hashes."""

    ids: np.ndarray
    sizes: np.ndarray
    hashes: np.ndarray


@tidy
def near_duplicate_groups(
    docs: DataFrame,
    similarity: float = 0.75,
    shingle_words: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, component_size)`` for every document.

    Text is split on ASCII whitespace, and A-Z is lowercased. A document's shingle set contains its
    distinct n-grams of ``shingle_words`` words, or the whole text if that is shorter; shingles are
    compared by hash. Documents are linked if the Jaccard similarity of their sets is at least
    ``similarity``, and each connected component is identified by its smallest id.

    A text that is null or has no words has an empty set and matches nothing. Rows that share an id
    are treated as one document with the union of their shingles, and rows with a null id are
    skipped. Texts are never truncated. Other columns are ignored, and empty input yields no rows.

    Shingles are counted in blocks of text that grow with the corpus up to about ``block_bytes``.
    A task needs roughly twelve times its block size in memory; block size does not affect the
    result. Counting is cheapest for corpora of at most ``block_bytes ** 2 / 100`` bytes: about
    11 TB by default, and 100 TB with 100 MB blocks.
    """
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError("need 0 < similarity <= 1 and shingle_words >= 1")
    threshold = Fraction(similarity).limit_denominator(10**6)
    texts = docs.selectExpr("bigint(doc_id) AS id", "text").filter("id IS NOT NULL")
    all_sets = materialize(
        _build_ordered_sets(texts, shingle_words, threshold, block_bytes)
    ).frame
    candidate_sets = all_sets.filter("digest IS NOT NULL")

    # Deduplicate identical sets before the join, so that exact duplicates need no comparisons.
    representatives = materialize(
        candidate_sets.groupBy("digest").agg(F.min("id").alias("id"))
    ).frame
    cleanup_unused_shuffles(docs.sparkSession)
    prefix_index = _build_prefix_index(candidate_sets, representatives, threshold)
    length_filter = "least(x.size, y.size) * {1} >= greatest(x.size, y.size) * {0}"
    labels = link_buckets(
        prefix_index,
        candidate_sets.select("id", "size", "shared"),
        _meets_threshold(threshold),
        expr(length_filter.format(*threshold.as_integer_ratio()))
        & expr("x.size <= y.reach AND y.size <= x.reach"),
    )

    digest_labels = representatives.join(labels, "id", "left").selectExpr(
        "digest", "nvl(label, id) AS label"
    )
    labelled = materialize(
        lookup_join(candidate_sets.select("id", "digest"), digest_labels, "digest")
    ).frame
    components = labelled.groupBy("label").agg(
        expr("min(id) smallest"), expr("count(1) n")
    )
    doc_components = lookup_join(labelled.select("id", "label"), components, "label")
    return all_sets.join(doc_components, "id", "left").selectExpr(
        "id AS doc_id",
        "size AS n_shingles",
        "coalesce(smallest, id) AS component_id",
        "coalesce(n, 1L) AS component_size",
    )


@tidy
def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.75,
    shingle_words: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep the rows of ``docs`` with the smallest id in each :func:`near_duplicate_groups` component.

    Rows with a null id are kept. Rows with the same id and text are deduplicated. All columns are
    preserved.
    """
    groups = near_duplicate_groups(docs, similarity, shingle_words, block_bytes)
    key_col = working_name("id")
    text_hash_col = working_name("version")
    duplicate_col = working_name("copy")
    duplicate_ids = groups.filter("doc_id <> component_id").select(
        col("doc_id").alias(duplicate_col)
    )
    # Key null ids by text hash to avoid skew. The window reuses the join's partitioning.
    keyed = docs.withColumn(text_hash_col, xxhash64("text")).withColumn(
        key_col, coalesce(col("doc_id").cast("bigint"), text_hash_col)
    )
    retained = keyed.join(
        duplicate_ids,
        expr(f"{key_col} = {duplicate_col} AND doc_id IS NOT NULL"),
        "left_anti",
    )
    dedup_window = Window.partitionBy(key_col, text_hash_col).orderBy("doc_id")
    numbered = retained.withColumn(duplicate_col, row_number().over(dedup_window))
    return numbered.filter(col(duplicate_col) == 1).drop(
        key_col, text_hash_col, duplicate_col
    )


def choose_block_count(
    text_bytes: int, width: int, block_bytes: int = BLOCK_BYTES
) -> int:
    """Return the number of blocks for a corpus: at least ``width``, unless they would be too small."""
    target_bytes = max(
        DEFAULT_BLOCK_BYTES, math.isqrt(text_bytes * TEXT_BYTES_PER_REPORT)
    )
    min_blocks = min(width, math.ceil(text_bytes / MIN_BLOCK_BYTES))
    return max(math.ceil(text_bytes / min(target_bytes, block_bytes)), min_blocks)


def _build_ordered_sets(
    texts: DataFrame, shingle_words: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return ``(id, size, digest, shared)``; the last two are null if a document cannot match.

    Texts are hash-partitioned into blocks. Each block sends partial counts of its distinct shingles
    to the buckets that aggregate them, and receives the totals in the same order. A shingle thus
    adds about four bytes to the shuffle and is sent only once per block, however frequent it is.
    """
    spark = texts.sparkSession
    add_to_worker_pythonpath(spark)
    total_bytes = (
        texts.agg(expr("sum(coalesce(octet_length(text), 0) + 64L)")).first()[0] or 1
    )
    num_blocks = choose_block_count(
        total_bytes, int(spark.conf.get("spark.sql.shuffle.partitions")), block_bytes
    )

    def count_shingles(block: pa.Table) -> pa.Table:
        hashes, counts = _count_runs(
            np.sort(_build_shingle_sets(block, shingle_words).hashes)
        )
        buckets, sizes = _count_runs(((hashes >> 32) * num_blocks) >> 32)
        bounds = sizes_to_bounds(sizes)
        return pa.table(
            {
                "bucket": buckets.astype(np.int64),
                "block": pa.repeat(block["block"][0], len(buckets)),
                "marks": as_binary(hashes.astype(np.uint32), bounds).cast(pa.binary()),
                "counts": as_binary(counts.astype(np.uint32), bounds).cast(pa.binary()),
            }
        )

    def sort_shingles(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        log_frequencies = np.frombuffer(
            as_bytes(frequencies.sort_by("bucket")["steps"])[0], np.uint8
        )
        return _order_by_rarity(
            _build_shingle_sets(block, shingle_words), log_frequencies, threshold
        )

    def repartition_and_group(df: DataFrame, key: str):
        return df.repartition(min(num_blocks, MAX_STEP_PARTITIONS), key).groupBy(key)

    blocks = repartition_and_group(
        texts.withColumn("block", pmod(xxhash64("id"), lit(num_blocks))), "block"
    )
    partial_counts = blocks.applyInArrow(
        count_shingles, "bucket long, block long, marks binary, counts binary"
    )
    buckets = repartition_and_group(partial_counts, "bucket")
    frequencies = buckets.applyInArrow(
        _aggregate_shingle_frequencies, "bucket long, block long, steps binary"
    )
    return blocks.cogroup(repartition_and_group(frequencies, "block")).applyInArrow(
        sort_shingles, "id long, size long, digest binary, shared array<long>"
    )


def _build_shingle_sets(block: pa.Table, shingle_words: int) -> _ShingleSets:
    block = block.sort_by("id")
    words = split_words(block["text"], WHITESPACE)
    encoded = words.values.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    padded_hashes, starts = words.spaced(
        word_hashes[encoded.indices.to_numpy()], shingle_words
    )
    window_hashes = np.zeros(len(padded_hashes) - shingle_words, np.uint64)
    for offset in range(shingle_words):
        window_hashes ^= padded_hashes[offset : offset + len(window_hashes)]
        window_hashes *= _MIXER
        window_hashes ^= window_hashes >> 32
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    hashes = window_hashes[concat_ranges(starts, shingle_counts)]

    ids, rows_per_id = _count_runs(block["id"].to_numpy())
    bounds = sizes_to_bounds(shingle_counts)[sizes_to_bounds(rows_per_id)]
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[bounds] = True
    duplicates_before = np.searchsorted(np.flatnonzero(~is_first), bounds)
    return _ShingleSets(ids, np.diff(bounds - duplicates_before), hashes[is_first[:-1]])


def _count_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and their counts."""
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_first)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def _aggregate_shingle_frequencies(reports: pa.Table) -> pa.Table:
    """Return the log-scaled corpus frequencies of each report's shingles; 0 means one occurrence.

    Shingles that collide on bucket and truncated hash (``marks``) are counted together. This only
    moves them later in the ordering, identically for every document, and any consistent ordering
    yields the same matches.
    """
    data, bounds = as_bytes(reports["marks"])
    short_hashes = np.frombuffer(data, np.uint32)
    counts = np.frombuffer(as_bytes(reports["counts"])[0], np.uint32)
    packed = np.sort(
        short_hashes.astype(np.uint64) << 32
        | np.arange(len(short_hashes), dtype=np.uint64)
    )
    sort_indices = packed.astype(np.uint32)
    _, run_lengths = _count_runs(packed >> 32)
    totals = np.diff(
        sizes_to_bounds(counts[sort_indices])[sizes_to_bounds(run_lengths)]
    )
    log_totals = np.minimum(
        _FREQUENCY_STEPS_PER_DOUBLING * np.log2(totals), 127
    ).astype(np.uint8)
    log_frequencies = np.empty(len(short_hashes), np.uint8)
    log_frequencies[sort_indices] = np.repeat(log_totals, run_lengths)
    serialized = as_binary(log_frequencies, bounds // short_hashes.itemsize).cast(
        pa.binary()
    )
    return reports.select(["bucket", "block"]).append_column("steps", serialized)


def _order_by_rarity(
    sets: _ShingleSets, log_frequencies: np.ndarray, threshold: Fraction
) -> pa.Table:
    """Sort each document's shared shingles rarest first, by packing frequency into the top byte."""
    distinct_hashes, _ = _count_runs(np.sort(sets.hashes))
    repeated_hashes = distinct_hashes[log_frequencies > 0]
    sort_keys = (
        log_frequencies[log_frequencies > 0].astype(np.uint64) << 56
        | repeated_hashes >> 8
    ).astype(np.int64)
    indices = pc.index_in(pa.array(sets.hashes), pa.array(repeated_hashes))
    shared = sort_keys[indices.drop_null().to_numpy()]
    shared_bounds = sizes_to_bounds(indices.is_valid().to_numpy(zero_copy_only=False))[
        sizes_to_bounds(sets.sizes)
    ]
    shared_counts = np.diff(shared_bounds)
    is_candidate = (shared_counts > 0) & (
        shared_counts * threshold.denominator >= sets.sizes * threshold.numerator
    )

    digests = [None] * len(shared_counts)
    shared_arrays = [None] * len(shared_counts)
    set_bounds = sizes_to_bounds(sets.sizes)
    for doc in np.flatnonzero(is_candidate):
        digests[doc] = xxhash.xxh3_128_digest(
            sets.hashes[set_bounds[doc] : set_bounds[doc + 1]]
        )
        shared_arrays[doc] = np.sort(
            shared[shared_bounds[doc] : shared_bounds[doc + 1]]
        )
    return pa.table(
        {
            "id": sets.ids,
            "size": sets.sizes,
            "digest": pa.array(digests, pa.binary()),
            "shared": pa.array(shared_arrays, pa.list_(pa.int64())),
        }
    )


def _build_prefix_index(
    sets: DataFrame, representatives: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``(bucket, id, rank, size, reach)`` for each prefix shingle that could yield a match.

    If a shingle is the first that two sets share, their overlap is at most the number of shingles
    remaining in either set. This gives the positional filter: ``reach`` is an upper bound on the
    size of a matching set.
    """
    p, q = threshold.as_integer_ratio()
    prefixes = sets.selectExpr(
        "id",
        "size",
        "bigint(size(shared)) AS length",
        f"slice(shared, 1, int(size(shared) - (size * {p} + {q - 1}) DIV {q} + 1)) AS prefix",
    )
    entries = (
        prefixes.join(representatives, "id", "left_semi")
        .selectExpr(
            "id", "size", "length", "posexplode_outer(prefix) AS (place, bucket)"
        )
        .selectExpr(
            "bucket",
            "id",
            # The set with the fewest rarer shingles is the most likely to match the others.
            "size - length + place AS rank",
            "size",
            f"(length - place) * {p + q} DIV {p} - size AS reach",
        )
    )
    bucket_stats = (
        entries.groupBy("bucket")
        .agg(
            expr("count(1) n"), expr("min(size) smallest"), expr("max(reach) furthest")
        )
        .filter("n > 1 AND smallest <= furthest")
    )
    candidates = lookup_join(entries, bucket_stats, "bucket").filter(
        "reach >= smallest AND size <= furthest"
    )
    return materialize(candidates.select(*entries.columns)).frame


def _meets_threshold(threshold: Fraction) -> Column:
    """Return a predicate that checks whether a pair's Jaccard similarity is at least ``threshold``."""
    p, q = threshold.as_integer_ratio()

    def verify(
        left_sets: pa.Array, right_sets: pa.Array, min_overlap: pa.Array
    ) -> pa.Array:
        columns = (
            column.to_numpy(zero_copy_only=False)
            for column in (left_sets, right_sets, min_overlap)
        )
        return pa.array(map(overlap_reaches, *columns), pa.bool_())

    min_overlap = expr(f"((a_size + b_size) * {p} + {p + q - 1}) DIV {p + q}")
    return arrow_udf(verify, "boolean")("a_shared", "b_shared", min_overlap)


def overlap_reaches(one: np.ndarray, other: np.ndarray, needed: int) -> bool:
    """Return whether two sorted, non-empty sets have at least ``needed`` elements in common.

    The suffix filter runs first: both sets are split at the same few probe elements, and each
    segment contributes at most the length of its shorter side to the overlap.
    """
    stride = len(one) // SUFFIX_PROBES + 1
    splits = other.searchsorted(one[::stride])
    max_overlap = np.minimum(splits[1:] - splits[:-1], stride).sum() + min(
        len(other) - splits[-1], stride
    )
    if max_overlap < needed:
        return False
    return bool(
        np.count_nonzero(other.take(other.searchsorted(one), mode="clip") == one)
        >= needed
    )
