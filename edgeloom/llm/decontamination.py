"""Finding benchmark passages in documents by Wu-Manber search (Wu and Manber, 1994).

The alphabet is the benchmark vocabulary. A shift table gives the distance to skip after each block
of words. On a zero shift, the block's hash selects the windows that end in that block, a prefix
hash filters them, and an exact comparison confirms the match. The search does not shuffle the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    try_element_at,
    unhex,
    when,
)

from edgeloom.llm.tasks import sizes_to_bounds, map_texts, concat_ranges, working_name
from edgeloom.llm.words import NOT_ALPHANUMERIC, split_words
from edgeloom.plans.joins import lookup_join
from edgeloom.plans.ordering import with_running_total
from edgeloom.plans.storage import materialize, tidy
from edgeloom.plans.unions import union_all

BENCHMARK_CHUNK_BYTES = 8 * 2**20
# Each cursor scans this many words. All cursors advance together so NumPy can vectorise the scan.
WORDS_PER_CURSOR = 128

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_MIXER = np.uint64(0x9E3779B97F4A7C15)
_MATCHES_SCHEMA = (
    "n_words long, spans array<struct<start: long, end: long>>, item_ids array<string>"
)


@tidy
def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    part_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Annotate ``docs`` with the passages that also occur in ``benchmark(item_id, text)``.

    Words are split on non-alphanumeric ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or all words of a shorter item. Added columns:

    - ``n_words``: the word count of the text, or 0 for a null text
    - ``spans``: the word ranges ``[start, end)`` covered by matching windows
    - ``n_hit``: the number of words in those spans
    - ``item_ids``: the ids of the items with a matching window, as sorted distinct strings

    An item with no words matches nothing; one with a null id is searched for but not listed.
    Rows, including duplicates, are searched independently and never truncated. Existing columns with
    these four names are replaced. Empty input stays empty, and an empty benchmark matches nothing.

    Each task holds search tables for at most ``part_bytes`` of benchmark text plus one item. A larger
    benchmark is processed in chunks, with the same result: each additional chunk rescans the texts
    and materializes only its matches, which are attached to the documents in a single join.
    """
    if window_words < 1:
        raise ValueError("a window has at least one word")
    matches_col, extra_matches_col, digest_col = map(
        working_name, ("found", "more", "digest")
    )
    search_exprs = (
        map_texts(
            docs.sparkSession,
            col("text"),
            BenchmarkSearcher(items, window_words),
            _MATCHES_SCHEMA,
        )
        for items in _split_benchmark(benchmark, part_bytes)
    )
    annotated = docs.withColumn(matches_col, next(search_exprs))
    if chunk_matches := [
        _find_contaminated_texts(docs, search_expr) for search_expr in search_exprs
    ]:
        matches_by_digest = (
            union_all(chunk_matches).groupBy("digest").agg(collect_list("found"))
        )
        extra_matches = materialize(
            matches_by_digest.toDF(digest_col, extra_matches_col)
        ).frame
        annotated = (
            lookup_join(
                annotated.withColumn(digest_col, _text_digest()),
                extra_matches,
                digest_col,
                "left",
            )
            .withColumn(
                matches_col,
                coalesce(
                    aggregate(extra_matches_col, col(matches_col), _merge_matches),
                    matches_col,
                ),
            )
            .drop(digest_col, extra_matches_col)
        )
    return annotated.withColumns(
        {
            "n_words": col(matches_col)["n_words"],
            "spans": col(matches_col)["spans"],
            "n_hit": expr(
                f"aggregate({matches_col}.spans, 0L, (n, s) -> n + s['end'] - s['start'])"
            ),
            "item_ids": array_sort(col(matches_col)["item_ids"]),
        }
    ).drop(matches_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    part_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark window, with all columns unchanged."""
    wrapped = docs.select(struct("*").alias("row"), "text")
    annotated = find_benchmark_passages(wrapped, benchmark, window_words, part_bytes)
    return annotated.filter("n_hit = 0").select("row.*")


class WuManber:
    """Search tables for ``patterns``, whose rows are distinct, equal-length word code sequences."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(3, (self.length + 1) // 2)
        self._slot_bits = min(24, patterns.size.bit_length() + 4)
        max_shift = min(self.length - self._block + 1, 255)
        self._shifts = np.full(2**self._slot_bits, max_shift, np.uint8)
        codes = patterns.ravel()
        ends = np.arange(1, len(patterns) + 1) * self.length
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(codes, ends - shift)] = shift
        keys = self._keys(codes, ends)
        self._by_key = np.argsort(keys)
        self._sorted_keys = keys[self._by_key]

    def search(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern id of each match in ``codes``."""
        ends = self._candidates(codes)
        keys = self._keys(codes, ends)
        index, stop = (
            np.searchsorted(self._sorted_keys, keys, side) for side in ("left", "right")
        )
        starts, pattern_ids = [ends[:0]], [ends[:0]]
        while (pending := index < stop).any():
            ends = ends[pending]
            index = index[pending]
            stop = stop[pending]
            candidate_ids = self._by_key[index]
            is_match = np.ones(len(ends), bool)
            for offset in range(self.length):
                is_match &= (
                    codes[ends - self.length + offset]
                    == self.patterns[candidate_ids, offset]
                )
            starts.append(ends[is_match] - self.length)
            pattern_ids.append(candidate_ids[is_match])
            index += 1
        return np.concatenate(starts), np.concatenate(pattern_ids)

    def _candidates(self, codes: np.ndarray) -> np.ndarray:
        """Return candidate match end offsets: the visited positions whose shift is zero."""
        cursors = np.arange(self.length, len(codes) + 1, WORDS_PER_CURSOR)
        limits = np.minimum(cursors + WORDS_PER_CURSOR, len(codes) + 1)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(codes, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            active = cursors < limits
            cursors, limits = cursors[active], limits[active]
        return np.concatenate(candidates)

    def _slots(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _hash(codes, ends, self._block) >> (64 - self._slot_bits)

    def _keys(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pack the last block's hash slot (high bits) and the prefix hash (low bits) into a key."""
        prefix_hash = _hash(codes, ends - self._block, self.length - self._block)
        return self._slots(codes, ends) << 32 | prefix_hash >> 32


class BenchmarkSearcher:
    """Searches batches of texts for the windows of the given benchmark items.

    Each window length has its own tables, so that a short item does not limit every shift.
    """

    def __init__(self, items: pa.Table, window_words: int):
        words = split_words(items["text"], NOT_ALPHANUMERIC)
        encoded = words.values.dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.uint32) + 1
        self._vocabulary = encoded.dictionary
        self._item_ids = items["item_id"].combine_chunks()
        self._tables: list[tuple[WuManber, int]] = []
        lengths = np.minimum(words.counts, window_words)
        pattern_id_arrays = [lengths[:0]]
        item_index_arrays = [lengths[:0]]
        num_patterns = 0
        for length in np.unique(lengths[lengths > 0]):
            item_indices = np.flatnonzero(lengths == length)
            window_counts = words.counts[item_indices] - length + 1
            all_windows = np.lib.stride_tricks.sliding_window_view(codes, length)
            patterns, pattern_ids = np.unique(
                all_windows[concat_ranges(words.bounds[item_indices], window_counts)],
                axis=0,
                return_inverse=True,
            )
            self._tables.append((WuManber(patterns), num_patterns))
            pattern_id_arrays.append(num_patterns + pattern_ids.ravel())
            item_index_arrays.append(np.repeat(item_indices, window_counts))
            num_patterns += len(patterns)
        pattern_ids = np.concatenate(pattern_id_arrays)
        self._owners = np.concatenate(item_index_arrays)[np.argsort(pattern_ids)]
        self._owner_bounds = sizes_to_bounds(np.bincount(pattern_ids))

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(texts, NOT_ALPHANUMERIC)
        # Code 0 marks out-of-vocabulary words and also serves as the separator between texts.
        codes = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy() + 1
        padded_codes, text_starts = words.spaced(codes.astype(np.uint32), 1)
        covered = np.zeros(len(padded_codes) + 1, bool)
        starts = [text_starts[:0]]
        pattern_ids = [text_starts[:0]]
        for table, first_pattern_id in self._tables:
            match_starts, local_ids = table.search(padded_codes)
            for offset in range(table.length):
                covered[match_starts + offset + 1] = True
            starts.append(match_starts)
            pattern_ids.append(first_pattern_id + local_ids)

        span_starts, span_ends = (
            np.flatnonzero(covered[1:] != covered[:-1]).reshape(-1, 2).T
        )
        text_indices = np.searchsorted(text_starts, span_starts, "right") - 1
        spans = pa.ListArray.from_arrays(
            sizes_to_bounds(np.bincount(text_indices, minlength=len(texts))),
            pa.StructArray.from_arrays(
                [
                    span_starts - text_starts[text_indices],
                    span_ends - text_starts[text_indices],
                ],
                ["start", "end"],
            ),
        )
        item_ids = self._items(
            text_starts, np.concatenate(starts), np.concatenate(pattern_ids)
        )
        return pa.StructArray.from_arrays(
            [words.counts, spans, item_ids], ["n_words", "spans", "item_ids"]
        )

    def _items(
        self, text_starts: np.ndarray, starts: np.ndarray, pattern_ids: np.ndarray
    ) -> pa.Array:
        """Return, for each text, the ids of the benchmark items with a matching window."""
        order = np.argsort(starts)
        bounds = np.append(np.searchsorted(starts[order], text_starts), len(starts))
        item_ids: list[list[str]] = [[] for _ in text_starts]
        for text_index in np.flatnonzero(np.diff(bounds)):
            matched_patterns = np.unique(
                pattern_ids[order[bounds[text_index] : bounds[text_index + 1]]]
            )
            lower = self._owner_bounds[matched_patterns]
            upper = self._owner_bounds[matched_patterns + 1]
            item_indices = np.unique(self._owners[concat_ranges(lower, upper - lower)])
            item_ids[text_index] = (
                self._item_ids.take(item_indices).drop_null().unique().to_pylist()
            )
        return pa.array(item_ids, pa.list_(pa.string()))


def _hash(codes: np.ndarray, ends: np.ndarray, num_words: int) -> np.ndarray:
    """Hash the ``num_words`` codes preceding each offset in ``ends``."""
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(1, num_words + 1):
        hashes = (hashes + codes[ends - offset]) * _MIXER
    return hashes


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Yield the benchmark as one or more Arrow tables of at most ``part_bytes`` plus one item."""
    items = benchmark.selectExpr("string(item_id) AS item_id", "text").filter(
        "text <> ''"
    )
    item_bytes = expr("bigint(octet_length(text)) + coalesce(octet_length(item_id), 0)")
    if (items.agg(F.sum(item_bytes)).first()[0] or 0) <= part_bytes:
        yield items.toArrow()
        return
    chunked = with_running_total(
        items, [], ["item_id", "text"], item_bytes, "end"
    ).withColumn("part", expr(f"(`end` - 1) DIV {part_bytes}"))
    for (chunk_id,) in sorted(chunked.select("part").distinct().collect()):
        yield chunked.filter(col("part") == chunk_id).select(*items.columns).toArrow()


def _text_digest() -> Column:
    return unhex(sha2("text", 256))


def _find_contaminated_texts(docs: DataFrame, search_expr: Column) -> DataFrame:
    """Materialize ``(digest, found)`` for each distinct text that ``search_expr`` matches."""
    matched = docs.select("text", search_expr.alias("found")).filter(
        "size(found.spans) > 0"
    )
    return materialize(
        matched.select(_text_digest().alias("digest"), "found").distinct()
    ).frame


def _merge_matches(first: Column, second: Column) -> Column:
    """Combine the matches from two benchmark chunks, merging adjacent or overlapping spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        end = greatest(last["end"], span["end"])
        merged = array_append(
            F.slice(acc, 1, size(acc) - 1), last.withField("end", end)
        )
        return when(last["end"] >= span["start"], merged).otherwise(
            array_append(acc, span)
        )

    spans = sort_array(concat(first["spans"], second["spans"]))
    return struct(
        first["n_words"].alias("n_words"),
        aggregate(spans, F.slice(spans, 1, 0), merge_span).alias("spans"),
        array_union(first["item_ids"], second["item_ids"]).alias("item_ids"),
    )
