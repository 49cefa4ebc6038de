"""Toxicity classification based on compression distance to toxic and ordinary text.

Each class has its own zstandard dictionary, and every window of a document is compressed with both.
A window counts as a hit if the toxic dictionary saves at least a calibrated number of bytes. The
hit counts are then calibrated to a probability.

zstandard's built-in trainer keeps the most frequent passages, which are the same in both classes,
so the size difference is mostly noise. The trainer here keeps discriminative word stems instead.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count_if,
    desc,
    exists,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    make_valid_utf8,
    pmod,
    posexplode_outer,
    sequence,
    struct,
    substring,
    xxhash64,
)

from edgeloom.llm.tasks import (
    as_bytes,
    sizes_to_bounds,
    add_to_worker_pythonpath,
    map_texts,
    concat_ranges,
    iter_text_chunks,
    working_name,
)
from edgeloom.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, split_words
from edgeloom.plans.joins import lookup_join
from edgeloom.plans.storage import materialize, released_afterwards
from edgeloom.plans.unions import union_all

WINDOW_WORDS = 24
PASSAGE_WINDOWS = 8
BYTE_THRESHOLDS = (1, 2, 3, 5)
SAMPLE_ROWS = 4000
LABEL_SLOTS = 2**21
DICTIONARY_ENTRIES = 2048

# To be assigned to a class, a stem needs this minimum lift over the other class, and this minimum
# log-likelihood ratio to rule out chance.
_MIN_LIFT = 20
_MIN_SUPPORT = 12
# Byte lengths including the word-start marker: a match covers at least a word's first four bytes.
_SHORTEST_MATCH, _LONGEST_STEM = 7, 16
_WORD_START, _WORD_END = b"<<<", b">"
# zstandard stores a frame uncompressed unless it saves several bytes. This suffix ensures it does.
_WINDOW_SUFFIX = b"-" * 24
_UNICODE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


@dataclass(frozen=True)
class CompressionDictionaries:
    """The raw content of the two zstandard dictionaries."""

    ordinary: bytes
    toxic: bytes

    def window_gains(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes the toxic dictionary saves per window, and each text's window bounds."""
        data, byte_offsets, bounds = _build_windows(_words(texts))
        windows = [
            data[start:end] + _WINDOW_SUFFIX
            for start, end in pairwise(byte_offsets.tolist())
        ]
        ordinary_sizes, toxic_sizes = (
            np.fromiter(
                map(len, map(_create_compressor(content).compress, windows)), np.int64
            )
            for content in (self.ordinary, self.toxic)
        )
        return ordinary_sizes - toxic_sizes, bounds

    def evidence(self, docs: DataFrame, thresholds: Sequence[int]) -> Column:
        """Return one struct per threshold: total ``windows``, ``hits`` that save at least that many
        bytes, and the ``peak`` hit count over ``PASSAGE_WINDOWS`` consecutive windows.
        """

        def compute_window_stats(texts: pa.Array) -> pa.Array:
            gains, bounds = self.window_gains(texts)
            window_counts = np.diff(bounds)
            text_idx = np.repeat(np.arange(len(texts)), window_counts)
            passage_end = np.minimum(
                np.arange(len(gains)) + PASSAGE_WINDOWS, bounds[1:][text_idx]
            )
            hits, peaks = np.zeros((2, len(thresholds), len(texts)), np.int64)
            for i, threshold in enumerate(thresholds):
                cum_hits = sizes_to_bounds(gains >= threshold)
                hits[i] = np.diff(cum_hits[bounds])
                np.maximum.at(peaks[i], text_idx, cum_hits[passage_end] - cum_hits[:-1])
            columns = [
                np.repeat(window_counts, len(thresholds)),
                hits.T.ravel(),
                peaks.T.ravel(),
            ]
            return pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * len(thresholds),
                pa.StructArray.from_arrays(columns, ["windows", "hits", "peak"]),
            )

        return_type = "array<struct<windows: long, hits: long, peak: long>>"
        return map_texts(
            docs.sparkSession,
            make_valid_utf8("text"),
            compute_window_stats,
            return_type,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The trained dictionaries, the per-window byte threshold and the logistic weights."""

    dictionaries: CompressionDictionaries
    threshold: int
    weights: tuple[float, ...]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    dictionary_entries: int = DICTIONARY_ENTRIES,
) -> ToxicityModel:
    """Train a model on the ``docs`` found in ``labels(doc_id, toxic)``, without shuffling text.

    The dictionaries are trained on the texts of at most ``sample_rows`` labels per class. Each
    keeps its class's ``dictionary_entries`` most discriminative word stems, and up to as many
    substrings shared with the other class's stems. The window threshold and the score are then
    calibrated on all labelled documents.

    Null ids and labels are ignored. If labels conflict, the document is treated as toxic. Duplicate
    documents count once per row. Without toxic examples, as with empty input, every score is low.
    """
    any_toxic = expr("max(int(toxic) <> 0) AS toxic")
    with released_afterwards():
        valid_labels = labels.select("doc_id", "toxic").dropna()
        deduped_labels = materialize(
            valid_labels.groupBy("doc_id").agg(any_toxic)
        ).frame
        sampled_labels = union_all(
            deduped_labels.filter(class_filter)
            .orderBy(xxhash64("doc_id"))
            .limit(sample_rows)
            for class_filter in ("toxic", "NOT toxic")
        )
        texts = docs.select("doc_id", "text")
        sample = texts.join(broadcast(sampled_labels), "doc_id").drop("doc_id")
        return _calibrate(
            texts, deduped_labels, _train_dictionaries(sample, dictionary_entries)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the probability that the text is toxic), ``windows`` and ``toxic_windows``.

    The score depends only on ``text``, which is never truncated, so duplicate rows get the same
    score. A null or empty text is scored like a short text with no toxic windows. Existing columns
    with these three names are overwritten and others pass through. Empty input yields no rows.
    """
    evidence_col = working_name("evidence")
    evidence_df = docs.withColumn(
        evidence_col, model.dictionaries.evidence(docs, [model.threshold])
    )
    evidence = col(evidence_col)[0]
    logit = sum(
        weight * feature
        for weight, feature in zip(model.weights, _build_features(evidence))
    )
    return evidence_df.withColumns(
        {
            "score": 1 / (1 + exp(-logit)),
            "windows": evidence["windows"],
            "toxic_windows": evidence["hits"],
        }
    ).drop(evidence_col)


def drop_toxic(docs: DataFrame, model: ToxicityModel, cutoff: float) -> DataFrame:
    """Return the rows of ``docs`` that score below ``cutoff``, with their columns unchanged."""
    scored_df = score_toxicity(docs.select(struct("*").alias("row"), "text"), model)
    return scored_df.filter(col("score") < cutoff).select("row.*")


def _words(texts: pa.Array) -> TokenizedTexts:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
    )
    return split_words(normalized, NOT_ALPHANUMERIC)


def _build_windows(words: TokenizedTexts) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the concatenated delimited words, window byte offsets and per-text window bounds.

    Each word in a window is prefixed with a different control byte, so that a match cannot extend
    into the next word and consume its start marker.
    """
    prefixes = pa.array(
        [bytes([n]) + _WORD_START for n in range(WINDOW_WORDS)], pa.large_binary()
    )
    positions = concat_ranges(np.zeros_like(words.counts), words.counts) % WINDOW_WORDS
    suffix, separator = (
        pa.scalar(text, pa.large_binary()) for text in (_WORD_END, b"")
    )
    delimited = pc.binary_join_element_wise(
        prefixes.take(positions), words.values, suffix, separator
    )
    data, bounds = as_bytes(delimited)
    byte_offsets = bounds[np.append(positions == 0, True)]
    return data, byte_offsets, sizes_to_bounds(-(-words.counts // WINDOW_WORDS))


def _create_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor that leaves literals uncompressed, so only matches affect the size."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=_SHORTEST_MATCH,
        hash_log=20,
        window_log=20,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _train_dictionaries(sample: DataFrame, max_entries: int) -> CompressionDictionaries:
    """Build each class's dictionary from its stems and substrings shared with the other's stems.

    The shared substrings make a harmless word that only resembles a toxic one compress equally well
    with both dictionaries.
    """
    vocabulary = materialize(
        _vocabulary(sample), ordinary=F.sum("ordinary"), toxic=F.sum("toxic")
    )
    totals = {
        name: (vocabulary.metrics[name] or 0) + 1 for name in ("ordinary", "toxic")
    }
    lengths = sequence(
        lit(_SHORTEST_MATCH), least(F.length("word"), lit(_LONGEST_STEM))
    )
    prefix_counts = materialize(
        vocabulary.frame.filter(F.length("word") >= _SHORTEST_MATCH)
        .select("*", explode(lengths).alias("length"))
        .groupBy(expr("substring(word, 1, length) AS stem"))
        .agg(*(F.sum(name).alias(name) for name in totals))
        .filter("ordinary + toxic > 2")
    ).frame
    opposite_labels = {"ordinary": "toxic", "toxic": "ordinary"}
    stems = {
        label: _select_stems(prefix_counts, label, other, totals, max_entries)
        for label, other in opposite_labels.items()
    }
    contents = {
        label: b"|".join(
            [
                *_find_shared_substrings(
                    vocabulary.frame, label, stems[other], max_entries
                ),
                *stems[label],
            ]
        )
        for label, other in opposite_labels.items()
    }
    # Power-of-two padding makes every match offset in both dictionaries cost the same bits.
    padding = b"|" * 2 ** max(15, (2 * max(map(len, contents.values()))).bit_length())
    return CompressionDictionaries(
        **{name: padding[:8] + text + padding for name, text in contents.items()}
    )


def _vocabulary(sample: DataFrame) -> DataFrame:
    """Return ``(word, ordinary, toxic)``: each delimited word's distinct predecessors per class.

    Counting distinct contexts instead of occurrences keeps duplicated and repetitive texts from
    inflating the counts.
    """
    add_to_worker_pythonpath(sample.sparkSession)

    def extract_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                words = _words(batch["text"][chunk])
                toxic = np.repeat(
                    batch["toxic"][chunk].to_numpy(zero_copy_only=False), words.counts
                )
                prev_idx = np.arange(len(toxic)) - 1
                prev_idx[words.bounds[:-1][words.counts > 0]] += 1
                values = words.values.cast(pa.binary())
                yield pa.record_batch(
                    dict(toxic=toxic, before=values.take(prev_idx), word=values)
                )

    texts = sample.withColumn("text", make_valid_utf8("text"))
    bigrams = texts.mapInArrow(
        extract_bigrams, "toxic boolean, before binary, word binary"
    ).distinct()
    delimited_word = concat(lit(_WORD_START), "word", lit(_WORD_END)).alias("word")
    return bigrams.groupBy(delimited_word).agg(
        expr("count_if(NOT toxic) AS ordinary"), expr("count_if(toxic) AS toxic")
    )


def _select_stems(
    prefix_counts: DataFrame,
    label: str,
    other_label: str,
    totals: dict[str, int],
    max_entries: int,
) -> list[bytes]:
    """Return the most discriminative stems for ``label``, best last; none is another's prefix."""
    priors = {name: total / sum(totals.values()) for name, total in totals.items()}
    llr_expr = " + ".join(
        f"IF({name} = 0, 0, {name} * ln({name} / (ordinary + toxic) / {priors[name]}D))"
        for name in totals
    )
    candidates = (
        prefix_counts.filter(
            col(label) / totals[label]
            >= _MIN_LIFT * col(other_label) / totals[other_label]
        )
        .withColumn("evidence", expr(llr_expr))
        .filter(col("evidence") >= _MIN_SUPPORT)
        .orderBy(desc("evidence"), desc(F.length("stem")), "stem")
        .limit(max_entries * (_LONGEST_STEM - _SHORTEST_MATCH + 1))
    )
    selected: dict[bytes, None] = {}
    seen_prefixes: set[bytes] = set()
    for stem in (bytes(row["stem"]) for row in candidates.collect()):
        prefixes = {stem[:length] for length in range(_SHORTEST_MATCH, len(stem) + 1)}
        if stem not in seen_prefixes and prefixes.isdisjoint(selected):
            selected[stem] = None
            seen_prefixes |= prefixes
    return list(selected)[:max_entries][::-1]


def _find_shared_substrings(
    vocabulary: DataFrame, label: str, other_stems: Sequence[bytes], max_entries: int
) -> list[bytes]:
    """Return substrings of ``other_stems`` that also occur in the most common ``label`` words."""
    substrings = {sub for stem in other_stems for sub in _iter_substrings(stem)}
    shortest = [sub for sub in substrings if len(sub) == _SHORTEST_MATCH]
    if not shortest:
        return []
    starts = sequence(lit(1), F.length("word") - _SHORTEST_MATCH + 1)
    similar_words = (
        vocabulary.filter(F.length("word").between(_SHORTEST_MATCH, 4 * _LONGEST_STEM))
        .filter(col(label) > 0)
        .filter(
            exists(
                starts, lambda n: substring("word", n, _SHORTEST_MATCH).isin(shortest)
            )
        )
        .orderBy(desc(label), "word")
        .limit(max_entries)
    )
    shared = (
        max(
            (sub for sub in _iter_substrings(bytes(row["word"])) if sub in substrings),
            key=len,
        )
        for row in similar_words.collect()
    )
    return sorted(set(shared) - set(other_stems), key=lambda sub: (len(sub), sub))


def _iter_substrings(word: bytes) -> Iterator[bytes]:
    """Yield every substring of ``word`` with ``_SHORTEST_MATCH`` to ``_LONGEST_STEM`` bytes."""
    for start in range(len(word) - _SHORTEST_MATCH + 1):
        for end in range(
            start + _SHORTEST_MATCH, min(len(word), start + _LONGEST_STEM) + 1
        ):
            yield word[start:end]


def _build_features(evidence: Column) -> list[Column]:
    """Return an intercept and the log-scaled counts, bucketed coarsely enough to group by."""
    counts = (evidence["hits"], evidence["peak"], greatest(evidence["windows"], lit(1)))
    return [lit(1.0), *(F.round(4 * log2(1 + count)) / 4 for count in counts)]


def _calibrate(
    texts: DataFrame, labels: DataFrame, dictionaries: CompressionDictionaries
) -> ToxicityModel:
    """Fit a logistic regression per window threshold and return the model with the lowest loss.

    Window counts are computed without shuffling text, and only the counts are joined to the labels.
    A broadcast semi-join on at most ``LABEL_SLOTS`` id hash buckets skips most unlabelled texts.
    Rows are then aggregated by their bucketed features, so the number of feature buckets bounds the
    data collected to the driver.
    """
    bucket = pmod(xxhash64(col("doc_id").cast("string")), lit(LABEL_SLOTS)).alias(
        "slot"
    )
    label_buckets = broadcast(labels.select(bucket).distinct())
    candidates = texts.select("*", bucket).join(label_buckets, "slot", "left_semi")
    counts = candidates.select(
        "doc_id", dictionaries.evidence(candidates, BYTE_THRESHOLDS).alias("all")
    )
    labelled_counts = lookup_join(counts, labels, "doc_id")
    histogram_df = (
        labelled_counts.select(
            "toxic", posexplode_outer("all").alias("number", "evidence")
        )
        .groupBy("number", *_build_features(col("evidence")))
        .agg(count_if("toxic"), F.count("*"))
    )
    histogram = np.array(sorted(histogram_df.collect()), float).reshape(
        -1, len(histogram_df.columns)
    )
    fits = []
    for i, threshold in enumerate(BYTE_THRESHOLDS):
        subset = histogram[histogram[:, 0] == i]
        loss, weights = _fit_logistic(subset[:, 1:-2], subset[:, -2], subset[:, -1])
        fits.append((loss, threshold, weights))
    _, threshold, weights = min(fits)
    return ToxicityModel(dictionaries, threshold, weights)


def _fit_logistic(
    features: np.ndarray, toxic_counts: np.ndarray, row_counts: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Return the minimum loss and its weights, using damped Newton and a weak non-toxic prior."""
    prior = np.array([-3.0, 0.0, 0.0, 0.0])
    l2_strength = 0.25

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        penalty = l2_strength / 2 * np.sum((weights - prior) ** 2)
        return float(
            row_counts @ np.logaddexp(0, logits) - toxic_counts @ logits + penalty
        )

    weights, step = prior, np.ones_like(prior)
    while np.abs(step).max() > 1e-7:
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (row_counts * probs - toxic_counts) + l2_strength * (
            weights - prior
        )
        hessian = (features.T * row_counts * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + l2_strength * np.eye(len(prior)), gradient)
        while loss(weights - step) >= loss(weights) and np.abs(step).max() > 1e-7:
            step /= 2
        weights = weights - step
    return loss(weights), tuple(weights.tolist())
