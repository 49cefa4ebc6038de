"""Tests that collocations from merged count streams match a brute-force, in-memory phrase count."""

import random
import re
import string
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from edgeloom.llm import collocations, phrase_counts
from edgeloom.llm.collocations import mine_collocations
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words
from tests.samples import rows, table
from tests.settings import session_settings
from tests.stages import recorded_stages

LANGUAGES = ["en", "en", "pt br%", "", None, "und"]
LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_collocations(
    texts, max_words: int, min_count: int, share: Fraction
) -> list[tuple]:
    """Return the ranked collocations for the ``texts`` of a single language."""
    counts, total_words = Counter(), 0
    for text in texts:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER_CASE)
        ):
            words = re.findall(r"[^ \t]+", segment)
            total_words += len(words)
            for ngram_size in range(1, max_words + 1):
                counts.update(zip(*(words[start:] for start in range(ngram_size))))
    phrases = {
        " ".join(words): n
        for words, n in counts.items()
        if n >= min_count and words[1:]
    }
    results = []
    for phrase, count in phrases.items():
        containing_phrases = {
            other for other in phrases if f" {phrase} " in f" {other} "
        }
        containing_counts = [phrases[other] for other in containing_phrases - {phrase}]
        if max(containing_counts, default=0) < share * count:
            words = tuple(phrase.split(" "))
            split_counts = [
                (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            ]
            scores = [
                1000 * count * total_words // (left * right)
                for left, right in split_counts
            ]
            weakest_split = split_counts[scores.index(min(scores))]
            results.append(
                (
                    phrase,
                    count,
                    *weakest_split,
                    total_words,
                    min(scores),
                    max(containing_counts, default=0),
                )
            )
    results.sort(key=lambda row: (-row[5], -row[1], row[0]))
    return [(*row, rank) for rank, row in enumerate(results, start=1)]


@pytest.mark.parametrize(
    "max_words, min_count, share, filter_bits", [(5, 4, 1, 2**28), (3, 9, 0.5, 64)]
)
def test_counts_scores_and_ranks_match_reference(
    spark, monkeypatch, max_words, min_count, share, filter_bits
):
    rng = random.Random(22)
    fragments = [
        *"aab",
        "A",
        "a\x01",
        "\xc9",
        "\U0001f600",
        "￮",
        "new york city",
        "to be or not to be",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", "\n", "\x0b", "?!"]
    texts = [
        "".join(
            rng.choice(fragments + random_words(rng, 1)) + rng.choice(separators)
            for _ in range(size)
        )
        for size in rng.choices(range(40), k=150)
    ]
    texts += [*EDGE_CASE_TEXTS, "on and " * 30_000, *["said once again"] * 60]
    doc_rows = [*enumerate(texts), (0, texts[0])]
    language = lit(LANGUAGES)[col("doc_id") % len(LANGUAGES)]
    docs = documents(spark, doc_rows).withColumns({"lang": language, "group": lit(7)})

    # Many range partitions and small Arrow batches put most phrases near a boundary.
    monkeypatch.setattr(phrase_counts, "LARGEST_FILTER_BITS", filter_bits)
    monkeypatch.setattr(collocations, "width_for", lambda *_: 23)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        actual = rows(mine_collocations(docs, max_words, min_count, share))

    expected = []
    for lang in {"und" if lang is None else lang for lang in LANGUAGES}:
        lang_values = (lang, None) if lang == "und" else (lang,)
        lang_texts = [
            text
            for doc_id, text in doc_rows
            if LANGUAGES[doc_id % len(LANGUAGES)] in lang_values
        ]
        ranked = reference_collocations(
            lang_texts, max_words, min_count, Fraction(share)
        )
        expected += [(lang, *row) for row in ranked]
    assert len(expected) > 30 and actual == sorted(expected)


def test_scores_do_not_overflow_64_bits_and_top_limits_results(spark, monkeypatch):
    total = 10**14 + 3
    left_count = 10**13 + 7
    right_count = 10**12 + 9
    pair_count = 10**11 + 1
    counts_by_path = {
        "": total,
        "a": left_count,
        "b": right_count,
        "ab": pair_count,
        "ba": 100,
    }
    count_rows = [(["en", *words], count) for words, count in counts_by_path.items()]
    counts_df = table(spark, count_rows, "path array<string>, count long")
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts_df)
    docs = documents(spark, []).withColumn("lang", lit("en"))
    score = 1000 * pair_count * total // (left_count * right_count)
    expected_row = (
        "en",
        "a b",
        pair_count,
        left_count,
        right_count,
        total,
        score,
        0,
        1,
    )
    assert rows(mine_collocations(docs, top=1)) == [expected_row]


@pytest.mark.parametrize("texts", [[], [None, "", " .\n"]])
def test_input_without_words_returns_no_phrases(spark, texts):
    docs = documents(spark, [(None, text) for text in texts]).withColumn(
        "lang", lit(None)
    )
    assert not mine_collocations(docs).collect()


def test_task_combines_windows_across_arrow_batches_before_shuffle(spark):
    text = " ".join(f"w{n}" for n in range(50))
    texts = spark.range(0, 400, 1, 1).select(
        lit("en").alias("group"), lit(text).alias("text")
    )
    small_batch_settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    with session_settings(spark, small_batch_settings), recorded_stages(
        spark
    ) as stages:
        counts = Counter(
            count for _, count in phrase_counts.count_phrases(texts, 2, 5).collect()
        )
    assert counts == {400: 50 + 49, 400 * 50: 1}
    assert max(stage.rows_shuffled for stage in stages) < 200
