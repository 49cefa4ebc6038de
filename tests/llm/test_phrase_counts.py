"""Tests for phrase counting over batches of word windows that are split into many ranges."""

import random
from collections import Counter

from edgeloom.llm import phrase_counts
from tests.samples import table
from tests.stages import recorded_stages


def test_frequent_bigrams_do_not_shuffle_one_row_per_distinct_window(spark):
    # Synthetic texts from a vocabulary so small that every bigram is frequent, while most windows are distinct.
    rng = random.Random(8)
    texts = [
        rng.choices("a b c d e f g é 字 \x01".split(" "), k=200) for _ in range(200)
    ]
    expected = Counter(
        ("en", *words[start : start + length])
        for words in texts
        for start in range(len(words))
        for length in range(min(5, len(words) - start) + 1)
    )
    texts_df = table(
        spark, [("en", " ".join(words)) for words in texts], "group string, text string"
    )
    with recorded_stages(spark) as stages:
        result = phrase_counts.count_phrases(texts_df, 5, 50).collect()
    frequent_phrases = [
        (path, count) for path, count in expected.items() if count >= 50
    ]
    assert sorted((tuple(path), count) for path, count in result) == sorted(
        frequent_phrases
    )
    assert sum(stage.rows_shuffled for stage in stages) < expected["en",] / 10
