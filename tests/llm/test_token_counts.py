"""Test that statistics derived from the length histogram match those of the raw token counts."""

import random
from collections import Counter

from edgeloom.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words
from tests.llm.encoding import reference_token_ids
from tests.samples import collect_as_dict


def test_totals_quantiles_and_truncation_match_brute_force(spark, byte_tokenizer):
    rng = random.Random(1)
    texts = [
        " ".join(random_words(rng, rng.randrange(12))) for _ in range(43)
    ] + EDGE_CASE_TEXTS
    lengths = sorted(
        len(reference_token_ids(byte_tokenizer, text)) for text in 2 * texts
    )
    histogram_df = length_histogram(
        documents(spark, [(None, t) for t in 2 * texts]), byte_tokenizer
    )

    assert histogram_df.first()["total_tokens"] == sum(lengths)
    assert collect_as_dict(
        histogram_df.select("n_tokens", "n_docs", "share_at_most", "truncated_tokens")
    ) == {
        n: (count, sum(x <= n for x in lengths) / 100, sum(min(x, n) for x in lengths))
        for n, count in Counter(lengths).items()
    }
    quantiles_df = length_quantiles(
        histogram_df, [percent / 100 for percent in range(101)]
    )
    assert collect_as_dict(quantiles_df) == {
        n / 100: lengths[max(n - 1, 0)] for n in range(101)
    }
    limits = [*range(50), 10**12]
    assert collect_as_dict(truncated_totals(histogram_df, limits)) == {
        limit: (
            sum(x > limit for x in lengths),
            sum(min(x, limit) for x in lengths),
            sum(max(x - limit, 0) for x in lengths),
        )
        for limit in limits
    }


def test_empty_input_returns_empty_histogram(spark, byte_tokenizer):
    assert length_histogram(documents(spark, []), byte_tokenizer).isEmpty()
