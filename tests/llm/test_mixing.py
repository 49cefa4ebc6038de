"""Tests that source mixing matches reference weighted sampling, meets its targets and favours quality."""

import math
import random
import re
from collections import Counter

import pytest
import xxhash

from edgeloom.llm import queries
from edgeloom.llm.mixing import (
    cut_partial_copies,
    measure_texts,
    mix_sources,
    repeat_for_mix,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.samples import collect_as_dict, rows, table
from tests.settings import session_settings

SPARK_HASH_SEED = 42
DOCS_SCHEMA = "doc_id long, source string, size long, quality double, key int, `row` int, taken int"
WEIGHTS_SCHEMA = "source string, weight double"


def mixed(spark, records, weights, **options):
    docs_df = table(spark, [(*row, 7, 7, 7) for row in records], DOCS_SCHEMA)
    return mix_sources(docs_df, table(spark, weights, WEIGHTS_SCHEMA), **options)


def reference_source_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    """Return each source's target size, capping one source at a time and redistributing its excess."""
    targets = dict.fromkeys(sizes, 0)
    uncapped = sizes.keys() & weights.keys()
    while uncapped:
        scale = budget / sum(weights[source] for source in uncapped)
        over_cap = [
            source
            for source in uncapped
            if scale * weights[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets[over_cap[0]] = max_epochs * sizes[over_cap[0]]
        budget -= targets[over_cap[0]]
        uncapped.remove(over_cap[0])
    return targets


def reference_sampling_key(doc_id: int, quality: float, seed: int) -> float:
    state = xxhash.xxh64_intdigest(seed.to_bytes(8, "little"), SPARK_HASH_SEED)
    bits = xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little"), state) >> 12
    return -math.log((bits + 0.5) / 2**52) / quality


def test_mix_matches_local_weighted_sampling(spark):
    rng = random.Random(23)
    frequencies = {"hot": 50, "small": 6, "tiny": 1, None: 9, "mid": 30, "unlisted": 4}
    sources = rng.choices(list(frequencies), frequencies.values(), k=900)
    records = [
        (n, source, rng.randrange(60), rng.uniform(0.1, 2))
        for n, source in enumerate(sources)
    ]
    weights = {"hot": 1, "small": 2, "tiny": 9, None: 2, "mid": 4, "absent": 50}
    sizes = Counter()
    for _, source, size, _ in records:
        sizes[source] += size
    targets = reference_source_targets(sizes, weights, sizes.total(), 3)
    assert [targets[source] / sizes[source] for source in ("tiny", "small")] == [3, 3]

    remainders = {source: round(targets[source]) % sizes[source] for source in sizes}
    expected = {}
    for doc_id, source, size, _ in sorted(
        records, key=lambda row: reference_sampling_key(row[0], row[3], seed=5)
    ):
        extra = min(size, remainders[source])
        remainders[source] -= extra
        sampled_size = round(targets[source]) // sizes[source] * size + extra
        expected[doc_id] = (
            sizes[source],
            pytest.approx(targets[source]),
            sampled_size,
            7,
            7,
        )

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = mixed(spark, records, weights.items(), seed=5)
    actual_df = result_df.select(
        "doc_id", "source_size", "target", "taken", "key", "row"
    )
    assert collect_as_dict(actual_df) == expected
    lengths = collect_as_dict(repeat_for_mix(result_df).groupBy("doc_id").sum("length"))
    assert lengths == {doc_id: row[2] for doc_id, row in expected.items() if row[2]}


def test_small_sample_selects_documents_in_proportion_to_quality(spark):
    records = [
        (n, "web", 1, [1.0, 3.0, 0.0, None, math.nan][n % 5]) for n in range(50_000)
    ]
    sample_df = mixed(spark, records, [("web", 1)], budget=0.02).filter("taken > 0")
    counts_by_quality = collect_as_dict(sample_df.groupBy("quality").count())
    assert (
        counts_by_quality.keys() == {1, 3} and sum(counts_by_quality.values()) == 1000
    )
    assert 2.4 < counts_by_quality[3] / counts_by_quality[1] < 3.4


def test_duplicate_rows_missing_values_and_budget_above_epoch_cap(spark):
    records = [(1, "a", 10, 1.0)] * 3
    records += [(None, "b", 4, None), (2, "b", None, 1.0), (3, "c", 0, 1.0)]
    weights = [("a", 0.5), ("a", 0.5), ("b", 1), ("c", 1), ("b", None), ("a", math.nan)]
    sampled_sizes = rows(mixed(spark, records, weights).select("source", "taken"))
    assert sampled_sizes == [
        ("a", 2),
        ("a", 10),
        ("a", 10),
        ("b", 0),
        ("b", 12),
        ("c", 0),
    ]
    capped_df = mixed(spark, records, weights, budget=9, max_epochs=2)
    assert collect_as_dict(capped_df.groupBy("source").sum("taken")) == {
        "a": 60,
        "b": 8,
        "c": 0,
    }


def test_empty_input_returns_empty_result(spark):
    assert not mixed(spark, [], [("a", 1)]).collect()


def test_word_count_and_lexical_diversity_of_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a b A c", "spam " * 50_000]
    docs_df = documents(spark, list(enumerate(texts)))
    metrics = collect_as_dict(
        measure_texts(docs_df).select("doc_id", "size", "quality")
    )
    for doc_id, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        lexical_diversity = math.log(1 + len(set(words)), 1 + max(len(words), 1))
        assert metrics[doc_id] == (len(words), pytest.approx(lexical_diversity))


def test_partial_copy_truncates_at_word_boundary_and_preserves_whitespace(spark):
    # Synthetic texts; a no-break space and a Unicode line separator do not split words.
    texts = [
        *EDGE_CASE_TEXTS,
        " A\tb\xa0c \r\n\N{GRINNING FACE}\vd\u2028e\ff ",
        "spam  " * 50_000,
    ]
    records, expected = [], {}
    for text in texts:
        word_ends = [
            word.end() for word in re.finditer(r"[^\x20\x09-\x0D]+", text or "")
        ]
        for length in (None, 1, 2, 3, 4, 5, 49_999):
            is_partial = length is not None and length < len(word_ends)
            expected[len(records)] = (
                text[: word_ends[length - 1]] if is_partial else text
            )
            records.append((len(records), text, len(word_ends), length))
    copies_df = table(spark, records, "use long, text string, size long, length long")
    assert (
        collect_as_dict(cut_partial_copies(copies_df).select("use", "text")) == expected
    )
    assert not cut_partial_copies(copies_df.limit(0)).collect()


def test_mixed_word_counts_match_targets(spark):
    records = [
        (n, "rare" if n < 4 else "web", "word " * (7 + n % 2)) for n in range(20)
    ]
    docs_df = table(spark, records, "doc_id long, source string, text string")
    mix_df = mix_sources(
        measure_texts(docs_df),
        table(spark, [("rare", 47), ("web", 103)], WEIGHTS_SCHEMA),
    )
    word_counts = Counter()
    for row in cut_partial_copies(repeat_for_mix(mix_df)).collect():
        word_counts[row.source] += len(row.text.split())
    assert word_counts == {"rare": 47, "web": 103}


def test_source_mix_query_meets_all_targets(spark, tables):
    sizes = Counter()
    for row in spark.read.parquet(f"{tables}/documents.parquet").collect():
        sizes[row.source] += len(re.findall(r"[^\x20\x09-\x0D]+", row.text))
    weights = dict(zip(sorted(sizes), (5, 2, 1) * len(sizes)))
    targets = reference_source_targets(sizes, weights, sizes.total(), 3)
    result_df = queries.source_mix(spark, tables)
    assert result_df.filter("taken > 3 * size").isEmpty()
    assert collect_as_dict(
        result_df.groupBy("source", "source_size", "target").sum("taken")
    ) == {
        source: (sizes[source], pytest.approx(target), pytest.approx(target, abs=0.501))
        for source, target in targets.items()
    }
