"""Tests for benchmark decontamination against a brute-force sliding-window search."""

import random
import re
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgeloom.llm import decontamination
from edgeloom.llm.decontamination import (
    BenchmarkSearcher,
    drop_contaminated,
    find_benchmark_passages,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words
from tests.samples import rows, table

SMALL_VOCAB_TEXTS = st.lists(
    st.sampled_from(["a", "A,", "b", "c", "\xe9", "-"]), max_size=30
).map(" ".join)


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlap(text: str | None, items, ngram_size: int) -> tuple:
    """Return the word count, the matched spans and the IDs of the matched benchmark items."""
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, passage in ((item_id, split_words(item)) for item_id, item in items):
        size = min(ngram_size, len(passage))
        ngrams = {
            tuple(passage[n : n + size]) for n in range(len(passage) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    runs = [
        list(run)
        for is_matched, run in groupby(
            range(len(words)), matched_positions.__contains__
        )
        if is_matched
    ]
    return (
        len(words),
        [(run[0], run[-1] + 1) for run in runs],
        sorted(map(str, matched_ids - {None})),
    )


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_skip_search_matches_brute_force(monkeypatch, hashes_collide):
    monkeypatch.setattr(decontamination, "WORDS_PER_CURSOR", 7)
    if hashes_collide:
        monkeypatch.setattr(decontamination, "_MIXER", decontamination._MIXER * 0)

    @settings(max_examples=150, deadline=None, derandomize=True, database=None)
    @given(
        st.lists(SMALL_VOCAB_TEXTS, max_size=4),
        st.lists(SMALL_VOCAB_TEXTS, max_size=5),
        st.integers(1, 7),
    )
    def check(passages, texts, ngram_size):
        ids = pa.array(map(str, range(len(passages))), pa.string())
        items = pa.table({"item_id": ids, "text": pa.array(passages, pa.string())})
        texts = [*texts, " b ".join(passages)]
        assert [
            (
                row["n_words"],
                [tuple(s.values()) for s in row["spans"]],
                sorted(row["item_ids"]),
            )
            for row in BenchmarkSearcher(items, ngram_size)(pa.array(texts)).to_pylist()
        ] == [
            brute_force_overlap(text, list(enumerate(passages)), ngram_size)
            for text in texts
        ]

    check()


@pytest.mark.parametrize("part_bytes", [2**20, 200, 8])
def test_edge_cases_match_brute_force_for_any_shard_size(spark, part_bytes):
    rng = random.Random(4)
    passage = random_words(rng, 40)
    items = [
        (10, " ".join(passage[:25])),
        (9, " ".join(passage[12:])),
        (9, "Short one"),
        (None, "x"),
    ]
    items += [(3, None), (4, "?!")]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(passage[:9]),
        "-\n".join(passage).upper(),
        "short",
        "one short, ONE",
    ]
    texts.append(" ".join(random_words(rng, 30_000) + passage[-10:]))
    docs_df = documents(spark, [(None, text) for text in 2 * texts])
    benchmark_df = table(spark, items, "item_id bigint, text string")

    result = find_benchmark_passages(
        docs_df, benchmark_df, part_bytes=part_bytes
    ).collect()
    assert len(result) == 2 * len(texts)
    for row in result:
        assert (row.n_words, row.spans, row.item_ids) == brute_force_overlap(
            row.text, items, 10
        )
        assert (
            row.n_hit == sum(end - start for start, end in row.spans)
            and row["a.b"] == 7
        )


def test_sharded_search_materializes_only_matches(spark, monkeypatch):
    materialized = []
    materialize = decontamination.materialize

    def materialize_spy(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    texts = 50 * ["red green blue"] + [f"plain {n}" for n in range(50)]
    benchmark_df = table(
        spark, [(1, "red"), (2, "green"), (3, "blue")], "item_id int, text string"
    )
    result_df = find_benchmark_passages(
        documents(spark, [*enumerate(texts)]), benchmark_df, part_bytes=4
    )
    assert (
        result_df.filter("n_hit = 3 AND size(spans) = 1 AND size(item_ids) = 3").count()
        == 50
    )
    assert result_df.filter("n_hit = 0").count() == 50
    assert len(materialized) == 3 and all(matches.rows == 1 for matches in materialized)


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, "a")])
    benchmark_df = table(spark, [(1, "a")], "item_id int, text string")
    assert rows(drop_contaminated(docs_df, benchmark_df.limit(0))) == rows(docs_df)
    assert find_benchmark_passages(docs_df.limit(0), benchmark_df).isEmpty()
