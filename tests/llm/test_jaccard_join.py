"""Tests that the Jaccard similarity join finds the same components as an all-pairs comparison."""

import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgeloom.llm.jaccard_join import (
    BLOCK_BYTES,
    TEXT_BYTES_PER_REPORT,
    choose_block_count,
    near_duplicate_groups,
    overlap_reaches,
)
from edgeloom.plans.sessions import get_isolated_session
from edgeloom.plans.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_words,
    connected_component_labels,
)
from tests.samples import collect_as_dict

SETS = st.sets(st.integers(0, 150), min_size=1, max_size=120)


def brute_force_jaccard_components(
    records, threshold_percent: int, shingle_size: int
) -> dict:
    shingles = defaultdict(set)
    for doc_id, text in records:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc_id] |= {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    shingles.pop(None, None)
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap
        >= threshold_percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    labels = connected_component_labels(shingles, edges)
    component_sizes = Counter(labels.values())
    return {
        doc_id: (len(shingles[doc_id]), labels[doc_id], component_sizes[labels[doc_id]])
        for doc_id in shingles
    }


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(one=SETS, other=SETS)
def test_suffix_filter_has_no_false_negatives(one, other):
    arrays = (np.array(sorted(one)), np.array(sorted(other)))
    overlap = len(one & other)
    assert overlap_reaches(*arrays, overlap) and not overlap_reaches(
        *arrays, overlap + 1
    )


@pytest.mark.parametrize("corpus_bytes", [10**power for power in (3, 9, 12, 13)])
def test_block_count_keeps_reports_linear_in_corpus_size(corpus_bytes):
    num_blocks = choose_block_count(corpus_bytes, width=200)
    assert corpus_bytes / num_blocks <= BLOCK_BYTES
    assert (num_blocks - 1) ** 2 <= corpus_bytes / TEXT_BYTES_PER_REPORT


def test_clusters_chains_shared_passages_and_edge_cases_match_brute_force(spark):
    rng = random.Random(6)
    base, passage, chain_words, long_doc = (
        random_words(rng, size) for size in (90, 40, 400, 20_000)
    )
    texts = [replace_random_words(rng, base, rng.randrange(5)) for _ in range(120)]
    texts += [random_words(rng, rng.randrange(25)) + passage for _ in range(60)]
    texts += [chain_words[start : start + 60] for start in range(0, 300, 7)]
    # Sets of 3, 4 and 6 shingles: the similarity of the first two is exactly at the threshold.
    texts += [
        long_doc[:7],
        long_doc[:8],
        long_doc[:10],
        long_doc,
        replace_random_words(rng, long_doc, 300),
        ["ha"] * 9,
        ["HA"] * 5,
    ]
    texts = [" ".join(words) for words in texts]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A\vb", "a b", "\xc9", "\xe9"]
    rng.shuffle(texts)
    records = [
        *enumerate(texts, start=-3),
        (0, texts[3]),
        (1, "more words"),
        (None, texts[0]),
    ]
    session = get_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    result_df = near_duplicate_groups(documents(session, records), block_bytes=100_000)
    assert collect_as_dict(result_df) == brute_force_jaccard_components(records, 75, 5)


def test_small_vocabulary_with_custom_threshold(spark):
    rng = random.Random(7)
    records = [
        (n, " ".join(rng.choices("abcde", k=rng.randint(2, 12)))) for n in range(150)
    ]
    result_df = near_duplicate_groups(
        documents(spark, records), similarity=0.6, shingle_words=2
    )
    assert collect_as_dict(result_df) == brute_force_jaccard_components(records, 60, 2)


@pytest.mark.parametrize("content", [[], [(1, None), (2, None)]])
def test_empty_or_all_null_input(spark, content):
    assert collect_as_dict(
        near_duplicate_groups(documents(spark, content))
    ) == brute_force_jaccard_components(content, 75, 5)


def test_materialize_reuses_python_workers_of_caller_session(spark):
    def get_parent_pids(batches):
        for _ in batches:
            yield pa.record_batch({"daemon": [os.getppid()]})

    daemon_pids_df = spark.range(0, 1, 1, 1).mapInArrow(get_parent_pids, "daemon long")
    assert materialize(daemon_pids_df).frame.collect() == daemon_pids_df.collect()
