"""Tests that harmonic packing respects size classes, preserves all tokens and keeps padding low."""

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from edgeloom.llm.packing import MIXED_SIZE_CLASS, pack_harmonic, place
from edgeloom.llm.tasks import sizes_to_bounds
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words
from tests.llm.encoding import reference_token_ids


def assert_valid_sequences(chunks, capacity: int) -> int:
    """Validate ``(sequence, offset, length, size class)`` rows and return the number of sequences."""
    sequences = defaultdict(list)
    for sequence_id, *chunk in chunks:
        sequences[sequence_id].append(chunk)
    for sequence_chunks in sequences.values():
        offsets, lengths, classes = zip(*sorted(sequence_chunks))
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        assert min(lengths) > 0 and sum(lengths) <= capacity
        if set(classes) != {MIXED_SIZE_CLASS}:
            assert (
                set(classes)
                == {capacity // length for length in lengths}
                == {len(sequence_chunks)}
            )
    return len(sequences)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    lengths=st.lists(st.integers(1, 90), min_size=1, max_size=60),
    capacity=st.integers(1, 64),
    classes=st.integers(2, 14),
    slack=st.sampled_from([0, 0.05, 1]),
)
def test_chunk_count_per_bin_matches_size_class(lengths, capacity, classes, slack):
    bounds = sizes_to_bounds(np.array(lengths))
    chunks = place(bounds, capacity, classes, slack)
    assert set(bounds[:-1]) <= set(chunks.begin)
    sizes = np.diff(chunks.begin, append=bounds[-1])
    assert_valid_sequences(
        zip(chunks.sequence, chunks.offset, sizes, chunks.size_class), capacity
    )


def reference_harmonic_packing(
    lengths: list[int], capacity: int, num_classes: int, slack: float
) -> list[list]:
    """Pack chunks one at a time and return the ``(begin, length)`` pairs in each sequence."""
    chunks, begin = [], 0
    for remaining in lengths:
        while remaining:
            size_class = capacity // remaining
            length = remaining
            should_split = size_class == 0 or (
                size_class < num_classes
                and remaining < (1 - slack) * (capacity // size_class)
            )
            if should_split and 0 < capacity // (size_class + 1) < remaining:
                length = capacity // (size_class + 1)
            chunks.append((begin, length))
            begin = begin + length
            remaining = remaining - length
    open_bins, full_bins = defaultdict(list), []
    for chunk in chunks:
        size_class = capacity // chunk[1]
        open_bins[size_class].append(chunk)
        if size_class < num_classes and len(open_bins[size_class]) == size_class:
            full_bins.append(open_bins.pop(size_class))
    sequences = sorted(full_bins, key=len)
    free_space = 0
    for begin, remaining in sorted(
        chunk for open_bin in open_bins.values() for chunk in open_bin
    ):
        while remaining:
            if not free_space:
                sequences.append([])
                free_space = capacity
            length = min(remaining, free_space)
            sequences[-1].append((begin, length))
            begin = begin + length
            remaining = remaining - length
            free_space = free_space - length
    return sequences


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    lengths=st.lists(st.integers(1, 90), min_size=1, max_size=60),
    capacity=st.integers(1, 64),
    classes=st.integers(2, 14),
    slack=st.sampled_from([0, 0.05, 1]),
)
def test_placement_matches_sequential_reference(lengths, capacity, classes, slack):
    chunks = place(sizes_to_bounds(np.array(lengths)), capacity, classes, slack)
    sizes = np.diff(chunks.begin, append=sum(lengths))
    actual = defaultdict(list)
    for sequence_id, _, *chunk in sorted(
        zip(chunks.sequence, chunks.offset, chunks.begin, sizes)
    ):
        actual[sequence_id].append(tuple(chunk))
    assert actual == dict(
        enumerate(reference_harmonic_packing(lengths, capacity, classes, slack))
    )


def test_full_slack_does_not_split_documents():
    chunks = place(
        sizes_to_bounds(np.array([7, 5, 4, 6, 4, 4])), capacity=12, classes=4, slack=1
    )
    assert chunks.sequence.tolist() == [0, 1, 2, 1, 2, 2]
    assert chunks.offset.tolist() == [0, 0, 0, 5, 4, 8]


def test_chunks_reassemble_into_original_documents(spark, word_tokenizer):
    rng = random.Random(3)
    texts = [
        " ".join(random_words(rng, int(rng.lognormvariate(3, 1)))) for _ in range(600)
    ] + EDGE_CASE_TEXTS
    docs_df = documents(spark, list(enumerate(texts)))
    chunks = pack_harmonic(
        docs_df, word_tokenizer, 2, capacity=256, pool_tokens=30_000
    ).collect()

    tokens_by_doc = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        assert chunk["start"] == len(tokens_by_doc[chunk["doc_id"]])
        tokens_by_doc[chunk["doc_id"]] += np.frombuffer(chunk["ids"], "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*reference_token_ids(word_tokenizer, text), 2]
        for doc_id, text in enumerate(texts)
    }
    assert all(
        chunk["doc_tokens"] == len(tokens_by_doc[chunk["doc_id"]]) for chunk in chunks
    )
    placements = [
        (c["sequence_id"], c["offset"], c["length"], c["size_class"]) for c in chunks
    ]
    assert 256 * assert_valid_sequences(placements, 256) < 1.02 * sum(
        map(len, tokens_by_doc.values())
    )


def test_duplicate_rows_null_ids_and_empty_input(spark, word_tokenizer):
    chunks_df = pack_harmonic(
        documents(spark, [(1, "a"), (1, "a"), (None, "")]), word_tokenizer, 2
    )
    placements = chunks_df.select("doc_id", "offset", "length").collect()
    assert placements == [(None, 0, 1), (1, 1, 2), (1, 3, 2)]
    assert pack_harmonic(documents(spark, []), word_tokenizer, 2).isEmpty()
