"""Test best-fit packing against a linear search, and that written matrices decode to the input texts."""

import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from edgeloom.llm.queries import BYTE_END_ID
from edgeloom.llm.token_matrices import (
    best_fit_decreasing,
    pack_best_fit,
    read_matrices,
    write_matrices,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words
from tests.llm.encoding import library_tokenizer, reference_token_ids


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(data=st.data(), capacity=st.integers(1, 33))
def test_best_fit_decreasing_matches_linear_search(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=40))
    bins, offsets = best_fit_decreasing(lengths, capacity)
    bin_loads = defaultdict(int)
    for item in sorted(range(len(lengths)), key=lambda n: -lengths[n]):
        best_fit_load = max(
            (n for n in bin_loads.values() if n + lengths[item] <= capacity), default=0
        )
        assert offsets[item] == bin_loads[bins[item]] == best_fit_load
        bin_loads[bins[item]] += lengths[item]


def test_written_matrices_decode_to_input_texts(spark, byte_tokenizer, tmp_path):
    rng = random.Random(2)
    texts = [" ".join(random_words(rng, rng.randrange(40))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "not the <|endoftext|>"]
    docs_df = documents(spark, list(enumerate(texts)))
    packed_df = pack_best_fit(
        docs_df, byte_tokenizer, BYTE_END_ID, context=64, pool_tokens=8000
    )
    sequences = write_matrices(packed_df, str(tmp_path / "out")).collect()

    segments = defaultdict(dict)
    for row in sequences:
        token_ids, positions = (
            np.frombuffer(row[name], "<u2") for name in ("input_ids", "position_ids")
        )
        boundaries = [*row["cu_seqlens"], 64]
        assert positions.tolist() == [
            n for size in np.diff(boundaries) for n in range(size)
        ]
        assert set(token_ids[boundaries[-2] :]) <= {BYTE_END_ID}
        for doc_id, doc_start, (begin, end) in zip(
            row["doc_ids"], row["doc_starts"], pairwise(boundaries)
        ):
            segments[doc_id][doc_start] = token_ids[begin:end].tolist()
    for doc_id, text in enumerate(texts):
        token_ids = [
            n
            for doc_start in sorted(segments[doc_id])
            for n in segments[doc_id][doc_start]
        ]
        assert sorted(segments[doc_id]) == list(range(0, len(token_ids), 64))
        assert token_ids == [*reference_token_ids(byte_tokenizer, text), BYTE_END_ID]
        assert library_tokenizer(byte_tokenizer).decode(token_ids) == (text or "")
    total_tokens = sum(row["cu_seqlens"][-1] for row in sequences)
    assert (
        len({row["sequence_id"] for row in sequences})
        == len(sequences)
        < 1.01 * total_tokens / 64
    )

    batches = [
        b
        for file in tmp_path.glob("out/*.parquet")
        for b in read_matrices(str(file), 50)
    ]
    assert sum(batch.n_tokens.sum() for batch in batches) == total_tokens
    for batch in batches:
        assert batch.input_ids.shape == (len(batch.n_tokens), 64)
        expected_positions = np.concatenate(
            [np.arange(size) for size in np.diff(batch.cu_seqlens)]
        )
        assert (batch.position_ids.ravel() == expected_positions).all()


def test_handles_uint32_token_ids_duplicate_rows_and_null_doc_ids(
    spark, byte_tokenizer
):
    docs_df = documents(spark, [(1, "a"), (1, "a"), (None, None)])
    (row,) = pack_best_fit(docs_df, byte_tokenizer, end_id=70_000, context=6).collect()
    assert np.frombuffer(row["input_ids"], "<u4").tolist() == [
        64,
        70_000,
        64,
        *[70_000] * 3,
    ]
    assert (row["doc_ids"], row["cu_seqlens"]) == ([1, 1, None], [0, 2, 4, 5])


def test_empty_input_returns_no_sequences(spark, byte_tokenizer, tmp_path):
    packed_df = pack_best_fit(documents(spark, []), byte_tokenizer, BYTE_END_ID)
    assert write_matrices(packed_df, str(tmp_path / "out")).isEmpty()
