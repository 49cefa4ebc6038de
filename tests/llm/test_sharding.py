"""Test that the Feistel shuffle is an invertible permutation, independent of row order and partitioning."""

import math
import struct
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col

from edgeloom.llm.sharding import (
    FeistelPermutation,
    assign_shards,
    row_number_at,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.samples import get_executed_plan, rows

SPARK_HASH_SEED = 42


def reference_shuffle_position(index: int, size: int, seed: int) -> int:
    radix = math.isqrt(size - 1) + 1
    while True:
        digits = list(divmod(index, radix))
        for round_idx in range(6):
            digest = SPARK_HASH_SEED
            for fmt, value in (
                ("<q", seed),
                ("<i", round_idx),
                ("<q", digits[1 - round_idx % 2]),
            ):
                digest = xxhash.xxh64_intdigest(struct.pack(fmt, value), digest)
            digits[round_idx % 2] = (
                digits[round_idx % 2] + digest - (digest >> 63 << 64)
            ) % radix
        index = digits[0] * radix + digits[1]
        if index < size:
            return index


def test_shard_assignment_matches_reference_feistel_network(spark):
    sharded_df = assign_shards(
        documents(spark, [(3 * n, "x") for n in range(170)]), 7, seed=9
    )
    locations = (
        divmod(reference_shuffle_position(n, 170, seed=9), 7) for n in range(170)
    )
    expected = [(3 * n, n, *location) for n, location in enumerate(locations)]
    assert rows(sharded_df.select("doc_id", "row_number", "slot", "shard")) == expected


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 1025])
def test_permutation_round_trip(spark, size):
    permutation = FeistelPermutation(size, seed=size)
    permuted_df = spark.range(0, size, 1, 1).withColumn(
        "position", permutation.forward(col("id"))
    )
    _, positions, restored = zip(
        *rows(permuted_df.select("*", permutation.backward(col("position"))))
    )
    assert sorted(positions) == list(restored) == list(range(size))
    assert size < 1000 or abs(np.corrcoef(positions, restored)[0, 1]) < 0.1


def test_permutation_scales_to_trillion_rows(spark):
    size = 10**12 + 7
    permutation = FeistelPermutation(size)
    permuted_df = spark.range(size - 50, size, 1, 1).withColumn(
        "position", permutation.forward(col("id"))
    )
    is_restored = permutation.backward(col("position")) == col("id")
    assert permuted_df.filter(is_restored & (col("position") < size)).count() == 50


def test_shards_are_balanced_and_depend_only_on_rows_and_seed(spark, tmp_path):
    doc_rows = [(n, f"text {n}") for n in range(60)] + [
        (7, text) for text in EDGE_CASE_TEXTS
    ]
    doc_rows += [(None, "no id"), *[(9, "a copy")] * 30]
    sharded_df = assign_shards(documents(spark, doc_rows), shards=8)
    sharded_rows = rows(sharded_df.select("shard", "slot", "doc_id", "text"))
    assert [row[:2] for row in sharded_rows] == sorted(
        (n % 8, n // 8) for n in range(len(doc_rows))
    )
    assert Counter(row[2:] for row in sharded_rows) == Counter(doc_rows)
    assert "Python" not in get_executed_plan(sharded_df)

    computed_row_number = row_number_at(col("shard"), col("slot"), len(doc_rows), 8)
    assert sharded_df.filter(computed_row_number != col("row_number")).isEmpty()
    repartitioned_df = documents(spark, doc_rows[::-1]).repartition(5)
    assert rows(assign_shards(repartitioned_df, 8)) == rows(sharded_df)
    assert rows(assign_shards(repartitioned_df, 8, seed=1)) != rows(sharded_df)

    write_shards(sharded_df, str(tmp_path / "out"))
    files = sorted(tmp_path.glob("out/shard=2/*.parquet"))
    assert [
        n for file in files for n in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(12))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 3).isEmpty()
