"""Test distributed block-matrix whitening against a local singular value decomposition."""

import math
from dataclasses import astuple

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from edgeloom.llm import queries, whitening
from edgeloom.llm.whitening import (
    apply_whitening,
    read_whitening,
    whiten,
    write_whitening,
)
from tests.samples import collect_as_dict, rows, table

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, block int, number int, whitened int, `a.b` int"


def make_vectors_df(spark, vector_rows):
    return table(spark, [(*row, 7, 7, 7, 7) for row in vector_rows], VECTORS_SCHEMA)


def reference_whitening(
    points: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the whitened points and the explained variance ratio of each component."""
    u, singular_values, vt = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    signs = np.sign([axis[np.abs(axis).argmax()] for axis in vt])
    whitened = u * signs * math.sqrt(len(points))
    return (
        whitened[:, :n_components],
        (singular_values**2 / np.sum(singular_values**2))[:n_components],
    )


def test_multi_block_whitening_with_large_offset_skew_and_invalid_rows(
    spark, monkeypatch
):
    rng = np.random.default_rng(21)
    points = np.round(40 * rng.normal(size=(600, 6)) @ rng.normal(size=(6, 6)))
    points[::3] = points[0]
    vector_rows = [(n, (point + 1e12).tolist()) for n, point in enumerate(points)]
    invalid_vectors = [
        None,
        [],
        [1.0] * 5,
        [None] * 6,
        [math.nan] * 6,
        [math.inf] * 6,
        [1e300] * 6,
    ]
    vector_rows += enumerate(invalid_vectors, start=600)

    max_partition_shares = []
    original_multiply = whitening.BlockMatrix.multiply

    def multiply_spy(left, right):
        product = original_multiply(left, right)
        partition_sizes = product.blocks.glom().map(len).collect()
        max_partition_shares.append(max(partition_sizes) / sum(partition_sizes))
        return product

    monkeypatch.setattr(whitening.BlockMatrix, "multiply", multiply_spy)
    result_df, model = whiten(
        make_vectors_df(spark, vector_rows), components=4, block_bytes=3200
    )
    monkeypatch.undo()
    assert len(max_partition_shares) == 2 and max(max_partition_shares) < 0.25

    actual = collect_as_dict(result_df.select("vec_id", "whitened"))
    expected, explained = reference_whitening(points, 4)
    assert np.abs([actual[n] for n in range(600)] - expected).max() < 1e-9
    assert model.rows == 600 and model.explained == pytest.approx(explained, rel=1e-12)
    assert [actual[n] for n in range(600, len(vector_rows))] == [None] * len(
        invalid_vectors
    )
    assert rows(result_df.select("block", "number", "`a.b`").distinct()) == [(7, 7, 7)]

    new_df = make_vectors_df(
        spark, [(None, vector_rows[5][1]), (None, vector_rows[5][1]), (1, [2.0])]
    )
    transformed = [row[-2] for row in rows(apply_whitening(new_df, model))]
    assert transformed == [pytest.approx(actual[5]), pytest.approx(actual[5]), None]


def test_drops_zero_variance_components_and_whitens_tied_components(spark):
    corners = [
        (n, [x, y, x + y, 5.0])
        for n, (x, y) in enumerate([(1, 0), (0, 1), (-1, 1)] * 2)
    ]
    result_df, model = whiten(
        make_vectors_df(spark, [(n, [v * (-1) ** n for v in c]) for n, c in corners])
    )
    actual = np.array([row["whitened"] for row in result_df.collect()])
    assert model.variances.shape == (3,) and np.cov(
        actual.T, bias=True
    ) == pytest.approx(np.eye(3))


def test_handles_identical_vectors_and_empty_input(spark):
    result_df, model = whiten(make_vectors_df(spark, [(1, [0.1, 0.7])] * 3))
    assert (
        rows(result_df.select("whitened")) == [([],)] * 3 and model.total_variance == 0
    )
    result_df, model = whiten(make_vectors_df(spark, []))
    assert result_df.isEmpty() and model.rows == 0 and not len(model.explained)


@pytest.mark.parametrize("count", [0, 1, 9], ids=["no rows", "no components", "fitted"])
def test_saved_model_round_trips_and_is_not_overwritten(spark, tmp_path, count):
    points = np.random.default_rng(3).normal(1e9, size=(count, 3))
    _, model = whiten(make_vectors_df(spark, enumerate(points.tolist())), components=2)
    path = str(tmp_path / "model")
    write_whitening(spark, model, path)
    with pytest.raises(AnalysisException, match="already exists"):
        write_whitening(spark, model, path)
    assert all(
        map(np.array_equal, astuple(read_whitening(spark, path)), astuple(model))
    )


def test_read_whitening_rejects_non_model_table(spark, tables):
    with pytest.raises(ValueError, match="does not hold one whitening model"):
        read_whitening(spark, f"{tables}/embeddings.parquet")


def test_builtin_query_whitens_fixed_point_vectors(spark, tables):
    embeddings = pq.read_table(f"{tables}/embeddings.parquet").sort_by("vec_id")
    points = (
        np.floor(64 * np.array(embeddings["embedding"].to_pylist())).astype(int)
        + 1_000_000
    )
    actual = queries.whitened_embeddings(spark, tables).toPandas()
    actual = actual.sort_values(["vec_id", "component"])
    expected, explained = reference_whitening(points, 32)
    deviations = ((len(points) * points - points.sum(axis=0)) ** 2).sum(axis=1)
    assert np.abs(actual["whitened"] - expected.ravel()).max() < 1e-8
    assert actual["deviation"].tolist() == np.repeat(deviations, 32).tolist()
    assert actual["explained"][:32].tolist() == pytest.approx(explained)
    assert set(actual["n"]) == {len(points)} and actual["identity_error"].max() < 1e-10


def test_builtin_query_returns_no_rows_without_valid_vectors(spark, tmp_path):
    make_vectors_df(spark, [(1, None), (2, [math.nan])]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert not queries.whitened_embeddings(spark, str(tmp_path)).collect()
