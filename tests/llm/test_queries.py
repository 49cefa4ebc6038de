"""Test the built-in corpus queries on the sample tables."""

import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from edgeloom.llm import queries
from tests.compare import assert_same_table, connect
from tests.llm.encoding import reference_token_ids
from tests.samples import rows

REFERENCE_SQL_BY_QUERY = {
    queries.jaccard_components: queries.JACCARD_COMPONENTS_SQL,
    queries.benchmark_overlap: queries.BENCHMARK_OVERLAP_SQL,
    queries.url_verdicts: queries.URL_VERDICTS_SQL,
    queries.collocations: queries.COLLOCATIONS_SQL,
}


@pytest.fixture(scope="module")
def folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def read_column_mapping(
    folder: str, table_name: str, key_col: str, value_col: str
) -> dict:
    columns = pq.read_table(f"{folder}/{table_name}.parquet").to_pydict()
    return dict(zip(columns[key_col], columns[value_col]))


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, folder, query):
    with connect(folder) as conn:
        assert_same_table(
            query(spark, folder).toArrow(),
            pa.table(conn.sql(REFERENCE_SQL_BY_QUERY[query])),
        )


def test_toxicity_precision_and_recall_on_holdout_set(spark, folder):
    labels = read_column_mapping(folder, "labels", "doc_id", "toxic")
    scored_rows = queries.toxicity_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored_rows
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scored_rows if row.held_out
    )
    assert confusion_matrix[1, 1] >= 4 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1], 1
    )


def test_nearest_neighbour_recall(spark, folder):
    vectors = read_column_mapping(folder, "embeddings", "vec_id", "embedding")
    points = np.array([vectors[vec_id] for vec_id in range(len(vectors))])
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (q, n) for q in range(0, len(points), 20) for n in np.argsort(-scores[q])[:20]
    }
    actual = set(
        rows(queries.learned_neighbours(spark, folder).select("query_id", "vec_id"))
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_shard_record_sizes_and_checksums(spark, tables):
    texts = read_column_mapping(tables, "documents", "doc_id", "text")
    shards_df = queries.shuffled_shards(spark, tables).select(
        "doc_id", "size", "text_crc32"
    )
    assert rows(shards_df) == sorted(
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    )


def test_packed_chunk_checksums(spark, tables, word_tokenizer):
    texts = read_column_mapping(tables, "documents", "doc_id", "text")
    token_ids = {
        n: np.array([*reference_token_ids(word_tokenizer, text), 2], "<u4")
        for n, text in texts.items()
    }
    chunks = queries.harmonic_packing(spark, tables).collect()
    assert sum(chunk.length for chunk in chunks) == sum(map(len, token_ids.values()))
    assert all(
        zlib.crc32(token_ids[c.doc_id][c.start :][: c.length]) == c.ids_crc32
        for c in chunks
    )


def test_matrix_token_count_matches_histogram(spark, tables):
    totals = queries.token_histogram(spark, tables).first()
    packed_count_df = queries.token_matrices(spark, tables).selectExpr(
        "sum(array_max(cu_seqlens))"
    )
    assert packed_count_df.first()[0] == totals.total_tokens + totals.total_docs
