"""Queries that run each corpus operator on a full table, given a session and a data directory.

The SQL constants are DuckDB reference queries for the results that can be expressed in SQL.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    expr,
    lit,
    posexplode,
    try_add,
    try_multiply,
    zip_with,
)

from edgeloom.functions.rows import create_summary_df
from edgeloom.llm.collocations import mine_collocations
from edgeloom.llm.decontamination import find_benchmark_passages
from edgeloom.llm.jaccard_join import near_duplicate_groups
from edgeloom.llm.line_dedup import dedup_lines
from edgeloom.llm.mixing import measure_texts, mix_sources
from edgeloom.llm.neighbours import nearest_neighbours
from edgeloom.llm.packing import pack_harmonic
from edgeloom.llm.sharding import assign_shards
from edgeloom.llm.token_counts import length_histogram
from edgeloom.llm.token_matrices import pack_best_fit, write_matrices
from edgeloom.llm.tokens import Tokenizer
from edgeloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from edgeloom.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls
from edgeloom.llm.whitening import covariance, whiten
from edgeloom.plans.ordering import with_row_numbers
from edgeloom.plans.storage import scratch_path
from edgeloom.sources.tables import read_table

SHARDS = 24
TOXICITY_THRESHOLD = 0.3
NEIGHBOURS = 20
QUERY_STRIDE = 20
COMPONENTS = 32
PHRASES_PER_LANGUAGE = 2000
# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
# Scale and zero point for quantizing embeddings to positive fixed-point values before whitening.
FIXED_POINT_STEPS = 64
FIXED_POINT_ZERO = 1_000_000

BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 50256
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 2
SEQUENCE_TOKENS = 4096

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
# Advertising, adult, gambling and spam sites, under each top-level domain they use.
BLOCKED_DOMAINS = tuple(
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
)


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line from all documents."""
    return dedup_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))


def token_matrices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Best-fit pack all documents into token matrices, write them to files and read them back."""
    docs_df = read_table(spark, sf_dir, "documents")
    sequences_df = pack_best_fit(docs_df, Tokenizer.load(BYTE_TOKENIZER), BYTE_END_ID)
    return write_matrices(sequences_df, f"{scratch_path(spark, 'tokens')}/matrices")


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot in a deterministic shuffle, with its size and checksum.

    Null text is treated as empty.
    """
    metadata_df = read_table(spark, sf_dir, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "coalesce(crc32(binary(text)), 0) AS text_crc32",
    )
    return assign_shards(metadata_df, SHARDS).selectExpr(
        *metadata_df.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
        "row_number",
    )


def token_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the histogram of document token counts, with totals, shares and truncated totals."""
    return length_histogram(
        read_table(spark, sf_dir, "documents"), Tokenizer.load(BYTE_TOKENIZER)
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels that are not held out."""
    docs_df = read_table(spark, sf_dir, "documents")
    return score_toxicity(docs_df, train_toxicity_model(spark, sf_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "windows",
        "toxic_windows",
    )


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.75 over five-word shingles."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))


JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE words AS (
  SELECT doc_id, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents),
shingles AS (
  SELECT DISTINCT doc_id, unnest(list_transform(
    range(1, greatest(len(words) - 4, 1) + 1),
    lambda n: array_to_string(words[n:n + 4], ' '))) AS shingle
  FROM words WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
common AS (
  SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
  FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
  SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
  WHERE 100 * shared >= 75 * (x.size + y.size - shared)),
reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents
  UNION
  SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id,
  count(*) AS component_size
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize matched items."""
    docs_df = read_table(spark, sf_dir, "documents")
    return find_benchmark_passages(
        docs_df, read_table(spark, sf_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
  SELECT false AS is_item, doc_id AS id, text FROM documents
  UNION ALL
  SELECT true, item_id, text FROM benchmark),
words AS (
  SELECT is_item, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM texts),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM words WHERE is_item),
windows AS (
  SELECT is_item, id, width, unnest(list_transform(
    range(1, len(words) - width + 2),
    lambda n: {'start': n, 'passage': array_to_string(words[n:n + width - 1], ' ')}),
    recursive := true)
  FROM words JOIN widths ON width > 0 AND (NOT is_item OR width = least(len(words), 10))),
hits AS (
  SELECT doc.id, item.id::VARCHAR AS item, unnest(range(doc.start, doc.start + doc.width)) AS word
  FROM windows doc JOIN windows item USING (passage) WHERE item.is_item AND NOT doc.is_item),
found AS (
  SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
  FROM hits GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
  coalesce(len(items), 0) AS n_items,
  sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
  items IS NOT NULL AS contaminated
FROM words LEFT JOIN found USING (id) WHERE NOT is_item
"""


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by its longest matching rule, falling back to the blocklist."""
    blocklist_df = create_summary_df(spark, zip(BLOCKED_DOMAINS), "domain string")
    verdicts_df = judge_urls(
        read_table(spark, sf_dir, "pages"), blocklist_df, URL_RULES
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)}),
domains AS (SELECT unnest({list(BLOCKED_DOMAINS)}) AS domain),
urls AS (
  SELECT page_id,
    translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages)
SELECT page_id, u.host, u.path,
  arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
  coalesce(arg_max(verdict, length(r.host || r.path)),
    CASE WHEN count(domain) > 0 THEN 'block' ELSE 'allow' END) AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
LEFT JOIN domains ON ends_with('.' || u.host, '.' || domain)
GROUP BY page_id, u.host, u.path
"""


def harmonic_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document segment with its position in a training sequence and its checksum."""
    return pack_with_checksums(read_table(spark, sf_dir, "documents")).drop("ids")


def learned_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search for the 20 nearest neighbours of every 20th embedding."""
    vectors_df = read_table(spark, sf_dir, "embeddings")
    queries_df = vectors_df.filter(col("vec_id") % QUERY_STRIDE == 0)
    return nearest_neighbours(vectors_df, queries_df, NEIGHBOURS)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantize and whiten the embeddings, returning one row per vector and top principal component.

    ``deviation`` is the vector's squared distance from the mean, scaled by ``n`` squared to make it
    an integer; it is null on 64-bit overflow. ``identity_error`` is the largest absolute difference
    between the covariance of the result and the identity matrix.
    """
    quantize_expr = f"floor({FIXED_POINT_STEPS} * double(c)) + {FIXED_POINT_ZERO}"
    quantized_df = read_table(spark, sf_dir, "embeddings").selectExpr(
        "vec_id",
        f"transform(embedding, c -> if(abs(c) < 1e16, {quantize_expr}, NULL)) AS x",
    )
    whitened_df, model = whiten(quantized_df, COMPONENTS, "x")
    valid_df = whitened_df.filter("whitened IS NOT NULL")
    cov_matrix = covariance(valid_df, "whitened")
    identity_error = float(np.abs(cov_matrix - np.eye(len(cov_matrix))).max(initial=0))
    explained = lit(model.explained.tolist()).cast("array<double>")
    by_dimension = valid_df.select(posexplode("x")).groupBy("pos")
    totals = sorted(by_dimension.agg(expr("sum(CAST(col AS decimal(20)))")).collect())
    dimension_sums = lit([total for _, total in totals]).cast("array<decimal(32)>")

    def square_deviation(x: Column, total: Column) -> Column:
        diff = (x.cast("decimal(19)") * model.rows - total).try_cast("bigint")
        return try_multiply(diff, diff)

    squares = zip_with("x", dimension_sums, square_deviation)
    deviation = aggregate(squares, expr("0L"), lambda acc, x: try_add(acc, x))
    return (
        valid_df.select("vec_id", deviation.alias("deviation"), "whitened")
        .selectExpr("vec_id", "deviation", "posexplode(whitened) AS (place, whitened)")
        .select(
            "vec_id",
            expr("place + 1 AS component"),
            lit(model.rows).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            explained[col("place")].alias("explained"),
            lit(identity_error).alias("identity_error"),
        )
    )


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top-scoring collocations per language, with the counts used to score them."""
    phrases_df = mine_collocations(
        read_table(spark, sf_dir, "documents"), top=PHRASES_PER_LANGUAGE
    )
    return phrases_df.selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "`left` AS l",
        "`right` AS r",
        "total AS n",
        "score",
    )


COLLOCATIONS_SQL = rf"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
  FROM documents),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
sized AS (SELECT *, unnest([1, 2, 3, 4, 5]) AS size FROM pieces),
occurrences AS (
  SELECT lang, unnest(list_transform(
    range(1, len(words) - size + 2),
    lambda first: array_to_string(words[first:first + size - 1], ' '))) AS phrase
  FROM sized),
counts AS (
  SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS a
  FROM occurrences GROUP BY lang, phrase HAVING count(*) >= 100),
absorbed AS (
  SELECT lang, a, unnest([words[2:], words[:-2]]) AS words FROM counts),
cuts AS (
  SELECT *, unnest(range(1, len(words))) AS k
  FROM counts ANTI JOIN absorbed USING (lang, a, words)),
scored AS (
  SELECT c.lang, c.phrase, c.a, x.a AS l, y.a AS r, n,
    (1000 * c.a::HUGEINT * n // (x.a::HUGEINT * y.a))::BIGINT AS score
  FROM cuts c JOIN totals t ON t.lang = c.lang
  JOIN counts x ON x.lang = c.lang AND x.words = c.words[:k]
  JOIN counts y ON y.lang = c.lang AND y.words = c.words[k + 1:]
  QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
  phrase, a, l, r, n, score
FROM scored QUALIFY rank <= {PHRASES_PER_LANGUAGE}
"""


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized, source-weighted mix."""
    docs_df = read_table(spark, sf_dir, "documents")
    sources_df = with_row_numbers(
        docs_df.select("source").distinct(), [], [asc_nulls_last("source")]
    )
    weight_index = (col("position") - 1) % len(SOURCE_WEIGHTS)
    weights_df = sources_df.withColumn(
        "weight", lit(list(SOURCE_WEIGHTS))[weight_index]
    )
    doc_stats_df = measure_texts(docs_df).select("doc_id", "source", "size", "quality")
    return mix_sources(doc_stats_df, weights_df).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "partial",
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the 25% holdout set."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels_df)


def pack_with_checksums(docs_df: DataFrame) -> DataFrame:
    """Pack documents into sequences of word-level tokens and checksum each segment's token ids."""
    tokenizer = Tokenizer.load(WORD_TOKENIZER, specials_as_text=False)
    return pack_harmonic(docs_df, tokenizer, WORD_END_ID, SEQUENCE_TOKENS).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
        "ids",
    )


def _is_held_out() -> Column:
    return expr("coalesce(crc32(binary(string(doc_id))) % 4 = 2, false)")
