"""Inverted index over vertex names, with results ordered by PageRank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

from edgeloom.functions.ranks import rank_sort_order
from edgeloom.operators.pagerank import top_ranked
from edgeloom.plans.ordering import top_k_per_group

_WORD = r"[\p{L}\p{M}\p{N}]+"


def extract_distinct_words(text: Column | str) -> Column:
    """Tokenize ``text`` into distinct lowercase runs of Unicode letters, marks and numbers."""
    tokens = regexp_extract_all(text, lit(_WORD), 0)
    return array_distinct(transform(tokens, lambda word: lower(word)))


def build_title_index(names: DataFrame, ranks: DataFrame) -> DataFrame:
    """Build a ``(word, id, pagerank)`` inverted index from the ``names(id, name)`` of ranked vertices.

    Rows are globally sorted by word and rank, so a frequent word can span several files and a
    search can skip the files and pages whose min/max range excludes its words.
    """
    postings = names.select(
        explode(extract_distinct_words("name")).alias("word"), "id"
    ).distinct()
    ranked_postings = postings.join(ranks.select("id", "pagerank"), "id")
    return ranked_postings.select("word", "id", "pagerank").orderBy(
        "word", *rank_sort_order()
    )


def top_k_per_word(index: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` vertices per word as ``(word, position, id, pagerank, matches)``.

    ``matches`` is the total number of vertices indexed under the word.
    """
    match_counts = index.groupBy("word").agg(count("*").alias("matches"))
    top_postings = top_k_per_group(index, ["word"], rank_sort_order(), k)
    return top_postings.join(match_counts, "word").select(
        "word", "position", "id", "pagerank", "matches"
    )


def search(index: DataFrame, text: str, k: int = 10) -> DataFrame:
    """Return ``(position, id, pagerank)`` for the top ``k`` vertices matching all words in ``text``."""
    words = (
        index.sparkSession.range(0, 1, 1, 1)
        .select(extract_distinct_words(lit(text)))
        .first()[0]
    )
    hits = index.filter(col("word").isin(words)).groupBy("id", "pagerank").count()
    return top_ranked(hits.filter(col("count") == len(words)).drop("count"), k)
