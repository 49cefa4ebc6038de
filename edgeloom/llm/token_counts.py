"""Exact single-pass token statistics: a histogram of document lengths and its suffix sums."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit

from edgeloom.llm.tasks import map_texts
from edgeloom.llm.tokens import Tokenizer, sanitize_utf8_text
from edgeloom.plans.storage import materialize


def length_histogram(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return a histogram with one row per distinct document length, ``n_tokens``.

    - ``n_docs``: number of documents of that length
    - ``docs_at_least``, ``tokens_at_least``: totals for documents of that length or longer
    - ``total_docs``, ``total_tokens``: totals for the whole corpus
    - ``share_at_most``: fraction of documents of that length or shorter
    - ``truncated_tokens``: tokens remaining if every document is truncated to that length

    Duplicate rows are counted, null text has length 0, and empty input gives no rows. Only ``text``
    is read, and it is tokenized without truncation. The distinct lengths sum to at most the total
    token count, so even 10^13 tokens give under five million rows, which is small enough for an
    unpartitioned window.
    """

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(tokenizer.encode(texts)[1]))

    n_tokens = map_texts(
        docs_df.sparkSession, sanitize_utf8_text(), count_tokens, "long"
    ).alias("n_tokens")
    counts_df = (
        docs_df.select(n_tokens).groupBy("n_tokens").agg(expr("count(1) AS n_docs"))
    )
    by_length = Window.orderBy(desc("n_tokens"))
    suffix_window = by_length.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = by_length.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    doc_sum = F.sum("n_docs")
    token_sum = expr("sum(n_docs * n_tokens)")
    cumulative_df = materialize(counts_df).frame.select(
        "*",
        doc_sum.over(suffix_window).alias("docs_at_least"),
        token_sum.over(suffix_window).alias("tokens_at_least"),
        doc_sum.over(full_window).alias("total_docs"),
        token_sum.over(full_window).alias("total_tokens"),
    )
    return cumulative_df.selectExpr(
        "*",
        "(total_docs - docs_at_least + n_docs) / total_docs AS share_at_most",
        "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
    )


def length_quantiles(histogram_df: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return ``(share, n_tokens)``: the smallest length whose cumulative share is >= ``share``."""
    if not all(0 <= q <= 1 for q in quantiles):
        raise ValueError("a share lies between 0 and 1")
    decimal_quantiles = lit([Decimal(str(q)) for q in quantiles]).cast(
        "array<decimal(16, 15)>"
    )
    return (
        histogram_df.select("*", explode(decimal_quantiles).alias("share"))
        .filter("total_docs - docs_at_least + n_docs >= share * total_docs")
        .groupBy(col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncated_totals(histogram_df: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``(context_limit, docs_cut, tokens_kept, tokens_lost)`` for each context limit."""
    if any(limit < 0 for limit in limits):
        raise ValueError("a context limit cannot be negative")
    context_limit = explode(lit(list(limits)).cast("array<bigint>")).alias(
        "context_limit"
    )
    over_limit_template = "max(IF(n_tokens > context_limit, {}, 0))"
    return (
        histogram_df.select("*", context_limit)
        .groupBy("context_limit", "total_tokens")
        .agg(
            expr(over_limit_template.format("docs_at_least")).alias("docs_cut"),
            expr(over_limit_template.format("tokens_at_least")).alias("tokens_of_cut"),
        )
        .withColumn("tokens_lost", expr("tokens_of_cut - docs_cut * context_limit"))
        .selectExpr(
            "context_limit",
            "docs_cut",
            "total_tokens - tokens_lost AS tokens_kept",
            "tokens_lost",
        )
    )
