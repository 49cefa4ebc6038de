"""Mix corpus sources to target weights using weighted sampling without replacement.

Each source gets a token budget and is repeated for as many full epochs as fit. The remainder is
filled by a quality-weighted sample: each document draws an exponential key divided by its quality,
and documents are selected in ascending key order until their sizes add up to the remainder
(Efraimidis and Spirakis, 2006).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    expr,
    least,
    lit,
    ln,
    monotonically_increasing_id,
    shiftrightunsigned,
    split,
    struct,
    to_json,
    when,
    xxhash64,
)

from edgeloom.llm.tasks import map_texts, working_name
from edgeloom.llm.words import WHITESPACE, split_words
from edgeloom.plans.joins import lookup_join
from edgeloom.plans.ordering import with_running_total
from edgeloom.plans.storage import Materialized, materialize, tidy

_ADDED_COLUMNS = ("source_size", "target", "copies", "partial", "taken")


@tidy
def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's token allocation in the mix to ``docs(doc_id, source, size, quality)``.

    The total budget, ``budget`` times the sum of all sizes, is split across sources according to
    ``weights(source, weight)``. Each ``target`` is capped at ``max_epochs`` times ``source_size``,
    and the excess is redistributed to the other sources by weight. ``taken`` is the number of
    tokens a document contributes: its full ``copies`` plus, for at most one document per source,
    the first ``partial`` tokens of another copy. Each source therefore meets its target to the
    nearest token. The result depends on the rows and ``seed``, not on partitioning or row order.

    A null source is treated like any other. Sources without a positive, finite weight get no
    tokens, and duplicate weights for a source are summed. Null or negative sizes count as 0.
    Documents without a positive quality are sampled last. Every row counts as a document, including
    duplicates and rows without an id, and empty input gives empty output. Other columns pass
    through unless their name matches an added column. They are carried through the sort, so drop
    text columns first and join them back afterwards.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError("need budget >= 0 and max_epochs > 0")
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct("source").alias("source")
    keyed_docs = materialize(
        docs.drop(*_ADDED_COLUMNS).select(
            struct("*").alias("row"),
            source_key,
            expr("greatest(bigint(size), 0) AS size"),
            when(
                _is_positive_finite("quality"),
                _exponential_variate(seed) / col("quality"),
            ).alias("key"),
            xxhash64(lit(seed), to_json(struct("*"))).alias("content"),
        )
    ).frame
    grouped_weights = weights.filter(_is_positive_finite("weight")).groupBy(source_key)
    sources = materialize(
        keyed_docs.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(
            grouped_weights.agg(expr("sum(double(weight)) AS weight")), "source", "left"
        )
        .withColumn("limit", col("source_size") * float(max_epochs))
        .withColumn("number", monotonically_increasing_id()),
        size=expr("coalesce(sum(source_size), 0)"),
    )
    targets = sources.frame.withColumn(
        "target", _capped_target_size(sources, budget * sources.metrics["size"])
    )
    rounded_target = expr("least(floor(target + 0.5D), floor(`limit`))")
    budgeted_docs = lookup_join(
        keyed_docs, targets.withColumn("wanted", rounded_target), "source"
    )

    sort_order = [asc_nulls_last("key"), "content"]
    cumulative_df = with_running_total(
        budgeted_docs, ["number"], sort_order, col("size"), "so_far"
    )
    epoch_size_sql = "greatest(source_size, 1)"
    sampled_tokens_sql = (
        f"least(greatest(wanted % {epoch_size_sql} - (so_far - size), 0), size)"
    )
    return cumulative_df.withColumn(
        "taken", expr(f"wanted DIV {epoch_size_sql} * size + {sampled_tokens_sql}")
    ).selectExpr(
        "row.*",
        "source_size",
        "target",
        "taken DIV greatest(size, 1) AS copies",
        "taken % greatest(size, 1) AS partial",
        "taken",
    )


def repeat_for_mix(mixed_docs: DataFrame) -> DataFrame:
    """Explode :func:`mix_sources` output to one row per copy, with ``epoch`` and ``length``.

    ``epoch`` is zero-based, and ``length`` is the number of tokens used from that copy.
    """
    epochs = expr("explode(sequence(0L, copies - int(partial = 0)))")
    repeated_docs = mixed_docs.filter("taken > 0").withColumn("epoch", epochs)
    return repeated_docs.withColumn("length", expr("if(epoch < copies, size, partial)"))


def cut_partial_copies(repeated_docs: DataFrame) -> DataFrame:
    """Truncate ``text`` to its first ``length`` words in each row from :func:`repeat_for_mix`.

    Words are defined as in :func:`measure_texts`; case and whitespace between them are preserved.
    Full copies, null texts, rows without a ``length`` or ``size`` and all other columns are left
    unchanged. Does not shuffle.
    """
    length = col("length").cast("int")
    words = split("text", r"(?<=\S)(?=\s)", length + 1)
    truncated = array_join(F.slice(words, 1, length), "")
    return repeated_docs.withColumn(
        "text", when(expr("length < size"), truncated).otherwise(col("text"))
    )


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add ``size``, the word count after splitting on ASCII whitespace, and a ``quality`` score.

    Quality is the lexical diversity, ``log(1 + distinct words) / log(1 + words)``. It is at most 1,
    low for repetitive text and largely independent of length. Null texts and texts without words
    get 0 for both. Existing columns with these names are overwritten.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        words = split_words(texts, WHITESPACE)
        text_idx = np.repeat(np.arange(len(texts)), words.counts)
        text_word_keys = np.sort(
            text_idx << 32 | words.values.dictionary_encode().indices.to_numpy()
        )
        distinct_counts = np.bincount(
            text_idx[np.diff(text_word_keys, prepend=-1) != 0], minlength=len(texts)
        )
        diversity = np.log1p(distinct_counts) / np.log1p(np.maximum(words.counts, 1))
        return pa.StructArray.from_arrays(
            [words.counts, diversity], ["size", "quality"]
        )

    metrics_col = working_name("measures")
    return_type = "struct<size: long, quality: double>"
    measured_docs = docs.withColumn(
        metrics_col,
        map_texts(docs.sparkSession, col("text"), compute_metrics, return_type),
    )
    columns = {name: col(metrics_col)[name] for name in ("size", "quality")}
    return measured_docs.withColumns(columns).drop(metrics_col)


def _capped_target_size(sources: Materialized, total_tokens: float) -> Column:
    """Return each source's share of ``total_tokens``, redistributing any excess over ``limit``.

    Each iteration caps all sources that have reached their limit, so few iterations are needed.
    """
    weighted_sources = sources.frame.filter("weight IS NOT NULL")
    tokens_per_weight, prev_num_uncapped = 0.0, None
    while True:
        is_capped = col("limit") <= tokens_per_weight * col("weight")
        num_uncapped, uncapped_weight, capped_tokens = weighted_sources.agg(
            count_if(~is_capped),
            F.sum(when(~is_capped, col("weight"))),
            F.sum(when(is_capped, col("limit")).otherwise(0.0)),
        ).first()
        if num_uncapped in (0, prev_num_uncapped):
            return least("limit", tokens_per_weight * coalesce("weight", lit(0.0)))
        tokens_per_weight = max(
            tokens_per_weight, (total_tokens - capped_tokens) / uncapped_weight
        )
        prev_num_uncapped = num_uncapped


def _exponential_variate(seed: int) -> Column:
    """Return a standard exponential variate that depends only on ``seed`` and ``doc_id``."""
    hash_bits = shiftrightunsigned(xxhash64(lit(seed).cast("bigint"), "doc_id"), 12)
    return -ln((hash_bits + 0.5) / 2.0**52)


def _is_positive_finite(col_name: str) -> Column:
    value = col(col_name).cast("double")
    return (value > 0) & (value < float("inf"))
