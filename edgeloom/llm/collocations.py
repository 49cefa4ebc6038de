"""Collocation mining: find phrases whose words co-occur more often than expected by chance.

A phrase is scored against the counts of its prefixes and suffixes, and is dropped if a longer
phrase subsumes it. As in external-memory language model estimation (Heafield et al., 2013), these
counts come from merging sorted streams, one per phrase length, with no lookup table. In prefix
order, the shorter streams stay positioned on a phrase's prefixes while the next longer stream
scans its extensions. A pass in suffix order does the same for suffixes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    inline,
    lit,
    size,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema

from edgeloom.llm.phrase_counts import count_phrases
from edgeloom.llm.tasks import add_to_worker_pythonpath
from edgeloom.plans.ordering import with_row_numbers
from edgeloom.plans.sizing import parallelism, width_for
from edgeloom.plans.storage import materialize, tidy

UNKNOWN_LANGUAGE = "und"
PHRASE_BYTES = 256
PHRASES_PER_BATCH = 10_000

_REVERSED_PATH_SQL = "array_prepend(reverse(slice(path, 2, size(path))), path[0])"


@tidy
def mine_collocations(
    docs: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    absorbing_share: float = 1.0,
    top: int | None = None,
) -> DataFrame:
    """Find phrases of 2 to ``max_words`` words with at least ``min_count`` occurrences per ``lang``.

    Texts are split into segments on ``.,;:!?`` and line breaks, then into words on spaces and tabs,
    with A-Z lowercased. A phrase is dropped if a longer phrase, also subject to ``max_words`` and
    ``min_count``, contains it and has at least ``absorbing_share`` of its count. Output columns:

    - ``phrase`` and its ``count``, including overlapping occurrences
    - ``total``: the total word count for the language
    - ``score``: the exact floor of ``1000 * count * total / (left * right)``, minimised over all
      two-way splits; ``left`` and ``right`` are the counts of the parts of the first minimal split
    - ``extension``: the highest count among the longer phrases that contain it, or 0
    - ``rank``: 1-based, by descending score, descending count, then phrase; limited to ``top``

    A null language becomes ``und`` and a null text is treated as empty. Texts are never truncated
    and rows are not deduplicated. Other columns are ignored; empty input returns no rows.
    """
    if max_words < 2 or min_count < 1 or not 0 < absorbing_share <= 1:
        raise ValueError(
            "need max_words >= 2, min_count >= 1 and 0 < absorbing_share <= 1"
        )
    language = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    counts = count_phrases(
        docs.select(language.alias("group"), "text"), max_words, min_count
    )
    num_partitions = width_for(
        parallelism(docs.sparkSession), counts.count(), PHRASE_BYTES
    )
    phrases = counts.withColumn("extension", expr("0L"))
    for output_col in ("rights", "lefts"):
        phrases = _merge_streams_by_range(
            phrases.withColumn("path", expr(_REVERSED_PATH_SQL)),
            output_col,
            num_partitions,
        )

    threshold = Fraction(absorbing_share).limit_denominator(10**4)
    left_sql = "lefts[k]"
    right_sql = "rights[size(lefts) - k]"
    score_sql = f"1000 * {_product_sql('count', 'lefts[0]')} DIV {_product_sql(left_sql, right_sql)}"
    split_sql = (
        f"struct({score_sql} AS score, k, {left_sql} AS `left`, {right_sql} AS `right`)"
    )
    scored = (
        phrases.where("size(lefts) >= 2")
        .where(f"extension * {threshold.denominator} < count * {threshold.numerator}")
        .selectExpr(
            "*",
            f"array_min(transform(sequence(1, size(lefts) - 1), k -> {split_sql})) AS cut",
        )
        .selectExpr(
            "path[0] AS lang",
            "array_join(slice(path, 2, size(path)), ' ') AS phrase",
            "count",
            "cut.left",
            "cut.right",
            "lefts[0] AS total",
            "cut.score",
            "extension",
        )
    )
    materialized = materialize(scored)
    order = [desc("score"), desc("count"), "phrase"]
    ranked = with_row_numbers(materialized.frame, ["lang"], order, "rank")
    return ranked if top is None else ranked.where(col("rank") <= top)


def merge_phrase_streams(phrases: Iterable[dict], output_col: str) -> Iterator[dict]:
    """Annotate path-sorted ``phrases`` with their prefix counts and highest extension count.

    Keeps one cursor per phrase length, which advances once it is not a prefix of the current phrase.
    """
    cursors: list[dict] = []
    for phrase in phrases:
        while (
            cursors
            and phrase["path"][: len(cursors[-1]["path"])] != cursors[-1]["path"]
        ):
            yield cursors.pop()
        if cursors:
            cursors[-1]["extension"] = max(cursors[-1]["extension"], phrase["count"])
        cursors.append(phrase | {output_col: [cursor["count"] for cursor in cursors]})
    yield from cursors


def _merge_streams_by_range(
    phrases: DataFrame, output_col: str, num_partitions: int
) -> DataFrame:
    """Run :func:`merge_phrase_streams` in parallel over range partitions of ``path``.

    A task needs only two phrases per length from each other partition: the last, which a cursor may
    still point to, and the most frequent of those with the same parent prefix as the first. Only
    these boundary rows are collected, so driver memory is bounded by the number of partitions.
    """
    add_to_worker_pythonpath(phrases.sparkSession)
    partitioned = materialize(
        materialize(phrases)
        .frame.repartitionByRange(num_partitions, "path")
        .withColumn("part", spark_partition_id())
    ).frame
    entry_sql = "struct(path, count, extension)"
    leading_entry_sql = f"min(struct(slice(path, 1, size(path) - 1), -count, {entry_sql} AS entry)).entry"
    boundary_df = (
        partitioned.groupBy("part", size("path"))
        .agg(
            expr(
                f"array_distinct(array({leading_entry_sql}, max({entry_sql}))) AS borders"
            )
        )
        .select("part", inline("borders"))
    )
    boundaries = phrases.sparkSession.sparkContext.broadcast(
        sorted((row.asDict() for row in boundary_df.collect()), key=itemgetter("path"))
    )
    schema = (
        partitioned.drop("part")
        .withColumn(output_col, lit(None).cast("array<long>"))
        .schema
    )
    arrow_schema = to_arrow_schema(schema)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for partition_id, partition_rows in groupby(rows, itemgetter("part")):
            before = [
                boundary
                for boundary in boundaries.value
                if boundary["part"] < partition_id
            ]
            after = [
                boundary
                for boundary in boundaries.value
                if boundary["part"] > partition_id
            ]
            merged = (
                row
                for row in merge_phrase_streams(
                    chain(before, partition_rows, after), output_col
                )
                if row["part"] == partition_id
            )
            while chunk := list(islice(merged, PHRASES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    sorted_df = partitioned.repartition(num_partitions, "part").sortWithinPartitions(
        "part", "path"
    )
    return sorted_df.mapInArrow(merge_partition, schema)


def _product_sql(one: str, other: str) -> str:
    """Return SQL that multiplies two counts as decimals, since the product may overflow 64 bits."""
    return f"(CAST({one} AS decimal(16)) * CAST({other} AS decimal(16)))"
