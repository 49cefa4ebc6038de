"""Exact candidate filters for edit-similarity matching of lines, based on shared word n-grams.

An edit changes only the few n-grams that overlap it, so a line with more unique n-grams than its
allowed edits could change cannot match any other line (count filtering). With all n-grams in one
global order, rarest first, two similar lines must also share one of their first few n-grams
(prefix filtering; Xiao, Wang and Lin, 2008).

Each line is a row with ``id``, ``size`` and ``words``, an array of ``size`` word hashes.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    shiftrightunsigned,
    xxhash64,
)

from edgeloom.llm.edit_similarity import floor_fraction_sql
from edgeloom.plans.joins import lookup_join
from edgeloom.plans.sessions import with_settings
from edgeloom.plans.sizing import MAX_STEP_PARTITIONS, parallelism
from edgeloom.plans.storage import materialize
from edgeloom.plans.unions import union_all

# N-grams of this width rarely repeat by chance.
PREFILTER_NGRAM_WIDTH = 4
# In a large corpus even a line's rarer bigrams repeat by chance, so trigrams are searched first.
# Bigrams are the fallback for the few lines that have too many common trigrams.
SEARCH_NGRAM_WIDTHS = (3, 2)
# Count n-grams in this many passes, so that only one pass's shuffle data is on disk at a time.
COUNTING_PARTS = 2
BANDS_PER_DOUBLING = 2
# The prefilter sorts n-grams in arrays of about this size. Each entry is a long with the n-gram
# hash in the high bits and the line hash in the low OWNER_BITS. A collision in either hash only
# makes a line look less unique, so it cannot cause a false negative.
GRAMS_PER_ARRAY = 2**17
OWNER_BITS = 34
# Sample n-grams at this stride to detect hot keys that would overfill an array on their own.
PROBE_STRIDE = 499
COMMON_NGRAM_MIN_PROBES = 16
MAX_COMMON_NGRAMS = 2**18
# A bucket key is a long that sorts rarest first: the n-gram count in the high bits and this many
# hash bits below it. N-grams that collide on both share a bucket, which only adds candidates.
BUCKET_HASH_BITS = 40

# Counting n-grams produces nearly one distinct key per word, so larger tasks would spill.
_SMALL_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "parquet.block.size": str(16 * 2**20),
}
_PREFILTER_CONF = {
    # Let a task build all its arrays at once, and scan each without copying it for every entry.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(2**17),
    "spark.sql.codegen.wholeStage": "true",
}
_ARRAYS_PER_TASK = 16
# Most n-grams are unique, so fewer arrays are needed to aggregate the repeated ones by line.
_ARRAYS_PER_AGGREGATION = 4


def prefilter_lines(lines: DataFrame, max_edit_ratio: Fraction) -> DataFrame:
    """Add ``may_match`` to the materialized ``lines``; it is false if no other line can match."""
    spark = lines.sparkSession
    width = _max_usable_width(PREFILTER_NGRAM_WIDTH, max_edit_ratio)
    total_ngrams = lines.agg(F.sum(col("size") + width - 1)).first()[0] or 1
    num_passes = min(
        COUNTING_PARTS, math.ceil(total_ngrams / GRAMS_PER_ARRAY / _ARRAYS_PER_TASK)
    )
    num_arrays = math.ceil(total_ngrams / GRAMS_PER_ARRAY / num_passes)
    num_tasks = min(
        MAX_STEP_PARTITIONS,
        max(parallelism(spark), math.ceil(num_arrays / _ARRAYS_PER_TASK)),
    )
    settings = (
        _SMALL_TASK_CONF
        | _PREFILTER_CONF
        | {"spark.sql.shuffle.partitions": str(num_tasks)}
    )

    keyed_lines = lines.withColumn(
        "owner", shiftrightunsigned(xxhash64("id"), 64 - OWNER_BITS)
    )
    line_words = keyed_lines.select("owner", "size", "words")
    common_ngrams = _find_common_ngrams(line_words, width)
    unique_count_sql = f"size + {width - 1}"
    for pass_idx in range(num_passes):
        ngrams = _explode_ngrams(line_words, width).filter(
            f"(gram >>> {64 - OWNER_BITS}) % {num_passes} = {pass_idx}"
        )
        shared = _shared(
            _build_ngram_entries(ngrams, common_ngrams, num_arrays),
            math.ceil(num_arrays / _ARRAYS_PER_AGGREGATION),
        )
        shared_counts = materialize(with_settings(shared, settings), spark).frame
        keyed_lines = keyed_lines.join(
            shared_counts.toDF("owner", f"shared{pass_idx}"), "owner", "left"
        )
        unique_count_sql += f" - coalesce(shared{pass_idx}, 0)"
    may_match = expr(
        f"{unique_count_sql} <= {_max_missing_ngrams_sql(width, max_edit_ratio)} AS may_match"
    )
    return keyed_lines.select(*lines.columns, may_match)


def get_search_widths(max_edit_ratio: Fraction) -> list[int]:
    """Return the n-gram widths to use with :func:`bucket_by_rarest_ngrams`, widest first."""
    return sorted(
        {_max_usable_width(width, max_edit_ratio) for width in SEARCH_NGRAM_WIDTHS},
        reverse=True,
    )


def bucket_by_rarest_ngrams(
    lines: DataFrame, width: int, max_edit_ratio: Fraction
) -> DataFrame:
    """Return one row per line and candidate ``bucket``, without the ``words`` column.

    Two similar lines with different ``label`` values always share a bucket. A bucket identifies an
    n-gram of ``width`` words; ``count`` is its frequency across all lines, capped to fit the key.
    """
    return _select_rarest_ngrams(
        lines, _explode_ngrams(lines, width), width, max_edit_ratio
    )


def bucket_by_rarest_words(lines: DataFrame, max_edit_ratio: Fraction) -> DataFrame:
    """Bucket lines by their rarest words, for lines that can match only within their ``crowd``.

    Each repeat of a word in a line counts as a distinct token, so even common words distinguish
    lines that share a passage. Buckets are also split by length band: a line is assigned to its own
    band, where ``home`` is true, and replicated to the bands of its possible shorter matches.
    """
    occurrences = lines.selectExpr("id", "label", "crowd", "explode(words) AS word")
    tokens = (
        occurrences.groupBy(occurrences.columns)
        .count()
        .withColumn("use", expr("explode(sequence(1L, count))"))
        .selectExpr("id", "label", "xxhash64(crowd, word, use) AS gram")
    )
    min_size_sql = f"size - {floor_fraction_sql('size', max_edit_ratio)}"
    min_band, home_band = (
        f"int(log2({size}) * {BANDS_PER_DOUBLING})" for size in (min_size_sql, "size")
    )
    return (
        _select_rarest_ngrams(lines.drop("crowd"), tokens, 1, max_edit_ratio)
        .withColumn("band", expr(f"explode(sequence({min_band}, {home_band}))"))
        .withColumns(
            {"bucket": xxhash64("bucket", "band"), "home": expr(f"band = {home_band}")}
        )
        .drop("band", "count")
    )


def save_with_small_tasks(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` with small tasks, for steps that produce many rows or keys per line."""
    return materialize(with_settings(frame, _SMALL_TASK_CONF), frame.sparkSession).frame


def _find_common_ngrams(lines: DataFrame, width: int) -> DataFrame:
    """Return materialized ``(gram, probes)`` rows for n-grams that are frequent in a sample."""
    start_sql = f"int(owner % {PROBE_STRIDE})"
    return materialize(
        _explode_ngrams(
            lines.filter(f"{start_sql} < size + {width - 1}"),
            width,
            start_sql,
            PROBE_STRIDE,
        )
        .groupBy("gram")
        .agg(expr("count(1) AS probes"))
        .filter(f"probes >= {COMMON_NGRAM_MIN_PROBES}")
        .orderBy(desc("probes"), "gram")
        .limit(MAX_COMMON_NGRAMS)
    ).frame


def _build_ngram_entries(
    ngrams: DataFrame, common_ngrams: DataFrame, num_slots: int
) -> DataFrame:
    """Encode each n-gram as an ``entry`` and assign a ``slot`` that co-locates equal n-grams.

    Common n-grams are already known to repeat and need no co-location. Their entries use a hash of
    0 and are spread across all slots to avoid skew, so the sampling affects only load balance.
    """
    return ngrams.join(broadcast(common_ngrams), "gram", "left").selectExpr(
        f"if(probes IS NULL, gram >>> 32, owner) % {num_slots} AS slot",
        f"if(probes IS NULL, gram << {OWNER_BITS}, 0) | owner AS entry",
    )


def _shared(entries: DataFrame, num_groups: int) -> DataFrame:
    """Count each line's repeated n-grams, returning ``(owner, shared)``.

    ``entries`` comes from :func:`_build_ngram_entries`. A task sees few repeated entries per line,
    so the owners are shuffled in ``num_groups`` arrays and counted only after the shuffle.
    """
    comparison_exprs = ("0", "get(entries, place - 1)", "get(entries, place + 1)")
    return (
        entries.groupBy("slot")
        .agg(expr("sort_array(collect_list(entry)) AS entries"))
        .selectExpr("entries", "posexplode_outer(entries) AS (place, entry)")
        .filter(
            " OR ".join(
                f"(entry ^ {other}) >>> {OWNER_BITS} = 0" for other in comparison_exprs
            )
        )
        .selectExpr(f"entry & {2**OWNER_BITS - 1} AS owner")
        .groupBy(expr(f"owner % {num_groups} AS tally"))
        .agg(expr("collect_list(owner) AS owners"))
        .selectExpr("tally", "explode_outer(owners) AS owner")
        .groupBy("tally", "owner")
        .agg(expr("count(1) AS shared"))
        .drop("tally")
    )


def _select_rarest_ngrams(
    lines: DataFrame, ngrams: DataFrame, width: int, max_edit_ratio: Fraction
) -> DataFrame:
    """Return each line's prefix of rarest ``ngrams`` as ``bucket`` and ``count``.

    The prefix has one more n-gram than edits can change. N-grams that occur under only one label
    sort first and need no bucket; for most lines they fill the whole prefix. ``rest`` counts the
    line's n-grams from this one on, which bounds the overlap if this is the first match.
    """
    columns = lines.drop("words").columns
    hash_bits = BUCKET_HASH_BITS
    bucket_sql = f"(least(count, {2 ** (63 - hash_bits) - 1}) << {hash_bits}) | (gram >>> {64 - hash_bits})"
    cross_label_ngrams = (
        ngrams.groupBy("gram")
        .agg(expr("count(1) AS count"), expr("min(label) < max(label) AS mixed"))
        .filter("mixed")
        .selectExpr("gram", f"{bucket_sql} AS bucket")
    )
    prefix_length_sql = f"size(shared) - (size + {width - 1}) + {_max_missing_ngrams_sql(width, max_edit_ratio)} + 1"
    prefix_sql = f"array_distinct(slice(sort_array(shared), 1, {prefix_length_sql}))"
    return (
        lookup_join(ngrams, cross_label_ngrams, "gram")
        # Each join task sees few n-grams per line, so map-side aggregation would save nothing.
        .repartition("id")
        .groupBy("id")
        .agg(expr("collect_list(bucket) AS shared"))
        .join(lines.drop("words"), "id")
        .filter(f"{prefix_length_sql} > 0")
        .selectExpr(
            *columns,
            "size(shared) AS shared",
            f"posexplode({prefix_sql}) AS (place, bucket)",
        )
        .selectExpr(
            *columns,
            f"bucket >> {hash_bits} AS count",
            "bucket",
            "shared - place AS rest",
        )
    )


def _max_usable_width(max_width: int, max_edit_ratio: Fraction) -> int:
    """Return the largest width, up to ``max_width``, at which similar lines must share an n-gram."""
    return max(
        width for width in range(1, max_width + 1) if width * max_edit_ratio <= 1
    )


def _explode_ngrams(
    lines: DataFrame, width: int, start_sql: str = "0", stride: int = 1
) -> DataFrame:
    """Return one row per n-gram of ``width`` words, hashed as ``gram``, padding both line ends."""
    word_exprs = [f"coalesce(get(words, place - {lag}), 0L)" for lag in range(width)]
    # Pack two words into each hash input, which halves the hashing work.
    hash_args = ", ".join(
        " << 32 ^ ".join(word_exprs[i : i + 2]) for i in range(0, width, 2)
    )
    positions = expr(
        f"explode_outer(sequence({start_sql}, size + {width - 2}, {stride})) AS place"
    )
    passthrough_cols = lines.drop("words").columns
    return lines.select("*", positions).selectExpr(
        *passthrough_cols, f"xxhash64({hash_args}) AS gram"
    )


def _max_missing_ngrams_sql(width: int, max_edit_ratio: Fraction) -> str:
    """Return SQL for the maximum number of a line's n-grams that a similar line can lack.

    An edit changes at most ``width`` n-grams. A longer match allows more edits, but each inserted
    word changes one n-gram fewer, which offsets them as long as ``width * max_edit_ratio <= 1``.
    """
    max_edits_sql = floor_fraction_sql("size", max_edit_ratio / (1 - max_edit_ratio))
    return f"least({floor_fraction_sql('size', width * max_edit_ratio)}, {width} * {max_edits_sql})"
