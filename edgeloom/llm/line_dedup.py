"""Exact and near-duplicate line removal across a corpus, using built-in Spark functions.

Each normalised line gets a SimHash (Charikar, 2002), which is split into blocks. By the pigeonhole
principle, two fingerprints that differ in fewer bits than there are blocks agree on at least one
block (Manku et al., 2007). Lines that share a block are verified by edit similarity and merged into
groups.

Fingerprints alone would miss some similar lines, so the exact filters in :mod:`line_grams` run both
before and after this step: first to prune lines that cannot match, then to find the remaining links
between groups. Only the first occurrence in each group is kept.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    isnull,
    lag,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from edgeloom.llm.edit_similarity import (
    are_similar,
    bind_once,
    floor_fraction_sql,
    are_sizes_compatible,
)
from edgeloom.llm.groups import (
    connected_groups,
    merge_labels,
    find_mixed_buckets,
    relabel,
)
from edgeloom.llm.line_grams import (
    bucket_by_rarest_ngrams,
    bucket_by_rarest_words,
    save_with_small_tasks,
    prefilter_lines,
    get_search_widths,
)
from edgeloom.llm.sieves import build_bloom_filter
from edgeloom.llm.tasks import working_name
from edgeloom.plans.joins import join_vertex_attributes, lookup_join, tiled_join
from edgeloom.plans.sessions import with_settings
from edgeloom.plans.sizing import (
    SMALL_TABLE_BYTES,
    estimated_bytes,
    hash_join_settings,
    is_file_scan,
    is_small,
)
from edgeloom.plans.storage import Materialized, materialize, tidy
from edgeloom.plans.unions import union_all

WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"
BLOCK_BITS = 16
FINGERPRINT_BITS = 160
# Buckets of n-grams that occur more often than this are too large for an all-pairs comparison.
LARGE_BUCKET_THRESHOLD = 16
# Smaller inputs are scanned by so few tasks that shuffling all their lines is worth the cost.
WIDE_SCAN_BYTES = 2 * SMALL_TABLE_BYTES

# Each sum counts eight bits of the word hashes at once, one per byte lane, for as many words as a
# signed byte can count. Those partial counts are then accumulated in 32-bit lanes.
_WORDS_PER_CHUNK = 127
_BYTE_LANE_MASK = 0x0101010101010101
_INT32_LANE_MASK = 2**32 + 1
_SUMS_PER_BLOCK = BLOCK_BITS // 2
_DIGEST_COLUMNS = ["digest", "checksum"]
_MEMBER_STRUCT_SQL = "struct(id, label, size)"
_SEARCH_CONF = {
    # Dictionary-encoding hashes is slower than writing them directly.
    "parquet.enable.dictionary": "false",
    # Let a task collect short lists for this many lines or documents before falling back to
    # sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(2**16),
}


@tidy
def dedup_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Remove duplicate lines from ``text`` and list their line numbers in ``removed_lines``.

    Text is split on line feeds. Words are lowercased runs of letters, marks and digits. Two lines
    are linked if word-level edits can turn one into the other while preserving at least the
    fraction ``similarity`` of the longer line. All links are found, regardless of line or text
    length.

    In each connected component, the line with the smallest ``(doc_id, line number)`` is kept; null
    ids sort last. Lines without words are always kept, a null text stays null, and a text with all
    its lines removed becomes empty. Rows with the same id and text are treated as one document and
    get the same result. Other columns are preserved, except that an existing ``removed_lines``
    column is replaced. Empty input yields no rows.
    """
    if not 0 < similarity <= 1:
        raise ValueError("need 0 < similarity <= 1")
    edited_share = 1 - Fraction(str(similarity))
    lines = _explode_lines(
        with_settings(docs, _SEARCH_CONF | hash_join_settings(docs.sparkSession))
    )
    is_wide = is_file_scan(docs) and estimated_bytes(docs) >= WIDE_SCAN_BYTES
    candidates = _find_candidate_lines(lines, edited_share, is_wide)
    if not is_small(candidates):
        lines = build_bloom_filter(candidates, "digest")(lines).filter("listed")
    occurrences = materialize(
        lookup_join(lines, candidates, _DIGEST_COLUMNS).selectExpr(
            "id",
            "copies",
            "struct(document, number) AS place",
            "if(may_match, line, NULL) line",
        )
    ).frame
    labels = _cluster_similar_lines(
        occurrences.drop("place").dropna().distinct(), edited_share
    )

    positions = materialize(
        relabel(occurrences.selectExpr("id AS label", "place"), labels)
    ).frame
    first_positions = positions.groupBy("label").agg(F.min("place").alias("first"))
    doc_key_col = working_name("document")
    line_numbers_col = working_name("numbers")
    removals = materialize(
        lookup_join(positions, first_positions, "label")
        .filter("place <> first")
        .groupBy(col("place.document").alias(doc_key_col))
        .agg(sort_array(collect_set("place.number")).alias(line_numbers_col)),
        docs.sparkSession,
    ).frame
    return (
        lookup_join(
            docs.withColumn(doc_key_col, _document_key()), removals, doc_key_col, "left"
        )
        .withColumn("text", _remove_lines(col("text"), col(line_numbers_col)))
        .withColumn(
            "removed_lines", coalesce(line_numbers_col, array().cast("array<int>"))
        )
        .drop(doc_key_col, line_numbers_col)
    )


def compute_simhashes(lines: DataFrame, num_blocks: int) -> DataFrame:
    """Replace ``line`` with ``blocks``: the SimHash of its distinct words, as 16-bit integers.

    ``line`` may be a string, or an array of words or word hashes. The other columns must uniquely
    identify a row. Lines without words are dropped.
    """
    keys = [name for name in lines.columns if name != "line"]
    words = (
        "line"
        if isinstance(lines.schema["line"].dataType, ArrayType)
        else _words("line")
    )
    byte_indices = range(num_blocks * BLOCK_BITS // 8)
    sum_indices = range(_SUMS_PER_BLOCK)
    # With a non-outer explode, Spark would tokenize each line again to test for an empty array.
    exploded_words = posexplode_outer(array_distinct(words)).alias("place", "word")
    hashed = (
        lines.select(*keys, exploded_words)
        .filter("word IS NOT NULL")
        .withColumns(
            {f"hash{n // 8}": xxhash64(lit(n // 8), "word") for n in byte_indices[::8]}
        )
    )
    chunks = hashed.groupBy(*keys, expr(f"place DIV {_WORDS_PER_CHUNK}")).agg(
        expr("count(1) AS words"),
        *(
            expr(f"sum((hash{n // 8} >> {n % 8}) & {_BYTE_LANE_MASK}) AS bytes{n}")
            for n in byte_indices
        ),
    )
    # Unpivot to one row per block, so that a single small aggregation handles every block.
    stack_args = ", ".join(
        f"{n}, bytes{2 * n}, bytes{2 * n + 1}" for n in range(num_blocks)
    )
    unpivoted = chunks.selectExpr(
        *keys, "words", f"stack({num_blocks}, {stack_args}) AS (block, lanes0, lanes1)"
    )
    low_byte_mask = 0xFF * _INT32_LANE_MASK
    bit_counts = unpivoted.groupBy(*keys, "block").agg(
        # Adding this bias to a count carries into bit 30 if and only if most words have the bit set.
        expr(f"({2**30 - 1} - sum(words) DIV 2) * {_INT32_LANE_MASK} AS bias"),
        *(
            expr(f"sum((lanes{n // 4} >> {n % 4 * 8}) & {low_byte_mask}) AS sum{n}")
            for n in sum_indices
        ),
    )
    majority_bits_sql = " | ".join(
        f"((((sum{n} + bias) >> 30) & {_INT32_LANE_MASK}) << {n})" for n in sum_indices
    )
    blocks_sql = ", ".join(
        f"max(if(block = {n}, bits, NULL))" for n in range(num_blocks)
    )
    return (
        bit_counts.withColumn("halves", expr(majority_bits_sql))
        .withColumn(
            "bits", expr(f"int((halves | (halves >> 24)) & {2**BLOCK_BITS - 1})")
        )
        .groupBy(*keys)
        .agg(expr(f"array({blocks_sql}) AS blocks"))
    )


@tidy
def _find_candidate_lines(
    lines: DataFrame, edited_share: Fraction, is_wide: bool
) -> DataFrame:
    """Return the digest, ``id`` and ``copies`` of each line that is duplicated or ``may_match``."""
    # Collisions between these 32-bit word hashes are safe: they only make a line look less rare.
    distinct_lines = save_with_small_tasks(
        _count_distinct_lines(lines, is_wide)
        .select(*_DIGEST_COLUMNS, "copies", _hash_words("line", F.hash).alias("words"))
        .withColumns({"size": size("words"), "id": monotonically_increasing_id()})
    ).filter("size > 0")
    candidates = prefilter_lines(distinct_lines, edited_share).filter(
        "copies > 1 OR may_match"
    )
    return materialize(candidates.drop("words", "size")).frame


def _count_distinct_lines(lines: DataFrame, is_wide: bool) -> DataFrame:
    """Return ``line`` and ``copies`` per digest. For large scans, shuffle only duplicated lines."""
    unique_dfs = []
    if is_wide:
        duplicate_digests = materialize(
            lines.groupBy("digest").count().filter("count > 1")
        ).frame
        flagged = build_bloom_filter(duplicate_digests, "digest")(lines)
        unique_dfs = [
            flagged.filter("NOT listed").selectExpr(*_DIGEST_COLUMNS, "line", "1L")
        ]
        lines = flagged.filter("listed")
    grouped = lines.groupBy(*_DIGEST_COLUMNS).agg(
        expr("first(line) line"), expr("count(1) copies")
    )
    return union_all([grouped, *unique_dfs])


@tidy
def _cluster_similar_lines(texts: DataFrame, edited_share: Fraction) -> DataFrame:
    """Return ``(id, label)`` for each row of ``texts(id, copies, line)`` that matches another."""
    # Rank by copy count: a bucket's most frequent line is probably the source of its variants.
    materialized = materialize(
        texts.withColumn("words", _hash_words("line", xxhash64)).selectExpr(
            "id", "id AS label", "-copies AS rank", "size(words) AS size", "words"
        )
    )
    lines = materialized.frame
    labels = _verify_pairs(
        _pair_with_pivots(_assign_simhash_buckets(materialized)), lines, edited_share
    )
    pending = relabel(lines, labels)
    for ngram_size in get_search_widths(edited_share):
        members = materialize(
            bucket_by_rarest_ngrams(pending, ngram_size, edited_share),
            crowded=count_if(col("count") > LARGE_BUCKET_THRESHOLD),
        )
        if not members.rows:
            return labels
        # Any undiscovered link is between two of these lines, so only their words are still needed.
        bucketed_ids = members.frame.groupBy("id", "label").agg(
            F.max("count").alias("count")
        )
        lines = materialize(lines.drop("label", "count").join(bucketed_ids, "id")).frame
        small_buckets, large_buckets = (
            members.frame.filter(f"count {op} {LARGE_BUCKET_THRESHOLD}")
            for op in ("<=", ">")
        )
        pairs = union_all(
            [_pair_within_buckets(small_buckets), _pair_neighbours(large_buckets)]
        )
        new_labels = _verify_pairs(pairs, lines, edited_share)
        labels = merge_labels(labels, new_labels)
        if not members.metrics["crowded"]:
            return labels
        pending = relabel(
            lines.filter(f"count > {LARGE_BUCKET_THRESHOLD}").drop("count"), new_labels
        )
    lines = lines.drop("count")
    return merge_labels(
        labels,
        _match_large_buckets(relabel(large_buckets, new_labels), lines, edited_share),
    )


@tidy
def _match_large_buckets(
    crowded: DataFrame, lines: DataFrame, edited_share: Fraction
) -> DataFrame:
    """Find the remaining links between groups that co-occur only in large (``crowded``) buckets.

    These are typically lines that share a passage or a template. Overlapping buckets are merged into
    a cluster (``crowd``), and word frequencies are recomputed per cluster so that the shared words
    sort last. Only lines outside a bucket's largest group are then paired with its other lines, and
    only if both have enough words remaining from that position (the positional filter).
    """
    members = materialize(crowded).frame
    label_pairs = (
        _open_pairs(_pair_neighbours(members), edited_share)
        .select("one", "another")
        .distinct()
    )
    clusters = connected_groups(materialize(label_pairs.toDF("a", "b")).frame).toDF(
        "label", "crowd"
    )
    pending = lookup_join(members.select("id", "label").distinct(), clusters, "label")
    word_buckets = find_mixed_buckets(
        bucket_by_rarest_words(lines.drop("label").join(pending, "id"), edited_share)
    ).frame
    minority_members, all_members = (
        side.selectExpr(
            "bucket",
            f"{_MEMBER_STRUCT_SQL} AS {name}",
            f"struct(home, rest, outside) {name}_in",
        )
        for name, side in (("x", word_buckets.filter("outside")), ("y", word_buckets))
    )
    max_size_sql = "greatest(x.size, y.size)"
    candidate_pairs = (
        tiled_join(minority_members, all_members, "bucket")
        .filter("(x_in.home OR y_in.home) AND (x.id < y.id OR NOT y_in.outside)")
        .filter(
            f"least(x_in.rest, y_in.rest) >= {max_size_sql} - {floor_fraction_sql(max_size_sql, edited_share)}"
        )
    )
    return _verify_pairs(candidate_pairs, lines, edited_share)


def _assign_simhash_buckets(lines: Materialized) -> DataFrame:
    """Materialize ``(id, label, rank, size, bucket)`` with one row per line and SimHash block.

    Block width grows with the number of lines, so that unrelated lines rarely collide.
    """
    bucket_bits = max(BLOCK_BITS, lines.rows.bit_length() + 1)
    starts = range(0, FINGERPRINT_BITS - bucket_bits + 1, bucket_bits)
    buckets_sql = ", ".join(
        f"xxhash64({start}, {_bit_range_sql(start, start + bucket_bits)})"
        for start in starts
    )
    hashed = lines.frame.withColumnRenamed("words", "line").repartition("id")
    return materialize(
        compute_simhashes(hashed, FINGERPRINT_BITS // BLOCK_BITS).selectExpr(
            "id", "label", "rank", "size", f"explode(array({buckets_sql})) AS bucket"
        )
    ).frame


def _bit_range_sql(start: int, end: int) -> str:
    """Return SQL for the ``blocks`` elements covering bits ``[start, end)``, masked to that range."""
    mask = 2**end - 2**start
    block_indices = range(start // BLOCK_BITS, (end - 1) // BLOCK_BITS + 1)
    return ", ".join(
        f"blocks[{n}] & {(mask >> n * BLOCK_BITS) % 2**BLOCK_BITS}"
        for n in block_indices
    )


def _pair_with_pivots(members: DataFrame) -> DataFrame:
    """Pair each member ``x`` with its bucket's pivot ``y``, in buckets that span multiple groups."""
    pivots = _select_pivots(members, "bucket").filter("mixed")
    joined = lookup_join(
        members.selectExpr("bucket", f"{_MEMBER_STRUCT_SQL} AS x"), pivots, "bucket"
    )
    return joined.select("x", "y")


def _select_pivots(members: DataFrame, *keys: str) -> DataFrame:
    """Return the minimum-rank member ``y`` per ``keys``, and whether the labels there are ``mixed``."""
    fields = ", ".join(
        f"min_by({name}, rank) AS {name}" for name in ("id", "label", "size")
    )
    is_mixed = expr("min(label) < max(label) AS mixed")
    return members.groupBy(*keys).agg(expr(f"struct({fields}) AS y"), is_mixed)


def _pair_neighbours(members: DataFrame) -> DataFrame:
    """Return pairs ``(x, y)`` that connect the groups in each bucket, at most one per member.

    Each line is paired with the pivot for its size, and each pivot with that of the next smaller
    size. This chains copies truncated at different lengths, even if none is similar to all others.
    """
    keys = ["bucket", "size"]
    previous_pivot = lag("y").over(Window.partitionBy("bucket").orderBy("size"))
    pivots = _select_pivots(members, *keys).withColumn("smaller", previous_pivot)
    pivots = pivots.filter("mixed OR smaller.label <> y.label")
    joined = lookup_join(
        members.selectExpr(*keys, f"{_MEMBER_STRUCT_SQL} AS x"), pivots, keys
    )
    return joined.selectExpr("x", "if(x.id = y.id, smaller, y) AS y")


def _pair_within_buckets(members: DataFrame) -> DataFrame:
    """Return all pairs ``(x, y)`` within each bucket. The buckets must be small."""
    x, y = (
        members.selectExpr("bucket", f"{_MEMBER_STRUCT_SQL} AS {name}") for name in "xy"
    )
    return x.join(y, "bucket").filter("x.id < y.id").select("x", "y")


def _open_pairs(pairs: DataFrame, edited_share: Fraction) -> DataFrame:
    """Return the ids ``a < b`` and labels of ``pairs`` that pass the length filter and span two groups."""
    return (
        pairs.filter(
            expr("x.label <> y.label")
            & are_sizes_compatible("x.size", "y.size", edited_share)
        )
        .selectExpr("least(x, y) AS x", "greatest(x, y) AS y")
        .selectExpr("x.id AS a", "y.id AS b", "x.label AS one", "y.label AS another")
    )


@tidy
def _verify_pairs(
    pairs: DataFrame, lines: DataFrame, edited_share: Fraction
) -> DataFrame:
    """Verify ``pairs`` and return ``(id, label)``, mapping each merged label to its new label."""
    pairs_with_words = join_vertex_attributes(
        _open_pairs(pairs, edited_share).distinct(), lines, "a", "b"
    )
    is_match = are_similar("a_words", "b_words", edited_share).alias("linked")
    verified = materialize(
        pairs_with_words.select("one", "another", is_match), links=count_if("linked")
    )
    links = verified.frame.filter("linked").selectExpr("one AS a", "another AS b")
    return (
        connected_groups(links)
        if verified.metrics["links"]
        else links.toDF("id", "label").limit(0)
    )


def _document_key() -> Column:
    """Return a sortable key that identifies a document even when ids are null or duplicated."""
    return struct(
        isnull("doc_id").alias("nameless"),
        col("doc_id"),
        xxhash64("text").alias("version"),
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return ``(document, number, line)`` and a 96-bit digest for each non-empty line."""
    exploded_lines = posexplode_outer(split("text", "\n")).alias("number", "line")
    return (
        docs.select(_document_key().alias("document"), "text")
        .select("document", exploded_lines)
        .filter("line <> ''")
        .withColumns(
            {"digest": xxhash64("line"), "checksum": expr("crc32(binary(line))")}
        )
    )


def _words(line_col: str) -> Column:
    """Tokenize a line into normalised words."""
    return regexp_extract_all(lower(line_col), lit(f"[a-z[{WORD_CHARACTERS}]]+"), 0)


def _hash_words(line_col: str, hash_fn: Callable[[Column], Column]) -> Column:
    return transform(_words(line_col), lambda word: hash_fn(word))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Return ``text`` without the lines at ``line_numbers``, or unchanged if that is null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return when(line_numbers.isNull(), text).otherwise(
        bind_once(split(text, "\n"), join_remaining_lines)
    )
