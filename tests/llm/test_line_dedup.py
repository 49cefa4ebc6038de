"""Tests for line deduplication against a reference SimHash and an all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
import regex
import xxhash

from edgeloom.llm import line_dedup, line_grams, queries
from edgeloom.llm.edit_similarity import are_similar, floor_fraction_sql
from edgeloom.llm.line_dedup import dedup_lines, compute_simhashes
from edgeloom.plans import sizing
from edgeloom.plans.sessions import with_settings
from edgeloom.plans.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_words,
    connected_component_labels,
)
from tests.samples import collect_as_dict, table
from tests.settings import session_settings
from tests.stages import recorded_stages

SPARK_HASH_SEED = 42
BYTE_SHIFTS = (0, 8, 16, 24)
# The JVM does not JIT-compile methods with more bytecode than this.
MAX_JIT_METHOD_BYTES = 8000


def split_words(line: str) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower())


def simhash(words: list[str]) -> list[int]:
    blocks = []
    for block in range(5):
        seed = xxhash.xxh64_intdigest(
            (block // 4).to_bytes(4, "little"), SPARK_HASH_SEED
        )
        hashes = [xxhash.xxh64_intdigest(word.encode(), seed) for word in set(words)]
        first_bit = 2 * (block % 4)
        bits = [
            first_bit + half + n + byte
            for half in (0, 32)
            for n in (0, 1)
            for byte in BYTE_SHIFTS
        ]
        votes = [
            2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in bits
        ]
        blocks.append(sum(vote << position for position, vote in enumerate(votes)))
    return blocks


def edit_distance(left: list[str], right: list[str]) -> int:
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for n, right_word in enumerate(right):
            row.append(
                min(
                    row[n] + 1,
                    prev_row[n + 1] + 1,
                    prev_row[n] + (left_word != right_word),
                )
            )
    return row[-1]


def expected_retained_lines(lines: list[list[str]]) -> set[int]:
    """Return the indices of the lines retained at a similarity threshold of 0.8."""
    word_sets = list(map(set, lines))
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(lines), 2)
        if 5 * abs(len(left) - len(right)) <= (max_length := max(len(left), len(right)))
        and 5 * (len(word_sets[a]) - len(word_sets[a] & word_sets[b])) <= max_length
        and (left == right or 5 * edit_distance(left, right) <= max_length)
    ]
    return set(connected_component_labels(range(len(lines)), edges).values())


def get_retained_doc_ids(spark, lines: list[list[str]]) -> set[int]:
    result_df = dedup_lines(documents(spark, list(enumerate(map(" ".join, lines)))))
    return {
        row.doc_id for row in result_df.filter("text <> ''").select("doc_id").collect()
    }


def test_simhash_is_bitwise_majority_of_word_hashes(spark):
    rng = random.Random(8)
    lines = [
        ", ".join(random_words(rng, size)).title() for size in (1, 2, 9, 70_000)
    ] + ["a a a b", "--"]
    result_df = compute_simhashes(
        table(spark, list(enumerate(lines)), "number int, line string"), 5
    )
    assert collect_as_dict(result_df) == {
        n: simhash(split_words(line)) for n, line in enumerate(lines[:-1])
    }


def test_keeps_first_line_of_each_connected_component(spark):
    rng = random.Random(9)
    base_lines = [random_words(rng, size) for size in (10, 40, 80)]
    tokenized_lines = [
        replace_random_words(rng, rng.choice(base_lines), rng.randrange(3))
        for _ in range(70)
    ]
    tokenized_lines += [random_words(rng, 12) for _ in range(20)] + [
        base_lines[1][::-1]
    ]
    # Same word set, with two and three edits in ten words: only the first variant meets the threshold.
    tokenized_lines += [list("abcabcabca"), list("abcabcabbb"), list("cacabcacca")]
    lines = [rng.choice([" ", ", "]).join(words) for words in tokenized_lines]
    texts = [
        "\n".join([*lines[n : n + 3], "", "\xc9t\xe9 2024!"])
        for n in range(0, len(lines), 3)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "\xe9T\xc9\t2024\r\nnew\nNew."]
    records = [
        *enumerate(rng.sample(texts, len(texts))),
        (None, "x\nalone"),
        (None, None),
    ]

    lines_by_key = {
        (doc_id is None, doc_id or 0, line_number): line
        for doc_id, text in records
        for line_number, line in enumerate((text or "").split("\n"))
        if split_words(line)
    }
    words_by_key = {key: split_words(line) for key, line in lines_by_key.items()}
    edges = [
        (a, b)
        for a, b in combinations(words_by_key, 2)
        if 5 * edit_distance(words_by_key[a], words_by_key[b])
        <= max(len(words_by_key[a]), len(words_by_key[b]))
    ]
    assert sum(words_by_key[a] != words_by_key[b] for a, b in edges) > 100
    duplicate_keys = {
        key
        for key, label in connected_component_labels(words_by_key, edges).items()
        if key != label
    }

    input_records = [*records, records[0]]
    result = dedup_lines(documents(spark, input_records)).collect()
    assert len(result) == len(input_records)
    for row in (row for row in result if row.text is not None):
        original_lines = (
            dict(records)[row.doc_id] if row.doc_id is not None else "x\nalone"
        ).split("\n")
        removed = sorted(
            n
            for *doc_key, n in duplicate_keys
            if doc_key == [row.doc_id is None, row.doc_id or 0]
        )
        assert row.removed_lines == removed and row.line == row["a.b"] == 7
        assert row.text == "\n".join(
            line for n, line in enumerate(original_lines) if n not in removed
        )
    assert sum(row.text is None for row in result) == sum(
        t is None for _, t in input_records
    )


def test_deduplicates_short_lines_one_edit_apart(spark):
    rng = random.Random(10)
    records, expected = [], {}
    for size in range(1, 16):
        for position in range(size):
            for replacement in ([], ["other"]):
                words = [f"w{rng.randrange(10**5)}" for _ in range(size)]
                variant = words[:position] + [
                    f"{word}{len(records)}" for word in replacement
                ]
                text = (
                    " ".join(words) + "\n" + " ".join(variant + words[position + 1 :])
                )
                expected[len(records)] = [1] if size >= 5 else []
                records.append((len(records), text))
    result = dedup_lines(documents(spark, records)).collect()
    assert {row.doc_id: row.removed_lines for row in result} == expected


def test_deduplicates_lines_of_any_length_up_to_max_edit_distance(spark):
    rng = random.Random(11)
    cases = []
    for size in (5, 10, 25, 60, 200, 1000):
        for kind in ("changed", "missing", "too far"):
            # Synthetic words, with the edits spaced evenly to change as many n-grams as possible.
            words = random_words(rng, size)
            variant = ["0" if n % 5 == 2 else word for n, word in enumerate(words)]
            if kind == "missing":
                variant = [word for word in variant if word != "0"]
            elif kind == "too far":
                variant[0] = "0"
            cases.append(
                (" ".join(words) + "\n" + " ".join(variant), kind != "too far")
            )
    result_df = dedup_lines(
        documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    assert collect_as_dict(result_df.select("doc_id", "removed_lines")) == {
        n: [1] if is_duplicate else [] for n, (_, is_duplicate) in enumerate(cases)
    }


@pytest.mark.parametrize("similarity", [0.4, 0.5, 0.8, 1])
def test_small_vocabulary_matches_brute_force_edit_distance(spark, similarity):
    rng = random.Random(12)
    lines = []
    for _ in range(40):
        vocabulary = [*random_words(rng, 3), "the"]
        words = rng.choices(vocabulary, k=rng.randint(1, 24))
        for _ in range(4):
            variant = list(words)
            for _ in range(rng.randint(0, 1 + len(words) // 2)):
                position = rng.randint(0, len(variant))
                variant[position : position + rng.randrange(2)] = vocabulary[
                    : rng.randrange(2)
                ]
            lines.append(variant or words)
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(lines), 2)
        if 10 * edit_distance(left, right)
        <= round(10 - 10 * similarity) * max(len(left), len(right))
    ]
    labels = connected_component_labels(range(len(lines)), edges)
    result_df = dedup_lines(
        documents(spark, list(enumerate(map(" ".join, lines)))), similarity
    )
    assert {row.doc_id for row in result_df.collect() if row.text} == set(
        labels.values()
    )


def test_edit_distance_bounds_agree_with_exact_distance(spark):
    rng = random.Random(13)
    pairs = [
        [rng.choices(range(4), k=rng.randint(1, 9)) for _ in "ab"] for _ in range(3000)
    ]
    pairs_df = table(spark, pairs, "a array<bigint>, b array<bigint>")
    for a, b, is_similar in pairs_df.select(
        "*", are_similar("a", "b", Fraction(2, 5))
    ).collect():
        assert is_similar == (5 * edit_distance(a, b) <= 2 * max(len(a), len(b)))


def test_distinguishes_words_with_20_bit_hash_collision(spark):
    lines = ["a b c d e f g w1118 p q", "a b c d e f g w217 x y", "a b c d e f g"]
    lines += ["e f g w1118 p q", "e f g w217 x y"]
    assert get_retained_doc_ids(spark, [line.split() for line in lines]) == set(
        range(5)
    )


def test_deduplicates_very_long_lines(spark):
    rng = random.Random(14)
    words = random_words(rng, 40_000)
    lines = [
        words,
        replace_random_words(rng, words, 500),
        words[:9000] + words[9100:],
        random_words(rng, 40_000),
    ]
    assert get_retained_doc_ids(spark, lines) == {0, 3}


def test_lines_with_shared_passage_and_truncated_copies(spark):
    rng = random.Random(15)
    passage = random_words(rng, 24)
    common_words = random_words(rng, 12)
    lines = [
        replace_random_words(rng, passage[: rng.randint(3, 24)], rng.randrange(3))
        for _ in range(60)
    ]
    for _ in range(160):
        context = rng.choices(
            common_words + random_words(rng, 12), k=rng.randint(6, 10)
        )
        insert_at = rng.choice([0, 2, len(context)])
        lines.append(context[:insert_at] + passage + context[insert_at:])
    expected = expected_retained_lines(lines)
    assert (
        10 < len(expected) < len(lines) - 50
        and get_retained_doc_ids(spark, lines) == expected
    )


def test_candidate_pairs_scale_linearly_for_templated_lines(spark, monkeypatch):
    pair_counts = []
    open_pairs = line_dedup._open_pairs

    def open_pairs_spy(pairs_df, max_edit_fraction):
        pair_counts[-1] += pairs_df.count()
        return open_pairs(pairs_df, max_edit_fraction)

    monkeypatch.setattr(line_dedup, "_open_pairs", open_pairs_spy)
    for count in (500, 1000):
        pair_counts.append(0)
        lines = [[*"abcdefg", f"x{n}", f"y{n}", f"z{n}"] for n in range(count)]
        assert len(get_retained_doc_ids(spark, lines)) == count
    assert pair_counts[0] < 20 * 500 and pair_counts[1] < 2.2 * pair_counts[0]


def test_prefilter_counts_all_ngrams_without_shuffling_one_row_per_ngram(
    spark, monkeypatch
):
    monkeypatch.setattr(line_grams, "GRAMS_PER_ARRAY", 2000, raising=False)
    monkeypatch.setattr(line_grams, "PROBE_STRIDE", 7, raising=False)
    rng = random.Random(16)
    lines = [rng.sample(range(99, 10**9), rng.randint(1, 90)) for _ in range(1500)]
    # One passage is frequent enough to be distributed across all arrays; the others occur only twice.
    passage = list(range(1, 13))
    lines = [
        passage * (n % 2) + lines[n - 1][: n % 15] + suffix
        for n, suffix in enumerate(lines)
    ]
    ngrams = [
        list(zip(*(([0] * 3 + line + [0] * 3)[n:] for n in range(4)))) for line in lines
    ]
    ngram_counts = Counter(ngram for line in ngrams for ngram in line)
    singleton_counts = [
        sum(ngram_counts[ngram] == 1 for ngram in line) for line in ngrams
    ]
    sizes = enumerate(map(len, lines))
    expected = {
        n: singleton_counts[n] <= min(4 * size // 5, size // 4 * 4) for n, size in sizes
    }

    records = [(n, len(line), " ".join(map(str, line))) for n, line in enumerate(lines)]
    lines_df = table(spark, records, "id bigint, size int, line string")
    materialized = line_grams.save_with_small_tasks(
        lines_df.selectExpr(
            "id", "size", "CAST(split(line, ' ') AS array<int>) AS words"
        )
    )
    with recorded_stages(spark) as stages:
        actual = collect_as_dict(
            line_grams.prefilter_lines(materialized, Fraction(1, 5)).select(
                "id", "may_match"
            )
        )
    assert actual == expected and 100 < sum(actual.values()) < 1400
    assert sum(stage.rows_shuffled for stage in stages) < ngram_counts.total() / 3


def test_line_dedup_query_keeps_first_line_of_each_component(spark, tables):
    texts = collect_as_dict(
        spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    )
    lines = [
        (doc_id, *line)
        for doc_id in sorted(texts)
        for line in enumerate(texts[doc_id].split("\n"))
    ]
    words_by_key = {
        (doc_id, line_number): words
        for doc_id, line_number, line in lines
        if (words := split_words(line))
    }
    retained = expected_retained_lines(list(words_by_key.values()))
    removed_df = queries.line_dedup(spark, tables).selectExpr(
        "doc_id", "explode(removed_lines)"
    )
    assert set(removed_df.collect()) == {
        key for n, key in enumerate(words_by_key) if n not in retained
    }


def test_empty_input_returns_empty_result(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()


def test_skips_comparing_lines_that_share_bigrams_by_chance(spark, monkeypatch):
    # Synthetic lines from a vocabulary so small that bigrams repeat as they would in a very large corpus.
    rng = random.Random(5)
    pair_counts = []
    open_pairs = line_dedup._open_pairs
    vocabulary = random_words(rng, 60)
    originals = [rng.choices(vocabulary, k=30) for _ in range(300)]

    def open_pairs_spy(pairs_df, max_edit_fraction):
        candidates_df = open_pairs(pairs_df, max_edit_fraction)
        pair_counts.append(candidates_df.distinct().count())
        return candidates_df

    monkeypatch.setattr(line_dedup, "_open_pairs", open_pairs_spy)
    assert len(
        get_retained_doc_ids(
            spark,
            originals + [replace_random_words(rng, line, 2) for line in originals],
        )
    ) == len(originals)
    assert sum(pair_counts) < 10 * len(originals)


def test_unmatched_lines_are_not_shuffled(spark, nothing_is_small, monkeypatch):
    monkeypatch.setattr(line_dedup, "WIDE_SCAN_BYTES", 0, raising=False)
    # Synthetic lines with a few long words, so the text is larger than all of its hashes combined.
    rng = random.Random(6)
    texts = [" ".join(rng.randbytes(400).hex() for _ in range(5)) for _ in range(500)]
    docs_df = materialize(documents(spark, list(enumerate(texts + texts[:5])))).frame
    with recorded_stages(spark) as stages:
        removed = collect_as_dict(
            dedup_lines(docs_df).select("doc_id", "removed_lines")
        )
    assert removed == {n: [0] * (n >= len(texts)) for n in range(len(texts) + 5)}
    assert sum(stage.bytes_shuffled for stage in stages) < sum(map(len, texts)) / 2


@pytest.mark.parametrize("numerator", [1, 2**32 - 1, 2**32, 10**16 + 1])
def test_floor_fraction_is_exact_and_uses_decimals_only_beyond_64_bits(
    spark, capsys, numerator
):
    fraction = Fraction(numerator, numerator + 1)
    counts = [0, 1, 5, 2**31 - 1]
    sizes_df = materialize(
        table(spark, [(count,) for count in counts], "size int")
    ).frame
    result_df = sizes_df.selectExpr(
        "size", f"{floor_fraction_sql('size', fraction)} AS share"
    )
    assert collect_as_dict(result_df) == {
        count: int(count * fraction) for count in counts
    }
    result_df.explain()
    assert ("decimal(" in capsys.readouterr().out) == (numerator >= 2**32)


@pytest.mark.parametrize("bits", [2, 40, 61])
def test_similar_lines_share_bucket_despite_hash_collisions_or_tied_counts(
    spark, monkeypatch, bits
):
    monkeypatch.setattr(line_grams, "BUCKET_HASH_BITS", bits)
    rng = random.Random(17)
    lines = [rng.choices(range(1, 4), k=rng.randint(5, 11)) for _ in range(200)]
    records = [(n, n, len(line), line) for n, line in enumerate(lines)]
    lines_df = table(
        spark, records, "id bigint, label bigint, size int, words array<bigint>"
    )
    buckets = [set() for _ in lines]
    for member in line_grams.bucket_by_rarest_ngrams(
        lines_df, 3, Fraction(1, 5)
    ).collect():
        buckets[member.id].add(member.bucket)
    similar_pairs = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(lines), 2)
        if 5 * edit_distance(left, right) <= max(len(left), len(right))
    ]
    assert len(similar_pairs) > 50 and all(
        buckets[a] & buckets[b] for a, b in similar_pairs
    )


def test_simhash_of_word_array_matches_simhash_of_text(spark):
    rng = random.Random(18)
    lines = [
        split_words(" ".join(random_words(rng, size))) for size in (1, 127, 128, 900)
    ]
    result_df = compute_simhashes(
        table(spark, list(enumerate(lines)), "number int, line array<string>"), 5
    )
    assert collect_as_dict(result_df) == dict(enumerate(map(simhash, lines)))


def test_simhash_codegen_stays_below_jit_method_limit(spark, capsys):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        compute_simhashes(
            spark.range(9).selectExpr("id", "string(id) AS line"), 10
        ).explain("codegen")
    method_sizes = regex.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_payload_columns_are_not_shuffled_per_ngram(spark):
    rng = random.Random(19)
    lines = 2 * [rng.sample(range(1, 10**9), 30) for _ in range(50)]
    records = [(n, n, 30, line, rng.randbytes(10_000)) for n, line in enumerate(lines)]
    schema = "id bigint, label bigint, size int, words array<bigint>, note binary"
    lines_df = materialize(table(spark, records, schema)).frame
    with recorded_stages(spark) as stages:
        members = line_grams.bucket_by_rarest_ngrams(
            lines_df, 3, Fraction(1, 5)
        ).collect()
    assert {(row.id, bytes(row.note)) for row in members} == {
        (row[0], row[-1]) for row in records
    }
    assert sum(stage.bytes_shuffled for stage in stages) < 2 * 10_000 * len(records)


def test_joins_with_small_partitions_avoid_sorting(spark, nothing_is_small, capsys):
    left_df, right_df = (
        spark.range(99).selectExpr(f"id * {step} AS key") for step in (1, 2)
    )
    joined_df = with_settings(
        left_df.join(right_df, "key"), sizing.hash_join_settings(spark)
    )
    assert len(joined_df.collect()) == 50
    joined_df.explain()
    assert "Sort" not in capsys.readouterr().out.partition("Initial Plan")[0]


def test_result_uses_input_spark_session(spark):
    result_df = dedup_lines(documents(spark, [(0, "a b\na b")]))
    assert result_df.sparkSession is spark and result_df.first().text == "a b"
