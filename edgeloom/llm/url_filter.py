"""Filter URLs with allow/block rules and a domain blocklist, using built-in Spark functions.

The blocklist is compiled into a Bloom filter cascade (Larisch et al., 2017) over all domains in the
corpus. The cascade is exact for those domains, so each page is classified by a column expression,
with no shuffle or join of the pages. It takes about ``5 + 1.44 * log2(unlisted / listed)`` bits per
listed domain, so its size barely grows with the corpus.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    exists,
    explode,
    expr,
    forall,
    getbit,
    lit,
    pmod,
    regexp_extract,
    sequence,
    shiftright,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from edgeloom.llm.tasks import working_name
from edgeloom.plans.joins import lookup_join
from edgeloom.plans.storage import materialize, released_afterwards
from edgeloom.plans.unions import union_all

ALLOW, BLOCK = "allow", "block"
MAX_CASCADE_BYTES = 8 * 2**20

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """A verdict for the URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filters stored as 64-bit words. Level 0 holds the listed keys, and each later level
    holds the previous level's false positives. ``hashes`` is the hash count for each level.
    """

    levels: tuple[tuple[int, ...], ...] = ()
    hashes: tuple[int, ...] = ()

    def contains(self, key: Column) -> Column:
        """Return whether ``key`` is listed. Exact for the keys the cascade was built over."""
        is_listed = lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            is_listed = when(self.passes(level, key), is_listed).otherwise(
                level % 2 == 1
            )
        return is_listed

    def passes(self, level: int, key: Column) -> Column:
        """Return whether all bits for ``key`` are set in the filter at ``level``."""
        words = self.levels[level]
        # Spark constant-folds this into one array literal; a list would be one expression per word.
        bitset = split(lit(",".join(map(str, words))), ",").cast("array<bigint>")
        return forall(
            _bloom_bit_positions(key, level, len(words), self.hashes[level]),
            lambda bit: getbit(bitset[shiftright(bit, 6)], (bit % 64).cast("int")) == 1,
        )


def build_cascade(
    listed: DataFrame,
    universe: DataFrame,
    bits_per_key: int = 8,
    largest_bytes: int = MAX_CASCADE_BYTES,
) -> BloomCascade | None:
    """Build a cascade that tests which ``universe`` keys are ``listed``; both need a ``key`` column.

    Each level uses at least ``bits_per_key``, and more when its keys are a small fraction of the
    unresolved keys, so that the next level has at most about a quarter as many entries.

    Null and duplicate keys are ignored. Returns ``None`` if the cascade would exceed
    ``largest_bytes``, which bounds the data collected to the driver and later sent to the tasks.
    """
    if bits_per_key < 1:
        raise ValueError("a key needs at least one bit")
    universe_keys = universe.selectExpr("key", "false AS listed")
    keys = (
        union_all([universe_keys, listed.selectExpr("key", "true")])
        .groupBy("key")
        .agg(expr("bool_or(listed) AS listed"), expr("bool_or(NOT listed) AS occurs"))
        .filter("occurs AND key IS NOT NULL")
    )
    cascade = BloomCascade()
    with released_afterwards():
        while True:
            level = len(cascade.levels)
            in_level = col("listed") == (level % 2 == 0)
            unresolved = materialize(keys, entries=count_if(in_level))
            if not (num_entries := unresolved.metrics["entries"]):
                return cascade
            inverse_fpp = 4 * max(unresolved.rows - num_entries, 1) / num_entries
            bits_per_entry = max(bits_per_key, math.log2(inverse_fpp) / math.log(2))
            num_words, num_hashes = math.ceil(num_entries * bits_per_entry / 64), max(
                1, round(bits_per_entry * math.log(2))
            )
            if 8 * (num_words + sum(map(len, cascade.levels))) > largest_bytes:
                return None
            words = _build_bloom_level(
                unresolved.frame.filter(in_level), level, num_words, num_hashes
            )
            cascade = BloomCascade(
                (*cascade.levels, words), (*cascade.hashes, num_hashes)
            )
            keys = unresolved.frame.filter(cascade.passes(level, col("key")))


def judge_urls(
    pages: DataFrame,
    blocked_domains: DataFrame,
    rules: Sequence[Rule] = (),
    largest_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns based on each page's ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path follows it up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    The longest matching rule applies, with ties going to the first. If no rule matches, ``rule`` is
    null and the page is blocked if its host is a ``domain`` in ``blocked_domains`` or a subdomain
    of one. If the cascade for the listed domains in the corpus would exceed ``largest_bytes``, the
    lookup falls back to a join, with the same result.

    Rows are evaluated independently, duplicates included, and URLs may be any length. Existing
    columns with these four names are overwritten and others pass through. Empty input yields no
    rows.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}")
    url = coalesce("url", lit(""))
    parsed_df = pages.withColumns(
        {
            "host": _lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
            "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        }
    )
    listed_col = working_name("listed")
    rule_name = lit(None).cast("string")
    verdict = when(col(listed_col), BLOCK).otherwise(ALLOW)
    for rule in reversed(sorted(rules, key=lambda rule: -len(rule.host + rule.path))):
        host_matches = concat(lit("."), "host").endswith(
            _lower_ascii(lit(f".{rule.host}"))
        )
        rule_matches = host_matches & col("path").startswith(rule.path)
        rule_name = when(rule_matches, rule.host + rule.path).otherwise(rule_name)
        verdict = when(rule_matches, rule.verdict).otherwise(verdict)
    flagged_df = _flag_listed_domains(
        parsed_df, blocked_domains, listed_col, largest_bytes
    )
    return flagged_df.withColumns({"rule": rule_name, "verdict": verdict}).drop(
        listed_col
    )


def _flag_listed_domains(
    pages: DataFrame, domains: DataFrame, flag_col: str, largest_bytes: int
) -> DataFrame:
    """Add ``flag_col``, which is true where ``host`` is in ``domains`` or is a subdomain of one."""
    listed = domains.select(_lower_ascii(col("domain")).alias("key")).filter(
        "key <> ''"
    )
    max_depth = listed.agg(F.max(size(split("key", r"\.")))).first()[0] or 1
    host_suffixes = transform(
        sequence(lit(1), lit(max_depth)),
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    universe = (
        pages.select("host")
        .distinct()
        .select("host", explode(host_suffixes).alias("key"))
    )
    if cascade := build_cascade(listed, universe, largest_bytes=largest_bytes):
        return pages.withColumn(flag_col, exists(host_suffixes, cascade.contains))
    listed_hosts = (
        lookup_join(universe, listed.distinct(), "key", "left_semi")
        .select("host")
        .distinct()
    )
    return lookup_join(
        pages, listed_hosts.withColumn(flag_col, lit(True)), "host", "left"
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _bloom_bit_positions(
    key: Column, level: int, num_words: int, num_hashes: int
) -> Column:
    """Return the bit positions of ``key`` in a filter of ``num_words`` words, seeded per level."""
    seeds = range(level * num_hashes, (level + 1) * num_hashes)
    return array(
        *(pmod(xxhash64(lit(seed), key), lit(64 * num_words)) for seed in seeds)
    )


def _build_bloom_level(
    keys: DataFrame, level: int, num_words: int, num_hashes: int
) -> tuple[int, ...]:
    """Build a Bloom filter containing ``keys`` and return it as ``num_words`` 64-bit words."""
    bits = keys.select(
        explode(_bloom_bit_positions(col("key"), level, num_words, num_hashes)).alias(
            "bit"
        )
    )
    word = expr("bit_or(shiftleft(1L, int(bit % 64)))")
    words = dict(bits.groupBy(shiftright("bit", 6)).agg(word).collect())
    return tuple(words.get(index, 0) for index in range(num_words))
