"""Pre-shuffle filtering of rows that cannot match in a join or aggregation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from edgeloom.plans.storage import materialize

# Each key sets four bits in one 64-bit word, giving a false positive rate of about 1 in 30. The
# filter is broadcast, so its size is capped; the rate rises once it reaches MAX_BLOOM_WORDS.
BLOOM_KEYS_PER_WORD = 8
MAX_BLOOM_WORDS = 2**20


def build_bloom_filter(
    keys_df: DataFrame, key_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a Bloom filter from the 64-bit hashes in ``key_col``.

    Returns a function that adds a boolean ``listed`` column to a DataFrame containing ``key_col``.
    It is true for every key in ``keys_df``, and for occasional false positives.
    """
    index_expr = f"({key_col} >>> 24) % {min(MAX_BLOOM_WORDS, keys_df.count() // BLOOM_KEYS_PER_WORD + 1)}"
    mask_expr = " | ".join(
        f"shiftleft(1L, int(({key_col} >>> {shift}) & 63))" for shift in range(0, 24, 6)
    )
    bloom_df = materialize(
        keys_df.groupBy(expr(f"{index_expr} AS _word")).agg(
            expr(f"bit_or({mask_expr}) AS _bits")
        )
    ).frame

    def add_membership_flag(df: DataFrame) -> DataFrame:
        joined_df = df.join(broadcast(bloom_df), expr(f"_word = {index_expr}"), "left")
        return joined_df.select(
            *df.columns, expr(f"(({mask_expr}) & ~nvl(_bits, 0)) = 0 AS listed")
        )

    return add_membership_flag
