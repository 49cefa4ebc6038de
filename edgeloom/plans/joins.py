"""Skew-resistant joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count_if, expr, pmod, xxhash64

from edgeloom.plans.sizing import is_small, parallelism, width_for
from edgeloom.plans.storage import materialize
from edgeloom.plans.unions import union_all

TILE_ROWS = 1024


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which has one row per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive execution splits
    the skewed partitions, which it does only for a join that is fed directly by two shuffles and
    whose partitioning no later step relies on. Joining on an expression of the key, rather than
    on the column, guarantees both, regardless of any grouping by that key before or after.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = " AND ".join(
        f"greatest(`{left_key}`, `{left_key}`) = greatest(`{right_key}`, `{right_key}`)"
        for left_key, right_key in key_aliases.items()
    )
    joined = df.join(lookup_df.withColumnsRenamed(key_aliases), expr(condition), how)
    return (
        joined
        if how in ("left_semi", "left_anti")
        else joined.drop(*key_aliases.values())
    )


def join_vertex_attributes(
    df: DataFrame, vertices: DataFrame, *endpoints: str, how: str = "inner"
) -> DataFrame:
    """Join the columns of ``vertices``, keyed by ``id``, to ``df`` on each of the ``endpoints``.

    Joined columns are prefixed with the endpoint, so ``age`` for ``src`` becomes ``src_age``.
    """
    columns = vertices.columns
    for endpoint in endpoints:
        aliases = [
            endpoint if name == "id" else f"{endpoint}_{name}" for name in columns
        ]
        df = lookup_join(df, vertices.toDF(*aliases), endpoint, how)
    return df


def tiled_join(
    left: DataFrame, right: DataFrame, on: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides.

    The matches of such a key are split into tiles of about ``tile_rows`` by ``tile_rows``, which
    are distributed across tasks. Both inputs are read twice, so they should be materialized.
    """
    tagged_keys = union_all(
        [left.selectExpr(on, "true AS is_left"), right.selectExpr(on, "false")]
    )
    left_count = count_if("is_left")
    right_count = count_if(~col("is_left"))
    key_stats = materialize(
        tagged_keys.groupBy(on)
        .agg(
            ceil(left_count / tile_rows).alias("_rows"),
            ceil(right_count / tile_rows).alias("_columns"),
            (left_count.cast("double") * right_count).alias("matches"),
        )
        .filter("matches > 0"),
        matches=expr("coalesce(sum(matches), 0)"),
    )
    num_partitions = width_for(
        parallelism(left.sparkSession), int(key_stats.metrics["matches"])
    )
    keys = [on, "_row", "_column"]
    tile_counts = key_stats.frame.drop("matches")
    how = "inner"
    if not is_small(tile_counts):
        # Looking up every key would reshuffle both sides, so keep only the few multi-tile keys.
        tile_counts = materialize(tile_counts.filter("_rows > 1 OR _columns > 1")).frame
        how = "left"
    left = _replicate_to_tiles(
        lookup_join(left, tile_counts, on, how), own="_row", every="_column"
    )
    right = _replicate_to_tiles(
        lookup_join(right, tile_counts, on, how), own="_column", every="_row"
    )
    joined = left.repartition(num_partitions, *keys).join(
        right.repartition(num_partitions, *keys), keys
    )
    return joined.drop("_row", "_column")


def _replicate_to_tiles(df: DataFrame, own: str, every: str) -> DataFrame:
    """Salt each row on the ``own`` axis and replicate it along ``every`` (default: one tile)."""
    columns = df.drop("_rows", "_columns").columns
    return df.select(
        *columns,
        pmod(xxhash64(*columns), expr(f"coalesce({own}s, 1)")).alias(own),
        expr(f"explode(sequence(0L, coalesce({every}s, 1) - 1)) AS {every}"),
    )
