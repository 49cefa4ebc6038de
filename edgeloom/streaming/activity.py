"""Event-time monitoring of a link change feed, using Spark's built-in deduplication and aggregation.

Late data must not be dropped, so there is no watermark and the state store keeps one entry per key
seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    expr,
    timestamp_micros,
)

from edgeloom.functions.rows import create_summary_df
from edgeloom.operators.changes import ADD, REMOVE, is_valid_change
from edgeloom.plans.ordering import top_k_per_group
from edgeloom.streaming.consumer import BatchConsumer
from edgeloom.streaming.tables import BatchTable

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


class LinkActivity(BatchConsumer):
    """Maintains ``(hour_start, adds, removes, edited_articles)`` per UTC hour with a valid change."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "hour_start timestamp, adds bigint, removes bigint, edited_articles bigint"
        )
        self.hours = BatchTable(
            f"{folder}/hours", ["hour_start"], create_summary_df(spark, [], schema)
        )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        # Unpivot each change into two rows so that one deduplication covers both distinct counts.
        facts = expr(
            "stack(2, op, string(change_id), 'edit', string(src)) AS (fact, subject)"
        )
        hour_start = timestamp_micros(_window_index(HOUR_MICROS) * HOUR_MICROS).alias(
            "hour_start"
        )
        return (
            stream.filter(is_valid_change())
            .select(hour_start, facts)
            .dropDuplicates()
            .groupBy("hour_start")
            .agg(
                count_if(col("fact") == ADD).alias("adds"),
                count_if(col("fact") == REMOVE).alias("removes"),
                count_if(col("fact") == "edit").alias("edited_articles"),
            )
        )

    def _apply(self, batch: DataFrame, version: int) -> None:
        self.hours.upsert(batch, version)

    def result(self) -> DataFrame:
        return self.hours.read()


class TrendingTargets(BatchConsumer):
    """Maintains the top ``k`` targets per UTC day by number of distinct sources that added a link.

    The result has columns ``(change_date, position, dst, linkers)``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, k: int = 10, id_type: str = "string"
    ):
        super().__init__(spark, folder)
        self._k = k
        empty_df = create_summary_df(
            spark, [], f"change_date date, position int, dst {id_type}, linkers bigint"
        )
        self.top = BatchTable(f"{folder}/top", ["change_date", "position"], empty_df)

    def _prepare(self, stream: DataFrame) -> DataFrame:
        change_date = date_from_unix_date(_window_index(DAY_MICROS).cast("int")).alias(
            "change_date"
        )
        return (
            stream.filter(is_valid_change() & (col("op") == ADD))
            .select(change_date, "dst", "src")
            .dropDuplicates()
            .groupBy("change_date", "dst")
            .agg(count("*").alias("linkers"))
        )

    def _apply(self, batch: DataFrame, version: int) -> None:
        """Re-rank the previous top k with the updated targets; this suffices as counts never decrease."""
        candidates = (
            self.top.read(version - 1)
            .drop("position")
            .unionByName(batch)
            .groupBy("change_date", "dst")
            .agg(F.max("linkers").alias("linkers"))
        )
        top_targets = top_k_per_group(
            candidates, ["change_date"], [desc("linkers"), "dst"], self._k
        )
        self.top.upsert(top_targets, version)

    def result(self) -> DataFrame:
        return self.top.read()


def _window_index(window_micros: int) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains ``changed_at``."""
    micros = "unix_micros(changed_at)"
    return expr(f"({micros} - pmod({micros}, {window_micros})) div {window_micros}")
