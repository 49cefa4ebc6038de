"""Streaming ingestion of edge lines into a stored edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from edgeloom.functions.rows import create_summary_df
from edgeloom.plans import files
from edgeloom.sources.graph_text import BLANK, LOADED, MALFORMED, parse_edge_lines
from edgeloom.streaming.consumer import Consumer

_SCHEMA = "line_id bigint, line string, src string, dst string, outcome string"


class EdgeIngest(Consumer):
    """Appends a stream of ``(line_id, line)`` to an edge table and a quarantine table.

    Both are partitions of one file sink, whose log commits them atomically and exactly once.
    """

    def result(self) -> DataFrame:
        """Return the stored edges as ``(line_id, src, dst)``."""
        return self._stored(LOADED).select("line_id", "src", "dst")

    def quarantine(self) -> DataFrame:
        """Return the malformed lines as ``(line_id, line)``."""
        return self._stored(MALFORMED).select("line_id", "line")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        outcome = col("outcome")
        return (
            parse_edge_lines(stream.select("line_id", "line"))
            .filter(outcome != BLANK)
            .withColumn("line", when(outcome == MALFORMED, col("line")))
            .writeStream.format("parquet")
            .partitionBy("outcome")
            .option("path", f"{self.folder}/lines")
        )

    def _stored(self, outcome: str) -> DataFrame:
        path = f"{self.folder}/lines"
        if not files.exists(self.spark, path):
            return create_summary_df(self.spark, [], _SCHEMA)
        return (
            self.spark.read.schema(_SCHEMA)
            .parquet(path)
            .filter(col("outcome") == outcome)
        )
