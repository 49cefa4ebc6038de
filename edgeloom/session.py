"""Spark session setup for command-line jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Tuned for iterative, high-cardinality workloads. Library functions work in any session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, memory and shared folder come from cluster config."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(overrides or {})}
    )
    return builder.getOrCreate()
