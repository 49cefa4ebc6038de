"""Format path search and propagation results as human-readable report lines.

``labels`` is an ``(id, label)`` DataFrame with at most one row per id. A vertex without a label
falls back to its id. An unreachable vertex has a null ``line``.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    format_string,
    isnotnull,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from edgeloom.plans.joins import join_vertex_attributes

# Format strings for the report lines.
MAX_VALUE_LINE = "%s is the maximum value in the graph"
COST_LINE = "Minimum cost to get from %s to %s is %s"
PATH_LINE = "Minimum path to get from %s to %s is %s with cost %s"


def max_value_report(values: DataFrame, value_column: str) -> DataFrame:
    """Return one row ``(max_value, holders, line)``: the maximum and how many rows have it."""
    value_counts = (
        values.filter(isnotnull(value_column))
        .groupBy(value_column)
        .agg(count("*").alias("holders"))
    )
    summary = value_counts.agg(
        F.max(value_column).alias("max_value"),
        coalesce(max_by("holders", value_column), lit(0)).alias("holders"),
    )
    return summary.withColumn("line", _format_line(MAX_VALUE_LINE, "max_value"))


def cost_report(costs: DataFrame, labels: DataFrame, source: Any) -> DataFrame:
    """Format ``(id, cost)`` as ``(id, source_label, target_label, cost, line)``."""
    labelled = costs.join(labels.select("id", "label"), "id", "left").select(
        "id",
        _source_label(labels, source).alias("source_label"),
        _label_or_id("label", "id").alias("target_label"),
        "cost",
    )
    return labelled.withColumn(
        "line", _format_line(COST_LINE, "source_label", "target_label", "cost")
    )


def path_report(paths: DataFrame, labels: DataFrame, source: Any) -> DataFrame:
    """Format ``(id, cost, path)`` as ``(id, source_label, target_label, path_text, cost, line)``."""
    # Default a null path to the vertex itself so that unreachable vertices also get a label.
    path_vertices = paths.selectExpr(
        "id", "cost", "posexplode(coalesce(path, array(id))) AS (place, stop)"
    )
    indexed_label = struct("place", _label_or_id("stop_label", "stop").alias("label"))
    path_labels = (
        join_vertex_attributes(
            path_vertices, labels.select("id", "label"), "stop", how="left"
        )
        .groupBy("id", "cost")
        .agg(sort_array(collect_list(indexed_label))["label"].alias("stops"))
    )
    path_text = concat(lit("["), array_join("stops", ","), lit("]"))
    labelled = path_labels.select(
        "id",
        _source_label(labels, source).alias("source_label"),
        element_at("stops", -1).alias("target_label"),
        when(isnotnull("cost"), path_text).alias("path_text"),
        "cost",
    )
    line = _format_line(PATH_LINE, "source_label", "target_label", "path_text", "cost")
    return labelled.withColumn("line", line)


def _format_line(template: str, *columns: str) -> Column:
    """Format ``template`` with ``columns``, or return null if the last column is null."""
    return when(isnotnull(columns[-1]), format_string(template, *columns))


def _label_or_id(label_column: str, id_column: str) -> Column:
    return coalesce(label_column, col(id_column).cast("string"))


def _source_label(labels: DataFrame, source: Any) -> Column:
    label_row = labels.filter(col("id") == lit(source)).select("label").dropna().first()
    return lit(label_row["label"] if label_row else source).cast("string")
