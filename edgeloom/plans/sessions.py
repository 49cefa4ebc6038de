"""Isolated Spark sessions for overriding config per step without affecting the caller's session."""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import lru_cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

SESSION_CACHE_SIZE = 64


def get_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Return a clone of ``spark`` with its current config, overridden by ``settings``.

    Clones are cached because executors recompile generated code for every session. Do not modify
    the returned session.
    """
    base_conf = spark._jconf.getAllConfs().toString()
    overrides = tuple(sorted(settings.items()))
    return _clone_session(
        spark.sparkContext, spark._jsparkSession, base_conf, overrides
    )


def dataframe_from_plan(plan, spark: SparkSession) -> DataFrame:
    """Create a DataFrame in ``spark`` from a JVM logical ``plan``."""
    dataset_cls = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_cls.ofRows(spark._jsparkSession, plan), spark)


def moved(frame: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind ``frame`` to ``spark`` so that it runs with that session's config."""
    return dataframe_from_plan(frame._jdf.logicalPlan(), spark)


def with_settings(frame: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind ``frame`` to a session from :func:`get_isolated_session` with ``settings`` applied."""
    return moved(frame, get_isolated_session(frame.sparkSession, settings))


def add_to_worker_pythonpath(spark: SparkSession) -> None:
    """Add the library's root directory to the Python workers' ``PYTHONPATH`` in local mode.

    On a cluster the library is installed or shipped with ``--py-files`` instead.
    """
    context = spark.sparkContext
    if context.master != "local" and not context.master.startswith("local["):
        return
    root = str(Path(__file__).resolve().parents[2])
    entries = [
        path
        for path in context.environment.get("PYTHONPATH", "").split(os.pathsep)
        if path
    ]
    if root not in entries:
        context.environment["PYTHONPATH"] = os.pathsep.join([*entries, root])


@lru_cache(maxsize=SESSION_CACHE_SIZE)
def _clone_session(
    context: SparkContext,
    original,
    _inherited: str,
    settings: tuple[tuple[str, str], ...],
) -> SparkSession:
    session = SparkSession(context, original.cloneSession())
    for key, value in settings:
        session.conf.set(key, value)
    return session
