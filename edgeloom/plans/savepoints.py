"""Durable savepoints that let a long loop resume across Spark applications."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from edgeloom.plans import files
from edgeloom.plans.unions import union_all


class Savepoints:
    """The saved states of one computation, under ``<folder>/<fingerprint>/step=N``.

    The fingerprint covers ``parameters`` and every row of ``inputs``, regardless of row order, so
    a run never resumes from a state computed on different data. A state is valid only once it is
    committed; partial writes left by a crash are ignored. Each run retains only the latest of
    the states it saves.
    """

    def __init__(self, folder: str, inputs: list[DataFrame], parameters: tuple):
        self._spark = inputs[0].sparkSession
        self.folder = f"{folder}/{_fingerprint(inputs, parameters)}"
        self._remove_last_written: Callable[[], None] | None = None

    def latest(self, at_most: int | None = None) -> tuple[int, DataFrame | None]:
        """Return the latest committed ``(step, state)``, or ``(0, None)`` if there is none."""
        for step in reversed(
            files.list_folder_numbers(self._spark, self.folder, "step=")
        ):
            if at_most is not None and step > at_most:
                continue
            if path := files.find_committed_table(self._spark, self._path(step)):
                return step, self._spark.read.parquet(path)
        return 0, None

    def save(self, step: int, state: DataFrame) -> None:
        """Write ``state`` as the savepoint after ``step`` steps, unless it already exists."""
        if delete_savepoint := files.write_once(state, self._path(step)):
            if self._remove_last_written:
                self._remove_last_written()
            self._remove_last_written = delete_savepoint

    def _path(self, step: int) -> str:
        return f"{self.folder}/step={step}"


def _fingerprint(inputs: list[DataFrame], parameters: tuple) -> str:
    row_hashes = (
        df.select(lit(index).alias("input"), xxhash64(*df.columns).alias("hash"))
        for index, df in enumerate(inputs)
    )
    digests = (
        union_all(row_hashes)
        .groupBy("input")
        .agg(count("*"), F.sum(col("hash").cast("decimal(28,0)")))
    )
    summary = sorted(tuple(row) for row in digests.collect())
    return hashlib.sha256(repr((parameters, summary)).encode()).hexdigest()[:16]
