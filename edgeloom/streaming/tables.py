"""A versioned, keyed Parquet table with exactly-once micro-batch updates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64

from edgeloom.plans import files
from edgeloom.plans.unions import union_all

UPSERTS_PER_SNAPSHOT = 8
ROWS_PER_BUCKET = 2**20
MAX_BUCKETS = 2**16

_BUCKET_COLUMN = "key_bucket"


class BatchTable:
    """A merge-on-read table: a snapshot plus the upserts of later batches, each in its own folder.

    Version 0 is ``initial``, and the batch with id N writes only its changed rows as version N + 1.
    A version becomes visible once it is committed and is immutable from then on. A batch that is
    retried after a crash therefore reads the same previous version as its first attempt, and skips
    any writes that attempt committed.

    Every few batches the upserts are compacted into a new snapshot. Versions older than the previous
    snapshot are then deleted if this instance wrote them; see :meth:`superseded` for the others.

    If ``lookup_column`` is set, each large version is hash-bucketed by that column, with the bucket
    count scaled to its row count. A lookup then reads only the buckets that its keys hash to.
    """

    def __init__(
        self,
        folder: str,
        keys: Sequence[str],
        initial: DataFrame,
        lookup_column: str | None = None,
    ):
        self._spark = initial.sparkSession
        self._schema = initial.schema
        self._folder = folder
        self._keys = list(keys)
        self._looked_up_by = lookup_column
        self._row_counts: dict[tuple[str, int], int] = {}
        self._removers: dict[str, Callable[[], None]] = {}
        if self._latest_snapshot(None) is None:
            self.replace(initial, 0)

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Insert or update ``rows``, which must contain at most one row per key."""
        self._write(rows, "upserts", version)
        if version - self._latest_snapshot(version) >= UPSERTS_PER_SNAPSHOT:
            self.replace(self.read(version), version)

    def replace(self, rows: DataFrame, version: int) -> None:
        """Overwrite the table with ``rows`` as a new snapshot."""
        self._write(rows, "snapshot", version)
        for path in self._removers.keys() & self.superseded():
            self._removers.pop(path)()

    def upserted(self, version: int) -> DataFrame:
        """Return the rows that :meth:`upsert` wrote as ``version``."""
        return self._read("upserts", version)

    def read(
        self, version: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest), optionally filtered to distinct ``keys``.

        ``keys`` may contain a subset of the key columns. The filter is applied at scan time,
        before any merge or shuffle.
        """

        @cache
        def get_key_hashes() -> list[int]:
            return [row[0] for row in keys.select(self._hash()).distinct().collect()]

        def scan(kind: str, layer_version: int) -> DataFrame:
            if keys is None:
                return self._read(kind, layer_version)
            rows = self._read(
                kind,
                layer_version,
                get_key_hashes if self._looked_up_by in keys.columns else None,
            )
            return rows.join(keys, keys.columns, "left_semi")

        snapshot_version, upsert_versions = self._layers(version)
        upserts = [
            scan("upserts", v).withColumn("_version", lit(v)) for v in upsert_versions
        ]
        snapshot = scan("snapshot", snapshot_version)
        if not upserts:
            return snapshot
        latest_upserts = union_all(upserts)
        if len(upserts) > 1:
            latest_row = max_by(struct(*self._schema.names), "_version").alias("latest")
            latest_upserts = (
                latest_upserts.groupBy(*self._keys).agg(latest_row).select("latest.*")
            )
        unchanged_rows = snapshot.join(latest_upserts, self._keys, "left_anti")
        return union_all(
            rows.select(self._schema.names) for rows in (unchanged_rows, latest_upserts)
        )

    def stored_rows(self, version: int) -> int:
        """Count the rows in the files of ``version`` from their footers; a key may be counted repeatedly."""
        snapshot_version, upsert_versions = self._layers(version)
        cached_counts = self._row_counts
        layers = [
            ("snapshot", snapshot_version),
            *(("upserts", v) for v in upsert_versions),
        ]
        self._row_counts = {
            layer: (
                cached_counts[layer]
                if layer in cached_counts
                else self._read(*layer).count()
            )
            for layer in layers
        }
        return sum(self._row_counts.values())

    def superseded(self) -> list[str]:
        """List the folders that are safe to delete because no reader or retried batch needs them."""
        min_retained_version = (
            self._latest_snapshot(self._latest_snapshot(None) - 1) or 0
        )
        return [
            self._path(kind, version)
            for kind in ("snapshot", "upserts")
            for version in self._versions(kind, min_retained_version - 1)
        ]

    def _layers(self, version: int | None) -> tuple[int, list[int]]:
        """Return the base snapshot version for ``version`` and the committed upsert versions after it."""
        snapshot_version = self._latest_snapshot(version)
        upsert_versions = [
            v for v in self._versions("upserts", version) if v > snapshot_version
        ]
        return snapshot_version, [
            v for v in upsert_versions if self._written("upserts", v)
        ]

    def _latest_snapshot(self, at_most: int | None) -> int | None:
        for version in reversed(self._versions("snapshot", at_most)):
            if self._written("snapshot", version):
                return version
        return None

    def _versions(self, kind: str, at_most: int | None) -> list[int]:
        versions = files.list_folder_numbers(self._spark, self._folder, f"{kind}-")
        return [
            version for version in versions if at_most is None or version <= at_most
        ]

    def _write(self, rows: DataFrame, kind: str, version: int) -> None:
        path = self._path(kind, version)
        rows = rows.select(*self._schema.names)
        partition_columns = []
        if self._looked_up_by and (full_buckets := rows.count() // ROWS_PER_BUCKET):
            # The bucket count n is a power of two and ids start at n, so any bucket id determines n.
            num_buckets = min(MAX_BUCKETS, 2 ** full_buckets.bit_length())
            bucketed_df = rows.withColumn(
                _BUCKET_COLUMN, num_buckets + self._hash() % num_buckets
            )
            rows = bucketed_df.hint("rebalance", _BUCKET_COLUMN)
            partition_columns = [_BUCKET_COLUMN]
        if cleanup := files.write_once(rows, path, partition_columns):
            self._removers[path] = cleanup

    def _hash(self) -> Column:
        key = col(self._looked_up_by).cast(self._schema[self._looked_up_by].dataType)
        return pmod(xxhash64(key), lit(MAX_BUCKETS))

    def _written(self, kind: str, version: int) -> str | None:
        return files.find_committed_table(self._spark, self._path(kind, version))

    def _read(
        self,
        kind: str,
        version: int,
        get_key_hashes: Callable[[], list[int]] | None = None,
    ) -> DataFrame:
        """Read a version's rows; if it is bucketed, prune to the buckets matching ``get_key_hashes()``."""
        path = self._written(kind, version)
        paths = [path]
        if get_key_hashes and (
            stored_buckets := files.list_folder_numbers(
                self._spark, path, f"{_BUCKET_COLUMN}="
            )
        ):
            num_buckets = 2 ** (stored_buckets[0].bit_length() - 1)
            key_buckets = {
                num_buckets + key_hash % num_buckets for key_hash in get_key_hashes()
            }
            paths = [
                f"{path}/{_BUCKET_COLUMN}={bucket}"
                for bucket in stored_buckets
                if bucket in key_buckets
            ]
        return (
            self._spark.read.schema(self._schema).parquet(*paths).drop(_BUCKET_COLUMN)
        )

    def _path(self, kind: str, version: int) -> str:
        return f"{self._folder}/{kind}-{version}"
