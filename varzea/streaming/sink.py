"""Keyed output tables for streaming jobs, maintained by upsert.

Each micro-batch of a stateful aggregation in ``update`` mode carries the new
values of the keys it changed. :class:`UpsertTable` stores just those, as version
``batch_id``, and commits them with a marker; a reader takes the latest row of
each key. A batch replayed after a failure (Structured Streaming replays the
uncommitted batch with the same id and data) rewrites the same version, so the
table is exactly-once without a transactional table format.

So that readers don't have to go through the whole past, every
``WHOLE_EVERY``-th version holds all rows instead, and reading starts there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea.sources.files import list_names, path_exists, write_marker

WHOLE_EVERY = 100
VERSION = "_version"


class VersionedTable:
    """Parquet tables under ``path``, one for each version, committed by markers."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _version_dir(self, version: int) -> str:
        return os.path.join(self.path, f"{VERSION}={version:012d}")

    def committed(self, spark: SparkSession) -> list[int]:
        commits = os.path.join(self.path, "_commits")
        return sorted(map(int, list_names(spark, commits))) if path_exists(spark, commits) else []

    def latest(self, spark: SparkSession) -> int | None:
        return max(self.committed(spark), default=None)

    def commit(self, rows: DataFrame, version: int) -> None:
        """Store ``rows`` as ``version``, in place of an earlier attempt."""
        rows.write.mode("overwrite").parquet(self._version_dir(version))
        write_marker(rows.sparkSession, os.path.join(self.path, "_commits", f"{version:012d}"))

    def read_version(self, spark: SparkSession, version: int) -> DataFrame:
        return spark.read.parquet(self._version_dir(version))


class UpsertTable(VersionedTable):
    """A table with one row per key, of which each version holds the changes."""

    def __init__(self, path: str, keys: list[str]):
        super().__init__(path)
        self.keys = list(keys)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The latest row of each key, by all versions or those ``before`` one; None
        if there is no version."""
        versions = [v for v in self.committed(spark) if before is None or v < before]
        if not versions:
            return None
        start = max((v for v in versions if v % WHOLE_EVERY == WHOLE_EVERY - 1), default=0)
        changes = spark.read.option("basePath", self.path).parquet(*[self._version_dir(v) for v in versions if v >= start])
        values = [c for c in changes.columns if c not in (*self.keys, VERSION)]
        newest = changes.groupBy(*self.keys).agg(F.max_by(F.struct(*values), VERSION).alias("_newest"))
        return newest.select(*self.keys, "_newest.*").select(*[c for c in changes.columns if c != VERSION])

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Store ``batch`` (one row per key) as version ``batch_id``."""
        before = self.read(batch.sparkSession, before=batch_id) if batch_id % WHOLE_EVERY == WHOLE_EVERY - 1 else None
        if before is not None:
            batch = before.join(batch.select(*self.keys), self.keys, "left_anti").unionByName(batch)
        self.commit(batch, batch_id)

    def append_new_keys(self, batch: DataFrame, batch_id: int, seen: "UpsertTable") -> None:
        """Emit-once log: version ``batch_id`` holds the rows of ``batch``
        whose keys are absent from ``seen`` as it stood before this batch."""
        before = seen.read(batch.sparkSession, before=batch_id)
        new = batch if before is None else batch.join(before.select(*self.keys), self.keys, "left_anti")
        self.commit(new, batch_id)

    def read_log(self, spark: SparkSession) -> DataFrame | None:
        """Union of every committed version (for emit-once logs)."""
        versions = self.committed(spark)
        if not versions:
            return None
        return spark.read.parquet(*[self._version_dir(v) for v in versions])
