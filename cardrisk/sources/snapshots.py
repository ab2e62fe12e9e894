"""Keyed tables kept as committed Parquet snapshots.

Without a table format that supports MERGE, an upsert writes the merged table as a new
snapshot folder and then a commit marker; readers take the newest committed snapshot.
A merge that fails half-way leaves the previous snapshot current, and a reader never
sees a half-written table. Old snapshots are left for the owner to expire.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardrisk.sources.models import HadoopFiles


class SnapshotTable:
    """A table below ``root`` replaced as a whole by each committed merge."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.files = HadoopFiles(spark)

    def _commits(self) -> str:
        return f"{self.root}/commits"

    def current_version(self) -> str | None:
        names = sorted(n for n in self.files.list_names(self._commits()) if not n.startswith("."))
        return names[-1] if names else None

    def read(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/snapshots/{version}")

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> str:
        """Write ``combine(current union batch)`` as the next snapshot and commit it."""
        merged = combine(self.read().unionByName(batch.select(*self.read().columns)))
        version = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        merged.write.parquet(f"{self.root}/snapshots/{version}")
        self.files.touch(f"{self._commits()}/{version}")
        return version
