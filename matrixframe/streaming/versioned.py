"""A keyed table kept as numbered, committed versions in a shared folder.

Each merge writes a complete new version ``v=<n>`` from the latest committed
version before ``n`` plus a batch of changes, then writes a commit marker.
A merge that is repeated with the same number (after a failure, or when a
stream replays a batch) starts from the same base and writes the same
result, so merges are idempotent and a reader only ever sees committed
versions. Versions replaced in the same run are removed.

Rows are merged by key: among the stored row and the batch rows of a key,
the one with the largest ``order`` value wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matrixframe.session import list_names, remove_own, touch


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, keys: list[str], order: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.order = order
        self._written: set[int] = set()

    def _commits(self) -> list[int]:
        return sorted(int(n[len("v="):]) for n in list_names(self.spark, f"{self.root}/_commits") if n.startswith("v="))

    def latest(self, before: int | None = None) -> int | None:
        versions = [v for v in self._commits() if before is None or v < before]
        return versions[-1] if versions else None

    def path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.latest() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(self.path(version))

    def merge(self, changes: DataFrame, version: int) -> DataFrame:
        """Merge ``changes`` into the latest version before ``version`` and commit ``version``."""
        base_version = self.latest(before=version)
        columns = changes.columns
        rows = changes
        if base_version is not None:
            rows = self.read(base_version).select(*columns).unionByName(changes)
        values = [c for c in columns if c not in self.keys]
        merged = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), self.order).alias("__row")).select(
            *self.keys, *[F.col(f"__row.{c}").alias(c) for c in values]
        )
        merged.write.mode("overwrite").parquet(self.path(version))
        touch(self.spark, f"{self.root}/_commits/v={version}")
        self._written.add(version)
        # Keep the base, so a replay of this version can start from it again;
        # older versions written by this run are no longer reachable.
        for old in sorted(v for v in self._written if base_version is not None and v < base_version):
            remove_own(self.spark, f"{self.root}/_commits/v={old}")
            remove_own(self.spark, self.path(old))
            self._written.discard(old)
        return self.spark.read.parquet(self.path(version))
