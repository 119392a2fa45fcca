"""A merge-on-read Parquet table with one current row per key.

Parquet files cannot be updated in place, and rewriting a large table for every batch is too
slow. Each upsert therefore writes only its own rows as a numbered version, and reads merge these
versions with the latest full snapshot. Periodically, an upsert compacts the table into a new
snapshot instead, which bounds the read cost.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from filmframe.operators.ranking import latest_per_key
from filmframe.runtime import create_small_df
from filmframe.sources.files import list_dir, exists, touch

_SNAPSHOT, _CHANGES = "snapshot", "changes"
_COMMIT_MARKER = "_COMMITTED"


def _next_version_number(versions: list[str]) -> int:
    return int(versions[-1].partition("-")[0]) + 1 if versions else 0


@dataclass(frozen=True)
class KeyedTable:
    """A table that supports upserts by ``key`` from a single writer at a time."""

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    snapshot_every: int = 16

    def next_version(self) -> int:
        """Return the default version number for the next upsert, or 0 for a new table."""
        return _next_version_number(self._live_versions())

    def read(self) -> DataFrame:
        """Return the latest row for each key. Later upserts are not visible in the returned DataFrame."""
        return self._merged(self._load(self._live_versions()))

    def upsert(self, df: DataFrame, version: int | None = None) -> bool:
        """Insert or replace rows by key. ``df`` must not contain duplicate keys.

        A version becomes visible only once it is fully written. Streaming jobs pass their batch ID
        as ``version`` for idempotency: a replayed batch is skipped and the call returns False.
        """
        live_versions = self._live_versions()
        version = _next_version_number(live_versions) if version is None else version
        if version < _next_version_number(live_versions):
            return False
        is_snapshot = not live_versions or len(live_versions) >= self.snapshot_every
        version_dir = (
            f"{self.path}/{version:012d}-{_SNAPSHOT if is_snapshot else _CHANGES}"
        )
        df = df.select(*self.schema.names)
        (
            self._merged([*self._load(live_versions), df]) if is_snapshot else df
        ).write.mode("overwrite").parquet(version_dir)
        touch(self.spark, f"{version_dir}/{_COMMIT_MARKER}")
        return True

    def obsolete_folders(self) -> list[str]:
        """List version directories older than the latest snapshot. They can be deleted once no reader uses them."""
        oldest_live_version = min(self._live_versions(), default="")
        return [
            f"{self.path}/{name}"
            for name in sorted(list_dir(self.spark, self.path))
            if name < oldest_live_version
        ]

    def _live_versions(self) -> list[str]:
        """List the latest committed snapshot and all later committed versions, oldest first."""
        live_versions = []
        for name in sorted(list_dir(self.spark, self.path), reverse=True):
            if exists(self.spark, f"{self.path}/{name}/{_COMMIT_MARKER}"):
                live_versions.insert(0, name)
                if name.endswith(_SNAPSHOT):
                    break
        return live_versions

    def _load(self, version_names: list[str]) -> list[DataFrame]:
        return [
            self.spark.read.schema(self.schema).parquet(f"{self.path}/{name}")
            for name in version_names
        ]

    def _merged(self, version_dfs: list[DataFrame]) -> DataFrame:
        if not version_dfs:
            return create_small_df(self.spark, [], self.schema)
        snapshot_df, *change_dfs = version_dfs
        if not change_dfs:
            return snapshot_df
        updates_df = reduce(
            DataFrame.union,
            (df.withColumn("_order", lit(i)) for i, df in enumerate(change_dfs)),
        )
        latest_df = latest_per_key(updates_df, [self.key], ["_order"]).drop("_order")
        return (
            snapshot_df.join(updates_df, self.key, "left_anti")
            .unionByName(latest_df)
            .select(*self.schema.names)
        )
