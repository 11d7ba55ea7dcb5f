"""Upserts on plain Parquet, for aggregate tables where each update affects few keys."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from basketlens.frames import create_empty_df
from basketlens.schemas import BIGINT, BOOLEAN, build_schema
from basketlens.sources.storage import list_names, write_metadata

COMMIT_NAME_PATTERN = re.compile(r"(\d+)-(changes|snapshot)")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table where all rows for a key come from the latest version containing it.

    Each version stores only the changed keys, with a full snapshot every ``snapshot_every``
    versions to limit read amplification. A version is visible only once committed, and rewriting
    the latest one is a no-op, so micro-batch replays are idempotent. Versions are never deleted.
    If ``part`` is set, it must be an integer derived from the keys and is used for partitioning.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    snapshot_every: int = 20
    part: Column | None = None

    def _commits(self) -> list[str]:
        names = list_names(self.spark, f"{self.path}/_commits")
        return [name for name in names if COMMIT_NAME_PATTERN.fullmatch(name)]

    def _live_folders(self) -> list[str]:
        commits = self._commits()
        snapshot_indices = [
            i for i, name in enumerate(commits) if name.endswith("snapshot")
        ]
        return [
            f"{self.path}/{name}"
            for name in commits[max(snapshot_indices, default=0) :]
        ]

    def _stored(self, folders: list[str]) -> DataFrame:
        stored_schema = build_schema(*self.schema, _removed=BOOLEAN, _version=BIGINT)
        return self.spark.read.schema(stored_schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _newest(self, versioned_df: DataFrame) -> DataFrame:
        version_window = Window.partitionBy(*self.keys).orderBy(desc("_version"))
        ranked_df = versioned_df.withColumn("_age", rank().over(version_window))
        return ranked_df.filter((col("_age") == 1) & ~col("_removed")).drop("_age")

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        commits = self._commits()
        return int(COMMIT_NAME_PATTERN.fullmatch(commits[-1])[1]) + 1 if commits else 0

    def read(self, partition_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the current rows, scanning only the partitions in ``partition_ids`` if given."""
        folders = version_paths = self._live_folders()
        if partition_ids is not None:
            partition_names = {f"part={partition_id}" for partition_id in partition_ids}
            folders = [
                f"{version_path}/{name}"
                for version_path in version_paths
                for name in partition_names.intersection(
                    list_names(self.spark, version_path)
                )
            ]
        if not folders:
            return create_empty_df(self.spark, self.schema)
        df = self._stored(folders)
        current_df = (
            self._newest(df) if len(version_paths) > 1 else df.filter(~col("_removed"))
        )
        return current_df.select(*self.schema.names)

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        replaced: DataFrame | None = None,
    ) -> None:
        """Replace all rows for each key in ``df``, and delete keys found only in ``replaced``."""
        next_version = self.next_version()
        version = next_version if version is None else version
        if version < next_version - 1:
            raise ValueError(f"{self.path} is already past version {version}")
        if version < next_version:
            # A replayed micro-batch must still be fully consumed for Spark to commit its state.
            df.write.format("noop").mode("append").save()
            return

        changes_df = df.select(*self.schema.names, lit(False).alias("_removed"))
        if replaced is not None:
            tombstones_df = replaced.select(*self.keys, lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumn("_version", lit(version).cast("long"))

        folders = self._live_folders()
        commit_name = f"{version:012d}-changes"
        if len(folders) >= self.snapshot_every:
            changes_df = self._newest(self._stored(folders).unionByName(changes_df))
            commit_name = f"{version:012d}-snapshot"
        writer = changes_df.write
        if self.part is not None:
            partitioned_df = changes_df.withColumn("part", self.part).hint(
                "rebalance", "part"
            )
            writer = partitioned_df.write.partitionBy("part")
        writer.parquet(f"{self.path}/{commit_name}", mode="overwrite")
        write_metadata(
            self.spark, f"{self.path}/_commits/{commit_name}", {"version": version}
        )
