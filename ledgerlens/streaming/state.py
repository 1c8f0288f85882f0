"""Versioned tables for streaming state: one snapshot folder per committed micro-batch.

A micro-batch writes its new snapshot to ``<folder>/v=<batch_id>``; Spark's
file committer marks it complete with ``_SUCCESS`` only once every task has
written, so readers, who open the newest complete snapshot, never see a
half-applied batch. Re-running a batch after a failure overwrites its own
snapshot from the same previous one, so each batch counts exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


class VersionedTable:
    """Snapshots ``v=<n>`` under ``folder``; the newest complete one is current."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._made: list[int] = []

    def path(self, version: int) -> str:
        return f"{self.folder}/v={version}"

    def versions(self) -> list[int]:
        """Complete snapshots, oldest first."""
        fs, root, jvm = hadoop_path(self.spark, self.folder)
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v=") and name[2:].isdigit():
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    out.append(int(name[2:]))
        return sorted(out)

    def latest(self, before: int | None = None) -> int | None:
        vs = [v for v in self.versions() if before is None or v < before]
        return vs[-1] if vs else None

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.latest() if version is None else version
        return None if v is None else self.spark.read.parquet(self.path(v))

    def write(self, df: DataFrame, version: int, keep: int = 2, partition_by: Sequence[str] = ()) -> None:
        """Write snapshot ``version``, then drop snapshots this object wrote that are no longer needed."""
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(self.path(version))
        self._made.append(version)
        stale = [v for v in self._made[:-keep] if v < version]
        for v in stale:
            fs, p, _ = hadoop_path(self.spark, self.path(v))
            fs.delete(p, True)
            self._made.remove(v)
