"""Snapshot tables: atomically replaced results and an append-only run history.

A snapshot table `<root>/<name>` holds immutable version folders. A version
becomes current only after all its files are written, by creating an empty
marker `<root>/<name>/_commits/<version>`; readers take the greatest
committed version. Readers therefore never see a partial snapshot, and a
failed or empty run leaves the previous snapshot in place.

History tables are partitioned by run; writing a run again overwrites only
that run's partition (dynamic partition overwrite), so reruns never double it.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from telcolens.session import warehouse_dir

COMMITS = "_commits"
RUN_PARTITION = "run_id"


# A lookup of one key reads at most this much of a file.
ROW_GROUP_BYTES = 16 * 1024 * 1024


def key_lookup_options(key: str) -> dict[str, str]:
    """Parquet options for files in which single keys are looked up: small row groups, and a bloom filter that rules out absent keys."""
    return {
        "parquet.block.size": str(ROW_GROUP_BYTES),
        f"parquet.bloom.filter.enabled#{key}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }


class SnapshotMissing(FileNotFoundError):
    """No committed version of a snapshot table exists yet."""


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_dir(spark)).rstrip("/")

    @classmethod
    def for_sources(cls, spark: SparkSession, source_root: str) -> "SnapshotStore":
        """The store that holds results derived from one source catalog.

        Results of different source catalogs never mix: each gets its own
        folder, named by a digest of the source root.
        """
        digest = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:12]
        return cls(spark, f"{warehouse_dir(spark)}/src-{digest}")

    # -- filesystem helpers (Hadoop FileSystem, so HDFS/S3/GCS paths work alike)
    def _path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        return jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return self._path(path).getFileSystem(conf)

    def subfolders(self, path: str) -> list[str]:
        return [status.getPath().getName() for status in self._fs(path).listStatus(self._path(path)) if status.isDirectory()]

    def _committed_versions(self, name: str) -> list[str]:
        commits = f"{self.root}/{name}/{COMMITS}"
        fs = self._fs(commits)
        if not fs.exists(self._path(commits)):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(self._path(commits)))

    # -- replaceable snapshots
    def current_version(self, name: str) -> str | None:
        versions = self._committed_versions(name)
        return versions[-1] if versions else None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def publish(self, name: str, df: DataFrame, keep_if_empty: bool = True, key: str | None = None) -> bool:
        """Write `df` as the new current version of `name`.

        When `df` is empty, the previous snapshot stays and the result is False;
        with `keep_if_empty=False` the empty result replaces it.
        The result is computed once: it is written, then the written files are
        probed for a first row. With `key`, rows are sorted by it over all
        files, so that a lookup of one key skips nearly all of them.
        """
        version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        target = f"{self.root}/{name}/{version}"
        if key:
            df = df.repartitionByRange(key).sortWithinPartitions(key)
        df.write.mode("errorifexists").options(**(key_lookup_options(key) if key else {})).parquet(target)
        if keep_if_empty and self.spark.read.parquet(target).isEmpty():
            # The folder was created by this call; nothing else refers to it.
            self._fs(target).delete(self._path(target), True)
            return False
        marker = f"{self.root}/{name}/{COMMITS}/{version}"
        self._fs(marker).create(self._path(marker), False).close()
        return True

    def read(self, name: str) -> DataFrame:
        version = self.current_version(name)
        if version is None:
            raise SnapshotMissing(f"snapshot {name} has no committed version under {self.root}")
        return self.spark.read.parquet(f"{self.root}/{name}/{version}")

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """The current snapshot, or an empty frame of `schema` when none was written."""
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        return self.read(name)

    # -- run history
    def append_run(self, name: str, df: DataFrame, run_id_col) -> bool:
        """Append one run's rows, replacing that run if it was written before.

        `run_id_col` is a Column naming the run (for example the as_of time as
        text); it becomes the partition column. Empty runs write nothing.
        """
        out = df.withColumn(RUN_PARTITION, run_id_col)
        if out.isEmpty():
            return False
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(RUN_PARTITION)
            .parquet(f"{self.root}/{name}")
        )
        return True

    def read_history(self, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        if not self._fs(path).exists(self._path(path)):
            raise SnapshotMissing(f"history {name} has no runs under {self.root}")
        return self.spark.read.parquet(path).drop(RUN_PARTITION)
