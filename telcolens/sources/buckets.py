"""Tables that change in place: rows in hash buckets, and a list of the files each bucket consists of.

A change writes new files for the buckets it falls into and then replaces the
list, which is a snapshot table of its own. Readers see the old or the new
state, never a mixture, and the files of all other buckets stay as they are. A failed
change leaves files that nothing refers to.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from telcolens.sources.snapshots import SnapshotStore, key_lookup_options

BUCKETS = 32
BUCKET = "_bucket"


class BucketedTable:
    """Rows of `schema` by `key`. A new table gets `buckets` buckets, best of some hundred MB each; the number then stays."""

    def __init__(self, store: SnapshotStore, name: str, key: str, schema: StructType, buckets: int = BUCKETS):
        self.store, self.name, self.key, self.schema = store, name, key, schema
        self.files = f"{name}_files"
        listed = self._listed()
        self.buckets = listed[0]["buckets"] if listed else buckets

    def _listed(self) -> list:
        """One row for each bucket that was ever written; its folder is null when it is empty."""
        return self.store.read(self.files).collect() if self.store.exists(self.files) else []

    def folders(self) -> dict[int, str]:
        return {r["bucket"]: r["folder"] for r in self._listed() if r["folder"]}

    def bucket_of(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key.cast(self.schema[self.key].dataType)), F.lit(self.buckets)).cast("int")

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """Buckets into which the keys of `rows` fall."""
        return sorted(r[0] for r in rows.select(self.bucket_of(F.col(self.key))).distinct().collect())

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets."""
        folders = self.folders()
        wanted = folders if buckets is None else [b for b in buckets if b in folders]
        spark = self.store.spark
        if not wanted:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[folders[b] for b in wanted])

    def lookup(self, value) -> DataFrame:
        """The rows of one key; only its bucket is read."""
        bucket = self.store.spark.range(1).select(self.bucket_of(F.lit(value))).first()[0]
        return self.read([bucket]).where(F.col(self.key) == F.lit(value))

    def replace(self, rows: DataFrame, buckets: list[int]) -> None:
        """Let `rows` be all there is in these buckets. Rows that belong to other buckets are an error of the caller."""
        if not buckets:
            return
        folder = f"{self.store.root}/{self.name}/{uuid.uuid4().hex}"
        placed = rows.select(*self.schema.fieldNames(), self.bucket_of(F.col(self.key)).alias(BUCKET))
        (
            placed.repartition(BUCKET).sortWithinPartitions(BUCKET, self.key)
            .write.options(**key_lookup_options(self.key)).partitionBy(BUCKET).parquet(folder)
        )
        written = set(self.store.subfolders(folder))
        kept = {r["bucket"]: r["folder"] for r in self._listed()}
        for bucket in buckets:
            name = f"{BUCKET}={bucket}"
            kept[bucket] = f"{folder}/{name}" if name in written else None
        entries = [(bucket, self.buckets, path) for bucket, path in sorted(kept.items())]
        self.store.publish(self.files, self.store.spark.createDataFrame(entries, "bucket int, buckets int, folder string").coalesce(1))
