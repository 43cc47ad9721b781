"""What a job runs against: the source catalog, its snapshot store and the run time."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from telcolens.operators.sizing import bounded_broadcast
from telcolens.sources.catalog import Sources
from telcolens.sources.snapshots import SnapshotStore
from telcolens.session import ensure_job_settings

# Reference time of a refresh when none is given: the day after the data ends.
DEFAULT_AS_OF = "2025-01-01 00:00:00"


@dataclass
class JobContext:
    spark: SparkSession
    sources: Sources
    store: SnapshotStore
    as_of: str = DEFAULT_AS_OF
    # Sums of the current invoices by member and month, where they are kept up to date; otherwise jobs read the billing feed.
    bills: DataFrame | None = None
    # Feature tables that a job has stored by member, because it reads them several times.
    prepared: dict[str, DataFrame] = field(default_factory=dict)
    _dims: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> "JobContext":
        ensure_job_settings(spark)
        return cls(spark, Sources(spark, source_dir), SnapshotStore.for_sources(spark, source_dir), as_of)

    def table(self, name: str) -> DataFrame:
        return self.sources.table(name)

    def dimension(self, name: str) -> DataFrame:
        """A fixed-size lookup table, marked for broadcast once its row count is checked."""
        if name not in self._dims:
            self._dims[name] = bounded_broadcast(self.sources.table(name))
        return self._dims[name]

    def refresh(self, name: str, result: DataFrame, keep_if_empty: bool = True, key: str | None = None) -> DataFrame:
        """Replace snapshot `name` with `result` and return the snapshot; an empty result replaces only if told to.

        `key` names the column by which single rows are looked up later.
        """
        self.store.publish(name, result, keep_if_empty, key)
        return self.store.read_or_empty(name, result.schema)

    def at(self, as_of: str) -> "JobContext":
        """The same sources and store at another reference time."""
        return replace(self, as_of=as_of)
