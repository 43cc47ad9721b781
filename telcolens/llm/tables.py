"""Reading inputs and cutting lineage for the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import wraps

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolens.session import shared_dir

BROADCAST_ROWS = 500_000
BATCH_TEXTS = 2_000


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def hand_over_few_texts(spark: SparkSession) -> None:
    """Let Python workers get at most BATCH_TEXTS rows at once, so that batches of long texts stay small.

    Only sizes of batches change, never results; a smaller limit set in the session stays.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    current = int(spark.conf.get(key, "10000"))
    if not 0 < current <= BATCH_TEXTS:
        spark.conf.set(key, str(BATCH_TEXTS))


def releasing(task: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]):
    """`task` for `mapInPandas`, after which the Python worker gives unused memory back; workers live on between stages."""

    @wraps(task)
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from task(frames)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return run


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet below the session's checkpoint folder and read it back.

    The files outlive executors, so later stages never recompute what came
    before. Compared with `checkpoint()`, columns are compressed and can be
    read one by one.
    """
    spark = df.sparkSession
    shared_dir(spark)
    path = f"{spark.sparkContext._jsc.sc().getCheckpointDir().get()}/{label}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """`df`, written down, and marked for broadcast if it has at most `most_rows` narrow rows.

    A join with a few ids then leaves long texts where they are. With more
    rows Spark joins by shuffle; the result is the same.
    """
    written = saved(df, "join-side")
    return F.broadcast(written) if written.count() <= most_rows else written
