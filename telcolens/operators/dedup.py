"""Collapse repeated deliveries of a keyed record to its latest version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, ByteType, DateType, DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType,
    TimestampNTZType, TimestampType,
)


def _fixed_width(dtype) -> bool:
    if isinstance(dtype, DecimalType):
        return dtype.precision <= 18
    return isinstance(dtype, (BooleanType, ByteType, ShortType, IntegerType, LongType, FloatType,
                              DoubleType, DateType, TimestampType, TimestampNTZType))


def latest_version(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per `key`: the row with the greatest `version`.

    Rows equal in (key, version) are copies of one delivery, so any pick among
    them is the same row. It is an ordinary aggregate, combined map-side and
    shuffled on `key` only, so a key repeated many times never reaches a
    reducer more than once per map task. With fixed-width columns it is one
    `max_by` per column (a hash aggregate, no sort); otherwise the maximum of a
    struct led by the version.
    """
    rest = [c for c in df.columns if c not in (key, version)]
    types = {f.name: f.dataType for f in df.schema.fields}
    if all(_fixed_width(types[c]) for c in rest + [version]):
        picks = [F.max_by(F.col(c), F.col(version)).alias(c) for c in rest]
        out = df.groupBy(key).agg(F.max(version).alias(version), *picks)
        return out.select(*df.columns)
    row = F.max(F.struct(F.col(version), *[F.col(c) for c in rest])).alias("_row")
    return df.groupBy(key).agg(row).select(
        key, *[F.col(f"_row.{c}").alias(c) for c in df.columns if c != key]
    )


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per `key` where rows sharing a key are copies (repeated deliveries).

    Copies are whole-row equal, so a plain distinct (a hash aggregate keyed by
    every column, combined map-side) removes them without a sort.
    """
    return df.distinct()
