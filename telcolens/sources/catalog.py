"""Read the CRM source tables with their declared schemas.

`Sources` is the single entry point for jobs: it maps a table name to a
Parquet dataset under one root folder, checks the files' own schema against
the declared one (once per table and session) and hands out DataFrames that
Catalyst can prune and push filters into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from telcolens.sources.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source table's files disagree with its declared schema."""


def check_schema(name: str, declared: StructType, found: StructType) -> None:
    """Fail when a declared column is missing or stored with another type."""
    found_types = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found_types:
            problems.append(f"missing column {field.name}")
        elif found_types[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found_types[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


class Sources:
    """Source tables stored as Parquet datasets `<root>/<name>.parquet`."""

    def __init__(self, spark: SparkSession, root: str, validate: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.validate = validate
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            schema = SOURCE_SCHEMAS[name]
            path = self.path(name)
            if self.validate:
                # Reads one Parquet footer; no data is scanned.
                check_schema(name, schema, self.spark.read.parquet(path).schema)
            self._frames[name] = self.spark.read.schema(schema).parquet(path)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def latest_per_member(df: DataFrame, date_col: str = "feature_base_date") -> DataFrame:
    """Keep each member's row with the greatest snapshot date.

    (member_id, date) is unique in the feature snapshots, so the result has one
    row per member. One aggregate: the maximum of a struct led by the date
    picks the whole latest row; it is combined map-side, so a single shuffle
    of at most one row per member and map task.
    """
    rest = [c for c in df.columns if c not in ("member_id", date_col)]
    latest = F.max(F.struct(F.col(date_col), *[F.col(c) for c in rest])).alias("_row")
    return df.groupBy("member_id").agg(latest).select(
        "member_id", *[F.col(f"_row.{c}").alias(c) for c in [date_col, *rest]]
    )
