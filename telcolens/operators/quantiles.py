"""Exact quantiles with linear interpolation, by distributed selection instead of a sort.

The quantile lies at position q * (n - 1) of the sorted values, between two
neighbours, as numpy and pandas define it by default. For all columns
together, values are counted in equal parts of the range that still holds both neighbours,
and the part in which they lie becomes the next range. Each pass reads the rows
once and shuffles a few thousand counts; a billion different values take about four.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcolens.session import shared_dir

PARTS = 1_024


@dataclass
class _Search:
    """Range of one column in which the value at position `at` (from 0) and the next one lie."""

    low: float
    high: float
    at: int
    found: tuple[float, float] | None = None

    def narrow(self, parts: list) -> None:
        """Go on with the part that holds the position; `parts` have n, low and high, in rising order."""
        for i, part in enumerate(parts):
            if self.at < part["n"]:
                break
            self.at -= part["n"]
        if self.at == part["n"] - 1:
            self.found = part["high"], parts[i + 1]["low"] if i + 1 < len(parts) else part["high"]
        elif part["low"] == part["high"]:
            self.found = part["high"], part["high"]
        else:
            self.low, self.high = part["low"], part["high"]


def exact_quantiles(df: DataFrame, columns: list[str], q: float, stored: bool = False) -> DataFrame:
    """One row per column name: (feature, n, quantile).

    Nulls, infinite values and NaN are ignored; the quantile is null when nothing
    is left. Rows are read several times, so they are written down first unless
    `stored` says that reading them again is cheap.
    """
    spark = df.sparkSession
    numbers = [F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(columns)]
    rows = df.select(*numbers).select(*[F.when(F.abs(f"v{i}") < math.inf, F.col(f"v{i}")).alias(f"v{i}") for i in range(len(columns))])
    if not stored:
        shared_dir(spark)
        rows = rows.checkpoint(eager=True)
    bounds = rows.agg(*[f(f"v{i}").alias(f"{f.__name__}{i}") for i in range(len(columns)) for f in (F.count, F.min, F.max)]).first()
    counts = [bounds[f"count{i}"] for i in range(len(columns))]
    searches = {i: _Search(bounds[f"min{i}"], bounds[f"max{i}"], math.floor(q * (n - 1))) for i, n in enumerate(counts) if n}
    for s in searches.values():
        if s.low == s.high:
            s.found = s.low, s.high
    while left := {i: s for i, s in searches.items() if s.found is None}:
        placed = []
        for i, s in left.items():
            value = F.col(f"v{i}")
            # Halved, so that the width of the widest range is still a number.
            share = (value / 2 - s.low / 2) / (s.high / 2 - s.low / 2)
            part = F.least(F.floor(share * PARTS), F.lit(PARTS - 1)).cast("int")
            placed.append(F.when(value.between(s.low, s.high), F.struct(F.lit(i).alias("column"), part.alias("part"), value.alias("value"))))
        counted = (
            rows.select(F.explode(F.array(*placed)).alias("p"))
            .where("p IS NOT NULL")
            .groupBy("p.column", "p.part")
            .agg(F.count(F.lit(1)).alias("n"), F.min("p.value").alias("low"), F.max("p.value").alias("high"))
        )
        parts: dict[int, list] = {i: [] for i in left}
        for r in sorted(counted.collect(), key=lambda r: r["part"]):  # at most PARTS rows for each column
            parts[r["column"]].append(r)
        for i, s in left.items():
            s.narrow(parts[i])
    result = []
    for i, (name, n) in enumerate(zip(columns, counts)):
        value = None
        if n:
            lower, upper = searches[i].found
            value = lower + (upper - lower) * (q * (n - 1) - math.floor(q * (n - 1)))
        result.append((name, n, value))
    return spark.createDataFrame(result, "feature string, n long, quantile double")


def exact_quantile(df: DataFrame, column: str, q: float) -> DataFrame:
    """One row, one column `quantile`: the q-quantile of `column`."""
    return exact_quantiles(df, [column], q).select("quantile")
