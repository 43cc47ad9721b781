"""Joins between moments and periods of the same key that stay linear for a key with millions of both.

A plain join on the key compares each of its moments with each of its periods.
That is the cheapest way for an ordinary key, and hopeless for a corporate
account. Here time is cut into cells, so that a large key's rows meet in small groups
spread over many tasks, and whatever fills a whole cell is reduced to one row
before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcolens.operators.sizing import bounded_broadcast

HOUR = 3_600_000_000
# Widths of the cells in microseconds, each a multiple of the next.
CELL_WIDTHS = (32 * 24 * HOUR, 24 * HOUR, HOUR)
HOT_ROWS = 20_000
MARKS_PER_CELL = 64


def micros(time: Column) -> Column:
    """Microseconds since 1970 of a time without zone."""
    return F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")), time.cast("timestamp_ntz"))


def _cell(time: Column, width: int) -> Column:
    return ((time - F.pmod(time, F.lit(width))) / width).cast("long")


def _cells(first: Column, beyond: Column, level: int) -> Column:
    """The cells from `first` up to but not including `beyond`, as (level, cell)."""
    numbers = F.when(first < beyond, F.sequence(first, beyond - 1)).otherwise(F.array().cast("array<bigint>"))
    return F.transform(numbers, lambda c: F.struct(F.lit(level).alias("level"), c.alias("cell")))


def _filled_cells(start: Column, end: Column) -> Column:
    """Cells that lie wholly between two times, the largest possible ones."""
    found = []
    outer = None
    for level, width in enumerate(CELL_WIDTHS):
        first, beyond = _cell(start + (width - 1), width), _cell(end, width)
        if outer is None:
            found.append(_cells(first, beyond, level))
        else:
            # Only what the larger cells leave open at both ends. Both parts are the same when there is no larger cell.
            ratio = CELL_WIDTHS[level - 1] // width
            found += [_cells(first, F.least(beyond, outer[0] * ratio), level), _cells(F.greatest(first, outer[1] * ratio), beyond, level)]
        outer = first, beyond
    return F.array_distinct(F.concat(*found))


def latest_covering(
    moments: DataFrame,
    periods: DataFrame,
    key: str,
    at: str,
    start: str,
    end: str,
    tie_break: str,
    values: list[str],
    name: str = "covering",
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """`moments` with the struct `name`: `values` of the period in force, null when there is none.

    A period is in force from `start` until just before `end`, or for good when
    `end` is null. Of several the latest started one counts, then the greatest
    `tie_break`. Rows of `moments` have to differ from each other.

    Keys with at most `hot_rows` moments are joined as they are. For the others,
    a period is written as the largest time cells it fills, of which each keeps its
    latest period only, and as the two cells it starts and ends in. A moment
    then looks into one cell of each width.
    """
    best = F.struct(F.col(start).alias("_start"), F.col(tie_break).alias("_tie"), F.struct(*values).alias("_values"))
    held = periods.select(F.col(key).alias("_key"), micros(F.col(start)).alias("_from"), micros(F.col(end)).alias("_until"), best.alias("_best"))
    hot = bounded_broadcast(
        moments.groupBy(F.col(key).alias("_key"))
        .agg(F.count(F.lit(1)).alias("n"), F.min(micros(F.col(at))).alias("_first"), F.max(micros(F.col(at))).alias("_last"))
        .where(F.col("n") > hot_rows)
        .drop("n")
    )
    hot_keys = hot.select("_key")
    columns = moments.columns
    timed = moments.withColumn("_at", micros(F.col(at)))

    in_force = (F.col("_from") <= F.col("_at")) & (F.col("_until").isNull() | (F.col("_until") > F.col("_at")))
    few = timed.join(hot_keys, timed[key] == F.col("_key"), "left_anti")
    plain = few.join(held, (few[key] == F.col("_key")) & in_force, "left").select(*columns, "_best")

    # Only the time in which the key has moments matters.
    cut = held.join(hot, "_key").select(
        "_key", F.greatest("_from", "_first").alias("_from"),
        F.least(F.coalesce("_until", F.col("_last") + 1), F.col("_last") + 1).alias("_until"), "_best",
    ).where(F.col("_from") < F.col("_until"))
    filled = (
        cut.select("_key", "_best", F.explode(_filled_cells(F.col("_from"), F.col("_until"))).alias("c"))
        .groupBy("_key", "c.level", "c.cell").agg(F.max("_best").alias("_best"))
        .select("_key", "level", "cell", F.lit(None).cast("long").alias("_from"), F.lit(None).cast("long").alias("_until"), "_best")
    )
    finest, edges = CELL_WIDTHS[-1], len(CELL_WIDTHS)
    touched = cut.select(
        "_key", F.lit(edges).alias("level"),
        F.explode(F.array_distinct(F.array(_cell(F.col("_from"), finest), _cell(F.col("_until"), finest)))).alias("cell"),
        "_from", "_until", "_best",
    )
    looks = F.array(*[
        F.struct(F.lit(level).alias("level"), _cell(F.col("_at"), width).alias("cell")) for level, width in enumerate([*CELL_WIDTHS, finest])
    ])
    many = timed.join(hot_keys, timed[key] == F.col("_key"), "left_semi").select("*", F.explode(looks).alias("_look"))
    fits = F.col("_from").isNull() | ((F.col("_from") <= F.col("_at")) & (F.col("_until") > F.col("_at")))
    same_cell = (many[key] == F.col("_key")) & (F.col("_look.level") == F.col("level")) & (F.col("_look.cell") == F.col("cell"))
    spread = many.join(filled.unionByName(touched), same_cell & fits, "left").select(*columns, "_best")

    return plain.unionByName(spread).groupBy(*columns).agg(F.max("_best").alias("_best")).select(*columns, F.col("_best._values").alias(name))


def any_within(moments: DataFrame, marks: DataFrame, key: str, at: str, mark: str, days: int, name: str = "found") -> DataFrame:
    """`moments` with the boolean `name`: does the key have a `mark` after `at`, at most `days` later?

    Rows of `moments` have to differ from each other. Time is cut into cells as
    long as the window, so a window touches two of them. Of each cell's
    marks only the first and last in each of 64 parts are kept, which is enough: a
    window never starts and ends in the same part.
    """
    width = days * 24 * HOUR
    time = micros(F.col(mark))
    ends = (
        marks.where(F.col(mark).isNotNull())
        .groupBy(F.col(key).alias("_key"), _cell(time, width).alias("_cell"), _cell(time, width // MARKS_PER_CELL).alias("_part"))
        .agg(F.min(time).alias("_first"), F.max(time).alias("_last"))
    )
    columns = moments.columns
    timed = moments.withColumn("_at", micros(F.col(at)))
    cell = _cell(F.col("_at"), width)
    looks = timed.select("*", F.explode(F.array(cell, cell + 1)).alias("_look"))
    inside = (F.col("_last") > F.col("_at")) & (F.col("_first") <= F.col("_at") + width)
    met = looks.join(ends, (looks[key] == F.col("_key")) & (F.col("_look") == F.col("_cell")) & inside, "left")
    return met.groupBy(*columns).agg((F.count("_key") > 0).alias(name))
