"""Joins of moments and periods against a loop over all pairs."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from telcolens.operators import intervals

START = dt.datetime(2019, 1, 1)


def seconds(n: float) -> dt.datetime:
    return START + dt.timedelta(seconds=float(n))


@pytest.fixture(scope="module")
def rows():
    """Periods from seconds to years, some without an end or with one before the start; moments often on a border."""
    draw = np.random.default_rng(4)
    periods = []
    for i in range(700):
        unit = int(draw.choice([1, 3_600, 86_400]))
        start = int(draw.integers(0, 150_000_000)) // unit * unit
        length = int(10 ** draw.uniform(0, 8.2)) * (-1 if draw.random() < 0.05 else 1)
        periods.append((int(draw.integers(0, 3)), i, seconds(start), None if draw.random() < 0.03 else seconds(start + length)))
    borders = [t for p in periods for t in p[2:] if t]
    times = [*(borders[i] for i in draw.integers(0, len(borders), 500)), *(seconds(s) for s in draw.integers(0, 200_000_000, 500))]
    return periods, [(i, int(draw.integers(0, 4)), t) for i, t in enumerate(times)]


@pytest.fixture(scope="module")
def frames(spark, rows):
    periods = spark.createDataFrame(rows[0], "k long, id long, s timestamp_ntz, e timestamp_ntz")
    return spark.createDataFrame(rows[1], "i long, k long, t timestamp_ntz"), periods


@pytest.mark.parametrize("hot_rows", [0, 260, 10_000])
def test_latest_covering_period(rows, frames, hot_rows):
    periods, moments = rows
    expected = {}
    for i, k, t in moments:
        open_now = [(s, n) for key, n, s, e in periods if key == k and s <= t and (e is None or e > t)]
        expected[i] = max(open_now)[1] if open_now else None
    found = intervals.latest_covering(*frames, "k", "t", "s", "e", "id", ["id"], hot_rows=hot_rows).collect()
    assert {r.i: r.covering and r.covering.id for r in found} == expected and len(found) == len(moments)


@pytest.mark.parametrize("days", [1, 60])
def test_any_mark_within_days(rows, frames, days):
    periods, moments = rows
    window = dt.timedelta(days=days)
    expected = {i: any(key == k and e and t < e <= t + window for key, _, _, e in periods) for i, k, t in moments}
    found = intervals.any_within(*frames, "k", "t", "e", days).collect()
    assert {r.i: r.found for r in found} == expected and 0 < sum(expected.values()) < len(moments)


def test_one_busy_account_is_spread(spark):
    """Every moment of the account lies in a hundred thousand periods; a join of all pairs would make 20 billion rows."""
    periods = spark.range(200_000).selectExpr("1L AS k", "id", "timestamp_ntz'2019-01-01 00:00:00' + make_dt_interval(0, 0, 0, id * 300) AS s",
                                              "timestamp_ntz'2021-01-01 00:00:00' + make_dt_interval(0, 0, 0, id * 300) AS e")
    moments = spark.range(200_000).selectExpr("1L AS k", "id AS i", "timestamp_ntz'2019-01-01 00:00:01' + make_dt_interval(0, 0, 0, id * 300) AS t")
    found = intervals.latest_covering(moments, periods, "k", "t", "s", "e", "id", ["id"])
    assert found.where("covering.id = i").count() == 200_000
