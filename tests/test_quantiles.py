"""Exact quantiles against numpy."""

from __future__ import annotations

import numpy as np
import pytest

from telcolens.operators import quantiles


@pytest.fixture(scope="module")
def columns():
    draw = np.random.default_rng(8)
    n = 5_000
    return {
        "normal": draw.normal(size=n), "heavy": np.exp(draw.normal(0, 12, n)), "few": draw.integers(0, 3, n).astype(float),
        "one": np.full(n, 7.0), "wide": np.where(draw.random(n) < 0.5, -1.7e308, 1.7e308), "close": 1 + draw.integers(0, 5, n) * 2.0**-52,
        "holes": np.where(draw.random(n) < 0.9, np.nan, draw.normal(size=n)), "nothing": np.full(n, np.nan),
    }


@pytest.mark.parametrize("q, parts", [(0.5, 2), *((q, quantiles.PARTS) for q in (0.0, 0.5, 0.8, 0.9999, 1.0))])
def test_quantiles(spark, monkeypatch, columns, q, parts):
    monkeypatch.setattr(quantiles, "PARTS", parts)
    rows = [tuple(None if np.isnan(v) else float(v) for v in r) for r in zip(*columns.values())]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)).repartition(3)
    for r in quantiles.exact_quantiles(df, list(columns), q, stored=True).collect():
        values = np.sort(columns[r.feature][~np.isnan(columns[r.feature])])
        assert r.n == len(values)
        if len(values):
            at = q * (len(values) - 1)
            low, high = values[int(at)], values[min(int(at) + 1, len(values) - 1)]
            assert r.quantile == low + (high - low) * (at - int(at))
        else:
            assert r.quantile is None
