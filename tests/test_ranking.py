"""Distributed numbering operators against brute force, including one key holding most rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from telcolens.operators.ranking import global_row_numbers, row_number_within


def test_global_row_numbers_match_sorted_order(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v int")
    numbered, n = global_row_numbers(df, {"r": [F.col("v").asc(), F.col("id").asc()]}, num_partitions=7)
    expect = {key: pos + 1 for pos, (_, key) in enumerate(sorted((v, i) for i, v in rows))}
    assert n == 500
    assert {r.id: r.r for r in numbered.collect()} == expect


def test_row_number_within_hot_key(spark):
    rnd = random.Random(5)
    # Key 1 holds about two thirds of all rows, so it spans several of the seven ranges.
    rows = [(i, 1 if i % 3 else rnd.randint(2, 30), rnd.randint(0, 50)) for i in range(900)]
    df = spark.createDataFrame(rows, "id long, k long, t int")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        got = {r.id: r.seq for r in row_number_within(df, "k", [F.col("t").desc(), F.col("id").desc()], "seq").collect()}
        narrow = {r.id: r.seq for r in row_number_within(
            df, "k", [F.col("t").desc(), F.col("id").desc()], "seq", row_id="id", order_columns=["t"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    expect = {}
    for key in {k for _, k, _ in rows}:
        group = sorted((r for r in rows if r[1] == key), key=lambda r: (-r[2], -r[0]))
        expect.update({r[0]: pos + 1 for pos, r in enumerate(group)})
    assert got == expect
    assert narrow == expect
