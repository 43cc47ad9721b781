"""Global ranks without a single-partition window.

`Window.orderBy(...)` with no partition moves every row into one task. Here
rows are range-partitioned on the sort key (Spark samples the key to balance
ranges, so a heavily repeated key value is split too, because the tie-break
column is part of the key), sorted inside each range, and numbered with
`monotonically_increasing_id`, which encodes (partition index, position in
partition). After one reliable checkpoint the per-partition row counts, at
most one number per partition, turn those ids into exact global positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcolens.session import shared_dir

_LOCAL_BITS = 33


def _partition_count(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_row_numbers(
    df: DataFrame,
    orders: dict[str, list[Column]],
    num_partitions: int | None = None,
    keep_partition: bool = False,
) -> tuple[DataFrame, int]:
    """Add one 1..n row-number column per entry of `orders`.

    Each order must be total (end with a unique column) for the numbers to be
    deterministic. Returns the frame and n. Ranges are chained: each order
    repartitions the frame once; a single checkpoint in the shared folder then
    fixes all positions, so a lost executor cannot renumber rows.
    With `keep_partition`, each order also keeps `_part_<name>`, the index of
    the range that holds the row.
    """
    spark = df.sparkSession
    shared_dir(spark)
    parts = _partition_count(df, num_partitions)
    cur = df
    for name, cols in orders.items():
        cur = (
            cur.repartitionByRange(parts, *cols)
            .sortWithinPartitions(*cols)
            .withColumn(f"_pos_{name}", F.monotonically_increasing_id())
        )
    cur = cur.checkpoint(eager=True)
    # Rows per range for every order, in one small aggregate (one row per order and range).
    names = list(orders)
    parts = F.explode(F.array(*[
        F.named_struct(F.lit("o"), F.lit(i), F.lit("p"), F.shiftright(F.col(f"_pos_{name}"), _LOCAL_BITS))
        for i, name in enumerate(names)
    ])).alias("_op")
    counts: dict[int, dict[int, int]] = {i: {} for i in range(len(names))}
    for r in cur.select(parts).groupBy("_op.o", "_op.p").count().collect():
        counts[int(r["o"])][int(r["p"])] = int(r["count"])
    n = None
    for i, name in enumerate(names):
        pos = F.col(f"_pos_{name}")
        part = F.shiftright(pos, _LOCAL_BITS)
        local = pos.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
        offsets, running = [], 0
        for p in range(max(counts[i], default=-1) + 1):
            offsets.append(running)
            running += counts[i].get(p, 0)
        n = running
        offset_of = F.element_at(F.array(*[F.lit(o) for o in offsets] or [F.lit(0)]), (part + 1).cast("int"))
        cur = cur.withColumn(name, offset_of + local + 1)
        if keep_partition:
            cur = cur.withColumn(f"_part_{name}", part)
        cur = cur.drop(f"_pos_{name}")
    return cur, int(n or 0)


def quintile(rank: Column, n: int) -> Column:
    """Equal-size 1..5 cut of ranks 1..n; sizes differ by at most one.

    greatest(1, floor(((rank - 1) * 5 + n - 2) / (n - 1))) for n > 1, 1 for n = 1.
    """
    if n <= 1:
        return F.lit(1)
    return F.greatest(F.lit(1), F.floor(((rank - 1) * 5 + F.lit(n - 2)) / F.lit(n - 1))).cast("int")


def row_number_within(
    df: DataFrame,
    key: str,
    order: list[Column],
    name: str,
    row_id: str | None = None,
    order_columns: list[str] | None = None,
) -> DataFrame:
    """1.. numbering of rows inside each `key` group, safe for very large groups.

    Rows get global positions sorted by (key, order); a group's number is its
    position minus the group's first position. A hot key spans several
    ranges, so every join below is on (key, range index) and spreads it
    over as many tasks as it has ranges; the per-(key, range) statistics are
    one row per key and range. With a unique `row_id` and the `order_columns`
    the order reads, only those narrow columns are sorted and checkpointed,
    and the numbers are joined back to the wide rows on the id.
    """
    if row_id is not None:
        keep = [key, row_id, *[c for c in (order_columns or []) if c not in (key, row_id)]]
        numbers = row_number_within(df.select(*keep), key, order, name).select(row_id, name)
        return df.join(numbers, row_id)
    numbered, _ = global_row_numbers(df, {"_g": [F.col(key).asc(), *order]}, keep_partition=True)
    stats = numbered.groupBy(key, "_part__g").agg(F.min("_g").alias("_g0"))
    first = stats.groupBy(key).agg(F.min("_g0").alias("_first"))
    starts = stats.join(first, key).select(key, "_part__g", "_first")
    return (
        numbered.join(starts, [key, "_part__g"])
        .withColumn(name, F.col("_g") - F.col("_first") + 1)
        .drop("_g", "_part__g", "_first")
    )
