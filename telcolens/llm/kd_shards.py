"""Shards of near-equal size that keep similar records together: a k-d tree over metadata.

The whole table is one node. A node is split at the weighted median of the
metadata column along which it is widest, until every leaf holds about the
target number of bytes. All nodes of a level are split together: a few
aggregates over a narrow table narrow each median down to one value, and rows
with just that value are divided by a hash that keeps equal texts next to each
other. Only the histograms of the nodes reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolens.llm.tables import read_table, saved
from telcolens.operators.ranking import global_row_numbers

BINS = 256
TIE = "_tie"


def axis_value(df: DataFrame, column: str) -> Column:
    """A metadata column as a number in the column's own order (text: its first seven bytes); null comes first."""
    kind = df.schema[column].dataType.typeName()
    if kind == "string":
        code = F.rpad(F.hex(F.substring(F.encode(F.col(column), "UTF-8"), 1, 7)), 14, "0")
        return F.coalesce(F.conv(code, 16, 10).cast("double"), F.lit(-1.0))
    value = F.col(column).cast("double")
    return F.coalesce(F.when(~F.isnan(value), value), F.lit(-1e308))


@dataclass
class Cut:
    """The search for one node's split: rows below (`value`, `tie`) go left."""

    node: int
    axis: str
    low: float
    high: float
    wanted: float  # bytes that should go left, counted from `low`
    value: float | None = None
    tie: float = -math.inf
    done: bool = field(default=False)

    def narrow(self, bins: list, tolerance: float) -> None:
        """Take the bin in which the wanted weight is reached; `bins` are (number, least, greatest, bytes) in order."""
        passed = 0.0
        for i, (_, least, greatest, weight) in enumerate(bins):
            if passed + weight >= self.wanted or i == len(bins) - 1:
                break
            passed += weight
        missing = self.wanted - passed
        if missing <= tolerance or weight - missing <= tolerance or (least == greatest and self.value is not None):
            # Close enough: the border lies before or behind this bin.
            border = least if missing < weight - missing else math.nextafter(greatest, math.inf)
            if self.value is None:
                self.value = border
            else:
                self.tie = border
            self.done = True
        elif least == greatest:
            self.value, self.low, self.high, self.wanted = least, 0.0, float(2**53), missing
        else:
            self.low, self.high, self.wanted = least, greatest, missing


def _bins(df: DataFrame, cuts: list[Cut], axes: list[str]) -> dict[int, list]:
    """Bytes by node and bin of the searched interval."""
    rows = [(c.node, axes.index(c.axis), c.value, c.low, c.high) for c in cuts]
    searched = df.sparkSession.createDataFrame(rows, "node long, axis int, at double, low double, high double")
    on_axis = F.element_at(F.array(*axes), F.col("axis") + 1)
    value = F.when(F.col("at").isNull(), on_axis).when(on_axis == F.col("at"), F.col(TIE))
    found = (
        df.join(F.broadcast(searched), "node")
        .withColumn("_v", value)
        .where(F.col("_v").between(F.col("low"), F.col("high")))
        .withColumn("_bin", F.floor((F.col("_v") - F.col("low")) / (F.col("high") / BINS - F.col("low") / BINS + 1e-300)))
        .groupBy("node", "_bin")
        .agg(F.min("_v").alias("a"), F.max("_v").alias("b"), F.sum("_bytes").alias("w"))
        .collect()
    )
    out: dict[int, list] = {c.node: [] for c in cuts}
    for r in sorted(found, key=lambda r: (r["node"], r["_bin"])):
        out[r["node"]].append((r["_bin"], r["a"], r["b"], float(r["w"])))
    return out


def kd_tree_shards(
    df: DataFrame, size: str, axes: list[str], tie: Column, leaves: int | None = None, leaf_bytes: int | None = None
) -> DataFrame:
    """`df` with `shard` (0 to leaves - 1) so that the shards' sums of `size` are near equal.

    Give the number of leaves, or the bytes a leaf should hold. `tie` (a number
    from 0 to 2**53) orders rows with equal metadata; give copies near values to keep
    them together where no border falls among them. A row is never split, so
    shards differ by a row or by 0.1 % of a leaf, whichever is more. An empty
    table comes back empty. The tree is held on the driver: a few numbers for each leaf.
    """
    names = [f"_axis{i}" for i in range(len(axes))]
    narrow = df.select(
        "*", *[axis_value(df, a).alias(n) for a, n in zip(axes, names)],
        tie.cast("double").alias(TIE), F.col(size).cast("double").alias("_bytes"), F.lit(1).cast("long").alias("node"),
    )
    names.append(TIE)
    total = narrow.agg(F.sum("_bytes")).first()[0] or 0.0
    leaves = leaves or max(1, math.ceil(total / leaf_bytes))
    tolerance = total / leaves / 2000
    share, first = {1: leaves}, {1: 0}
    whole: dict[str, float] = {}
    while any(k > 1 for k in share.values()):
        spans = narrow.groupBy("node").agg(
            F.sum("_bytes").alias("w"), *[F.min(n).alias(f"a{n}") for n in names], *[F.max(n).alias(f"b{n}") for n in names]
        )
        cuts = []
        for r in spans.collect():
            k = share.get(r["node"], 1)
            if k == 1:
                continue
            widths = {n: r[f"b{n}"] - r[f"a{n}"] for n in names}
            whole = whole or widths
            axis = max(names[:-1], key=lambda n: widths[n] / whole[n] if whole[n] else 0.0, default=TIE)
            axis = axis if widths[axis] else TIE
            cuts.append(Cut(r["node"], axis, r[f"a{axis}"], r[f"b{axis}"], r["w"] * (k // 2) / k))
        while open_cuts := [c for c in cuts if not c.done]:
            found = _bins(narrow, open_cuts, names)
            for c in open_cuts:
                c.narrow(found[c.node], tolerance)
        borders = df.sparkSession.createDataFrame(
            [(c.node, names.index(c.axis), c.value, c.tie) for c in cuts], "node long, axis int, at double, at_tie double"
        )
        on_axis = F.element_at(F.array(*names), F.col("axis") + 1)
        right = (on_axis > F.col("at")) | ((on_axis == F.col("at")) & (F.col(TIE) >= F.col("at_tie")))
        narrow = (
            narrow.join(F.broadcast(borders), "node", "left")
            .withColumn("node", F.when(F.col("at").isNull(), F.col("node") * 2).otherwise(F.col("node") * 2 + right.cast("long")))
            .drop("axis", "at", "at_tie")
        )
        split = {c.node for c in cuts}
        after = {}
        for node, k in share.items():
            left = k // 2 if k > 1 else k
            after[node * 2] = (left, first[node])
            if k > 1:
                after[node * 2 + 1] = (k - left, first[node] + left)
        share, first = {n: k for n, (k, _) in after.items()}, {n: f for n, (_, f) in after.items()}
        if not split:
            break
    numbers = df.sparkSession.createDataFrame(list(first.items()), "node long, shard int")
    return narrow.join(F.broadcast(numbers), "node").drop("node", "_bytes", *names)


def shard_slots(df: DataFrame, order: list[Column]) -> DataFrame:
    """`df` with `slot`, the row's place in its shard: 0, 1, 2 ... in the given total order."""
    numbered, _ = global_row_numbers(df, {"_place": [F.col("shard").asc(), *order]})
    starts = numbered.groupBy("shard").agg(F.min("_place").alias("_start"))
    return numbered.join(F.broadcast(starts), "shard").withColumn("slot", F.col("_place") - F.col("_start")).drop("_place", "_start")


def write_shards(df: DataFrame, path: str) -> None:
    """Write each shard as its own folder `shard=N` below `path`, rows in slot order within a file."""
    df.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_documents(documents: DataFrame, axes: list[str], leaves: int | None = None, leaf_bytes: int | None = None) -> DataFrame:
    """Shard and slot of every document.

    Returns doc_id, size (UTF-8 bytes of the text plus one, for a line's end),
    text_crc32, law (`bytes`: sizes are near equal), shard, slot and
    grown_shard (null: another number of shards deals all rows anew). A null text
    counts as empty; repeated rows each get a slot. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = saved(
        documents.select(
            "doc_id", *[a for a in axes if a != "doc_id"],
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.monotonically_increasing_id().alias("_row"),
        ),
        "shard-sizes",
    )
    # Copies share the upper bits of the tie value.
    tie = F.shiftleft("text_crc32", 21) + F.pmod(F.xxhash64("_row"), F.lit(1 << 21))
    sharded = kd_tree_shards(narrow, "size", axes, tie, leaves, leaf_bytes)
    return shard_slots(sharded, [F.col("_row").asc()]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in sixteen shards of near-equal bytes, split by source, language and length."""
    return shard_documents(read_table(spark, source_dir, "documents"), ["source", "lang", "n_chars"], leaves=16)
