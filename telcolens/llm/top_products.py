"""Exact top-k search by inner product over norm-sorted vectors.

Vectors are packed into blocks by falling length. A block of queries meets the
blocks in that order and keeps its k best scores so far; since a product is at
most the product of the lengths, it can stop at the first block that is too
short for every query. Before that, the components are rotated to the
principal axes of all vectors, so that a few leading ones carry most of a
product and Cauchy-Schwarz bounds what the others can add.

Queries and vectors meet block by block, dealt over lanes: each lane sees a
sample of all blocks in falling order, and only k rows of a query leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcolens.llm.tables import read_table, saved, shuffle_partitions

BLOCK_ROWS = 4096
QUERY_ROWS = 2048
HEAD = 16
BLOCK_SCHEMA = "block long, longest double, ids binary, row_ids binary, vectors binary"


def _pack(rows: int):
    """Sorted rows to blocks of at most `rows`; a block's number falls with its greatest length."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), rows):
                part = frame.iloc[at : at + rows]
                yield pd.DataFrame({
                    "block": [int(part["row"].iloc[0])],
                    "longest": [float(part["length"].iloc[0])],
                    "ids": [part["id"].to_numpy("int64").tobytes()],
                    "row_ids": [part["row"].to_numpy("int64").tobytes()],
                    "vectors": [np.stack(part["vector"].to_numpy()).astype("int64").tobytes()],
                })

    return pack


def _gram(width: int):
    def gram(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for frame in frames:
            for raw in frame["vectors"]:
                block = np.frombuffer(raw, "int64").reshape(-1, width).astype("float64")
                total += block.T @ block
        yield pd.DataFrame({"gram": [total.tobytes()]})

    return gram


def exact_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products; through floating point only where that is exact."""
    greatest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, queries.shape[1])
    if greatest < 2**52:
        return (queries.astype("float64") @ vectors.astype("float64").T).astype("int64")
    return queries @ vectors.T


def _search(k: int, width: int, axes: np.ndarray):
    head = min(HEAD, width)

    def split(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        turned = block.astype("float64") @ axes
        return turned[:, :head], np.sqrt((turned[:, head:] ** 2).sum(axis=1))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, best = None, None

        def result() -> pd.DataFrame:
            score, ids, rows = best
            i, j = np.nonzero(rows >= 0)
            return pd.DataFrame({"query_row": own_rows[i], "query_id": own_ids[i], "vec_id": ids[i, j], "vec_row": rows[i, j], "score": score[i, j]})

        for frame in frames:
            for r in frame.itertuples(index=False):
                if at != (r.query_block, r.lane):
                    if best is not None:
                        yield result()
                    at = (r.query_block, r.lane)
                    own_ids, own_rows = np.frombuffer(r.query_ids, "int64"), np.frombuffer(r.query_rows, "int64")
                    queries = np.frombuffer(r.queries, "int64").reshape(-1, width)
                    query_head, query_rest = split(queries)
                    query_length = np.sqrt((queries.astype("float64") ** 2).sum(axis=1))
                    n = len(queries)
                    best = (np.full((n, k), np.iinfo("int64").min), np.full((n, k), np.iinfo("int64").max), np.full((n, k), -1))
                worst = np.where(best[2][:, -1] >= 0, best[0][:, -1].astype("float64"), -np.inf)
                alive = np.flatnonzero(query_length * r.longest * (1 + 1e-9) + 1 >= worst)
                if not len(alive):
                    continue
                vectors = np.frombuffer(r.vectors, "int64").reshape(-1, width)
                ids, rows = np.frombuffer(r.ids, "int64"), np.frombuffer(r.row_ids, "int64")
                vector_head, vector_rest = split(vectors)
                bound = query_head[alive] @ vector_head.T + np.outer(query_rest[alive], vector_rest)
                possible = bound * (1 + np.sign(bound) * 1e-9) + 1 >= worst[alive, None]
                alive, possible = alive[possible.any(axis=1)], possible[possible.any(axis=1)]
                columns = np.flatnonzero(possible.any(axis=0))
                if not len(alive) or not len(columns):
                    continue
                scores = exact_products(queries[alive], vectors[columns])
                for i, q in enumerate(alive):
                    keep = np.flatnonzero((scores[i] >= worst[q]) & (rows[columns] != own_rows[q]))
                    if len(keep) > 4 * k:
                        cut = np.partition(scores[i][keep], -k)[-k]
                        keep = keep[scores[i][keep] >= cut]
                    score = np.concatenate([best[0][q], scores[i][keep]])
                    vec = np.concatenate([best[1][q], ids[columns][keep]])
                    row = np.concatenate([best[2][q], rows[columns][keep]])
                    order = np.lexsort((row, vec, ~score, row < 0))[:k]
                    best[0][q], best[1][q], best[2][q] = score[order], vec[order], row[order]
        if best is not None:
            yield result()

    return search


def whole_components(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component; null when the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The k greatest integer inner products of every query row with all other rows.

    `is_query` picks the queries by the id column. Returns query_id, rank (from
    1), vec_id and score; ties go to the smaller id, fewer than k rows come when
    there are fewer vectors. Vectors that are null or hold a null or non-finite
    component take no part, nor do rows without an id; shorter vectors count as
    padded with zeros. Repeated rows are rows of their own: a query's copy is a candidate.
    """
    spark = vectors.sparkSession
    components = whole_components(F.col(vector_column))
    whole = saved(
        vectors.select(F.col(id_column).alias("id"), components.alias("vector"), F.monotonically_increasing_id().alias("row"))
        .where(F.col("id").isNotNull() & F.col("vector").isNotNull()),
        "whole-vectors",
    )
    width, count = whole.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count("*")).first()
    if not width:
        width = 1
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    rows = whole.select("id", "row", padded.alias("vector"), length.alias("length"))

    def blocks(df: DataFrame, size: int, n: int, label: str) -> DataFrame:
        order = [F.col("length").desc(), F.col("row").asc()]
        ranged = df.repartitionByRange(max(1, n // size), *order).sortWithinPartitions(*order)
        return saved(ranged.mapInPandas(_pack(size), BLOCK_SCHEMA), label)

    vector_blocks = blocks(rows, BLOCK_ROWS, count, "vector-blocks")
    asked = rows.where(is_query)
    query_blocks = blocks(asked, QUERY_ROWS, asked.count(), "query-blocks")
    gram = sum(
        (np.frombuffer(r[0], "float64").reshape(width, width) for r in vector_blocks.select("vectors").coalesce(8).mapInPandas(_gram(width), "gram binary").collect()),
        np.zeros((width, width)),
    )
    axes = np.linalg.eigh(gram)[1][:, ::-1].copy()
    lanes = shuffle_partitions(spark)
    lane = F.pmod(F.xxhash64("block"), F.lit(lanes)).cast("int").alias("lane")
    dealt = vector_blocks.select("*", lane).join(
        F.broadcast(query_blocks.select(F.col("block").alias("query_block"))), F.lit(True)
    )
    asked_blocks = query_blocks.select(
        F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("row_ids").alias("query_rows"), F.col("vectors").alias("queries")
    )
    met = dealt.join(asked_blocks, "query_block").repartition(lanes, "query_block", "lane")
    found = met.sortWithinPartitions("query_block", "lane", F.col("longest").desc()).mapInPandas(
        _search(k, width, axes), "query_row long, query_id long, vec_id long, vec_row long, score long"
    )
    best = Window.partitionBy("query_row").orderBy(F.col("score").desc(), "vec_id", "vec_row")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five best matches among all embeddings for every fiftieth one."""
    return top_products(read_table(spark, source_dir, "embeddings"), F.col("id") % 50 == 0)
