"""Ranked search for words, with bounds for pairs of terms that let it skip texts.

All texts become an index of segments: some thousand texts each, with a posting
list for every term that a query uses. Then each query's terms are paired by
weight, and every segment stores, for each pair, the greatest joint score of a
text that holds both. Rare terms seldom meet, so a pair's bound is mostly much
lower than the sum of its terms' own greatest scores.

A search adds up a segment's pair bounds, smallest first, for as long as they
stay below the k-th best score found so far: texts with no other term of the
query cannot get in, and are never visited. The others drop out as soon as their score
and the bounds still open fall short. Segments are independent, and a task sends
on only its best k texts for each query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcolens.llm.tables import hand_over_few_texts, read_table, releasing, saved
from telcolens.llm.words import BYTES_AT_ONCE, hash_spans, in_chunks

# Digits, letters and every byte of a character outside ASCII.
IS_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
SEGMENT_TEXTS = 4_096
SEGMENT_POSTINGS = 2_000_000
QUERY_CHARS = 20_000_000
NO_ID = 2**63 - 1

SEGMENTS = "texts long, terms_in_all long, ids binary, sizes binary, terms binary, ends binary, places binary, counts binary"
BOUNDED = "ids binary, terms binary, ends binary, places binary, shares binary, pair_bests binary"


def term_hashes(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of terms and the numbers of their texts, about a megabyte at a time; longer texts are cut between terms."""
    pieces, owners = [], []
    for owner, text in enumerate(texts):
        start = 0
        while len(text) - start > BYTES_AT_ONCE:
            end = start + BYTES_AT_ONCE
            while end < len(text) and IS_TERM[text[end]]:
                end += 1
            pieces.append(text[start:end])
            owners.append(owner)
            start = end
        pieces.append(text[start:])
        owners.append(owner)
    for a, b in in_chunks(pieces):
        data = np.frombuffer(b"\n".join(pieces[a:b]), "u1")
        edges = np.flatnonzero(np.diff(np.concatenate([[False], IS_TERM[data], [False]])))
        starts = edges[::2]
        borders = np.cumsum([0, *(len(p) + 1 for p in pieces[a:b])])
        each = np.diff(np.searchsorted(starts, borders))
        yield hash_spans(data, starts, edges[1::2]), np.repeat(np.array(owners[a:b], "i8"), each)


class Queries(NamedTuple):
    """A block of queries over numbered terms."""

    ids: list
    terms: list[np.ndarray]
    vocabulary: np.ndarray

    @classmethod
    def read(cls, rows: list) -> Queries:
        """Rows with equal ids are one query with the terms of all."""
        texts: dict = {}
        for query, text in rows:
            texts.setdefault(query, []).append((text or "").encode())
        hashes = [np.unique(np.concatenate([h for h, _ in term_hashes(parts)] or [np.zeros(0, "u8")])) for parts in texts.values()]
        vocabulary = np.unique(np.concatenate([np.zeros(0, "u8"), *hashes]))
        return cls(list(texts), [np.searchsorted(vocabulary, h) for h in hashes], vocabulary)


def _index(vocabulary: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Segments of the index from (id, text)."""
    width = max(1, len(vocabulary))

    def segment(ids: list[np.ndarray], sizes: list[np.ndarray], found: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        size = np.concatenate(sizes)
        keys, counts = (np.concatenate(parts) for parts in zip(*found)) if found else (np.zeros(0, "i8"), np.zeros(0, "i8"))
        # A long text comes in several parts, so its counts of one term are added up.
        keys, where = np.unique(keys, return_inverse=True)
        counts = np.bincount(where, counts, len(keys)).astype("u4")
        terms, starts = np.unique(keys // SEGMENT_TEXTS, return_index=True)
        ends = np.append(starts[1:], len(keys)) if len(keys) else starts
        columns = [np.concatenate(ids), size, terms.astype("u4"), ends.astype("u4"), (keys % SEGMENT_TEXTS).astype("u2"), counts]
        return pd.DataFrame([[int((size > 0).sum()), int(size.sum()), *(c.tobytes() for c in columns)]], columns=[c.split()[0] for c in SEGMENTS.split(", ")])

    @releasing
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, sizes, found, texts, postings = [], [], [], 0, 0
        for frame in frames:
            at = 0
            while at < len(frame):
                part = frame.iloc[at : at + SEGMENT_TEXTS - texts]
                at += len(part)
                size = np.zeros(len(part), "i8")
                for hashes, owners in term_hashes([t.encode() for t in part["text"]]):
                    size += np.bincount(owners, minlength=len(part))
                    if len(vocabulary):
                        terms = np.minimum(np.searchsorted(vocabulary, hashes), width - 1)
                        known = vocabulary[terms] == hashes
                        found.append(np.unique(terms[known] * SEGMENT_TEXTS + owners[known] + texts, return_counts=True))
                        postings += len(found[-1][0])
                ids.append(part["id"].to_numpy("i8"))
                sizes.append(size)
                texts += len(part)
                if texts == SEGMENT_TEXTS or postings >= SEGMENT_POSTINGS:
                    yield segment(ids, sizes, found)
                    ids, sizes, found, texts, postings = [], [], [], 0, 0
        if texts:
            yield segment(ids, sizes, found)

    return run


def _document_frequencies(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total: dict[int, int] = {}
    for frame in frames:
        for terms, ends in zip(frame["terms"], frame["ends"]):
            for term, n in zip(np.frombuffer(terms, "u4").tolist(), np.diff(np.frombuffer(ends, "u4"), prepend=np.uint32(0)).tolist()):
                total[term] = total.get(term, 0) + n
    yield pd.DataFrame({"term": list(total), "held": list(total.values())}, dtype="int64")


class Lists:
    """Posting lists of one segment: texts and scores of each term."""

    def __init__(self, row, weights: np.ndarray) -> None:
        self.ids = np.frombuffer(row.ids, "i8")
        ends = np.frombuffer(row.ends, "u4").tolist()
        self.span = dict(zip(np.frombuffer(row.terms, "u4").tolist(), zip([0, *ends[:-1]], ends)))
        self.places = np.frombuffer(row.places, "u2")
        self.weights = weights

    def score(self, shares: np.ndarray) -> None:
        lengths = np.array([b - a for a, b in self.span.values()], "i8")
        self.scores = shares.astype("i8") * np.repeat(self.weights[list(self.span)], lengths)
        starts = [a for a, _ in self.span.values()]
        self.best = dict(zip(self.span, np.maximum.reduceat(self.scores, starts).tolist())) if starts else {}

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        a, b = self.span[term]
        return self.places[a:b], self.scores[a:b]


def pair_terms(queries: Queries, weights: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """All pairs of the block, and each query's pairs (as rows of that table) and left-over terms.

    Neighbours by weight go together, so that a query's rarest terms bound each other.
    """
    pairs: dict[tuple[int, int], int] = {}
    plans = []
    for terms in queries.terms:
        ranked = terms[np.lexsort((terms, -weights[terms]))].tolist()
        plans.append((np.array([pairs.setdefault(p, len(pairs)) for p in zip(ranked[::2], ranked[1::2])], "i8"), ranked[len(ranked) // 2 * 2 :]))
    return np.array(list(pairs), "i8").reshape(-1, 2), plans


def _bound_pairs(weights: np.ndarray, pairs: np.ndarray, texts: int, terms_in_all: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Give each segment its postings' shares of a term's weight, and the greatest joint score of each pair."""

    @releasing
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                lists = Lists(row, weights)
                counts, sizes = np.frombuffer(row.counts, "u4").astype("i8"), np.frombuffer(row.sizes, "i8")
                length = 10 + 90 * sizes * texts // max(1, terms_in_all)
                shares = 1_000_000_000 * counts // (1_000 * counts + 8 * length[lists.places])
                lists.score(shares)
                bests = np.zeros(len(pairs), "i8")
                other = np.full(len(sizes), -1, "i8")
                for i, (a, b) in enumerate(pairs.tolist()):
                    if a in lists.span and b in lists.span:
                        (places, scores), (met, more) = lists.of(a), lists.of(b)
                        other[places] = scores
                        joint = other[met]
                        bests[i] = np.max(joint + more, where=joint >= 0, initial=0)
                        other[places] = -1
                yield pd.DataFrame([[row.ids, row.terms, row.ends, row.places, shares.astype("u4").tobytes(), bests.tobytes()]],
                                   columns=[c.split()[0] for c in BOUNDED.split(", ")])

    return run


def candidates(lists: Lists, groups: list[tuple[int, tuple[int, ...]]], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of all texts of a segment that reach `least`.

    `groups` are the query's terms in ones and twos, each with a bound of what it can add to a text.
    """
    groups = sorted(groups)
    reach = np.cumsum([bound for bound, _ in groups])
    optional = int(np.searchsorted(reach, least))  # texts with these groups only stay below `least`
    total = np.zeros(len(lists.ids), "i8")
    for _, terms in groups[optional:]:
        for term in terms:
            places, scores = lists.of(term)
            total[places] += scores
    left = np.flatnonzero(total)
    for i in range(optional - 1, -1, -1):
        left = left[total[left] + reach[i] >= least]
        if not len(left):
            break
        for term in groups[i][1]:
            places, scores = lists.of(term)
            at = np.minimum(np.searchsorted(places, left), len(places) - 1)
            total[left] += np.where(places[at] == left, scores[at], 0)
    left = left[total[left] >= least]
    return left, total[left]


def _search(weights: np.ndarray, pairs: np.ndarray, plans: list, k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    @releasing
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.zeros(0, "i8"), np.zeros(0, "i8"))] * len(plans)
        for frame in frames:
            for row in frame.itertuples(index=False):
                lists = Lists(row, weights)
                lists.score(np.frombuffer(row.shares, "u4"))
                joint = np.frombuffer(row.pair_bests, "i8")
                for query, (own, rest) in enumerate(plans):
                    groups = [(lists.best[t], (t,)) for t in rest if t in lists.best]
                    for pair, both in zip(pairs[own].tolist(), joint[own].tolist()):
                        held = tuple(t for t in pair if t in lists.best)
                        if held:
                            groups.append((max(both, *(lists.best[t] for t in held)), held))
                    ids, scores = best[query]
                    least = max(1, int(scores[-1])) if len(ids) == k else 1
                    if sum(bound for bound, _ in groups) < least:
                        continue
                    places, more = candidates(lists, groups, least)
                    ids, scores = np.concatenate([ids, lists.ids[places]]), np.concatenate([scores, more])
                    order = np.lexsort((ids, -scores))[:k]
                    best[query] = ids[order], scores[order]
        for query, (ids, scores) in enumerate(best):
            if len(ids):
                yield pd.DataFrame({"query": query, "id": ids, "score": scores})

    return run


def _rank_block(texts: DataFrame, queries: Queries, k: int) -> DataFrame:
    spark = texts.sparkSession
    segments = saved(texts.mapInPandas(_index(queries.vocabulary), SEGMENTS), "segments")
    n_texts, n_terms = segments.agg(F.coalesce(F.sum("texts"), F.lit(0)), F.coalesce(F.sum("terms_in_all"), F.lit(0))).first()
    counted = segments.select("terms", "ends").mapInPandas(_document_frequencies, "term long, held long")
    held = np.zeros(len(queries.vocabulary), "i8")
    for term, n in counted.groupBy("term").agg(F.sum("held")).collect():  # one row for each term of the block
        held[term] = n
    weights = np.floor(1_000 * np.log((2 * n_texts + 2) / (2 * held + 1))).astype("i8")
    pairs, plans = pair_terms(queries, weights)
    bounded = saved(segments.mapInPandas(_bound_pairs(weights, pairs, n_texts, n_terms), BOUNDED), "pair-bounds")
    found = bounded.mapInPandas(_search(weights, pairs, plans, k), "query int, id long, score long")
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id_column: str = "item_id",
    query_text_column: str = "text",
) -> DataFrame:
    """The k best texts for each query: its id column, rank (from 1), the texts' id column and score.

    A term is a run of digits, letters and characters outside ASCII, A-Z in
    lower case. Rare terms weigh more, repeated ones add less and less, and long
    texts count less. Equal scores go by ascending id; only scores above 0 count.

    Null and empty texts are never found, and queries without terms get no rows.
    Query rows with equal ids are one query. Repeated texts are ranked each for
    itself, those without an id behind others with the same score. Other columns are ignored.

    Queries are taken in blocks of about 20 million characters, each with an index of its own terms.
    """
    spark = docs.sparkSession
    hand_over_few_texts(spark)
    texts = docs.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    asked = queries.select(F.col(query_id_column).alias("query_id"), F.col(query_text_column).alias("text"))
    blocks = (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS + 1
    ranked = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).collect()
        known = Queries.read(rows)
        names = spark.createDataFrame(list(enumerate(known.ids)), f"query int, query_id {asked.schema['query_id'].dataType.simpleString()}")
        ranked.append(_rank_block(texts, known, k).join(F.broadcast(names), "query"))
    return reduce(DataFrame.unionByName, ranked).select(
        F.col("query_id").alias(query_id_column), "rank", F.nullif("id", F.lit(NO_ID)).alias(id_column), "score"
    )


def documents_for_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return rank_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


DOCUMENTS_FOR_ITEMS_SQL = r"""
WITH document_terms AS (
    SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9a-z\x{80}-\x{10FFFF}]+') AS terms
    FROM documents
), sizes AS (
    SELECT doc_id, len(terms) AS n FROM document_terms WHERE len(terms) > 0
), totals AS (
    SELECT count(*) AS texts, CAST(sum(n) AS BIGINT) AS terms_in_all FROM sizes
), postings AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest(terms) AS term FROM document_terms) GROUP BY ALL
), weights AS (
    SELECT term, CAST(floor(1000 * ln((2 * texts + 2) / (2 * count(*) + 1))) AS BIGINT) AS w FROM postings, totals GROUP BY term, texts
), asked AS (
    SELECT DISTINCT item_id,
           unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9a-z\x{80}-\x{10FFFF}]+')) AS term
    FROM benchmark
), scored AS (
    SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * texts) // terms_in_all)))) AS BIGINT) AS score
    FROM asked JOIN postings USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), totals
    GROUP BY ALL
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""
