"""Removal of long byte strings that occur earlier in the corpus, by merging sorted suffixes.

Sorting every suffix would move many times the corpus. A window (a string of the
length that counts as a repeat) is therefore filed under its anchor, the substring
with the smallest hash in it: equal windows have equal anchors. Consecutive windows
with one anchor form a stretch, a suffix cut off behind its last window. Stretches
whose anchor occurs only once in the corpus hold no repeat and stay where they are.

The others are sorted into runs, front-coded (each entry holds only what differs
from the one before) and exchanged. A loser tree merges the runs; it knows how
long a prefix each entry shares with the last one out and never compares that again. Entries
that share an anchor come out together, and there the first occurrence of each window is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolens.llm.key_exchange import PACKED, narrow_keys, pack_keys, unpack_keys, wide_keys
from telcolens.llm.tables import broadcast_if_small, read_table, saved, shuffle_partitions
from telcolens.llm.words import hash_spans, in_chunks

SPAN = 100
ANCHOR = 32
BLOCK_BYTES = 16_000_000
LOW = np.uint64(2**32 - 1)
RUN = "part int, shared binary, lengths binary, rights binary, tails binary, docs binary, places binary"


def stretches(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For chunks of texts: the first text's position, and for each stretch its text, first and last window, anchor and anchor hash.

    Places are bytes from the start of the text.
    """
    for a, b in in_chunks(texts):
        data = np.frombuffer(b"".join(texts[a:b]), "u1")
        if len(data) < SPAN:
            continue
        offsets = np.cumsum([0, *map(len, texts[a:b])])
        at = np.arange(len(data) - ANCHOR + 1)
        hashes = hash_spans(data, at, at + ANCHOR)
        # The least hash of each window, the leftmost if there are several.
        least, width = (hashes & ~LOW) | at.astype("u8"), 1
        while width * 2 <= SPAN - ANCHOR + 1:
            least, width = np.minimum(least[:-width], least[width:]), width * 2
        rest = SPAN - ANCHOR + 1 - width
        least = np.minimum(least[: len(least) - rest], least[rest:])
        anchors = (least & LOW).astype("i8")
        whole = np.zeros(len(anchors) + 2, bool)
        for s, e in zip(offsets[:-1], offsets[1:]):
            whole[s + 1 : max(s, e - SPAN + 1) + 1] = True
        changed = np.diff(anchors) != 0
        new_text = np.zeros(len(anchors) + 1, bool)
        new_text[offsets[offsets < len(anchors)]] = True
        inside = whole[1:-1]
        first = np.flatnonzero(inside & (np.concatenate([[True], changed]) | ~whole[:-2] | new_text[:-1]))
        last = np.flatnonzero(inside & (np.concatenate([changed, [True]]) | ~whole[2:] | new_text[1:]))
        text = np.searchsorted(offsets, first, "right") - 1
        start = offsets[text]
        yield a, text + a, first - start, last - start, anchors[first] - start, hashes[anchors[first]]


def _utf8(texts: pd.Series) -> list[bytes]:
    return [t.encode() for t in texts]


def _anchor_keys(parts: int):
    """Anchor hashes with the block they lie in; what repeats within a block is sent twice, not more often."""

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            blocks, owner = np.unique(frame["block"].to_numpy("i8"), return_inverse=True)
            keys, owners = [np.zeros(0, "u8")], [np.zeros(0, "i8")]
            for _, text, _, _, _, key in stretches(_utf8(frame["text"])):
                keys.append(key)
                owners.append(owner[text])
            key, of = np.concatenate(keys), np.concatenate(owners)
            order = np.lexsort((of, key))
            key, of = key[order], of[order]
            third = np.zeros(len(key), bool)
            third[2:] = (key[2:] == key[:-2]) & (of[2:] == of[:-2])
            yield pd.DataFrame(pack_keys(key[~third], of[~third], blocks, parts), columns=["part", "keys", "owners", "ids"])

    return send


def _repeated_keys(key: tuple[Any, ...], frame: pd.DataFrame) -> pd.DataFrame:
    """For each block, its keys that occur more than once in the corpus."""
    keys, blocks = unpack_keys(frame[["keys", "owners", "ids"]].itertuples(index=False, name=None))
    same = keys[1:] == keys[:-1]
    again = np.concatenate([[False], same]) | np.concatenate([same, [False]]) if len(keys) else np.zeros(0, bool)
    order = np.flatnonzero(again)[np.argsort(blocks[again], kind="stable")]
    found, first = np.unique(blocks[order], return_index=True)
    parts = np.split(keys[order], first[1:]) if len(found) else []
    return pd.DataFrame({"block": found, "part": key[0], "keys": [narrow_keys(np.unique(p)) for p in parts]})


def shared_prefixes(strings: list[bytes]) -> np.ndarray:
    """How many leading bytes each string shares with the one before."""
    width = max(map(len, strings))
    table = np.frombuffer(b"".join(s.ljust(width, b"\0") for s in strings), "u1").reshape(len(strings), width)
    differs = np.concatenate([table[1:] != table[:-1], np.ones((len(table) - 1, 1), bool)], axis=1).argmax(axis=1)
    size = np.array([len(s) for s in strings])
    return np.concatenate([[0], np.minimum(differs, np.minimum(size[1:], size[:-1]))])


def encode_run(part: int, entries: list[tuple[bytes, int, int, int]]) -> tuple:
    """Sorted (string, right, doc, place) as one front-coded row."""
    strings = [e[0] for e in entries]
    shared = shared_prefixes(strings)
    return (
        part,
        shared.astype("u1").tobytes(),
        np.array([len(s) for s in strings], "u1").tobytes(),
        np.array([e[1] for e in entries], "u1").tobytes(),
        b"".join(s[n:] for s, n in zip(strings, shared)),
        np.array([e[2] for e in entries], "i8").tobytes(),
        np.array([e[3] for e in entries], "u4").tobytes(),
    )


def decode_run(shared: bytes, lengths: bytes, rights: bytes, tails: bytes, docs: bytes, places: bytes) -> Iterator[tuple]:
    """(shared, string, right, doc, place) of each entry."""
    last, at = b"", 0
    for n, length, right, doc, place in zip(
        shared, lengths, rights, np.frombuffer(docs, "i8").tolist(), np.frombuffer(places, "u4").tolist()
    ):
        last = last[:n] + tails[at : at + length - n]
        at += length - n
        yield n, last, right, doc, place


def merge_runs(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs of (shared, string, ...); `shared` then counts the prefix shared with the entry before.

    A loser tree: each inner node holds the run that lost there and the prefix it
    shares with the winner. Of two runs, the one that shares more with the last entry out
    comes first; only when both share as much are bytes compared, from there on.
    """
    size = 1 << max(0, (len(runs) - 1).bit_length())
    ends = [None] * size
    heads = [next(r, None) for r in runs] + ends[len(runs) :]
    shared = [0] * size
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser)"""
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        m, n = shared[a], shared[b]
        if m != n:
            return (a, b) if m > n else (b, a)
        s, t = x[1], y[1]
        if s == t:
            shared[b] = len(s)
            return a, b
        end = min(len(s), len(t))
        while n < end and s[n] == t[n]:
            n += 1
        if s[n:] < t[n:]:
            shared[b] = n
            return a, b
        shared[a] = n
        return b, a

    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner = winners[1] if size > 1 else 0
    while heads[winner] is not None:
        yield shared[winner], *heads[winner][1:]
        heads[winner] = head = next(runs[winner], None)
        shared[winner] = head[0] if head else 0
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def _text(string: bytes, right: int) -> bytes:
    return string[right:][::-1] + string[:right]


def repeats_of_cluster(entries: list[tuple[bytes, int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """(doc, start, end) of the windows that occur earlier, for entries (string, right, doc, place) with one anchor."""
    first: dict[tuple[bytes, int], tuple[int, int]] = {}
    for string, right, doc, place in entries:
        known = first.setdefault((string, right), (doc, place))
        if known != (doc, place):
            first[string, right], (doc, place) = min(known, (doc, place)), max(known, (doc, place))
            yield doc, place, place + len(string)
    if len(first) < 2:
        return
    seen: set[bytes] = set()
    for (string, right), (doc, place) in sorted(first.items(), key=lambda x: x[1]):
        text, start = _text(string, right), None
        for i in range(len(text) - SPAN + 1):
            window = text[i : i + SPAN]
            if window in seen:
                start = i if start is None else start
            else:
                seen.add(window)
                if start is not None:
                    yield doc, place + start, place + i - 1 + SPAN
                    start = None
        if start is not None:
            yield doc, place + start, place + len(text)


def _runs(parts: int):
    """A block's texts and repeated keys to sorted runs; what the block itself holds earlier is settled here."""

    def sort(_: tuple[Any, ...], frame: pd.DataFrame, repeated: pd.DataFrame) -> pd.DataFrame:
        columns = [c.split()[0] for c in RUN.split(", ")]
        if not len(frame) or not len(repeated):
            return pd.DataFrame(columns=columns)
        wanted = np.unique(np.concatenate([wide_keys(k) + (np.uint64(p) << np.uint64(48)) for p, k in zip(repeated["part"], repeated["keys"])]))
        frame = frame.sort_values("doc_id")
        texts, docs = _utf8(frame["text"]), frame["doc_id"].tolist()
        first: dict[tuple[bytes, int], tuple[int, int, int]] = {}
        cuts = []
        for _, text, start, last, anchor, key in stretches(texts):
            part = (key >> np.uint64(48)) % np.uint64(parts)
            again = np.isin((key & np.uint64(2**48 - 1)) + (part << np.uint64(48)), wanted)
            for t, s, e, a, p in zip(*(x[again].tolist() for x in (text, start, last + SPAN, anchor, part))):
                data = texts[t]
                string = data[a:e] + data[s:a][::-1]
                if first.setdefault((string, e - a), (p, docs[t], s)) != (p, docs[t], s):
                    cuts.append((docs[t], s, e))
        runs: dict[int, list] = {}
        for (string, right), (p, doc, place) in first.items():
            runs.setdefault(p, []).append((string, right, doc, place))
        rows = [encode_run(p, sorted(entries)) for p, entries in runs.items()]
        if cuts:
            rows.append((None, None, None, None, None, join_cuts(np.array(cuts, "i8")).tobytes(), None))
        return pd.DataFrame(rows, columns=columns).astype({"part": "Int32"})

    return sort


def join_cuts(cuts: np.ndarray) -> np.ndarray:
    """Rows (doc, start, end) with overlapping and touching ranges of a document joined."""
    if not len(cuts):
        return cuts.reshape(-1, 3)
    cuts = cuts[np.lexsort((cuts[:, 1], cuts[:, 0]))]
    doc = np.cumsum(np.diff(cuts[:, 0], prepend=cuts[0, 0]) != 0) << 33
    reach = np.maximum.accumulate(cuts[:, 2] + doc)
    new = np.concatenate([[True], cuts[1:, 1] + doc[1:] > reach[:-1]])
    new |= np.diff(doc, prepend=-1) != 0
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(cuts)) - 1
    return np.stack([cuts[first, 0], cuts[first, 1], reach[last] - doc[last]], axis=1)


def _merge(_: tuple[Any, ...], frame: pd.DataFrame) -> pd.DataFrame:
    runs = [decode_run(*r) for r in frame.drop(columns="part").itertuples(index=False, name=None)]
    cuts, cluster = [], []
    for shared, *entry in merge_runs(runs):
        if shared < ANCHOR and cluster:
            if len(cluster) > 1:
                cuts += repeats_of_cluster(cluster)
            cluster = []
        cluster.append(tuple(entry))
    if len(cluster) > 1:
        cuts += repeats_of_cluster(cluster)
    return pd.DataFrame({"cuts": [join_cuts(np.array(cuts, "i8")).tobytes()]})


def _by_document(parts: int):
    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for raw in frame["cuts"]:
                cuts = np.frombuffer(raw, "i8").reshape(-1, 3)
                part = cuts[:, 0] % parts
                order = np.argsort(part, kind="stable")
                found, first = np.unique(part[order], return_index=True)
                if len(found):
                    yield pd.DataFrame({"part": found, "cuts": [c.tobytes() for c in np.split(cuts[order], first[1:])]})

    return deal


def _ranges(_: tuple[Any, ...], frame: pd.DataFrame) -> pd.DataFrame:
    cuts = join_cuts(np.concatenate([np.frombuffer(c, "i8").reshape(-1, 3) for c in frame["cuts"]]))
    docs, first = np.unique(cuts[:, 0], return_index=True)
    return pd.DataFrame({"doc_id": docs, "ranges": [c[:, 1:].tobytes() for c in np.split(cuts, first[1:])]})


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """(doc_id, ranges): the bytes of each text that lie in a string of SPAN bytes that also starts earlier.

    `texts` has a unique long doc_id and text. Earlier means in a document with a smaller doc_id, or further
    left in the same one. `ranges` packs start and end of each range as 64-bit numbers.
    """
    parts = 2 * shuffle_partitions(texts.sparkSession)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    long = texts.where(F.octet_length("text") >= SPAN).select(
        "doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(max(parts, size // BLOCK_BYTES))).alias("block")
    )
    repeated = long.mapInPandas(_anchor_keys(parts), PACKED).groupBy("part").applyInPandas(_repeated_keys, "block long, part int, keys binary")
    runs = saved(long.groupBy("block").cogroup(repeated.groupBy("block")).applyInPandas(_runs(parts), RUN), "suffix-runs")
    merged = runs.where("part IS NOT NULL").groupBy("part").applyInPandas(_merge, "cuts binary")
    cuts = merged.union(runs.where("part IS NULL").select("docs"))
    return cuts.mapInPandas(_by_document(parts), "part long, cuts binary").groupBy("part").applyInPandas(_ranges, "doc_id long, ranges binary")


def _keep(text: str | None, ranges: bytes | None) -> tuple[int, int, int, bytes]:
    data = text.encode() if isinstance(text, str) else b""
    pairs = np.frombuffer(ranges or b"", "i8").reshape(-1, 2).tolist()
    kept, at = [], 0
    for start, end in pairs:
        kept.append(data[at:start])
        at = end
    rest = b"".join([*kept, data[at:]])
    return len(data), len(data) - len(rest), len(pairs), rest


def remove_repeated_spans(documents: DataFrame) -> DataFrame:
    """What is left of each text without the strings of 100 bytes that occur earlier in the corpus.

    Returns doc_id, n_bytes, n_removed, n_spans (removed ranges that do not
    touch) and kept (the remaining UTF-8 bytes; a cut may fall inside a character).
    Repeats are judged on the input and never cross documents. A null text is
    empty. Rows whose doc_id is null or not unique are neither compared nor cut. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    unclear = broadcast_if_small(texts.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id"))
    clear = texts.where("doc_id IS NOT NULL").join(unclear, "doc_id", "left_anti")
    found = broadcast_if_small(repeated_ranges(clear))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [_keep(t, r) for t, r in zip(frame["text"], frame["ranges"])]
            yield pd.concat([frame[["doc_id"]], pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"], index=frame.index)], axis=1)

    return texts.join(found, "doc_id", "left").mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document is repeated, and the digest of what is left."""
    left = remove_repeated_spans(read_table(spark, source_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
