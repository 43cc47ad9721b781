"""Documents packed into fixed-length token sequences by bin completion.

How well sequences can be filled depends only on how many pieces there are of
each length, and there are no more lengths than a sequence has tokens. That
histogram is planned on the driver by branch and bound; the plan says which
lengths share a sequence and how often. The pieces, numbered within their
length, then look up their places in parallel.
"""

from __future__ import annotations

import gc
import os
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolens.llm.tables import hand_over_few_texts, read_table, releasing, saved
from telcolens.llm.tokens import WordEncoder
from telcolens.operators.ranking import global_row_numbers

SEQUENCE_TOKENS = 2048
SEARCH_NODES = 2_000
CHARS_AT_ONCE = 2_000_000
Filling = list[tuple[int, list[tuple[int, int]]]]  # (how many sequences, [(length, pieces of it in each)])


def best_fit(counts: dict[int, int], capacity: int) -> Filling:
    """Best-fit decreasing on a histogram: equal sequences are filled together."""
    by_room: dict[int, list[list]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left and (room := min((r for r, g in by_room.items() if g and r >= length), default=None)) is not None:
            group = by_room[room][-1]
            each = min(room // length, max(1, left // group[0]))
            taken = min(group[0], left // each)
            group[0] -= taken
            if not group[0]:
                by_room[room].pop()
            by_room[room - each * length].append([taken, group[1] + ((length, each),)])
            left -= taken * each
        each = capacity // length
        if left >= each:
            by_room[capacity - each * length].append([left // each, ((length, each),)])
        if left % each:
            by_room[capacity - (left % each) * length].append([1, ((length, left % each),)])
    return [(n, list(content)) for groups in by_room.values() for n, content in groups]


def _reachable(counts: dict[int, int], lengths: list[int], room: int) -> list[int]:
    """For each position in `lengths` (falling): the sums up to `room` that it and those after it can make, as bits."""
    mask, sums, out = (1 << (room + 1)) - 1, 1, [1]
    for length in reversed(lengths):
        left, step = min(counts[length], room // length), 1
        while left:
            take = min(step, left)
            sums |= (sums << (take * length)) & mask
            left, step = left - take, step * 2
        out.append(sums)
    return out[::-1]


def _dominated(content: list[tuple[int, int]], left: dict[int, int], unused: int) -> bool:
    """Could one piece that is left take the place of smaller pieces of this content?

    Whatever the smaller ones are needed for later, the larger one would have to go there, so the exchange never costs a sequence.
    """
    taken = dict(content)
    sums, smaller = 1, sorted(content)
    at = 0
    for length in sorted(n for n, c in left.items() if c > taken.get(n, 0)):
        while at < len(smaller) and smaller[at][0] < length:
            for _ in range(smaller[at][1]):
                sums |= sums << smaller[at][0]
            at += 1
        lowest = max(1, length - unused)
        if sums >> lowest & ((1 << (length - lowest + 1)) - 1):
            return True
    return False


def fillings(counts: dict[int, int], room: int, waste: int) -> Iterator[tuple[int, list[tuple[int, int]] | None]]:
    """(waste, content) for all undominated contents that leave at most `waste` of `room`, fullest and largest pieces first.

    A dominated content comes as None, so that the caller can count and end a long search.
    """
    lengths = sorted((n for n, c in counts.items() if c and n <= room), reverse=True)
    sums = _reachable(counts, lengths, room)
    for unused in range(min(waste, room) + 1):
        open_parts = [(0, room - unused, ())] if sums[0] >> (room - unused) & 1 else []
        while open_parts:
            i, total, content = open_parts.pop()
            if not total:
                yield unused, None if _dominated(list(content), counts, unused) else list(content)
                continue
            while lengths[i] > total:
                i += 1
            for taken in range(min(counts[lengths[i]], total // lengths[i]) + 1):
                rest = total - taken * lengths[i]
                if sums[i + 1] >> rest & 1:
                    open_parts.append((i + 1, rest, (*content, (lengths[i], taken)) if taken else content))


@dataclass
class _Branch:
    """Fillings around the largest piece left, of which some have been tried."""

    largest: int
    depth: int
    tried: int = 0
    options: Iterator | None = None

    def next_filling(self, left: dict[int, int], capacity: int, spare: int) -> tuple[int, list[tuple[int, int]] | None]:
        """`left` has to be as it was when the branch began."""
        if self.options is None:
            others = {**left, self.largest: left[self.largest] - 1}
            self.options = islice(fillings(others, capacity - self.largest, capacity), self.tried, None)
        self.tried += 1
        return next(self.options, (spare + 1, None))


def plan_sequences(counts: dict[int, int], capacity: int, nodes: int = SEARCH_NODES) -> Filling:
    """As few sequences of `capacity` as the search finds for `counts` pieces of each length.

    Best-fit decreasing gives the first solution. Then sequences are completed
    around the largest piece left, fullest filling first; a filling is used as often as
    the pieces allow. A branch is given up when its unused space shows that it cannot beat
    the best solution so far. Finding the fewest sequences takes exponential time at
    worst, so after `nodes` steps the best solution stands.
    """
    counts = {n: c for n, c in counts.items() if c}
    total = sum(n * c for n, c in counts.items())
    fewest = -(-total // capacity)
    best = best_fit(counts, capacity)
    best_size = sum(n for n, _ in best)
    left, path, used, wasted = dict(counts), [], 0, 0
    branches: list[_Branch] = []
    while nodes > 0 and best_size > fewest:
        nodes -= 1
        spare = (best_size - 1) * capacity - total - wasted
        largest = max((n for n, c in left.items() if c), default=None)
        if largest is None:
            if used < best_size:
                best, best_size = list(path), used
        elif spare >= 0:
            if branches:
                branches[-1].options = None  # Thousands of half-used searches would fill the memory; it is begun anew when needed.
            branches.append(_Branch(largest, len(path)))
        while branches:
            branch = branches[-1]
            largest = branch.largest
            while len(path) > branch.depth:
                n, content = path.pop()
                used -= n
                wasted -= n * (capacity - sum(a * b for a, b in content))
                for a, b in content:
                    left[a] += n * b
            spare = (best_size - 1) * capacity - total - wasted
            unused, content = branch.next_filling(left, capacity, spare)
            if unused > spare or nodes <= 0:
                branches.pop()
                continue
            if content is None:
                nodes -= 1
                continue
            merged = defaultdict(int, content)
            merged[largest] += 1
            n = min(left[a] // b for a, b in merged.items())
            n = min(n, spare // unused) if unused else n
            path.append((n, sorted(merged.items(), reverse=True)))
            used, wasted = used + n, wasted + n * unused
            for a, b in merged.items():
                left[a] -= n * b
            break
        else:
            break
    return best


def _pieces(definition: str, capacity: int):
    def rows(frame: pd.DataFrame, encode: Callable[[list[str]], list[bytes]]) -> pd.DataFrame:
        texts = frame["text"].fillna("").to_numpy()
        ends = np.cumsum([len(t) for t in texts]) // CHARS_AT_ONCE
        found = []
        for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends)) + 1):
            for i, ids in zip(part, encode(list(texts[part]))):
                ids += b"\0\0\0\0"
                for at in range(0, len(ids), capacity * 4):
                    piece = ids[at : at + capacity * 4]
                    found.append((i, at // (capacity * 4), at // 4, len(piece) // 4, zlib.crc32(piece)))
        out = pd.DataFrame(found, columns=["i", "piece", "start", "length", "ids_crc32"])
        at = out.pop("i").to_numpy("int64")
        out.insert(0, "doc_id", frame["doc_id"].to_numpy()[at])
        out.insert(0, "row", frame["row"].to_numpy()[at])
        return out

    @releasing
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = WordEncoder(definition).encode
        for frame in frames:
            # Looking for cycles among millions of words, which have none, takes a fifth of the time.
            gc.disable()
            try:
                out = rows(frame, encode)
            finally:
                gc.enable()
            yield out

    return cut


def _places(plan: Filling):
    """Lookup from (length, number within the length) to sequence and offset."""
    taken: dict[int, int] = defaultdict(int)
    runs, sequence = [], 0
    for n, content in plan:
        offset = 0
        for length, each in content:
            runs.append((length << 40 | taken[length], each, sequence, offset))
            taken[length] += n * each
            offset += length * each
        sequence += n
    table = np.array(sorted(runs), "int64").reshape(-1, 4)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if not len(frame):
                continue
            key = frame["length"].to_numpy("int64") << 40 | frame.pop("number").to_numpy("int64")
            start, each, sequence, offset = table[np.searchsorted(table[:, 0], key, "right") - 1].T
            yield frame.assign(
                sequence_id=sequence + (key - start) // each, offset=offset + (key - start) % each * frame["length"].to_numpy("int64")
            )

    return place


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Sequence and offset of every piece of every document.

    A document is its ids and a closing id 0; one with more than `capacity`
    ids is cut into pieces of that length, the last of which may be shorter. Returns
    doc_id, piece (from 0), start (ids of the document before it), length,
    ids_crc32 (of the ids as little-endian unsigned 32-bit numbers),
    sequence_id and offset; pieces of a sequence follow without gaps. A null
    or empty text is the closing id alone. Repeated rows are packed each; other
    columns are ignored; no documents give no pieces.
    """
    hand_over_few_texts(documents.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    rows = documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    pieces = saved(
        rows.mapInPandas(
            _pieces(definition, capacity),
            f"row long, doc_id {kind}, piece int, start long, length long, ids_crc32 long",
        ),
        "token-pieces",
    )
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity)
    numbered, _ = global_row_numbers(pieces, {"_n": [F.col("length").asc(), F.col("row").asc(), F.col("piece").asc()]})
    before, passed = [], 0
    for length in range(capacity + 1):
        before.append(passed)
        passed += counts.get(length, 0)
    first = F.element_at(F.lit(before), F.col("length").cast("int") + 1)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    placed = numbered.select(*columns, (F.col("_n") - 1 - first).alias("number"))
    return placed.mapInPandas(
        _places(plan),
        f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, source_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
