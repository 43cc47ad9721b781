"""Near copies by Jaccard similarity of word shingles: a parity-sketch join.

Two sets with similarity t or more differ in few elements compared with their
sizes. Each document deals its shingles into more blocks than the greatest
difference d its size allows, so near copies agree in at least one whole block. A
block is known by the parity (XOR) of its shingles' hashes, and documents with an
equal block in the same size band become a family. Block counts depend on
the band alone; a document takes part in its own band and the one below.

The blocks in which near copies agree may all be empty, but only if neither has more than d
filled ones. Such documents also meet by their d + 1 smallest shingles, of which
near copies share at least one.

With a lower similarity blocks hold few shingles, and unrelated texts with a common
passage often agree in one. So the documents that can't have a near copy are left out
before: those in which too few shingles occur in any other document.

Inside a family, each set is folded into a parity sketch: every shingle flips
one bit. The Hamming distance of two sketches is at most the number of elements
in which the sets differ, so pairs with a greater distance than the similarity
allows are dropped, and the rest is settled on the sets themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from telcolens.llm.graph import connected_components, smallest_connected
from telcolens.llm.key_exchange import PACKED, pack_keys, unpack_keys
from telcolens.llm.tables import broadcast_if_small, hand_over_few_texts, read_table, releasing, saved, shuffle_partitions
from telcolens.llm.words import mix, shingle_sets

# From this similarity on a block holds about ten shingles, and unrelated texts seldom agree in one.
LONG_BLOCKS_PERCENT = 90
FAMILY_CHUNK = 1000
SKETCH_CHUNK = 4000


def _utf8(texts: pd.Series) -> list[bytes]:
    return [t.encode() if isinstance(t, str) else b"" for t in texts]


def band_blocks(size: int, percent: int) -> list[tuple[int, int, int]]:
    """(band, greatest difference, number of blocks) for the bands in which a set of `size` elements takes part.

    Bands grow by 100 / percent, so similar sets lie in one band or in two
    neighbouring ones. Band b holds the sets of bands b and b + 1 and allows for
    the greatest difference between two similar sets of which one lies in band b.
    Beyond one block more than that, there are as many as are likely to stay empty.
    """
    ratio = 100 / percent
    own = math.floor(math.log(size) / math.log(ratio) + 1e-9)
    bands = []
    for band in (own - 1, own):
        most = (ratio - 1) * ratio ** (band + 1)
        difference = math.floor(most + 1e-6)
        empty = (difference + 1) * math.exp(-ratio ** (band + 1) / (difference + 1))
        bands.append((band, difference, difference + 1 + round(empty + 2 * math.sqrt(empty))))
    return bands


def block_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """64-bit keys of a sorted set in both of its bands, at least one of which each similar set has too."""
    keys = []
    for band, difference, blocks in band_blocks(len(shingles), percent):
        parity = np.zeros(blocks, "u8")
        block = (shingles >> np.uint64(32)) % np.uint64(blocks)
        np.bitwise_xor.at(parity, block.astype("i8"), mix(shingles))
        filled = np.flatnonzero(np.bincount(block.astype("i8"), minlength=blocks))
        keys.append(mix(parity[filled] + np.uint64((band + 2) * 2**40) + filled.astype("u8")))
        # Two similar sets also differ by no more than their own sizes allow.
        if len(filled) <= min(difference, (100 - percent) * len(shingles) // percent):
            keys.append(mix(shingles[: difference + 1] + np.uint64((band + 2) * 2**40 + 2**39)))
    return np.concatenate(keys)


def _signatures(words: int, percent: int, parts: int):
    """Each batch of documents to one row of packed keys for each part.

    Equal sets of a batch are linked here; only the first of them sends keys.
    """

    @releasing
    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in frames:
            for at in range(0, len(batch), 2**16):
                frame = batch.iloc[at : at + 2**16]
                ids = frame["doc_id"].to_numpy("int64")
                first: dict[bytes, int] = {}
                keys, owners, copies = [np.zeros(0, "u8")], [np.zeros(0, "u2")], []
                for i, s in enumerate(shingle_sets(_utf8(frame["text"]), words)):
                    if not len(s):
                        continue
                    same = first.setdefault(s.tobytes() if len(s) < 3 else np.array([len(s), s.sum(), mix(s).sum()], "u8").tobytes(), i)
                    if same != i:
                        copies.append((ids[i], ids[same]))
                        continue
                    keys.append(block_keys(s, percent))
                    owners.append(np.full(len(keys[-1]), i, "u2"))
                rows = pack_keys(np.concatenate(keys), np.concatenate(owners), ids, parts)
                if copies:
                    rows.append((int(ids[0]) % parts, None, None, np.array(copies, "i8").tobytes()))
                yield pd.DataFrame(rows, columns=["part", "keys", "owners", "ids"])

    return sign


def _all_shingles(words: int, percent: int, parts: int):
    """Each batch of documents to one row of packed shingles for each part, and one with the number that a near copy has to share."""

    @releasing
    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in frames:
            for at in range(0, len(batch), 2**16):
                frame = batch.iloc[at : at + 2**16]
                ids = frame["doc_id"].to_numpy("int64")
                sets = list(shingle_sets(_utf8(frame["text"]), words))
                sizes = np.array([len(s) for s in sets])
                rows = pack_keys(np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes).astype("u2"), ids, parts)
                needed = np.maximum(1, -(-percent * sizes // 100))
                rows.append((int(ids[0]) % parts, None, needed.astype("i4").tobytes(), ids.tobytes()))
                yield pd.DataFrame(rows, columns=["part", "keys", "owners", "ids"])

    return send


def _count_shared(parts: int):
    """For each document, how many of this part's shingles it shares with others; needed numbers are passed on as negative ones."""

    def count(_: tuple[Any, ...], frame: pd.DataFrame) -> pd.DataFrame:
        needs = frame["keys"].isna()
        key, owner = unpack_keys(frame.loc[~needs, ["keys", "owners", "ids"]].itertuples(index=False, name=None))
        same = np.concatenate([[False], key[1:] == key[:-1], [False]])
        shared, times = np.unique(owner[(same[1:] | same[:-1])[: len(key)]], return_counts=True)
        ids = np.concatenate([shared, *(np.frombuffer(i, "i8") for i in frame["ids"][needs])])
        counts = np.concatenate([times, *(-np.frombuffer(n, "i4") for n in frame["owners"][needs])]).astype("i4")
        part = (mix(ids.view("u8")) % np.uint64(parts)).astype("i4")
        order = np.argsort(part, kind="stable")
        present, first = np.unique(part[order], return_index=True)
        pieces = np.split(order, first)[1:]
        return pd.DataFrame({"part": present, "ids": [ids[p].tobytes() for p in pieces], "counts": [counts[p].tobytes() for p in pieces]})

    return count


def _sharing_enough(_: tuple[Any, ...], frame: pd.DataFrame) -> pd.DataFrame:
    ids, place = np.unique(np.frombuffer(b"".join(frame["ids"]), "i8"), return_inverse=True)
    counts = np.frombuffer(b"".join(frame["counts"]), "i4")
    shared = np.bincount(place, np.maximum(counts, 0), len(ids))
    # Of rows with the same doc_id, the one that needs least decides.
    needed = np.full(len(ids), np.inf)
    np.minimum.at(needed, place[counts < 0], -counts[counts < 0])
    return pd.DataFrame({"doc_id": ids[shared >= needed]})


def possible_copies(texts: DataFrame, words: int, percent: int, parts: int) -> DataFrame:
    """doc_id of all documents of which at least `percent` % of the shingles occur in other documents too.

    A near copy shares that many with one document alone, so none is missed.
    """
    return (
        texts.mapInPandas(_all_shingles(words, percent, parts), PACKED)
        .groupBy("part")
        .applyInPandas(_count_shared(parts), "part int, ids binary, counts binary")
        .groupBy("part")
        .applyInPandas(_sharing_enough, "doc_id long")
    )


def _meet(_: tuple[Any, ...], frame: pd.DataFrame) -> pd.DataFrame:
    """Links each document to the smallest one that shared keys connect it to within this part."""
    copies = frame["keys"].isna()
    links = [np.frombuffer(pairs, "i8").reshape(-1, 2) for pairs in frame["ids"][copies]]
    key, owner = unpack_keys(frame.loc[~copies, ["keys", "owners", "ids"]].itertuples(index=False, name=None))
    new = np.concatenate([[True], key[1:] != key[:-1]])[: len(key)]
    leader = owner[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(key) else owner
    met = leader != owner
    links.append(np.stack([owner[met], leader[met]], axis=1))
    return pd.DataFrame(smallest_connected(np.concatenate(links)), columns=["a", "b"])


def parity_sketches(sets: list[np.ndarray], bits: int) -> np.ndarray:
    """One row of `bits` parity bits for each set, as 64-bit words."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    bit = np.concatenate(sets) % np.uint64(bits)
    sketches = np.zeros(len(sets) * bits // 64, "u8")
    np.bitwise_xor.at(sketches, owner * (bits // 64) + (bit >> np.uint64(6)).astype("i8"), np.uint64(1) << (bit & np.uint64(63)))
    return sketches.reshape(len(sets), -1)


def sketch_bits(size: int) -> int:
    """A power of two, at least as many bits as elements."""
    return max(64, 1 << (size - 1).bit_length())


def folded(sketches: list[np.ndarray]) -> np.ndarray:
    """Sketches cut to the shortest one's length: the XOR of a sketch's halves is the sketch with half the bits."""
    width = min(map(len, sketches))
    return np.stack([np.bitwise_xor.reduce(s.reshape(-1, width), axis=0) for s in sketches])


def similar_groups(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> np.ndarray:
    """For each set, the position of the first set of its group; sets with similarity >= percent / 100 share a group.

    With `side`, only sets of different sides are compared.
    """
    size = np.array([len(s) for s in sets])
    group = np.arange(len(sets))
    # Two similar sets differ in at most this share of the sum of their sizes.
    share = (100 - percent) / (100 + percent)
    bits = 64 * 2 ** max(0, math.ceil(math.log2(max(1, 4 * share * np.median(size) * 2 / 64))))
    sketches = parity_sketches(sets, min(bits, 2**14))
    for i in range(len(sets)):
        others = np.arange(i + 1, len(sets))
        fits = (group[others] != group[i]) & (100 * np.minimum(size[others], size[i]) >= percent * np.maximum(size[others], size[i]))
        others = others[fits & (side[others] != side[i])] if side is not None else others[fits]
        if not len(others):
            continue
        distance = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1, dtype="i8")
        for j in others[distance <= share * (size[others] + size[i]) + 1e-6]:
            if group[j] == group[i]:
                continue
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * both >= percent * (size[i] + size[j] - both):
                low, high = sorted((group[i], group[j]))
                group[group == high] = low
    return group


def _settle(percent: int):
    def settle(_: tuple[Any, ...], frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("doc_id")
        ids = frame["doc_id"].to_numpy("int64")
        side = frame["side"].to_numpy() if frame["side"].nunique() > 1 else None
        group = similar_groups([np.frombuffer(s, "u8") for s in frame["shingles"]], percent, side)
        linked = group != np.arange(len(group))
        return pd.DataFrame({"a": ids[linked], "b": ids[group[linked]]})

    return settle


def _close(percent: int):
    """Links documents whose sketches are no farther apart than similar sets can be."""
    share = (100 - percent) / (100 + percent)

    def close(_: tuple[Any, ...], frame: pd.DataFrame) -> pd.DataFrame:
        ids, size, side = (frame[c].to_numpy("int64") for c in ("doc_id", "size", "side"))
        mixed = len(np.unique(side)) > 1
        sketches = folded([np.frombuffer(s, "u8") for s in frame["sketch"]])
        group = np.arange(len(ids))
        for i in range(len(ids) - 1):
            others = np.flatnonzero(group[i + 1 :] != group[i]) + i + 1
            if mixed:
                others = others[side[others] != side[i]]
            distance = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1, dtype="i8")
            near = np.unique(group[others[distance <= share * (size[others] + size[i]) + 1e-6]])
            if len(near):
                group[np.isin(group, near)] = group[i]
        linked = group != np.arange(len(group))
        return pd.DataFrame({"a": ids[linked], "b": ids[group[linked]]})

    return close


def in_chunk_pairs(rows: DataFrame, group: list[str], chunk: int) -> GroupedData:
    """`rows` by group, a group with more than `chunk` rows by each pair of its chunks; single rows are left out."""
    chunks = rows.groupBy(*group).count().where("count > 1").select(*group, F.ceil(F.col("count") / chunk).alias("chunks"))
    dealt = rows.join(chunks, group).withColumn("side", F.pmod(F.xxhash64("doc_id"), F.col("chunks")))
    return (
        dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
        .withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")})
        .drop("other", "chunks")
        .groupBy(*group, "low", "high")
    )


def near_copy_components(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Size of the shingle set and component of every document.

    Two documents are linked when 100 * |A and B| >= percent * |A or B| for
    their sets of distinct `words`-word shingles (A-Z lower-cased, words split at
    ASCII white space). Returns doc_id, n_shingles and component_id, the smallest
    doc_id reachable over links. A text with fewer words has one shingle, its
    whole sequence; null, empty and blank texts have none and are linked with
    nothing. Rows with the same doc_id count as one document when components are
    formed; a row without a doc_id has no component. Other columns are ignored.
    """
    spark = documents.sparkSession
    hand_over_few_texts(spark)
    parts = 2 * shuffle_partitions(spark)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    compared = texts.where("doc_id IS NOT NULL AND text IS NOT NULL")
    if percent < LONG_BLOCKS_PERCENT:
        compared = compared.join(broadcast_if_small(possible_copies(compared, words, percent, parts)), "doc_id", "left_semi")
    met = (
        compared.mapInPandas(_signatures(words, percent, parts), PACKED)
        .groupBy("part")
        .applyInPandas(_meet, "a long, b long")
    )
    found = connected_components(met)
    families = found.union(found.select("component", "component").distinct()).toDF("doc_id", "family")

    @releasing
    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = list(shingle_sets(_utf8(frame["text"]), words))
            wanted = [len(s) > 0 and known for s, known in zip(sets, frame["family"].notna())]
            yield frame[["doc_id", "family"]].assign(
                n_shingles=[len(s) for s in sets],
                shingles=[s.tobytes() if w else None for s, w in zip(sets, wanted)],
                sketch=[parity_sketches([s], sketch_bits(len(s))).tobytes() if w else None for s, w in zip(sets, wanted)],
            )

    sets = saved(
        texts.join(broadcast_if_small(families), "doc_id", "left").mapInPandas(
            measure, "doc_id long, family long, n_shingles long, shingles binary, sketch binary"
        ),
        "shingle-sets",
    )
    # Equal sets meet by their hash first, so that a family holds different texts only.
    members = sets.where("shingles IS NOT NULL").select("doc_id", "family", "n_shingles", "sketch", F.sha2("shingles", 256).alias("content"))
    first = saved(
        members.groupBy("family", "content").agg(F.min("doc_id").alias("first"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch")),
        "different-sets",
    )
    copies = members.join(first.select("family", "content", "first"), ["family", "content"]).where("doc_id != first").select("doc_id", "first")
    # A shared passage can tie documents to a family that are far apart: sketches in pairs of size bands sort these out.
    band = F.floor(F.log("size") / math.log(100 / percent) + 1e-9)
    banded = first.select("family", F.col("first").alias("doc_id"), "size", "sketch", F.explode(F.array(band - 1, band)).alias("band"))
    close = in_chunk_pairs(banded, ["family", "band"], SKETCH_CHUNK).applyInPandas(_close(percent), "a long, b long")
    found = connected_components(close)
    tight = found.union(found.select("component", "component").distinct()).toDF("doc_id", "family")
    alike = in_chunk_pairs(
        tight.join(sets.select("doc_id", "shingles").where("shingles IS NOT NULL"), "doc_id"), ["family"], FAMILY_CHUNK
    ).applyInPandas(_settle(percent), "a long, b long")
    components = connected_components(alike.union(copies))
    return sets.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-copy components of all documents: three-word shingles, similarity 0.9."""
    return near_copy_components(read_table(spark, source_dir, "documents"), words=3, percent=90)


def drop_near_copies(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """`documents` with only the smallest doc_id of each component of near copies.

    Of rows with the same doc_id one stays. Documents without a doc_id or without words all stay.
    """
    components = near_copy_components(documents, words, percent)
    others = broadcast_if_small(components.where("component_id != doc_id").select("doc_id").distinct())
    repeated = broadcast_if_small(
        documents.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    kept = documents.join(others, "doc_id", "left_anti").select(documents.columns)
    once = kept.join(repeated, "doc_id", "left_anti").select(documents.columns)
    return once.union(kept.join(repeated, "doc_id", "left_semi").select(documents.columns).dropDuplicates(["doc_id"]))
