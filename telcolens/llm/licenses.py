"""Licence notices in texts, found through a positional index of their rarest words.

Each notice has key phrases that must stand in full; other words may differ. Of
the key phrases' words, the two that the fewest documents hold go into the index
with their positions in the notice. A text looks up which of these rare words it
has. For a notice with both, the word positions in the text, moved back by the
positions in the notice, are intersected: what remains are the places where both
stand at the right distance. There the key phrases are verified, and the share
of the notice's words in their place gives the score.

All of it is column expressions inside one row, so no text is ever shuffled, and
a source full of licences is no heavier for one task than for another.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolens.llm.tables import read_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Runs of digits, a-z and all characters outside ASCII, in lower-cased text.
WORD = r"[0-9a-z\x{80}-\x{10FFFF}]++"
LEAST_SHARE = 0.7


class Notice(NamedTuple):
    """A licence notice in lower-case words, and its phrases that must stand in full (all of it when none is named)."""

    label: str
    text: str
    keys: tuple[str, ...] = ()


PHRASES = [
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
]
NOTICES = [
    Notice("agpl-3", "under the terms of the gnu affero general public license version 3", ("affero general public license version 3",)),
    Notice("apache-2", "you may not use this file except in compliance with the license", ("except in compliance with the license",)),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           ("redistribution and use in source and binary forms",)),
    Notice("cc-by", "licensed under cc by 4 0", ("cc by 4",)),
    Notice("cc-by-nc", "under a creative commons attribution noncommercial 4 0 international license", ("creative commons attribution noncommercial 4",)),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    Notice("gpl-2", "under the terms of the gnu general public license version 2", ("gnu general public license version 2",)),
    Notice("gpl-3", "licensed under the gnu general public license version 3", ("gnu general public license version 3",)),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
           ("permission to use copy modify", "with or without fee")),
    Notice("lgpl-3", "under the terms of the gnu lesser general public license version 3", ("lesser general public license version 3",)),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", ("granted free of charge to any person",)),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", ("mozilla public license v 2",)),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
]


def text_words(text: Column) -> Column:
    """All words of a text, A-Z lower-cased; null has none."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower()), F.lit(WORD), F.lit(0))


def key_places(notice: Notice) -> list[int]:
    """Positions in the notice whose words must be in place."""
    words = notice.text.split()
    places: set[int] = set()
    for key in (k.split() for k in notice.keys or (notice.text,)):
        start = next((i for i in range(len(words)) if words[i : i + len(key)] == key), None)
        if start is None:
            raise ValueError(f"{' '.join(key)!r} is no part of the notice {notice.text!r}")
        places |= set(range(start, start + len(key)))
    return sorted(places)


def rarities(words: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of each notice word over all texts; `words` has one array of words for each text."""
    held = words.select(F.explode(F.array_intersect("words", F.lit(vocabulary))).alias("word")).groupBy("word").count()
    counts = {r["word"]: r["count"] for r in held.collect()}  # at most one row for each notice word
    return {w: -math.log(1 + counts.get(w, 0)) for w in vocabulary}


def positional_index(notices: list[Notice], rarity: dict[str, float]) -> Column:
    """The notices as one array, each with its two rarest key words and where they stand in it."""
    entries = []
    for notice in notices:
        words, keys = notice.text.split(), key_places(notice)
        ranked = sorted(keys, key=lambda i: (-rarity[words[i]], i))
        first = ranked[0]
        second = next((i for i in ranked if words[i] != words[first]), ranked[-1])
        entries.append(
            F.struct(
                F.lit(notice.label).alias("label"), F.lit(notice.text).alias("notice"), F.lit(words).alias("words"), F.lit(keys).alias("keys"),
                F.lit(words[first]).alias("rare"), F.lit(first).alias("rare_at"),
                F.lit(words[second]).alias("next"), F.lit(second).alias("next_at"),
            )
        )
    return F.array(*entries)


def _starts(words: Column, word: Column, at: Column) -> Column:
    """Where a notice would begin for each place of one of its words."""
    places = F.transform(words, lambda w, i: F.when(w == word, i - at))
    return F.array_compact(places)


def _matches(words: Column, notice: Column, least_share: float) -> Column:
    def in_place(start: Column) -> Callable[[Column], Column]:
        return lambda i: F.coalesce(F.get(words, start + i) == F.get(notice["words"], i), F.lit(False))

    starts = F.array_intersect(_starts(words, notice["rare"], notice["rare_at"]), _starts(words, notice["next"], notice["next_at"]))
    length = F.size(notice["words"])
    scored = F.transform(
        F.filter(starts, lambda s: F.forall(notice["keys"], in_place(s))),
        lambda s: F.struct(
            notice["label"].alias("label"), notice["notice"].alias("notice"), s.alias("start"),
            (F.size(F.filter(F.sequence(F.lit(0), length - 1), in_place(s))) / length).alias("share"),
        ),
    )
    return F.filter(scored, lambda m: m["share"] >= least_share)


def find_licenses(
    docs: DataFrame,
    notices: list[Notice] | None = None,
    least_share: float = LEAST_SHARE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """All places of licence notices, one row for each input row.

    Returns the id column, n_words and matches: an array of label, notice, start
    (in words from 0, negative when the text begins inside the notice) and share
    of the notice's words in place, which is `least_share` or more.

    Null and empty texts have no words and no matches. Repeated rows are judged
    each for itself; an empty table gives an empty result. Other columns are ignored.
    """
    notices = PHRASES + NOTICES if notices is None else notices
    words = docs.select(F.col(id_column).alias("id"), text_words(F.col(text_column)).alias("words"))
    index = positional_index(notices, rarities(words, sorted({w for n in notices for w in n.text.split()})))
    rare_words = F.array_distinct(F.flatten(F.transform(index, lambda n: F.array(n["rare"], n["next"]))))
    held = words.select("id", "words", F.array_intersect("words", rare_words).alias("held"))
    near = F.filter(index, lambda n: F.array_contains(F.col("held"), n["rare"]) & F.array_contains(F.col("held"), n["next"]))
    return held.select(
        F.col("id").alias(id_column),
        F.size("words").cast("long").alias("n_words"),
        F.flatten(F.transform(near, lambda n: _matches(F.col("words"), n, least_share))).alias("matches"),
    )


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence labels of every document, and where the plain licence phrases stand."""
    found = find_licenses(read_table(spark, source_dir, "documents"))
    phrases = F.filter("matches", lambda m: m["notice"].isin([p.text for p in PHRASES]))

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    starts = F.transform("phrases", lambda m: m["start"].cast("long"))
    return found.withColumn("phrases", phrases).select(
        "doc_id", "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(F.col("phrases")).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"),
    )
