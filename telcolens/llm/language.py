"""Languages of texts, also mixed ones: word scores joined by the Viterbi algorithm.

A word's script leaves the languages that use it. For these, its letters in
their surroundings score the word. Over a text, the best sequence of languages
is sought in which each change costs a penalty, so that single odd words do not
break a span but a foreign passage does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolens.llm.tables import hand_over_few_texts, read_table, releasing

#: First code point of each range and the script that begins there; "" where letters belong to none of these.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0780, ""), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, ""), (0x0B80, "tamil"),
    (0x0C00, ""), (0x0E00, "thai"), (0x0E80, ""), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, ""),
    (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, ""), (0x3040, "kana"), (0x3100, ""), (0x3400, "han"), (0xA000, ""),
    (0xAC00, "hangul"), (0xD7B0, ""), (0xF900, "han"), (0xFB00, "latin"), (0xFB07, ""), (0x20000, "han"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
BUCKETS = 2**16
TRAINING_TEXTS = 5_000
SWITCH_PENALTY = 12.0
CHARS_AT_ONCE = 500_000
CHARS_LABELLED = 16_000_000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: its lower-case letter (0 if it is no letter) and its script's number."""
    codes = range(0x110000)
    lower = np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in codes], "u4")
    starts = np.array([s for s, _ in SCRIPTS])
    numbers = np.array([SCRIPT_NAMES.index(n) for _, n in SCRIPTS], "u1")
    return lower, numbers[np.searchsorted(starts, np.arange(0x110000), "right") - 1]


@dataclass
class Words:
    """The words of many texts: maximal runs of letters."""

    buckets: np.ndarray  # one feature for each letter: it and its neighbours
    first: np.ndarray  # where each word's letters begin in `buckets`
    script: np.ndarray
    start: np.ndarray  # in characters of its own text
    length: np.ndarray
    of: np.ndarray  # the text's position


def split_words(texts: list[str]) -> Words:
    lower, scripts = _characters()
    codes = np.frombuffer("\n".join(texts).encode("utf-32-le", "surrogatepass"), "u4")
    letters = lower[codes]
    padded = np.concatenate([[0], letters, [0]]).astype("u8")
    is_letter = letters > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], is_letter, [False]])))
    start, end = edges[::2], edges[1::2]
    mixed = padded[:-2] * np.uint64(0x9E3779B97F4A7C15) + padded[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + padded[2:] * np.uint64(0x165667B19E3779F9)
    buckets = ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(48))[is_letter].astype("i4")
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    of = np.searchsorted(offsets, start, "right") - 1
    length = end - start
    return Words(buckets, np.cumsum(length) - length, scripts[codes[start]], start - offsets[of], length, of)


def _chunks(texts: list[str], limit: int = CHARS_AT_ONCE) -> Iterator[tuple[int, int]]:
    first, size = 0, 0
    for i, t in enumerate(texts):
        if size and size + len(t) > limit:
            yield first, i
            first, size = i, 0
        size += len(t)
    if first < len(texts):
        yield first, len(texts)


@dataclass
class Model:
    languages: list[str]
    scores: np.ndarray  # log probability of a feature, by bucket and language
    uses: np.ndarray  # whether a language uses a script

    def word_scores(self, words: Words) -> np.ndarray:
        """Log likelihood by word and language; languages of other scripts are out, words of unlearned scripts say nothing."""
        if not len(words.first):
            return np.zeros((0, len(self.languages)), "f4")
        scores = np.add.reduceat(self.scores[words.buckets], words.first, axis=0)
        uses = self.uses[words.script]
        known = uses.any(axis=1)
        return np.where(uses, scores, np.where(known, -1e4, 0.0)[:, None]).astype("f4")


def best_languages(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word when each change of language costs `penalty`.

    `first` holds where each text's words begin, and their total. All texts advance together, a word at a time.
    """
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    starts, counts = first[:-1][order], counts[order]
    running = len(counts) - np.searchsorted(counts[::-1], np.arange(counts[0] if len(counts) else 0), "right")
    total = np.zeros((len(counts), scores.shape[1]))
    stays = np.ones(scores.shape, bool)
    before = np.zeros(len(scores), "u1" if scores.shape[1] < 256 else "i4")
    for t, n in enumerate(running):
        at, now = starts[:n] + t, total[:n]
        if t:
            best = now.argmax(axis=1)
            switched = now[np.arange(n), best][:, None] - penalty
            stays[at], before[at] = now >= switched, best
            np.maximum(now, switched, out=now)
        now += scores[at]
    state = total.argmax(axis=1)
    labels = np.zeros(len(scores), "i4")
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        at = starts[:n] + t
        labels[at] = state[:n]
        state[:n] = np.where(stays[at, state[:n]], state[:n], before[at])
    return labels


def train(labelled: DataFrame, texts_each: int = TRAINING_TEXTS) -> Model:
    """Learn from (text, lang), at most about `texts_each` texts of each language.

    Which texts are taken depends on a hash of the text. Null texts and labels are left out.
    """
    hand_over_few_texts(labelled.sparkSession)
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return Model([], np.zeros((BUCKETS, 0), "f4"), np.zeros((len(SCRIPT_NAMES), 0), bool))
    chance = F.element_at(F.create_map(*[F.lit(x) for n, c in counts.items() for x in (n, min(1.0, texts_each / c))]), F.col("lang"))
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < chance * (1 << 30))

    @releasing
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((len(languages), BUCKETS), "i8")
        scripts = np.zeros((len(languages), len(SCRIPT_NAMES)), "i8")
        for frame in frames:
            for n, part in frame.groupby("lang")["text"]:
                texts = part.tolist()
                for a, b in _chunks(texts):
                    words = split_words(texts[a:b])
                    seen[languages.index(n)] += np.bincount(words.buckets, minlength=BUCKETS)
                    scripts[languages.index(n)] += np.bincount(words.script, minlength=len(SCRIPT_NAMES))
        yield pd.DataFrame({"seen": [seen.tobytes()], "scripts": [scripts.tobytes()]})

    parts = sample.repartition(8).mapInPandas(count, "seen binary, scripts binary").collect()
    seen = sum(np.frombuffer(r["seen"], "i8") for r in parts).reshape(len(languages), BUCKETS).T + 0.2
    scripts = sum(np.frombuffer(r["scripts"], "i8") for r in parts).reshape(len(languages), -1).T
    return Model(languages, np.log(seen / seen.sum(axis=0)).astype("f4"), scripts > 0.001 * scripts.sum(axis=0))


def label_texts(texts: list[str | None], model: Model, penalty: float) -> pd.DataFrame:
    """lang_pred, score and spans of each text."""
    texts = [t if isinstance(t, str) else "" for t in texts]
    scores, words = [np.zeros((0, len(model.languages)), "f4")], []
    for a, b in _chunks(texts):
        part = split_words(texts[a:b])
        scores.append(model.word_scores(part))
        words.append(tuple(x.astype("i4") for x in (part.of + a, part.start, part.length)))
    of, start, length = (np.concatenate(x) for x in zip(*words)) if words else (np.zeros(0, "i8"),) * 3
    first = np.searchsorted(of, np.arange(len(texts) + 1))
    n = len(model.languages)
    if not n:
        return pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "spans": ""}, index=range(len(texts)))
    labels = best_languages(np.concatenate(scores), first, penalty)
    letters = np.bincount(of.astype("i8") * n + labels, length, minlength=n * len(texts)).reshape(-1, n)
    whole = letters.sum(axis=1)
    names = np.array([*model.languages, UNKNOWN], object)
    winner = np.where(whole > 0, letters.argmax(axis=1), n)
    opens = np.flatnonzero(np.diff(of, prepend=-1).astype(bool) | np.diff(labels, prepend=-1).astype(bool))
    closes = np.append(opens[1:], len(of)) - 1 if len(opens) else opens
    spans: list[list[str]] = [[] for _ in texts]
    for i, name, a, b in zip(of[opens], names[labels[opens]], start[opens], start[closes] + length[closes]):
        spans[i].append(f"{name}:{a}:{b}")
    return pd.DataFrame({
        "lang_pred": names[winner], "score": letters.max(axis=1) / np.maximum(whole, 1), "spans": [",".join(s) for s in spans],
    })


def identify_languages(documents: DataFrame, model: Model, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """`documents` with lang_pred, score and spans, judged from `text` alone.

    spans lists the stretches of one language as `lang:start:end` in characters,
    lang_pred is the language of most letters and score their share. A text that is
    null or has no letter is `und` with score 0 and no span; so is every text when nothing was
    learned. Input columns with the names of results are replaced.
    """
    results = ("lang_pred", "score", "spans")
    kept = documents.drop(*results)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), "lang_pred string, score double, spans string"])

    @releasing
    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].fillna("").tolist()
            for a, b in _chunks(texts, CHARS_LABELLED):
                found = label_texts(texts[a:b], model, penalty)
                yield pd.concat([frame.iloc[a:b].reset_index(drop=True), found], axis=1)

    return kept.mapInPandas(judge, schema)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by the checksum of the id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def learn_languages(documents: DataFrame) -> Model:
    """A model of the labelled documents that are not held out."""
    return train(documents.where(~held_out(F.col("doc_id"))))


def keep_identified(documents: DataFrame) -> DataFrame:
    """`documents` without those in no language: null texts and texts without letters."""
    names = {c: c if c == "text" else f"document_{c}" for c in documents.columns}
    judged = identify_languages(documents.withColumnsRenamed(names), learn_languages(documents))
    # Where no language was learned, texts with letters are in no known language, but they are in one.
    return judged.where((F.col("lang_pred") != UNKNOWN) | F.rlike("text", F.lit(r"\p{L}"))).select(*[F.col(new).alias(old) for old, new in names.items()])


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, and whether it was held out from learning."""
    documents = read_table(spark, source_dir, "documents")
    narrow = documents.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "text")
    return identify_languages(narrow, learn_languages(documents)).select("doc_id", "held_out", "lang_pred", "score", "spans")
