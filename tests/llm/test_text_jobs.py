"""Fill-in-the-middle examples, licence notices and ranked search against brute force; odd rows are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from telcolens.llm import fill_in_middle, lexical_search, licenses
from tests.sql_compare import assert_same

ODD_ROWS = [
    (-1, "\n\n\na", "en", 1, 1.0), (-2, "word and\n" * 60_000, "en", 1, 1.0), (-3, "has <P> in it", None, None, None), (-4, None, "en", 1, 1.0),
    (-5, "", "en", 1, 1.0), (-6, "$1 \\ 😀\n" * 50, "en", 1, 1.0), (-7, "\r\n  a\x85\nb", "en", 1, 1.0), (None, "no id\nat all", "en", 1, 1.0),
    (-8, "Twice\nthere", "en", 1, 1.0), (-8, "Twice\nthere", "en", 1, 1.0), (-9, "x" * 300_000, "en", 1, 1.0),
]
ODD_SCHEMA = "doc_id long, text string, id string, n long, score double"
TO_LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def documents(spark, sf001):
    odd = spark.createDataFrame(ODD_ROWS, ODD_SCHEMA)
    return spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").unionByName(odd, allowMissingColumns=True)


def expected_example(doc_id, text):
    units = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text or ""
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if draws[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle(documents):
    examples = fill_in_middle.fill_in_middle(documents).withColumn("back", fill_in_middle.restore_text(F.col("example"), F.col("form")))
    found = collections.Counter(tuple(r) for r in examples.collect())
    assert found == collections.Counter((r.doc_id, *expected_example(r.doc_id, r.text), r.text or "") for r in documents.collect())


def test_fill_in_middle_with_other_units_and_shares(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("a$b c\\d e f").alias("text"))
    markers = fill_in_middle.Markers("$pre|", "\\suf|", "[mid]")
    rows = fill_in_middle.fill_in_middle(docs, percent=40, spm_percent=0, unit=r"(?:[^ ]*+ |[^ ]++)", markers=markers)
    forms = rows.groupBy("form").count().collect()
    assert {r.form for r in forms} == {"plain", "psm"} and 100 < next(r["count"] for r in forms if r.form == "psm") < 220
    assert rows.where(fill_in_middle.restore_text(F.col("example"), F.col("form"), markers) != "a$b c\\d e f").count() == 0


def test_license_phrases(documents):
    def expected(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(TO_LOWER))
        places = []
        for phrase in licenses.PHRASES:
            key = phrase.text.split()
            places += [(i, phrase.label) for i in range(len(words) - len(key) + 1) if words[i : i + len(key)] == key]
        return len(words), tuple(sorted(places))

    rows = licenses.find_licenses(documents, licenses.PHRASES).collect()
    found = collections.Counter((r.doc_id, r.n_words, tuple(sorted((m.start, m.label) for m in r.matches))) for r in rows)
    assert found == collections.Counter((r.doc_id, *expected(r.text)) for r in documents.collect())
    assert sum(bool(r.matches) for r in rows) > 20


def test_changed_license_notices(spark):
    texts = {
        "This work is licensed under the GNU General Public License, version 3.": {"gpl-3"},
        "It was licensed with the GNU General Public License, version 3, and under the MIT License twice: under the MIT license": {"gpl-3", "mit"},
        "GNU General Public License, version 3": set(),  # a mention: too few of the notice's words
        "the gnu project has a general public license": set(),
        "Redistribution and use in source and binary forms are forbidden": set(),
        "Redistribution and use in source and binary forms, with or without changes, are permitted": {"bsd"},
        "version 2 license apache": set(),
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.matches for r in licenses.find_licenses(docs).collect()}
    assert [{m.label for m in found[i]} for i in range(len(texts))] == list(texts.values())
    assert [m.start for m in found[1] if m.notice == "under the mit license"] == [12, 17]
    with pytest.raises(ValueError):
        licenses.key_places(licenses.Notice("x", "some words", ("other words",)))


def test_ranked_documents(spark, sf001):
    assert_same(lexical_search.documents_for_items(spark, sf001), sf001, lexical_search.DOCUMENTS_FOR_ITEMS_SQL)


def test_search_over_many_small_segments(spark, monkeypatch):
    """Few words and many ties: bounds may only skip texts that cannot be among the best."""
    monkeypatch.setattr(lexical_search, "SEGMENT_TEXTS", 16)
    draw = np.random.default_rng(11)
    words = np.array([f"w{i}" for i in range(40)])
    chance = 1 / np.arange(1, 41)
    texts = {i: " ".join(draw.choice(words, draw.integers(0, 30), p=chance / chance.sum())) for i in range(600)}
    queries = {i: " ".join(draw.choice(words, draw.integers(0, 12))) for i in range(30)} | {30: None, 31: "unknown"}
    terms = {d: collections.Counter(t.split()) for d, t in texts.items() if t}
    held = collections.Counter(w for t in terms.values() for w in t)
    total = sum(t.total() for t in terms.values())
    expected = set()
    for query, text in queries.items():
        scores = collections.Counter()
        for word in set((text or "").split()):
            weight = math.floor(1000 * math.log((2 * len(terms) + 2) / (2 * held[word] + 1)))
            for d, t in terms.items():
                if t[word]:
                    scores[d] += weight * (10**9 * t[word] // (1000 * t[word] + 8 * (10 + 90 * t.total() * len(terms) // total)))
        best = sorted((-s, d) for d, s in scores.items() if s > 0)[:4]
        expected |= {(query, n + 1, d, -s) for n, (s, d) in enumerate(best)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    found = lexical_search.rank_documents(docs, spark.createDataFrame(list(queries.items()), "item_id long, text string"), k=4).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_search_for_odd_rows(spark):
    odd = spark.createDataFrame(ODD_ROWS, ODD_SCHEMA)
    queries = spark.createDataFrame([(1, "TWICE there"), (None, "all"), (2, "word"), (1, "twice"), (3, "x" * 300_000)], "item_id long, text string")
    found = [tuple(r)[:3] for r in lexical_search.rank_documents(odd, queries).orderBy("item_id", "rank").collect()]
    assert found == [(None, 1, None), (1, 1, -8), (1, 2, -8), (2, 1, -2), (3, 1, -9)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], ODD_SCHEMA)
    assert fill_in_middle.fill_in_middle(docs).count() == 0
    assert licenses.find_licenses(docs).count() == 0
    queries = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert lexical_search.rank_documents(docs, queries).count() == 0
    assert lexical_search.rank_documents(spark.createDataFrame(ODD_ROWS, ODD_SCHEMA), queries.where("false")).count() == 0
