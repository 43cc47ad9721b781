"""Each operator against a brute-force version, an exact round trip or held-out accuracy; odd rows are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from telcolens.llm import (
    kd_shards, language, near_copies, packing, personal_data, perspectives, repeated_spans,
    top_products, url_rules,
)
from telcolens.llm.graph import connected_components
from tests.sql_compare import assert_same

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, score double"
ODD_ROWS = [
    (None, "one two three four five six", "en", None, 3, 1, 0.5), (1, None, None, "a", None, None, None), (2, "", "en", "a", 0, 1, None),
    (3, "...  \n 123", "de", "b", 9, 2, 0.1), (3, "...  \n 123", "de", "b", 9, 2, 0.1), (4, "word " * 40_000, "en", "b", 200_000, 2, 0.1),
    (5, "x" * 100_000, "en", "b", 100_000, 2, 0.1), (6, "word " * 40_000, "en", "b", 200_000, 2, 0.1),
]


@pytest.fixture(scope="module")
def texts(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_url_verdicts(spark, sf001):
    assert_same(url_rules.page_verdicts(spark, sf001), sf001, url_rules.PAGE_VERDICTS_SQL)


def test_longest_rule_wins_among_nested_ones(spark):
    rules = spark.createDataFrame(
        [("a.com", "/", "block"), ("a.com", "/x/", "allow"), ("b.a.com", "/x/y", "block"), ("com", "/x/y/z/and/more", "allow")],
        "host string, path string, action string",
    )
    urls = [
        ("http://A.com/x/1", "a.com/x/"), ("http://c.b.a.com/x/y2", "b.a.com/x/y"), ("http://ba.com/", None), ("http://a.com", None),
        ("http://a.com/x", "a.com/"), ("http://b.a.com/x/y/z/and/more", "com/x/y/z/and/more"), (None, None), ("a.com/x/", None),
    ]
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(urls)], "page_id long, url string")
    found = {r.page_id: r.rule for r in url_rules.judge_urls(pages, rules).collect()}
    assert found == {i: rule for i, (_, rule) in enumerate(urls)}


def test_every_participant_is_assistant_once(spark):
    turns = spark.createDataFrame(
        [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", "Hello"), (1, 3, None, None), (None, 1, "eve", "?")],
        "conv_id long, turn long, role string, text string",
    )
    rows = {(r.conv_id, r.perspective): r for r in perspectives.rotate_perspectives(turns).collect()}
    assert set(rows) == {(1, "ann"), (1, "bob"), (1, "unknown"), (None, "eve")}
    bob = rows[1, "bob"]
    assert "<|im_start|>user name=ann\nHi < |im_end|><|im_end|>\n<|im_start|>assistant\nHello<|im_end|>" in bob.rendered
    assert [bob.rendered[s.start : s.end] for s in bob.loss_spans] == ["Hello<|im_end|>"]
    parts = perspectives.rotate_perspectives(turns, turns_per_part=1).where("perspective = 'bob'").orderBy("part").collect()
    assert "".join(p.rendered for p in parts) == bob.rendered


def test_shards_are_even_and_gapless(spark, sf001):
    rows = kd_shards.document_shards(spark, sf001).collect()
    sizes, slots = collections.Counter(), collections.defaultdict(list)
    for r in rows:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_repeated_spans(spark, texts):
    seen, expected = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        cut = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - 99):
            window = data[i : i + 100]
            if window in seen:
                cut[i : i + 100] = True
            seen.add(window)
        kept = bytes(np.frombuffer(data, "u1")[~cut[:-1]])
        expected[doc_id] = (int(cut.sum()), int((np.diff(cut.astype("i1"), prepend=0) == 1).sum()), hashlib.sha256(kept).digest())
    rows = repeated_spans.remove_repeated_spans(documents(spark, list(texts.items()))).collect()
    assert {r.doc_id: (r.n_removed, r.n_spans, hashlib.sha256(r.kept).digest()) for r in rows} == expected


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.binary(max_size=6), max_size=8), min_size=1, max_size=7))
def test_loser_tree_merges_front_coded_runs(lists):
    runs = []
    for words in (sorted(w) for w in lists if w):
        runs.append(repeated_spans.decode_run(*repeated_spans.encode_run(0, [(w, 0, 1, i) for i, w in enumerate(words)])[1:]))
    merged = list(repeated_spans.merge_runs(runs)) if runs else []
    strings = [m[1] for m in merged]
    assert strings == sorted(w for words in lists for w in words)
    for (shared, string, *_), before in zip(merged[1:], strings):
        assert shared == len(os.path.commonprefix([string, before]))


def test_languages_of_held_out_documents(spark, sf001):
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = [r for r in language.document_languages(spark, sf001).collect() if r.held_out]
    assert np.mean([r.lang_pred == known[r.doc_id] for r in rows]) > 0.98


def test_mixed_text_is_cut_where_the_language_changes(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet").where("n_chars > 500")
    a, b = (table.where(f"lang = '{n}'").orderBy("doc_id").first().text[:400] for n in ("en", "de"))
    found = language.label_texts([a + " " + b, "12 !", None], language.learn_languages(table), language.SWITCH_PENALTY)
    spans = [s.split(":") for s in found["spans"][0].split(",")]
    assert [s[0] for s in spans] == ["en", "de"] and abs(int(spans[1][1]) - 401) < 30
    assert found["lang_pred"].tolist()[1:] == ["und", "und"]


def test_texts_stay_when_no_language_is_known(spark):
    rows = [(1, "plain words", None), (2, "12 !", None), (3, None, None), (4, "слово", None)]
    kept = language.keep_identified(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r.doc_id for r in kept.collect()} == {1, 4}


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_near_copy_components(spark, texts, words, percent):
    sets = {}
    for doc_id, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", text.translate({c: c + 32 for c in range(65, 91)}))
        sets[doc_id] = {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    parent = {d: d for d in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    holders, pairs = collections.defaultdict(list), collections.Counter()
    for d, s in sets.items():
        for x in s:
            pairs.update((o, d) for o in holders[x])
            holders[x].append(d)
    for (a, b), both in pairs.items():
        if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    rows = near_copies.near_copy_components(documents(spark, list(texts.items())), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {d: (len(s), root(d)) for d, s in sets.items()}


def test_texts_with_a_common_passage_are_not_compared(spark, monkeypatch):
    """Texts made up for the test: each is a long common passage and words of its own, and one has a near copy."""
    passage = " ".join(f"common{i}" for i in range(150))
    texts = {d: f"{passage} " + " ".join(f"own{d}x{i}" for i in range(60)) for d in range(80)}
    texts[80] = texts[7] + " end"
    linked, components = [], near_copies.connected_components

    def watched(links):
        linked.append({(max(r), min(r)) for r in links.collect()})
        return components(links)

    monkeypatch.setattr(near_copies, "connected_components", watched)
    rows = near_copies.near_copy_components(documents(spark, list(texts.items()))).collect()
    assert {r.doc_id: r.component_id for r in rows} == {d: 7 if d == 80 else d for d in texts}
    assert linked[0] == {(80, 7)}


@pytest.mark.parametrize("percent", [80, 90])
def test_sets_as_different_as_allowed_share_a_key(percent):
    draw = np.random.default_rng(3)
    for size in [*range(4, 40), 150]:
        for _ in range(150):
            union = draw.integers(0, 2**64, size, dtype="u8")
            apart = size * (100 - percent) // 100
            only_a = draw.integers(0, apart + 1)
            a, b = np.sort(union[apart - only_a :]), np.sort(np.concatenate([union[: apart - only_a], union[apart:]]))
            assert len(np.intersect1d(near_copies.block_keys(a, percent), near_copies.block_keys(b, percent)))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(90, 80), (80, 80)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 51)}, 90: 80}


def test_packing_is_a_round_trip(spark, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = packing.pack_documents(documents(spark, list(texts.items())), TOKENIZER).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        cut = [ids[a : a + 2048] for a in range(0, len(ids), 2048)]
        assert sorted(pieces[doc_id]) == [(i, i * 2048, len(c), zlib.crc32(c.tobytes())) for i, c in enumerate(cut)]
    for s in sequences.values():
        s.sort()
        assert [o for o, _ in s] == [sum(n for _, n in s[:i]) for i in range(len(s))] and sum(n for _, n in s) <= 2048


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 40), max_size=12))
def test_plans_use_each_piece_once_and_beat_best_fit(counts):
    plan = packing.plan_sequences(counts, 30)
    used = collections.Counter()
    for n, content in plan:
        assert n > 0 and sum(a * b for a, b in content) <= 30
        for length, each in content:
            used[length] += n * each
    assert used == counts
    assert sum(n for n, _ in plan) <= sum(n for n, _ in packing.best_fit(counts, 30))


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(2, 20), min_size=1, max_size=10))
def test_small_plans_use_the_fewest_sequences(lengths):
    """Compared with the best order of filling one sequence after the other, over all orders."""
    best = {0: (1, 0)}
    for chosen in range(1, 1 << len(lengths)):
        options = []
        for i, length in enumerate(lengths):
            if chosen >> i & 1:
                n, filled = best[chosen ^ 1 << i]
                options.append((n, filled + length) if filled + length <= 30 else (n + 1, length))
        best[chosen] = min(options)
    plan = packing.plan_sequences(collections.Counter(lengths), 30)
    assert sum(n for n, _ in plan) == best[(1 << len(lengths)) - 1][0]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.text("aeyxst().,!'é1 ", max_size=24), min_size=1, max_size=4), min_size=1, max_size=5))
def test_ids_do_not_depend_on_earlier_texts(batches):
    from telcolens.llm.tokens import WordEncoder
    from tokenizers import Tokenizer

    with open(TOKENIZER, encoding="utf-8") as f:
        definition = f.read()
    encoder, tokenizer = WordEncoder(definition), Tokenizer.from_str(definition)
    for batch in [["(yes) no"], *batches, ["he said (yes)."]]:
        expected = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in batch]
        assert encoder.encode(batch) == expected


def test_rules_for_personal_data(spark, texts):
    def luhn(digits):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0

    def expected(text):
        spans = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        spans += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) < 256 for p in m[0].split("."))]
        for kind, pattern, low, high in ((2, r"[0-9]([ -]?[0-9])+", 12, 19), (3, r"\+[0-9][ ().0-9-]+[0-9]", 9, 15)):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if low <= len(digits) <= high and (kind == 3 or luhn(digits)):
                    spans.append((m.start(), kind, m.end()))
        return sorted(spans)

    odd = ["a@b.com_x@d.org é a@b.c@d.e", "1.2.3.4.5.6.7.8 001.2.3.4 1.2.3.256", "10.0.0.1 0.0.0.0 192.168.00.1 0.0.0.256", "😀 me@x.io 4111-1111-1111-1111 +1 (017) 555-7713", "9" * 20_000]
    cases = {**texts, **{-i - 1: t for i, t in enumerate(odd)}}
    rows = personal_data.find_personal_data(documents(spark, list(cases.items())), ["doc_id"]).collect()
    assert {r.doc_id: [(s.start, s.kind, s.end) for s in r.rule_spans] for r in rows} == {d: expected(t) for d, t in cases.items()}
    assert all({*map(tuple, r.rule_spans)} <= {*map(tuple, r.spans)} for r in rows)


def test_counts_of_personal_data_by_kind(spark, tmp_path):
    """Addresses and numbers are made up for the test."""
    rows = [(1, "me@x.io you@y.org 10.0.0.1"), (2, "call +1 (017) 555-7713"), (3, "4111-1111-1111-1111, 10.0.0.1 10.0.0.2 10.0.0.3"), (4, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = personal_data.document_personal_data(spark, str(tmp_path)).select("doc_id", "n_email", "n_ip", "n_card", "n_phone").collect()
    assert {tuple(r) for r in found} == {(1, 2, 1, 0, 0), (2, 0, 0, 0, 1), (3, 0, 3, 1, 0), (4, 0, 0, 0, 0)}


def test_redaction_replaces_spans_only(spark):
    rows = personal_data.redact_documents(documents(spark, [(1, "é mail me@x.io, now"), (2, None), (3, "no data")])).collect()
    assert {r.doc_id: r.text for r in rows} == {1: "é mail [EMAIL], now", 2: None, 3: "no data"}


def test_written_emails_and_rare_kinds_are_added(spark):
    """Addresses and numbers are made up for the test."""
    written = ["ann (at) example (dot) com", "bob[at]mail.example.org"]
    rows = [(i, f"write to {w} now") for i, w in enumerate(written)] + [(2, "see you (at) noon. Then we go")]
    alone = personal_data.redact_documents(documents(spark, rows)).collect()
    expected = {0: "write to [EMAIL] now", 1: "write to [EMAIL] now", 2: rows[2][1]}
    assert {r.doc_id: r.text for r in alone} == expected
    # Three confirmed phones among many more order numbers than the trees learn from.
    orders = [(i, f"order {10**9 + i * 7919}") for i in range(10, 3000)]
    phones = [(i, f"call +1 (017) 555-77{i % 100}") for i in range(3010, 3013)] + [(3020, "call 1 (017) 555-7720")]
    found = personal_data.find_personal_data(documents(spark, rows + orders + phones), ["doc_id"])
    candidates = found.select("doc_id", F.explode("spans").alias("s")).select("doc_id", "s.kind").collect()
    assert {tuple(c) for c in candidates} == {(0, 0), (1, 0), *((i, 3) for i, _ in phones)}


def test_exact_top_products(spark):
    draw = np.random.default_rng(5)
    vectors = {i: (draw.normal(size=6) * draw.exponential()).round(2).tolist() for i in range(300)}
    vectors |= {300: vectors[0], 301: None, 302: [float("nan")] * 6, 350: [0.0] * 6}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")
    whole = {i: np.floor(np.array(v, "f4").astype("f8") * 256).astype("i8") for i, v in vectors.items() if v and not np.isnan(v[0])}
    expected = set()
    for q in (i for i in whole if i % 50 == 0):
        ranked = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(ranked)}
    found = top_products.top_products(table, F.col("id") % 50 == 0).collect()
    assert {tuple(r) for r in found} == expected


OPERATORS = {
    "shards": lambda d: kd_shards.shard_documents(d, ["source", "lang", "n_chars"], leaves=4),
    "repeats": repeated_spans.remove_repeated_spans,
    "languages": lambda d: language.identify_languages(d, language.learn_languages(d)),
    "copies": near_copies.near_copy_components,
    "packing": lambda d: packing.pack_documents(d, TOKENIZER).where("piece = 0"),
    "personal data": personal_data.redact_documents,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(spark, name):
    """Nulls, empty, very long and repeated rows and clashing column names: one result for each row."""
    odd = spark.createDataFrame(ODD_ROWS, ODD_SCHEMA)
    assert OPERATORS[name](odd).count() == len(ODD_ROWS)
    assert OPERATORS[name](odd.where("false")).count() == 0
