"""Personal data in texts: fixed rules, and boosted trees over further candidates.

Rules find e-mail addresses, IP addresses, card and telephone numbers of a
plain form. Generous generators then propose further spans, which may overlap.
Boosted trees rate the numbers among them by their format and by the words around them; they
learn from the rules' own finds, without seeing what the rules test. A number is taken when
it looks as sure as most confirmed finds of its kind do. An e-mail address written
out, such as "name (at) example (dot) com", is taken for its form alone.

All of it runs as column expressions and Spark ML, without Python workers.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcolens.llm.tables import broadcast_if_small, read_table, saved

KINDS = ["email", "ip", "card", "phone"]
# Possessive quantifiers and the look-behinds keep long runs of letters or digits linear; the matches are the same.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
WRITTEN_EMAIL = (
    r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{2,64}+ ?[\[({] ?(?:at|@) ?[\])}] ?[a-z0-9-]{2,64}+"
    # A full stop before a capitalised word ends a sentence.
    r"(?: ?(?:\.(?! (?-i:[A-Z]))|[\[({] ?dot ?[\])}]) ?[a-z0-9-]{2,64}+){1,4}"
)
NUMBER = r"(?<![0-9])\(?[0-9](?:[ ().-]{0,3}[0-9]){6,18}(?![0-9])"
CUES = {
    "phone_cue": r"(?i)(?:phone|call|mobile?|\btel|tél|fon|fax|whatsapp)[^0-9]*$",
    "card_cue": r"(?i)(?:card|visa|master|amex|karte|carte|tarjeta|pay)[^0-9]*$",
    "code_cue": r"(?i)(?:token|key|secret|hash|order|ref|isbn|version|\bid|\bno|\bnr)\W*$",
    "tied": r"[A-Za-z0-9_=\"'/#]$",
}
FEATURES = ["digits", "length", "groups", "breaks", *CUES, "followed", *[f"is_{k}" for k in KINDS]]
CONTEXT = 24
TRAINING_SPANS = 20_000
SURE_SHARE = 0.8


def positions(text: Column, pattern: str) -> Column:
    """Non-overlapping matches, leftmost first, as (start, end, match) in code points."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    empty = F.expr("named_struct('at', 0, 'found', cast(array() as array<struct<start:int,end:int,match:string>>))")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        return F.struct(
            end.alias("at"),
            F.array_append(state["found"], F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"))).alias("found"),
        )

    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), matches.alias("match")), lambda p: p["match"].isNotNull())
    return F.aggregate(pairs, empty, add)["found"]


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check sum of a card number holds; every second digit from the right counts double."""
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    backwards = F.reverse(digits)
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)),
        F.lit(0),
        lambda a, i: a + F.when(i % 2 == 1, F.substring(backwards, i, F.lit(1)).cast("int")).otherwise(
            F.element_at(doubled, F.substring(backwards, i, F.lit(1)).cast("int") + 1)
        ),
    )
    return total % 10 == 0


def _named(found: Column, kind: str) -> Column:
    return F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")
    ))


def rule_spans(text: Column) -> Column:
    """(start, kind, end) of everything the fixed rules find, by start and kind."""
    none = F.expr("cast(array() as array<struct<start:int,end:int,match:string>>)")
    has_digit = F.rlike(text, F.lit("[0-9]"))
    emails = F.when(F.contains(text, F.lit("@")), positions(text, EMAIL)).otherwise(none)
    addresses = F.filter(positions(text, IP), lambda s: F.rlike(s["match"], F.lit(rf"^{BYTE}(?:\.{BYTE}){{3}}$")))
    cards = F.filter(positions(text, CARD), lambda s: F.when(
        F.length(_digits(s["match"])).between(12, 19), passes_luhn(_digits(s["match"]))
    ).otherwise(False))
    phones = F.filter(positions(text, PHONE), lambda s: F.length(_digits(s["match"])).between(9, 15))
    return F.sort_array(F.concat(
        _named(emails, "email"),
        _named(F.when(has_digit, addresses).otherwise(none), "ip"),
        _named(F.when(has_digit, cards).otherwise(none), "card"),
        _named(F.when(F.contains(text, F.lit("+")), phones).otherwise(none), "phone"),
    ))


def candidate_spans(text: Column) -> Column:
    """Spans that may be personal data, with their surroundings; one number may be proposed as two kinds."""
    none = F.expr("cast(array() as array<struct<start:int,end:int,match:string>>)")
    numbers = F.when(F.rlike(text, F.lit("[0-9]")), positions(text, NUMBER)).otherwise(none)
    emails = F.when(F.rlike(text, F.lit(r"(?i)[\[({] ?(?:at|@) ?[\])}]")), positions(text, WRITTEN_EMAIL)).otherwise(none)

    def proposed(found: Column, kind: str, least: int, most: int) -> Column:
        fitting = F.filter(found, lambda s: F.length(_digits(s["match"])).between(least, most))
        return F.transform(fitting, lambda s: F.struct(
            s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end"), s["match"].alias("match"),
            F.substring(text, F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT))).alias("before"),
            F.substring(text, s["end"] + 1, F.lit(1)).alias("after"),
        ))

    return F.concat(proposed(emails, "email", 0, 999), proposed(numbers, "card", 12, 19), proposed(numbers, "phone", 7, 15))


def _overlaps(span: Column, start: Column, end: Column) -> Column:
    return (span["start"] < end) & (start < span["end"])


def _features(candidates: DataFrame) -> DataFrame:
    match = F.col("match")
    columns = {
        "digits": F.length(_digits(match)),
        "length": F.length(match),
        "groups": F.size(F.split(match, "[^0-9]+")),
        "breaks": F.length(F.regexp_replace(match, "[^.()-]", "")),
        **{name: F.rlike("before", F.lit(cue)) for name, cue in CUES.items()},
        "followed": F.rlike("after", F.lit("[A-Za-z_=/@]")),
        **{f"is_{k}": F.col("kind") == i for i, k in enumerate(KINDS)},
    }
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        candidates.withColumns({name: c.cast("double") for name, c in columns.items()})
    ).select("row", "start", "kind", "end", "confirmed", "features")


def sure_candidates(candidates: DataFrame, training_spans: int = TRAINING_SPANS, sure_share: float = SURE_SHARE) -> DataFrame:
    """Unconfirmed candidates that are taken: all written e-mails, and numbers that the trees rate high enough.

    That is as high as `sure_share` of all confirmed ones of their kind, and at least 0.5. The trees are
    fitted on at most about `training_spans` numbers: the same count of each kind, confirmed and
    not, chosen by hash and weighed so that each group counts by its size. Without
    confirmed and unconfirmed examples no number is added.
    """
    email = F.col("kind") == KINDS.index("email")
    taken = candidates.where(email & ~F.col("confirmed")).select("row", "start", "kind", "end", F.lit(1.0).alias("score"))
    rated = _features(candidates.where(~email))
    counts = {(r["kind"], r["confirmed"]): r["count"] for r in rated.groupBy("kind", "confirmed").count().collect()}
    if len({confirmed for _, confirmed in counts}) == 2:
        shares = [(*group, min(1.0, training_spans / len(counts) / n)) for group, n in counts.items()]
        share = F.coalesce(*[F.when((F.col("kind") == k) & (F.col("confirmed") == c), F.lit(s)) for k, c, s in shares])
        place = F.pmod(F.xxhash64("row", "start"), F.lit(1 << 20)) / float(1 << 20)
        training = rated.where(place < share).withColumns({"label": F.col("confirmed").cast("double"), "weight": 1 / share})
        trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=7, weightCol="weight").fit(training.coalesce(1))
        scored = trees.transform(rated).select("row", "start", "kind", "end", "confirmed", vector_to_array("probability")[1].alias("score"))
        thresholds = scored.where("confirmed").groupBy("kind").agg(F.percentile("score", F.lit(1 - sure_share)).alias("threshold"))
        sure = scored.where("NOT confirmed").join(F.broadcast(thresholds), "kind", "left").where("score >= greatest(threshold, 0.5)")
        taken = taken.union(sure.select(taken.columns))
    # Where candidates overlap, the first and surest stays.
    earlier = Window.partitionBy("row").orderBy("start", F.col("score").desc(), "kind").rowsBetween(Window.unboundedPreceding, -1)
    return taken.withColumn("covered", F.max("end").over(earlier)).where("covered IS NULL OR covered <= start").select(
        "row", "start", "kind", "end"
    )


def find_personal_data(documents: DataFrame, keep: list[str]) -> DataFrame:
    """The columns `keep` with `rule_spans` and `spans`, arrays of (start, kind, end), one row per document.

    Positions count code points, the end is exclusive and kind is a place in KINDS. `spans` has the
    rules' finds and the added ones. A null text has none; repeated rows stay repeated.
    """
    text = F.coalesce("text", F.lit(""))
    found = saved(
        documents.select(
            *keep, F.monotonically_increasing_id().alias("row"), rule_spans(text).alias("rule_spans"), candidate_spans(text).alias("candidates")
        ),
        "personal-data",
    )
    candidates = found.select("row", "rule_spans", F.explode("candidates").alias("c")).select(
        "row", "c.*",
        F.exists("rule_spans", lambda s: (s["kind"] == F.col("c.kind")) & _overlaps(s, F.col("c.start"), F.col("c.end"))).alias("confirmed"),
        F.exists("rule_spans", lambda s: (s["kind"] != F.col("c.kind")) & _overlaps(s, F.col("c.start"), F.col("c.end"))).alias("other"),
    ).where("confirmed OR NOT other").drop("other")
    added = sure_candidates(candidates).groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("added"))
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)")
    return found.join(broadcast_if_small(added), "row", "left").select(
        *keep, "rule_spans", F.sort_array(F.concat("rule_spans", F.coalesce("added", none))).alias("spans")
    )


def redact(text: Column, spans: Column) -> Column:
    """`text` with each span replaced by its kind in brackets; overlapping spans become one."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(state: Column, span: Column) -> Column:
        label = F.concat(F.lit("["), F.upper(F.element_at(F.lit(KINDS), span["kind"] + 1)), F.lit("]"))
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.when(span["start"] >= state["at"], F.concat(state["out"], gap, label)).otherwise(state["out"]).alias("out"),
            F.greatest(state["at"], span["end"]).alias("at"),
        )

    done = F.aggregate(spans, start, step)
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def redact_documents(documents: DataFrame) -> DataFrame:
    """`documents` with personal data in `text` replaced by labels such as `[EMAIL]`; null texts stay null."""
    names = {c: c if c == "text" else f"document_{c}" for c in documents.columns}
    found = find_personal_data(documents.withColumnsRenamed(names), list(names.values()))
    redacted = found.withColumn("text", redact(F.col("text"), F.col("spans")))
    return redacted.select(*[F.col(new).alias(old) for old, new in names.items()])


def _listed(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(F.lit(KINDS), s["kind"] + 1), s["start"], s["end"])), ","
    )


def _count_of(spans: Column, kind: str) -> Column:
    # Spark passes the element's position to a second parameter of the lambda, so it has one only.
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of the rules' finds, their digest and all spans of every document."""
    found = find_personal_data(read_table(spark, source_dir, "documents"), ["doc_id"])
    counts = [_count_of(F.col("rule_spans"), k).alias(f"n_{k}") for k in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(F.col("rule_spans")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )
