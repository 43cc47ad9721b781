"""Fill-in-the-middle examples: a text's middle moves behind its prefix and suffix.

A text is a run of units, by default lines. `regexp_count` counts them, and two
hashed borders say how many belong to the prefix and the middle. A pattern made
for the row, such as `\\A((?:unit){3}+)((?:unit){5}+)(.*)\\z`, then captures all
three parts in one match, which writes them in their new order. The counted
groups are possessive: they never give a unit back, so a text with millions of
lines takes one pass and no deep recursion.

Everything is a column expression, so rows never leave their task.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolens.llm.tables import read_table

LINE = r"(?:[^\n]*+\n|[^\n]++)"
SEED = 7


@dataclass(frozen=True)
class Markers:
    """Texts that announce the three parts; a text that holds one of them stays as it is."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def orders(self) -> dict[str, list[tuple[str, int]]]:
        """For each form, the markers in the order of the output, each with the place of its part in the text."""
        p, s, m = (self.prefix, 1), (self.suffix, 3), (self.middle, 2)
        return {"psm": [p, s, m], "spm": [s, p, m]}


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers that depend on the seed and the id only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def _literal_replacement(text: str) -> str:
    return re.sub(r"([\\$])", r"\\\1", text)


def fill_in_middle(
    docs: DataFrame,
    seed: int = SEED,
    percent: int = 100,
    spm_percent: int = 50,
    unit: str = LINE,
    markers: Markers = Markers(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One training example for each row.

    `percent` of the texts are rearranged, and `spm_percent` of those put the
    suffix first. Returns the id column, n (units), form (`psm`, `spm` or `plain`),
    prefix_chars and middle_chars (code points, null when plain) and example.

    Null texts count as empty. Empty texts and those that hold a marker stay
    plain. A row's result depends on its id and text only, so repeated rows get
    equal examples, and rows without an id share one draw. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text")).select(
        "id", "text", F.regexp_count("text", F.lit(unit)).cast("long").alias("n"), *[h.alias(f"h{i}") for i, h in enumerate(_draws(F.col("id"), seed))]
    )
    marked = F.lit(False)
    for marker in (markers.prefix, markers.suffix, markers.middle):
        marked |= F.contains("text", F.lit(marker))
    plain = (F.col("text") == "") | marked | (F.col("h2") % 100 >= percent)
    cuts = [F.col(h) % (F.col("n") + 1) for h in ("h0", "h1")]
    first, second = F.least(*cuts), F.greatest(*cuts)
    orders = markers.orders()
    written = {form: "".join(f"{_literal_replacement(marker)}${part}" for marker, part in order) for form, order in orders.items()}
    pattern = F.format_string(rf"(?s)\A((?:{unit.replace('%', '%%')}){{%d}}+)((?:{unit.replace('%', '%%')}){{%d}}+)(.*+)\z", first, second - first)
    cut = rows.select(
        "*", F.when(plain, "plain").when(F.col("h3") % 100 < spm_percent, "spm").otherwise("psm").alias("form"), pattern.alias("pattern")
    ).select(
        "id", "n", "form",
        F.when(F.col("form") == "plain", F.col("text"))
        .otherwise(F.regexp_replace("text", F.col("pattern"), F.when(F.col("form") == "spm", written["spm"]).otherwise(written["psm"])))
        .alias("example"),
    )

    def chars(part: int) -> Column:
        """Length of a part: the distance between its marker and the next one."""
        length = F.lit(None).cast("long")
        for form, order in orders.items():
            place = [p for _, p in order].index(part)
            begin = F.locate(order[place][0], F.col("example")) + len(order[place][0])
            end = F.locate(order[place + 1][0], F.col("example")) if place < 2 else F.length("example") + 1
            length = F.when(F.col("form") == form, (end - begin).cast("long")).otherwise(length)
        return length

    return cut.select(F.col("id").alias(id_column), "n", "form", chars(1).alias("prefix_chars"), chars(2).alias("middle_chars"), "example")


def restore_text(example: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that an example was made from."""
    restored = example
    for name, order in markers.orders().items():
        pattern = r"(?s)\A" + "".join(f"\\Q{marker}\\E(.*{'?' if i < 2 else ''})" for i, (marker, _) in enumerate(order)) + r"\z"
        places = [part for _, part in order]
        in_order = "".join(f"${places.index(part) + 1}" for part in (1, 2, 3))
        restored = F.when(form == name, F.regexp_replace(example, pattern, in_order)).otherwise(restored)
    return restored


def document_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's example and of the text restored from it."""
    return fill_in_middle(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("example", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("example"), F.col("form")), 256).alias("restored_sha256"),
    )
