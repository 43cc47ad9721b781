"""Chat training examples from every participant's point of view.

A dialogue between several people becomes one example per participant: that
speaker's turns are the assistant's, everyone else appears as a named user, and
the loss mask covers only the assistant's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolens.llm.tables import read_table
from telcolens.operators.ranking import row_number_within

TURNS_PER_PART = 256


def _inert(text: Column) -> Column:
    """Text that cannot be taken for the template's own markers."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def rotate_perspectives(
    turns: DataFrame,
    conversation: str = "conv_id",
    order: str = "turn",
    speaker: str = "role",
    text: str = "text",
    narrators: tuple[str, ...] = ("system",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """One row per conversation, participant and part of at most `turns_per_part` turns.

    Columns: the conversation column, `perspective` (the participant that
    plays the assistant), `part` (from 0; nearly all dialogues have one),
    `n_turns`, `rendered` (the dialogue, each turn as
    `<|im_start|>ROLE\\nTEXT<|im_end|>\\n`, other speakers as `user name=NAME`)
    and `loss_spans` (start and end, in characters of `rendered`, of what the
    assistant has to produce: its texts and their end markers).

    Long dialogues are cut into parts so that no task has to hold one whole;
    the parts of a dialogue follow each other without gaps. `narrators` keep
    the role `system` and are no participants. A null speaker is the
    participant named `unknown`; a null text is an empty turn; turns without a
    conversation id form one conversation with a null id. Equal turn numbers
    are ordered by speaker and text, and repeated rows stay repeated. A dialogue
    of narrators alone has no participant and no example.
    """
    spoken = turns.select(
        F.col(conversation).alias("conversation"),
        F.coalesce(F.concat(F.lit("c"), F.col(conversation).cast("string")), F.lit("none")).alias("group"),
        F.col(order).alias("position"),
        F.coalesce(F.col(speaker), F.lit("unknown")).alias("speaker"),
        F.coalesce(F.col(text), F.lit("")).alias("content"),
    )
    columns = ["position", "speaker", "content"]
    numbered = row_number_within(spoken, "group", [F.col(c).asc() for c in columns], "number")
    people = spoken.where(~F.col("speaker").isin(*narrators)).select("group", F.col("speaker").alias("perspective")).distinct()
    own = F.col("speaker") == F.col("perspective")
    head = (
        F.when(own, F.lit("<|im_start|>assistant\n"))
        .when(F.col("speaker").isin(*narrators), F.lit("<|im_start|>system\n"))
        .otherwise(F.concat(F.lit("<|im_start|>user name="), _inert(F.translate("speaker", "\n", " ")), F.lit("\n")))
    )
    body = F.concat(_inert(F.col("content")), F.lit("<|im_end|>"))
    parts = (
        numbered.join(people, "group")
        .select(
            "conversation",
            "group",
            "perspective",
            F.floor((F.col("number") - 1) / turns_per_part).cast("int").alias("part"),
            F.struct("number", head.alias("head"), body.alias("body"), own.alias("own")).alias("turn"),
        )
        .groupBy("group", "perspective", "part")
        .agg(F.first("conversation").alias("conversation"), F.sort_array(F.collect_list("turn")).alias("turns"))
    )
    empty = F.expr("named_struct('at', 0, 'spans', cast(array() as array<struct<start:int,end:int>>))")

    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        spans = F.when(
            turn["own"], F.array_append(state["spans"], F.struct(start.alias("start"), end.alias("end")))
        ).otherwise(state["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    rendered = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit("\n"))), "")
    return parts.select(
        F.col("conversation").alias(conversation),
        "perspective",
        "part",
        F.size("turns").alias("n_turns"),
        rendered.alias("rendered"),
        F.aggregate("turns", empty, add)["spans"].alias("loss_spans"),
    )


def conversation_perspectives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored conversation, rendered once for each of its participants."""
    return rotate_perspectives(read_table(spark, source_dir, "conversations"))
