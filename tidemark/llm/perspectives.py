"""Dialogues rendered once from the side of every participant.

The participant whose turn it is to be learnt speaks as the assistant, and the others are users
with their names.  Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def safe(text: Column) -> Column:
    """Text that cannot be taken for the template's own markers."""
    return F.replace(text, F.lit("<|im_"), F.lit("< |im_"))


def rendered(turns: Column, speaker: Column) -> Column:
    """Each turn as (head, body, learnt); what the speaker says is learnt, closing marker included."""
    def one(turn: Column) -> Column:
        own = turn["name"] == speaker
        role = F.when(own, "assistant").when(turn["name"] == "system", "system").otherwise(F.concat(F.lit("user name="), F.url_encode(turn["name"])))
        return F.struct(F.concat(F.lit(START), role, F.lit("\n")).alias("head"), F.concat(turn["text"], F.lit(f"{END}\n")).alias("body"), own.alias("learnt"))

    return F.transform(turns, one)


def learnt_spans(pieces: Column) -> Column:
    """Start and end of each learnt body in the joined text, in characters."""
    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["head"])
        end = start + F.length(piece["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece["learnt"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("spans"))
    return F.aggregate(pieces, nothing, add, lambda state: state["spans"])


def rotate_perspectives(conversations: DataFrame, part_turns: int | None = None) -> DataFrame:
    """(conv_id, speaker, part, n_turns, text, learnt) for every participant of every dialogue.

    ``role`` names who speaks; ``system`` is an instruction to all, not a participant.  ``text``
    holds the turns in order, with names encoded as in URLs, and ``learnt`` the character spans that count
    for the loss.  There is one ``part``, 0, unless ``part_turns`` is set: turns ``part * part_turns`` and up
    are then in that part, and one in which the speaker is silent has no spans.  A null role speaks as "unknown" and a null text is empty.  Repeated rows are one turn, and
    different rows with one turn number follow each other by name and text.  Rows without a conv_id
    or turn belong to no place in a dialogue and are left out, as are dialogues without
    participants.  Other columns are ignored.
    """
    name = F.coalesce(F.nullif(F.trim("role"), F.lit("")), F.lit("unknown"))
    part = F.floor(F.col("turn") / part_turns) if part_turns else F.lit(0).cast("long")
    turns = conversations.where("conv_id is not null and turn is not null").select(
        "conv_id", part.alias("part"),
        F.struct("turn", name.alias("name"), safe(F.coalesce("text", F.lit(""))).alias("text")).alias("x"))
    parts = turns.groupBy("conv_id", "part").agg(F.array_sort(F.collect_set("x")).alias("turns"))
    speakers = (parts.select("conv_id", F.explode(F.array_distinct(F.col("turns.name"))).alias("speaker"))
                .where("speaker != 'system'").distinct())
    seen = parts.join(speakers, "conv_id").withColumn("pieces", rendered(F.col("turns"), F.col("speaker")))
    text = F.array_join(F.transform("pieces", lambda x: F.concat(x["head"], x["body"])), "")
    return seen.select("conv_id", "speaker", "part", F.size("turns").alias("n_turns"), text.alias("text"), learnt_spans(F.col("pieces")).alias("learnt"))
