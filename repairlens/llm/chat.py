"""Render each dialogue once for every speaker, with that speaker as the assistant, by DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repairlens.operators.sequence import number_within_key

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """Text that cannot be taken for a marker: each "<|" gets a second bar. Replacing "<||" by "<|" restores it."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def header(role: Column, speaker: Column) -> Column:
    """How a turn is announced when `speaker` is the assistant: everyone else is a user with a name."""
    name = F.regexp_replace(role, r"[^\p{L}\p{N}_.-]", "_")
    who = F.when(role == speaker, "assistant").when(role == "system", "system").otherwise(F.concat(F.lit("user name="), name))
    return F.concat(F.lit(OPEN), who, F.lit("\n"))


def rotate_perspectives(turns: DataFrame, part_turns: int = 128) -> DataFrame:
    """Training text of every conversation from the view of each of its speakers.

    turns has conv_id, turn, role and text. In the view of a speaker, its turns are the assistant's, those of others are
    a named user's, and `system` turns stay as they are; `system` is a speaker of its own only in conversations where no
    one else speaks. Conversations are cut into parts of part_turns turns in order, whatever numbers these have, so that a
    conversation of any length is spread over many rows. Turns are numbered by a sort over many tasks, which runs at once.

    Returns conv_id, speaker, part (from 0, without gaps), n_turns, text and trained: the
    character ranges [start, end) that the speaker wrote, each with its closing marker. Turns of one number are ordered
    by role and text, and exact repeated rows count once. A null turn number counts as 0, a null role as `unknown` and a
    null text as empty; null conversation ids form one conversation. An empty table gives no rows, and other columns are
    ignored.
    """
    said = turns.select(
        F.struct("conv_id").alias("conv"),  # a struct joins null ids with each other
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        escaped(F.coalesce("text", F.lit(""))).alias("text"),
    ).distinct()
    roles = said.groupBy("conv", "role").count().drop("count")
    alone = roles.groupBy("conv").agg((F.max(F.col("role") != "system")).alias("others"))
    speakers = (
        roles.join(alone, "conv").filter(~F.col("others") | (F.col("role") != "system")).select("conv", F.col("role").alias("speaker"))
    )
    numbered = number_within_key(said, ["conv"], ["turn", "role", "text"], "place")
    parts = numbered.groupBy("conv", F.floor((F.col("place") - 1) / part_turns).alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )
    rendered = parts.join(speakers, "conv").withColumn(
        "pieces",
        F.transform(
            "turns",
            lambda t: F.struct(
                header(t["role"], F.col("speaker")).alias("head"),
                F.concat(t["text"], F.lit(CLOSE)).alias("body"),
                (t["role"] == F.col("speaker")).alias("own"),
            ),
        ),
    )

    def add(done: Column, piece: Column) -> Column:
        start = done["end"] + F.length(piece["head"])
        end = start + F.length(piece["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("end"), F.when(piece["own"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    empty = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return rendered.select(
        F.col("conv.conv_id").alias("conv_id"),
        "speaker",
        F.col("part").cast("long").alias("part"),
        F.size("turns").alias("n_turns"),
        F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "\n"), F.lit("\n")).alias("text"),
        F.aggregate("pieces", empty, add, lambda done: done["spans"]).alias("trained"),
    )
