"""Render a dialogue once for each of its speakers, with DataFrame functions only.

In each rendering one speaker is the assistant and everybody else is a user
with a name.  The mask covers what the assistant writes, so a model can be
trained to speak for any party.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"
MASK = "array<struct<start: int, end: int>>"


def escape_marks(text: Column) -> Column:
    """Text in which nothing looks like a mark: ``<|`` becomes ``<\\|``, and each longer form gets one more backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """(conv_id, speaker, n_turns, text, mask) for every speaker of every conversation in (conv_id, turn, role, text).

    A turn is written as ``<|role|>``, for a user followed by the name, then
    the text and ``<|end|>``.  ``mask`` lists the assistant's texts with their
    ends, in code points, the end exclusive.  System turns belong to every
    rendering and have none of their own.  What looks like such a mark in a
    text or name is escaped, so no text can pass for a turn.

    Repeated rows count once.  Turns with equal numbers are ordered by role
    and text; a null turn number counts as 0, a null role as the speaker
    ``unknown``, a null text as empty.  A row without conv_id is a conversation
    of its own.  A conversation of system turns alone gives no row.
    """
    clean = turns.select(
        "conv_id",
        F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id()).alias("alone"),
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        escape_marks(F.coalesce("role", F.lit("unknown"))).alias("role"),
        escape_marks(F.coalesce("text", F.lit(""))).alias("text"),
    )
    dialogues = clean.groupBy("conv_id", "alone").agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
    speakers = F.array_distinct(F.filter(F.col("turns")["role"], lambda role: role != SYSTEM))
    seats = dialogues.select("conv_id", "turns", F.explode(speakers).alias("speaker"))
    speaker, end = F.col("speaker"), F.lit("<|end|>\n")

    def opening(turn: Column) -> Column:
        return F.when(turn["role"] == speaker, "<|assistant|>\n").when(turn["role"] == SYSTEM, "<|system|>\n").otherwise(F.concat(F.lit("<|user|>"), turn["role"], F.lit("\n")))

    def advance(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(opening(turn))
        stop = begin + F.length(turn["text"]) + F.length(F.lit("<|end|>"))
        span = F.struct(begin.alias("start"), stop.alias("end"))
        return F.struct((stop + 1).alias("at"), F.when(turn["role"] == speaker, F.array_append(state["mask"], span)).otherwise(state["mask"]).alias("mask"))

    return seats.select(
        "conv_id",
        "speaker",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: F.concat(opening(t), t["text"], end)), "").alias("text"),
        F.aggregate("turns", F.struct(F.lit(0).alias("at"), F.array().cast(MASK).alias("mask")), advance, lambda s: s["mask"]).alias("mask"),
    )
