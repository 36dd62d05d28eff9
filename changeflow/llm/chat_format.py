"""Render dialogues for training, once from the perspective of every speaker.

In each rendering one participant is the assistant whose words are learned, the others
are users with their names, and the loss mask covers exactly the assistant's words.
Long dialogues are rendered in parts; each part has a rendering for every participant of
the whole dialogue and starts with the instructions given before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.arrays import let, running

START, END = "<|im_start|>", "<|im_end|>"

#: Turn numbers rendered together. Longer dialogues become several parts, so that no
#: dialogue has to fit into one task or one training example.
TURNS_PER_PART = 64

#: The role whose turns are instructions to all participants.
SYSTEM = "system"


def _rendered(turns: Column, speaker: Column) -> Column:
    """Each turn as a struct of ``head``, ``body`` and ``own``."""

    def one(t: Column) -> Column:
        own = t["role"].eqNullSafe(speaker) & speaker.isNotNull()
        name = (
            F.when(own, "assistant")
            .when(t["role"] == SYSTEM, SYSTEM)
            .when(t["role"].isNull(), "user")
            .otherwise(F.concat(F.lit("user name="), F.regexp_replace(t["role"], r"\s+", "_")))
        )
        # Template marks inside a turn are broken up, so that no text can open or close a turn.
        body = F.replace(F.coalesce(t["text"], F.lit("")), F.lit("<|"), F.lit("< |"))
        return F.struct(
            F.concat(F.lit(START), name, F.lit("\n")).alias("head"),
            F.concat(body, F.lit(END + "\n")).alias("body"),
            own.alias("own"),
        )

    return F.transform(turns, one)


def _learned(pieces: Column) -> Column:
    """Character spans (start, end) of the assistant's words with their closing mark."""
    sizes = F.transform(pieces, lambda p: F.length(p["head"]) + F.length(p["body"]))
    ends = running(sizes, F.lit(0), lambda a, b: a + b)
    spans = F.zip_with(
        pieces,
        ends,
        lambda p, end: F.struct(
            p["own"].alias("own"), (end - F.length(p["body"])).alias("start"), (end - 1).alias("end")
        ),
    )
    return F.transform(
        F.filter(spans, lambda s: s["own"]), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))
    )


def rotate_perspectives(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """One row per dialogue part and speaker of the whole dialogue.

    Columns: the dialogue's id, ``part``, ``speaker``, ``text`` and ``learned`` (spans of
    code points, end excluded). Turns are ordered by number, then role, then text; repeated
    turns stay. Turns without a number come first in a part of their own (null). A null text
    is an empty turn; a null role is a nameless user who gets no rendering. The system's turns
    of earlier parts come first in each part, equal ones once. Parts of a dialogue in which
    nobody but the system speaks have one row without speaker and spans.
    """
    rows = turns.select(
        F.col(id_col).alias("id"), F.floor(F.col(turn_col) / turns_per_part).cast("bigint").alias("part"),
        F.struct(
            F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text")
        ).alias("turn"),
    )
    parts = rows.groupBy("id", "part").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    is_system = F.col("turn.role").eqNullSafe(SYSTEM)
    # One row per speaker and per different instruction; the first place of an instruction counts.
    known = rows.groupBy("id", "turn.role", F.when(is_system, F.col("turn.text")).alias("instruction")).agg(
        F.min(F.when(is_system, F.struct("part", "turn"))).alias("given")
    )
    dialogues = known.groupBy(F.col("id").alias("dialogue")).agg(
        F.collect_set(F.when(F.col("role") != SYSTEM, F.col("role"))).alias("speakers"),
        F.sort_array(F.collect_list("given")).alias("given"),
    )
    earlier = F.filter("given", lambda g: F.col("part").isNotNull() & (g["part"].isNull() | (g["part"] < F.col("part"))))
    seen = parts.join(dialogues, F.col("id").eqNullSafe(F.col("dialogue"))).select(
        "id", "part", F.concat(F.transform(earlier, lambda g: g["turn"]), "turns").alias("turns"),
        F.explode_outer("speakers").alias("speaker"),
    )
    pieces = seen.select("id", "part", "speaker", _rendered(F.col("turns"), F.col("speaker")).alias("pieces"))
    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "")
    return pieces.select(
        F.col("id").alias(id_col), "part", "speaker", text.alias("text"), let(F.col("pieces"), _learned).alias("learned")
    )
