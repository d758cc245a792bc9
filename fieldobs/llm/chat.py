"""Conversations as training text, one example for every assistant turn.

A turn is written as ``<s>role``, a line break, its text and ``</s>`` with a line break. Control
strings that chat models know (``<s>``, ``</s>``, ``[INST]``, ``[/INST]``, ``<<SYS>>``, ``<</SYS>>``) get a
backslash after their first character when they occur inside a text, and one more if they have some
already, so that a text can neither end its turn nor start another, and reads back unchanged.

Everything here is DataFrame operations. A conversation is one text in the end, so its turns meet in
one row; conversations are independent of each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTROL = r"(/?s>|/?INST\]|</?SYS>>)"
TURN_START, TURN_END = "<s>", "</s>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id``: ``formatted`` and ``replies``, where each assistant turn's text
    stands in it (``start`` from 1, ``length``, in characters).

    Turns are in order of ``turn``, then ``role`` and text; null turns come first, and a repeated row
    is a turn of its own. A null text or role is empty, and a line break in a role becomes a space.
    Other columns are ignored.
    """
    role = F.translate(F.coalesce("role", F.lit("")), "\n", " ")
    rows = turns.select("conv_id", F.struct(
        F.col("turn"), escape(role).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text")).alias("said"))
    said = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    marks = len(TURN_START) + 1 + len(TURN_END)

    def add(state: Column, turn: Column) -> Column:
        start = state["end"] + len(TURN_START) + F.length(turn["role"]) + 2
        reply = F.struct(start.alias("start"), F.length(turn["text"]).alias("length"))
        return F.struct(
            (state["end"] + F.length(turn["role"]) + F.length(turn["text"]) + marks).alias("end"),
            F.when(turn["role"] == "assistant", F.array_append(state["replies"], reply))
            .otherwise(state["replies"]).alias("replies"))

    none = F.array().cast("array<struct<start:int,length:int>>")
    ends = F.aggregate("said", F.struct(F.lit(0).alias("end"), none.alias("replies")), add)
    text = F.array_join(F.transform("said", lambda t: F.concat(
        F.lit(TURN_START), t["role"], F.lit("\n"), t["text"], F.lit(TURN_END))), "")
    return said.select("conv_id", text.alias("formatted"), ends["replies"].alias("replies"))


def reply_examples(formatted: DataFrame) -> DataFrame:
    """One row for each assistant turn: ``example`` (from 0), ``context`` (all that stands before the
    reply) and ``reply``, the only text to train on. Other columns of ``formatted`` are kept.

    A conversation without an assistant turn has one row with nulls.
    """
    return formatted.select("*", F.posexplode_outer("replies").alias("example", "at")).select(
        *[c for c in formatted.columns if c != "replies"], "example",
        F.substring("formatted", F.lit(1), F.col("at.start") - 1).alias("context"),
        F.substring("formatted", F.col("at.start"), F.col("at.length")).alias("reply"))


def read_turns(formatted: Column | str) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    chunks = F.filter(F.split(formatted, TURN_END), lambda c: c != "")
    return F.transform(chunks, lambda c: F.struct(
        unescape(F.substring_index(F.substr(c, F.lit(len(TURN_START) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(c, F.locate("\n", c) + 1)).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What each conversation's training text holds, read back from it: turns and trainable text.

    ``context_chars`` is the length of all its examples' contexts together, which is what the examples take
    beside their replies.
    """
    known = format_conversations(turns).withColumn("turns", read_turns("formatted")).select(
        "conv_id", "formatted", "replies", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
            t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
    trained = reply_examples(known).groupBy("conv_id").agg(
        *[F.first(c).alias(c) for c in ("n_turns", "turns_sha256", "formatted_chars")],
        F.coalesce(F.sum(F.length("context")), F.lit(0)).alias("context_chars"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "reply"))),
                                 lambda e: unescape(F.coalesce(e["reply"], F.lit("")))), "").alias("loss"))
    return trained.select("conv_id", "n_turns", "turns_sha256",
                          F.length("loss").cast("long").alias("loss_chars"),
                          F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars", "context_chars")
