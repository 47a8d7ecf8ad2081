"""Chat formatting: one training string per conversation, with a loss mask over assistant text.

Everything here is a Spark expression. A conversation's turns are collected and sorted, adjacent
turns of one role share a block, and the parts are concatenated::

    <|start|>user<|text|>first message<|next|>second message<|end|><|start|>assistant<|text|>...<|end|>

Control strings all begin with ``<|``. Inside texts and roles that sequence is written ``<\\|``
(and ``<\\|`` gets one more backslash, and so on), so a text can never act as a control string and
the original is restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text; other columns are ignored).

    Returns one row per conversation: ``conv_id``, ``formatted`` and ``segments``, the consecutive
    parts of ``formatted`` with ``loss`` true on the texts of ``trained_role``.

    Turns are ordered by ``turn``, then role and text; repeated rows all count. A null text or
    role is empty, a null turn comes first, and rows without ``conv_id`` make one conversation.
    An empty table gives no rows.
    """
    rows = turns.select("conv_id", F.struct(
        F.col("turn"),
        F.coalesce(F.col("role"), F.lit("")).alias("role"),
        F.coalesce(F.col("text"), F.lit("")).alias("text")).alias("row"))
    sorted_turns = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("turns"))

    def parts(row: Column, i: Column) -> Column:
        turns = F.col("turns")
        opens = F.when(i == 0, True).otherwise(F.get(turns, i - 1)["role"] != row["role"])
        closes = F.when(i == F.size(turns) - 1, True).otherwise(F.get(turns, i + 1)["role"] != row["role"])
        before = F.when(opens, F.concat(F.lit(START), escape(row["role"]), F.lit(TEXT))).otherwise(F.lit(NEXT))
        segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(segment(before, F.lit(False)),
                       segment(escape(row["text"]), row["role"] == trained_role),
                       segment(F.when(closes, F.lit(END)).otherwise(F.lit("")), F.lit(False)))

    segments = sorted_turns.select("conv_id", F.flatten(F.transform("turns", parts)).alias("segments"))
    return segments.select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds, in order."""
    literal = lambda control: control.replace("|", r"\|")
    blocks = F.filter(F.split(formatted, literal(END)), lambda block: block != "")

    def turns(block: Column) -> Column:
        role_and_body = F.split(F.substring(block, len(START) + 1, 2**31 - 1), literal(TEXT))
        return F.transform(F.split(role_and_body[1], literal(NEXT)), lambda text: F.struct(
            unescape(role_and_body[0]).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and report, from the formatted output alone, what each one holds:
    number and digest of its turns, and length and digest of the text under the loss mask."""
    formatted = format_conversations(turns)
    read = formatted.select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("trained"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained"), 256).alias("loss_sha256"), "formatted_chars")
