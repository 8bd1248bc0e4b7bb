"""Rebuild chats from their event logs and render them for training.

A log holds the events of many conversations: streamed pieces of a message, edits that replace it,
and regenerations that start it anew. The events of each message are folded in order of their sequence
numbers, and the final messages are rendered with marked turns. Control characters in texts are
escaped, so any text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"
TRAINED_ROLE = "assistant"
# In escaped text the mark characters never appear, and every backslash starts one of these codes.
ESCAPES = [("\\", "\\b"), ("<", "\\l"), (">", "\\g")]
TURN, HEAD_END, TURN_END = "<turn ", ">\n", "</turn>\n"


def escape(text: Column) -> Column:
    """``text`` without the characters that mark turns."""
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def fold_messages(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, turn, role, text) of a log with conv_id, turn, seq, event, role, text.

    A ``delta`` adds its text, an ``edit`` replaces all text so far, and a ``regenerate`` discards it.
    The role is that of the last event that names one. Null texts are empty; events with equal numbers are
    taken in order of their kind and text, so row order never matters; other columns are ignored.
    """
    resets = F.max(F.when(F.col("event").isin(EDIT, REGENERATE), F.col("seq")))
    event = F.struct("seq", "event", F.coalesce("text", F.lit("")).alias("text"))
    messages = events.groupBy("conv_id", "turn").agg(
        F.max_by("role", F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("role"),
        resets.alias("reset"),
        F.sort_array(F.collect_list(event)).alias("log"),
    )
    left = F.filter("log", lambda e: F.col("reset").isNull() | (e["seq"] >= F.col("reset")))
    texts = F.transform(left, lambda e: F.when(e["event"] == REGENERATE, "").otherwise(e["text"]))
    return messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.array_join(texts, "").alias("text"))


def render_chats(messages: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One row per conversation: conv_id and ``segments``, the rendered text in order.

    Each segment has its ``text`` and whether it is ``trained`` on; joined, the segments are the formatted
    conversation. The loss mask covers the texts of ``trained_role`` and nothing else.
    """
    part = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    segments = F.array(
        part(F.concat(F.lit(TURN), escape(F.col("role")), F.lit(HEAD_END)), F.lit(False)),
        part(escape(F.col("text")), F.col("role") == trained_role),
        part(F.lit(TURN_END), F.lit(False)),
    )
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", segments.alias("segments")))).alias("turns"))
    return turns.select("conv_id", F.flatten("turns.segments").alias("segments"))


def formatted(segments: str = "segments") -> Column:
    """The conversation as one string."""
    return F.array_join(F.col(f"{segments}.text"), "")


def trained_text(segments: str = "segments") -> Column:
    """All text under the loss mask, as it was before escaping."""
    return unescape(F.array_join(F.filter(segments, lambda s: s["trained"])["text"], ""))


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    parts = F.split(text, TURN_END)
    turns = F.slice(parts, 1, F.size(parts) - 1)

    def turn(t: Column) -> Column:
        head = F.substring_index(t, HEAD_END, 1)
        role = F.substring(head, len(TURN) + 1, F.length(head))
        body = F.substring(t, F.length(head) + len(HEAD_END) + 1, F.length(t))
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return F.transform(turns, turn)


def chat_digests(events: DataFrame) -> DataFrame:
    """What every formatted conversation of an event log reads back as, by digests and lengths."""
    chats = render_chats(fold_messages(events)).select("conv_id", "segments", formatted().alias("formatted"))
    turns = chats.withColumn("turns", read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length(trained_text()).cast("long").alias("loss_chars"),
        F.sha2(trained_text().cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
