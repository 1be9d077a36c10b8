"""Chat transcripts from event logs, formatted for training, with DataFrame functions only.

A log holds what happened to each message: text streamed in parts, edits and
regenerations. Folding it gives the final messages; rendering joins them into
one text, marked so that it can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"


def escape(text: Column) -> Column:
    """Text in which nothing looks like a mark: each ``<|``, with any backslashes inside, gets one more backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Inverse of ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages ``(conv_id, message, role, text)`` of a log.

    ``events`` has ``conv_id``, ``seq`` (order within the conversation),
    ``message`` (position of the message concerned), ``role``, ``kind`` and
    ``text``. A ``delta`` appends its text; an ``edit`` replaces all before it
    by its text; a ``regenerate`` discards all before it. NULL texts are empty,
    a message's role is its first known one. Events of equal ``seq`` apply in
    the order of their texts. Each message is folded on its own, so a long
    conversation spreads over many tasks.
    """
    message = Window.partitionBy("conv_id", "message")
    restart = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq"))).over(message)
    part = F.when(F.col("kind") == "regenerate", "").otherwise(F.coalesce("text", F.lit("")))
    live = events.select("conv_id", "message", "seq", "role", part.alias("part"), restart.alias("restart"))
    parts = F.sort_array(F.collect_list(F.when(F.col("restart").isNull() | (F.col("seq") >= F.col("restart")), F.struct("seq", "part"))))
    first_role = F.min(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))["role"]
    folded = live.groupBy("conv_id", "message").agg(parts.alias("parts"), first_role.alias("role"))
    return folded.select("conv_id", "message", "role", F.array_join("parts.part", "").alias("text"))


def render(messages: DataFrame, learn_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: ``segments``, whose texts joined are the formatted conversation.

    A segment has ``text`` and ``loss``, true for the texts of ``learn_roles``,
    which a model is to learn; marks and other texts are context. NULL roles
    and texts are empty ones. The array of a conversation is one row, as the
    formatted text has to be; nothing else of it meets in one task.
    """
    role, text = (escape(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    head = F.concat(F.lit(START), role, F.lit(MESSAGE))
    loss = F.coalesce(F.col("role").isin(*learn_roles), F.lit(False))
    turn = messages.select("conv_id", F.struct("message", head.alias("head"), text.alias("text"), loss.alias("loss")).alias("turn"))
    turns = turn.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def segment(value: Column, learnt: Column) -> Column:
        return F.struct(value.alias("text"), learnt.alias("loss"))

    marked = F.transform("turns", lambda t: F.array(segment(t["head"], F.lit(False)), segment(t["text"], t["loss"]), segment(F.lit(END), F.lit(False))))
    return turns.select("conv_id", F.flatten(marked).alias("segments"))


def formatted(segments: Column | str) -> Column:
    """The whole text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learnt_text(segments: Column | str) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_back(text: Column | str) -> Column:
    """Array of ``(role, text)`` that a formatted conversation holds."""
    turns = F.filter(F.split(text, r"<\|end\|>"), lambda t: t != "")
    halves = F.transform(turns, lambda t: F.split(F.substr(t, F.lit(len(START) + 1)), r"<\|message\|>"))
    return F.transform(halves, lambda h: F.struct(unescape(h[0]).alias("role"), unescape(h[1]).alias("text")))
