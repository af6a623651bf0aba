"""Formats conversations as training text that marks turns and what to learn.

The turns of a conversation are collected as structs and sorted; adjacent turns of
one role become one block, and all blocks are joined to a text. Control strings
inside texts get a backslash, so that no message can end its turn or begin another
one, and reading the text gives back every turn as it was. All steps are built-in
expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, ROLE_END, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
#: What follows the first character of a control string, of this template or other usual ones.
_CONTROL = r"(?=\|\w+\|>|/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """Text with a backslash more after the first character of each control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", "$1$2")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def same_role_blocks(turns: Column) -> Column:
    """Blocks of a role and its adjacent texts, from an array of turns in order."""

    def blocks(starts: Column) -> Column:
        def block(start: Column, k: Column) -> Column:
            stop = F.coalesce(F.get(starts, k + 1), F.size(turns))
            texts = F.transform(F.slice(turns, start + 1, stop - start), lambda t: t["text"])
            return F.struct(F.get(turns, start)["role"].alias("role"), texts.alias("texts"))

        return F.transform(starts, block)

    places = F.sequence(F.lit(0), F.size(turns) - 1)
    return _once(F.filter(places, lambda k: (k == 0) | (F.get(turns, k)["role"] != F.get(turns, k - 1)["role"])), blocks)


def _segments(block: Column) -> Column:
    """The pieces of text of a block, and whether each is to be learned."""

    def piece(text: Column, learned: bool | Column) -> Column:
        return F.struct(text.alias("text"), F.lit(learned).alias("loss"))

    learned = block["role"] == LEARNED_ROLE
    head = F.concat(F.lit(START), block["role"], F.lit(ROLE_END))
    texts = F.transform(block["texts"], lambda t, k: F.array(piece(F.when(k == 0, head).otherwise(F.lit(NEXT)), False), piece(t, learned)))
    return F.concat(F.flatten(texts), F.array(piece(F.lit(END + "\n"), False)))


def format_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Per conversation ``conv_id`` and ``segments``, which make up its text one after another.

    Each segment has ``text`` and ``loss``, true for what the assistant said. Turns
    without a number come first; equal numbers are ordered by role, then text. A
    null role or text is empty. Repeated rows are turns of their own, and rows
    without an id form one conversation.
    """
    said = F.struct(F.col(turn).alias("turn"), escape(F.coalesce(role, F.lit(""))).alias("role"), escape(F.coalesce(text, F.lit(""))).alias("text"))
    talks = turns.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    blocks = _once(F.col("turns"), same_role_blocks)
    return talks.select("conv_id", F.flatten(F.transform(blocks, _segments)).alias("segments"))


def formatted_text(segments: Column | str) -> Column:
    """The whole text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column | str) -> Column:
    """All text under the loss mask, as it was said."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of ``role`` and ``text``."""

    def parts(text: Column, mark: str) -> Column:
        return F.split(text, rf"\Q{mark}\E")

    def turns(block: Column) -> Column:
        role, texts = F.get(parts(block, ROLE_END), F.lit(0)), F.get(parts(block, ROLE_END), F.lit(1))
        said = parts(F.get(parts(texts, END), F.lit(0)), NEXT)
        return F.transform(said, lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    blocks = parts(formatted, START)
    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.greatest(F.size(blocks) - 1, F.lit(0))), turns))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per formatted conversation, checksums of its turns and of what is learned from it, as read back from its text."""
    read = formatted.select("conv_id", formatted_text("segments").alias("whole"), learned_text("segments").alias("learned"))
    read = read.select("conv_id", "whole", "learned", read_turns(F.col("whole")).alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("whole").cast("long").alias("formatted_chars"),
    )
