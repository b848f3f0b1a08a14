"""Format conversations as training text, reversibly.

A block of turns by one role reads
``<|im_start|>role<|im_sep|>text<|im_end|>``; further turns of the same role in
a row join the block behind another ``<|im_sep|>``.  Control strings inside
texts are escaped with a backslash, so ``read_turns`` gives back every turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BETWEEN, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def _escape(text: Column) -> Column:
    """No escaped text holds ``<|``, with which every control string begins."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", learn_from: str = "assistant"
) -> DataFrame:
    """One row per conversation: ``conv_col``, ``formatted`` and ``segments``.

    The texts of ``segments`` make up ``formatted``; ``loss`` marks those that a
    model should learn to write, which are the texts of the role ``learn_from``.
    Turns are ordered by number, then role, then text, null numbers first.
    Repeated rows stay repeated turns, null texts and roles are empty ones, and
    rows with a null conversation id form one conversation.  Other columns are
    ignored.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    sorted_turns = turns.groupBy(conv_col).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    roles = F.transform("turns", lambda t: t["role"])
    nobody = F.array(F.lit(None).cast("string"))
    beside = sorted_turns.select(
        conv_col,
        F.arrays_zip(
            "turns",
            F.concat(nobody, F.slice(roles, F.lit(1), F.size("turns") - 1)).alias("before"),
            F.concat(F.slice(roles, F.lit(2), F.size("turns")), nobody).alias("after"),
        ).alias("turns"),
    )

    def parts(item: Column) -> Column:
        role, text = item["turns"]["role"], item["turns"]["text"]
        opening = F.when(item["before"].eqNullSafe(role), F.lit(BETWEEN)).otherwise(F.concat(F.lit(START), _escape(role), F.lit(BETWEEN)))
        closing = F.when(item["after"].eqNullSafe(role), F.lit("")).otherwise(F.lit(END))
        return F.array(
            F.struct(opening.alias("text"), F.lit(False).alias("loss")),
            F.struct(_escape(text).alias("text"), (role == learn_from).alias("loss")),
            F.struct(closing.alias("text"), F.lit(False).alias("loss")),
        )

    segments = beside.select(conv_col, F.flatten(F.transform("turns", parts)).alias("segments"))
    return segments.select(conv_col, F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The (role, text) of every turn in a formatted conversation."""
    blocks = F.split(formatted, r"<\|im_end\|>", -1)

    def turns(fields: Column) -> Column:
        texts = F.slice(fields, F.lit(2), F.size(fields))
        return F.transform(texts, lambda text: F.struct(_unescape(fields[0]).alias("role"), _unescape(text).alias("text")))

    inner = F.transform(F.filter(blocks, lambda b: b != ""), lambda b: F.split(F.substring(b, F.lit(len(START) + 1), F.length(b)), r"<\|im_sep\|>", -1))
    return F.flatten(F.transform(inner, turns))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask as it was said, nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: _unescape(s["text"])), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and digest what the result says when read back."""
    formatted = format_chats(turns).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
