"""Conversations as training text with a loss mask, proved by a grammar round trip.

Every turn stands between the marks of its role.  A conversation is rendered as
it is, read back by the template's grammar and compared with its source.  Where
they differ, or where a text holds a mark that a tokenizer would take for a control
token, the conversation is rendered again with escaped texts, which read back as
they were.

An escape puts a backslash after the first character of a mark.  Marks that
already have backslashes there get one more, so that every text can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Opening and closing mark of each role.
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
# A turn of any other role names it between the first two marks.
OTHER = ("[ROLE]", "[TEXT]", "[/TEXT]")

_REST = r"<SYS>>|</SYS>>|INST\]|/INST\]|s>|/s>|ROLE\]|TEXT\]|/TEXT\]"
BARE = rf"([<\[])(\\*)({_REST})"
ESCAPED = rf"([<\[])\\(\\*)({_REST})"
TURN = r"(?s)<<SYS>>.*?<</SYS>>|\[INST\].*?\[/INST\]|<s>.*?</s>|\[ROLE\].*?\[TEXT\].*?\[/TEXT\]"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(BARE), F.lit(r"$1\\$2$3"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(ESCAPED), F.lit("$1$2$3"))


def holds_mark(turn: Column) -> Column:
    """Whether a turn's text, or a role that the template has to name, holds a mark."""
    return turn["text"].rlike(BARE) | turn["role"].rlike(BARE)


def _segment(text: Column, loss: bool | Column = False) -> Column:
    loss = F.lit(loss) if isinstance(loss, bool) else loss
    return F.struct(text.alias("text"), loss.alias("loss"))


def render(turns: Column) -> Column:
    """Segments ``(text, loss)`` of an array of ``(role, text)`` turns; together they are the formatted text."""
    def one(turn: Column) -> Column:
        role, opening, closing = turn["role"], F.concat(F.lit(OTHER[0]), turn["role"], F.lit(OTHER[1])), F.lit(OTHER[2])
        for name, (first, last) in MARKS.items():
            opening = F.when(role == name, F.lit(first)).otherwise(opening)
            closing = F.when(role == name, F.lit(last)).otherwise(closing)
        return F.array(_segment(opening), _segment(turn["text"], role == "assistant"), _segment(closing))

    return F.flatten(F.transform(turns, one))


def formatted(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parse(text: Column) -> Column:
    """The ``(role, text)`` turns of a formatted text, unescaped."""
    def one(turn: Column) -> Column:
        named = F.instr(turn, OTHER[1])
        role = F.substring(turn, F.lit(len(OTHER[0]) + 1), named - len(OTHER[0]) - 1)
        start, drop = named + len(OTHER[1]), F.lit(len(OTHER[2]))
        for name, (first, last) in MARKS.items():
            this = F.startswith(turn, F.lit(first))
            role = F.when(this, F.lit(name)).otherwise(role)
            start = F.when(this, F.lit(len(first) + 1)).otherwise(start)
            drop = F.when(this, F.lit(len(last))).otherwise(drop)
        body = F.substring(turn, start, F.length(turn) - drop - start + 1)
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return F.transform(F.regexp_extract_all(text, F.lit(TURN), F.lit(0)), one)


def _kept(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that later expressions read rather than compute again for each element."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, segments, formatted, escaped``.

    ``segments`` is the loss mask: pieces of the formatted text with ``loss``
    true for what an assistant said.  Turns are in order of ``turn`` (null
    first), then role and text.  Null roles and texts count as empty, repeated
    rows as turns of their own.  An assembled conversation must fit in a row.
    Fails if an escaped conversation does not read back as its source.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.transform(F.array_sort(F.collect_list(said)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    sources = conversations.groupBy("conv_id").agg(ordered.alias("turns"))
    plain = _kept(sources, "plain", render(F.col("turns")))
    tried = _kept(plain, "escaped", F.exists("turns", holds_mark) | (parse(formatted(F.col("plain"))) != F.col("turns")))
    safe = F.transform("turns", lambda t: F.struct(
        F.when(t["role"].isin(*MARKS), t["role"]).otherwise(escape(t["role"])).alias("role"), escape(t["text"]).alias("text")
    ))
    chosen = _kept(tried, "segments", F.when(F.col("escaped"), render(safe)).otherwise(F.col("plain")))
    text = _kept(chosen, "_text", formatted(F.col("segments")))
    proved = ~F.col("escaped") | (parse(F.col("_text")) == F.col("turns"))
    checked = F.when(proved, F.col("_text")).otherwise(F.raise_error(F.lit("a conversation does not read back")).cast("string"))
    return text.select("conv_id", "segments", checked.alias("formatted"), "escaped")


def summarize_formatted(formatted_rows: DataFrame) -> DataFrame:
    """Turn counts and digests of conversations, read back from their formatted text and mask."""
    read = _kept(formatted_rows, "turns", parse(F.col("formatted")))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = _kept(read, "learned", learned)
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
