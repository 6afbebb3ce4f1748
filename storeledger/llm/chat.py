"""Chat formatting with a grammar round trip, in DataFrame functions only.

A turn is written as ``### Role: text</turn>`` and a line feed.  Every turn is read back by the parser below as soon as it is written; if
the reading differs from the source, its text is written again with the control strings escaped, so that only texts that
need it carry escapes.  The loss mask covers the texts of the assistant's turns.

Escaping replaces each control string by a backslash and a digit, so that no control string is left in the text:

====================  =====
``\\``                 ``\\0``
``###``               ``\\1``
``</turn>``           ``\\2``
``:`` (roles only)    ``\\3``
====================  =====

Defined cases: a null text or role counts as empty.  Turns are ordered by their number, nulls first, then by role and text;
repeated rows are repeated turns.  Rows without a conversation id form one conversation.  An empty table has none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, STOP = "### ", "</turn>\n"
_ESCAPES = {"\\": "\\0", "###": "\\1", "</turn>": "\\2"}
_ROLE_ESCAPES = _ESCAPES | {":": "\\3"}


def _escape(text: Column, escapes: dict[str, str] = _ESCAPES) -> Column:
    for plain, escaped in escapes.items():
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column, escapes: dict[str, str] = _ESCAPES) -> Column:
    """The source of an escaped text; a text without escapes is its own source."""
    for plain, escaped in reversed(escapes.items()):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def _head(role: Column) -> Column:
    """Roles are written with a capital letter when that can be undone."""
    shown = F.when(role.isin("system", "user", "assistant"), F.initcap(role)).otherwise(
        F.concat(F.lit("="), _escape(role, _ROLE_ESCAPES)))
    return F.concat(F.lit(START), shown, F.lit(": "))


def parse(formatted: Column) -> Column:
    """The turns (array of role and text) of a formatted conversation."""
    def turn(part: Column) -> Column:
        colon = F.position(F.lit(": "), part)
        shown = F.substring(part, F.lit(len(START) + 1), colon - len(START) - 1)
        role = F.when(F.startswith(shown, F.lit("=")), unescape(F.substring(shown, F.lit(2), F.length(shown)), _ROLE_ESCAPES)).otherwise(F.lower(shown))
        return F.struct(role.alias("role"), unescape(F.substring(part, colon + 2, F.length(part))).alias("text"))

    parts = F.split(formatted, STOP)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def _segments(turn: Column) -> Column:
    """What a turn adds to the formatted text, and whether the loss mask covers it."""
    def written(text: Column) -> Column:
        return F.concat(_head(turn["role"]), text, F.lit(STOP))

    source = F.array(F.struct(turn["role"].alias("role"), turn["text"].alias("text")))
    text = F.when(parse(written(turn["text"])) == source, turn["text"]).otherwise(_escape(turn["text"]))
    return F.array(F.struct(_head(turn["role"]).alias("text"), F.lit(False).alias("loss")),
                   F.struct(text.alias("text"), (turn["role"] == "assistant").alias("loss")),
                   F.struct(F.lit(STOP).alias("text"), F.lit(False).alias("loss")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): conv_id, ``formatted`` text, and ``segments``, the
    same text in pieces (text, loss), of which the loss mask covers those with ``loss``."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    segments = F.flatten(F.transform("turns", _segments))
    return (grouped.select("conv_id", segments.alias("segments"))
            .select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what is read back from the formatted text and its loss mask."""
    read = format_conversations(turns).select(
        "conv_id", "formatted", parse(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"),
                       F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
