"""Scalar column expressions used across the jobs.  All are built-in Spark functions, so they stay inside
whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
QTY = DecimalType(18, 4)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def branch_of(doc_no) -> Column:
    """The branch of a document: the first four characters of its number."""
    return F.substring(_col(doc_no), 1, 4)


def char_at(c, position: int) -> Column:
    """The character at a 1-based position, or an empty string past the end."""
    return F.substring(_col(c), position, 1)


def set_char(c, position: int, char: str) -> Column:
    """Replace the character at a 1-based position when the text is long enough; shorter text and null are
    returned unchanged (``overlay`` alone would append past the end)."""
    c = _col(c)
    return F.when(F.length(c) >= position, F.overlay(c, F.lit(char), F.lit(position), F.lit(1))).otherwise(c)


def is_blank(c) -> Column:
    """Null, or only white space."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def text_equals_ignore_case(c, value: str) -> Column:
    """Case-insensitive equality; white space still counts."""
    return F.lower(_col(c)) == value.lower()


def money(c) -> Column:
    return _col(c).cast(MONEY)


def qty(c) -> Column:
    return _col(c).cast(QTY)


def round_money(c) -> Column:
    """Round half up to cents (Spark's ``round`` is half up on decimals)."""
    return F.round(_col(c), 2).cast(MONEY)


def round_qty(c) -> Column:
    """Round half up to four decimals."""
    return F.round(_col(c), 4).cast(QTY)
