"""Column helpers shared by the operators."""

from storeledger.functions.columns import (
    branch_of,
    char_at,
    is_blank,
    money,
    qty,
    round_money,
    round_qty,
    set_char,
    text_equals_ignore_case,
)
from storeledger.functions.joins import bounded_broadcast, spread

__all__ = [
    "bounded_broadcast",
    "branch_of",
    "char_at",
    "is_blank",
    "money",
    "qty",
    "round_money",
    "round_qty",
    "set_char",
    "spread",
    "text_equals_ignore_case",
]
