"""Document numbers: branch prefix, two-digit year, zero-padded sequence.

New documents get consecutive numbers per prefix after the highest number already issued.  The sequence is a
count in a total order over ranges of documents, so that one busy branch is still numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.windows import global_row_number


def pad_sequence(seq, width: int):
    """Left-pad with zeros to ``width``; longer numbers are kept whole, never truncated."""
    s = seq.cast("string")
    return F.when(F.length(s) > width, s).otherwise(F.lpad(s, width, "0"))


def highest_sequences(existing: DataFrame, number_col: str, year_code: str, prefix_len: int = 4) -> DataFrame:
    """Highest issued sequence per prefix among ``existing`` numbers of the given year."""
    pre = F.substring(number_col, 1, prefix_len)
    year = F.substring(number_col, prefix_len + 1, len(year_code))
    seq = F.expr(f"try_cast(substring({number_col}, {prefix_len + len(year_code) + 1}) AS BIGINT)")
    return (existing.filter(year == year_code).groupBy(pre.alias("_issued_prefix"))
            .agg(F.max(seq).alias("_last")))


def assign_document_numbers(rows: DataFrame, prefix_col: str, order: list[str], year_code: str,
                            number_col: str = "document_no", existing: DataFrame | None = None,
                            existing_col: str | None = None, width: int = 6) -> DataFrame:
    """Add ``number_col`` = prefix + year + sequence, counted per prefix in ``order`` after the highest
    sequence among ``existing`` numbers (none means start at 1).  ``order`` must be a total order.
    The rows are written once to the shared folder, so the work that produces them isn't repeated."""
    numbered = global_row_number(rows, order, "_seq", keys=[prefix_col])
    if existing is not None:
        last = highest_sequences(existing, existing_col or number_col, year_code)
        numbered = (numbered.join(last, numbered[prefix_col] == last["_issued_prefix"], "left")
                    .withColumn("_seq", F.col("_seq") + F.coalesce("_last", F.lit(0)))
                    .drop("_issued_prefix", "_last"))
    return (numbered.withColumn(number_col, F.concat(F.col(prefix_col), F.lit(year_code),
                                                     pad_sequence(F.col("_seq"), width)))
            .drop("_seq"))
