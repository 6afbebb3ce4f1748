"""Daily register report (Z-reading) for every registered terminal and closed day.

Shift summaries are summed per (terminal, day) first; the as-of lookups (previous accumulated sales and the
end-of-day counter) then run on that daily table, whose size is bounded by terminals x days, never by the
number of shifts.  The terminal list is a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from storeledger.functions import bounded_broadcast, is_blank

CLOSED = "2"
MONEY_MEASURES = [
    "opening_balance", "cash_pulled", "sales", "vat_sales", "vat_amount", "non_vat_sales", "zero_rated",
    "discount", "disability_discount", "vat_discount", "returns", "void_amount", "accumulated_sales", "cash",
    "cheque", "card", "charged", "service_charge", "reprint_amount", "cancelled_amount", "gift",
]
COUNT_MEASURES = ["void_count", "discount_count", "disability_count", "return_count", "cancel_count",
                  "reprint_count"]
M18 = DecimalType(18, 2)
DAY = ["terminal_id", "business_date"]


def closed_shifts(shift_summary: DataFrame) -> DataFrame:
    return shift_summary.filter(F.col("status") == CLOSED)


def daily_totals(shift_summary: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Closed shifts per (terminal, day) and the sum of each measure (null only when every value is null)."""
    measures = measures or MONEY_MEASURES + COUNT_MEASURES
    return closed_shifts(shift_summary).groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("shifts"), *[F.sum(m).alias(m) for m in measures])


def _latest_close() -> Column:
    """Per closed shift: (closed time, accumulated sales) for picking the shift closed last; null amounts
    count as 0 and a shift without a closing time takes no part."""
    return F.when(F.col("closed_at").isNotNull(),
                  F.struct(F.col("closed_at").alias("t"),
                           F.coalesce(F.col("accumulated_sales"), F.lit(0)).cast(M18).alias("a")))


def _accumulated_before(latest: str) -> Column:
    """Over a daily table with one row per (terminal, day) carrying ``latest`` (see ``_latest_close``): the
    amount of the latest close on any strictly earlier day, or 0."""
    earlier = Window.partitionBy("terminal_id").orderBy("business_date").rowsBetween(
        Window.unboundedPreceding, -1)
    return F.coalesce(F.max(latest).over(earlier)["a"], F.lit(0)).cast(M18)


def previous_accumulated_sales(shift_summary: DataFrame) -> DataFrame:
    """Per closed (terminal, day): accumulated sales of the terminal's shift closed last on any strictly earlier
    day (ties to the larger amount; null amounts count as 0), or 0.  An older day closed later wins, so this is a
    running maximum of (closed_at, amount) over earlier days, not a lag."""
    days = closed_shifts(shift_summary).groupBy(*DAY).agg(F.max(_latest_close()).alias("_best"))
    return days.select(*DAY, _accumulated_before("_best").alias("previous_accumulated"))


def terminal_lookup(terminal: DataFrame) -> DataFrame:
    return bounded_broadcast(terminal.select("terminal_id", "terminal_no", "eod_counter", "tenant_id",
                                             F.col("branch_code").alias("terminal_branch")))


def end_of_day_counters(shift_summary: DataFrame, terminal: DataFrame) -> DataFrame:
    """Per closed (terminal, day): the terminal's current counter minus the number of its branch's closed days
    strictly later than that day (may be negative); 0 for a terminal with no terminal row."""
    term = terminal_lookup(terminal)
    days = closed_shifts(shift_summary).select(*DAY).distinct().join(term, "terminal_id", "left")
    branch_days = days.filter(F.col("terminal_branch").isNotNull()).select(
        "terminal_branch", "business_date").distinct()
    later = Window.partitionBy("terminal_branch").orderBy(F.col("business_date").desc())
    ranked = branch_days.withColumn("_later", F.row_number().over(later) - 1)
    out = days.join(ranked, ["terminal_branch", "business_date"], "left")
    counter = F.when(F.col("eod_counter").isNull(), F.lit(0)).otherwise(F.col("eod_counter") - F.col("_later"))
    return out.select(*DAY, counter.cast("bigint").alias("counter"))


def _vat_part(c: Column) -> Column:
    """VAT inside a VAT-inclusive amount, x * 0.12 / 1.12, written as x * 3 / 28 and rounded half up to cents.
    The division keeps 6 decimals, which cannot move a cent boundary for 2-decimal inputs."""
    return F.round(c * F.lit(3) / F.lit(28), 2).cast(M18)


def z_reading(shift_summary: DataFrame, terminal: DataFrame, start: str, end: str) -> DataFrame:
    """Report values for every terminal with a tenant id and every closed day in [start, end].

    The shifts are aggregated once per (terminal, day), together with each day's latest close.  The as-of
    values are windows over that daily table, computed over all days before the range is applied: previous
    accumulated sales per terminal, and the counter per branch, where the number of the branch's later closed
    days is the dense rank of the day, latest first, less one.  A terminal without a branch gets no counter
    (shown as 0), as in ``end_of_day_counters``."""
    check_range(start, end)
    measures = MONEY_MEASURES + COUNT_MEASURES
    days = closed_shifts(shift_summary).groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("shifts"), *[F.sum(m).alias(m) for m in measures],
        F.max(_latest_close()).alias("_best"))
    days = days.withColumn("previous_accumulated", _accumulated_before("_best")).drop("_best")
    term = terminal_lookup(terminal)
    later = Window.partitionBy("terminal_branch").orderBy(F.col("business_date").desc())
    later_days = F.when(F.col("terminal_branch").isNotNull(), F.dense_rank().over(later) - 1)
    counter = F.when(F.col("eod_counter").isNull(), F.lit(0)).otherwise(F.col("eod_counter") - later_days)
    day = (days.join(term, "terminal_id", "inner").withColumn("counter", counter.cast("bigint"))
           .filter(~is_blank("tenant_id"))
           .filter(F.col("business_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))))

    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    sales, disc, dis, ret = z("sales"), z("discount"), z("disability_discount"), z("returns")
    vat_disc, non_vat, card = z("vat_discount"), z("non_vat_sales"), z("card")
    counter = F.coalesce(F.col("counter"), F.lit(0))
    prev_acc = F.coalesce(F.col("previous_accumulated"), F.lit(0))
    return day.select(
        "tenant_id", "terminal_id", "terminal_no", "business_date",
        (sales + disc + dis + ret).cast(M18).alias("gross"),
        _vat_part(sales - vat_disc - dis - non_vat).alias("vat"),
        z("void_amount").cast(M18).alias("void_amount"), z("void_count").cast("bigint").alias("void_count"),
        disc.cast(M18).alias("discount"), z("discount_count").cast("bigint").alias("discount_count"),
        ret.cast(M18).alias("returns"), z("return_count").cast("bigint").alias("return_count"),
        dis.cast(M18).alias("disability_discount"),
        z("disability_count").cast("bigint").alias("disability_count"),
        z("service_charge").cast(M18).alias("service_charge"),
        F.when(counter == 0, F.lit(0)).otherwise(counter - 1).cast("bigint").alias("previous_counter"),
        prev_acc.cast(M18).alias("previous_accumulated"),
        counter.cast("bigint").alias("counter"),
        (sales - vat_disc - disc - dis + prev_acc).cast(M18).alias("accumulated"),
        card.cast(M18).alias("card"),
        _vat_part(card).alias("card_vat"),
        F.round(non_vat * F.lit(0.80).cast("decimal(3,2)"), 2).cast(M18).alias("exempt"),
        z("reprint_amount").cast(M18).alias("reprint_amount"),
        z("reprint_count").cast("bigint").alias("reprint_count"),
    )


ZERO_FIELD = "0.00"
LINE_WIDTH = 16


def _report_fields(r) -> list[Column]:
    """The 30 report values as text, in field order 01..30."""
    def m(c):
        return F.col(c).cast(M18).cast("string")

    def n(c):
        return F.col(c).cast("bigint").cast("string")

    zero = F.lit(ZERO_FIELD)
    return [
        F.col("tenant_id"), n("terminal_no"), m("gross"), m("vat"), m("void_amount"), n("void_count"),
        m("discount"), n("discount_count"), m("returns"), n("return_count"), m("disability_discount"),
        n("disability_count"), m("service_charge"), n("previous_counter"), m("previous_accumulated"),
        n("counter"), m("accumulated"), F.date_format("business_date", "MM/dd/yyyy"), zero, zero, zero,
        m("card"), m("card_vat"), m("exempt"), zero, zero, zero, zero, m("reprint_amount"), n("reprint_count"),
    ]


def z_reading_texts(readings: DataFrame) -> DataFrame:
    """Readings with ``texts``: the 30 values as text, and ``too_long``: whether any exceeds 16 characters."""
    texts = F.array(*_report_fields(readings))
    return (readings.withColumn("texts", texts)
            .withColumn("too_long", F.exists("texts", lambda x: F.length(x) > LINE_WIDTH)))


def z_reading_lines(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines, rejects).  Each accepted reading gives 30 lines: the 2-digit field number, then the value
    left-padded with '0' to 16 characters as text (so -5.00 gives 00000000000-5.00).  A reading with any
    longer value is rejected whole with a reason."""
    t = z_reading_texts(readings)
    ok = t.filter(~F.col("too_long"))
    rejects = t.filter("too_long").select(*DAY, F.lit("value_too_long").alias("reason"))
    lines = ok.select(*DAY, F.posexplode("texts").alias("pos", "text")).select(
        *DAY, (F.col("pos") + 1).cast("int").alias("field_no"),
        F.concat(F.lpad((F.col("pos") + 1).cast("string"), 2, "0"),
                 F.lpad(F.coalesce(F.col("text"), F.lit("")), LINE_WIDTH, "0")).alias("line"))
    return lines, rejects


def z_reading_files(readings: DataFrame, batch: int = 1) -> DataFrame:
    """One report file per accepted reading: name = last 4 of tenant + MMdd + '.' + 2-digit terminal number +
    batch number; content = the 30 lines, each ending with a newline.  The content is built from the reading
    row itself, so no per-terminal group is ever collected."""
    t = z_reading_texts(readings).filter(~F.col("too_long"))
    lines = F.transform("texts", lambda x, i: F.concat(
        F.lpad((i + 1).cast("string"), 2, "0"), F.lpad(F.coalesce(x, F.lit("")), LINE_WIDTH, "0"), F.lit("\n")))
    number = F.col("terminal_no").cast("string")  # padded to two digits, never cut
    name = F.concat(F.substring(F.col("tenant_id"), -4, 4), F.date_format("business_date", "MMdd"), F.lit("."),
                    F.lpad(number, F.greatest(F.length(number), F.lit(2)), F.lit("0")), F.lit(str(batch)))
    return t.select("tenant_id", "terminal_id", "business_date", name.alias("file_name"),
                    F.array_join(lines, "").alias("content"))


def check_range(start: str, end: str) -> None:
    """Refuse a range whose dates do not parse or whose start is after its end."""
    import datetime as dt
    try:
        s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    except (TypeError, ValueError) as exc:
        raise ValueError(f"bad date range {start!r}..{end!r}") from exc
    if s > e:
        raise ValueError(f"start {start} is after end {end}")


def z_reading_backfill(shift_summary: DataFrame, terminal: DataFrame, start: str, end: str) -> DataFrame:
    """Every terminal x day of [start, end]: 'no_tenant', 'reported' (batch 1) or 'no_closed_shift'.  Days are
    generated per terminal row with ``sequence``, so no join multiplies two tables."""
    check_range(start, end)
    days = terminal.select("terminal_id", "tenant_id", F.explode(F.sequence(
        F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("business_date"))
    closed = closed_shifts(shift_summary).select(*DAY).distinct().withColumn("_closed", F.lit(True))
    out = days.join(closed, DAY, "left")
    status = (F.when(is_blank("tenant_id"), F.lit("no_tenant"))
              .when(F.col("_closed").isNotNull(), F.lit("reported")).otherwise(F.lit("no_closed_shift")))
    return out.select(*DAY, status.alias("status")).withColumn(
        "batch", F.when(F.col("status") == "reported", F.lit(1)).cast("int"))


def register_sales_reconciliation(shift_summary: DataFrame, sales: DataFrame) -> DataFrame:
    """Register sales (closed shifts) against recorded completed sales per (terminal, day).  ``sales`` are the
    de-duplicated sale rows."""
    reg = closed_shifts(shift_summary).groupBy(*DAY).agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(28,2)").alias("register_sales"))
    pos = (sales.filter(F.col("status") == CLOSED)
           .groupBy("terminal_id", F.col("txn_date").alias("business_date"))
           .agg(F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(28,2)").alias("pos_sales")))
    out = reg.withColumn("_r", F.lit(True)).join(pos.withColumn("_p", F.lit(True)), DAY, "full_outer")
    present = (F.when(F.col("_r").isNotNull() & F.col("_p").isNotNull(), F.lit("both"))
               .when(F.col("_r").isNotNull(), F.lit("register")).otherwise(F.lit("sales")))
    zero = F.lit(0).cast("decimal(28,2)")
    return out.select(
        *DAY, F.coalesce("register_sales", zero).alias("register_sales"),
        F.coalesce("pos_sales", zero).alias("pos_sales"),
        (F.coalesce("register_sales", zero) - F.coalesce("pos_sales", zero)).cast("decimal(28,2)")
        .alias("difference"),
        present.alias("present_in"))


# What is measured of each cashier, and the column that holds its amount.
EXCEPTION_MEASURES = {"void": "void_amount", "return": "returns", "cancel": "cancelled_amount", "reprint": "reprint_amount", "discount": "discount"}


def cashier_exceptions(shift_summary: DataFrame, terminal: DataFrame, limit: float = 2.0) -> DataFrame:
    """How far each cashier's voids, returns, cancellations, reprints and discounts per month, as shares of sales, lie from those of
    all cashiers, in standard deviations; those above ``limit`` are flagged.

    Shifts are summed per cashier and month first.  What all cashiers have in common is one row per month and measure."""
    branches = bounded_broadcast(terminal.select("terminal_id", "branch_code"))
    cashier = [F.trunc("business_date", "month").alias("month"), "branch_code", "cashier"]
    sums = closed_shifts(shift_summary).join(branches, "terminal_id", "left").groupBy(*cashier).agg(
        F.sum("sales").alias("total"), *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)").alias(m) for m, c in EXCEPTION_MEASURES.items()])
    rates = (sums.where("total > 0").unpivot(["month", "branch_code", "cashier", "total"], list(EXCEPTION_MEASURES), "measure", "amount")
             .withColumn("rate", F.col("amount").cast("double") / F.col("total").cast("double")))
    common = rates.groupBy("month", "measure").agg(F.avg("rate").alias("mean"), F.stddev_pop("rate").alias("spread"),
                                                  (F.min("rate") == F.max("rate")).alias("equal"))
    score = F.when(F.col("equal"), F.lit(0.0)).otherwise((F.col("rate") - F.col("mean")) / F.col("spread"))
    return (rates.join(common, ["month", "measure"]).withColumn("score", score)
            .select("month", "branch_code", "cashier", "measure", "amount", "rate", "score", (F.col("score") > limit).alias("flagged")))
