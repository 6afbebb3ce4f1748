"""The stock ledger and the stock master.

The ledger holds one row per (branch, item, ledger number); the stock master (``branch_stock``) one row per
(branch, item) with the opening quantity and beginning date.  These jobs post movements, recompute running
balances, archive old rows, repair beginning dates, provision missing stock rows and tag sub-unit items.

Scale notes: per-key summaries are plain aggregates (partial aggregation absorbs the hot best-selling item);
per-row running balances and numbering use the bucketed windows of ``storeledger.functions.windows``; joins of
the ledger to the stock master are shuffled joins on (branch, item), where adaptive execution splits the hot
key's partition because the stock side holds a single row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from storeledger.functions import bounded_broadcast, round_money
from storeledger.functions.windows import ledger_bucket, max_before, running_totals
from storeledger.session import ensure_checkpoint_dir

KEY = ["branch_code", "item_id"]
Q18 = DecimalType(18, 4)
RECEIPT = "PCRC"  # source code of a stock receipt


def _net(in_col: str = "qty_in", out_col: str = "qty_out"):
    return F.coalesce(F.col(in_col), F.lit(0)) - F.coalesce(F.col(out_col), F.lit(0))


def last_positions(stock_ledger: DataFrame) -> DataFrame:
    """Per key: highest ledger number and the on-hand of that row."""
    return stock_ledger.groupBy(*KEY).agg(
        F.max("ledger_no").alias("last_no"),
        F.max_by("on_hand", "ledger_no").alias("last_on_hand"))


def post_movements(movements: DataFrame, stock_ledger: DataFrame,
                   order: tuple[str, ...] = ("txn_date", "source_no"), materialise: bool = True) -> DataFrame:
    """Append movements to the ledger.

    ``movements`` has branch_code, item_id, txn_date, source_no, qty_in, qty_out and the ``order`` columns.
    A movement whose source document is already posted to that key is skipped.  The rest are numbered per key
    in ``order`` (a total order within a key) after the key's highest ledger number, and carry the running
    balance from the on-hand of that last row.

    The bucketed numbering reads its input twice (per-bucket sizes, then the numbered rows).  With
    ``materialise`` the unposted movements are written once to the shared checkpoint folder, so whatever
    built them (the sales, their de-duplication and recipe expansion) runs once instead of twice.
    """
    posted = stock_ledger.select(*KEY, "source_no").filter(F.col("source_no").isNotNull())
    fresh = movements.join(posted, [*KEY, "source_no"], "left_anti")
    if materialise:
        ensure_checkpoint_dir(fresh.sparkSession)
        fresh = fresh.checkpoint()
    numbered = running_totals(fresh, KEY, list(order), _net(), number_col="seq", total_col="delta")
    return (numbered.join(last_positions(stock_ledger), KEY, "left")
            .withColumn("ledger_no", (F.coalesce("last_no", F.lit(0)) + F.col("seq")).cast("bigint"))
            .withColumn("on_hand", (F.coalesce("last_on_hand", F.lit(0)) + F.col("delta")).cast(Q18))
            .drop("seq", "delta", "last_no", "last_on_hand"))


def counted_rows(branch_stock: DataFrame, stock_ledger: DataFrame) -> DataFrame:
    """Ledger rows that count towards the balance: dated after the key's beginning date, or all rows when it
    is null.  Rows of keys without a stock row are left out."""
    stock = branch_stock.select(*KEY, "begin_date", "begin_qty")
    joined = stock_ledger.join(stock, KEY, "inner")
    return joined.filter(F.col("begin_date").isNull() | (F.col("txn_date") > F.col("begin_date")))


def recalculated_on_hand(branch_stock: DataFrame, stock_ledger: DataFrame) -> DataFrame:
    """Per stock row: old on-hand, new on-hand (opening quantity + in - out of the counted rows) and the number
    of counted rows.  The ledger is first summed per (key, day), so the hot item reaches the join as at most one
    row per day."""
    daily = stock_ledger.groupBy(*KEY, "txn_date").agg(F.sum(_net()).alias("net"),
                                                      F.count(F.lit(1)).alias("n"))
    stock = branch_stock.select(*KEY, "begin_date", "begin_qty", "on_hand")
    counted = (daily.join(stock.select(*KEY, "begin_date"), KEY, "inner")
               .filter(F.col("begin_date").isNull() | (F.col("txn_date") > F.col("begin_date")))
               .groupBy(*KEY).agg(F.sum("net").alias("net"), F.sum("n").alias("rows")))
    out = stock.join(counted, KEY, "left")
    return out.select(
        *KEY, F.col("on_hand").cast(Q18).alias("old_on_hand"),
        (F.coalesce("begin_qty", F.lit(0)) + F.coalesce("net", F.lit(0))).cast(Q18).alias("new_on_hand"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def rebalanced_ledger(branch_stock: DataFrame, stock_ledger: DataFrame) -> DataFrame:
    """Counted ledger rows with ``on_hand`` rewritten to opening quantity + running (in - out) in
    (date, ledger number) order; rows alike in both are taken by source number, quantities and old on-hand,
    so the result does not depend on how the rows were stored."""
    counted = counted_rows(branch_stock, stock_ledger).withColumn("_old", F.col("on_hand"))
    out = running_totals(counted, KEY, ["txn_date", "ledger_no", "source_no", "qty_in", "qty_out", "_old"], _net(),
                         total_col="_delta")
    return (out.withColumn("on_hand", (F.coalesce("begin_qty", F.lit(0)) + F.col("_delta")).cast(Q18))
            .drop("_delta", "_old", "seq", "begin_date", "begin_qty"))


def month_end_positions(branch_stock: DataFrame, stock_ledger: DataFrame, item: DataFrame) -> DataFrame:
    """On-hand of every stock key at each month end, valued at the item's unit price.

    A key is listed from the month of its beginning date (or, with none, of its first counted ledger row)
    through the month of the latest ledger date.  On-hand at a month end is the opening quantity plus in - out
    of the counted rows dated up to it; value = on-hand x unit price rounded half up to cents (null for an item
    missing from the catalog).  Counted rows without a date cannot be placed in a month and are left out.  The
    ledger is first summed per (key, month), so the running sum sees one row per key and month however busy
    the key is, and a key's window holds only its months.
    """
    counted = counted_rows(branch_stock, stock_ledger).filter(F.col("txn_date").isNotNull())
    monthly = counted.groupBy(*KEY, F.trunc("txn_date", "month").alias("month")).agg(F.sum(_net()).alias("net"))
    first = monthly.groupBy(*KEY).agg(F.min("month").alias("_first"))
    last = stock_ledger.select(F.max(F.trunc("txn_date", "month"))).scalar()
    opening = branch_stock.groupBy(*KEY).agg(F.sum(F.coalesce("begin_qty", F.lit(0))).alias("begin_qty"),
                                             F.min(F.trunc("begin_date", "month")).alias("_begin"))
    starts = (opening.join(first, KEY, "left")
              .withColumn("_start", F.coalesce("_begin", "_first"))
              .filter(F.col("_start") <= last))
    months = starts.select(*KEY, "begin_qty",
                           F.explode(F.sequence("_start", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    upto = Window.partitionBy(*KEY).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prices = bounded_broadcast(item.select("item_id", "unit_price"))
    out = (months.join(monthly, [*KEY, "month"], "left")
           .withColumn("on_hand", (F.col("begin_qty") + F.coalesce(F.sum("net").over(upto), F.lit(0))).cast(Q18))
           .join(prices, "item_id", "left"))
    return out.select(*KEY, F.last_day("month").alias("month_end"), "on_hand", "unit_price",
                      round_money(F.col("on_hand") * F.col("unit_price")).alias("value"))


def restarted_keys(branch_stock: DataFrame, stock_ledger: DataFrame, as_of: str) -> DataFrame:
    """Keys with a stock row whose ledger row number 1 is dated ``as_of``."""
    first = stock_ledger.filter((F.col("ledger_no") == 1) & (F.col("txn_date") == F.lit(as_of).cast("date")))
    return branch_stock.select(*KEY).join(first.select(*KEY), KEY, "left_semi").dropDuplicates(KEY)


def archive_ledger(branch_stock: DataFrame, stock_ledger: DataFrame,
                   history: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split the ledger at each key's beginning date.

    Returns (archived, live).  Archived rows are those dated on or before a non-null beginning date, numbered
    ``history_no`` after the key's highest history number in (date, ledger number) order.  Live plus archived
    rows are exactly the input ledger.
    """
    stock = branch_stock.select(*KEY, "begin_date").filter(F.col("begin_date").isNotNull())
    tagged = stock_ledger.join(stock, KEY, "left").withColumn(
        "_archive", F.coalesce(F.col("txn_date") <= F.col("begin_date"), F.lit(False)))
    archived = tagged.filter("_archive").drop("_archive", "begin_date")
    live = tagged.filter(~F.col("_archive")).drop("_archive", "begin_date")
    numbered = running_totals(archived, KEY, ["txn_date", "ledger_no"], F.lit(0), number_col="history_no",
                              total_col="_unused").drop("_unused")
    if history is not None:
        last = history.groupBy(*KEY).agg(F.max("history_no").alias("_last"))
        numbered = (numbered.join(last, KEY, "left")
                    .withColumn("history_no", F.col("history_no") + F.coalesce("_last", F.lit(0)))
                    .drop("_last"))
    return numbered.withColumn("history_no", F.col("history_no").cast("bigint")), live


def first_ledger_rows(stock_ledger: DataFrame) -> DataFrame:
    """Per key, the row with the smallest (date, ledger number): its date and source code."""
    first = F.min_by(F.struct("txn_date", "source_code"), F.struct("txn_date", "ledger_no"))
    return (stock_ledger.groupBy(*KEY).agg(first.alias("_f"))
            .select(*KEY, F.col("_f.txn_date").alias("first_date"), F.col("_f.source_code").alias("first_code")))


def _is_receipt(code_col: str, receipt_code: str):
    return F.lower(F.col(code_col)) == receipt_code.lower()


def fix_beginning_dates(branch_stock: DataFrame, stock_ledger: DataFrame, after: str,
                        receipt_code: str = RECEIPT) -> DataFrame:
    """Stock rows whose beginning date is later than ``after`` and whose first ledger row is a receipt
    (any case, white space counts) dated on or before it: the new date is that receipt's date minus one day."""
    cands = branch_stock.filter(F.col("begin_date") > F.lit(after).cast("date"))
    out = cands.join(first_ledger_rows(stock_ledger), KEY, "inner")
    out = out.filter(_is_receipt("first_code", receipt_code) & (F.col("first_date") <= F.col("begin_date")))
    return out.select(*KEY, F.col("begin_date").alias("old_begin_date"),
                      F.date_sub("first_date", 1).alias("new_date"))


def fill_beginning_dates(branch_stock: DataFrame, stock_ledger: DataFrame,
                         receipt_code: str = RECEIPT) -> DataFrame:
    """Stock rows with no beginning date and an item id whose first ledger row is a receipt: the new date is
    that receipt's date minus one day."""
    cands = branch_stock.filter(F.col("begin_date").isNull() & F.col("item_id").isNotNull()
                                & (F.col("item_id") != ""))
    out = cands.join(first_ledger_rows(stock_ledger), KEY, "inner").filter(_is_receipt("first_code",
                                                                                       receipt_code))
    return out.select(*KEY, F.col("acquired_on").alias("old_acquired_on"),
                      F.date_sub("first_date", 1).alias("new_date"))


def apply_new_dates(branch_stock: DataFrame, changes: DataFrame) -> DataFrame:
    """Stock master with ``new_date`` written to both beginning and acquisition dates of the changed keys."""
    ch = changes.select(*KEY, F.col("new_date").alias("_new"))
    out = branch_stock.join(ch, KEY, "left")
    return (out.withColumn("begin_date", F.coalesce("_new", "begin_date"))
            .withColumn("acquired_on", F.when(F.col("_new").isNotNull(), F.col("_new"))
                        .otherwise(F.col("acquired_on")))
            .drop("_new").select(*branch_stock.columns))


def provision_branch_stock(branch: DataFrame, item: DataFrame, item_component: DataFrame,
                           branch_stock: DataFrame, branch_prefix: str = "B", item_prefix: str = "POS",
                           as_of: str = "2025-01-01") -> DataFrame:
    """New stock rows so every active store carries every canonical item, plus the components of newly
    provisioned recipe items.

    The store list is a small dimension: it is gathered into one array (size-checked broadcast) and exploded
    against the catalog, which yields exactly the (store, item) pairs the job must consider.
    """
    stores = branch.filter(F.col("branch_code").startswith(branch_prefix) & (F.col("active") == F.lit(True)))
    store_list = bounded_broadcast(stores.agg(F.collect_set("branch_code").alias("_stores")))
    canon = item.filter(F.col("item_id").startswith(item_prefix)).select("item_id", "has_bom")
    pairs = (canon.join(store_list, how="inner")
             .select(F.explode("_stores").alias("branch_code"), "item_id", "has_bom"))
    existing = branch_stock.select(*KEY)
    new_items = pairs.join(existing, KEY, "left_anti")
    known = item.select(F.col("item_id").alias("component_id"))
    recipes = bounded_broadcast(item_component.select("item_id", "component_id")
                                .join(bounded_broadcast(known), "component_id", "left_semi"))
    comps = (new_items.filter(F.col("has_bom") == F.lit(True)).join(recipes, "item_id", "inner")
             .select("branch_code", F.col("component_id").alias("item_id")).dropDuplicates(KEY))
    comps = comps.join(existing, KEY, "left_anti").join(new_items.select(*KEY), KEY, "left_anti")
    rows = (new_items.select(*KEY, F.lit("item").alias("reason"))
            .unionByName(comps.select(*KEY, F.lit("component").alias("reason"))))
    day = F.lit(as_of).cast("date")
    zero = F.lit(0).cast(Q18)
    return rows.select(*KEY, "reason", day.alias("acquired_on"), day.alias("begin_date"),
                       F.lit(0).cast("bigint").alias("ledger_no"), zero.alias("begin_qty"), zero.alias("on_hand"),
                       zero.alias("reserved"), zero.alias("back_order"), zero.alias("floating"))


def component_counts(item_component: DataFrame) -> DataFrame:
    return item_component.groupBy("item_id").agg(F.count(F.lit(1)).alias("components"))


def tag_sub_units(item: DataFrame, item_component: DataFrame) -> DataFrame:
    """Items with component rows whose sub-unit and recipe flags are both false (null does not qualify)."""
    cands = item.filter((F.col("has_sub_unit") == F.lit(False)) & (F.col("has_bom") == F.lit(False)))
    return cands.join(component_counts(item_component), "item_id", "inner").select(
        "item_id", "description", "components")


def tag_listed_sub_units(item: DataFrame, item_component: DataFrame, branch_stock: DataFrame,
                         item_type: str = "RM") -> DataFrame:
    """Listed items (by type) that are stocked somewhere, have component rows and are not yet tagged; the
    recipe flag is not tested."""
    cands = item.filter((F.col("item_type") == item_type)
                        & ~F.coalesce(F.col("has_sub_unit"), F.lit(False))).select("item_id")
    stocked = branch_stock.groupBy("item_id").agg(F.count_distinct("branch_code").alias("branches"))
    return (cands.join(component_counts(item_component), "item_id", "inner")
            .join(stocked, "item_id", "inner").select("item_id", "components", "branches"))


def set_flag(item: DataFrame, tagged: DataFrame, flag: str, value: bool = True) -> DataFrame:
    """Item table with ``flag`` set to ``value`` for the tagged ids."""
    t = tagged.select(F.col("item_id").alias("_t")).dropDuplicates()
    out = item.join(t, item["item_id"] == t["_t"], "left")
    return (out.withColumn(flag, F.when(F.col("_t").isNotNull(), F.lit(value)).otherwise(F.col(flag)))
            .drop("_t").select(*item.columns))


def ledger_balance_audit(branch_stock: DataFrame, stock_ledger: DataFrame) -> DataFrame:
    """Keys whose recorded stock disagrees with the ledger, out-of-order ledger rows, and ledger keys with no
    stock row."""
    recalc = recalculated_on_hand(branch_stock, stock_ledger)
    flagged = max_before(stock_ledger.select(*KEY, "ledger_no", "txn_date", "on_hand"), KEY, ["ledger_no"],
                         "txn_date", "_latest_before", bucket=ledger_bucket())
    per_key = flagged.groupBy(*KEY).agg(
        F.count_if(F.col("txn_date") < F.col("_latest_before")).alias("out_of_order"),
        F.max_by("on_hand", F.struct("txn_date", "ledger_no")).alias("last_ledger_on_hand"))
    # One full outer join serves both findings: stock rows that disagree, and ledger keys with no stock row.
    joined = recalc.withColumn("_stock", F.lit(True)).join(per_key, KEY, "full_outer")
    has_stock = F.col("_stock").isNotNull()
    out_of_order = F.coalesce("out_of_order", F.lit(0)).cast("bigint")
    mismatch = has_stock & (
        (F.col("old_on_hand") != F.col("new_on_hand"))
        | (F.col("last_ledger_on_hand").isNotNull() & (F.col("last_ledger_on_hand") != F.col("new_on_hand")))
        | (out_of_order > 0))
    found = joined.filter(mismatch | ~has_stock)
    return found.select(
        *KEY, F.col("old_on_hand").alias("on_hand"), "new_on_hand",
        F.col("last_ledger_on_hand").cast(Q18).alias("last_ledger_on_hand"),
        (F.col("old_on_hand") - F.col("new_on_hand")).cast(Q18).alias("difference"),
        F.when(has_stock, out_of_order).otherwise(F.col("out_of_order").cast("bigint")).alias("out_of_order"),
        F.when(has_stock, F.lit("mismatch")).otherwise(F.lit("no_stock_row")).alias("reason"))


def stock_layers(branch_stock: DataFrame, stock_ledger: DataFrame) -> DataFrame:
    """The incoming ledger rows that each branch's stock consists of, with the ``quantity`` of each that is still held.

    Stock is used oldest first, so what is left came in last.  How much came in after a row is the key's total less the running sum up
    to it, so the running sum of a busy key is split by day like every other."""
    stock = branch_stock.where("on_hand > 0").select(*KEY, F.col("on_hand").alias("_held"))
    incoming = stock_ledger.where("qty_in > 0").join(stock, KEY)
    total = incoming.groupBy(*KEY).agg(F.sum("qty_in").alias("_total"))
    layers = running_totals(incoming, KEY, ["txn_date", "ledger_no"], "qty_in", total_col="_until").drop("seq").join(total, KEY)
    quantity = F.least(F.col("qty_in"), F.col("_held") - (F.col("_total") - F.col("_until"))).cast(Q18)
    return layers.withColumn("quantity", quantity).where("quantity > 0").drop("_held", "_total", "_until")


def expiring_stock(branch_stock: DataFrame, stock_ledger: DataFrame, as_of: str, days: int) -> DataFrame:
    """Held stock that has expired on ``as_of`` or will within ``days``, with its cost."""
    day = F.lit(as_of).cast("date")
    value = F.round(F.col("quantity") * F.col("purchase_price"), 2).cast("decimal(28,2)")
    return stock_layers(branch_stock, stock_ledger).where(F.col("expires_on") <= F.date_add(day, days)).select(
        *KEY, "ledger_no", "expires_on", "quantity", (F.col("expires_on") < day).alias("expired"), value.alias("value"))


def moved_stock(branch_stock: DataFrame, ledger_rows: DataFrame, add: bool = False) -> DataFrame:
    """The stock rows of all keys that the new ledger rows touch, with their last ledger number and balance; with ``add``, what was
    moved is added to the stock that the row had.  A key without a stock row gets one that begins the day before its first row."""
    moved = ledger_rows.groupBy(*KEY).agg(F.sum(_net()).alias("_moved"), F.max_by("on_hand", "ledger_no").alias("_balance"),
                                          F.max("ledger_no").alias("_last_no"), F.min("txn_date").alias("_first"))
    rows = moved.join(branch_stock.withColumn("_known", F.lit(True)), KEY, "left")
    new = {"acquired_on": F.col("_first"), "begin_date": F.date_sub("_first", 1)}
    stock = F.coalesce("on_hand", F.lit(0)) + F.col("_moved") if add else F.col("_balance")
    values = {"on_hand": stock, "ledger_no": F.col("_last_no"), **{
        c: F.when(F.col("_known"), F.col(c)).otherwise(new.get(c, F.lit(0))) for c in branch_stock.columns if c not in (*KEY, "on_hand", "ledger_no")}}
    return rows.select(*KEY, *[values[c].cast(branch_stock.schema[c].dataType).alias(c) for c in branch_stock.columns if c not in KEY]
                       ).select(*branch_stock.columns)


def changed_balances(branch_stock: DataFrame, stock_ledger: DataFrame) -> DataFrame:
    """The counted ledger rows whose recomputed balance differs from the recorded one, with the new balance."""
    rows = rebalanced_ledger(branch_stock, stock_ledger.withColumn("_recorded", F.col("on_hand")))
    return rows.where(~F.col("on_hand").eqNullSafe(F.col("_recorded"))).select(*stock_ledger.columns)


def ledger_to_stock(branch_stock: DataFrame, stock_ledger: DataFrame) -> DataFrame:
    """Next stock master: every ledger key's last row (by date, ledger number) sets on-hand and ledger number;
    keys only in the ledger are inserted, keys only in the stock master are unchanged."""
    last = stock_ledger.groupBy(*KEY).agg(
        F.max_by(F.struct("on_hand", "ledger_no"), F.struct("txn_date", "ledger_no")).alias("_last"),
        F.min("txn_date").alias("_first_date"))
    out = branch_stock.withColumn("_in_stock", F.lit(True)).join(last, KEY, "full_outer")
    known = F.col("_in_stock").isNotNull()
    has_ledger = F.col("_last").isNotNull()
    zero = F.lit(0).cast(Q18)

    def keep_or(col: str, inserted):
        return F.when(known, F.col(col)).otherwise(inserted)

    return out.select(
        *KEY,
        keep_or("acquired_on", F.col("_first_date")).alias("acquired_on"),
        keep_or("begin_date", F.col("_first_date")).alias("begin_date"),
        F.when(has_ledger, F.col("_last.ledger_no")).otherwise(F.col("ledger_no")).cast("bigint")
        .alias("ledger_no"),
        keep_or("begin_qty", zero).cast(Q18).alias("begin_qty"),
        F.when(has_ledger, F.col("_last.on_hand")).otherwise(F.col("on_hand")).cast(Q18).alias("on_hand"),
        keep_or("reserved", zero).cast(Q18).alias("reserved"),
        keep_or("back_order", zero).cast(Q18).alias("back_order"),
        keep_or("floating", zero).cast(Q18).alias("floating"),
    )
