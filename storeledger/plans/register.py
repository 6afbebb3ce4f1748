"""Daily register report queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeledger.operators import register as Z
from storeledger.plans.publishing import publish
from storeledger.session import new_run_folder
from storeledger.sources.files import write_report_files
from storeledger.sources.tables import Tables

REPORT_START = "2023-01-01"
REPORT_END = "2024-12-31"


def daily_terminal_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The 27 register measures summed over closed shifts per terminal and business day."""
    t = Tables(spark, folder)
    return Z.daily_totals(t.shift_summary)


def previous_accumulated_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Accumulated sales of the shift closed last on any earlier day, per closed terminal-day."""
    return Z.previous_accumulated_sales(Tables(spark, folder).shift_summary)


def end_of_day_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Past end-of-day counters rebuilt from each terminal's current counter."""
    t = Tables(spark, folder)
    return Z.end_of_day_counters(t.shift_summary, t.terminal)


def cashier_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Cashiers whose voids, returns, cancellations, reprints or discounts stand out in a month, for loss prevention."""
    t = Tables(spark, folder)
    return Z.cashier_exceptions(t.shift_summary, t.terminal)


def z_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Daily register report values for registered terminals and closed days in the report range."""
    t = Tables(spark, folder)
    return Z.z_reading(t.shift_summary, t.terminal, REPORT_START, REPORT_END)


def z_reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each daily register report as 30 fixed-width numbered lines; readings with an over-long value are written apart, with the
    reason."""
    readings = publish(z_reading(spark, folder), "z_reading_lines", lambda rows: {"rejects": Z.z_reading_lines(rows)[1]})
    return Z.z_reading_lines(readings)[0]


def z_reading_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """One report file (name and content) per accepted daily reading.  Writes each under its tenant and year in a new run folder,
    with a manifest from which ``sources.files.pending_deliveries`` lists the files still to deliver."""
    run = new_run_folder(spark, "z_reading_files")
    return publish(Z.z_reading_files(z_reading(spark, folder)), "z_reading_files",
                   lambda files: {"manifest": write_report_files(files, f"{run}/reports")}, run)


def z_reading_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Every terminal and day of the report range, marked reported or without a closed shift; writes the report files of the
    reported days."""
    t = Tables(spark, folder)
    days = Z.z_reading_backfill(t.shift_summary, t.terminal, REPORT_START, REPORT_END)
    z_reading_report_files(spark, folder)
    return days


def register_sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Register sales against recorded completed sales per terminal and day."""
    t = Tables(spark, folder)
    sales = t.clean("sale", "terminal_id", "txn_date", "status", "total")
    return Z.register_sales_reconciliation(t.shift_summary, sales)


# ---------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

DAILY_TERMINAL_TOTALS_SQL = "SELECT terminal_id, business_date, count(*) AS shifts, " + ", ".join(
    f"sum({m}) AS {m}" for m in Z.MONEY_MEASURES + Z.COUNT_MEASURES) + """
FROM shift_summary WHERE status = '2' GROUP BY terminal_id, business_date
"""

PREVIOUS_ACCUMULATED_SQL = """
WITH d AS (SELECT DISTINCT terminal_id, business_date FROM shift_summary WHERE status = '2')
SELECT d.terminal_id, d.business_date, coalesce((
  SELECT coalesce(s.accumulated_sales, 0) FROM shift_summary s
  WHERE s.terminal_id = d.terminal_id AND s.status = '2' AND s.closed_at IS NOT NULL
    AND s.business_date < d.business_date
  ORDER BY s.closed_at DESC, coalesce(s.accumulated_sales, 0) DESC LIMIT 1), 0) AS previous_accumulated
FROM d
"""

EOD_COUNTERS_SQL = """
WITH d AS (SELECT DISTINCT terminal_id, business_date FROM shift_summary WHERE status = '2'),
bd AS (SELECT DISTINCT t.branch_code, d.business_date FROM d JOIN terminal t ON t.terminal_id = d.terminal_id)
SELECT d.terminal_id, d.business_date,
       CASE WHEN t.terminal_id IS NULL THEN 0 ELSE t.eod_counter - (
         SELECT count(*) FROM bd WHERE bd.branch_code = t.branch_code AND bd.business_date > d.business_date) END
       AS counter
FROM d LEFT JOIN terminal t ON t.terminal_id = d.terminal_id
"""



def _vat_part_sql(x: str) -> str:
    """x * 0.12 / 1.12 rounded half up to cents, in integer cents: round(3c / 28) with c the amount in cents."""
    c = f"CAST(({x}) * 100 AS HUGEINT)"
    return f"(CAST(sign({c}) * ((abs({c}) * 3 + 14) // 28) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)))"


Z_READING_SQL = """
WITH tot AS (""" + DAILY_TERMINAL_TOTALS_SQL + """),
p AS (""" + PREVIOUS_ACCUMULATED_SQL + """),
c AS (""" + EOD_COUNTERS_SQL + """),
x AS (
  SELECT t.tenant_id, t.terminal_id, t.terminal_no, tot.business_date,
         coalesce(sales, 0) AS sales, coalesce(discount, 0) AS discount,
         coalesce(disability_discount, 0) AS dis, coalesce(returns, 0) AS ret,
         coalesce(vat_discount, 0) AS vat_disc, coalesce(non_vat_sales, 0) AS non_vat, coalesce(card, 0) AS card,
         coalesce(void_amount, 0) AS void_amount, coalesce(void_count, 0) AS void_count,
         coalesce(discount_count, 0) AS discount_count, coalesce(return_count, 0) AS return_count,
         coalesce(disability_count, 0) AS disability_count, coalesce(service_charge, 0) AS service_charge,
         coalesce(reprint_amount, 0) AS reprint_amount, coalesce(reprint_count, 0) AS reprint_count,
         coalesce(p.previous_accumulated, 0) AS prev_acc, coalesce(c.counter, 0) AS counter
  FROM tot JOIN terminal t ON t.terminal_id = tot.terminal_id
  LEFT JOIN p ON p.terminal_id = tot.terminal_id AND p.business_date = tot.business_date
  LEFT JOIN c ON c.terminal_id = tot.terminal_id AND c.business_date = tot.business_date
  WHERE t.tenant_id IS NOT NULL AND trim(t.tenant_id) <> ''
    AND tot.business_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
)
SELECT tenant_id, terminal_id, terminal_no, business_date,
       sales + discount + dis + ret AS gross,
       """ + _vat_part_sql("sales - vat_disc - dis - non_vat") + """ AS vat,
       void_amount, void_count, discount, discount_count, ret AS returns, return_count,
       dis AS disability_discount, disability_count, service_charge,
       CASE WHEN counter = 0 THEN 0 ELSE counter - 1 END AS previous_counter,
       prev_acc AS previous_accumulated, counter,
       sales - vat_disc - discount - dis + prev_acc AS accumulated,
       card, """ + _vat_part_sql("card") + """ AS card_vat, round(non_vat * 0.80, 2) AS exempt,
       reprint_amount, reprint_count
FROM x
"""

Z_READING_BACKFILL_SQL = """
SELECT t.terminal_id, d.business_date,
       CASE WHEN t.tenant_id IS NULL OR trim(t.tenant_id) = '' THEN 'no_tenant'
            WHEN EXISTS (SELECT 1 FROM shift_summary s WHERE s.terminal_id = t.terminal_id
                         AND s.business_date = d.business_date AND s.status = '2') THEN 'reported'
            ELSE 'no_closed_shift' END AS status,
       CASE WHEN t.tenant_id IS NOT NULL AND trim(t.tenant_id) <> '' AND EXISTS (
              SELECT 1 FROM shift_summary s WHERE s.terminal_id = t.terminal_id
              AND s.business_date = d.business_date AND s.status = '2') THEN 1 END AS batch
FROM terminal t,
     (SELECT CAST(g AS DATE) AS business_date
      FROM generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS s(g)) d
"""

REGISTER_SALES_RECONCILIATION_SQL = """
WITH r AS (SELECT terminal_id, business_date, coalesce(sum(sales), 0) AS register_sales
           FROM shift_summary WHERE status = '2' GROUP BY 1, 2),
p AS (SELECT terminal_id, txn_date AS business_date, coalesce(sum(total), 0) AS pos_sales
      FROM (SELECT DISTINCT * FROM sale) WHERE status = '2' GROUP BY 1, 2)
SELECT coalesce(r.terminal_id, p.terminal_id) AS terminal_id, coalesce(r.business_date, p.business_date) AS business_date,
       coalesce(register_sales, 0) AS register_sales, coalesce(pos_sales, 0) AS pos_sales,
       coalesce(register_sales, 0) - coalesce(pos_sales, 0) AS difference,
       CASE WHEN r.terminal_id IS NOT NULL AND p.terminal_id IS NOT NULL THEN 'both'
            WHEN r.terminal_id IS NOT NULL THEN 'register' ELSE 'sales' END AS present_in
FROM r FULL OUTER JOIN p ON r.terminal_id = p.terminal_id AND r.business_date = p.business_date
"""

CASHIER_EXCEPTIONS_SQL = """
WITH sums AS (
  SELECT date_trunc('month', s.business_date)::DATE AS month, t.branch_code, s.cashier, sum(s.sales) AS total, coalesce(sum(s.void_amount), 0) AS void,
         coalesce(sum(s.returns), 0) AS return, coalesce(sum(s.cancelled_amount), 0) AS cancel, coalesce(sum(s.reprint_amount), 0) AS reprint,
         coalesce(sum(s.discount), 0) AS discount
  FROM shift_summary s LEFT JOIN terminal t ON t.terminal_id = s.terminal_id WHERE s.status = '2' GROUP BY 1, 2, 3
),
rates AS (
  SELECT month, branch_code, cashier, measure, amount, amount::DOUBLE / total::DOUBLE AS rate
  FROM (UNPIVOT (SELECT * FROM sums WHERE total > 0) ON void, return, cancel, reprint, discount INTO NAME measure VALUE amount)
),
scored AS (
  SELECT *, CASE WHEN min(rate) OVER w = max(rate) OVER w THEN 0.0::DOUBLE ELSE (rate - avg(rate) OVER w) / stddev_pop(rate) OVER w END AS score
  FROM rates WINDOW w AS (PARTITION BY month, measure)
)
SELECT *, score > 2 AS flagged FROM scored
"""
