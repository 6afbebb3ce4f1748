"""Charge invoice billing queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeledger.operators import receivables as R
from storeledger.plans.publishing import publish
from storeledger.sources.tables import Tables

BILLING_START = "2024-01-01"
BILLING_END = "2024-12-31"
ADVANCE_YEAR = "25"  # two-digit year of the billing run
APPROVED_ON = "2025-01-01"


def unbilled_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Unbilled charge invoices of non-cancelled sales in the billing range, with their net amount."""
    t = Tables(spark, folder)
    sales = t.clean("sale", "txn_date", "status")
    return R.unbilled_charges(t.charge_invoice, sales, BILLING_START, BILLING_END).drop("source_no")


def charge_invoices_to_advances(spark: SparkSession, folder: str) -> DataFrame:
    """Salary advances billed from the unbilled charges with a net amount."""
    t = Tables(spark, folder)
    sales = t.clean("sale", "txn_date", "status")
    charges = R.unbilled_charges(t.charge_invoice, sales, BILLING_START, BILLING_END)
    advances, rejects = R.charges_to_advances(charges, ADVANCE_YEAR, APPROVED_ON)
    return publish(advances, "charge_billing", lambda rows: {
        "advance": rows, "rejects": rejects,
        "charge_invoice": R.mark_billed(t.charge_invoice, rows, f"{APPROVED_ON} 00:00:00")})


def upsert_partners(partners: DataFrame, feed: DataFrame, order: list[str]) -> DataFrame:
    """Insert the new delivery partners of a downloaded feed and update the service charge of known ones; writes the partner table
    and returns it with what happened to each row."""
    rows = R.keyed_upsert(partners, feed, "partner_id", order, ["name"], ["service_charge"])
    return publish(rows, "partner_upsert", lambda r: {"delivery_partner": r.drop("action")})


def upsert_accounts(accounts: DataFrame, feed: DataFrame, order: list[str]) -> DataFrame:
    """Insert the new receivables accounts of a downloaded feed and update discount, credit limit and balances of known ones;
    writes the account table and returns it with what happened to each row."""
    rows = R.keyed_upsert(accounts, feed, "client_id", order, ["branch_code"],
                          ["discount", "credit_limit", "balance_forward", "balance_a"])
    return publish(rows, "account_upsert", lambda r: {"ar_account": r.drop("action")})


# ---------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

UNBILLED_CHARGES_SQL = """
SELECT ci.invoice_no, ci.client_id, ci.client_name, ci.charge_no, ci.amount,
       ci.amount - (ci.discount + ci.vat_discount + ci.disability_discount) AS net, s.txn_date
FROM charge_invoice ci JOIN (SELECT DISTINCT sale_no, txn_date, status FROM sale) s ON s.sale_no = ci.source_no
WHERE ci.billed = false AND s.status <> '3' AND s.txn_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
"""

ADVANCES_SQL = """
WITH c AS (""" + UNBILLED_CHARGES_SQL + """)
SELECT substr(s.sale_no, 1, 4) || '25' || lpad(CAST(row_number() OVER (
         PARTITION BY substr(s.sale_no, 1, 4) ORDER BY c.charge_no, c.invoice_no) AS VARCHAR), 6, '0') AS advance_no,
       c.client_id AS employee_id, c.net AS amount, c.txn_date, c.invoice_no AS source_no,
       DATE '2025-01-01' AS approved_on
FROM c JOIN charge_invoice ci ON ci.invoice_no = c.invoice_no
JOIN (SELECT DISTINCT sale_no FROM sale) s ON s.sale_no = ci.source_no
WHERE c.net IS NOT NULL
"""
