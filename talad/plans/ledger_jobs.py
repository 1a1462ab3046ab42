"""Ledger jobs over a folder of market tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talad.operators import audits, ledger, reports
from talad.sources.outputs import write_tables
from talad.sources.tables import read_table


def account_balances(spark: SparkSession, base_dir: str, include_closed: bool = False) -> DataFrame:
    """Outstanding balance per open lease, split into electricity and everything else."""
    return ledger.account_balances(read_table(spark, base_dir, "vendor_leases"),
                                   read_table(spark, base_dir, "vendor_charges"), include_closed=include_closed)


def classify_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.classify_charges(read_table(spark, base_dir, "vendor_charges"))


def allocate_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.allocate_payments(read_table(spark, base_dir, "vendor_charges"),
                                    read_table(spark, base_dir, "payments"))


def payment_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.payment_history(read_table(spark, base_dir, "payments"),
                                  read_table(spark, base_dir, "payment_allocations"),
                                  read_table(spark, base_dir, "vendor_charges"))


def recent_payments(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    return ledger.recent_payments(read_table(spark, base_dir, "payments"), k)


def lease_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.lease_statement(read_table(spark, base_dir, "vendor_charges"))


def collection_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.collection_by_month(read_table(spark, base_dir, "vendor_charges"))


def arrears_aging(spark: SparkSession, base_dir: str, as_of_month: str = "2027-01-01") -> DataFrame:
    return ledger.arrears_aging(read_table(spark, base_dir, "vendor_charges"), as_of_month)


def repair_duplicate_charges(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge duplicate charges; writes the report, the charges and allocations left, and an archive of removed charges."""
    tables = ledger.repair_duplicate_charges(read_table(spark, base_dir, "vendor_charges"),
                                             read_table(spark, base_dir, "payment_allocations"))
    names = ("report", "vendor_charges", "payment_allocations", "archive")
    return write_tables(spark, dict(zip(names, tables)), out_dir)["report"]


def arrears_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.arrears_report(read_table(spark, base_dir, "vendor_leases"),
                                  read_table(spark, base_dir, "vendor_charges"))


def receipts_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.receipts_summary(read_table(spark, base_dir, "payments"))


def electricity_report(spark: SparkSession, base_dir: str, month: str = "2026-12-01") -> DataFrame:
    return reports.electricity_report(read_table(spark, base_dir, "vendor_charges"),
                                      read_table(spark, base_dir, "payment_allocations"),
                                      read_table(spark, base_dir, "vendor_leases"), month)


def days_to_pay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.days_to_pay_quantiles(read_table(spark, base_dir, "payment_allocations"),
                                         read_table(spark, base_dir, "vendor_charges"))


def vendor_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.vendor_turnover(read_table(spark, base_dir, "vendor_leases"))


def list_payments(spark: SparkSession, base_dir: str, date=None, month="2026-07", start=None, end=None,
                  lock_id=None) -> DataFrame:
    return reports.list_payments(read_table(spark, base_dir, "payments"), date, month, start, end, lock_id)


def reconcile_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.reconcile_receipts(read_table(spark, base_dir, "api_requests"), read_table(spark, base_dir, "payments"),
                                     read_table(spark, base_dir, "voided_payments"))


def receivables_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.receivables_history(read_table(spark, base_dir, "markets"), read_table(spark, base_dir, "vendor_charges"),
                                      read_table(spark, base_dir, "payment_allocations"), read_table(spark, base_dir, "voided_payments"))


def list_voided_payments(spark: SparkSession, base_dir: str, lock_id: str | None = None) -> DataFrame:
    return reports.list_voided_payments(read_table(spark, base_dir, "voided_payments"), lock_id)
