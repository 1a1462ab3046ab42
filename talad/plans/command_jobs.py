"""Jobs that apply logged commands from the request log to the market tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talad.operators import changes
from talad.operators import leave as leave_ops
from talad.operators import ledger_commands as lc
from talad.operators import registration, stall_days
from talad.operators import vendors as vendors_ops
from talad.plans.sheet_jobs import bookings_typed, leave_typed, queue_typed, vendors as _vendor_table
from talad.sources.outputs import new_folder, write_tables
from talad.sources.tables import read_table


def _t(spark, base_dir, name):
    return read_table(spark, base_dir, name)


def admit_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return lc.admit_payments(_t(spark, base_dir, "api_requests"), _t(spark, base_dir, "vendor_leases"),
                             _t(spark, base_dir, "vendor_charges"))


def reverse_payments(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reverse payments; writes the results, the voided records and the ledger tables as they stand afterwards."""
    tables = lc.reverse_payments(_t(spark, base_dir, "api_requests"), _t(spark, base_dir, "payments"),
                                          _t(spark, base_dir, "payment_allocations"), _t(spark, base_dir, "vendor_charges"))
    names = ("reversals", "voided_payments", "payments", "payment_allocations", "vendor_charges")
    return write_tables(spark, dict(zip(names, tables)), out_dir)["reversals"]


def close_leases(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Close leases without debt; writes the results, the leases and the vendors, terminated where a lease ended."""
    tables = lc.close_leases(_t(spark, base_dir, "api_requests"), _t(spark, base_dir, "vendor_leases"),
                             _t(spark, base_dir, "vendor_charges"), _vendors(spark, base_dir))
    return write_tables(spark, dict(zip(("closures", "vendor_leases", "vendors"), tables)), out_dir)["closures"]


def post_monthly_charges(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Post logged charges; writes and returns the charge table, and writes the vendors with their new status."""
    folder = out_dir or new_folder(spark)
    leases, vendors = _t(spark, base_dir, "vendor_leases"), _vendors(spark, base_dir)
    posted = lc.post_monthly_charges(_t(spark, base_dir, "api_requests"), leases, _t(spark, base_dir, "vendor_charges"))
    charges = write_tables(spark, {"vendor_charges": posted}, folder)["vendor_charges"]
    status = vendors_ops.refresh_vendor_status(vendors, leases, charges)
    write_tables(spark, {"vendors": vendors_ops.with_status(vendors, status)}, folder)
    return charges.select("id", "lease_id", "lock_id", "billing_month", "charge_type", "charge_code", "description",
                          "amount", "paid_amount")


def _vendors(spark, base_dir):
    return _vendor_table(spark, base_dir)


def upsert_vendors(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply vendor saves; writes the vendor table and the saves that were refused, and returns the main columns."""
    guard, table = vendors_ops.apply_vendor_saves(_vendors(spark, base_dir), _t(spark, base_dir, "api_requests"))
    table = write_tables(spark, {"vendors": table, "rejects": guard.filter("not allowed").select("seq", "reason")}, out_dir)["vendors"]
    return table.select("market_id", "lock_id", "zone", "name", "phone", "product", "type", "daily_rate", "status",
                        "created_at", "updated_at")


def guard_vendor_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    guard, _ = vendors_ops.apply_vendor_saves(_vendors(spark, base_dir), _t(spark, base_dir, "api_requests"))
    return guard


def delete_vendors(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete vendors; writes the results and the vendors that are left."""
    res, left = vendors_ops.delete_vendors(_vendors(spark, base_dir), _t(spark, base_dir, "api_requests"))
    return write_tables(spark, {"deletions": res, "vendors": left}, out_dir)["deletions"]


def move_vendors(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Move vendors to other stalls; writes the results and the vendor table."""
    results, vendors = vendors_ops.move_vendors(_vendors(spark, base_dir), _t(spark, base_dir, "api_requests"))
    return write_tables(spark, {"moves": results, "vendors": vendors}, out_dir)["moves"]


def backfill_leases(spark: SparkSession, base_dir: str, as_of: str = "2027-01-01", out_dir: str | None = None) -> DataFrame:
    """Open missing leases; writes the new ones and the lease table with them."""
    leases = _t(spark, base_dir, "vendor_leases")
    new = vendors_ops.backfill_leases(_vendors(spark, base_dir), leases, as_of)
    return write_tables(spark, {"new_leases": new, "vendor_leases": vendors_ops.with_new_leases(leases, new)}, out_dir)["new_leases"]


def refresh_vendor_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return vendors_ops.refresh_vendor_status(_vendors(spark, base_dir), _t(spark, base_dir, "vendor_leases"),
                                             _t(spark, base_dir, "vendor_charges"))


def apply_leave_commands(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply leave commands; writes the leave log and the activity rows that cancellations leave behind."""
    rows, traces = leave_ops.apply_leave_commands(leave_typed(spark, base_dir), _t(spark, base_dir, "api_requests"))
    return write_tables(spark, {"leave_log": rows, "activity_log": traces}, out_dir)["leave_log"]


def append_bookings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add day bookings; writes the results and the bookings table."""
    results, bookings = changes.append_bookings(_t(spark, base_dir, "api_requests"), bookings_typed(spark, base_dir))
    return write_tables(spark, {"results": results, "daily_bookings": bookings}, out_dir)["results"]


def cancel_bookings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cancel day bookings; writes the results and the bookings and queue tables."""
    tables = changes.cancel_bookings(_t(spark, base_dir, "api_requests"), bookings_typed(spark, base_dir),
                                     queue_typed(spark, base_dir))
    return write_tables(spark, dict(zip(("results", "daily_bookings", "floating_queue"), tables)), out_dir)["results"]


def enqueue_requests(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes and returns the rows to append to floating_queue."""
    rows = changes.enqueue_requests(_t(spark, base_dir, "api_requests"))
    return write_tables(spark, {"floating_queue": rows}, out_dir)["floating_queue"]


def append_payments(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes and returns the rows to append to payments."""
    rows = changes.append_payments(_t(spark, base_dir, "api_requests"))
    return write_tables(spark, {"payments": rows}, out_dir)["payments"]


def derive_activity(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes and returns the rows to append to activity_log."""
    rows = changes.derive_activity(_t(spark, base_dir, "api_requests"))
    return write_tables(spark, {"activity_log": rows}, out_dir)["activity_log"]


def audit_access(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes.audit_access(_t(spark, base_dir, "api_requests"), _t(spark, base_dir, "markets"))


def cancel_queue_entries(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cancel queue entries; writes the results and the queue and bookings tables."""
    results, queue, bookings = stall_days.cancel_queue_entries(
        _t(spark, base_dir, "api_requests"), queue_typed(spark, base_dir, "cancel_reason"), bookings_typed(spark, base_dir))
    tables = {"results": results, "floating_queue": queue, "daily_bookings": bookings}
    return write_tables(spark, tables, out_dir)["results"]


def sell_queue_entries(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sell queue entries; writes the results and the queue and bookings tables."""
    results, queue, bookings = stall_days.sell_queue_entries(
        _t(spark, base_dir, "api_requests"), queue_typed(spark, base_dir, "product", "method"), bookings_typed(spark, base_dir))
    tables = {"results": results, "floating_queue": queue, "daily_bookings": bookings}
    return write_tables(spark, tables, out_dir)["results"]


def edit_queue_entries(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Edit queue entries; writes the results and the queue and bookings tables."""
    results, queue, bookings = stall_days.edit_queue_entries(
        _t(spark, base_dir, "api_requests"), queue_typed(spark, base_dir), bookings_typed(spark, base_dir))
    tables = {"results": results, "floating_queue": queue, "daily_bookings": bookings}
    return write_tables(spark, tables, out_dir)["results"]


def move_bookings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Move day bookings; writes the results and the queue and bookings tables."""
    results, queue, bookings = stall_days.move_bookings(
        _t(spark, base_dir, "api_requests"), queue_typed(spark, base_dir), bookings_typed(spark, base_dir))
    tables = {"results": results, "floating_queue": queue, "daily_bookings": bookings}
    return write_tables(spark, tables, out_dir)["results"]


def register_accounts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Register vendors; writes the results and the lease, charge and vendor tables."""
    requests = _t(spark, base_dir, "api_requests").filter("action = 'registerVendorAccount'")
    results, leases, charges = registration.register_accounts(
        requests, _t(spark, base_dir, "vendor_leases"), _t(spark, base_dir, "vendor_charges"))
    _, vendors = vendors_ops.apply_vendor_saves(_vendors(spark, base_dir), requests)
    tables = {"results": results, "vendor_leases": leases, "vendor_charges": charges, "vendors": vendors}
    return write_tables(spark, tables, out_dir)["results"]
