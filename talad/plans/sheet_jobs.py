"""Import jobs: typing raw sheet exports, cleaning cells, migration checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talad.operators import cleaning, migration
from talad.sources import requests as rq
from talad.sources import sheets
from talad.sources.outputs import new_folder, write_tables
from talad.sources.tables import conform_schema, read_table, scan_sheet_exports

VENDOR_COLUMNS = ["market_id", "lock_id", "zone", "name", "phone", "product", "type", "daily_rate",
                  "elec_bulb", "elec_fan", "elec_small", "elec_large", "status", "created_at", "updated_at"]


def vendors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed current vendors (all typed columns) from the raw vendor sheet."""
    typed, _ = sheets.load_vendor_sheet(read_table(spark, base_dir, "vendor_sheet"))
    return typed


def load_vendor_sheet(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One typed current-vendor row per market and stall; writes them and the rows that cannot be typed."""
    typed, quarantine = sheets.load_vendor_sheet(read_table(spark, base_dir, "vendor_sheet"))
    return write_tables(spark, {"vendors": typed, "quarantine": quarantine}, out_dir)["vendors"].select(*VENDOR_COLUMNS)


def list_vendors(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.list_vendors(read_table(spark, base_dir, "vendor_sheet"))


def load_vendor_sheet_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    _, q = sheets.load_vendor_sheet(read_table(spark, base_dir, "vendor_sheet"))
    return q


def leave_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    typed, _ = sheets.load_leave_sheet(read_table(spark, base_dir, "leave_log"))
    return typed


def load_leave_sheet(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes and returns the typed rows; also writes those without a readable date as ``quarantine``."""
    typed, quarantine = sheets.load_leave_sheet(read_table(spark, base_dir, "leave_log"))
    return write_tables(spark, {"leave_log": typed, "quarantine": quarantine}, out_dir)["leave_log"]


def bookings_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    typed, _ = sheets.load_booking_sheet(read_table(spark, base_dir, "daily_bookings"))
    return typed


def load_booking_sheet(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes and returns the typed rows; also writes those without a readable date or price as ``quarantine``."""
    typed, quarantine = sheets.load_booking_sheet(read_table(spark, base_dir, "daily_bookings"))
    return write_tables(spark, {"daily_bookings": typed, "quarantine": quarantine}, out_dir)["daily_bookings"]


def queue_typed(spark: SparkSession, base_dir: str, *as_stored: str) -> DataFrame:
    return sheets.load_queue_sheet(read_table(spark, base_dir, "floating_queue"), *as_stored)


def load_queue_sheet(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes and returns the typed rows."""
    return write_tables(spark, {"floating_queue": queue_typed(spark, base_dir)}, out_dir)["floating_queue"]


def activity_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    return sheets.load_activity_sheet(read_table(spark, base_dir, "activity_log"))


def load_activity_sheet(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes and returns the typed rows."""
    return write_tables(spark, {"activity_log": activity_typed(spark, base_dir)}, out_dir)["activity_log"]


def parse_api_requests(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes and returns the typed requests; also writes ``commands``, a folder per action, and ``rejects`` with their reasons."""
    folder = out_dir or new_folder(spark)
    typed = write_tables(spark, {"requests": rq.parse_api_requests(read_table(spark, base_dir, "api_requests"))}, folder)["requests"]
    typed.filter("ok").hint("rebalance", "action").write.partitionBy("action").parquet(f"{folder}/commands.parquet")
    write_tables(spark, {"rejects": typed.filter("not ok").select("seq", "reason")}, folder)
    return typed


def clean_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_dates({
        "leave_log": (read_table(spark, base_dir, "leave_log"), "date"),
        "daily_bookings": (read_table(spark, base_dir, "daily_bookings"), "date"),
        "floating_queue": (read_table(spark, base_dir, "floating_queue"), "market_date"),
        "activity_log": (read_table(spark, base_dir, "activity_log"), "date"),
    })


def clean_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_times({
        "leave_log": (read_table(spark, base_dir, "leave_log"), "time"),
        "daily_bookings": (read_table(spark, base_dir, "daily_bookings"), "time"),
        "activity_log": (read_table(spark, base_dir, "activity_log"), "time"),
    })


def clean_phones(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_phones({
        "vendor_sheet": (read_table(spark, base_dir, "vendor_sheet"), "phone"),
        "daily_bookings": (read_table(spark, base_dir, "daily_bookings"), "phone"),
        "floating_queue": (read_table(spark, base_dir, "floating_queue"), "phone"),
    })


def coerce_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.coerce_values(read_table(spark, base_dir, "vendor_sheet"))


def strip_markup(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.strip_markup(read_table(spark, base_dir, "vendor_sheet"))


def dedupe_import(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One leave row and one live booking per stall-day; writes the rows kept and both tables as they are now."""
    leave, bookings = leave_typed(spark, base_dir), read_table(spark, base_dir, "daily_bookings")
    folder = out_dir or new_folder(spark)
    kept = write_tables(spark, {"kept": cleaning.dedupe_import(leave, bookings)}, folder)["kept"]
    flags = kept.filter("kind = 'booking'").select("row_no", "cancelled", "flagged")
    tables = {"leave_log": cleaning.dedupe_leave(leave), "daily_bookings": bookings.drop("cancelled").join(flags, "row_no")}
    write_tables(spark, tables, folder)
    return kept


def profile_import(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.profile_import(read_table(spark, base_dir, "vendor_sheet"), read_table(spark, base_dir, "leave_log"),
                                   read_table(spark, base_dir, "daily_bookings"), read_table(spark, base_dir, "payments"))


def compare_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.compare_tables(read_table(spark, base_dir, "vendor_sheet"), read_table(spark, base_dir, "vendor_leases"))


def check_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.check_constraints(
        read_table(spark, base_dir, "vendor_leases"), read_table(spark, base_dir, "vendor_charges"),
        read_table(spark, base_dir, "payments"), read_table(spark, base_dir, "payment_allocations"),
        bookings_typed(spark, base_dir))


def migrate_sheets(spark: SparkSession, export_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the CSV exports ``<export_dir>/<sheet>/market_id=<id>/*.csv``; returns control counts per market and table.

    Writes the sheets as they were read (``raw``), the five clean tables (``clean``) and the rows that could not be typed
    (``quarantine``). Files may have older layouts; columns that they lack count as blank.
    """
    folder = out_dir or new_folder(spark)
    raw = {name: migration.number_rows(conform_schema(scan_sheet_exports(spark, f"{export_dir}/{name}"), columns.split()))
           for name, columns in migration.SHEET_COLUMNS.items()}
    raw = write_tables(spark, raw, f"{folder}/raw")
    clean = write_tables(spark, migration.clean_sheets(raw), f"{folder}/clean")
    write_tables(spark, {"quarantine": migration.untyped_rows(raw, clean)}, folder)
    return migration.control_counts(raw, clean)
