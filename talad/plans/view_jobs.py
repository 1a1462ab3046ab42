"""Status views and operational reports over a folder of market tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from talad.operators import audits, billing, board, views
from talad.plans.sheet_jobs import activity_typed, bookings_typed, leave_typed, queue_typed, vendors
from talad.sources.outputs import new_folder, write_tables
from talad.sources.sheets import load_queue_sheet
from talad.sources.tables import read_table


def market_calendar(spark: SparkSession, base_dir: str, start: str = "2023-01-01", end: str = "2026-12-31") -> DataFrame:
    return views.market_calendar(read_table(spark, base_dir, "markets"), start, end)


def leave_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return views.leave_history(leave_typed(spark, base_dir))


def leave_status(spark: SparkSession, base_dir: str, date: str | None = "2026-12-29") -> DataFrame:
    return views.leave_status(leave_typed(spark, base_dir), date)


def sold_stalls(spark: SparkSession, base_dir: str, date: str = "2026-12-29") -> DataFrame:
    return views.sold_stalls(bookings_typed(spark, base_dir), queue_typed(spark, base_dir), date)


def list_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    return views.list_bookings(bookings_typed(spark, base_dir))


def list_queue(spark: SparkSession, base_dir: str, date: str | None = None) -> DataFrame:
    return views.list_queue(queue_typed(spark, base_dir), date)


def cancellations_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return views.cancellations_feed(leave_typed(spark, base_dir), activity_typed(spark, base_dir),
                                    bookings_typed(spark, base_dir), read_table(spark, base_dir, "floating_queue"))


def purge_activity(spark: SparkSession, base_dir: str, as_of: str = "2027-01-01T00:00:00Z", days: int = 30,
                   out_dir: str | None = None) -> DataFrame:
    """Drop old activity; writes the rows kept and the number dropped per market."""
    kept, dropped = views.purge_activity(read_table(spark, base_dir, "activity_log"), as_of, days)
    kept = write_tables(spark, {"activity_log": kept, "dropped": dropped}, out_dir)["activity_log"]
    return kept.select("row_no", "id", "market_id", "user", "type", "message", "detail", "date", "time")


def list_activity(spark: SparkSession, base_dir: str, date: str | None = None) -> DataFrame:
    return views.list_activity(read_table(spark, base_dir, "activity_log"), date)


def booking_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return views.booking_price_quantiles(bookings_typed(spark, base_dir))


def distinct_floating_vendors(spark: SparkSession, base_dir: str) -> DataFrame:
    return views.distinct_floating_vendors(read_table(spark, base_dir, "daily_bookings"),
                                           read_table(spark, base_dir, "floating_queue"))


def late_writes_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return views.late_writes_report(read_table(spark, base_dir, "markets"), leave_typed(spark, base_dir),
                                    bookings_typed(spark, base_dir))


def stall_board(spark: SparkSession, base_dir: str, date: str = "2026-12-29") -> DataFrame:
    return board.stall_board(read_table(spark, base_dir, "stalls"), read_table(spark, base_dir, "markets"),
                             vendors(spark, base_dir), leave_typed(spark, base_dir), bookings_typed(spark, base_dir), date)


def available_stalls(spark: SparkSession, base_dir: str, date: str = "2026-12-29", zones: list | None = None) -> DataFrame:
    return board.available_stalls(stall_board(spark, base_dir, date), zones)


def publish_public_status(spark: SparkSession, base_dir: str, date: str = "2026-12-29", out_dir: str | None = None) -> DataFrame:
    """Write each market's public status, as columns and as one JSON document."""
    markets = read_table(spark, base_dir, "markets")
    settings = billing.resolve_settings(markets, read_table(spark, base_dir, "api_requests"))
    folder = out_dir or new_folder(spark)
    status = board.public_status(markets, vendors(spark, base_dir), leave_typed(spark, base_dir),
                                 queue_typed(spark, base_dir), bookings_typed(spark, base_dir), settings, date)
    status = write_tables(spark, {"status": status}, folder)["status"]
    now = datetime.now(timezone.utc).isoformat(timespec="seconds")
    write_tables(spark, {"documents": board.public_documents(status, now)}, folder)
    return status


def export_public_documents(spark: SparkSession, base_dir: str, start: str = "2023-01-01", end: str = "2026-12-31",
                            out_dir: str | None = None) -> DataFrame:
    """The public page of every market and market day; writes them as a table and as JSON text.

    ``documents/market_id=<id>`` holds one document per line and market day.
    """
    markets, folder = read_table(spark, base_dir, "markets"), out_dir or new_folder(spark)
    queue = load_queue_sheet(read_table(spark, base_dir, "floating_queue"), "product")
    settings = billing.resolve_settings(markets, read_table(spark, base_dir, "api_requests"))
    pages = board.public_pages(markets, vendors(spark, base_dir), leave_typed(spark, base_dir), queue, bookings_typed(spark, base_dir), settings, start, end)
    pages = write_tables(spark, {"pages": pages}, folder)["pages"]
    now = datetime.now(timezone.utc).isoformat(timespec="seconds")
    board.page_documents(pages, now).write.partitionBy("market_id").text(f"{folder}/documents")
    return pages


def market_day_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    return board.market_day_occupancy(read_table(spark, base_dir, "markets"), read_table(spark, base_dir, "stalls"),
                                      read_table(spark, base_dir, "vendor_leases"), leave_typed(spark, base_dir),
                                      bookings_typed(spark, base_dir))


def double_let_stalls(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.double_let_stalls(bookings_typed(spark, base_dir), read_table(spark, base_dir, "vendor_leases"),
                                    leave_typed(spark, base_dir))
