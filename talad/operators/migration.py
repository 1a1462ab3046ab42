"""Moving the markets' sheet exports into clean tables, with control counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from talad.operators.cleaning import dedupe_leave
from talad.operators.views import LEAVE_TYPES
from talad.sources import sheets

#: The columns of each sheet, as its newest layout has them.
SHEET_COLUMNS = {
    "vendor_sheet": "row_no lock zone name phone line product type dailyRate elec_bulb elec_fan elec_small elec_large elec_special "
                    "status unpaid_penalty unpaid_other unpaid_other_label created_at updated_at",
    "leave_log": "row_no id lock_id zone shop type note manager date time created_at",
    "daily_bookings": "row_no id lock_id zone vendor_name phone product price elec total method date time original_status cancelled created_at",
    "floating_queue": "row_no id market_date vendor_name phone line zone_pref note requested_at status assigned_lock price elec total "
                      "method sold_by sold_at cancel_reason updated_at product zone",
    "activity_log": "row_no id user type message detail date time",
}


def number_rows(sheet: DataFrame) -> DataFrame:
    """Sheet rows with their market and position as numbers."""
    return sheet.withColumns({name: F.col(name).cast("string").try_cast("bigint") for name in ("market_id", "row_no")})


def one_leave_a_day(leave: DataFrame) -> DataFrame:
    """The latest leave or absence of each stall-day, and all rows of other types or without a readable date."""
    counted = F.coalesce(F.col("type").isin(*LEAVE_TYPES), F.lit(False)) & F.col("date").isNotNull()
    return dedupe_leave(leave).unionByName(leave.filter(~counted))


def one_sale_a_day(bookings: DataFrame) -> DataFrame:
    """All bookings; of those live on one stall-day only the latest stays live. Adds ``flagged`` for the newly cancelled."""
    latest = Window.partitionBy("market_id", "lock_id", "date", "cancelled").orderBy(F.col("created_at").desc_nulls_last(), F.col("row_no").desc())
    double = ~F.col("cancelled") & F.col("date").isNotNull() & (F.row_number().over(latest) > 1)
    return bookings.withColumn("flagged", double).withColumn("cancelled", F.col("cancelled") | F.col("flagged"))


def clean_sheets(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean tables by sheet name."""
    return {
        "vendor_sheet": sheets.load_vendor_sheet(raw["vendor_sheet"])[0],
        "leave_log": one_leave_a_day(sheets.load_leave_sheet(raw["leave_log"])[0]),
        "daily_bookings": one_sale_a_day(sheets.load_booking_sheet(raw["daily_bookings"])[0]),
        "floating_queue": sheets.load_queue_sheet(raw["floating_queue"]), "activity_log": sheets.load_activity_sheet(raw["activity_log"]),
    }


def untyped_rows(raw: dict[str, DataFrame], clean: dict[str, DataFrame]) -> DataFrame:
    """The rows that cannot be typed: table_name, row_no, market_id, reason.

    Clean tables keep such rows, so what was written is read instead of typing every sheet again. Only vendors without a
    stall are left out of theirs, which is why the vendor sheet is read from ``raw``.
    """
    queue, activity = clean["floating_queue"], clean["activity_log"]
    no_day = F.lit("bad_date").alias("reason")
    bad = {
        "vendor_sheet": sheets.load_vendor_sheet(raw["vendor_sheet"])[1],
        "leave_log": sheets.bad_leave(clean["leave_log"]),
        "daily_bookings": sheets.bad_bookings(clean["daily_bookings"]),
        "floating_queue": queue.filter("market_date is null").select("row_no", "market_id", no_day).unionByName(
            queue.filter("not status_ok").select("row_no", "market_id", F.lit("bad_status").alias("reason"))),
        "activity_log": activity.filter("event_day is null").select("row_no", "market_id", no_day),
    }
    return reduce(DataFrame.unionByName, [rows.withColumn("table_name", F.lit(name)) for name, rows in bad.items()])


def control_counts(raw: dict[str, DataFrame], clean: dict[str, DataFrame]) -> DataFrame:
    """Per market and table: sheet rows, rows of the clean table, and bookings newly flagged as cancelled."""
    none = F.lit(0).cast("bigint")
    parts = []
    for name, sheet in raw.items():
        flagged = F.col("flagged").cast("bigint") if "flagged" in clean[name].columns else none
        parts.append(sheet.select("market_id", F.lit(name).alias("table_name"), F.lit(1).alias("source"), none.alias("loaded"), none.alias("flagged")))
        parts.append(clean[name].select("market_id", F.lit(name).alias("table_name"), none.alias("source"), F.lit(1).alias("loaded"), flagged.alias("flagged")))
    rows = reduce(DataFrame.unionByName, parts)
    return rows.groupBy("market_id", "table_name").agg(
        F.sum("source").alias("source_rows"), F.sum("loaded").alias("loaded"), F.sum("flagged").alias("flagged"))
