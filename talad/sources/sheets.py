"""Typing raw sheet exports (every cell is text) into clean tables.

Each loader keeps one output row per input row unless its docstring says
otherwise, and returns ``(typed, quarantine)`` where the quarantine lists rows
that could not be typed, with ``row_no`` and ``reason``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from talad.functions.dates import epoch_ms_day, parse_instant, parse_time_of_day, with_sheet_dates
from talad.functions.numbers import parse_count, parse_money, parse_money_or_zero, money_is_bad, MONEY
from talad.functions.text import blank_to_null, clean_phone, is_blank, sheet_trim, strip_tags

VENDOR_STATUSES = ["active", "unpaid", "terminated"]
QUEUE_STATUSES = ["waiting", "sold", "cancelled"]
DIRECT_SALE_MARK = "ขายตรง"  # queue note marking a direct sale

ELEC_SPECIAL_SCHEMA = "array<struct<name:string,amount:decimal(12,2)>>"


def _quarantine(df: DataFrame, cond: Column, reason: str) -> DataFrame:
    return df.filter(cond).select("row_no", "market_id", F.lit(reason).alias("reason"))


def parse_elec_special(col: Column) -> tuple[Column, Column]:
    """Special-appliance JSON as a list of {name, amount}, and a flag for unparsable text.

    Blank, ``null`` or unparsable text gives an empty list; only unparsable text is bad.
    """
    s = sheet_trim(col)
    v = F.try_parse_json(s)
    parsed = F.try_variant_get(v, "$", ELEC_SPECIAL_SCHEMA)
    empty = F.array().cast(ELEC_SPECIAL_SCHEMA)
    blankish = (s == "") | (F.lower(s) == "null") | s.isNull()
    lst = F.when(blankish, empty).otherwise(F.coalesce(parsed, empty))
    bad = ~blankish & parsed.isNull()
    return lst, bad


def type_vendor_rows(vs: DataFrame) -> DataFrame:
    """Type every vendor-sheet row (no de-duplication)."""
    special, special_bad = parse_elec_special(F.col("elec_special"))
    status = F.lower(sheet_trim(F.col("status")))
    vtype = sheet_trim(F.col("type"))
    vs = with_sheet_dates(vs, instants={"_created": "created_at", "_updated": "updated_at"})
    return vs.select(
        "row_no", "market_id",
        sheet_trim(F.col("lock")).alias("lock_id"),
        sheet_trim(F.col("zone")).alias("zone"),
        strip_tags(F.col("name")).alias("name"),
        clean_phone(F.col("phone")).alias("phone"),
        sheet_trim(F.col("line")).alias("line"),
        strip_tags(F.col("product")).alias("product"),
        F.when(vtype == "", F.lit("regular")).otherwise(vtype).alias("type"),
        F.coalesce(parse_money(F.col("dailyRate")),
                   F.when(is_blank(F.col("dailyRate")), F.lit(0).cast(MONEY))).alias("daily_rate"),
        parse_count(F.col("elec_bulb")).alias("elec_bulb"),
        parse_count(F.col("elec_fan")).alias("elec_fan"),
        parse_count(F.col("elec_small")).alias("elec_small"),
        parse_count(F.col("elec_large")).alias("elec_large"),
        special.alias("elec_special"),
        status.alias("status"),
        parse_money_or_zero(F.col("unpaid_penalty")).alias("unpaid_penalty"),
        parse_money_or_zero(F.col("unpaid_other")).alias("unpaid_other"),
        F.col("unpaid_other_label"),
        F.col("_created").alias("created_at"),
        F.col("_updated").alias("updated_at"),
        money_is_bad(F.col("dailyRate")).alias("_rate_bad"),
        special_bad.alias("_special_bad"),
    )


def load_vendor_sheet(vs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One typed current-vendor row per (market_id, lock_id); the highest row_no wins.

    Rows with a blank stall id are quarantined and not output. A non-numeric
    daily rate (NULL) or an unknown status is output and also quarantined.
    """
    keyed = vs.withColumn("_lock", sheet_trim(F.col("lock")))
    blank_lock = keyed.filter(F.col("_lock") == "").select("row_no", "market_id")
    w = Window.partitionBy("market_id", "_lock").orderBy(F.col("row_no").desc())
    winners = keyed.filter(F.col("_lock") != "").withColumn("_rn", F.row_number().over(w)) \
        .filter("_rn = 1").drop("_rn", "_lock")
    current = type_vendor_rows(winners)
    quarantine = (
        _quarantine(blank_lock, F.lit(True), "blank_lock")
        .unionByName(_quarantine(current, F.col("_rate_bad"), "bad_daily_rate"))
        .unionByName(_quarantine(current, ~F.col("status").isin(*VENDOR_STATUSES), "bad_status"))
    )
    return current.drop("_rate_bad", "_special_bad"), quarantine


def live_vendors(vendors: DataFrame) -> DataFrame:
    """Vendors whose status is not terminated."""
    return vendors.filter(F.col("status") != "terminated")


def load_leave_sheet(leave: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed leave log: clean dates and times, every row kept, unreadable dates flagged."""
    date = F.col("_date")
    time = parse_time_of_day(F.col("time"))
    typed = with_sheet_dates(leave, dates={"_date": "date"}).select(
        "row_no", "id", "market_id", "lock_id", "zone", "shop",
        F.lower(sheet_trim(F.col("type"))).alias("type"),
        "note", "manager",
        date.alias("date"),
        date.isNotNull().alias("date_ok"),
        time.alias("time"),
        F.when(time.isNull() & ~is_blank(F.col("time")), F.col("time")).alias("time_raw"),
        parse_instant(F.col("created_at")).alias("created_at"),
    )
    return typed, bad_leave(typed)


def bad_leave(typed: DataFrame) -> DataFrame:
    """Typed leave rows without a readable date."""
    return _quarantine(typed, ~F.col("date_ok"), "bad_date")


def booking_cancelled(cancelled: Column, original_status: Column) -> Column:
    """One cancelled flag: text true or 1 (any case, trimmed), or original status cancelled."""
    c = F.lower(sheet_trim(cancelled))
    o = F.lower(sheet_trim(original_status))
    return F.coalesce(c.isin("true", "1"), F.lit(False)) | F.coalesce(o == "cancelled", F.lit(False))


def load_booking_sheet(bookings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed day bookings with clean dates, money, phone and one cancelled flag."""
    date = F.col("_date")
    price = parse_money(F.col("price"))
    total = parse_money(F.col("total"))
    typed = with_sheet_dates(bookings, dates={"_date": "date"}).select(
        "row_no", "id", "market_id", "lock_id", "zone", "vendor_name",
        clean_phone(F.col("phone")).alias("phone"),
        "product",
        price.alias("price"),
        parse_money(F.col("elec")).alias("elec"),
        total.alias("total"),
        F.when(total > 0, total).otherwise(price).alias("total_eff"),
        "method",
        date.alias("date"),
        date.isNotNull().alias("date_ok"),
        parse_time_of_day(F.col("time")).alias("time"),
        booking_cancelled(F.col("cancelled"), F.col("original_status")).alias("cancelled"),
        parse_instant(F.col("created_at")).alias("created_at"),
    )
    return typed, bad_bookings(typed)


def bad_bookings(typed: DataFrame) -> DataFrame:
    """Typed bookings without a readable date, and those without a price."""
    return _quarantine(typed, ~F.col("date_ok"), "bad_date").unionByName(_quarantine(typed, F.col("price").isNull(), "bad_price"))


def split_zone_pref(col: Column) -> Column:
    """Comma list of preferred zones: parts trimmed, empties dropped, order kept."""
    parts = F.transform(F.split(F.coalesce(col, F.lit("")), ","), lambda p: sheet_trim(p))
    return F.filter(parts, lambda p: p != "")


def load_queue_sheet(queue: DataFrame, *as_stored: str) -> DataFrame:
    """Typed floating queue: status, dates, amounts and preferred zones as a list, and the columns ``as_stored`` unchanged."""
    status = F.lower(sheet_trim(F.col("status")))
    return with_sheet_dates(queue, dates={"_date": "market_date"}).select(
        "row_no", "id", "market_id",
        F.col("_date").alias("market_date"),
        "vendor_name", "phone",
        split_zone_pref(F.col("zone_pref")).alias("zone_pref"),
        "note",
        parse_instant(F.col("requested_at")).alias("requested_at"),
        status.alias("status"),
        status.isin(*QUEUE_STATUSES).alias("status_ok"),
        blank_to_null(F.col("assigned_lock")).alias("assigned_lock"),
        parse_money_or_zero(F.col("price")).alias("price"),
        parse_money_or_zero(F.col("elec")).alias("elec"),
        parse_money_or_zero(F.col("total")).alias("total"),
        "sold_by",
        parse_instant(F.col("sold_at")).alias("sold_at"),
        F.coalesce(F.col("note").contains(DIRECT_SALE_MARK), F.lit(False)).alias("direct"),
        parse_instant(F.col("updated_at")).alias("updated_at"),
        "zone", *as_stored,
    )


def activity_id_ms(id_col: Column) -> Column:
    """Milliseconds in an ``AC<digits>`` id, else NULL."""
    return F.when(id_col.rlike(r"^AC[0-9]+$"), F.substr(id_col, F.lit(3)).try_cast("bigint"))


def load_activity_sheet(activity: DataFrame) -> DataFrame:
    """Typed activity log with an event day from the date text or the id's milliseconds."""
    date = F.col("_date")
    id_ms = activity_id_ms(F.col("id"))
    return with_sheet_dates(activity, dates={"_date": "date"}).select(
        "row_no", "id", "market_id", "user",
        sheet_trim(F.col("type")).alias("category"),
        "message", "detail",
        date.alias("date"),
        id_ms.alias("id_ms"),
        F.coalesce(date, epoch_ms_day(id_ms)).alias("event_day"),
        "time",
    )
