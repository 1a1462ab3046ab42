"""Map state of stalls, sellable stalls, public status and market-day occupancy."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from talad.functions.calendar import market_day
from talad.functions.dates import local_day
from talad.functions.numbers import MONEY
from talad.operators.cleaning import dedupe_leave
from talad.operators.views import CANCEL_TYPES, LEAVE_TYPES, leave_status_on, market_days, sold_stalls_on

ANY_ZONE = "ได้ทุกโซน"  # "any zone", shown for a queue entry without preferred zones


def _market_day_of(markets: DataFrame, date: str) -> DataFrame:
    return markets.select("market_id", market_day(F.lit(date).cast("date"), F.col("weekday")).alias("day"))


def stall_board(stalls: DataFrame, markets: DataFrame, vendors: DataFrame, leave_typed: DataFrame,
                bookings_typed: DataFrame, date: str = "2026-12-29") -> DataFrame:
    """Per stall: base state (excluded, vacant, unpaid, occupied) plus leave, absence and day-sold flags."""
    days = _market_day_of(markets, date)
    st = stalls.groupBy("market_id", "lock_id").agg(F.first("zone").alias("zone"),
                                                      F.max("excluded").alias("excluded"))
    live = vendors.filter(F.col("status") != "terminated").select("market_id", "lock_id", "status", "name")
    lv = leave_status_on(leave_typed, days).select("market_id", "lock_id", F.col("status").alias("_leave"))
    sold = bookings_typed.filter(~F.col("cancelled")).join(days.withColumnRenamed("day", "date"),
                                                           ["market_id", "date"], "left_semi") \
        .select("market_id", "lock_id").distinct().withColumn("_sold", F.lit(True))
    j = st.join(days, "market_id").join(live, ["market_id", "lock_id"], "left") \
        .join(lv, ["market_id", "lock_id"], "left").join(sold, ["market_id", "lock_id"], "left")
    exc = F.coalesce(F.col("excluded"), F.lit(False))
    base = (F.when(exc, "excluded").when(F.col("status") == "unpaid", "unpaid")
            .when(F.col("status").isNotNull(), "occupied").otherwise("vacant"))
    return j.select(
        "market_id", "lock_id", "zone", F.col("day").alias("market_day"), base.alias("base"),
        (~exc & F.coalesce(F.col("_leave") == "leave", F.lit(False))).alias("leave"),
        (~exc & F.coalesce(F.col("_leave") == "absent", F.lit(False))).alias("absent"),
        (~exc & F.coalesce(F.col("_sold"), F.lit(False))).alias("day_sold"),
        F.when(~exc, F.col("name")).alias("name"))


def available_stalls(board: DataFrame, zones: list | None = None) -> DataFrame:
    """Sellable stalls: no regular vendor, or the vendor is away; sold and excluded stalls dropped."""
    b = board.filter((F.col("base") != "excluded") & ~F.col("day_sold"))
    if zones:
        b = b.filter(F.col("zone").isin(*zones))
    kind = F.when(F.col("base") == "vacant", "no_vendor").when(F.col("leave") | F.col("absent"), "vendor_away")
    return b.select("market_id", "lock_id", "zone", kind.alias("kind")).filter(F.col("kind").isNotNull())


def public_status(markets: DataFrame, vendors: DataFrame, leave_typed: DataFrame, queue_typed: DataFrame,
                  bookings_typed: DataFrame, settings: DataFrame, date: str = "2026-12-29") -> DataFrame:
    """One row per market built from allow-listed fields only (no phone, LINE id, debt or payment method)."""
    d = F.lit(date).cast("date")
    days = markets.select("market_id", d.alias("day"))
    live = vendors.filter(F.col("status") != "terminated")
    vend = live.groupBy("market_id").agg(
        F.count(F.lit(1)).alias("live_vendors"),
        F.sort_array(F.collect_list(F.when(F.col("status") == "unpaid", F.col("lock_id")))).alias("unpaid_locks"))
    leave = leave_status_on(leave_typed.filter(F.col("date") == d)).groupBy("market_id").agg(
        F.sort_array(F.collect_list("lock_id")).alias("leave_locks"))
    sold = sold_stalls_on(bookings_typed, queue_typed, days).groupBy("market_id").agg(
        F.sort_array(F.collect_list("lock_id")).alias("sold_locks"))
    waiting = queue_typed.filter((F.col("status") == "waiting") & (F.col("market_date") == d)) \
        .groupBy("market_id").agg(F.count(F.lit(1)).alias("queue_waiting"))
    empty = F.array().cast("array<string>")
    j = markets.select("market_id").join(vend, "market_id", "left").join(leave, "market_id", "left") \
        .join(sold, "market_id", "left").join(waiting, "market_id", "left") \
        .join(settings.select("market_id", "rules_text"), "market_id", "left")
    return j.select(
        "market_id", d.alias("date"), F.coalesce("live_vendors", F.lit(0)).cast("bigint").alias("live_vendors"),
        F.coalesce("unpaid_locks", empty).alias("unpaid_locks"), F.coalesce("leave_locks", empty).alias("leave_locks"),
        F.coalesce("sold_locks", empty).alias("sold_locks"),
        F.coalesce("queue_waiting", F.lit(0)).cast("bigint").alias("queue_waiting"), "rules_text")


def public_documents(status: DataFrame, ts: str) -> DataFrame:
    """One JSON document per market: ``{status, data, ts}``."""
    return status.select("market_id", F.to_json(F.struct(
        F.lit("ok").alias("status"), F.struct(*[c for c in status.columns if c != "market_id"]).alias("data"),
        F.lit(ts).alias("ts"))).alias("document"))


def public_pages(markets: DataFrame, vendors: DataFrame, leave_typed: DataFrame, queue_typed: DataFrame,
                 bookings_typed: DataFrame, settings: DataFrame, start: str = "2023-01-01", end: str = "2026-12-31") -> DataFrame:
    """What the public may see of every market on each of its market days: vendors, leave, queue, sold stalls and rules.

    Built from listed fields only; no phone, LINE id, debt or payment method can pass. Vendors, unpaid stalls and rules are as they
    are now. Every list is gathered per market day, so no list grows with the period.
    """
    days = market_days(markets, start, end).withColumnRenamed("market_day", "date")
    day = ["market_id", "date"]

    def listed(rows: DataFrame, name: str, fields: list, by: str) -> DataFrame:
        """Per market day, the rows' fields as a list ordered by ``by``."""
        found = F.sort_array(F.collect_list(F.struct(F.col(by).alias("_by"), F.struct(*fields).alias("_row"))))
        return rows.groupBy(*day).agg(F.transform(found, lambda r: r["_row"]).alias(name))

    live = vendors.filter(F.col("status") != "terminated")
    shown = F.when(F.col("status") == "unpaid", "active").otherwise(F.col("status"))
    today = live.groupBy("market_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("lock_id").alias("lock"), "zone", "name", "product", shown.alias("status")))).alias("vendors"),
        F.sort_array(F.collect_list(F.when(F.col("status") == "unpaid", F.col("lock_id")))).alias("unpaid_locks"))

    events = leave_typed.filter(F.col("type").isin(*LEAVE_TYPES, *CANCEL_TYPES)).join(days, day, "left_semi")
    away = events.groupBy(*day, "lock_id").agg(F.max_by(F.struct("type", "note"), "row_no").alias("_last")).filter(F.col("_last.type").isin(*LEAVE_TYPES))
    away = listed(away, "leave", [F.col("lock_id").alias("lock"), "_last.type", "_last.note"], "lock_id")

    any_zone = F.when(F.size("zone_pref") == 0, F.array(F.lit(ANY_ZONE))).otherwise(F.col("zone_pref"))
    queue = queue_typed.withColumnRenamed("market_date", "date").filter(F.col("status") != "cancelled").join(days, day, "left_semi")
    queue = listed(queue, "queue", ["id", any_zone.alias("zone_pref"), "note", "vendor_name", "status", "assigned_lock", "product", "requested_at"], "row_no")

    money = [F.coalesce(F.col(c), F.lit(0)).cast(MONEY).alias(c) for c in ("price", "total")]
    sold = sold_stalls_on(bookings_typed, queue_typed, days.withColumnRenamed("date", "day"))
    sold = listed(sold, "sold", [F.col("lock_id").alias("lock"), "zone", "vendor_name", "product", *money, "via", "time"], "lock_id")

    pages = days.join(away, day, "left").join(queue, day, "left").join(sold, day, "left").join(today, "market_id", "left") \
        .join(settings.select("market_id", F.col("rules_text").alias("rules")), "market_id", "left")
    lists = ["vendors", "unpaid_locks", "leave", "queue", "sold"]
    empty = {name: F.coalesce(F.col(name), F.array().cast(pages.schema[name].dataType)) for name in lists}
    return pages.withColumns(empty).select(*day, *lists, "rules")


def page_documents(pages: DataFrame, ts: str) -> DataFrame:
    """Each page as JSON text ``{status, data, ts}``: market_id, document."""
    data = F.struct(*[name for name in pages.columns if name != "market_id"]).alias("data")
    whole = F.struct(F.lit("ok").alias("status"), data, F.lit(ts).alias("ts"))
    return pages.select("market_id", F.to_json(whole, {"ignoreNullFields": "false"}).alias("document"))


def market_day_occupancy(markets: DataFrame, stalls: DataFrame, leases: DataFrame, leave_typed: DataFrame,
                         bookings_typed: DataFrame, start: str = "2023-01-01", end: str = "2026-12-31") -> DataFrame:
    """Per market day: stalls let, vendors away, day stalls sold and the share of usable stalls in use.

    Each lease is expanded only over the market days it covers (at most the
    range's market days), so the work grows with lease-days, not stalls times days.
    """
    wk = markets.select("market_id", "weekday")
    s_d, e_d = F.lit(start).cast("date"), F.lit(end).cast("date")
    l = leases.join(wk, "market_id").select(
        "market_id", "lock_id", "weekday",
        F.greatest("started_on", s_d).alias("_from"),
        F.least(F.coalesce(F.date_sub(local_day(F.col("ended_at")), 1), e_d), e_d).alias("_to"))
    first = market_day(F.date_add("_from", 2), F.col("weekday"))
    l = l.withColumn("_first", first).filter(F.col("_first") <= F.col("_to"))
    let = l.select("market_id", "lock_id", F.explode(F.sequence("_first", "_to", F.expr("INTERVAL 7 DAYS")))
                   .alias("market_day")).distinct().withColumn("_let", F.lit(True))
    away = dedupe_leave(leave_typed).select("market_id", "lock_id", F.col("date").alias("market_day")).distinct() \
        .withColumn("_away", F.lit(True))
    sold = bookings_typed.filter(~F.col("cancelled") & F.col("date").isNotNull()) \
        .select("market_id", "lock_id", F.col("date").alias("market_day")).distinct().withColumn("_sold", F.lit(True))
    key = ["market_id", "lock_id", "market_day"]
    per = let.join(away, key, "full_outer").join(sold, key, "full_outer")
    is_let = F.coalesce(F.col("_let"), F.lit(False))
    is_away = is_let & F.coalesce(F.col("_away"), F.lit(False))
    is_sold = F.coalesce(F.col("_sold"), F.lit(False))
    counts = per.groupBy("market_id", "market_day").agg(
        F.sum(is_let.cast("int")).alias("let_stalls"), F.sum(is_away.cast("int")).alias("away"),
        F.sum(is_sold.cast("int")).alias("sold"),
        F.sum(((is_let & ~is_away) | is_sold).cast("int")).alias("in_use"))
    usable = stalls.filter(~F.col("excluded")).groupBy("market_id").agg(
        F.countDistinct("lock_id").alias("usable"))
    days = market_days(markets, start, end)
    j = days.join(usable, "market_id", "left").join(counts, ["market_id", "market_day"], "left")
    z = F.lit(0).cast("bigint")
    return j.select(
        "market_id", "market_day", F.coalesce("usable", z).cast("bigint").alias("usable"),
        F.coalesce("let_stalls", z).cast("bigint").alias("let_stalls"), F.coalesce("away", z).cast("bigint").alias("away"),
        F.coalesce("sold", z).cast("bigint").alias("sold"), F.coalesce("in_use", z).cast("bigint").alias("in_use"),
        F.when(F.col("usable") > 0, F.coalesce("in_use", z).cast("double") / F.col("usable").cast("double")).alias("ratio"))
