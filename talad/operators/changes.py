"""Bulk changes from the request log: bookings, queue, vendors, leave, receipts, audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from talad.functions.dates import local_day, parse_time_of_day, with_sheet_dates
from talad.functions.numbers import parse_money, parse_money_or_zero
from talad.functions.payload import jfield
from talad.functions.text import clean_phone, sheet_trim
from talad.sources.requests import KNOWN_ACTIONS, commands, parse_api_requests
from talad.sources.sheets import split_zone_pref

SYSTEM_USER = "ผู้ใช้ระบบ"  # actor label for requests without a named user


def _ms_id(prefix: str):
    return F.concat(F.lit(prefix), (F.unix_micros(F.col("ts")) / 1000).cast("bigint").cast("string"))


def append_bookings(requests: DataFrame, bookings_typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Day bookings, one live per stall-day; blank price refused, 0 allowed.

    Returns ``(results, bookings)``. New bookings carry no sheet row number yet.
    """
    v = F.col("v")
    c = commands(requests, "saveDailyBooking").select(
        "seq", "market_id", "ts", sheet_trim(jfield(v, "$.data.lock_id")).alias("lock_id"),
        jfield(v, "$.data.date").alias("_date"), parse_money(jfield(v, "$.data.price")).alias("_price"),
        *[jfield(v, f"$.data.{name}").alias(name) for name in ("zone", "vendor_name", "product", "method")],
        clean_phone(jfield(v, "$.data.phone")).alias("phone"), parse_time_of_day(jfield(v, "$.data.time")).alias("time"),
        *[parse_money(jfield(v, f"$.data.{name}")).alias(name) for name in ("elec", "total")])
    c = with_sheet_dates(c, dates={"date": "_date"})
    live = bookings_typed.filter(~F.col("cancelled") & F.col("date").isNotNull()) \
        .select("market_id", "lock_id", "date").distinct().withColumn("_taken", F.lit(True))
    ok = F.col("date").isNotNull() & F.col("_price").isNotNull()
    c = c.join(live, ["market_id", "lock_id", "date"], "left").withColumn("_ok", ok)
    rk = F.row_number().over(Window.partitionBy("market_id", "lock_id", "date", "_ok").orderBy("seq"))
    c = c.withColumn("_rk", rk)
    reason = (F.when(F.col("date").isNull(), "bad_date").when(F.col("_price").isNull(), "bad_price")
              .when(F.coalesce(F.col("_taken"), F.lit(False)) | (F.col("_rk") > 1), "occupied"))
    c = c.withColumn("reason", reason).withColumn("id", F.when(F.col("reason").isNull(), _ms_id("DV")))
    results = c.select("seq", "market_id", "lock_id", "date", F.col("reason").isNull().alias("accepted"), "reason", "id")
    made = c.filter("reason is null").select(
        "id", "market_id", "lock_id", "zone", "vendor_name", "phone", "product", F.col("_price").alias("price"), "elec", "total",
        F.when(F.col("total") > 0, F.col("total")).otherwise(F.col("_price")).alias("total_eff"), "method", "date",
        F.lit(True).alias("date_ok"), "time", F.lit(False).alias("cancelled"), F.col("ts").alias("created_at"))
    return results, bookings_typed.unionByName(made, allowMissingColumns=True)


def cancel_bookings(requests: DataFrame, bookings_typed: DataFrame, queue_typed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The n-th cancel of a stall-day flags its n-th latest live booking; the first also cancels sold queue entries.

    Returns ``(results, bookings, queue)``.
    """
    v = F.col("v")
    c = commands(requests, "cancelDailyBooking").select(
        "seq", "market_id", "ts", sheet_trim(jfield(v, "$.lockId")).alias("lock_id"), jfield(v, "$.date").alias("_date"))
    c = with_sheet_dates(c, dates={"date": "_date"})
    key = ["market_id", "lock_id", "date"]
    c = c.withColumn("_n", F.row_number().over(Window.partitionBy(*key).orderBy("seq")))
    live = bookings_typed.filter(~F.col("cancelled")).withColumn("_n", F.row_number().over(
        Window.partitionBy(*key).orderBy(F.col("created_at").desc_nulls_last(), F.col("row_no").desc()))) \
        .select(*key, "_n", F.col("row_no").alias("booking_row_no"))
    sold = queue_typed.filter(F.col("status") == "sold").groupBy(
        "market_id", F.col("assigned_lock").alias("lock_id"), F.col("market_date").alias("date")) \
        .agg(F.count(F.lit(1)).alias("_sold"))
    j = c.join(live, key + ["_n"], "left").join(sold, key, "left")
    acc = F.col("booking_row_no").isNotNull()
    results = j.select("seq", "market_id", "lock_id", "date", acc.alias("accepted"), "booking_row_no",
                       F.when(acc & (F.col("_n") == 1), F.coalesce(F.col("_sold"), F.lit(0))).otherwise(F.lit(0))
                       .cast("int").alias("queue_cancelled"))
    done = j.filter(acc)
    gone = done.select(F.col("booking_row_no").alias("row_no"), F.lit(True).alias("_gone"))
    bookings = bookings_typed.join(gone, "row_no", "left").withColumn("cancelled", F.col("cancelled") | F.coalesce("_gone", F.lit(False)))
    days = done.filter("_n = 1").select("market_id", F.col("lock_id").alias("assigned_lock"), F.col("date").alias("market_date"),
                                        F.lit("sold").alias("status"), F.col("ts").alias("_ts"))
    queue = queue_typed.join(days, ["market_id", "assigned_lock", "market_date", "status"], "left").withColumns({
        "status": F.when(F.col("_ts").isNotNull(), "cancelled").otherwise(F.col("status")), "updated_at": F.coalesce("_ts", "updated_at")})
    return results, bookings.select(*bookings_typed.columns), queue.select(*queue_typed.columns)


def enqueue_requests(requests: DataFrame) -> DataFrame:
    """Queue requests as waiting entries with zero amounts."""
    v = F.col("v")
    c = commands(requests, "saveFloatingQueueEntry").select(
        "seq", "market_id", "ts", jfield(v, "$.data.market_date").alias("_md"),
        jfield(v, "$.data.vendor_name").alias("vendor_name"), jfield(v, "$.data.phone").alias("phone"),
        jfield(v, "$.data.zone_pref").alias("_zp"), jfield(v, "$.data.note").alias("note"))
    c = with_sheet_dates(c, dates={"market_date": "_md"})
    return c.select("seq", _ms_id("FQ").alias("id"), "market_id", "market_date", "vendor_name", "phone",
                    split_zone_pref(F.col("_zp")).alias("zone_pref"), "note", F.lit("waiting").alias("status"),
                    F.col("ts").alias("requested_at"))


def append_payments(requests: DataFrame) -> DataFrame:
    """Receipts outside the ledger: no lease and no allocation."""
    v = F.col("v")
    c = commands(requests, "savePayment").select(
        "seq", "market_id", sheet_trim(jfield(v, "$.data.lock_id")).alias("lock_id"),
        jfield(v, "$.data.vendor_name").alias("vendor_name"), jfield(v, "$.data.type").alias("type"),
        parse_money_or_zero(jfield(v, "$.data.amount")).alias("amount"),
        parse_money_or_zero(jfield(v, "$.data.penalty")).alias("penalty"),
        parse_money_or_zero(jfield(v, "$.data.other_fee")).alias("other_fee"),
        jfield(v, "$.data.method").alias("method"), jfield(v, "$.data.date").alias("_d"))
    c = with_sheet_dates(c, dates={"date": "_d"})
    return c.select("seq", "market_id", "lock_id", "vendor_name", "type", "amount", "penalty", "other_fee",
                    "method", "date")


# Write actions that leave an audit row when they succeed.
AUDITED_ACTIONS = [
    "saveVendor", "deleteVendor", "logLeave", "saveDailyBooking", "cancelDailyBooking", "moveDailyBooking",
    "moveVendorLock", "savePayment", "saveInstallmentPlan", "deleteInstallmentPlan", "saveFloatingQueueEntry",
    "sellFloatingQueueEntry", "editFloatingQueueEntry", "cancelFloatingQueueEntry", "saveMarketRules",
    "saveDiscount", "deleteDiscount", "saveSettings", "clearLeaveForDate",
]


def derive_activity(requests: DataFrame) -> DataFrame:
    """One audit row per well-formed write request among the audited actions."""
    ok = parse_api_requests(requests).filter(F.col("ok") & F.col("action").isin(*AUDITED_ACTIONS)).select("seq")
    c = commands(requests, *AUDITED_ACTIONS).join(ok, "seq", "left_semi")
    v = F.col("v")
    cand = [jfield(v, "$.data.manager"), jfield(v, "$.data.created_by"), jfield(v, "$.data.updatedBy"),
            jfield(v, "$.updatedBy"), jfield(v, "$.data.sold_by"), jfield(v, "$.data.user")]
    actor = F.coalesce(*[F.when(sheet_trim(x) != "", x) for x in cand], F.lit(SYSTEM_USER))
    a = F.col("action")
    cat = (F.when(a.contains("Payment"), "payment").when(a.contains("Vendor"), "vendor")
           .when(a.contains("Leave"), "leave").when(a.contains("Daily") | a.contains("FloatingQueue"), "daily")
           .when(a.contains("Installment"), "installment").when(a.contains("Discount"), "discount")
           .otherwise("system"))
    return c.select("seq", "market_id", "action", actor.alias("actor"), cat.alias("category"),
                    local_day(F.col("ts")).alias("day"))


# Permissions that allow each action; an action listed here needs any one of them.
ACTION_PERMISSIONS = {
    "reverseVendorPayment": ["delete_payments"],
    "getVoidedPayments": ["delete_payments", "activity_log"],
    "recordVendorPayment": ["payments"], "ensureVendorCharges": ["payments"],
    "registerVendorAccount": ["register_vendor"],
    "closeVendorLease": ["edit_vendor", "map"],
    "savePayment": ["electric", "payments"],
    "saveVendor": ["edit_vendor", "electric", "register_vendor"],
    "deleteVendor": ["edit_vendor", "electric", "register_vendor"],
    "moveVendorLock": ["edit_vendor", "electric", "register_vendor"],
    "logLeave": ["leave", "map"], "clearLeaveForDate": ["leave", "map"],
    "saveDailyBooking": ["floating_queue"], "cancelDailyBooking": ["floating_queue"],
    "moveDailyBooking": ["floating_queue"], "saveFloatingQueueEntry": ["floating_queue"],
    "sellFloatingQueueEntry": ["floating_queue"], "editFloatingQueueEntry": ["floating_queue"],
    "cancelFloatingQueueEntry": ["floating_queue"],
    "saveMarketRules": ["rules"],
    "saveDiscount": ["settings"], "deleteDiscount": ["settings"], "saveSettings": ["settings"],
    "getActivityLog": ["activity_log"],
    "getUsers": ["manage_users"], "saveUser": ["manage_users"], "deleteUser": ["manage_users"],
}
ADMIN_ONLY = {"reverseVendorPayment": "admin"}
PUBLIC_ACTIONS = ["getPublicStatus"]


def audit_access(requests: DataFrame, markets: DataFrame) -> DataFrame:
    """Label every logged request allowed or denied under the staff permission matrix."""
    spark = requests.sparkSession
    rules = spark.createDataFrame(
        [(a, p, ADMIN_ONLY.get(a)) for a, p in ACTION_PERMISSIONS.items()],
        "action string, needs array<string>, role_needed string")
    staff = markets.select("market_id", F.explode("staff").alias("s")).select(
        "market_id", F.col("s.username").alias("actor"), F.col("s.role").alias("role"),
        F.col("s.permissions").alias("perms"), F.col("s.is_owner").alias("is_owner"))
    r = parse_api_requests(requests).select("seq", "market_id", "actor", "action")
    j = r.join(F.broadcast(rules), "action", "left").join(staff, ["market_id", "actor"], "left")
    known_user = F.col("role").isNotNull() | F.col("perms").isNotNull() | F.col("is_owner").isNotNull()
    superuser = F.coalesce(F.col("is_owner"), F.lit(False)) | F.coalesce(F.array_contains("perms", "*"), F.lit(False))
    has_perm = superuser | F.coalesce(F.arrays_overlap(F.col("perms"), F.col("needs")), F.lit(False))
    role_ok = F.col("role_needed").isNull() | (F.col("role") == F.col("role_needed"))
    public = F.col("action").isin(*PUBLIC_ACTIONS)
    known_action = F.col("action").isin(*KNOWN_ACTIONS) | F.col("needs").isNotNull()
    reason = (F.when(public, F.lit(None))
              .when(~known_user, "no_user")
              .when(~known_action, "unknown_action")
              .when(F.col("needs").isNull(), F.lit(None))
              .when(~has_perm, "no_permission")
              .when(~role_ok, "not_admin"))
    return j.select("seq", "market_id", "actor", "action", reason.isNull().alias("allowed"), reason.alias("reason"))
