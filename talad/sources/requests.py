"""The request log of the staff app as typed commands.

A delivery may arrive twice with the same ``seq`` (identical rows); those are
one command. A client retry has a new ``seq`` and is a command of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from talad.functions.payload import is_json_object, jfield, parse_payload
from talad.functions.text import sheet_trim

LEDGER_ACTIONS = [
    "registerVendorAccount", "ensureVendorCharges", "recordVendorPayment",
    "reverseVendorPayment", "closeVendorLease",
]
SHEET_WRITE_ACTIONS = [
    "saveVendor", "deleteVendor", "moveVendorLock", "logLeave", "clearLeaveForDate",
    "saveDailyBooking", "cancelDailyBooking", "moveDailyBooking", "saveFloatingQueueEntry",
    "sellFloatingQueueEntry", "editFloatingQueueEntry", "cancelFloatingQueueEntry", "savePayment",
    "saveDiscount", "deleteDiscount", "saveSettings", "saveInstallmentPlan", "deleteInstallmentPlan",
    "saveMarketRules", "logActivity", "purgeOldActivity",
]
READ_ACTIONS = [
    "getVendors", "getLeaveLog", "getDailyBookings", "getPayments", "getInstallmentPlans",
    "getFloatingQueue", "getCancellations", "getMarketRules", "getPublicStatus", "getDiscounts",
    "getSettings", "getActivityLog", "getVendorAccounts", "getVoidedPayments", "getVendorPaymentHistory",
]
KNOWN_ACTIONS = LEDGER_ACTIONS + SHEET_WRITE_ACTIONS + READ_ACTIONS


def distinct_deliveries(requests: DataFrame) -> DataFrame:
    """One row per ``seq`` (repeated deliveries are identical copies)."""
    return requests.dropDuplicates(["seq"])


def first_non_blank(*cols: Column) -> Column:
    return F.coalesce(*[F.when(sheet_trim(c) != "", c) for c in cols])


def request_lock_id(v: Column) -> Column:
    """Stall of a request: first non-blank of data.lock_id, data.lock, lockId."""
    return first_non_blank(jfield(v, "$.data.lock_id"), jfield(v, "$.data.lock"), jfield(v, "$.lockId"))


def parse_api_requests(requests: DataFrame) -> DataFrame:
    """One typed command per seq with ok/reason (bad_json wins over unknown_action)."""
    r = distinct_deliveries(requests)
    v = parse_payload(F.col("payload"))
    is_obj = is_json_object(F.col("payload"))
    known = F.col("action").isin(*KNOWN_ACTIONS)
    n_rows = F.coalesce(
        F.size(jfield(v, "$.data.rows", "array<variant>")),
        F.size(jfield(v, "$.data.charges", "array<variant>")),
    )
    return r.select(
        "seq", "market_id", "ts", "actor", "action",
        (is_obj & known).alias("ok"),
        F.when(~is_obj, F.lit("bad_json")).when(~known, F.lit("unknown_action")).alias("reason"),
        request_lock_id(v).alias("lock_id"),
        F.coalesce(F.when(n_rows >= 0, n_rows), F.lit(0)).cast("int").alias("n_rows"),
    )


def commands(requests: DataFrame, *actions: str) -> DataFrame:
    """Distinct deliveries of the given actions, with the payload parsed into ``v``.

    The action filter is applied before the de-duplication so it reaches the scan.
    """
    return with_payload(distinct_deliveries(requests.filter(F.col("action").isin(*actions))))


def with_payload(requests: DataFrame) -> DataFrame:
    """Add the parsed payload ``v`` and whether it is a JSON object, ``json_ok``."""
    return requests.withColumn("v", parse_payload(F.col("payload"))).withColumn("json_ok", is_json_object(F.col("payload")))
