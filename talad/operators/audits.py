"""Audits across tables: logged receipts against booked ones, past receivables, and stalls let twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from talad.functions.dates import local_day, local_month, with_sheet_dates
from talad.functions.numbers import MONEY, SUM, parse_money_or_zero
from talad.functions.payload import is_json_object, jfield, parse_payload
from talad.operators.views import CANCEL_TYPES, LEAVE_TYPES

RECEIPT = ["market_id", "kind", "lock_id", "date", "method", "amount"]


def _receipts(rows: DataFrame, source: str) -> DataFrame:
    """Receipts of one source with a missing text as '' and a missing amount as 0."""
    return rows.select(
        "market_id", "kind", F.coalesce("lock_id", F.lit("")).alias("lock_id"), "date", F.coalesce("method", F.lit("")).alias("method"),
        F.coalesce("amount", F.lit(0)).cast(MONEY).alias("amount"), F.lit(source).alias("source"))


def reconcile_receipts(requests: DataFrame, payments: DataFrame, voided: DataFrame) -> DataFrame:
    """Receipts that the staff app logged against those booked and those voided later.

    A request that a client sent again counts once. Groups of equal receipts are compared by their number.
    """
    sent = requests.filter(F.col("action").isin("recordVendorPayment", "savePayment") & is_json_object(F.col("payload")))
    sent = sent.dropDuplicates(["market_id", "ts", "action", "payload"]).withColumn("v", parse_payload(F.col("payload")))
    v = F.col("v")
    sent = sent.select(
        "market_id", "ts", F.when(F.col("action") == "savePayment", "other").otherwise("ledger").alias("kind"),
        jfield(v, "$.data.lock_id").alias("lock_id"), jfield(v, "$.data.method").alias("method"),
        jfield(v, "$.data.date").alias("_date"), parse_money_or_zero(jfield(v, "$.data.amount")).alias("amount"))
    sent = with_sheet_dates(sent, dates={"date": "_date"}).withColumn("date", F.coalesce("date", local_day(F.col("ts"))))
    booked = payments.withColumn("kind", F.when(F.col("lease_id").isNotNull(), "ledger").otherwise("other"))
    gone = voided.select("market_id", F.lit("ledger").alias("kind"), *[F.col(f"payment_snapshot.{c}").alias(c) for c in ("lock_id", "date", "method", "amount")])
    rows = _receipts(sent, "logged").unionByName(_receipts(booked, "booked")).unionByName(_receipts(gone, "voided"))
    counts = rows.groupBy(*RECEIPT).agg(*[F.count_if(F.col("source") == s).alias(s) for s in ("logged", "booked", "voided")])
    found = F.col("booked") + F.col("voided")
    return counts.withColumn("state", F.when(F.col("logged") == found, "matched").when(F.col("logged") > found, "unbooked").otherwise("unlogged"))


def receivables_history(markets: DataFrame, charges: DataFrame, allocations: DataFrame, voided: DataFrame,
                        start: str = "2023-01-01", end: str = "2026-12-01") -> DataFrame:
    """What tenants owed each market at every month's end, with reversed payments counted until their reversal.

    Charges and payments become changes of a lease's debt in the month they happened. A lease only adds to the number of
    debtors in months when it falls into or out of debt, so no lease is spread over all months.
    """
    owner = charges.select(F.col("id").alias("charge_id"), "market_id", "lease_id")
    given_back = voided.select("voided_at", F.inline("allocation_snapshot")).select("charge_id", "amount", "created_at", "voided_at")
    paid = allocations.select("charge_id", "amount", local_month(F.col("created_at")).alias("month")).unionByName(
        given_back.select("charge_id", "amount", local_month(F.col("created_at")).alias("month")))
    paid = paid.unionByName(given_back.select(
        "charge_id", (-F.col("amount")).alias("amount"), local_month(F.greatest("created_at", "voided_at")).alias("month")))
    changes = charges.select("market_id", "lease_id", local_month(F.col("created_at")).alias("month"), F.col("amount").alias("charged"), F.lit(0).cast(MONEY).alias("received"))
    changes = changes.unionByName(paid.join(owner, "charge_id").select("market_id", "lease_id", "month", F.lit(0).cast(MONEY).alias("charged"), F.col("amount").alias("received")))

    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    per_lease = changes.filter(F.col("month") <= last).withColumn("month", F.greatest("month", first)) \
        .groupBy("market_id", "lease_id", "month").agg(F.sum("charged").alias("charged"), F.sum("received").alias("received"))
    lease = Window.partitionBy("market_id", "lease_id").orderBy("month")
    owes = (F.sum(F.col("charged") - F.col("received")).over(lease) > 0).cast("int")
    per_lease = per_lease.withColumn("_owes", owes)
    per_lease = per_lease.withColumn("debtors", F.col("_owes") - F.lag("_owes", 1, 0).over(lease))
    per_month = per_lease.groupBy("market_id", "month").agg(*[F.sum(c).alias(c) for c in ("charged", "received", "debtors")])

    months = markets.select("market_id", F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"))
    market = Window.partitionBy("market_id").orderBy("month")

    def so_far(name: str, type_: str) -> Column:
        return F.sum(F.coalesce(name, F.lit(0))).over(market).cast(type_)

    return months.join(per_month, ["market_id", "month"], "left").select(
        "market_id", "month", so_far("charged", SUM).alias("charged"), so_far("received", SUM).alias("received"),
        (so_far("charged", SUM) - so_far("received", SUM)).cast(SUM).alias("outstanding"), so_far("debtors", "bigint").alias("debtors"))


def double_let_stalls(bookings: DataFrame, leases: DataFrame, leave: DataFrame) -> DataFrame:
    """Live day bookings of stalls whose regular vendor was expected that day: a running lease, no leave or absence."""
    day = ["market_id", "lock_id", "date"]
    away = leave.filter(F.col("type").isin(*LEAVE_TYPES, *CANCEL_TYPES)).groupBy(*day).agg(F.max_by("type", "row_no").alias("last")) \
        .filter(F.col("last").isin(*LEAVE_TYPES))
    sold = bookings.filter(~F.col("cancelled") & F.col("date").isNotNull()).join(away, day, "left_anti")
    terms = leases.select("market_id", "lock_id", "started_on", local_day(F.col("ended_at")).alias("_end"), F.col("id").alias("lease_id"), "vendor_name")
    running = sold.select("row_no", *day, F.col("vendor_name").alias("day_vendor")).join(terms, ["market_id", "lock_id"]) \
        .filter((F.col("started_on") <= F.col("date")) & (F.col("_end").isNull() | (F.col("_end") > F.col("date"))))
    latest = F.max(F.struct("started_on", "lease_id", "vendor_name")).alias("lease")
    return running.groupBy("row_no", *day, "day_vendor").agg(latest).select(
        "row_no", *day, "day_vendor", "lease.lease_id", F.col("lease.vendor_name").alias("regular_vendor"))
