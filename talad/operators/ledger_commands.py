"""Ledger commands from the request log: admission, reversal, closure, posting, registration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from talad.functions.charges import RENT_TYPE, charge_code
from talad.functions.dates import local_month, with_sheet_dates
from talad.functions.numbers import MONEY, SUM, parse_money, parse_money_or_zero
from talad.functions.payload import jfield
from talad.functions.text import sheet_trim
from talad.operators.ordinals import next_ids
from talad.operators.folding import fold_in_order
from talad.operators.replay import from_cents, to_cents
from talad.sources.requests import commands

PAYMENT_METHODS = ["เงินสด", "โอนเงิน"]  # cash, bank transfer: the only methods the ledger accepts


def open_lease_balances(leases: DataFrame, charges: DataFrame) -> DataFrame:
    """Per stall with an open lease: lease id and outstanding balance in satang."""
    w = Window.partitionBy("market_id", "lock_id").orderBy(F.col("id").desc())
    open_l = leases.filter(F.col("ended_at").isNull()).withColumn("_rn", F.row_number().over(w)) \
        .filter("_rn = 1").select("market_id", "lock_id", F.col("id").alias("lease_id"))
    tot = charges.groupBy("lease_id").agg(F.sum(F.col("amount") - F.col("paid_amount")).alias("_out"))
    return open_l.join(tot, "lease_id", "left").select(
        "market_id", "lock_id", "lease_id", to_cents(F.coalesce("_out", F.lit(0))).alias("balance"))


def admit_payments(requests: DataFrame, leases: DataFrame, charges: DataFrame) -> DataFrame:
    """Accept each logged ledger payment only within the balance left by earlier accepted ones."""
    v = F.col("v")
    c = commands(requests, "recordVendorPayment").select(
        "seq", "market_id", sheet_trim(jfield(v, "$.data.lock_id")).alias("lock_id"),
        F.when(F.col("json_ok"), to_cents(parse_money_or_zero(jfield(v, "$.data.amount")))).alias("amount"), jfield(v, "$.data.method").alias("method"))
    c = c.join(open_lease_balances(leases, charges), ["market_id", "lock_id"], "left")
    known_method = F.coalesce(F.col("method").isin(*PAYMENT_METHODS), F.lit(False))
    c = c.withColumn("refused", F.when(F.col("amount").isNull(), "bad_json").when(F.col("amount") <= 0, "bad_amount").when(
        ~known_method, "bad_method").when(F.col("lease_id").isNull(), "no_lease"))

    def pay(left: Column, payment: Column) -> Column:
        return F.when(payment["refused"].isNull() & (payment["amount"] <= left), left - payment["amount"]).otherwise(left)

    before = fold_in_order(c.filter("lease_id is not null"), ["market_id", "lock_id"], ["amount", "refused"], F.first("balance"), pay)
    c = c.join(before, "seq", "left")
    reason = F.coalesce("refused", F.when(F.col("amount") > F.col("state"), "over_balance"))
    after = F.when(reason.isNull(), F.col("state") - F.col("amount")).otherwise(F.col("state"))
    return c.select("seq", "market_id", "lock_id", "lease_id", from_cents(F.col("amount")).alias("amount"), reason.isNull().alias("accepted"),
                    reason.alias("reason"), from_cents(after, SUM).alias("balance_after"))


def reverse_payments(requests: DataFrame, payments: DataFrame, allocations: DataFrame, charges: DataFrame):
    """Give back each reversed payment's allocations without re-allocating later payments.

    Returns ``(result, voided, payments_after, allocations_after, charges_after)``.
    """
    c = commands(requests, "reverseVendorPayment")
    v = F.col("v")
    c = c.select("seq", "market_id", "ts", "actor", jfield(v, "$.data.payment_id").try_cast("bigint").alias("payment_id"),
                 jfield(v, "$.data.reason").alias("why"))
    ledger_p = payments.filter(F.col("lease_id").isNotNull()).select(F.col("id").alias("payment_id"), "lease_id")
    c = c.join(ledger_p, "payment_id", "left")
    short = F.coalesce(F.length(sheet_trim(F.col("why"))) < 4, F.lit(True))
    valid = ~short & F.col("lease_id").isNotNull()
    c = c.withColumn("_valid", valid).withColumn("_rk", F.row_number().over(
        Window.partitionBy("payment_id", "_valid").orderBy("seq")))
    reason = F.when(short, "short_reason").when(~F.col("_valid") | (F.col("_rk") > 1), "no_payment")
    c = c.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    back = allocations.groupBy("payment_id").agg(F.sum("amount").alias("_ret"))
    res = c.join(back, "payment_id", "left").select(
        "seq", "payment_id", "lease_id", "accepted", "reason",
        F.when(F.col("accepted"), F.coalesce("_ret", F.lit(0))).otherwise(F.lit(0)).cast(SUM).alias("returned"))
    done = c.filter("accepted").select("payment_id", "seq", "ts", "actor", F.col("why").alias("reason"))
    alloc_snap = allocations.join(done.select("payment_id"), "payment_id", "left_semi").groupBy("payment_id").agg(
        F.collect_list(F.struct("charge_id", "amount", "created_at")).alias("allocation_snapshot"))
    snap = payments.select(F.col("id").alias("payment_id"), F.struct(*payments.columns).alias("payment_snapshot"))
    voided = done.join(snap, "payment_id").join(alloc_snap, "payment_id", "left").select(
        F.col("seq").alias("id"), F.col("payment_id").alias("original_payment_id"), "payment_snapshot",
        F.coalesce("allocation_snapshot", F.array()).alias("allocation_snapshot"), "reason",
        F.col("actor").alias("voided_by"), F.col("ts").alias("voided_at"))
    gone = done.select(F.col("payment_id").alias("_pid"))
    payments_after = payments.join(gone, payments["id"] == gone["_pid"], "left_anti")
    allocations_after = allocations.join(gone, allocations["payment_id"] == gone["_pid"], "left_anti")
    give = allocations.join(gone, allocations["payment_id"] == gone["_pid"], "left_semi") \
        .groupBy("charge_id").agg(F.sum("amount").alias("_give"))
    charges_after = charges.join(give, charges["id"] == give["charge_id"], "left").select(
        *[F.greatest(F.col("paid_amount") - F.coalesce(F.col("_give"), F.lit(0)), F.lit(0)).cast(MONEY).alias(x)
          if x == "paid_amount" else charges[x] for x in charges.columns])
    return res, voided, payments_after, allocations_after, charges_after


def close_leases(requests: DataFrame, leases: DataFrame, charges: DataFrame, vendors: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Close an open lease only at zero balance; a later close of the stall finds no open lease.

    Returns ``(results, leases, vendors)``: the vendor of a closed stall is terminated.
    """
    c = commands(requests, "closeVendorLease")
    c = c.select("seq", "market_id", "ts", sheet_trim(jfield(F.col("v"), "$.data.lock_id")).alias("lock_id"))
    st = open_lease_balances(leases, charges)
    j = c.join(st, ["market_id", "lock_id"], "left")
    rk = F.row_number().over(Window.partitionBy("market_id", "lock_id").orderBy("seq"))
    j = j.withColumn("_rk", rk)
    no_lease = F.col("lease_id").isNull()
    debt = F.col("balance") != 0
    reason = F.when(no_lease, "no_lease").when(debt, "has_debt").when(F.col("_rk") > 1, "no_lease")
    j = j.withColumn("reason", reason)
    results = j.select(
        "seq", "market_id", "lock_id",
        F.when(F.col("reason") == "no_lease", F.lit(None).cast("bigint")).otherwise(F.col("lease_id")).alias("lease_id"),
        F.col("reason").isNull().alias("accepted"), "reason",
        F.when(F.col("reason").isNull(), F.col("ts")).alias("ended_at"))
    closed = j.filter("reason is null")
    ends = closed.select(F.col("lease_id").alias("id"), F.col("ts").alias("_end"))
    leases = leases.join(ends, "id", "left").withColumns({
        "ended_at": F.coalesce("ended_at", "_end"), "updated_at": F.coalesce("_end", "updated_at")}).select(*leases.columns)
    stalls = closed.select("market_id", "lock_id", F.col("ts").alias("_end"))
    vendors = vendors.join(stalls, ["market_id", "lock_id"], "left").withColumns({
        "status": F.when(F.col("_end").isNotNull(), "terminated").otherwise(F.col("status")),
        "updated_at": F.coalesce("_end", "updated_at")}).select(*vendors.columns)
    return results, leases, vendors


def posting_rows(requests: DataFrame) -> DataFrame:
    """ensureVendorCharges requests expanded to one row per posted line (seq, pos)."""
    c = commands(requests, "ensureVendorCharges")
    rows_t = "array<struct<lock_id:string,billing_month:string,type:string,description:string,amount:string>>"
    c = c.select("seq", "market_id", "ts", F.posexplode(jfield(F.col("v"), "$.data.rows", rows_t)).alias("pos", "r"))
    c = with_sheet_dates(c.select("seq", "market_id", "ts", "pos", F.col("r.*")), months={"_m": "billing_month"})
    typ = F.coalesce(F.col("type"), F.lit(RENT_TYPE))
    return c.select(
        "seq", "pos", "market_id", sheet_trim(F.col("lock_id")).alias("lock_id"),
        F.coalesce(F.col("_m"), local_month(F.col("ts"))).alias("billing_month"),
        typ.alias("charge_type"), charge_code(typ).alias("code"),
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
        F.when(sheet_trim(F.coalesce(F.col("amount"), F.lit(""))) == "", F.lit(0).cast(MONEY))
        .otherwise(parse_money(F.col("amount"))).alias("amount"))


def apply_postings(rows: DataFrame, leases: DataFrame, charges: DataFrame) -> DataFrame:
    """Apply posting rows (seq, pos, market_id, lock_id, billing_month, charge_type, code, description, amount).

    Returns the whole resulting charge table. Rows need an open lease and an
    amount >= 0. Rent and electricity restate the existing row of their lease,
    month and code (never below paid), so the last posting decides; without such
    a row the first positive posting makes one. Other rows insert once per
    (lease, month, type, description), from the first positive posting. New ids
    continue after the maximum id, in the order of the postings that made them.
    """
    open_l = leases.filter(F.col("ended_at").isNull()).groupBy("market_id", "lock_id").agg(F.max("id").alias("lease_id"))
    place = F.struct("seq", "pos")
    r = rows.filter("amount >= 0").join(open_l, ["market_id", "lock_id"]).withColumn("_place", place)
    values = F.struct("charge_type", "description", "amount", "lock_id")
    first = F.min(F.when(F.col("amount") > 0, F.col("_place"))).alias("_first")
    restates = F.col("code").isin("rent", "electric")

    month_code = ["lease_id", "billing_month", "code"]
    last = r.filter(restates).groupBy(*month_code).agg(F.max_by(values, "_place").alias("_new"), first)
    existing = charges.withColumn("code", charge_code(F.col("charge_type"))).filter(restates) \
        .groupBy(*month_code).agg(F.min("id").alias("_id"))
    last = last.join(existing, month_code, "left")

    once = ["lease_id", "billing_month", "charge_type", "description"]
    positive = r.filter(~restates & (F.col("amount") > 0)).groupBy(*once).agg(F.min_by(values, "_place").alias("_new"), first)
    made = last.filter("_id is null and _first is not null").select("lease_id", "billing_month", "_new", "_first") \
        .unionByName(positive.join(charges, once, "left_anti").select("lease_id", "billing_month", "_new", "_first"))
    markets = leases.select(F.col("id").alias("lease_id"), "market_id")
    made = next_ids(made.select("lease_id", "billing_month", "_new.*", "_first.*"), ["seq", "pos"], charges).join(markets, "lease_id")
    made = made.select(
        F.col("new_id").alias("id"), "market_id", "lease_id", "lock_id", "billing_month", "charge_type",
        charge_code(F.col("charge_type")).alias("charge_code"), "description", F.col("amount").cast(MONEY).alias("amount"),
        F.lit(0).cast(MONEY).alias("paid_amount"), F.lit(None).cast("timestamp").alias("created_at"))

    restated = last.filter("_id is not null").select(F.col("_id").alias("id"), "_new", F.col("code").alias("_code"))
    kept = charges.join(restated, "id", "left")
    changed = {"charge_type": F.col("_new.charge_type"), "charge_code": F.col("_code"), "description": F.col("_new.description"),
               "amount": F.greatest(F.col("_new.amount"), F.col("paid_amount")).cast(MONEY)}
    kept = kept.withColumns({name: F.when(F.col("_code").isNotNull(), value).otherwise(F.col(name)) for name, value in changed.items()})
    return kept.select(*charges.columns).unionByName(made.select(*charges.columns))


def post_monthly_charges(requests: DataFrame, leases: DataFrame, charges: DataFrame) -> DataFrame:
    """Apply logged charge postings idempotently; the whole resulting charge table."""
    return apply_postings(posting_rows(requests), leases, charges)
