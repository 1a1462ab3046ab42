"""Logged registrations: leases reused or opened, and opening charges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from talad.functions.charges import DEFAULT_OPENING_TYPE, charge_code
from talad.functions.dates import local_day, with_sheet_dates
from talad.functions.numbers import MONEY, SUM, parse_money
from talad.functions.payload import jfield
from talad.functions.text import sheet_trim
from talad.operators.ordinals import next_ids
from talad.sources.requests import commands

STALL = ["market_id", "lock_id"]
DETAILS = ["zone", "vendor_name", "product"]


def _latest(name: str) -> Column:
    """The value of the last command that gives one."""
    return F.max(F.when(F.col(name).isNotNull(), F.struct("seq", name)))[name].alias(f"_{name}")


def register_accounts(requests: DataFrame, leases: DataFrame, charges: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply registrations in ``seq`` order. Returns ``(results, leases, charges)``.

    A stall's open lease is reused and its details updated; a stall without one gets a new lease from its first
    registration. Positive opening charges are posted in the start month, each month, type and description once per lease. A
    request that names no stall changes nothing and keeps its row, without a lease.
    """
    v = F.col("v")
    line = "array<struct<type:string,description:string,amount:string>>"
    c = commands(requests, "registerVendorAccount").select(
        "seq", "market_id", "ts", F.nullif(sheet_trim(jfield(v, "$.data.lock")), F.lit("")).alias("lock_id"),
        jfield(v, "$.data.start_date").alias("_start"), jfield(v, "$.data.zone").alias("zone"),
        jfield(v, "$.data.name").alias("vendor_name"), jfield(v, "$.data.product").alias("product"),
        jfield(v, "$.data.charges", line).alias("lines"))
    c = with_sheet_dates(c, dates={"_day": "_start"}).withColumn("started_on", F.coalesce("_day", local_day(F.col("ts"))))

    open_now = leases.filter("ended_at is null").groupBy(*STALL).agg(F.max("id").alias("open_id"))
    first = Window.partitionBy(*STALL).orderBy("seq")
    c = c.join(open_now, STALL, "left").withColumn("_n", F.row_number().over(first))
    opening = c.filter("lock_id is not null and open_id is null and _n = 1")
    opened = next_ids(opening.select("seq", *STALL, "started_on", "ts"), ["seq"], leases)
    c = c.join(opened.select(*STALL, "new_id", F.col("seq").alias("_opened_by")), STALL, "left")
    c = c.withColumn("lease_id", F.coalesce("open_id", "new_id"))

    posted = c.filter("lease_id is not null").select("seq", "ts", *STALL, "lease_id", F.trunc("started_on", "month").alias("billing_month"),
                                                      F.posexplode("lines").alias("pos", "line"))
    posted = posted.withColumns({
        "charge_type": F.coalesce("line.type", F.lit(DEFAULT_OPENING_TYPE)),
        "description": F.coalesce("line.description", F.lit("")),
        "amount": parse_money(F.col("line.amount")).cast(MONEY)}).filter("amount > 0")
    key = ["lease_id", "billing_month", "charge_type", "description"]
    posted = posted.withColumn("_n", F.row_number().over(Window.partitionBy(*key).orderBy("seq", "pos"))).filter("_n = 1")
    posted = next_ids(posted.join(charges, key, "left_anti").drop("_n", "line"), ["seq", "pos"], charges)

    sums = posted.groupBy("seq").agg(F.count("*").cast("int").alias("_count"), F.sum("amount").alias("_sum"))
    before = charges.groupBy("lease_id").agg(F.sum(F.col("amount") - F.col("paid_amount")).alias("_before"))
    c = c.join(sums, "seq", "left").join(before, "lease_id", "left")
    so_far = F.sum(F.coalesce("_sum", F.lit(0))).over(Window.partitionBy("lease_id").orderBy("seq"))
    results = c.select(
        "seq", "market_id", "lock_id", "lease_id", F.col("_opened_by").eqNullSafe(F.col("seq")).alias("new_lease"),
        F.coalesce("_count", F.lit(0)).alias("charges_posted"),
        F.when(F.col("lease_id").isNotNull(), F.coalesce("_before", F.lit(0)) + so_far).cast(SUM).alias("outstanding"))

    details = c.filter("lease_id is not null").groupBy(F.col("lease_id").alias("id")).agg(*[_latest(d) for d in DETAILS], F.max("ts").alias("_ts"))
    new = opened.select(F.col("new_id").alias("id"), *STALL, "started_on", F.col("ts").alias("created_at"))
    leases = leases.unionByName(new, allowMissingColumns=True).join(details, "id", "left").withColumns(
        {d: F.coalesce(f"_{d}", d) for d in DETAILS} | {"updated_at": F.coalesce("_ts", "updated_at")}).select(leases.columns)
    made = posted.select(F.col("new_id").alias("id"), *STALL, *key, charge_code(F.col("charge_type")).alias("charge_code"), "amount",
                         F.lit(0).cast(MONEY).alias("paid_amount"), F.col("ts").alias("created_at"))
    return results, leases, charges.unionByName(made.select(charges.columns))
