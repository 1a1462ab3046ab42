"""Reports over the ledger and the sheets: arrears, receipts, electricity, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from talad.functions.charges import charge_code, is_electric
from talad.functions.dates import local_day, parse_sheet_date, parse_sheet_month
from talad.functions.numbers import SUM
from talad.functions.ordering import stall_number, stall_prefix
from talad.operators.ledger import account_balances
from talad.operators.ordinals import ordinal_within


def arrears_report(leases: DataFrame, charges: DataFrame) -> DataFrame:
    """Leases in debt (open or closed) in natural stall order within each market."""
    b = account_balances(leases, charges, include_closed=True).filter(F.col("outstanding") > 0)
    b = b.withColumn("_pfx", stall_prefix(F.col("lock_id"))).withColumn("_num", stall_number(F.col("lock_id")))
    order = [F.col("_pfx").asc(), F.col("_num").asc_nulls_last(), F.col("lock_id").asc(), F.col("lease_id").asc()]
    ranked = ordinal_within(b, ["market_id"], order, "pos")
    return ranked.select(
        "market_id", F.col("pos").cast("int").alias("pos"), "lease_id", "lock_id", "vendor_name",
        F.col("ended_at").isNull().alias("is_open"),
        "outstanding", "outstanding_electric", "outstanding_other",
    )


def receipts_summary(payments: DataFrame) -> DataFrame:
    """Count and gross receipts by market, month and payment type."""
    return payments.groupBy("market_id", F.trunc("date", "month").alias("month"), "type").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count("lease_id").alias("ledger"),
        F.sum(F.col("amount") + F.col("penalty") + F.col("other_fee")).cast(SUM).alias("gross"),
    )


def electricity_report(charges: DataFrame, allocations: DataFrame, leases: DataFrame,
                       month: str = "2026-12-01") -> DataFrame:
    """Electricity per zone for a month: expected, received, remaining, over-collection."""
    m = F.lit(month).cast("date")
    ec = charges.filter(is_electric(F.col("charge_type")) & (F.col("billing_month") == m)) \
        .select(F.col("id").alias("charge_id"), "lease_id", "market_id", "amount")
    received = allocations.join(ec.select("charge_id"), "charge_id", "left_semi") \
        .groupBy("charge_id").agg(F.sum("amount").alias("_recv"))
    z = leases.select(F.col("id").alias("lease_id"), "zone")
    per = ec.join(received, "charge_id", "left").join(z, "lease_id", "left")
    g = per.groupBy("market_id", "zone").agg(
        F.sum("amount").cast(SUM).alias("expected"),
        F.coalesce(F.sum("_recv"), F.lit(0)).cast(SUM).alias("received"),
    )
    return g.select(
        "market_id", "zone", "expected", "received",
        F.abs(F.col("expected") - F.col("received")).cast(SUM).alias("remaining"),
        (F.col("received") > F.col("expected")).alias("over_collected"),
    )


def days_to_pay_quantiles(allocations: DataFrame, charges: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of days from the billing month to the allocation, per market and year."""
    ch = charges.select(F.col("id").alias("charge_id"), "billing_month")
    a = allocations.join(ch, "charge_id").withColumn(
        "delay", F.datediff(local_day(F.col("created_at")), F.col("billing_month")))
    g = a.groupBy("market_id", F.year("billing_month").alias("year")).agg(
        F.count(F.lit(1)).alias("allocations"),
        F.percentile_approx("delay", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return g.select("market_id", F.col("year").cast("int"), "allocations",
                    F.col("_q")[0].cast("int").alias("q25"), F.col("_q")[1].cast("int").alias("q50"),
                    F.col("_q")[2].cast("int").alias("q75"))


def vendor_turnover(leases: DataFrame, first_year: int = 2023, last_year: int = 2026) -> DataFrame:
    """Per market and year: leases started, ended, mean length of ended leases, open at year end.

    Each lease contributes one row per year it touches (started, ended, or open
    at the year's end), expanded from its own start and end years, so the work
    is proportional to lease-years rather than leases times years.
    """
    end_day = local_day(F.col("ended_at"))
    l = leases.select("market_id", "started_on", end_day.alias("end_day"))
    s_year = F.year("started_on")
    e_year = F.coalesce(F.year("end_day"), F.lit(last_year))
    lo = F.greatest(s_year, F.lit(first_year))
    hi = F.least(e_year, F.lit(last_year))
    yrs = l.withColumn("year", F.explode(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array())))
    dec31 = F.make_date(F.col("year"), F.lit(12), F.lit(31))
    per = yrs.select(
        "market_id", "year",
        (F.year("started_on") == F.col("year")).cast("int").alias("st"),
        F.coalesce(F.year("end_day") == F.col("year"), F.lit(False)).cast("int").alias("en"),
        F.when(F.year("end_day") == F.col("year"), F.datediff("end_day", "started_on")).alias("days"),
        ((F.col("started_on") <= dec31) & (F.col("end_day").isNull() | (F.col("end_day") > dec31))).cast("int").alias("op"),
    )
    g = per.groupBy("market_id", "year").agg(
        F.sum("st").alias("started"), F.sum("en").alias("ended"),
        F.avg("days").alias("avg_days"), F.sum("op").alias("open_at_end"))
    grid = leases.select("market_id").distinct().select(
        "market_id", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year"))
    return grid.join(g, ["market_id", "year"], "left").select(
        "market_id", F.col("year").cast("int"),
        F.coalesce("started", F.lit(0)).cast("bigint").alias("started"),
        F.coalesce("ended", F.lit(0)).cast("bigint").alias("ended"),
        F.col("avg_days").cast("double"),
        F.coalesce("open_at_end", F.lit(0)).cast("bigint").alias("open_at_end"),
    )


def filter_period(df: DataFrame, date_col: str, date: str | None = None, month: str | None = None,
                  start: str | None = None, end: str | None = None) -> DataFrame:
    """Shared period filter: ``date`` beats ``month``, which beats the inclusive range.

    Parameters are normalised like sheet cells (a BE month or date is accepted).
    A NULL date fails every date criterion; no criteria keeps every row.
    """
    d = F.col(date_col)
    if date:
        return df.filter(d == parse_sheet_date(F.lit(date)))
    if month:
        first = parse_sheet_month(F.lit(month))
        return df.filter((d >= first) & (d <= F.last_day(first)))
    if start:
        df = df.filter(d >= parse_sheet_date(F.lit(start)))
    if end:
        df = df.filter(d <= parse_sheet_date(F.lit(end)))
    return df


def list_payments(payments: DataFrame, date=None, month="2026-07", start=None, end=None, lock_id=None) -> DataFrame:
    """Payments of a period and optionally one stall."""
    p = filter_period(payments, "date", date, month, start, end)
    if lock_id is not None:
        p = p.filter(F.col("lock_id") == lock_id)
    return p.select("id", "market_id", "lease_id", "lock_id", "type", "amount", "penalty", "other_fee",
                    "method", "date", "time")


def list_voided_payments(voided: DataFrame, lock_id: str | None = None) -> DataFrame:
    """The trail of reversed payments: who took back what, why and when, with rank 1 for the newest of each market."""
    paid, given = F.col("payment_snapshot"), F.col("allocation_snapshot")
    back = F.aggregate(given, F.lit(0).cast(SUM), lambda total, part: (total + F.coalesce(part["amount"], F.lit(0))).cast(SUM))
    rows = voided.select("id", "market_id", "original_payment_id", paid["lease_id"].alias("lease_id"), paid["lock_id"].alias("lock_id"),
                         paid["vendor_name"].alias("vendor_name"), paid["amount"].alias("amount"), paid["date"].alias("paid_on"),
                         back.alias("returned"), "reason", "voided_by", "voided_at")
    if lock_id is not None:
        rows = rows.filter(F.col("lock_id") == lock_id)
    return ordinal_within(rows, ["market_id"], [F.col("voided_at").desc_nulls_last(), F.col("id").desc()], "rank")
