"""Receivables ledger: balances, oldest-first allocation, payment history, repair.

Every aggregate is computed per lease (or per charge) before it is joined to a
dimension, so shuffles carry pre-aggregated rows; windows are partitioned by
lease, never by market.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from talad.functions.charges import ELECTRIC_TYPE, RENT_TYPE, charge_code, is_electric
from talad.functions.numbers import MONEY, SUM


def _zero():
    return F.lit(0).cast(SUM)


def classify_charges(charges: DataFrame) -> DataFrame:
    """Each charge's free-text type mapped to one of five codes, against the stored code."""
    code = charge_code(F.col("charge_type"))
    return charges.select(
        "id", "charge_type", code.alias("code"), F.col("charge_code").alias("stored_code"),
        F.coalesce(code == F.col("charge_code"), F.lit(False)).alias("agrees"),
    )


def lease_totals(charges: DataFrame) -> DataFrame:
    """Per lease: charged, paid, outstanding and its electric part (partial aggregation)."""
    open_amt = F.col("amount") - F.col("paid_amount")
    return charges.groupBy("lease_id").agg(
        F.sum("amount").cast(SUM).alias("charged"),
        F.sum("paid_amount").cast(SUM).alias("paid"),
        F.sum(open_amt).cast(SUM).alias("outstanding"),
        F.sum(F.when(is_electric(F.col("charge_type")), open_amt).otherwise(F.lit(0))).cast(SUM)
        .alias("outstanding_electric"),
    )


def account_balances(leases: DataFrame, charges: DataFrame, include_closed: bool = False,
                     lock_id: str | None = None, lease_id: int | None = None) -> DataFrame:
    """Outstanding balance per lease, split into electricity and everything else.

    Open leases only unless ``include_closed``; a lease without charges owes 0.
    Repeated charge rows are all counted.
    """
    ls = leases
    if not include_closed:
        ls = ls.filter(F.col("ended_at").isNull())
    if lock_id is not None:
        ls = ls.filter(F.col("lock_id") == lock_id)
    if lease_id is not None:
        ls = ls.filter(F.col("id") == lease_id)
    ch = charges
    if lease_id is not None:
        ch = ch.filter(F.col("lease_id") == lease_id)
    totals = lease_totals(ch)
    j = ls.select(F.col("id").alias("lease_id"), "market_id", "lock_id", "vendor_name", "started_on", "ended_at") \
        .join(totals, "lease_id", "left")
    out = F.coalesce(F.col("outstanding"), _zero())
    elec = F.coalesce(F.col("outstanding_electric"), _zero())
    return j.select(
        "lease_id", "market_id", "lock_id", "vendor_name", "started_on", "ended_at",
        F.coalesce(F.col("charged"), _zero()).alias("charged"),
        F.coalesce(F.col("paid"), _zero()).alias("paid"),
        out.alias("outstanding"),
        elec.alias("outstanding_electric"),
        (out - elec).cast(SUM).alias("outstanding_other"),
    )


def overlap_allocate(charge_open: DataFrame, pay: DataFrame) -> DataFrame:
    """Oldest-first allocation as overlapping intervals, merged in one window per lease.

    ``charge_open``: lease_id, charge_id, month, open (> 0), in the order
    (month, charge_id). ``pay``: lease_id, payment_id, pay_order (a sortable
    column), amount (> 0). Charges and payments each tile the line from 0 by
    running sums; a payment's money fills ``[plo, phi)`` and a charge's room is
    ``[clo, chi)``. Merging both sets of start points in one sorted pass, each
    segment between consecutive points belongs to exactly one (charge,
    payment) pair -- no pairwise comparison within a lease.
    """
    wc = Window.partitionBy("lease_id").orderBy("month", "charge_id")
    c = charge_open.withColumn("hi", F.sum("open").over(wc)).withColumn("lo", F.col("hi") - F.col("open"))
    wp = Window.partitionBy("lease_id").orderBy("pay_order", "payment_id")
    p = pay.withColumn("hi", F.sum("amount").over(wp)).withColumn("lo", F.col("hi") - F.col("amount"))
    c_tot = c.groupBy("lease_id").agg(F.max("hi").alias("c_end"))
    p_tot = p.groupBy("lease_id").agg(F.max("hi").alias("p_end"))
    limit = c_tot.join(p_tot, "lease_id").select("lease_id", F.least("c_end", "p_end").alias("pos"))
    pts = (
        c.select("lease_id", F.col("lo").alias("pos"), "charge_id", F.lit(None).cast("bigint").alias("payment_id"))
        .unionByName(p.select("lease_id", F.col("lo").alias("pos"), F.lit(None).cast("bigint").alias("charge_id"), "payment_id"))
        .unionByName(limit.select("lease_id", "pos", F.lit(None).cast("bigint").alias("charge_id"),
                                  F.lit(None).cast("bigint").alias("payment_id")))
    )
    # Within one position, starts come before the limit marker so the marker sees them.
    kind = F.when(F.col("charge_id").isNotNull(), 0).when(F.col("payment_id").isNotNull(), 1).otherwise(2)
    w = Window.partitionBy("lease_id").orderBy("pos", "_kind")
    run = Window.partitionBy("lease_id").orderBy("pos", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    seg = (
        pts.withColumn("_kind", kind)
        .withColumn("cur_charge", F.last("charge_id", ignorenulls=True).over(run))
        .withColumn("cur_payment", F.last("payment_id", ignorenulls=True).over(run))
        .withColumn("next_pos", F.lead("pos").over(w))
        .withColumn("_lim", F.max(F.when(F.col("_kind") == 2, F.col("pos"))).over(Window.partitionBy("lease_id")))
        .filter((F.col("pos") < F.col("_lim")) & F.col("cur_charge").isNotNull() & F.col("cur_payment").isNotNull())
        .withColumn("width", F.least("next_pos", "_lim") - F.col("pos"))
        .filter(F.col("width") > 0)
    )
    return seg.groupBy("lease_id", F.col("cur_payment").alias("payment_id"), F.col("cur_charge").alias("charge_id")) \
        .agg(F.sum("width").cast(SUM).alias("amount"))


def allocate_payments(charges: DataFrame, payments: DataFrame) -> DataFrame:
    """Recompute from scratch how ledger payments spread over their lease's charges.

    Charges start unpaid and are filled in (billing_month, id) order, skipping
    zero amounts; payments are taken per lease in (date, id) order. Money beyond
    all charges of the lease stays unallocated.
    """
    ch = charges.filter(F.col("amount") > 0).select(
        "lease_id", F.col("id").alias("charge_id"), F.col("billing_month").alias("month"),
        F.col("amount").alias("open"))
    pay = payments.filter(F.col("lease_id").isNotNull() & (F.col("amount") > 0)).select(
        "lease_id", F.col("id").alias("payment_id"), F.col("date").alias("pay_order"), "amount")
    return overlap_allocate(ch, pay).select("payment_id", "charge_id", "lease_id", "amount")


def allocation_split(allocations: DataFrame, charges: DataFrame) -> DataFrame:
    """Per payment: allocated electric and non-electric money."""
    ch = charges.select(F.col("id").alias("charge_id"), is_electric(F.col("charge_type")).alias("_elec"))
    a = allocations.select("payment_id", "charge_id", "amount").join(ch, "charge_id", "left")
    return a.groupBy("payment_id").agg(
        F.sum(F.when(F.col("_elec"), F.col("amount")).otherwise(0)).cast(SUM).alias("electric"),
        F.sum(F.when(F.col("_elec"), 0).otherwise(F.col("amount"))).cast(SUM).alias("non_electric"),
    )


def payment_history(payments: DataFrame, allocations: DataFrame, charges: DataFrame) -> DataFrame:
    """Per ledger payment: gross, its electric and non-electric parts, rank within the lease."""
    p = payments.filter(F.col("lease_id").isNotNull())
    split = allocation_split(allocations, charges)
    w = Window.partitionBy("lease_id").orderBy(F.col("date").desc_nulls_last(), F.col("id").desc())
    return p.join(split, p["id"] == split["payment_id"], "left").select(
        p["id"].alias("payment_id"), "lease_id", "market_id", "lock_id", "date", "method",
        (F.col("amount") + F.col("penalty") + F.col("other_fee")).cast(SUM).alias("gross"),
        F.coalesce(F.col("electric"), _zero()).alias("electric"),
        F.coalesce(F.col("non_electric"), _zero()).alias("non_electric"),
        F.row_number().over(w).alias("rank"),
    )


def recent_payments(payments: DataFrame, k: int = 5) -> DataFrame:
    """The last ``k`` ledger payments of each lease (date, then id, descending)."""
    w = Window.partitionBy("lease_id").orderBy(F.col("date").desc_nulls_last(), F.col("id").desc())
    return (
        payments.filter(F.col("lease_id").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("lease_id", "rank", F.col("id").alias("payment_id"), "date", "amount", "method")
    )


def lease_statement(charges: DataFrame) -> DataFrame:
    """Per lease and billing month: billed, paid and the running balance."""
    m = charges.groupBy("lease_id", "billing_month").agg(
        F.first("market_id").alias("market_id"),
        F.sum("amount").cast(SUM).alias("billed"),
        F.sum("paid_amount").cast(SUM).alias("paid"),
    )
    w = Window.partitionBy("lease_id").orderBy("billing_month").rowsBetween(Window.unboundedPreceding, 0)
    return m.withColumn("balance", F.sum(F.col("billed") - F.col("paid")).over(w).cast(SUM)) \
        .select("lease_id", "billing_month", "market_id", "billed", "paid", "balance")


def collection_by_month(charges: DataFrame) -> DataFrame:
    """Per market and billing month: billed, collected, open and the collection ratio."""
    g = charges.groupBy("market_id", "billing_month").agg(
        F.count(F.lit(1)).alias("charges"),
        F.sum("amount").cast(SUM).alias("billed"),
        F.sum("paid_amount").cast(SUM).alias("collected"),
    )
    return g.select(
        "market_id", "billing_month", "charges", "billed", "collected",
        (F.col("billed") - F.col("collected")).cast(SUM).alias("open_amount"),
        F.when(F.col("billed") != 0, F.col("collected").cast("double") / F.col("billed").cast("double")).alias("ratio"),
    )


AGING_BUCKETS = ["current", "m1", "m2_3", "m4_6", "m7_plus"]


def arrears_aging(charges: DataFrame, as_of_month: str = "2027-01-01") -> DataFrame:
    """Open money per market by the age of its billing month."""
    asof = F.trunc(F.lit(as_of_month).cast("date"), "month")
    age = F.greatest(F.lit(0), (F.months_between(asof, F.trunc("billing_month", "month"))).cast("int"))
    bucket = (F.when(age == 0, "current").when(age == 1, "m1").when(age <= 3, "m2_3")
              .when(age <= 6, "m4_6").otherwise("m7_plus"))
    return (
        charges.filter(F.col("amount") > F.col("paid_amount"))
        .withColumn("bucket", bucket)
        .groupBy("market_id", "bucket")
        .agg(F.sum(F.col("amount") - F.col("paid_amount")).cast(SUM).alias("outstanding"),
             F.countDistinct("lease_id").alias("leases"))
    )


def repair_duplicate_charges(charges: DataFrame, allocations: DataFrame):
    """Merge duplicate rent or electricity rows of a lease-month into the lowest id.

    Returns ``(report, repaired_charges, repointed_allocations, archive)``.
    The survivor keeps paid = group paid sum and amount = max(max amount, paid
    sum), with the canonical type and an empty description. Allocations of
    removed rows move to the survivor, summed per payment.
    """
    key = ["lease_id", "billing_month", "code"]
    c = charges.withColumn("code", charge_code(F.col("charge_type")))
    g = Window.partitionBy(*key)
    grp = (
        c.filter(F.col("code").isin("rent", "electric"))
        .withColumn("_n", F.count(F.lit(1)).over(g))
        .filter(F.col("_n") > 1)
        .withColumn("survivor_id", F.min("id").over(g))
        .withColumn("_paid_sum", F.sum("paid_amount").over(g))
        .withColumn("_max_amt", F.max("amount").over(g))
    )
    new_amount = F.greatest(F.col("_max_amt"), F.col("_paid_sum")).cast(MONEY)
    is_surv = F.col("id") == F.col("survivor_id")
    report = grp.select(
        "id", "lease_id", "billing_month", "code", "survivor_id",
        is_surv.alias("survivor"),
        F.when(is_surv, new_amount).alias("amount"),
        F.when(is_surv, F.col("_paid_sum").cast(MONEY)).alias("paid_amount"),
        (F.col("_paid_sum") > F.col("_max_amt")).alias("over_collected"),
    )
    # Repaired charge table: survivors rewritten, removed rows dropped, others untouched.
    moves = report.select(F.col("id").alias("_id"), "survivor_id", "survivor", F.col("amount").alias("_amt"),
                          F.col("paid_amount").alias("_paid"), F.col("code").alias("_code"))
    cj = charges.join(moves, charges["id"] == moves["_id"], "left")
    canon_type = F.when(F.col("_code") == "rent", F.lit(RENT_TYPE)).otherwise(F.lit(ELECTRIC_TYPE))
    repaired = cj.filter(F.col("survivor").isNull() | F.col("survivor")).select(
        *[F.col(x) for x in charges.columns if x not in ("amount", "paid_amount", "charge_type", "description", "charge_code")],
        F.when(F.col("survivor"), canon_type).otherwise(F.col("charge_type")).alias("charge_type"),
        F.when(F.col("survivor"), F.col("_code")).otherwise(F.col("charge_code")).alias("charge_code"),
        F.when(F.col("survivor"), F.lit("")).otherwise(F.col("description")).alias("description"),
        F.when(F.col("survivor"), F.col("_amt")).otherwise(F.col("amount")).alias("amount"),
        F.when(F.col("survivor"), F.col("_paid")).otherwise(F.col("paid_amount")).alias("paid_amount"),
    ).select(*charges.columns)
    remap = moves.select("_id", "survivor_id")
    aj = allocations.join(remap, allocations["charge_id"] == remap["_id"], "left")
    repointed = aj.groupBy("payment_id", F.coalesce("survivor_id", "charge_id").alias("charge_id")).agg(
        F.first("market_id").alias("market_id"),
        F.sum("amount").cast(MONEY).alias("amount"),
        F.min("created_at").alias("created_at"),
    )
    removed = report.filter(~F.col("survivor"))
    alloc_snap = allocations.groupBy(F.col("charge_id").alias("_rid")).agg(
        F.sort_array(F.collect_list(F.struct("payment_id", "amount", "created_at"))).alias("original_allocations"))
    snap = charges.select(F.col("id").alias("_rid"), F.struct(*charges.columns).alias("original_charge"))
    archive = (
        removed.select(F.col("id").alias("_rid"), "over_collected",
                       F.concat_ws(":", F.col("lease_id").cast("string"), F.col("billing_month").cast("string"),
                                   F.col("code")).alias("repair_group"))
        .join(snap, "_rid")
        .join(alloc_snap, "_rid", "left")
        .select(
            F.col("_rid").alias("charge_id"), "repair_group", "original_charge",
            F.coalesce("original_allocations", F.array()).alias("original_allocations"),
            F.when(F.col("over_collected"), F.lit("merged; group was over-collected"))
            .otherwise(F.lit("merged")).alias("note"),
        )
    )
    return report, repaired, repointed, archive
