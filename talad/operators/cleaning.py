"""Import cleaning, migration checks and reconciliation over the raw sheet exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from talad.functions.charges import charge_code
from talad.functions.dates import parse_instant, parse_time_of_day, with_sheet_dates
from talad.functions.numbers import MONEY, SUM, count_is_bad, money_is_bad, parse_count, parse_money
from talad.functions.text import clean_phone, is_blank, sheet_trim, strip_tags
from talad.sources.sheets import booking_cancelled, parse_elec_special


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def clean_dates(sources: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Every date cell of the given (table, column) sources as a calendar date, flagged when unreadable."""
    parts = []
    for name, (df, col) in sources.items():
        v = F.col("_value")
        df = with_sheet_dates(df, dates={"_value": col})
        parts.append(df.select(F.lit(name).alias("source"), "row_no", F.col(col).alias("raw"),
                               v.alias("value"), v.isNotNull().alias("ok")))
    return _union(parts)


def clean_times(sources: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Every time cell as HH:mm; blank is NULL and fine, other unreadable text is flagged."""
    parts = []
    for name, (df, col) in sources.items():
        v = parse_time_of_day(F.col(col))
        ok = v.isNotNull() | is_blank(F.col(col))
        parts.append(df.select(F.lit(name).alias("source"), "row_no", F.col(col).alias("raw"),
                               v.alias("value"), ok.alias("ok")))
    return _union(parts)


def clean_phones(sources: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Phone cells with the lost leading zero restored; ``changed`` when more than trimming happened."""
    parts = []
    for name, (df, col) in sources.items():
        v = clean_phone(F.col(col))
        parts.append(df.select(F.lit(name).alias("source"), "row_no", F.col(col).alias("raw"), v.alias("value"),
                               F.coalesce(v != sheet_trim(F.col(col)), F.lit(False)).alias("changed")))
    return _union(parts)


MONEY_CELLS = {"daily_rate": "dailyRate", "unpaid_penalty": "unpaid_penalty", "unpaid_other": "unpaid_other"}
COUNT_CELLS = ["elec_bulb", "elec_fan", "elec_small", "elec_large"]


def _vendor_values() -> dict:
    """The vendor sheet's typed cells by name: blank money and counts are 0, unreadable ones NULL."""
    money = {name: F.when(is_blank(F.col(cell)), F.lit(0).cast(MONEY)).otherwise(parse_money(F.col(cell))) for name, cell in MONEY_CELLS.items()}
    return money | {name: parse_count(F.col(name)) for name in COUNT_CELLS} | {"elec_special": parse_elec_special(F.col("elec_special"))[0]}


def coerce_values(vendor_sheet: DataFrame) -> DataFrame:
    """The vendor sheet's money, counts and special-appliance JSON typed with fixed fallbacks."""
    bad = [*(money_is_bad(F.col(cell)) for cell in MONEY_CELLS.values()), *(count_is_bad(F.col(name)) for name in COUNT_CELLS)]
    bad = reduce(lambda a, b: a | b, bad, parse_elec_special(F.col("elec_special"))[1])
    return vendor_sheet.select("row_no", "market_id", "lock", *[value.alias(name) for name, value in _vendor_values().items()], bad.alias("bad"))


def list_vendors(vendor_sheet: DataFrame) -> DataFrame:
    """Every vendor-sheet row, terminated and repeated ones too, with phones and values typed and the rest as stored."""
    return vendor_sheet.withColumns(_vendor_values() | {"phone": clean_phone(F.col("phone"))}).select(
        "row_no", "market_id", "lock", "zone", "name", "phone", "line", "product", "type", "daily_rate", *COUNT_CELLS, "elec_special",
        "status", "unpaid_penalty", "unpaid_other", "unpaid_other_label", "created_at", "updated_at")


def strip_markup(vendor_sheet: DataFrame) -> DataFrame:
    """Name and product without HTML tags, trimmed; ``changed`` marks rows that differ."""
    name = strip_tags(F.col("name"))
    product = strip_tags(F.col("product"))
    changed = F.coalesce(name != F.col("name"), F.lit(False)) | F.coalesce(product != F.col("product"), F.lit(False))
    return vendor_sheet.select("row_no", name.alias("name"), product.alias("product"), changed.alias("changed"))


def dedupe_leave(leave_typed: DataFrame) -> DataFrame:
    """One leave or absence row per stall-day: the latest created_at, then the highest row_no."""
    w = Window.partitionBy("market_id", "lock_id", "date").orderBy(
        F.col("created_at").desc_nulls_last(), F.col("row_no").desc())
    return (
        leave_typed.filter(F.col("type").isin("leave", "absent") & F.col("date").isNotNull())
        .withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    )


def flag_double_bookings(bookings_raw: DataFrame) -> DataFrame:
    """Every booking row; per stall-day only the latest live one stays live, the rest are flagged cancelled.

    Rows already cancelled (text true or 1) are left as they are; a row whose
    date cannot be read is not part of any stall-day.
    """
    already = F.coalesce(F.lower(sheet_trim(F.col("cancelled"))).isin("true", "1"), F.lit(False))
    b = with_sheet_dates(bookings_raw, dates={"_date": "date"}).select(
        "row_no", "market_id", "lock_id", F.col("_date").alias("date"), already.alias("_was"), F.col("created_at"))
    b = b.withColumn("_created", parse_instant(F.col("created_at")))
    w = Window.partitionBy("market_id", "lock_id", "date", "_was").orderBy(
        F.col("_created").desc_nulls_last(), F.col("row_no").desc())
    b = b.withColumn("_rn", F.row_number().over(w))
    flagged = ~F.col("_was") & F.col("date").isNotNull() & (F.col("_rn") > 1)
    return b.select("row_no", "market_id", "lock_id", "date",
                    (F.col("_was") | flagged).alias("cancelled"), flagged.alias("flagged"))


def dedupe_import(leave_typed: DataFrame, bookings_raw: DataFrame) -> DataFrame:
    leave = dedupe_leave(leave_typed).select(
        F.lit("leave").alias("kind"), "row_no", "market_id", "lock_id", "date",
        F.lit(False).alias("cancelled"), F.lit(False).alias("flagged"))
    book = flag_double_bookings(bookings_raw).select(F.lit("booking").alias("kind"), "*")
    return leave.unionByName(book)


def _first4(col) -> F.Column:
    return F.regexp_extract(col.cast("string"), r"([0-9]{4})", 1).try_cast("int")


def profile_import(vendor_sheet: DataFrame, leave: DataFrame, bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Post-load audit per market and table."""
    nul_date = F.lit(None).cast("date")
    nul_long = F.lit(None).cast("bigint")
    nul_sum = F.lit(None).cast(SUM)

    def be(col):
        return F.sum(F.when(_first4(col) > 2400, 1).otherwise(0)).cast("bigint")

    def zero_phone(col):
        return F.sum(F.when(F.col(col).startswith("0"), 1).otherwise(0)).cast("bigint")

    vs = vendor_sheet.groupBy("market_id").agg(
        F.count(F.lit(1)).alias("row_count"), nul_date.alias("min_date"), nul_date.alias("max_date"),
        (be(F.col("created_at")) + be(F.col("updated_at"))).alias("be_left"),
        zero_phone("phone").alias("phones_zero"), nul_sum.alias("money")).withColumn("table_name", F.lit("vendor_sheet"))
    lv_d = F.col("_date")
    leave = with_sheet_dates(leave, dates={"_date": "date"})
    lv = leave.groupBy("market_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.min(lv_d).alias("min_date"), F.max(lv_d).alias("max_date"),
        be(F.col("date")).alias("be_left"), nul_long.alias("phones_zero"), nul_sum.alias("money")
    ).withColumn("table_name", F.lit("leave_log"))
    bk_d = F.col("_date")
    bookings = with_sheet_dates(bookings, dates={"_date": "date"})
    bk = bookings.groupBy("market_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.min(bk_d).alias("min_date"), F.max(bk_d).alias("max_date"),
        be(F.col("date")).alias("be_left"), zero_phone("phone").alias("phones_zero"),
        F.coalesce(F.sum(parse_money(F.col("price"))), F.lit(0)).cast(SUM).alias("money")
    ).withColumn("table_name", F.lit("daily_bookings"))
    pm = payments.groupBy("market_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("date").alias("min_date"), F.max("date").alias("max_date"),
        be(F.col("date")).alias("be_left"), nul_long.alias("phones_zero"),
        F.coalesce(F.sum(F.col("amount") + F.col("penalty") + F.col("other_fee")), F.lit(0)).cast(SUM).alias("money")
    ).withColumn("table_name", F.lit("payments"))
    cols = ["market_id", "table_name", "row_count", "min_date", "max_date", "be_left", "phones_zero", "money"]
    return _union([x.select(*cols) for x in (vs, lv, bk, pm)])


def compare_tables(vendor_sheet: DataFrame, leases: DataFrame) -> DataFrame:
    """Live sheet vendors against open leases: one-sided, changed and equal stalls."""
    status = F.lower(sheet_trim(F.col("status")))
    w = Window.partitionBy("market_id", "lock_id").orderBy(F.col("row_no").desc())
    left = (
        vendor_sheet.filter(F.coalesce(status != "terminated", F.lit(True)))
        .select("market_id", sheet_trim(F.col("lock")).alias("lock_id"), "row_no",
                sheet_trim(F.col("name")).alias("l_name"), sheet_trim(F.col("product")).alias("l_product"))
        .withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "row_no")
    )
    wr = Window.partitionBy("market_id", "lock_id").orderBy(F.col("id").desc())
    right = (
        leases.filter(F.col("ended_at").isNull())
        .select("market_id", "lock_id", "id", F.col("vendor_name").alias("r_name"), F.col("product").alias("r_product"))
        .withColumn("_rn", F.row_number().over(wr)).filter("_rn = 1").drop("_rn", "id")
        .withColumn("_r", F.lit(True))
    )
    j = left.withColumn("_l", F.lit(True)).join(right, ["market_id", "lock_id"], "full_outer")
    name_diff = F.coalesce(~F.col("l_name").eqNullSafe(F.col("r_name")), F.lit(False))
    prod_diff = F.coalesce(~F.col("l_product").eqNullSafe(F.col("r_product")), F.lit(False))
    diff = F.filter(F.array(F.when(name_diff, F.lit("name")), F.when(prod_diff, F.lit("product"))),
                    lambda x: x.isNotNull())
    both = F.col("_l").isNotNull() & F.col("_r").isNotNull()
    side = (F.when(F.col("_r").isNull(), "left_only").when(F.col("_l").isNull(), "right_only")
            .when(name_diff | prod_diff, "changed").otherwise("same"))
    return j.select("market_id", "lock_id", side.alias("side"),
                    F.when(both, diff).otherwise(F.array().cast("array<string>")).alias("diff"))


def check_constraints(leases: DataFrame, charges: DataFrame, payments: DataFrame,
                      allocations: DataFrame, bookings_typed: DataFrame) -> DataFrame:
    """Rows that break the ledger's unique, range and reference rules; one row per violation."""
    def out(df, rule, table, key):
        return df.select(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"),
                         key.cast("string").alias("row_key"), "market_id")

    ol = Window.partitionBy("market_id", "lock_id")
    open_twice = leases.filter(F.col("ended_at").isNull()).withColumn("_n", F.count(F.lit(1)).over(ol)) \
        .filter("_n > 1")
    rng = charges.filter((F.col("amount") < 0) | (F.col("paid_amount") < 0) | (F.col("paid_amount") > F.col("amount")))
    kw = Window.partitionBy("lease_id", "billing_month", "charge_type", "description")
    key_twice = charges.withColumn("_n", F.count(F.lit(1)).over(kw)).filter("_n > 1")
    cw = Window.partitionBy("lease_id", "billing_month", "_code")
    code_twice = charges.withColumn("_code", charge_code(F.col("charge_type"))) \
        .filter(F.col("_code").isin("rent", "electric")).withColumn("_n", F.count(F.lit(1)).over(cw)).filter("_n > 1")
    lease_ids = leases.select(F.col("id").alias("lease_id"))
    no_lease = charges.join(lease_ids, "lease_id", "left_anti")
    akey = F.concat_ws(":", F.col("payment_id").cast("string"), F.col("charge_id").cast("string"))
    nonpos = allocations.filter(F.col("amount") <= 0)
    no_pay = allocations.join(payments.select(F.col("id").alias("payment_id")), "payment_id", "left_anti")
    no_charge = allocations.join(charges.select(F.col("id").alias("charge_id")), "charge_id", "left_anti")
    alloc_sum = allocations.groupBy("charge_id").agg(F.sum("amount").alias("_alloc"))
    mismatch = charges.join(alloc_sum, charges["id"] == alloc_sum["charge_id"], "left") \
        .filter(F.col("paid_amount") != F.coalesce(F.col("_alloc"), F.lit(0)))
    bw = Window.partitionBy("market_id", "lock_id", "date")
    book_twice = bookings_typed.filter(~F.col("cancelled") & F.col("date").isNotNull()) \
        .withColumn("_n", F.count(F.lit(1)).over(bw)).filter("_n > 1")
    return _union([
        out(open_twice, "open_lease_twice", "vendor_leases", F.col("id")),
        out(rng, "charge_range", "vendor_charges", F.col("id")),
        out(key_twice, "charge_key_twice", "vendor_charges", F.col("id")),
        out(code_twice, "code_twice", "vendor_charges", F.col("id")),
        out(no_lease, "charge_no_lease", "vendor_charges", F.col("id")),
        out(nonpos, "alloc_nonpositive", "payment_allocations", akey),
        out(no_pay, "alloc_no_payment", "payment_allocations", akey),
        out(no_charge, "alloc_no_charge", "payment_allocations", akey),
        out(mismatch, "paid_mismatch", "vendor_charges", F.col("id")),
        out(book_twice, "booking_twice", "daily_bookings", F.col("row_no")),
    ])
