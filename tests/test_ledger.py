import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from talad.operators import ledger, ledger_commands
from talad.sources.tables import read_table

LEASE_SCHEMA = ("id long, market_id long, lock_id string, zone string, vendor_name string, product string, "
                "started_on date, ended_at timestamp, created_at timestamp, updated_at timestamp")
CHARGE_SCHEMA = ("id long, market_id long, lease_id long, lock_id string, billing_month date, charge_type string, "
                 "charge_code string, description string, amount decimal(12,2), paid_amount decimal(12,2), "
                 "created_at timestamp")
REQ_SCHEMA = "seq long, market_id long, ts timestamp, received_at timestamp, actor string, action string, payload string"
T0 = dt.datetime(2026, 7, 1, 3, 0, 0)


def _lease(spark, lid=1, lock="A1", ended=None):
    # A made-up vendor for the test.
    return spark.createDataFrame([(lid, 1, lock, "A", "Test Vendor", "noodles", dt.date(2026, 1, 1), ended, T0, T0)],
                                 LEASE_SCHEMA)


def _charges(spark, rows):
    return spark.createDataFrame(
        [(cid, 1, lease, "A1", month, ctype, code, "", Decimal(str(a)), Decimal(str(p)), T0)
         for cid, lease, month, ctype, code, a, p in rows], CHARGE_SCHEMA)


def _requests(spark, rows):
    return spark.createDataFrame(
        [(seq, 1, T0 + dt.timedelta(minutes=seq), T0 + dt.timedelta(minutes=seq), "staff01", action, json.dumps(p))
         for seq, action, p in rows], REQ_SCHEMA)


def test_admission_uses_only_accepted_payments(spark):
    leases = _lease(spark)
    charges = _charges(spark, [(1, 1, dt.date(2026, 7, 1), "ค่าเช่าประจำเดือน", "rent", 1000, 0)])
    reqs = _requests(spark, [(i, "recordVendorPayment", {"data": {"lock_id": "A1", "amount": a, "method": "เงินสด"}})
                             for i, a in [(1, "300"), (2, "701"), (3, "700"), (4, "0"), (5, "5")]])
    out = {r.seq: r for r in ledger_commands.admit_payments(reqs, leases, charges).collect()}
    assert [out[i].accepted for i in (1, 2, 3)] == [True, False, True]
    assert out[2].reason == "over_balance" and out[4].reason == "bad_amount" and out[5].reason == "over_balance"
    assert out[3].balance_after == Decimal("0.00")


def test_admission_rejections_in_order(spark):
    leases = _lease(spark)
    charges = _charges(spark, [(1, 1, dt.date(2026, 7, 1), "ค่าเช่าประจำเดือน", "rent", 100, 0)])
    reqs = _requests(spark, [
        (1, "recordVendorPayment", {"data": {"lock_id": "A1", "amount": "50", "method": "QR"}}),
        (2, "recordVendorPayment", {"data": {"lock_id": "B9", "amount": "50", "method": "โอนเงิน"}}),
        (3, "recordVendorPayment", {"data": {"lock_id": "A1", "amount": "abc", "method": "โอนเงิน"}}),
    ]).unionByName(spark.createDataFrame([(4, 1, T0, T0, "x", "recordVendorPayment", '{"data": {"lock_id"')],
                                         REQ_SCHEMA))
    out = {r.seq: r.reason for r in ledger_commands.admit_payments(reqs, leases, charges).collect()}
    assert out == {1: "bad_method", 2: "no_lease", 3: "bad_amount", 4: "bad_json"}


def test_balances_and_reversal_keep_later_allocations(spark):
    leases = _lease(spark)
    charges = _charges(spark, [(1, 1, dt.date(2026, 7, 1), "ค่าเช่าประจำเดือน", "rent", 800, 800),
                               (2, 1, dt.date(2026, 7, 1), "ค่าไฟฟ้า", "electric", 200, 100)])
    pays = spark.createDataFrame(
        [(10, 1, 1, "A1", "v", "p", "รับชำระ", Decimal("800"), Decimal(0), Decimal(0), "", "เงินสด", "", dt.date(2026, 7, 2), "", T0),
         (11, 1, 1, "A1", "v", "p", "รับชำระ", Decimal("100"), Decimal(0), Decimal(0), "", "เงินสด", "", dt.date(2026, 7, 3), "", T0)],
        "id long, market_id long, lease_id long, lock_id string, vendor_name string, product string, type string, "
        "amount decimal(12,2), penalty decimal(12,2), other_fee decimal(12,2), other_label string, method string, "
        "note string, date date, time string, created_at timestamp")
    allocs = spark.createDataFrame([(10, 1, 1, Decimal("800"), T0), (11, 2, 1, Decimal("100"), T0)],
                                   "payment_id long, charge_id long, market_id long, amount decimal(12,2), created_at timestamp")
    reqs = _requests(spark, [(1, "reverseVendorPayment", {"data": {"payment_id": 10, "reason": "wrong stall"}}),
                             (2, "reverseVendorPayment", {"data": {"payment_id": 10, "reason": "again please"}}),
                             (3, "reverseVendorPayment", {"data": {"payment_id": 11, "reason": "no"}})])
    res, voided, pay_after, alloc_after, ch_after = ledger_commands.reverse_payments(reqs, pays, allocs, charges)
    r = {x.seq: x for x in res.collect()}
    assert r[1].accepted and r[1].returned == Decimal("800.00")
    assert r[2].reason == "no_payment" and r[3].reason == "short_reason"
    bal = ledger.account_balances(leases, ch_after).collect()[0]
    assert bal.outstanding == Decimal("900.00")
    # the later payment stays on electricity: rent owes 800 and electricity 100
    assert bal.outstanding_electric == Decimal("100.00") and bal.outstanding_other == Decimal("800.00")
    assert voided.count() == 1 and pay_after.count() == 1 and alloc_after.count() == 1


def test_close_only_without_debt(spark):
    leases = _lease(spark)
    charges = _charges(spark, [(1, 1, dt.date(2026, 7, 1), "ค่าเช่าประจำเดือน", "rent", 500, 500)])
    reqs = _requests(spark, [(1, "closeVendorLease", {"data": {"lock_id": "A1"}}),
                             (2, "closeVendorLease", {"data": {"lock_id": "A1"}})])
    vendors = spark.createDataFrame([(1, "A1", "active", T0), (1, "A2", "active", T0)], "market_id long, lock_id string, status string, updated_at timestamp")
    results, leases, vendors = ledger_commands.close_leases(reqs, leases, charges, vendors)
    out = {r.seq: r for r in results.collect()}
    assert out[1].accepted and out[1].ended_at is not None and out[2].reason == "no_lease"
    assert [r.ended_at for r in leases.collect()] == [out[1].ended_at]
    assert {r.lock_id: r.status for r in vendors.collect()} == {"A1": "terminated", "A2": "active"}


def test_postings_restate_or_insert(spark):
    month = dt.date(2026, 7, 1)
    charges = _charges(spark, [(7, 1, month, "ค่าเช่าประจำเดือน", "rent", 500, 300)])
    lines = [(1, "ค่าเช่าประจำเดือน", 900), (1, "ค่าไฟฟ้า", 0), (2, "ค่าปรับ", 50), (3, "ค่าเช่าประจำเดือน", 100), (3, "ค่าไฟฟ้า", 40), (4, "ค่าปรับ", 70), (4, "ค่าไฟฟ้า", 30)]
    reqs = _requests(spark, [(seq, "ensureVendorCharges", {"data": {"rows": [
        {"lock_id": "A1", "billing_month": "2026-07", "type": t, "amount": a} for s, t, a in lines if s == seq]}}) for seq in (1, 2, 3, 4)])
    after = ledger_commands.post_monthly_charges(reqs, _lease(spark), charges)
    assert [(r.id, r.charge_code, int(r.amount), int(r.paid_amount)) for r in after.orderBy("id").collect()] == [
        (7, "rent", 300, 300), (8, "other", 50, 0), (9, "electric", 30, 0)]


def test_repair_merges_into_lowest_id(spark):
    charges = _charges(spark, [(1, 1, dt.date(2026, 7, 1), "ค่าเช่าประจำเดือน", "rent", 800, 800),
                               (2, 1, dt.date(2026, 7, 1), "ยอดเรียกเก็บประจำเดือน", "rent", 700, 300)])
    allocs = spark.createDataFrame([(10, 1, 1, Decimal("800"), T0), (11, 2, 1, Decimal("300"), T0)],
                                   "payment_id long, charge_id long, market_id long, amount decimal(12,2), created_at timestamp")
    report, repaired, repointed, archive = ledger.repair_duplicate_charges(charges, allocs)
    surv = [r for r in report.collect() if r.survivor][0]
    assert surv.id == 1 and surv.amount == Decimal("1100.00") and surv.paid_amount == Decimal("1100.00")
    assert repaired.count() == 1 and archive.count() == 1
    assert sorted(r.charge_id for r in repointed.collect()) == [1, 1]
    again, _, _, _ = ledger.repair_duplicate_charges(repaired, repointed)
    assert again.count() == 0


def _sequential_allocation(charges, payments):
    """Plain loop: each payment fills the oldest charges that still have room."""
    out = {}
    by_lease = {}
    for c in sorted(charges, key=lambda c: (c["billing_month"], c["id"])):
        if c["amount"] > 0:
            by_lease.setdefault(c["lease_id"], []).append([c["id"], c["amount"]])
    for p in sorted(payments, key=lambda p: (p["date"], p["id"])):
        left = p["amount"]
        for slot in by_lease.get(p["lease_id"], []):
            if left <= 0:
                break
            take = min(left, slot[1])
            if take > 0:
                out[(p["id"], slot[0])] = out.get((p["id"], slot[0]), 0) + take
                slot[1] -= take
                left -= take
    return out


def test_allocation_matches_sequential_loop(spark, sf001):
    ch = read_table(spark, sf001, "vendor_charges")
    pay = read_table(spark, sf001, "payments")
    got = {(r.payment_id, r.charge_id): r.amount for r in ledger.allocate_payments(ch, pay).collect()}
    charges = [r.asDict() for r in ch.select("id", "lease_id", "billing_month", "amount").collect()]
    payments = [r.asDict() for r in pay.filter(F.col("lease_id").isNotNull() & (F.col("amount") > 0))
                .select("id", "lease_id", "date", "amount").collect()]
    want = _sequential_allocation(charges, payments)
    assert got == want
    assert len(got) > 0


def test_allocation_does_not_depend_on_partitioning(spark, sf001):
    ch = read_table(spark, sf001, "vendor_charges")
    pay = read_table(spark, sf001, "payments")
    a = set(ledger.allocate_payments(ch, pay).collect())
    b = set(ledger.allocate_payments(ch.repartition(3), pay.repartition(5, "id")).collect())
    assert a == b


def test_statement_ends_at_outstanding(spark, sf001):
    ch = read_table(spark, sf001, "vendor_charges")
    leases = read_table(spark, sf001, "vendor_leases")
    st = ledger.lease_statement(ch)
    last = st.groupBy("lease_id").agg(F.max_by("balance", "billing_month").alias("b"))
    bal = ledger.account_balances(leases, ch, include_closed=True).join(last, "lease_id")
    assert bal.filter(F.col("b") != F.col("outstanding")).count() == 0
