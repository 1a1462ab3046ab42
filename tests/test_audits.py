"""Audits on small made-up tables, with expected rows written out by hand."""

import datetime as dt
import json
from decimal import Decimal

from talad.operators import audits

APRIL, MAY = dt.datetime(2026, 4, 10), dt.datetime(2026, 5, 10)


def test_receipts_are_compared_by_number(spark):
    def request(seq, action, lock, amount, date="2026-04-10"):
        return seq, 1, APRIL, action, json.dumps({"data": {"lock_id": lock, "amount": amount, "method": "QR", "date": date}})
    requests = spark.createDataFrame(
        [request(1, "savePayment", "A1", "100"), request(2, "savePayment", "A1", "100"), request(3, "recordVendorPayment", "A2", "50", "?"),
         request(4, "savePayment", "A3", "x"), (5, 1, APRIL, "savePayment", "{broken")],
        "seq long, market_id long, ts timestamp, action string, payload string")
    payment = "lease_id long, lock_id string, method string, date date, amount decimal(12,2)"
    day = APRIL.date()
    payments = spark.createDataFrame([(1, None, "A1", "QR", day, Decimal(100)), (1, 5, None, "QR", day, Decimal(7))], f"market_id long, {payment}")
    snapshot = payment.replace(" ", ":").replace(",:", ", ")
    voided = spark.createDataFrame([(1, (5, "A2", "QR", day, Decimal(50)))], f"market_id long, payment_snapshot struct<{snapshot}>")
    rows = audits.reconcile_receipts(requests, payments, voided).collect()
    assert {(r.kind, r.lock_id, int(r.amount), r.logged, r.booked, r.voided, r.state) for r in rows} == {
        ("other", "A1", 100, 1, 1, 0, "matched"), ("ledger", "A2", 50, 1, 0, 1, "matched"),
        ("other", "A3", 0, 1, 0, 0, "unbooked"), ("ledger", "", 7, 0, 1, 0, "unlogged")}


def test_reversed_payments_count_until_reversed(spark):
    markets = spark.createDataFrame([(1,), (2,)], "market_id long")
    charges = spark.createDataFrame([(1, 1, 10, Decimal(100), APRIL), (2, 1, 11, Decimal(40), MAY)],
                                    "id long, market_id long, lease_id long, amount decimal(12,2), created_at timestamp")
    allocations = spark.createDataFrame([(2, Decimal(40), MAY), (99, Decimal(5), MAY)], "charge_id long, amount decimal(12,2), created_at timestamp")
    voided = spark.createDataFrame([(MAY, [(1, Decimal(100), APRIL)])],
                                   "voided_at timestamp, allocation_snapshot array<struct<charge_id:long,amount:decimal(12,2),created_at:timestamp>>")
    rows = audits.receivables_history(markets, charges, allocations, voided, "2026-03-01", "2026-05-01").orderBy("market_id", "month").collect()
    assert [(int(r.charged), int(r.received), int(r.outstanding), r.debtors) for r in rows] == [
        (0, 0, 0, 0), (100, 100, 0, 0), (140, 40, 100, 1), (0, 0, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0)]


def test_stalls_let_twice(spark):
    day = dt.date(2026, 5, 2)
    bookings = spark.createDataFrame([(1, 1, "A1", day, "x", False), (2, 1, "A1", day, "y", False), (3, 1, "A1", day, "z", True), (4, 1, "A2", day, "x", False),
                                      (5, 1, "A3", day, "x", False), (6, 1, "A4", day, "x", False)],
                                     "row_no long, market_id long, lock_id string, date date, vendor_name string, cancelled boolean")
    start = dt.date(2026, 1, 1)
    leases = spark.createDataFrame([(1, 1, "A1", "old", start, dt.datetime(2026, 5, 9)), (2, 1, "A1", "new", day, None), (3, 1, "A2", "v", start, None),
                                    (4, 1, "A3", "v", start, None), (5, 1, "A4", "v", start, dt.datetime(2026, 5, 1, 18))],
                                   "id long, market_id long, lock_id string, vendor_name string, started_on date, ended_at timestamp")
    leave = spark.createDataFrame([(1, 1, "A2", day, "leave"), (2, 1, "A3", day, "leave"), (3, 1, "A3", day, "leave_cancel")],
                                  "row_no long, market_id long, lock_id string, date date, type string")
    rows = audits.double_let_stalls(bookings, leases, leave).collect()
    assert {(r.row_no, r.day_vendor, r.lease_id, r.regular_vendor) for r in rows} == {(1, "x", 2, "new"), (2, "y", 2, "new"), (5, "x", 4, "v")}
