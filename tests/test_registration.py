"""Registrations, with expected rows written out by hand. All rows are made up."""

import datetime as dt
import json
from decimal import Decimal
from talad.operators.registration import register_accounts

NOW = dt.datetime(2026, 5, 2, 3, 0)
LEASE = ("id long, market_id long, lock_id string, zone string, vendor_name string, product string, started_on date, "
         "ended_at timestamp, created_at timestamp, updated_at timestamp")
CHARGE = ("id long, market_id long, lease_id long, lock_id string, billing_month date, charge_type string, charge_code string, "
          "description string, amount decimal(12,2), paid_amount decimal(12,2), created_at timestamp")
ENTRY = "ค่าแรกเข้า"


def log(spark, data):
    rows = [(n, 1, NOW + dt.timedelta(hours=n), "mali", "registerVendorAccount", json.dumps({"data": d})) for n, d in enumerate(data, 1)]
    return spark.createDataFrame(rows, "seq long, market_id long, ts timestamp, actor string, action string, payload string")


def tables(spark):
    leases = spark.createDataFrame([(7, 1, "A1", "A", "Old", "tea", dt.date(2024, 1, 1), None, NOW, NOW), (8, 1, "B1", "B", "Gone", "", dt.date(2023, 1, 1), NOW, NOW, NOW)], LEASE)
    charges = spark.createDataFrame([
        (40, 1, 7, "A1", dt.date(2026, 5, 1), ENTRY, "entry_fee", "", Decimal(1000), Decimal(400), NOW),
        (41, 1, 8, "B1", dt.date(2023, 1, 1), ENTRY, "entry_fee", "", Decimal(1000), Decimal(1000), NOW)], CHARGE)
    return leases, charges


def test_leases_are_reused_or_opened_and_charges_posted_once(spark):
    fee = {"type": ENTRY, "description": "", "amount": "1,000"}
    requests = log(spark, [
        {"lock": "A1", "name": "New", "start_date": "2026-05-09", "charges": [fee, {"amount": "50"}, {"type": "x", "amount": "0"}]},
        {"lock": "B1", "name": "Bo", "zone": "B", "start_date": "9/5/2569", "charges": [fee, fee]},
        {"lock": " ", "charges": [fee]},
        {"lock": "B1", "product": "rice", "charges": [fee, {"type": "x", "amount": "5"}]},
        {"lock": "C1"},
    ])
    results, leases, charges = register_accounts(requests, *tables(spark))
    rows = [(r["lease_id"], r["new_lease"], r["charges_posted"], None if r["outstanding"] is None else int(r["outstanding"])) for r in results.orderBy("seq").collect()]
    assert rows == [(7, False, 1, 650), (9, True, 1, 1000), (None, False, 0, None), (9, False, 1, 1005), (10, True, 0, 0)]
    after = {r["id"]: (r["vendor_name"], r["product"], r["started_on"]) for r in leases.collect()}
    assert after == {7: ("New", "tea", dt.date(2024, 1, 1)), 8: ("Gone", "", dt.date(2023, 1, 1)), 9: ("Bo", "rice", dt.date(2026, 5, 9)),
                     10: (None, None, dt.date(2026, 5, 2))}
    assert sorted((r["id"], int(r["amount"])) for r in charges.collect()) == [(40, 1000), (41, 1000), (42, 50), (43, 1000), (44, 5)]
