"""Tables that jobs write are read back, as later jobs would read them. All requests are made up."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from talad.operators.ledger_commands import admit_payments
from talad.operators.leave import apply_leave_commands
from talad.operators.vendors import apply_vendor_saves, move_vendors
from talad.plans import command_jobs, sheet_jobs
from talad.sources.sheets import load_leave_sheet, load_vendor_sheet
from talad.sources.tables import read_table

LOG = "seq long, market_id long, ts timestamp, actor string, action string, payload string"


def log(spark, *requests):
    rows = [(n, 1, datetime(2026, 5, 1, 1, n), "mali", action, json.dumps(body)) for n, (action, body) in enumerate(requests, 1)]
    return spark.createDataFrame(rows, LOG)


@pytest.fixture(scope="module")
def vendors(spark, odd):
    """One vendor in debt on A1, one without on B1, and one who has left C1."""
    row = read_table(spark, odd, "vendor_sheet").limit(1).drop("row_no", "market_id", "lock", "status", "unpaid_penalty", "unpaid_other", "elec_bulb")
    cells = [(1, 1, "A1", "unpaid", "50", "", "3"), (2, 1, "B1", "active", "", "", "4"), (3, 1, "C1", "terminated", "", "", "5")]
    keys = "row_no long, market_id long, lock string, status string, unpaid_penalty string, unpaid_other string, elec_bulb string"
    return load_vendor_sheet(spark.createDataFrame(cells, keys).crossJoin(row))[0]


def test_saves_patch_vendors_and_respect_debt(spark, vendors):
    def save(**data):
        return "saveVendor", {"data": data}

    requests = log(spark, save(lock="A1", status="terminated", unpaid_penalty="0"), save(lock="A1", status="active"), save(lock="A1", unpaid_penalty=""),
                   save(lock="A1", status="Active ", name=""), save(lock="B1", dailyRate="1,250"), save(lock="D1", name="new"), save(name="nobody"), save(lock="A1", phone=None))
    guard, after = apply_vendor_saves(vendors, requests)
    found = [(r["old_status"], r["new_status"], r["reason"]) for r in guard.orderBy("seq").collect()]
    assert found == [("unpaid", "terminated", "debt_on_terminate"), ("unpaid", "active", "debt_on_activate"), ("unpaid", "unpaid", None), ("unpaid", "active", None),
                     ("active", "active", None), (None, "active", None), (None, None, "bad_request"), ("active", "active", None)]
    rows = {r["lock_id"]: r for r in after.collect()}
    assert after.columns == vendors.columns and len(rows) == 4
    assert (rows["A1"]["name"], rows["A1"]["phone"], rows["A1"]["elec_bulb"], rows["A1"]["unpaid_penalty"]) == ("", "", 3, 0)
    assert (rows["B1"]["daily_rate"], rows["D1"]["type"], rows["D1"]["elec_bulb"], rows["D1"]["elec_special"]) == (1250, "regular", 0, [])
    assert rows["D1"]["created_at"] == rows["D1"]["updated_at"] == datetime(2026, 5, 1, 1, 6)


def test_moves_chain_through_shared_stalls(spark, vendors):
    def move(a, b):
        return "moveVendorLock", {"data": {"from": a, "to": b}}

    requests = log(spark, move("B1", "C1"), move("C1", "D1"), move("A1", "B1"), move("D1", "D1"), move("X1", "Y1"), move("D1", "A1"), move("C1", "E1"))
    results, after = move_vendors(vendors, requests)
    assert [r["reason"] for r in results.orderBy("seq").collect()] == [None, None, "has_debt", "same_stall", "not_found", "occupied", None]
    rows = {r["lock_id"]: (r["status"], r["elec_bulb"]) for r in after.collect()}
    assert rows == {"A1": ("unpaid", 3), "B1": ("terminated", 4), "C1": ("terminated", 4), "D1": ("active", 4), "E1": ("active", 4)}


def test_payments_are_admitted_within_the_balance(spark):
    leases = spark.createDataFrame([(7, 1, "A1", None)], "id long, market_id long, lock_id string, ended_at timestamp")
    charges = spark.createDataFrame([(7, 1000, 0)], "lease_id long, amount int, paid_amount int")

    def pay(amount, lock="A1", method="เงินสด"):
        return "recordVendorPayment", {"data": {"lock_id": lock, "amount": amount, "method": method}}

    found = admit_payments(log(spark, pay("300"), pay("701"), pay("700"), pay("x"), pay("1", method="cash"), pay("1", lock="B1"), ("recordVendorPayment", [])), leases, charges)
    rows = [(r["reason"], r["balance_after"]) for r in found.orderBy("seq").collect()]
    assert rows == [(None, 700), ("over_balance", 700), (None, 0), ("bad_amount", 0), ("bad_method", 0), ("no_lease", None), ("bad_json", None)]


def test_leave_commands_keep_one_row_a_day(spark, odd):
    stored = read_table(spark, odd, "leave_log").limit(1)
    cells = {"id": "LV1", "lock_id": "A1", "type": "leave", "date": "2026-05-09", "note": "old", "created_at": "2026-05-01T00:00:00Z", "zone": "A", "shop": "tea"}
    stored = stored.withColumns({name: F.lit(value) for name, value in cells.items()} | {"market_id": F.lit(1).cast("long")})

    def say(kind, lock="A1", date="2026-05-09", **more):
        return "logLeave", {"data": {"lock_id": lock, "date": date, "type": kind, **more}}

    requests = log(spark, say("absent", note="new"), say("leave", "B1"), say("cancel", "B1"), say("absent", "B1", note="again"), say("leave", "C1"),
                   ("clearLeaveForDate", {"lockId": "C1", "date": "2026-05-09"}), say("cancel", "D1"), say("lease_cancel", "E1", "someday"))
    rows, traces = apply_leave_commands(load_leave_sheet(stored)[0], requests)
    found = {(r["id"][:3], r["lock_id"], r["type"], r["note"]) for r in rows.collect()}
    assert found == {("LV1", "A1", "absent", "new"), ("LV1", "B1", "absent", "again"), ("LV1", "E1", "lease_cancel", None)}
    assert [(r["lock_id"], r["type"]) for r in traces.collect()] == [("B1", "leave")]


def test_jobs_write_the_tables_they_change(spark, sf0001, tmp_path):
    def read(job, name):
        return read_table(spark, str(tmp_path / job), name)

    results = command_jobs.sell_queue_entries(spark, sf0001, str(tmp_path / "sell"))
    bookings, before = read("sell", "daily_bookings"), read_table(spark, sf0001, "daily_bookings").count()
    assert bookings.count() == before + results.filter("accepted").count()
    assert bookings.filter("row_no < 0 and vendor_name is null").count() == 0

    command_jobs.upsert_vendors(spark, sf0001, str(tmp_path / "save"))
    assert "elec_special" in read("save", "vendors").columns
    assert set(read("save", "rejects").columns) == {"seq", "reason"}

    typed = sheet_jobs.parse_api_requests(spark, sf0001, str(tmp_path / "parse"))
    assert read("parse", "commands").filter("action = 'logLeave'").count() == typed.filter("ok and action = 'logLeave'").count()
    assert read("parse", "rejects").count() == typed.filter("not ok").count()

    typed = sheet_jobs.load_leave_sheet(spark, sf0001, str(tmp_path / "leave"))
    assert read("leave", "quarantine").count() == typed.filter("not date_ok").count()
