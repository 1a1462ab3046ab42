import json

from talad.operators.reports import list_voided_payments
from talad.plans import view_jobs
from talad.sources.tables import read_table


def test_pages_agree_with_the_status_of_a_day_and_hide_private_fields(spark, sf0001, tmp_path):
    pages = view_jobs.export_public_documents(spark, sf0001, "2026-12-01", "2026-12-31", str(tmp_path)).collect()
    markets = {r["market_id"]: r["weekday"] for r in read_table(spark, sf0001, "markets").collect()}
    assert all((p["date"].weekday() + 1) % 7 == markets[p["market_id"]] for p in pages) and {p["market_id"] for p in pages} == set(markets)
    day = max(p["date"] for p in pages)
    status = {r["market_id"]: r for r in view_jobs.publish_public_status(spark, sf0001, str(day)).collect()}
    for page in (p for p in pages if p["date"] == day):
        same = status[page["market_id"]]
        assert (len(page["vendors"]), page["unpaid_locks"], page["rules"]) == (same["live_vendors"], same["unpaid_locks"], same["rules_text"])
        assert [r["lock"] for r in page["leave"]] == same["leave_locks"] and [r["lock"] for r in page["sold"]] == same["sold_locks"]
        assert sum(r["status"] == "waiting" for r in page["queue"]) == same["queue_waiting"]
        assert all(r["zone_pref"] for r in page["queue"]) and not any(r["status"] == "unpaid" for r in page["vendors"])

    documents = [json.loads(r["value"]) for r in spark.read.text(f"{tmp_path}/documents").collect()]
    assert len(documents) == len(pages)
    fields = {"date", "vendors", "unpaid_locks", "leave", "queue", "sold", "rules"}
    assert all(d["status"] == "ok" and d["ts"] and set(d["data"]) == fields for d in documents)
    hidden = {"phone", "line", "method", "unpaid_penalty", "unpaid_other", "amount"}
    assert not hidden & {name for d in documents for rows in d["data"].values() if isinstance(rows, list) for row in rows if isinstance(row, dict) for name in row}


def test_voided_payments_are_listed_newest_first(spark, sf0001):
    voided = read_table(spark, sf0001, "voided_payments")
    found = list_voided_payments(voided).collect()
    assert len(found) == voided.count()
    for market in {r["market_id"] for r in found}:
        times = [r["voided_at"] for r in sorted(found, key=lambda r: r["rank"]) if r["market_id"] == market]
        assert times == sorted(times, reverse=True)
    snapshots = {r["id"]: sum(a["amount"] for a in r["allocation_snapshot"]) for r in voided.collect()}
    assert all(r["returned"] == snapshots[r["id"]] for r in found)
