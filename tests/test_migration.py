from collections import Counter

import pytest
from pyspark.sql import functions as F

from talad.operators.migration import SHEET_COLUMNS, untyped_rows
from talad.plans import sheet_jobs
from talad.sources.tables import conform_schema, read_table, scan_sheet_exports

#: Made-up exports of two markets. Market 2 still has an older layout: other column order, and no column `note`.
LEAVE = {
    1: 'row_no,id,lock_id,zone,shop,type,note,manager,date,time,created_at\n'
       '1,LV1,A1,A,"Tea, ""iced""\nand hot",leave,,,2026-03-07,9:05,2026-03-06T01:00:00Z\n'
       '2,LV2,A1,A,x, Absent ,,,7/3/2026,,2026-03-06T02:00:00Z\n'
       '3,LV3,A1,A,x,leave,,,someday,,2026-03-06T03:00:00Z\n'
       '4,LV4,A1,A,x,leave_cancel,,,2026-03-07,,\n',
    2: 'lock_id,row_no,type,date\nB1,9,leave,2026-03-07\n',
}
BOOKINGS = {
    1: 'row_no,lock_id,price,date,cancelled,created_at\n'
       '1,A1,50,2026-03-07,,2026-03-06T01:00:00Z\n2,A1,50,2026-03-07,0,2026-03-06T02:00:00Z\n'
       '3,A1,,2026-03-07,TRUE,2026-03-06T03:00:00Z\n4,A1,50,,,\n5,A1,50,,,\n',
}


@pytest.fixture
def exports(tmp_path):
    for name in SHEET_COLUMNS:
        for market, text in {"leave_log": LEAVE, "daily_bookings": BOOKINGS}.get(name, {1: "row_no\n"}).items():
            folder = tmp_path / name / f"market_id={market}"
            folder.mkdir(parents=True)
            (folder / "export.csv").write_text(text)
    return str(tmp_path)


def test_files_of_any_layout_keep_their_cells(spark, exports):
    rows = conform_schema(scan_sheet_exports(spark, f"{exports}/leave_log"), ["row_no", "shop", "type", "note"]).collect()
    found = {r["row_no"]: tuple(r) for r in rows}
    assert found["1"] == (1, "1", 'Tea, "iced"\nand hot', "leave", "")
    assert found["2"] == (1, "2", "x", " Absent ", "")
    assert found["9"] == (2, "9", "", "leave", "") and len(rows) == 5


def test_migration_writes_clean_tables_and_counts(spark, exports, tmp_path):
    out = str(tmp_path / "out")
    counts = sheet_jobs.migrate_sheets(spark, exports, out).collect()
    assert {tuple(r) for r in counts} == {(1, "leave_log", 4, 3, 0), (2, "leave_log", 1, 1, 0), (1, "daily_bookings", 5, 5, 1)}
    assert {r["row_no"] for r in read_table(spark, f"{out}/clean", "leave_log").collect()} == {2, 3, 4, 9}
    live = read_table(spark, f"{out}/clean", "daily_bookings").filter("not cancelled").collect()
    assert {r["row_no"] for r in live} == {2, 4, 5}
    bad = Counter((r["table_name"], r["row_no"], r["reason"]) for r in read_table(spark, out, "quarantine").collect())
    assert bad == Counter([("leave_log", 3, "bad_date"), ("daily_bookings", 3, "bad_price"), ("daily_bookings", 4, "bad_date"), ("daily_bookings", 5, "bad_date")])
    vendors = {"vendor_sheet": read_table(spark, f"{out}/raw", "vendor_sheet")}
    clean = {name: read_table(spark, f"{out}/clean", name) for name in SHEET_COLUMNS}
    assert Counter((r["table_name"], r["row_no"], r["reason"]) for r in untyped_rows(vendors, clean).collect()) == bad


def test_tables_survive_the_way_through_files(spark, sf0001, tmp_path):
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    for name, columns in SHEET_COLUMNS.items():
        sheet = read_table(spark, sf0001, name)
        sheet.write.partitionBy("market_id").options(**options).csv(f"{tmp_path}/{name}")
        back = conform_schema(scan_sheet_exports(spark, f"{tmp_path}/{name}"), columns.split())
        order = ["market_id", *columns.split()]
        want = sheet.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in order])
        assert Counter(map(tuple, back.select(*[F.col(c).cast("string") for c in order]).collect())) == Counter(map(tuple, want.collect())), name
