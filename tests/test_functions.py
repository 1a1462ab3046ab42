import datetime as dt

from pyspark.sql import functions as F
from talad.functions.dates import parse_time_of_day, with_sheet_dates
from talad.functions.text import clean_phone, strip_tags


def _one(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"s {typ}")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_dates_thai_be_iso_and_dmy(spark):
    cells = ["26 ก.ค. 2569", "26 กรกฎาคม 2569", "26/7/2569", "26.7.2026", "2569-07-26T07:00:00.000Z",
             "29/2/2567", "2026-02-31", "", "-", None, "2025-09-01T17:00:00.000Z", " 2024-01-05 ", "5 12 2567"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(cells)], "i int, s string")
    got = {r.i: r.d for r in with_sheet_dates(df, dates={"d": "s"}).collect()}
    july = dt.date(2026, 7, 26)
    assert [got[i] for i in range(5)] == [july] * 5
    assert got[5] == dt.date(2024, 2, 29)
    assert got[6] is None and got[7] is None and got[8] is None and got[9] is None
    assert got[10] == dt.date(2025, 9, 2)  # an instant ending in Z is read in Bangkok time
    assert got[11] == dt.date(2024, 1, 5)
    assert got[12] is None  # a number is not a Thai month name


def test_months(spark):
    df = spark.createDataFrame([("2569-7",), ("2026-07",), ("2026-7-15",), ("x",)], "s string")
    got = [r.m for r in with_sheet_dates(df, months={"m": "s"}).collect()]
    assert got == [dt.date(2026, 7, 1)] * 3 + [None]


def test_times(spark):
    got = _one(spark, ["9:05", "10:15:00", "10:15 PM", "12:05 AM", "12:30 PM", "24:00", "19.30 น.", "", "9:60"],
               parse_time_of_day)
    assert got == ["09:05", "10:15", "22:15", "00:05", "12:30", None, None, None, None]


def test_phones(spark):
    got = _one(spark, ["800000001", "20000001", "080-000-0001", "-", " 0812345678 ", "+66 80 000 0001", ""], clean_phone)
    assert got == ["0800000001", "020000001", "080-000-0001", "-", "0812345678", "+66 80 000 0001", ""]


def test_strip_tags(spark):
    got = _one(spark, ['<span style="color:red">หมูปิ้ง</span> ', "\tส้มตำ\n", "a​b"], strip_tags)
    assert got == ["หมูปิ้ง", "ส้มตำ", "a​b"]
