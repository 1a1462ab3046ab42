import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from talad.plans import ledger_jobs
from talad.plans.oracles import reference_sql

TABLES = ["vendor_leases", "vendor_charges", "payments", "payment_allocations"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.01"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, sf001, name):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    want = con.execute(reference_sql()[name]).fetchall()
    df = getattr(ledger_jobs, name)(spark, sf001)
    got = [tuple(r) for r in df.collect()]
    assert _rows(got) == _rows(want)
