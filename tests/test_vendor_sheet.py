from decimal import Decimal

import pytest

from talad.operators import cleaning
from talad.sources.sheets import load_vendor_sheet

COLUMNS = ("row_no lock zone name phone line product type dailyRate elec_bulb elec_fan elec_small elec_large elec_special status "
           "unpaid_penalty unpaid_other unpaid_other_label created_at updated_at").split()


@pytest.fixture
def sheet(spark):
    """Vendor-sheet rows made up from the cells that matter; all others are blank."""

    def make(*rows):
        cells = [tuple(row.get(c, i if c == "row_no" else "") for c in COLUMNS) + (1,) for i, row in enumerate(rows, 1)]
        return spark.createDataFrame(cells, "row_no long, " + ", ".join(f"{c} string" for c in COLUMNS[1:]) + ", market_id long")

    return make


ROWS = [
    {"lock": "A1", "zone": "A", "phone": "812345678", "dailyRate": " 1,200.00 ", "elec_bulb": "2.0", "elec_special": '[{"name":"fridge","amount":50}]', "status": " Active"},
    {"lock": "A2", "zone": "", "dailyRate": "๑๐๐", "elec_fan": "two", "elec_special": "[{", "status": "terminated"},
    {"lock": "A3", "zone": "A", "dailyRate": "100", "status": "unpaid"},
    {"lock": "Z9", "zone": "Z", "dailyRate": "7", "status": "active"},
    {"lock": "", "status": "active"},
]


def test_values_are_typed_with_fixed_fallbacks(sheet):
    found = {r["row_no"]: r for r in cleaning.coerce_values(sheet(*ROWS)).collect()}
    assert (found[1]["daily_rate"], found[1]["elec_bulb"], found[1]["elec_fan"], found[1]["bad"]) == (Decimal("1200.00"), 2, 0, False)
    assert [tuple(a) for a in found[1]["elec_special"]] == [("fridge", Decimal("50.00"))]
    assert (found[2]["daily_rate"], found[2]["elec_fan"], found[2]["elec_special"], found[2]["bad"]) == (None, None, [], True)


def test_the_full_list_keeps_every_row_and_cell(sheet):
    found = cleaning.list_vendors(sheet(*ROWS, ROWS[0])).orderBy("row_no").collect()
    assert len(found) == 6 and found[0]["phone"] == "0812345678" and found[0]["status"] == " Active"
    assert found[1]["daily_rate"] is None and found[1]["elec_special"] == [] and found[4]["lock"] == ""
