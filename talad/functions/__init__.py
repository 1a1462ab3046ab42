"""Column expressions shared by the jobs: sheet-cell cleaning, dates, money, codes."""

from talad.functions.text import sheet_trim, strip_tags, clean_phone, blank_to_null, is_blank
from talad.functions.dates import (
    BUSINESS_TZ,
    parse_sheet_date,
    parse_sheet_month,
    parse_instant,
    parse_time_of_day,
    with_sheet_dates,
    local_day,
    local_midnight,
    local_month,
    epoch_ms_day,
)
from talad.functions.numbers import parse_money, parse_money_or_zero, parse_count, to_money, to_sum
from talad.functions.payload import jfield

__all__ = [
    "sheet_trim", "strip_tags", "clean_phone", "blank_to_null", "is_blank",
    "BUSINESS_TZ", "parse_sheet_date", "parse_sheet_month", "parse_instant",
    "parse_time_of_day", "with_sheet_dates", "local_day", "local_midnight", "local_month", "epoch_ms_day",
    "parse_money", "parse_money_or_zero", "parse_count", "to_money", "to_sum",
     "jfield",
]
