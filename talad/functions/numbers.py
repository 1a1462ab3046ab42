"""Money and count parsing with fixed fallbacks."""

from pyspark.sql import Column, functions as F

from talad.functions.text import sheet_trim

MONEY = "decimal(12,2)"
SUM = "decimal(18,2)"

# A plain number: optional sign, digits with an optional fraction (ASCII digits only).
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _plain(col: Column) -> Column:
    return F.regexp_replace(sheet_trim(col.cast("string")), ",", "")


def parse_money(col: Column) -> Column:
    """Trimmed, commas removed; blank or non-number gives NULL."""
    s = _plain(col)
    return F.when(s.rlike(_NUMBER), s.try_cast(MONEY))


def parse_money_or_zero(col: Column) -> Column:
    """Like :func:`parse_money` but blank or non-number gives 0."""
    return F.coalesce(parse_money(col), F.lit(0).cast(MONEY))


def money_is_bad(col: Column) -> Column:
    """True when a non-blank cell is not a plain number."""
    s = _plain(col)
    return F.coalesce((s != "") & ~s.rlike(_NUMBER), F.lit(False))


def parse_count(col: Column) -> Column:
    """Integral text (``2`` or ``2.0``) as int; blank is 0; anything else NULL."""
    s = sheet_trim(col.cast("string"))
    return (
        F.when(s == "", F.lit(0))
        .when(s.rlike(r"^[+-]?[0-9]+(\.0*)?$"), F.regexp_extract(s, r"^([+-]?[0-9]+)", 1).try_cast("int"))
    )


def count_is_bad(col: Column) -> Column:
    return parse_count(col).isNull()


def to_money(col: Column) -> Column:
    return col.cast(MONEY)


def to_sum(col: Column) -> Column:
    return col.cast(SUM)
