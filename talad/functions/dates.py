"""Dates, months, instants and times of day as a spreadsheet exports them.

Cells mix ISO dates, Thai month names, Buddhist-era (BE) years and D/M/Y text.
A year above 2400 is BE and loses 543 *before* the date is built, so the BE
leap day 29/2/2567 is 2024-02-29. Impossible dates give NULL.

Parsing a column runs in two projection steps (see :func:`with_sheet_dates`):
the cell is first normalised to ``Y|M|D|h|m|s`` and split once, then the date
is built from the parts. Catalyst keeps the two steps apart because the parts
are used several times, so each cell is matched against the layouts once and
the generated code stays small.

All conversions take the zone explicitly and do not depend on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from talad.functions.text import sheet_trim

BUSINESS_TZ = "Asia/Bangkok"
BE_OFFSET = 543
_DAY_US = 86_400_000_000

# Thai month names, January to December: abbreviated, then in full.
TH_MONTHS_SHORT = ["ม.ค.", "ก.พ.", "มี.ค.", "เม.ย.", "พ.ค.", "มิ.ย.",
                   "ก.ค.", "ส.ค.", "ก.ย.", "ต.ค.", "พ.ย.", "ธ.ค."]
TH_MONTHS_FULL = ["มกราคม", "กุมภาพันธ์", "มีนาคม", "เมษายน", "พฤษภาคม", "มิถุนายน",
                  "กรกฎาคม", "สิงหาคม", "กันยายน", "ตุลาคม", "พฤศจิกายน", "ธันวาคม"]

# All date layouts in one anchored alternation, tried left to right like the
# sheet's own reader: an ISO instant ending in Z; a Y-M-D prefix (rest ignored);
# D <Thai month> Y; D/M/Y or D.M.Y. One regexp_replace rewrites a cell to
# "D|Y|M|D|h|m|s|thai-month-name"; unmatched groups become empty.
_DATE_LAYOUTS = (
    r"(?s)^(?:"
    r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(?:\.[0-9]+)?)?Z"
    r"|([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}).*"
    r"|([0-9]{1,2})\s+(\S+)\s+([0-9]{4})"
    r"|([0-9]{1,2})[/.]([0-9]{1,2})[/.]([0-9]{4})"
    r")$"
)
_DATE_CANON = "D|$1$7$12$15|$2$8$14|$3$9$10$13|$4|$5|$6|$11"
_YM = r"^([0-9]{4})-([0-9]{1,2})$"
_INSTANT_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[T ].*(Z|[+-][0-9]{2}:?[0-9]{2})$"


def _ce(year: Column) -> Column:
    """Common-era year from a year that may be Buddhist era."""
    return F.when(year > 2400, year - BE_OFFSET).otherwise(year)


def _thai_month(name: Column) -> Column:
    short = F.array_position(F.array(*[F.lit(x) for x in TH_MONTHS_SHORT]), name)
    full = F.array_position(F.array(*[F.lit(x) for x in TH_MONTHS_FULL]), name)
    return F.when(short > 0, short).when(full > 0, full).cast("int")


def date_parts(col: Column) -> Column:
    """Step one: the trimmed cell as ``[D, Y, M, D, h, m, s, thai_month]`` text.

    A cell that matches no layout does not start with the ``D`` marker.
    """
    return F.split(F.regexp_replace(sheet_trim(col.cast("string")), _DATE_LAYOUTS, _DATE_CANON), r"\|")


def date_from_parts(parts: Column, tz: str = BUSINESS_TZ) -> Column:
    """Step two: the date from :func:`date_parts`; an instant is moved to ``tz`` first."""
    matched = (parts[0] == "D") & (F.size(parts) == 8)
    y = _ce(parts[1].try_cast("int"))
    thai = parts[7]
    m = F.when(thai == "", parts[2].try_cast("int")).otherwise(_thai_month(thai))
    day = F.try_make_timestamp_ntz(y, m, parts[3].try_cast("int"), F.lit(0), F.lit(0), F.lit(0)).cast("date")
    hh = parts[4].try_cast("int")
    secs = hh * 3600 + parts[5].try_cast("int") * 60 + F.coalesce(parts[6].try_cast("int"), F.lit(0))
    inst = F.timestamp_micros(F.unix_date(day).cast("bigint") * _DAY_US + secs.cast("bigint") * 1_000_000)
    return F.when(matched, F.when(hh.isNull(), day).otherwise(local_day(inst, tz)))


def parse_sheet_date(col: Column, tz: str = BUSINESS_TZ) -> Column:
    """A sheet date cell as a DateType, NULL when it cannot be read.

    Tried in order after trimming: a Y-M-D prefix (time ignored, but a value
    ending in Z is an instant and is first moved to ``tz``); ``D <Thai month> Y``
    with the short or full month name; ``D/M/Y`` or ``D.M.Y``. Meant for
    parameters and small inputs; for table columns use :func:`with_sheet_dates`.
    """
    return date_from_parts(date_parts(col), tz)


def parse_sheet_month(col: Column, tz: str = BUSINESS_TZ) -> Column:
    """A month parameter (``YYYY-MM``, ``YYYY-M`` or any date) as its first day."""
    s = sheet_trim(col.cast("string"))
    parts = F.split(F.regexp_replace(s, _YM, "$1|$2"), r"\|")
    ym = F.try_make_timestamp_ntz(_ce(parts[0].try_cast("int")), parts[1].try_cast("int"), F.lit(1),
                                  F.lit(0), F.lit(0), F.lit(0)).cast("date")
    return F.when(s.rlike(_YM), ym).otherwise(F.trunc(parse_sheet_date(s, tz), "month"))


def month_parts(col: Column) -> Column:
    """Step one for month cells: ``YYYY-M`` as the parts of day 1 of that month, else the date parts."""
    s = sheet_trim(col.cast("string"))
    return F.split(F.regexp_replace(F.regexp_replace(s, _YM, "$1-$2-1"), _DATE_LAYOUTS, _DATE_CANON), r"\|")


def month_from_parts(parts: Column, tz: str = BUSINESS_TZ) -> Column:
    return F.trunc(date_from_parts(parts, tz), "month")


def with_sheet_dates(df: DataFrame, dates: dict | None = None, months: dict | None = None,
                     instants: dict | None = None, tz: str = BUSINESS_TZ) -> DataFrame:
    """Add parsed columns: ``dates``/``months``/``instants`` map output name to a text column.

    ``instants`` accept an ISO instant as is and a date text as midnight in ``tz``.
    """
    dates, months, instants = dates or {}, months or {}, instants or {}
    stage1 = {}
    for out, col in dates.items():
        stage1[f"__dp_{out}"] = date_parts(_c(col))
    for out, col in months.items():
        stage1[f"__mp_{out}"] = month_parts(_c(col))
    for out, col in instants.items():
        stage1[f"__ip_{out}"] = date_parts(_c(col))
        stage1[f"__it_{out}"] = _c(col)
    df = df.withColumns(stage1)
    stage2 = {}
    for out in dates:
        stage2[out] = date_from_parts(F.col(f"__dp_{out}"), tz)
    for out in months:
        stage2[out] = month_from_parts(F.col(f"__mp_{out}"), tz)
    for out in instants:
        text = sheet_trim(F.col(f"__it_{out}"))
        stage2[out] = F.coalesce(F.when(text.rlike(_INSTANT_TEXT), parse_instant(text)),
                                 local_midnight(date_from_parts(F.col(f"__ip_{out}"), tz), tz))
    return df.withColumns(stage2).drop(*stage1.keys())


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_instant(col: Column) -> Column:
    """An ISO-8601 instant (``...Z`` or with an offset) as a TimestampType; else NULL."""
    s = sheet_trim(col.cast("string"))
    return F.coalesce(
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX")),
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm[:ss]X")),
    )


def parse_time_of_day(col: Column) -> Column:
    """A time cell as ``HH:mm``; NULL when blank or unreadable.

    ``H:mm``, ``HH:mm`` and ``HH:mm:ss`` are zero-padded (seconds dropped);
    ``h:mm AM/PM`` becomes 24-hour time (12 AM is 00, 12 PM is 12). Hours above
    23 or minutes above 59 are unreadable.
    """
    s = sheet_trim(col.cast("string"))
    p24 = r"^([0-9]{1,2}):([0-9]{2})(:[0-9]{2})?$"
    p12 = r"^([0-9]{1,2}):([0-9]{2})\s*([AaPp][Mm])$"
    norm = F.when(s.rlike(p24), F.regexp_replace(s, p24, "$1|$2|")) \
        .when(s.rlike(p12), F.regexp_replace(s, p12, "$1|$2|$3"))
    parts = F.split(norm, r"\|")
    h = parts[0].try_cast("int")
    m = parts[1].try_cast("int")
    ampm = F.upper(parts[2])
    h24 = (F.when((ampm == "PM") & (h < 12), h + 12).when((ampm == "AM") & (h == 12), F.lit(0)).otherwise(h))
    ok = F.when(ampm == "", h <= 23).otherwise((h >= 1) & (h <= 12)) & (m <= 59)
    return F.when(ok, F.format_string("%02d:%02d", h24, m))


def local_day(ts: Column, tz: str = BUSINESS_TZ) -> Column:
    """Calendar day of an instant in ``tz``."""
    shifted = F.unix_micros(F.from_utc_timestamp(ts, tz))
    return F.date_from_unix_date(F.floor(shifted / F.lit(_DAY_US)).cast("int"))


def local_month(ts: Column, tz: str = BUSINESS_TZ) -> Column:
    return F.trunc(local_day(ts, tz), "month")


def local_midnight(day: Column, tz: str = BUSINESS_TZ) -> Column:
    """The instant of 00:00 in ``tz`` on ``day``."""
    wall = F.timestamp_micros(F.unix_date(day).cast("bigint") * _DAY_US)
    return F.to_utc_timestamp(wall, tz)


def epoch_ms_day(ms: Column, tz: str = BUSINESS_TZ) -> Column:
    """Calendar day in ``tz`` of an epoch-millisecond number."""
    return local_day(F.timestamp_millis(ms), tz)
