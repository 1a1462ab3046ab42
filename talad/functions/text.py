"""Text cleaning for cells exported from a spreadsheet."""

from pyspark.sql import Column, functions as F

# Leading/trailing white space as a spreadsheet user sees it: ASCII space, tab and
# line breaks, Unicode space separators and the byte-order mark. Zero-width spaces
# are format characters, not white space, and are kept.
_EDGE_WS = r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$"


def sheet_trim(col: Column) -> Column:
    """Trim white space (spaces, tabs, newlines, Unicode spaces) from both ends."""
    return F.regexp_replace(col, _EDGE_WS, "")


def strip_tags(col: Column) -> Column:
    """Remove every ``<...>`` markup run, then trim."""
    return sheet_trim(F.regexp_replace(col, r"<[^>]*>", ""))


def is_blank(col: Column) -> Column:
    """True for NULL or a cell that is empty after trimming."""
    return col.isNull() | (sheet_trim(col) == "")


def blank_to_null(col: Column) -> Column:
    """The trimmed cell, or NULL when it is blank."""
    t = sheet_trim(col)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def clean_phone(col: Column) -> Column:
    """Restore the leading 0 a spreadsheet drops from 8- and 9-digit phone numbers.

    Everything else (dashed, +66, text) is only trimmed; blank stays blank.
    """
    t = sheet_trim(col)
    return F.when(t.rlike(r"^[0-9]{8,9}$"), F.concat(F.lit("0"), t)).otherwise(t)
