"""Reading market tables, raw sheet exports and the request log."""

from talad.sources.tables import read_table, read_tables, scan_sheet_exports, conform_schema
from talad.sources.sheets import (
    load_vendor_sheet, load_leave_sheet, load_booking_sheet, load_queue_sheet, load_activity_sheet,
)
from talad.sources.requests import parse_api_requests, commands, KNOWN_ACTIONS

__all__ = [
    "read_table", "read_tables", "scan_sheet_exports", "conform_schema",
    "load_vendor_sheet", "load_leave_sheet", "load_booking_sheet", "load_queue_sheet", "load_activity_sheet",
    "parse_api_requests", "commands", "KNOWN_ACTIONS",
]
