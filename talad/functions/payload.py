"""Access to fields of a request payload parsed once into a VARIANT."""

from pyspark.sql import Column, functions as F


def parse_payload(payload: Column) -> Column:
    """The payload as VARIANT; NULL for text that is not JSON."""
    return F.try_parse_json(payload)


def is_json_object(payload: Column) -> Column:
    """True when the text is well-formed JSON whose top level is an object."""
    return F.try_parse_json(payload).isNotNull() & F.ltrim(payload).startswith("{")


def jfield(v: Column, path: str, type_: str = "string") -> Column:
    """A field of a parsed payload as ``type_``; NULL when absent or not convertible."""
    return F.try_variant_get(v, path, type_)
