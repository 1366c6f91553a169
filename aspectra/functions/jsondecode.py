"""Strict decoding of JSON label columns.

Spark's JSON reader is lenient: it accepts single quotes and ignores text
after the first value.  Label columns are decoded as strict JSON instead, so
Python-style quotes, truncated documents and trailing text count as
malformed, and a JSON scalar is neither a list nor an object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_list(c, element_type: str = "string") -> Column:
    """Decode a JSON list; null when null or malformed."""
    col = _col(c)
    ok = col.rlike(r"^[ \t\n\r]*\[") & col.rlike(r"\][ \t\n\r]*$")
    return F.when(ok, F.from_json(col, f"array<{element_type}>", STRICT))


def json_object(c, value_type: str = "string") -> Column:
    """Decode a JSON object into a map; null when null or malformed."""
    col = _col(c)
    ok = col.rlike(r"^[ \t\n\r]*\{") & col.rlike(r"\}[ \t\n\r]*$")
    return F.when(ok, F.from_json(col, f"map<string,{value_type}>", STRICT))


def json_object_entries(c) -> Column:
    """Decode a JSON object into an array of (key, value) structs, keeping
    duplicate keys in document order."""
    col = _col(c)
    ok = col.rlike(r"^[ \t\n\r]*\{") & col.rlike(r"\}[ \t\n\r]*$")
    return F.when(ok, F.map_entries(F.from_json(col, "map<string,string>", STRICT)))
