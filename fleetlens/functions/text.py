"""Parsing of numbers and times that monitoring exports carry as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space, including tabs and no-break spaces, is not part of a value.
_EDGE_SPACE = "^[\\s ]+|[\\s ]+$"
# The exports write times as yyyy-MM-ddTHH:mm:ss.
_TIME_LAYOUT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"


def strip_edges(col: Column) -> Column:
    return F.regexp_replace(col, _EDGE_SPACE, "")


def parse_as(col: Column, type_name: str) -> Column:
    """Trim, then cast text to ``type_name``; NULL where it does not parse.

    Strings are kept exactly as exported. Times must follow the export layout
    and become ``timestamp_ntz`` (zone-less UTC).
    """
    if type_name == "string":
        return col
    text = strip_edges(col)
    if type_name in ("timestamp", "timestamp_ntz"):
        return F.when(text.rlike(_TIME_LAYOUT), text).try_cast("timestamp_ntz")
    return text.try_cast(type_name)
