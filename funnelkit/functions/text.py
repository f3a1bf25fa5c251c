"""Text helpers with the semantics of common scripting idioms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def strip_whitespace(col: Column) -> Column:
    """Leading and trailing white space (Unicode) removed, as Python's ``str.strip()``."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def ascii_lower(col: Column) -> Column:
    """Lower-cases only the ASCII letters A-Z, leaving all other characters alone."""
    return F.translate(col, _UPPER, _LOWER)


def none_text(col: Column) -> Column:
    """Text for a message: the value, or 'None' when it is null."""
    return F.coalesce(col, F.lit("None"))
