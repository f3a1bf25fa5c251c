"""Request header lookup and body decoding for captured webhook deliveries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelkit.functions.text import ascii_lower

# Standard base64 alphabet with padding, whole string.
_BASE64_PATTERN = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def header_value(headers: Column, name: str) -> Column:
    """Value of the first header, in stored order, whose name equals ``name`` ignoring ASCII case."""
    wanted = name.lower()
    matches = F.filter(F.map_entries(headers), lambda e: ascii_lower(e["key"]) == F.lit(wanted))
    return F.get(matches, 0)["value"]


def decoded_body(body: Column, is_base64: Column) -> Column:
    """Body text: null body is empty text; base64 bodies are decoded strictly as UTF-8.

    Returns null when decoding fails (bad base64 or bytes that are not UTF-8).
    """
    text = F.coalesce(body, F.lit(""))
    raw = F.when(text.rlike(_BASE64_PATTERN), F.try_to_binary(text, F.lit("base64")))
    utf8 = F.try_validate_utf8(raw.cast("string"))
    return F.when(F.coalesce(is_base64, F.lit(False)), utf8).otherwise(text)
