"""Strict ISO-8601 parsing; anything else becomes null and the row stays."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Instant: date, 'T', time, optional fraction of up to 6 digits, zone 'Z' or +-HH:MM.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"
# Calendar day.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def parse_instant(text: Column) -> Column:
    """UTC timestamp of an ISO-8601 instant; null for other spellings, impossible values or null."""
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(text))


def parse_day(text: Column) -> Column:
    """Date of text that is exactly YYYY-MM-DD naming a real day, else null."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp (sessions run in UTC)."""
    return F.to_date(ts)


def as_utc(moment: datetime | str) -> datetime:
    """A timezone-aware UTC datetime from a datetime or ISO-8601 text."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment.replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def timestamp_literal(moment: datetime | str) -> Column:
    """A timestamp literal for a UTC moment, independent of the Python process's zone."""
    text = as_utc(moment).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(text), "yyyy-MM-dd HH:mm:ss.SSSSSS")
