"""The paid channels that bookings and spend are attributed to."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The tracked paid channels; names must match exactly (case and spaces matter).
TRACKED_CHANNELS = ("facebook_paid_ads", "youtube_paid_ads", "tiktok_paid_ads")

# Source label of bookings that no channel could be attributed to.
ORGANIC_SOURCE = "organic_unknown"


def is_tracked(col: Column, channels: tuple[str, ...] = TRACKED_CHANNELS) -> Column:
    """True when ``col`` is exactly one of the tracked channel names."""
    return col.isin(list(channels))


def source_of(channel: Column) -> Column:
    """Marketing source: the channel, or the organic label when none was attributed."""
    return F.coalesce(channel, F.lit(ORGANIC_SOURCE))
