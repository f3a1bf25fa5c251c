"""Data-quality diagnostics over the processed tables and marts.

They answer the questions that explain surprising mart numbers: stale or missing
channel-map entries, what the campaign tag really holds, how far joins inflate
counts, and how many leads still lack an owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.channels import TRACKED_CHANNELS, source_of

# Dotted IPv4 address: four groups of 1 to 3 digits, each at most 255.
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9]|0[0-9]{1,2}|00[0-9])"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def channel_map_coverage(bookings: DataFrame, channel_map: DataFrame) -> DataFrame:
    """(event_type_id, channel, bookings, meeting_names) for mapped ids and ids seen in bookings."""
    seen = bookings.filter(F.col("event_type_id").isNotNull())
    counts = seen.groupBy("event_type_id").agg(F.count(F.lit(1)).alias("_n"))
    names = (
        seen.filter(F.col("meeting_name").isNotNull()).select("event_type_id", "meeting_name").distinct()
        .groupBy("event_type_id").agg(F.array_sort(F.collect_list("meeting_name")).alias("_names"))
    )
    observed = counts.join(names, "event_type_id", "left")
    out = channel_map.select("event_type_id", "channel").join(observed, "event_type_id", "full")
    return out.select(
        "event_type_id", "channel",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("bookings"),
        F.coalesce(F.col("_names"), F.array().cast("array<string>")).alias("meeting_names"),
    )


def campaign_category(campaign):
    """'null', 'ip_address', 'tracked_channel' or 'other' for a campaign tag."""
    return (
        F.when(campaign.isNull(), F.lit("null"))
        .when(campaign.rlike(IPV4_PATTERN), F.lit("ip_address"))
        .when(campaign.isin(list(TRACKED_CHANNELS)), F.lit("tracked_channel"))
        .otherwise(F.lit("other"))
    )


def utm_quality_profile(bookings: DataFrame) -> DataFrame:
    """(category, bookings, share) of the campaign tag over all booking rows."""
    counts = bookings.groupBy(campaign_category(F.col("campaign_raw")).alias("category")).agg(
        F.count(F.lit(1)).alias("bookings"))
    # At most four rows remain, so a global window over them is cheap.
    total = F.sum("bookings").over(Window.partitionBy(F.lit(0)))
    return counts.select("category", "bookings", (F.col("bookings") / total).cast("double").alias("share"))


def mart_count_reconciliation(bookings: DataFrame, daily: DataFrame, attribution: DataFrame,
                              channel_cost: DataFrame) -> DataFrame:
    """Bookings per source in the base table against the daily, attribution and cost marts."""
    base = bookings.groupBy(source_of(F.col("channel")).alias("source")).agg(
        F.count("booking_id").alias("base_bookings"))
    d = daily.groupBy("source").agg(F.sum("bookings").alias("daily_mart_bookings"))
    a = attribution.groupBy("source").agg(F.sum("bookings").alias("attribution_bookings"))
    c = channel_cost.filter(F.col("channel").isNotNull()).select(
        F.col("channel").alias("source"), F.col("bookings").alias("cost_mart_bookings"))
    out = base.join(d, "source", "left").join(a, "source", "left").join(c, "source", "left")
    return out.select(
        "source", F.col("base_bookings").cast("bigint"),
        F.coalesce(F.col("daily_mart_bookings"), F.lit(0)).cast("bigint").alias("daily_mart_bookings"),
        F.coalesce(F.col("attribution_bookings"), F.lit(0)).cast("bigint").alias("attribution_bookings"),
        F.col("cost_mart_bookings").cast("bigint"),
        (F.coalesce(F.col("attribution_bookings"), F.lit(0)) - F.col("base_bookings")).cast("bigint").alias("inflation"),
    )
