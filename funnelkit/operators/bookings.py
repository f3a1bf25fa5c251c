"""Booking documents to the processed bookings table, with paid-channel attribution.

Attribution order: the event-type channel map first, then the UTM campaign, then the
UTM source when either is exactly a tracked channel, then the first self-reported
answer to a question about the channel or source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions import json as J
from funnelkit.functions.channels import TRACKED_CHANNELS, is_tracked
from funnelkit.functions.text import strip_whitespace
from funnelkit.functions.times import parse_instant
from funnelkit.functions.urls import url_id

BOOKING_COLUMNS = [
    "booking_id", "invitee_name", "invitee_email", "channel", "campaign_raw", "event_type_url",
    "event_type_id", "booked_at", "meeting_name", "meeting_start_time", "meeting_end_time",
    "employee_email", "employee_name", "timezone", "status", "rescheduled", "source_file",
]

_QA_TYPE = "array<struct<question:string, answer:string>>"


def claimed_channel(v: Column, channels: tuple[str, ...] = TRACKED_CHANNELS) -> Column:
    """The channel a booking event claims itself: UTM campaign, UTM source, then a Q&A answer."""
    campaign = J.text_of(v, "$.payload.tracking.utm_campaign")
    source = J.text_of(v, "$.payload.tracking.utm_source")
    answers = F.try_variant_get(v, "$.payload.questions_and_answers", _QA_TYPE)
    hits = F.filter(
        answers,
        lambda qa: (F.lower(qa["question"]).contains("channel") | F.lower(qa["question"]).contains("source"))
        & is_tracked(strip_whitespace(qa["answer"]), channels),
    )
    answer = strip_whitespace(F.get(hits, 0)["answer"])
    return F.coalesce(
        F.when(is_tracked(campaign, channels), campaign),
        F.when(is_tracked(source, channels), source),
        answer,
    )


def parse_booking_documents(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Booking documents that are JSON objects, with their parsed Variant as ``v`` and the columns named in ``carry``."""
    parsed = J.with_parsed(docs.select("source_file", "body", *carry), "body")
    return parsed.filter(J.is_object_text(F.col("body"), F.col("v"))).drop("body")


def _event_type_ids(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn(
        "event_type_url", J.text_of(F.col("v"), "$.payload.scheduled_event.event_type")
    ).withColumn("event_type_id", url_id(F.col("event_type_url")))


def attach_mapped_channel(parsed: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Left-joins the event-type map as ``mapped_channel``."""
    mapping = channel_map.select(
        F.col("event_type_id").alias("_map_id"), F.col("channel").alias("mapped_channel")
    )
    return parsed.join(mapping, parsed["event_type_id"] == mapping["_map_id"], "left").drop("_map_id")


def attribute_channel(docs: DataFrame, channel_map: DataFrame,
                      channels: tuple[str, ...] = TRACKED_CHANNELS) -> DataFrame:
    """(source_file, event_type_id, channel) for every booking document that is a JSON object."""
    mapped = attach_mapped_channel(_event_type_ids(parse_booking_documents(docs)), channel_map)
    return mapped.select(
        "source_file", "event_type_id",
        F.coalesce(F.col("mapped_channel"), claimed_channel(F.col("v"), channels)).alias("channel"),
    )


def flatten_bookings(docs: DataFrame, channel_map: DataFrame, channels: tuple[str, ...] = TRACKED_CHANNELS,
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """The processed bookings table: one row per object document, never deduplicated.

    ``docs`` has ``source_file`` and ``body``. Ids are the last URL path segment, the host
    is the first event membership, and times are strict ISO-8601 converted to UTC. Columns of
    ``docs`` named in ``carry`` come last.
    """
    mapped = attach_mapped_channel(_event_type_ids(parse_booking_documents(docs, carry)), channel_map)
    v = F.col("v")
    host = "$.payload.scheduled_event.event_memberships[0]"
    return mapped.select(
        url_id(J.text_of(v, "$.payload.uri")).alias("booking_id"),
        J.text_of(v, "$.payload.name").alias("invitee_name"),
        J.text_of(v, "$.payload.email").alias("invitee_email"),
        F.coalesce(F.col("mapped_channel"), claimed_channel(v, channels)).cast("string").alias("channel"),
        J.text_of(v, "$.payload.tracking.utm_campaign").alias("campaign_raw"),
        F.col("event_type_url").cast("string"),
        F.col("event_type_id").cast("string"),
        parse_instant(J.text_of(v, "$.payload.created_at")).alias("booked_at"),
        J.text_of(v, "$.payload.scheduled_event.name").alias("meeting_name"),
        parse_instant(J.text_of(v, "$.payload.scheduled_event.start_time")).alias("meeting_start_time"),
        parse_instant(J.text_of(v, "$.payload.scheduled_event.end_time")).alias("meeting_end_time"),
        J.text_of(v, f"{host}.user_email").alias("employee_email"),
        J.text_of(v, f"{host}.user_name").alias("employee_name"),
        J.text_of(v, "$.payload.timezone").alias("timezone"),
        J.text_of(v, "$.payload.status").alias("status"),
        F.try_variant_get(v, "$.payload.rescheduled", "boolean").alias("rescheduled"),
        F.col("source_file"),
        *carry,
    )


def latest_states(rows: DataFrame) -> DataFrame:
    """Each booking's row from the file landed last, the greater ``source_file`` deciding ties.

    ``rows`` has booking_id, landed_at and source_file among its columns. Rows without a booking id
    are left out. The greatest row is a grouped maximum, so a booking that landed often is
    reduced before the shuffle.
    """
    rest = [c for c in rows.columns if c not in ("booking_id", "landed_at", "source_file")]
    latest = rows.filter("booking_id is not null").groupBy("booking_id").agg(
        F.max(F.struct("landed_at", "source_file", *rest)).alias("latest"))
    return latest.select("booking_id", "latest.*")
