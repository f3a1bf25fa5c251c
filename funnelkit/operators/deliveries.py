"""Captured webhook deliveries: decoding, signature audit, id extraction and triage.

Every step is a column expression over the delivery table, so a batch of captured
requests (or a stream of them) is triaged without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions import json as J
from funnelkit.functions.crypto import hmac_sha256_hex
from funnelkit.functions.headers import decoded_body, header_value
from funnelkit.functions.urls import last_segment_after_slash
from funnelkit.operators.bookings import claimed_channel

CRM = "crm"
BOOKING = "booking"

# Signature header names the two webhook senders put on their requests.
CRM_TIMESTAMP_HEADER = "close-sig-timestamp"
CRM_HASH_HEADER = "close-sig-hash"
BOOKING_SIGNATURE_HEADER = "calendly-webhook-signature"

ACCEPTED = "accepted"
IGNORED = "ignored"
INVALID_PAYLOAD = "invalid_payload"
REJECTED_SIGNATURE = "rejected_signature"

DELAY_SECONDS = 600


def decode_deliveries(deliveries: DataFrame) -> DataFrame:
    """(delivery_id, endpoint, body_text, decode_ok, crm_timestamp, crm_hash, booking_signature)."""
    body = decoded_body(F.col("body"), F.col("is_base64"))
    return deliveries.select(
        "delivery_id", "endpoint",
        body.alias("body_text"),
        body.isNotNull().alias("decode_ok"),
        header_value(F.col("headers"), CRM_TIMESTAMP_HEADER).alias("crm_timestamp"),
        header_value(F.col("headers"), CRM_HASH_HEADER).alias("crm_hash"),
        header_value(F.col("headers"), BOOKING_SIGNATURE_HEADER).alias("booking_signature"),
    )


def crm_signature_valid(body_text: Column, timestamp: Column, provided: Column, key: bytes) -> Column:
    """Hex HMAC-SHA256 of timestamp + body under ``key`` equals the provided hash; never null."""
    filled = (F.length(body_text) > 0) & (F.length(timestamp) > 0) & (F.length(provided) > 0)
    ok = filled & (hmac_sha256_hex(key, F.concat(timestamp, body_text)) == provided)
    return F.coalesce(ok, F.lit(False))


def _signature_field(parts: Column, name: str) -> Column:
    """Value of the last ``name=value`` part (a repeated name keeps its last value)."""
    named = F.filter(parts, lambda p: F.substring_index(p, "=", 1) == F.lit(name))
    last = F.try_element_at(named, F.lit(-1))
    return F.when(F.size(named) > 0, F.regexp_extract(last, r"(?s)^[^=]*=(.*)$", 1))


def booking_signature_valid(body_text: Column, header: Column, key: bytes) -> Column:
    """``t=..,v1=..`` header signs ``t + '.' + body`` under ``key``; malformed headers give false."""
    parts = F.split(header, ",", -1)
    well_formed = F.forall(parts, lambda p: F.instr(p, "=") > 0)
    t = _signature_field(parts, "t")
    v1 = _signature_field(parts, "v1")
    filled = (F.length(body_text) > 0) & (F.length(header) > 0)
    ok = filled & well_formed & t.isNotNull() & v1.isNotNull() & (
        hmac_sha256_hex(key, F.concat(t, F.lit("."), body_text)) == v1
    )
    return F.coalesce(ok, F.lit(False))


def _decoded(deliveries: DataFrame) -> DataFrame:
    return deliveries.select(
        "delivery_id", "endpoint", "received_at",
        decoded_body(F.col("body"), F.col("is_base64")).alias("body_text"),
        header_value(F.col("headers"), CRM_TIMESTAMP_HEADER).alias("crm_timestamp"),
        header_value(F.col("headers"), CRM_HASH_HEADER).alias("crm_hash"),
        header_value(F.col("headers"), BOOKING_SIGNATURE_HEADER).alias("booking_signature"),
    )


def crm_signature_audit(deliveries: DataFrame, key: bytes) -> DataFrame:
    """(delivery_id, signature_valid) for CRM deliveries."""
    d = _decoded(deliveries.filter(F.col("endpoint") == CRM))
    return d.select("delivery_id", crm_signature_valid(F.col("body_text"), F.col("crm_timestamp"), F.col("crm_hash"), key).alias("signature_valid"))


def booking_signature_audit(deliveries: DataFrame, key: bytes) -> DataFrame:
    """(delivery_id, signature_valid) for booking deliveries."""
    d = _decoded(deliveries.filter(F.col("endpoint") == BOOKING))
    return d.select("delivery_id", booking_signature_valid(F.col("body_text"), F.col("booking_signature"), key).alias("signature_valid"))


def lead_id_of(v: Column) -> Column:
    """event.lead_id when a non-empty string; else event.data.id when the object type is 'lead'."""
    direct = J.non_empty(J.string_of(v, "$.event.lead_id"))
    is_lead = J.text_of(v, "$.event.object_type") == F.lit("lead")
    return F.coalesce(direct, F.when(is_lead, J.text_of(v, "$.event.data.id")))


def invitee_id_of(v: Column) -> Column:
    """payload.id when a non-empty string; else the last path part of a non-empty payload.uri."""
    direct = J.non_empty(J.string_of(v, "$.payload.id"))
    uri = J.non_empty(J.text_of(v, "$.payload.uri"))
    return F.coalesce(direct, F.when(uri.isNotNull(), last_segment_after_slash(uri)))


def _parsed_objects(deliveries: DataFrame, endpoint: str) -> DataFrame:
    d = J.with_parsed(_decoded(deliveries.filter(F.col("endpoint") == endpoint)), "body_text")
    return d.filter(J.is_object_text(F.col("body_text"), F.col("v")))


def lead_id_extract(deliveries: DataFrame) -> DataFrame:
    """(delivery_id, lead_id, object_type, action) for CRM deliveries whose body is a JSON object."""
    d = _parsed_objects(deliveries, CRM)
    v = F.col("v")
    return d.select(
        "delivery_id", lead_id_of(v).alias("lead_id"),
        J.text_of(v, "$.event.object_type").alias("object_type"),
        J.text_of(v, "$.event.action").alias("action"),
    )


def invitee_id_extract(deliveries: DataFrame) -> DataFrame:
    """(delivery_id, invitee_id) for booking deliveries whose body is a JSON object."""
    d = _parsed_objects(deliveries, BOOKING)
    return d.select("delivery_id", invitee_id_of(F.col("v")).alias("invitee_id"))


def ingest_channel_hint(deliveries: DataFrame) -> DataFrame:
    """(delivery_id, channel_hint): the channel a booking event claims, without the event-type map."""
    d = _parsed_objects(deliveries, BOOKING)
    return d.select("delivery_id", claimed_channel(F.col("v")).alias("channel_hint"))


def triage(deliveries: DataFrame, crm_key: bytes, booking_key: bytes, check_signatures: bool = True) -> DataFrame:
    """Every delivery with its outcome, status code, entity id, raw key and decoded body.

    First match wins: undecodable -> invalid_payload (400); bad signature while checking
    -> rejected_signature (401); not a JSON object -> invalid_payload (400); no id ->
    ignored (200); else accepted (200). Raw keys use the UTC day of receipt.
    """
    d = J.with_parsed(_decoded(deliveries), "body_text")
    endpoint = F.col("endpoint")
    body = F.col("body_text")
    signed = (
        F.when(endpoint == CRM, crm_signature_valid(body, F.col("crm_timestamp"), F.col("crm_hash"), crm_key))
        .when(endpoint == BOOKING, booking_signature_valid(body, F.col("booking_signature"), booking_key))
        .otherwise(F.lit(False))
    )
    is_object = J.is_object_text(body, F.col("v"))
    entity = J.non_empty(
        F.when(endpoint == CRM, lead_id_of(F.col("v"))).when(endpoint == BOOKING, invitee_id_of(F.col("v")))
    )
    outcome = (
        F.when(body.isNull(), F.lit(INVALID_PAYLOAD))
        .when(F.lit(check_signatures) & ~signed, F.lit(REJECTED_SIGNATURE))
        .when(~is_object, F.lit(INVALID_PAYLOAD))
        .when(entity.isNull(), F.lit(IGNORED))
        .otherwise(F.lit(ACCEPTED))
    )
    day = F.date_format(F.col("received_at"), "yyyy-MM-dd")
    raw_key = (
        F.when(endpoint == CRM, F.concat(F.lit("raw/crm_events/dt="), day, F.lit("/crm_event_"), entity, F.lit(".json")))
        .otherwise(F.concat(F.lit("raw/booking_events/dt="), day, F.lit("/invitee_"), entity, F.lit(".json")))
    )
    code = (
        F.when(F.col("outcome") == INVALID_PAYLOAD, F.lit(400))
        .when(F.col("outcome") == REJECTED_SIGNATURE, F.lit(401))
        .otherwise(F.lit(200))
    )
    staged = d.withColumn("outcome", outcome).withColumn("_entity", entity).withColumn("_raw_key", raw_key)
    accepted = F.col("outcome") == ACCEPTED
    return staged.select(
        "delivery_id", "endpoint", "outcome", code.cast("int").alias("status_code"),
        F.when(accepted, F.col("_entity")).alias("entity_id"),
        F.when(accepted, F.col("_raw_key")).alias("raw_key"),
        "received_at", "body_text", "v",
    )


def triage_report(triaged: DataFrame) -> DataFrame:
    """The public triage columns."""
    return triaged.select("delivery_id", "endpoint", "outcome", "status_code", "entity_id", "raw_key")


def accepted_writes(triaged: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Accepted deliveries as raw-area writes: (raw_key, endpoint, delivery_id, received_at, body)."""
    acc = triaged.filter(F.col("outcome") == ACCEPTED)
    if endpoint is not None:
        acc = acc.filter(F.col("endpoint") == endpoint)
    return acc.select("raw_key", "endpoint", "delivery_id", "received_at", F.col("body_text").alias("body"))


def crm_messages(triaged: DataFrame, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """One delayed enrichment message per accepted CRM delivery, due ``delay_seconds`` after receipt."""
    acc = triaged.filter((F.col("outcome") == ACCEPTED) & (F.col("endpoint") == CRM))
    return acc.select(
        "delivery_id", F.col("entity_id").alias("lead_id"), "raw_key",
        F.to_date(F.col("received_at")).alias("ingestion_date"),
        "received_at",
        (F.col("received_at") + F.make_interval(secs=F.lit(delay_seconds))).alias("due_at"),
        F.col("body_text").alias("body"),
    )
