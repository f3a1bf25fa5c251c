"""CRM lead enrichment: delayed release, payload lookup, once-only enrichment and alerts.

Each accepted CRM delivery becomes a message due ten minutes after receipt, giving the
CRM time to assign an owner. A released message reads the raw key's content as of its
due time, leads already stored are skipped, and each new lead is enriched once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions import json as J
from funnelkit.functions.text import none_text
from funnelkit.functions.times import as_utc, timestamp_literal

LEAD_COLUMNS = ["lead_id", "display_name", "status_label", "date_created", "lead_owner", "lead_email",
                "funnel", "processed_at"]

DEAD_AFTER_FAILURES = 3
DEAD_LETTER_RETENTION_DAYS = 14


def processed_at_text(as_of: datetime | str) -> str:
    """``as_of`` as ISO-8601 text with an explicit UTC offset, as stored in the lead table."""
    return as_utc(as_of).isoformat()


def delayed_lead_release(messages: DataFrame, as_of: datetime | str) -> DataFrame:
    """(delivery_id, lead_id, raw_key, due_at, released): released once due_at <= as_of."""
    return messages.select(
        "delivery_id", "lead_id", "raw_key", "due_at",
        (F.col("due_at") <= timestamp_literal(as_of)).alias("released"),
    )


def released(messages: DataFrame, as_of: datetime | str) -> DataFrame:
    """Messages due at or before ``as_of``."""
    return messages.filter(F.col("due_at") <= timestamp_literal(as_of))


def latest_write_as_of(messages: DataFrame, writes: DataFrame) -> DataFrame:
    """(delivery_id, payload_delivery_id): per message, the write to its raw key with the greatest
    (received_at, delivery_id) among writes received at or before the message's due time.

    An as-of join without pairing messages and writes: writes and messages are ordered
    together inside (raw_key, second) groups, and the latest write of earlier seconds is
    carried over from a per-second aggregate. A key written many times is thereby split
    into one small group per second, and the carry window holds at most one row per
    second per key.
    """
    w = writes.select(
        "raw_key", F.col("received_at").alias("_t"), F.col("delivery_id").alias("_id"),
        F.unix_seconds(F.col("received_at")).alias("_sec"),
    )
    m = messages.select(
        "raw_key", F.col("due_at").alias("_t"), F.col("delivery_id").alias("_id"),
        F.unix_seconds(F.col("due_at")).alias("_sec"),
    )
    write_key = F.struct(F.col("_t").alias("received_at"), F.col("_id").alias("delivery_id"))
    rows = w.select("raw_key", "_sec", "_t", F.lit(0).alias("_kind"), "_id", write_key.alias("_w")).unionByName(
        m.select("raw_key", "_sec", "_t", F.lit(1).alias("_kind"), "_id", F.lit(None).cast(write_key_type()).alias("_w"))
    )
    within_w = (
        Window.partitionBy("raw_key", "_sec").orderBy("_t", "_kind", "_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within = rows.withColumn("_within", F.max("_w").over(within_w)).filter(F.col("_kind") == 1)

    per_second = w.groupBy("raw_key", "_sec").agg(F.max(write_key).alias("_last"))
    message_seconds = m.select("raw_key", "_sec").distinct()
    marks = message_seconds.select("raw_key", "_sec", F.lit(0).alias("_kind"),
                                   F.lit(None).cast(write_key_type()).alias("_last")).unionByName(
        per_second.select("raw_key", "_sec", F.lit(1).alias("_kind"), "_last"))
    carry_w = (
        Window.partitionBy("raw_key").orderBy("_sec", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carry = marks.withColumn("_carry", F.max("_last").over(carry_w)).filter(F.col("_kind") == 0) \
        .select("raw_key", "_sec", "_carry")

    joined = within.join(carry, ["raw_key", "_sec"], "left")
    best = F.greatest(F.col("_within"), F.col("_carry"))
    return joined.select(F.col("_id").alias("delivery_id"), best["delivery_id"].alias("payload_delivery_id"))


def write_key_type() -> str:
    return "struct<received_at:timestamp,delivery_id:bigint>"


def message_payload_join(released_messages: DataFrame, writes: DataFrame) -> DataFrame:
    """(delivery_id, lead_id, payload_delivery_id, payload_body, payload_is_lead) per released message."""
    chosen = latest_write_as_of(released_messages, writes)
    bodies = writes.select(F.col("delivery_id").alias("payload_delivery_id"), F.col("body").alias("payload_body"))
    out = released_messages.select("delivery_id", "lead_id").join(chosen, "delivery_id", "left") \
        .join(bodies, "payload_delivery_id", "left")
    v = J.parse(F.col("payload_body"))
    return out.select(
        "delivery_id", "lead_id", "payload_delivery_id", "payload_body",
        F.coalesce(J.text_of(v, "$.event.object_type") == F.lit("lead"), F.lit(False)).alias("payload_is_lead"),
    )


def unprocessed_leads(released_messages: DataFrame, stored_leads: DataFrame) -> DataFrame:
    """Released messages whose lead is not stored yet: (delivery_id, lead_id, due_at)."""
    stored = stored_leads.select("lead_id")
    return released_messages.join(stored, "lead_id", "left_anti").select("delivery_id", "lead_id", "due_at")


def parse_owner_records(owner_records: DataFrame) -> DataFrame:
    """(lead_id, lead_owner, lead_email, funnel, found) from readable owner records."""
    v = J.parse(F.col("body"))
    parsed = owner_records.select("lead_id", "body", v.alias("v"))
    readable = parsed.filter(J.is_object_text(F.col("body"), F.col("v")))
    return readable.select(
        "lead_id",
        J.text_of(F.col("v"), "$.lead_owner").alias("lead_owner"),
        J.text_of(F.col("v"), "$.lead_email").alias("lead_email"),
        J.text_of(F.col("v"), "$.funnel").alias("funnel"),
        F.lit(True).alias("found"),
    )


def fill_missing_owners(leads: DataFrame, owner_records: DataFrame) -> DataFrame:
    """``leads`` with null or empty owner, email and funnel taken from the owner records, and ``filled``.

    Only non-empty JSON strings of readable records are taken, unchanged; a stored value is never
    replaced. ``filled`` tells whether the record gave any of the three.
    """
    fields = ["lead_owner", "lead_email", "funnel"]
    parsed = J.with_parsed(owner_records, "body").filter(J.is_object_text(F.col("body"), F.col("v")))
    records = parsed.select("lead_id", *[J.non_empty(J.string_of(F.col("v"), f"$.{c}")).alias(f"_{c}") for c in fields])
    joined = leads.join(records, "lead_id", "left")
    takes = {c: J.non_empty(F.col(c)).isNull() & F.col(f"_{c}").isNotNull() for c in fields}
    values = [F.when(takes[c], F.col(f"_{c}")).otherwise(F.col(c)).alias(c) if c in takes else F.col(c) for c in leads.columns]
    return joined.select(*values, (takes["lead_owner"] | takes["lead_email"] | takes["funnel"]).alias("filled"))


def lead_owner_lookup(messages: DataFrame, owner_records: DataFrame) -> DataFrame:
    """(lead_id, lead_owner, lead_email, funnel, found) for every distinct lead among messages."""
    leads = messages.select("lead_id").distinct()
    owners = parse_owner_records(owner_records)
    joined = leads.join(owners, "lead_id", "left")
    return joined.select("lead_id", "lead_owner", "lead_email", "funnel",
                         F.coalesce(F.col("found"), F.lit(False)).alias("found"))


def first_message_per_lead(messages: DataFrame) -> DataFrame:
    """Each lead's first message by (due_at, delivery_id), found with a map-side ``min`` aggregate."""
    first = messages.groupBy("lead_id").agg(F.min(F.struct("due_at", "delivery_id")).alias("_f"))
    return first.select("lead_id", F.col("_f.due_at").alias("due_at"), F.col("_f.delivery_id").alias("delivery_id"))


def payload_fields(v: Column) -> list[Column]:
    """Name, status and creation time from an event's parsed body ``v``, null unless it is about a lead object."""
    is_lead = J.text_of(v, "$.event.object_type") == "lead"
    return [F.when(is_lead, J.text_of(v, f"$.event.data.{c}")).alias(c) for c in ("display_name", "status_label", "date_created")]


def enrich_new_leads(messages: DataFrame, writes: DataFrame, existing_leads: DataFrame,
                     owner_records: DataFrame, as_of: datetime | str) -> DataFrame:
    """The new leads of a run: released, not stored yet, first message per lead, payload and owner.

    Name, status and creation time come from the payload only when it is a lead object;
    owner, email and funnel come from the owner lookup; ``processed_at`` is ``as_of``.
    """
    due = released(messages, as_of)
    fresh = unprocessed_leads(due.select("delivery_id", "lead_id", "due_at", "raw_key"), existing_leads)
    first = first_message_per_lead(fresh)
    first = first.join(due.select("delivery_id", "raw_key"), "delivery_id")
    payload = message_payload_join(first.select("delivery_id", "lead_id", "raw_key", "due_at"), writes)
    fields = payload.select("lead_id", *payload_fields(J.parse(F.col("payload_body"))))
    owners = parse_owner_records(owner_records).drop("found")
    out = fields.join(owners, "lead_id", "left")
    return out.select(*LEAD_COLUMNS[:-1], F.lit(processed_at_text(as_of)).alias("processed_at"))


def lead_alert_outbox(new_leads: DataFrame, alerts_enabled: bool = True) -> DataFrame:
    """(lead_id, text): the eight-line chat alert for each new lead; no rows when alerts are off."""
    def fallback(col: str, default: str):
        return F.coalesce(J.non_empty(F.col(col)), F.lit(default))

    text = F.concat_ws(
        "\n",
        F.lit("*New CRM Lead*"),
        F.concat(F.lit("Name: "), none_text(F.col("display_name"))),
        F.concat(F.lit("Lead ID: "), none_text(F.col("lead_id"))),
        F.concat(F.lit("Created: "), none_text(F.col("date_created"))),
        F.concat(F.lit("Status: "), none_text(F.col("status_label"))),
        F.concat(F.lit("Email: "), fallback("lead_email", "pending")),
        F.concat(F.lit("Owner: "), fallback("lead_owner", "pending (not yet assigned)")),
        F.concat(F.lit("Funnel: "), fallback("funnel", "unknown")),
    )
    out = new_leads.select("lead_id", text.alias("text"))
    return out if alerts_enabled else out.filter(F.lit(False))


def dead_letter_routing(attempts: DataFrame) -> DataFrame:
    """(message_id, attempts, failures, status, dead_at, expires_at) per message.

    Exact repeats count once. A message is dead when its first three attempts (by
    attempted_at) all failed; dead_at is the third attempt's time. The first three are
    found with a row-number limit, which Spark applies before the shuffle as well.
    """
    distinct = attempts.dropDuplicates()
    totals = distinct.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~F.col("succeeded")).alias("failures"),
        F.bool_or(F.col("succeeded")).alias("_any_success"),
    )
    order = Window.partitionBy("message_id").orderBy("attempted_at", "succeeded", "error")
    first = distinct.withColumn("_rn", F.row_number().over(order)).filter(F.col("_rn") <= DEAD_AFTER_FAILURES)
    head = first.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(~F.col("succeeded")).alias("_f"),
        F.max("attempted_at").alias("_third"),
    )
    out = totals.join(head, "message_id")
    dead = (F.col("_n") == DEAD_AFTER_FAILURES) & (F.col("_f") == DEAD_AFTER_FAILURES)
    status = F.when(dead, F.lit("dead")).when(F.col("_any_success"), F.lit("done")).otherwise(F.lit("retry"))
    dead_at = F.when(dead, F.col("_third"))
    return out.select(
        "message_id", F.col("attempts").cast("bigint"), F.col("failures").cast("bigint"),
        status.alias("status"), dead_at.alias("dead_at"),
        (dead_at + F.make_interval(days=F.lit(DEAD_LETTER_RETENTION_DAYS))).alias("expires_at"),
    )


def dead_letters_per_window(dead: DataFrame, minutes: int = 5) -> DataFrame:
    """(window_start, window_end, dead_letters) for epoch-aligned windows holding dead letters."""
    w = F.window(F.col("dead_at"), f"{minutes} minutes")
    counted = dead.filter(F.col("dead_at").isNotNull()).groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("dead_letters"))
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "dead_letters")


def lead_owner_missing_rate(stored_leads: DataFrame) -> DataFrame:
    """One row: leads, leads without owner, without email, and both shares."""
    agg = stored_leads.agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(F.coalesce(F.col("lead_owner"), F.lit("")) == "").alias("without_owner"),
        F.count_if(F.coalesce(F.col("lead_email"), F.lit("")) == "").alias("without_email"),
    )
    n = F.nullif(F.col("leads"), F.lit(0))
    return agg.select(
        F.col("leads").cast("bigint"), F.col("without_owner").cast("bigint"), F.col("without_email").cast("bigint"),
        F.try_divide(F.col("without_owner"), n).cast("double").alias("owner_missing_share"),
        F.try_divide(F.col("without_email"), n).cast("double").alias("email_missing_share"),
    )
