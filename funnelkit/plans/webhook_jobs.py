"""Webhook ingestion and lead enrichment jobs over a folder of landed tables.

Signing keys are arguments; the defaults are the keys of the captured test traffic
described with the tables, not production secrets.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelkit.operators import bookings as B
from funnelkit.operators import deliveries as DL
from funnelkit.operators import leads as L
from funnelkit.operators.lead_history import status_events, status_history
from funnelkit.operators.bookings import claimed_channel
from funnelkit.plans import marts as M
from funnelkit.session import new_work_dir
from funnelkit.sources import landing
from funnelkit.sources.drift import read_drifting_parquet
from funnelkit.sources.sinks import replace_if_not_empty
from funnelkit.tables import read_table

log = logging.getLogger(__name__)

# Signing keys of the captured test deliveries: the CRM key is hex text, the booking key UTF-8 text.
TEST_CRM_KEY_HEX = "7e1c0a9b44d25f8836ab01fe9c3d7a62b5e04f1d8c29a7360e5bd4c1f2a98e07"
TEST_BOOKING_KEY = "whsec-test-4Qm9Zt2Lr8Vx"

# Release time used for the batch enrichment run.
DEFAULT_AS_OF = "2026-02-28T23:50:00+00:00"


def crm_key(hex_text: str = TEST_CRM_KEY_HEX) -> bytes:
    """CRM signing key bytes from its hex text."""
    return bytes.fromhex(hex_text)


def booking_key(text: str = TEST_BOOKING_KEY) -> bytes:
    """Booking signing key bytes from its UTF-8 text."""
    return text.encode("utf-8")


def _deliveries(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "deliveries")


@dataclass(frozen=True)
class Signing:
    """How requests are verified: the two keys, and whether signatures are checked at all."""

    crm: bytes = crm_key()
    booking: bytes = booking_key()
    check: bool = True


def triaged(deliveries: DataFrame, signing: Signing = Signing()) -> DataFrame:
    return DL.triage(deliveries, signing.crm, signing.booking, check_signatures=signing.check)


def decode_deliveries_job(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded body and signature headers of every captured request."""
    return DL.decode_deliveries(_deliveries(spark, tables))


def crm_signature_audit_job(spark: SparkSession, tables: str) -> DataFrame:
    """Is each CRM request signed with the CRM key?"""
    return DL.crm_signature_audit(_deliveries(spark, tables), crm_key())


def booking_signature_audit_job(spark: SparkSession, tables: str) -> DataFrame:
    """Is each booking request signed with the booking key?"""
    return DL.booking_signature_audit(_deliveries(spark, tables), booking_key())


def lead_id_extract_job(spark: SparkSession, tables: str) -> DataFrame:
    """The lead each CRM event is about."""
    return DL.lead_id_extract(_deliveries(spark, tables))


def invitee_id_extract_job(spark: SparkSession, tables: str) -> DataFrame:
    """The invitee id each booking event lands under."""
    return DL.invitee_id_extract(_deliveries(spark, tables))


def ingest_channel_hint_job(spark: SparkSession, tables: str) -> DataFrame:
    """The paid channel each booking event claims at ingestion."""
    return DL.ingest_channel_hint(_deliveries(spark, tables))


def delivery_triage_job(spark: SparkSession, tables: str) -> DataFrame:
    """Outcome, status code, entity id and raw key of every captured request."""
    return DL.triage_report(triaged(_deliveries(spark, tables)))


def land_deliveries(spark: SparkSession, deliveries: DataFrame, root: str, endpoint: str | None = None,
                    signing: Signing = Signing()) -> DataFrame:
    """Triage requests once, keep every outcome, append accepted bodies to the landing log.

    Writes ``{root}/triage`` (with the channel each booking event claims) and appends to
    ``{root}/landing`` (partitioned by landing day). Returns the log's writes, none if no
    request was ever accepted.
    """
    if endpoint is not None:
        deliveries = deliveries.filter(F.col("endpoint") == endpoint)
    t = triaged(deliveries, signing)
    hint = F.when(F.col("endpoint") == DL.BOOKING, claimed_channel(F.col("v")))
    t.withColumn("channel_hint", hint).drop("v").write.mode("overwrite").parquet(f"{root}/triage")
    landing.append_writes(DL.accepted_writes(spark.read.parquet(f"{root}/triage")), f"{root}/landing")
    return spark.read.schema(landing.LANDING_SCHEMA).parquet(f"{root}/landing")


def booking_webhook_ingest_job(spark: SparkSession, tables: str) -> DataFrame:
    """Land accepted booking request bodies unmodified under their raw keys."""
    root = new_work_dir(spark, "booking-ingest")
    logged = land_deliveries(spark, _deliveries(spark, tables), root, endpoint=DL.BOOKING)
    landing.current_view(logged).write.mode("overwrite").parquet(f"{root}/current")
    return logged.select("raw_key", "delivery_id", "received_at", "body")


def crm_webhook_ingest_job(spark: SparkSession, tables: str) -> DataFrame:
    """Land accepted CRM lead events and schedule each one's enrichment 600 s after receipt."""
    root = new_work_dir(spark, "crm-ingest")
    land_deliveries(spark, _deliveries(spark, tables), root, endpoint=DL.CRM)
    messages = DL.crm_messages(spark.read.parquet(f"{root}/triage"))
    messages.write.mode("overwrite").parquet(f"{root}/messages")
    return spark.read.parquet(f"{root}/messages").select(
        "delivery_id", "lead_id", "raw_key", "ingestion_date", "received_at", "due_at", "body")


def raw_landing_current_view_job(spark: SparkSession, tables: str) -> DataFrame:
    """The last accepted write to each raw key, with its number of writes."""
    return landing.current_view(DL.accepted_writes(triaged(_deliveries(spark, tables))))


def webhook_to_daily_bookings_job(spark: SparkSession, tables: str) -> DataFrame:
    """From captured booking requests to calls booked per day and source, through the raw area."""
    root = new_work_dir(spark, "webhook-bookings")
    logged = land_deliveries(spark, _deliveries(spark, tables), root, endpoint=DL.BOOKING)
    current = landing.current_view(logged)
    docs = current.select(F.col("raw_key").alias("source_file"), "body")
    bookings = B.flatten_bookings(docs, read_table(spark, tables, "channel_map"))
    bookings = replace_if_not_empty(bookings, f"{root}/processed/bookings")
    daily = M.daily_calls_booked_by_source(bookings)
    daily.write.mode("overwrite").parquet(f"{root}/marts/daily_calls_booked_by_source")
    return spark.read.parquet(f"{root}/marts/daily_calls_booked_by_source")


# Leads -------------------------------------------------------------------------------


def _crm_only(deliveries: DataFrame) -> DataFrame:
    """CRM requests only; the filter reaches the scan and booking requests are never decoded."""
    return deliveries.filter(F.col("endpoint") == DL.CRM)


def _messages(deliveries: DataFrame) -> DataFrame:
    return DL.crm_messages(triaged(_crm_only(deliveries)))


def land_crm(spark: SparkSession, deliveries: DataFrame, root: str, signing: Signing = Signing()) -> tuple[DataFrame, DataFrame]:
    """Triage CRM requests once and write the accepted ones to ``{root}/crm_accepted``.

    Returns the delayed messages and the raw-area writes, both projections of that
    written table, so later steps read narrow columns from Parquet instead of
    decoding and verifying requests again.
    """
    crm = triaged(_crm_only(deliveries), signing).filter(F.col("outcome") == DL.ACCEPTED).drop("v")
    crm.write.mode("overwrite").parquet(f"{root}/crm_accepted")
    accepted = spark.read.parquet(f"{root}/crm_accepted")
    return DL.crm_messages(accepted).drop("body"), DL.accepted_writes(accepted, DL.CRM)


def delayed_lead_release_job(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each accepted lead message with its due time and whether it is released at ``as_of``."""
    return L.delayed_lead_release(_messages(_deliveries(spark, tables)), as_of)


def message_payload_join_job(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each released lead message with the raw event its key held at release time."""
    messages, writes = land_crm(spark, _deliveries(spark, tables), new_work_dir(spark, "payload"))
    return L.message_payload_join(L.released(messages, as_of), writes)


def unprocessed_leads_job(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Released lead messages whose lead is not stored yet."""
    msgs = L.released(_messages(_deliveries(spark, tables)), as_of)
    return L.unprocessed_leads(msgs, read_table(spark, tables, "stored_leads"))


def lead_owner_lookup_job(spark: SparkSession, tables: str) -> DataFrame:
    """Owner, email and funnel of every lead that reached the CRM webhook."""
    return L.lead_owner_lookup(_messages(_deliveries(spark, tables)), read_table(spark, tables, "owner_records"))


def run_lead_enrichment(spark: SparkSession, deliveries: DataFrame, owner_records: DataFrame,
                        lead_table: str, outbox: str, pending: str, as_of: datetime | str,
                        alerts_enabled: bool = True, signing: Signing = Signing()) -> tuple[DataFrame, DataFrame]:
    """One enrichment run: append new leads (insert only) and their alerts, keep pending messages.

    The lead table and outbox are folders of ``run=...`` parts. A run compares against
    the other runs' parts only and overwrites its own part, so rerunning with the same
    ``as_of`` rebuilds identical rows and adds no lead or alert. Parts written by other
    tools may differ in column types; they are read as one table. Returns this run's new
    leads and alerts as written.
    """
    run = "run=" + L.processed_at_text(as_of).replace(":", "").replace("+", "p")
    existing = read_drifting_parquet(spark, lead_table).filter(F.col("run") != run[4:]).select("lead_id")
    messages, writes = land_crm(spark, deliveries, f"{pending}/_landed/{run}", signing)
    new_leads = L.enrich_new_leads(messages, writes, existing, owner_records, as_of)
    new_leads.write.mode("overwrite").parquet(f"{lead_table}/{run}")
    L.delayed_lead_release(messages, as_of).filter(~F.col("released")).drop("released") \
        .write.mode("overwrite").parquet(f"{pending}/{run}")
    written = spark.read.parquet(f"{lead_table}/{run}")
    L.lead_alert_outbox(written, alerts_enabled).write.mode("overwrite").parquet(f"{outbox}/{run}")
    return written, spark.read.parquet(f"{outbox}/{run}")


def lead_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All parts of the lead table under ``root`` as one table of text columns, registered as ``name``.

    Runs and tools store a column that is null in their part with some other type, or leave it out.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in L.LEAD_COLUMNS])
    return read_drifting_parquet(spark, root, name, schema)


def seed_lead_table(stored_leads: DataFrame, lead_table: str) -> None:
    """Start a lead table from already stored leads, as its first part."""
    stored_leads.select(*L.LEAD_COLUMNS).write.mode("overwrite").parquet(f"{lead_table}/run=seed")


def _enrichment(spark: SparkSession, tables: str, as_of: str) -> tuple[DataFrame, DataFrame]:
    root = new_work_dir(spark, "leads")
    seed_lead_table(read_table(spark, tables, "stored_leads"), f"{root}/leads")
    return run_lead_enrichment(spark, _deliveries(spark, tables), read_table(spark, tables, "owner_records"),
                               f"{root}/leads", f"{root}/outbox", f"{root}/pending", as_of)


def lead_enrichment_run_job(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Enrich each new CRM lead once and queue its alert."""
    return _enrichment(spark, tables, as_of)[0]


def lead_alert_outbox_job(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The chat alert composed for each newly stored lead."""
    return _enrichment(spark, tables, as_of)[1]


def lead_status_history_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every status that each lead went through, with the time it held."""
    return status_history(status_events(triaged(_crm_only(_deliveries(spark, tables)))))


def dead_letter_routing_job(spark: SparkSession, tables: str) -> DataFrame:
    """Done, retry or dead status of each delayed lead message."""
    return L.dead_letter_routing(read_table(spark, tables, "message_attempts"))


def lead_owner_missing_rate_job(spark: SparkSession, tables: str) -> DataFrame:
    """Share of stored leads without owner and without email."""
    return L.lead_owner_missing_rate(read_table(spark, tables, "stored_leads"))


def backfill_lead_owners(leads: DataFrame, owner_records: DataFrame, lead_table: str) -> DataFrame:
    """Look up missing owners again and replace the table at ``lead_table``; returns the leads with ``filled``.

    The old version stays until the new one is complete, so ``leads`` may be read from it.
    """
    spark, staged = leads.sparkSession, new_work_dir(leads.sparkSession, "owner-backfill")
    L.fill_missing_owners(leads, owner_records).write.parquet(staged)
    result = spark.read.parquet(staged)
    replace_if_not_empty(result.drop("filled"), lead_table)
    return result


def lead_owner_backfill_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stored leads after a second look-up of missing owners, emails and funnels."""
    table = new_work_dir(spark, "leads") + "/stored_leads"
    return backfill_lead_owners(read_table(spark, tables, "stored_leads"), read_table(spark, tables, "owner_records"), table)
