"""Lead enrichment as a stream over webhook deliveries, exactly once per lead.

Spark's state store holds one small record for each lead, in partitions by lead id: the message
that waits, or the mark that the lead is stored. A timer releases the message when it is due, so
a lead is enriched on time also when no further delivery arrives, and after a restart. Leads
stored before the stream began are its initial state, so no batch reads the lead table.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from funnelkit.operators import deliveries as DL
from funnelkit.operators import leads as L
from funnelkit.streaming.common import read_or_empty, start_catching_up

_PAYLOAD = ["display_name", "status_label", "date_created"]
_HELD = "stored boolean, due_us long, raw_key string, version array<long>, display_name string, status_label string, date_created string"
_RELEASED = "lead_id string, display_name string, status_label string, date_created string, released_ms long"


class LeadHold(StatefulProcessor):
    """Holds a lead's first message until it is due, with the newest content of its raw key up to then.

    Deliveries come in order of receipt. A message that is due already when it is read (after an
    outage, or in a replay) waits ``settle_ms`` longer, so that the rest of the backlog can bring
    later writes to its key.
    """

    def __init__(self, settle_ms: int):
        self.settle_ms = settle_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.lead = handle.getValueState("lead", _HELD)

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.lead.update((True, None, None, None, None, None, None))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        held = self.lead.get() if self.lead.exists() else None
        if held is None or not held[0]:
            before = held
            for row in sorted(rows, key=lambda r: (r.received_us, r.delivery_id)):
                version = [row.received_us, row.delivery_id]
                if held is None:
                    held = (False, row.due_us, row.raw_key, version, *(row[c] for c in _PAYLOAD))
                    now = timerValues.getCurrentProcessingTimeInMs()
                    self.handle.registerTimer(max(-(-row.due_us // 1000), now + self.settle_ms))
                elif row.raw_key == held[2] and row.received_us <= held[1] and version > list(held[3]):
                    held = (*held[:3], version, *(row[c] for c in _PAYLOAD))
            if held is not before:
                self.lead.update(held)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        held = self.lead.get()
        self.lead.update((True, None, None, None, None, None, None))
        yield Row(lead_id=key[0], **dict(zip(_PAYLOAD, held[4:], strict=True)), released_ms=timerValues.getCurrentProcessingTimeInMs())


def released_leads(deliveries: DataFrame, stored_leads: DataFrame, crm_key: bytes, booking_key: bytes,
                   delay_seconds: int = DL.DELAY_SECONDS, settle_seconds: float = 60) -> DataFrame:
    """A stream of new leads, each once, ``delay_seconds`` after the receipt of its first accepted event."""
    triaged = DL.triage(deliveries.filter(F.col("endpoint") == DL.CRM), crm_key, booking_key)
    messages = triaged.filter(F.col("outcome") == DL.ACCEPTED).select(
        F.col("entity_id").alias("lead_id"), "raw_key", "delivery_id", F.unix_micros("received_at").alias("received_us"),
        (F.unix_micros("received_at") + delay_seconds * 1_000_000).alias("due_us"), *L.payload_fields(F.col("v")))
    # After a restart Spark starts no batch, and so no timer, before some source has news; this one always has, and gives no rows.
    clock = deliveries.sparkSession.readStream.format("rate").load().filter("value < 0")
    messages = messages.union(clock.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in messages.schema]))
    known = stored_leads.select("lead_id").filter("lead_id is not null").distinct()
    return messages.groupBy("lead_id").transformWithState(
        LeadHold(round(settle_seconds * 1000)), _RELEASED, "append", "processingTime", known.groupBy("lead_id"))


def _lead_writer(new_leads: DataFrame, root: str, owner_records: DataFrame) -> DataStreamWriter:
    def store(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if batch.isEmpty():
                return
            processed = F.date_format(F.timestamp_millis("released_ms"), "yyyy-MM-dd'T'HH:mm:ss.SSSxxx")
            owners = L.parse_owner_records(owner_records).drop("found")
            leads = batch.withColumn("processed_at", processed).join(owners, "lead_id", "left").select(*L.LEAD_COLUMNS)
            leads.write.mode("overwrite").parquet(f"{root}/leads/part={batch_id}")
            written = batch.sparkSession.read.schema(leads.schema).parquet(f"{root}/leads/part={batch_id}")
            L.lead_alert_outbox(written).write.mode("overwrite").parquet(f"{root}/outbox/part={batch_id}")
        finally:
            batch.unpersist()

    return new_leads.writeStream.foreachBatch(store).option("checkpointLocation", f"{root}/_checkpoint")


def enrich_stream(new_leads: DataFrame, root: str, owner_records: DataFrame, interval: str = "10 seconds") -> StreamingQuery:
    """Start storing the leads that ``released_leads`` gives, with owner and alert; runs until it is stopped.

    Each batch writes ``root/leads/part=<batch>`` and ``root/outbox/part=<batch>``, so a batch that is
    repeated after a failure writes the same rows again. Progress and waiting messages are kept
    in ``root/_checkpoint``.
    """
    return _lead_writer(new_leads, root, owner_records).trigger(processingTime=interval).start()


def read_available(new_leads: DataFrame, root: str, owner_records: DataFrame) -> None:
    """Take in the deliveries that have arrived, then stop; what isn't due by then waits for the next run."""
    query = start_catching_up(_lead_writer(new_leads, root, owner_records), new_leads.sparkSession)
    query.awaitTermination()


def wait_for_batch_after(query: StreamingQuery, seconds: float) -> None:
    """Wait until a batch without input has begun and ended ``seconds`` or more after the last input, or the query fails."""
    last_input = None
    while query.isActive:
        for progress in query.recentProgress:
            began = datetime.fromisoformat(progress["timestamp"].replace("Z", "+00:00")).timestamp()
            if last_input is None or any(s["numInputRows"] for s in progress["sources"] if not s["description"].startswith("Rate")):
                last_input = began
            elif began >= last_input + seconds:
                return
        time.sleep(0.2)
    if query.exception() is not None:
        raise query.exception()


def _text_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return read_or_empty(spark, path, T.StructType([T.StructField(c, T.StringType()) for c in columns]))


def enriched_leads(spark: SparkSession, root: str) -> DataFrame:
    """All leads the stream has stored, one row per lead; none before the first is due."""
    return _text_table(spark, f"{root}/leads", L.LEAD_COLUMNS)


def alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts the stream has queued."""
    return _text_table(spark, f"{root}/outbox", ["lead_id", "text"])
