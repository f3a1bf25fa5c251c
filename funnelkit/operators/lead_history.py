"""The statuses that leads went through, from the events the CRM sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions import json as J
from funnelkit.functions.times import parse_instant
from funnelkit.operators.deliveries import ACCEPTED, CRM
from funnelkit.operators.timelines import neighbour
from funnelkit.tables import written


def status_events(triaged: DataFrame) -> DataFrame:
    """(lead_id, at, status_label): accepted lead events that name a status.

    An event without a valid time of its own counts from its receipt. Of several statuses at one
    instant, the greatest stays. An event with neither time is left out.
    """
    v = F.col("v")
    events = triaged.filter((F.col("endpoint") == CRM) & (F.col("outcome") == ACCEPTED)).select(
        F.col("entity_id").alias("lead_id"),
        F.coalesce(parse_instant(J.string_of(v, "$.event.date_created")), "received_at").alias("at"),
        J.string_of(v, "$.event.object_type").alias("kind"), J.string_of(v, "$.event.data.status_label").alias("status_label"))
    return events.filter("kind = 'lead' and status_label is not null and at is not null") \
        .groupBy("lead_id", "at").agg(F.max("status_label").alias("status_label"))


def status_history(events: DataFrame) -> DataFrame:
    """(lead_id, status_label, valid_from, valid_to): each status a lead had, and for how long.

    ``valid_to`` is null for the status that a lead still has.
    """
    seen = neighbour(written(events, "status-events"), "lead_id", "at", "status_label", "previous")
    changes = written(seen.filter("not previous <=> status_label").drop("previous"), "status-changes")
    return neighbour(changes, "lead_id", "at", "at", "valid_to", after=True).select(
        "lead_id", "status_label", F.col("at").alias("valid_from"), "valid_to")
