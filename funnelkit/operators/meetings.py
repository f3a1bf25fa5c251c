"""Booked meetings and the times at which they clash for their hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions import json as J
from funnelkit.functions.times import parse_instant
from funnelkit.functions.urls import url_id
from funnelkit.operators.bookings import latest_states, parse_booking_documents
from funnelkit.operators.timelines import running_total
from funnelkit.tables import written


def host_meetings(docs: DataFrame) -> DataFrame:
    """(meeting, employee_email, starts, ends): each host of each meeting that stands.

    A booking counts in its latest state and not at all once canceled. Bookings of the same event
    and time are one meeting. All members of an event that have an address are its hosts. Meetings
    without a start, or without an end behind it, are left out.
    """
    v, event = F.col("v"), "$.payload.scheduled_event"
    members = F.try_variant_get(v, f"{event}.event_memberships", "array<variant>")
    bookings = parse_booking_documents(docs, ("landed_at",)).select(
        url_id(J.text_of(v, "$.payload.uri")).alias("booking_id"), "landed_at", "source_file",
        J.text_of(v, "$.payload.status").alias("status"),
        J.text_of(v, f"{event}.uri").alias("event_uri"),
        parse_instant(J.text_of(v, f"{event}.start_time")).alias("starts"),
        parse_instant(J.text_of(v, f"{event}.end_time")).alias("ends"),
        F.transform(members, lambda m: J.string_of(m, "$.user_email")).alias("hosts"))
    standing = latest_states(bookings).filter("not status <=> 'canceled' and ends > starts")
    meeting = F.coalesce(F.concat(F.lit("event "), "event_uri"), F.concat(F.lit("booking "), "booking_id"))
    return standing.select(meeting.alias("meeting"), F.explode("hosts").alias("employee_email"), "starts", "ends") \
        .filter("employee_email is not null").distinct()


def double_bookings(meetings: DataFrame) -> DataFrame:
    """(employee_email, clash_from, clash_to, meetings, most_at_once): unbroken times with two meetings or more at once.

    ``meetings`` is as ``host_meetings`` gives it. A meeting's end is not part of it. The number of
    meetings under way is a running total over starts and ends, so no two meetings are compared.
    """
    edges = F.explode(F.array(
        F.struct(F.col("starts").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("started")),
        F.struct(F.col("ends").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started"))))
    moments = meetings.select("employee_email", edges.alias("edge")).groupBy("employee_email", "edge.at").agg(
        F.sum("edge.change").alias("change"), F.sum("edge.started").alias("started"))
    depth = running_total(written(moments, "meeting-moments"), "employee_email", "at", "change", "depth")

    clashing, before = F.col("depth") >= 2, F.col("depth") - F.col("change") >= 2
    depth = written(depth.filter(clashing | before).withColumn("opens", (clashing & ~before).cast("int")), "meeting-clashes")
    joined = F.when(F.col("opens") == 1, F.col("depth")).when(clashing, F.col("started")).otherwise(0)
    return running_total(depth, "employee_email", "at", "opens", "clash").groupBy("employee_email", "clash").agg(
        F.min("at").alias("clash_from"), F.max("at").alias("clash_to"),
        F.sum(joined).alias("meetings"), F.max("depth").alias("most_at_once")).drop("clash")
