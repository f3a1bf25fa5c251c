"""Hand-worked mart cases: every quirk of the established mart numbers, on eight invented bookings."""

import json
from datetime import date, datetime

import pytest

from funnelkit.operators.bookings import flatten_bookings
from funnelkit.plans import marts as M
from tests.conftest import rows_of

FB, YT, TT = "facebook_paid_ads", "youtube_paid_ads", "tiktok_paid_ads"

# Invented booking events; hosts a and b, event types map to the channels.
BOOKINGS = [
    ("b1", "2024-01-01T09:00:00Z", "et_fb", None, "a"),
    ("b2", "2024-01-01T09:30:00Z", "et_fb", "spring", "a"),
    ("b2", "2024-01-01T09:30:00Z", "et_fb", "spring", "a"),
    ("b3", "2024-01-01T15:00:00Z", "et_none", None, "b"),
    ("b4", "2024-01-07T23:00:00+00:00", "et_yt", None, None),
    ("b5", "2024-12-30T10:00:00.5Z", "et_fb", None, "a"),
    ("b6", "not a time", "et_fb", None, "b"),
]


def _doc(i, booking_id, created, event_type, campaign, host):
    members = [] if host is None else [{"user": "u", "user_email": f"{host}@team.example", "user_name": host.upper()}]
    body = {"event": "invitee.created", "payload": {
        "uri": f"https://api.example/scheduled_events/e{i}/invitees/{booking_id}/",
        "created_at": created,
        "tracking": {"utm_campaign": campaign},
        "scheduled_event": {"name": "Call", "event_type": f"https://api.example/event_types/{event_type}?x=1",
                            "event_memberships": members}}}
    return (f"raw/booking_events/dt=2024-01-01/invitee_{i}.json", json.dumps(body))


@pytest.fixture(scope="module")
def tables(spark):
    docs = [_doc(i, *b) for i, b in enumerate(BOOKINGS)]
    docs.append(("raw/booking_events/dt=2024-01-02/broken.json", '{"payload": '))
    docs.append(("raw/booking_events/dt=2024-01-02/list.json", "[]"))
    booking_files = spark.createDataFrame(docs, "source_file string, body string")
    channel_map = spark.createDataFrame([("et_fb", FB), ("et_yt", YT), ("et_unused", TT)],
                                        "event_type_id string, channel string")
    bookings = flatten_bookings(booking_files, channel_map).cache()
    spend = spark.createDataFrame(
        [(date(2024, 1, 1), FB, 100.0), (date(2024, 1, 2), FB, 50.0), (date(2024, 1, 7), YT, 30.0),
         (date(2024, 1, 1), TT, 20.0)], "date date, channel string, spend double")
    leads = spark.createDataFrame(
        [("l1", "2024-01-01T08:00:00"), ("l2", "2024-01-01T23:30:00-05:00"), ("l3", "2024-01-02T10:00:00"),
         ("l4", None), ("l5", "2024-13-45T00:00:00")], "lead_id string, date_created string")
    return bookings, spend, leads


def test_flatten_keeps_every_object_file_and_types_times(tables):
    bookings, _, _ = tables
    rows = {r["source_file"]: r for r in bookings.collect()}
    assert len(rows) == 7
    assert rows["raw/booking_events/dt=2024-01-01/invitee_0.json"]["booking_id"] == "b1"
    assert rows["raw/booking_events/dt=2024-01-01/invitee_0.json"]["event_type_id"] == "et_fb"
    assert rows["raw/booking_events/dt=2024-01-01/invitee_6.json"]["booked_at"] is None
    assert rows["raw/booking_events/dt=2024-01-01/invitee_5.json"]["booked_at"] == datetime(2024, 12, 30, 10, 0, 0, 500000)
    assert rows["raw/booking_events/dt=2024-01-01/invitee_3.json"]["channel"] is None


def test_daily_trend_and_performance(tables):
    bookings, _, leads = tables
    daily = M.daily_calls_booked_by_source(bookings)
    trend = rows_of(M.bookings_trend_over_time(daily))
    assert trend == rows_of([
        (date(2024, 1, 1), FB, 3, 3), (date(2024, 12, 30), FB, 1, 4), (None, FB, 1, 5),
        (date(2024, 1, 1), "organic_unknown", 1, 1), (date(2024, 1, 7), YT, 1, 1)])
    perf = rows_of(M.channel_performance_summary(daily, leads))
    assert perf == rows_of([
        (FB, date(2024, 1, 1), 3, 2), (FB, date(2024, 12, 30), 1, 0), (FB, None, 1, 0),
        ("organic_unknown", date(2024, 1, 1), 1, 2), (YT, date(2024, 1, 7), 1, 0)])


def test_channel_cost_counts_spend_per_matching_booking_row(tables):
    bookings, spend, _ = tables
    assert rows_of(M.cost_per_booking_by_channel(spend, bookings)) == rows_of(
        [(FB, 350.0, 2, 175.0), (YT, 30.0, 1, 30.0), (TT, 20.0, 0, None)])
    assert rows_of(M.cost_per_booking_true_spend(spend, bookings)) == rows_of(
        [(FB, 150.0, 2, 75.0), (YT, 30.0, 1, 30.0), (TT, 20.0, 0, None)])


def test_attribution_charges_whole_day_spend_to_each_booking(tables):
    bookings, spend, _ = tables
    assert rows_of(M.channel_attribution(bookings, spend)) == rows_of([
        (FB, None, 3, 100.0, 100.0 / 3), (FB, "spring", 2, 200.0, 100.0),
        ("organic_unknown", None, 1, 0.0, 0.0), (YT, None, 1, 30.0, 30.0)])
    split = rows_of(M.channel_attribution_split_spend(bookings, spend))
    assert sum(r[3] for r in split) == pytest.approx(130.0)


def test_timeslot_weekday_is_iso_and_weeks_ignore_year(tables):
    bookings, _, _ = tables
    assert rows_of(M.booking_volume_by_timeslot(bookings)) == rows_of(
        [(9, 1, 3), (10, 1, 1), (15, 1, 1), (23, 7, 1), (None, None, 1)])
    assert rows_of(M.meeting_load_per_employee(bookings)) == rows_of(
        [("a@team.example", "A", 4, 1, 4.0), ("b@team.example", "B", 2, 1, 2.0)])
    assert rows_of(M.meeting_load_per_employee(bookings, year_aware=True)) == rows_of(
        [("a@team.example", "A", 4, 2, 2.0), ("b@team.example", "B", 2, 1, 2.0)])


def test_money_sums_do_not_depend_on_partitioning(spark, data_root):
    from funnelkit.operators import spend as S
    from funnelkit.tables import read_table

    tables = f"{data_root}/sf0.01"
    bookings = flatten_bookings(read_table(spark, tables, "booking_files"), read_table(spark, tables, "channel_map"))
    spend = S.dedup_spend(S.flatten_spend(read_table(spark, tables, "spend_files")))
    results = []
    for parts in (1, 5, 13):
        b = bookings.repartition(parts)
        s = spend.repartition(parts)
        results.append((sorted(M.channel_attribution(b, s).collect(), key=str),
                        sorted(M.cost_per_booking_by_channel(s, b).collect(), key=str)))
    assert results[0] == results[1] == results[2]  # exact equality, not a tolerance
