"""Whole jobs over a folder of small tables. All requests, leads, bookings and files are made up for the test."""

import hashlib
import hmac
import json
from datetime import date, datetime, timedelta

import pytest

from funnelkit.operators.deliveries import BOOKING_SIGNATURE_HEADER, CRM_HASH_HEADER, CRM_TIMESTAMP_HEADER
from funnelkit.plans import booking_jobs as bj
from funnelkit.plans import media_jobs as mj
from funnelkit.plans import webhook_jobs as wj
from tests.conftest import rows_of

T0 = datetime(2026, 2, 28, 23, 30, 0)
FB = "facebook_paid_ads"


def _signed(text, key):
    return hmac.new(key, text.encode(), hashlib.sha256).hexdigest()


def _crm(lead, name="Ann"):
    return json.dumps({"event": {"object_type": "lead", "lead_id": lead, "data": {"id": lead, "display_name": name}}})


def _booking(booking, event_type, created="2026-02-27T10:00:00Z", name="Call"):
    return json.dumps({"payload": {"id": booking, "uri": f"https://api.example/invitees/{booking}", "created_at": created,
                                   "scheduled_event": {"name": name, "event_type": f"https://api.example/types/{event_type}"}}})


def _request(number, endpoint, minutes, body, valid=True):
    if endpoint == "crm":
        headers = {CRM_TIMESTAMP_HEADER.upper(): "17", CRM_HASH_HEADER: _signed("17" + body, wj.crm_key()) if valid else "00"}
    else:
        headers = {BOOKING_SIGNATURE_HEADER: "t=17,v1=" + (_signed("17." + body, wj.booking_key()) if valid else "00")}
    return (number, endpoint, T0 + timedelta(minutes=minutes), headers, body, False)


REQUESTS = [
    _request(1, "crm", 0, _crm("L1")), _request(2, "crm", 10, _crm("L2")), _request(3, "crm", 11, _crm("L1", "Bea")),
    _request(4, "crm", 1, _crm("L3"), valid=False), _request(5, "crm", 2, '{"event": {}}'), _request(6, "crm", 3, "[]"),
    _request(7, "booking", 0, _booking("b1", "fb")), _request(8, "booking", 5, _booking("b1", "other")),  # the later write stays
    _request(9, "booking", 6, _booking("b2", "fb", "2026-02-28T00:30:00+01:00")), _request(10, "booking", 7, _booking("b3", "fb"), valid=False),
]
CRM_KEY = "raw/crm_events/dt=2026-02-28/crm_event_{}.json"


@pytest.fixture(scope="module")
def tables(spark):
    from funnelkit.session import new_work_dir

    folder = new_work_dir(spark, "job-tables")
    spend = json.dumps([{"date": "2026-02-27", "channel": FB, "spend": 10}, {"date": "2026-02-26", "channel": FB, "spend": "5"}])
    docs = [("f1", _booking("b1", "fb")), ("f2", _booking("b1", "fb")), ("f3", _booking("b2", "new", name="Demo")),
            ("f4", _booking("b3", "new", name="Chat")), ("f5", "{broken")]
    content = {
        "deliveries": (REQUESTS, "delivery_id long, endpoint string, received_at timestamp, headers map<string,string>, body string, is_base64 boolean"),
        "owner_records": ([("L1", '{"lead_owner": "", "lead_email": "a@x.example"}'), ("L2", "{broken"), ("L9", "{}")], "lead_id string, body string"),
        "channel_map": ([("fb", FB), ("unused", FB)], "event_type_id string, channel string"),
        "booking_files": ([(name, T0, body) for name, body in docs], "source_file string, landed_at timestamp, body string"),
        "spend_files": ([("raw/ad_spend/dt=2026-02-27/spend_data_2026-02-27.json", T0, spend)], "source_file string, landed_at timestamp, body string"),
        "spend_index": ([(T0, '{"files": ["spend_data_2026-02-27.json", "spend_data_2026-02-28.json", 3]}'),
                         (T0 - timedelta(days=1), '["spend_data_2026-02-26.json"]')], "fetched_at timestamp, body string"),
        "video_events": ([("m", T0, e) for e in ('{"a": 1, "b": null}', '{"a": 2, "A": {}}', '{"a": 2, "A": {}}', "[1]", "x")],
                         "media_id string, pulled_at timestamp, event string"),
    }
    for name, (rows, schema) in content.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_accepted_leads_are_landed_and_wait_ten_minutes(spark, tables):
    got = rows_of(wj.crm_webhook_ingest_job(spark, tables))
    when = lambda minutes: T0 + timedelta(minutes=minutes)
    accepted = [(1, "L1", 0, _crm("L1")), (2, "L2", 10, _crm("L2")), (3, "L1", 11, _crm("L1", "Bea"))]
    assert got == rows_of([(n, lead, CRM_KEY.format(lead), date(2026, 2, 28), when(m), when(m + 10), body) for n, lead, m, body in accepted])
    assert rows_of(wj.delayed_lead_release_job(spark, tables)) == rows_of(
        [(n, lead, CRM_KEY.format(lead), when(m + 10), m <= 10) for n, lead, m, _ in accepted])


def test_owners_of_all_leads_that_arrived(spark, tables):
    assert rows_of(wj.lead_owner_lookup_job(spark, tables)) == rows_of(
        [("L1", "", "a@x.example", None, True), ("L2", None, None, None, False)])


def test_daily_bookings_from_requests(spark, tables):
    assert rows_of(wj.webhook_to_daily_bookings_job(spark, tables)) == rows_of(
        [(date(2026, 2, 27), "organic_unknown", 1), (date(2026, 2, 27), FB, 1)])


def test_spend_pull_tells_landed_missing_and_new_days(spark, tables):
    status = {r.day: (r.status, r.file_name) for r in bj.spend_pull_run_job(spark, tables).collect()}
    assert len(status) == 364 and min(status) == date(2025, 3, 2)
    assert status.pop(date(2026, 2, 27)) == ("already_ingested", "spend_data_2026-02-27.json")
    assert status.pop(date(2026, 2, 28)) == ("ingested", "spend_data_2026-02-28.json")
    assert {s for s, _ in status.values()} == {"not_yet_available"}


def test_channel_map_beside_bookings(spark, tables):
    assert rows_of(bj.channel_map_coverage_job(spark, tables)) == rows_of(
        [("fb", FB, 2, ["Call"]), ("unused", FB, 0, []), ("new", None, 2, ["Chat", "Demo"])])


def test_marts_count_bookings_like_the_base_table(spark, tables):
    assert rows_of(bj.mart_count_reconciliation_job(spark, tables)) == rows_of(
        [(FB, 2, 2, 2, 1, 0), ("organic_unknown", 2, 2, 2, None, 0)])


def test_keys_of_events(spark, tables):
    assert rows_of(mj.media_event_key_profile_job(spark, tables)) == rows_of([("a", 3), ("b", 1), ("A", 2)])
