"""Webhook decoding, signatures and triage on hand-built captured requests.

All keys, bodies and signatures below are made up for the test.
"""

import base64
import hashlib
import hmac
import json
from datetime import datetime

import pytest

from funnelkit.functions.crypto import hmac_sha256_hex
from funnelkit.operators import deliveries as DL

CRM_KEY = bytes.fromhex("00112233445566778899aabbccddeeff00112233445566778899aabbccddeeff")
BOOKING_KEY = b"made-up-booking-key"
SCHEMA = ("delivery_id bigint, endpoint string, received_at timestamp, headers map<string,string>, "
          "body string, is_base64 boolean")


def crm(i, body, ts="1700000000", sig=None, b64=False, header_case="close-sig-hash", at=None):
    digest = hmac.new(CRM_KEY, (ts + body).encode(), hashlib.sha256).hexdigest() if sig is None else sig
    sent = base64.b64encode(body.encode()).decode() if b64 else body
    return (i, "crm", at or datetime(2025, 1, 1, 10, 0, i % 60), {"close-sig-timestamp": ts, header_case: digest}, sent, b64)


def booking(i, body, header=None, at=None):
    t = "1700000000"
    if header is None:
        header = f"t={t},v1=" + hmac.new(BOOKING_KEY, f"{t}.{body}".encode(), hashlib.sha256).hexdigest()
    return (i, "booking", at or datetime(2025, 1, 2, 23, 59, 0), {"Calendly-Webhook-Signature": header}, body, False)


LEAD = json.dumps({"event": {"object_type": "lead", "action": "created", "data": {"id": "lead_1", "display_name": "N"}}})
OPP_WITH_LEAD = json.dumps({"event": {"object_type": "opportunity", "lead_id": "lead_2"}})
OPP_NO_LEAD = json.dumps({"event": {"object_type": "opportunity", "lead_id": ""}})
INVITEE = json.dumps({"payload": {"uri": "https://x.example/invitees/inv_9//", "tracking": {"utm_source": "tiktok_paid_ads"}}})
INVITEE_ID = json.dumps({"payload": {"id": "inv_7", "uri": "https://x.example/invitees/other"}})


@pytest.fixture(scope="module")
def deliveries(spark):
    rows = [
        crm(1, LEAD),
        crm(2, LEAD, sig="0" * 64),
        crm(3, OPP_WITH_LEAD, b64=True, header_case="CLOSE-SIG-HASH"),
        crm(4, OPP_NO_LEAD),
        crm(5, "[1, 2]"),
        (6, "crm", datetime(2025, 1, 1), {"close-sig-timestamp": "1"}, "%%not-base64%%", True),
        (7, "crm", datetime(2025, 1, 1), {}, None, False),
        booking(8, INVITEE),
        booking(9, INVITEE, header="t=1700000000"),
        booking(10, INVITEE, header="t=1,,v1=00"),
        booking(11, INVITEE_ID),
        booking(12, '{"payload": {"uri": "https://x.example/invitees/inv_9"}}'),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_hmac_matches_python(spark):
    key = b"k" * 70  # longer than a block, so it is hashed first
    df = spark.createDataFrame([("hello",), ("",), ("ünïcode",)], "m string")
    got = [r[0] for r in df.select(hmac_sha256_hex(key, df["m"])).collect()]
    assert got == [hmac.new(key, m.encode(), hashlib.sha256).hexdigest() for m in ["hello", "", "ünïcode"]]


def test_decode_and_headers(deliveries):
    rows = {r["delivery_id"]: r for r in DL.decode_deliveries(deliveries).collect()}
    assert rows[3]["body_text"] == OPP_WITH_LEAD and rows[3]["crm_hash"] is not None
    assert rows[6]["decode_ok"] is False and rows[6]["body_text"] is None
    assert rows[7]["body_text"] == "" and rows[7]["decode_ok"] is True
    assert rows[8]["booking_signature"].startswith("t=")


def test_signature_audits(deliveries):
    crm_ok = {r[0]: r[1] for r in DL.crm_signature_audit(deliveries, CRM_KEY).collect()}
    assert crm_ok == {1: True, 2: False, 3: True, 4: True, 5: True, 6: False, 7: False}
    book_ok = {r[0]: r[1] for r in DL.booking_signature_audit(deliveries, BOOKING_KEY).collect()}
    assert book_ok == {8: True, 9: False, 10: False, 11: True, 12: True}


def test_ids_and_hint(deliveries):
    leads = {r[0]: r[1] for r in DL.lead_id_extract(deliveries).collect()}
    assert leads == {1: "lead_1", 2: "lead_1", 3: "lead_2", 4: None}
    invitees = {r[0]: r[1] for r in DL.invitee_id_extract(deliveries).collect()}
    assert invitees[8] == "inv_9" and invitees[11] == "inv_7"
    hints = {r[0]: r[1] for r in DL.ingest_channel_hint(deliveries).collect()}
    assert hints[8] == "tiktok_paid_ads" and hints[11] is None


def test_triage_outcomes_and_keys(deliveries):
    t = {r["delivery_id"]: r for r in DL.triage_report(DL.triage(deliveries, CRM_KEY, BOOKING_KEY)).collect()}
    assert {k: v["outcome"] for k, v in t.items()} == {
        1: "accepted", 2: "rejected_signature", 3: "accepted", 4: "ignored", 5: "invalid_payload",
        6: "invalid_payload", 7: "rejected_signature", 8: "accepted", 9: "rejected_signature",
        10: "rejected_signature", 11: "accepted", 12: "accepted"}
    assert t[5]["status_code"] == 400 and t[2]["status_code"] == 401 and t[4]["status_code"] == 200
    assert t[1]["raw_key"] == "raw/crm_events/dt=2025-01-01/crm_event_lead_1.json"
    assert t[8]["raw_key"] == "raw/booking_events/dt=2025-01-02/invitee_inv_9.json"
    off = {r["delivery_id"]: r["outcome"] for r in
           DL.triage_report(DL.triage(deliveries, CRM_KEY, BOOKING_KEY, check_signatures=False)).collect()}
    assert off[2] == "accepted" and off[9] == "accepted" and off[7] == "invalid_payload"
