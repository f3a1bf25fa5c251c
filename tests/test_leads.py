"""Lead release, as-of payload lookup, once-only enrichment, alerts and dead letters."""

import random
from datetime import datetime, timedelta

from funnelkit.operators import leads as L
from tests.conftest import rows_of


def brute_force_as_of(messages, writes):
    out = {}
    for mid, key, due in messages:
        best = None
        for wid, wkey, at in writes:
            if wkey == key and at <= due and (best is None or (at, wid) > best):
                best = (at, wid)
        out[mid] = None if best is None else best[1]
    return out


def test_as_of_payload_matches_brute_force(spark):
    rng = random.Random(7)
    base = datetime(2025, 3, 1, 12, 0, 0)
    writes, messages = [], []
    for i in range(400):
        key = f"k{rng.randrange(4)}"  # few keys, so every key is hot
        at = base + timedelta(seconds=rng.randrange(0, 3000), microseconds=rng.choice([0, 0, 500]))
        writes.append((i, key, at))
        if rng.random() < 0.6:
            messages.append((i, key, at + timedelta(seconds=600)))
    messages.append((1000, "k9", base))  # a key that was never written
    w = spark.createDataFrame(writes, "delivery_id bigint, raw_key string, received_at timestamp")
    m = spark.createDataFrame(messages, "delivery_id bigint, raw_key string, due_at timestamp")
    got = {r[0]: r[1] for r in L.latest_write_as_of(m, w).collect()}
    assert got == brute_force_as_of(messages, writes)


def test_enrichment_takes_first_message_and_skips_stored(spark):
    # Lead events, owners and emails are made up for the test; one owner record is truncated on purpose.
    t0 = datetime(2025, 3, 1, 10, 0, 0)
    lead_body = '{"event": {"object_type": "lead", "data": {"display_name": "Ann", "status_label": "New", "date_created": "2025-03-01"}}}'
    note_body = '{"event": {"object_type": "note", "lead_id": "L2"}}'
    msgs = spark.createDataFrame([
        (1, "L1", "k1", t0 + timedelta(seconds=600)),
        (2, "L1", "k1", t0 + timedelta(seconds=700)),
        (3, "L2", "k2", t0 + timedelta(seconds=600)),
        (4, "L3", "k3", t0 + timedelta(seconds=600)),
        (5, "L4", "k4", datetime(2030, 1, 1)),
    ], "delivery_id bigint, lead_id string, raw_key string, due_at timestamp")
    writes = spark.createDataFrame([
        ("k1", 1, t0, lead_body), ("k1", 2, t0 + timedelta(seconds=100), lead_body.replace("Ann", "Bob")),
        ("k2", 3, t0, note_body), ("k3", 4, t0, lead_body), ("k4", 5, t0, lead_body),
    ], "raw_key string, delivery_id bigint, received_at timestamp, body string")
    stored = spark.createDataFrame([("L3",)], "lead_id string")
    owners = spark.createDataFrame([("L1", '{"lead_owner": "", "lead_email": "a@x.example"}'), ("L2", "{broken")],
                                   "lead_id string, body string")
    new = L.enrich_new_leads(msgs, writes, stored, owners, "2026-01-01T00:00:00Z")
    got = {r["lead_id"]: r for r in new.collect()}
    assert set(got) == {"L1", "L2"}
    assert got["L1"]["display_name"] == "Bob"  # the later same-key write before due time wins
    assert got["L1"]["lead_owner"] == "" and got["L1"]["processed_at"] == "2026-01-01T00:00:00+00:00"
    assert got["L2"]["display_name"] is None and got["L2"]["lead_owner"] is None
    text = {r[0]: r[1] for r in L.lead_alert_outbox(new).collect()}
    assert text["L1"].split("\n") == ["*New CRM Lead*", "Name: Bob", "Lead ID: L1", "Created: 2025-03-01",
                                      "Status: New", "Email: a@x.example", "Owner: pending (not yet assigned)",
                                      "Funnel: unknown"]
    assert L.lead_alert_outbox(new, alerts_enabled=False).count() == 0


def test_dead_letter_routing_and_windows(spark):
    # An attempt log made up for the test.
    t = datetime(2025, 3, 1, 10, 0, 0)
    rows = [
        ("dead", t, False, "e"), ("dead", t, False, "e"),  # exact repeat counts once
        ("dead", t + timedelta(minutes=2), False, "e"), ("dead", t + timedelta(minutes=4), False, "e"),
        ("dead", t + timedelta(minutes=6), True, None),
        ("done", t, False, "e"), ("done", t + timedelta(minutes=2), True, None),
        ("retry", t, False, "e"), ("retry", t + timedelta(minutes=2), False, "e"),
    ]
    df = spark.createDataFrame(rows, "message_id string, attempted_at timestamp, succeeded boolean, error string")
    got = {r["message_id"]: r for r in L.dead_letter_routing(df).collect()}
    assert (got["dead"]["attempts"], got["dead"]["failures"], got["dead"]["status"]) == (4, 3, "dead")
    assert got["dead"]["dead_at"] == t + timedelta(minutes=4)
    assert got["dead"]["expires_at"] == t + timedelta(minutes=4, days=14)
    assert got["done"]["status"] == "done" and got["retry"]["status"] == "retry"
    windows = rows_of(L.dead_letters_per_window(L.dead_letter_routing(df)))
    assert windows == [(datetime(2025, 3, 1, 10, 0), datetime(2025, 3, 1, 10, 5), 1)]


def test_owner_missing_rate(spark):
    df = spark.createDataFrame([("a", None, "x"), ("b", "", None), ("c", "o", "e")],
                               "lead_id string, lead_owner string, lead_email string")
    r = L.lead_owner_missing_rate(df).first()
    assert (r["leads"], r["without_owner"], r["without_email"]) == (3, 2, 1)


def test_enrichment_skips_leads_stored_by_another_tool(spark, data_root, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from funnelkit.plans import webhook_jobs as wj
    from funnelkit.tables import read_table

    tables, root = f"{data_root}/sf0.01", str(tmp_path)
    wj.seed_lead_table(read_table(spark, tables, "stored_leads"), f"{root}/leads")
    args = (spark, read_table(spark, tables, "deliveries"), read_table(spark, tables, "owner_records"),
            f"{root}/leads", f"{root}/outbox", f"{root}/pending", wj.DEFAULT_AS_OF)
    first, _ = wj.run_lead_enrichment(*args)
    ids = sorted(r.lead_id for r in first.select("lead_id").collect())
    assert ids
    assert sorted(r.lead_id for r in wj.run_lead_enrichment(*args)[0].collect()) == ids
    # The same leads imported by another tool, its all-null owner column stored with a placeholder type.
    (tmp_path / "leads" / "run=imported").mkdir()
    pq.write_table(pa.table({"lead_id": pa.array(ids), "lead_owner": pa.nulls(len(ids))}),
                   f"{root}/leads/run=imported/part-0.parquet")
    again, alerts = wj.run_lead_enrichment(*args)
    assert again.count() == 0 and alerts.count() == 0
