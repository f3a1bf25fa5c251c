"""Spend flattening and deduplication, raw folder scans and document quarantine."""

import json
import os

from funnelkit.operators import documents as D
from funnelkit.operators import spend as S
from funnelkit.sources.raw_files import scan_raw_json
from tests.conftest import rows_of

# Spend files made up for the test, including deliberately truncated and malformed bodies.
FILES = [
    ("raw/ad_spend/dt=2025-01-02/spend_data_2025-01-02.json", json.dumps([
        {"date": "2025-01-01", "channel": "fb", "spend": 10.5}, {"date": "2025-01-02", "channel": "fb", "spend": None}])),
    ("raw/ad_spend/dt=2025-01-03/spend_data_2025-01-03.json", json.dumps([
        {"date": "2025-01-01", "channel": "fb", "spend": "12"}, {"date": "2025-01-02", "channel": "fb", "spend": 8},
        {"date": "2025/01/03", "channel": None, "spend": "n/a"}, {"date": "2025-02-30", "channel": None}])),
    ("raw/ad_spend/dt=2025-01-04/spend_data_2025-01-04.json", '[{"date": "2025-01-01"}, 3]'),
    ("raw/ad_spend/dt=2025-01-05/spend_data_2025-01-05.json", '{"error": "rate limited"}'),
    ("raw/ad_spend/dt=2025-01-06/spend_data_2025-01-06.json", '[{"date": "2025-01-0'),
]


def test_flatten_and_dedup_oldest_wins_under_any_partitioning(spark):
    files = spark.createDataFrame(FILES, "source_file string, body string")
    rows = S.flatten_spend(files)
    assert rows.count() == 6
    for parts in (1, 3, 7):
        kept = rows_of(S.dedup_spend(rows.repartition(parts)).select("channel", "date", "spend"))
        assert [(r[0], str(r[1]), r[2]) for r in kept] == [("fb", "2025-01-01", 10.5), ("fb", "2025-01-02", None),
                                                            (None, "None", None)]
    last = rows_of(S.dedup_spend(rows, keep="last").select("channel", "spend"))
    assert last == rows_of([("fb", 12.0), ("fb", 8.0), (None, None)])
    assert rows_of(S.spend_conflicts(rows).select("channel", "distinct_amounts")) == [("fb", 2)]
    stats = S.spend_dedup_stats(rows).first()
    assert (stats["rows_before"], stats["rows_after"], stats["rows_removed"]) == (6, 3, 3)


def test_quarantine_split_counts_every_document(spark):
    files = spark.createDataFrame(FILES, "source_file string, body string")
    status = D.split_status(files, "spend", D.array_of_objects_document(files["body"]))
    counts = {r[0]: r[1] for r in status.groupBy("status").count().collect()}
    assert counts == {"good": 2, "quarantined": 3}
    bad = D.quarantine_rows(files, "spend", D.array_of_objects_document(files["body"]))
    quarantined = {r.source_file for r in status.filter("status = 'quarantined'").collect()}
    assert rows_of(bad) == rows_of([("spend", f, b) for f, b in FILES if f in quarantined])
    checked = D.checked_documents(files, "spend", D.array_of_objects_document(files["body"]))
    assert rows_of(checked.select("dataset", "source_file", "status")) == rows_of(status)
    assert rows_of(checked.filter("status = 'quarantined'")) == rows_of(
        [("spend", f, "quarantined", b) for f, b in FILES if f in quarantined])
    assert checked.filter("status = 'good' AND body IS NOT NULL").count() == 0


def test_raw_scan_round_trips_files(spark, scratch):
    root = scratch.split("://", 1)[-1]
    docs = {"a/dt=1/x.json": '{"a": 1}\n{"b": 2}\n', "b/y.json": "", "b/z.txt": "skip", "c/ü.json": "ünï"}
    for rel, text in docs.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "w", encoding="utf-8") as fh:
            fh.write(text)
    got = {r[0]: r[1] for r in scan_raw_json(spark, root).collect()}
    assert got == {k: v for k, v in docs.items() if k.endswith(".json")}
    assert scan_raw_json(spark, os.path.join(root, "missing")).count() == 0


def test_repeated_keys_take_the_last_value(spark):
    # A document made up for the test with a repeated key, as common JSON parsers read it.
    from funnelkit.operators.bookings import flatten_bookings

    docs = spark.createDataFrame([("a.json", '{"payload": {"name": "first", "name": "last"}}')],
                                 "source_file string, body string")
    channel_map = spark.createDataFrame([], "event_type_id string, channel string")
    rows = flatten_bookings(docs, channel_map).collect()
    assert [r["invitee_name"] for r in rows] == ["last"]
    status = D.split_status(docs, "bookings", D.object_document(docs["body"])).first()
    assert status["status"] == "good"
