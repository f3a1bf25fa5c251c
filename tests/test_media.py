"""Video snapshots, pulled events, cursors and the moving-cursor stream rule."""

import json
import random
from datetime import datetime, timedelta

from funnelkit.operators import media as MD
from funnelkit.sources.raw_files import scan_by_kind
from funnelkit.streaming.media import kept_events_batch
from tests.conftest import rows_of

EV = "media_id string, pulled_at timestamp, event string"


def ev(media, pulled, received, key, **extra):
    body = {"received_at": received, "event_key": key, **extra}
    return (media, pulled, json.dumps(body))


def test_scan_kinds_and_metadata(spark):
    # Snapshot paths and bodies are made up for the test, junk values included.
    snaps = spark.createDataFrame([
        ("raw/video_stats/media_id=m1/dt=2025-01-01/metadata.json", '{"hashedId": "", "hashed_id": "h1", "duration": 5, "created": "junk"}'),
        ("raw/video_stats/media_id=m1/dt=2025-01-02/metadata_backup.json", '{"hashedId": "h2", "duration": "7"}'),
        ("raw/video_stats/media_id=m1/dt=2025-01-02/metadata.json.tmp", "{}"),
        ("raw/video_stats/media_id=m1/dt=2025-01-02/notes.txt", "x"),
        ("raw/video_stats/legacy/dt=2025-01-02/engagement.json",
         '{"stats": {"play_count": 3, "by": {}, "rate": 1.0}, "e": null, "arr": [1, {"a": 1}], "s": "1.0", "f": [0.0, 2.5]}'),
        ("raw/video_stats/media_id=m2/dt=2025-01-02/events_120000.json", "[]"),
    ], "source_file string, body string")
    kinds = {r[0].rsplit("/", 1)[1]: (r[1], r[2]) for r in scan_by_kind(snaps).collect()}
    assert kinds == {"metadata.json": ("metadata", "m1"), "metadata_backup.json": ("metadata", "m1"),
                     "engagement.json": ("engagement", None), "events_120000.json": ("events", "m2")}
    meta = {r["source_file"].rsplit("/", 1)[1]: r for r in MD.media_metadata(snaps).collect()}
    assert meta["metadata.json"]["hashed_id"] == "h1" and meta["metadata.json"]["duration"] == 5.0
    assert meta["metadata.json"]["created"] is None and meta["metadata_backup.json"]["duration"] is None
    texts = {r["path"]: r["value_json"] for r in MD.engagement_leaf_values(snaps).collect()}
    leaves = {path: json.loads(text) for path, text in texts.items()}
    assert leaves == {"stats.play_count": 3, "stats.rate": 1.0, "e": None, "arr": [1, {"a": 1}], "s": "1.0",
                      "f": [0.0, 2.5]}
    assert texts["stats.rate"] == "1.0" and texts["s"] == '"1.0"' and json.dumps(json.loads(texts["f"])) == "[0.0, 2.5]"


def test_event_fields_keep_empty_objects(spark):
    # Events made up for the test, one of them deliberately not JSON.
    df = spark.createDataFrame([
        ("m1", datetime(2025, 1, 1), '{"received_at": "2025-01-01T00:00:00Z", "event_key": 5, "conversion_data": {}, "tags": [], "media_id": "other"}'),
        ("m2", datetime(2025, 1, 1), '{"event_key": "k", "conversion_data": {"score": 1.0}, "tags": "{x}"}'),
        ("m3", datetime(2025, 1, 1), '{"event_key": "k", "conversion_data": null}'),
        ("m1", datetime(2025, 1, 1), "not json"),
    ], EV)
    rows = {r["media_id"]: r for r in MD.media_event_fields(df).collect()}
    assert len(rows) == 3
    r = rows["m1"]
    assert r["media_id"] == "m1" and r["event_key"] is None and r["conversion_data"] == "{}" and r["tags"] == "[]"
    assert json.dumps(json.loads(rows["m2"]["conversion_data"])) == '{"score": 1.0}'
    assert rows["m2"]["tags"] == '"{x}"'
    assert rows["m3"]["conversion_data"] == "null" and rows["m3"]["tags"] is None


def test_cursor_ties_dropped_and_cursor_advances(spark):
    p = datetime(2025, 1, 2)
    events = spark.createDataFrame([
        ev("m1", p, "2025-01-01T12:00:00Z", "a"), ev("m1", p, "2025-01-01T11:00:00Z", "b"),
        ev("m1", p, "2025-01-01T10:00:00Z", "c"), ev("m1", p, "2025-01-01T09:00:00Z", "d"),
        ev("m1", p, None, "e"), ev("m2", p, "2025-01-01T01:00:00+01:00", "f"),
    ], EV)
    cursors = spark.createDataFrame([("m1", "2025-01-01T10:00:00Z"), ("m3", "2025-01-01T00:00:00Z"), ("m4", "junk")],
                                    "media_id string, cursor string")
    new = MD.new_events(events, cursors)
    assert sorted(r["event_key"] for r in MD.newest_events(new).collect()) == ["a", "b", "e", "f"]
    adv = {r[0]: (r[1], r[2]) for r in MD.advance_cursor(new, cursors).collect()}
    assert adv == {"m1": (datetime(2025, 1, 1, 12), True), "m2": (datetime(2025, 1, 1, 0), True),
                   "m3": (datetime(2025, 1, 1, 0), False)}
    summary = {r[0]: r[1] for r in MD.media_pull_summary(events, cursors, new).collect()}
    assert summary == {"m1": 3, "m2": 1, "m3": 0, "m4": 0}


def test_newest_k_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        t = None if rng.random() < 0.1 else f"2025-01-01T{rng.randrange(24):02d}:{rng.randrange(60):02d}:00Z"
        rows.append(ev("hot" if rng.random() < 0.7 else "cold", datetime(2025, 1, 2), t, f"k{i:03d}"))
    events = spark.createDataFrame(rows, EV)
    cursors = spark.createDataFrame([], "media_id string, cursor string")
    got = rows_of(MD.newest_events(MD.new_events(events, cursors), k=7).select("media_id", "rank", "event_key"))
    expect = []
    for media in ("cold", "hot"):
        items = [json.loads(r[2]) for r in rows if r[0] == media]
        items.sort(key=lambda e: (e["received_at"] is None, "" if e["received_at"] is None else
                                  "".join(chr(255 - ord(c)) for c in e["received_at"]), e["event_key"]))
        expect += [(media, i + 1, e["event_key"]) for i, e in enumerate(items[:7])]
    assert got == rows_of(expect)


def test_moving_cursor_rule_matches_sequential_replay(spark):
    rng = random.Random(11)
    base = datetime(2025, 1, 1)
    rows, pulls = [], [base + timedelta(hours=6 * i) for i in range(8)]
    for p in pulls:
        for _ in range(15):
            media = rng.choice(["m1", "m2"])
            t = None if rng.random() < 0.1 else (p - timedelta(hours=rng.randrange(0, 30))).strftime("%Y-%m-%dT%H:%M:%SZ")
            rows.append(ev(media, p, t, f"k{len(rows)}"))
    rows.append(rows[5])  # an exact repeat is kept twice
    events = spark.createDataFrame(rows, EV)
    cursors = spark.createDataFrame([("m1", (base - timedelta(hours=3)).strftime("%Y-%m-%dT%H:%M:%SZ"))],
                                    "media_id string, cursor string")
    cursor = {"m1": base - timedelta(hours=3)}
    expect = []
    for p in pulls:
        kept_now = []
        for media, pulled, body in rows:
            if pulled != p:
                continue
            t = json.loads(body)["received_at"]
            t = None if t is None else datetime.strptime(t, "%Y-%m-%dT%H:%M:%SZ")
            c = cursor.get(media)
            if t is None or c is None or t > c:
                expect.append((media, pulled, body))
                kept_now.append((media, t))
        for media, t in kept_now:
            if t is not None:
                cursor[media] = max(cursor.get(media, t), t)
    got = rows_of(kept_events_batch(events, cursors).select("media_id", "pulled_at", "event"))
    assert got == rows_of(expect)


def test_visitor_estimate_within_tolerance(spark):
    rows = [("m1", datetime(2025, 1, 1), json.dumps({"visitor_key": f"v{i % 900}"})) for i in range(3000)]
    est = MD.media_visitor_reach_approx(spark.createDataFrame(rows, EV)).first()["visitors_estimate"]
    assert abs(est - 900) / 900 <= 0.05
