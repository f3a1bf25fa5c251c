"""Engagement leaves and the wide video tables, on documents made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from funnelkit.operators.media import engagement_leaf_values
from funnelkit.operators.wide import widened
from funnelkit.plans.media_jobs import rebuild_video_tables
from funnelkit.session import exact_names
from funnelkit.sources.sinks import current_table
from tests.conftest import utc

SNAPSHOTS = "source_file string, written_at timestamp, body string"
EVENTS = "media_id string, pulled_at timestamp, event string"


def _engagement(spark, bodies):
    return spark.createDataFrame([(f"raw/video_stats/media_id=m/dt={i}/engagement.json", utc(2025, 1, 1), b) for i, b in enumerate(bodies)], SNAPSHOTS)


def test_leaves_of_any_depth(spark):
    deep = json.dumps({"k": 1})
    for _ in range(12):
        deep = '{"x": %s}' % deep
    bodies = ['{"a": {"b": {"c": 1.0, "d": [{"e": 1}]}, "f": null}, "g": "}{{", "h": {}}', deep, "{}", '{"cut": ', "[]"]
    got = {(r.source_file.split("dt=")[1][0], r.path): r.value_json for r in engagement_leaf_values(_engagement(spark, bodies)).collect()}
    assert got == {("0", "a.b.c"): "1.0", ("0", "a.b.d"): '[{"e":1}]', ("0", "a.f"): "null", ("0", "g"): '"}{{"', ("1", "x." * 12 + "k"): "1"}


def test_tables_have_a_column_for_every_key(spark, scratch):
    snapshots = _engagement(spark, ['{"stats": {"plays": 3}, "rate": 0.5}', '{"stats": {"plays": "3", "Plays": 4}}', "{}", "broken"])
    events = [('{"received_at": "2025-01-01T00:00:00Z", "tags": {}, "media_id": "other"}'), ('{"received_at": "junk", "Tags": [], "tags": null}'),
              '{"tags": ""}', "[1]", '{"odd `key.1": false}']
    events = spark.createDataFrame([("m", utc(2025, 1, 2), e) for e in events], EVENTS)
    report = {(r.table_name, r.column_name): (r.table_rows, r.filled) for r in rebuild_video_tables(spark, snapshots, events, scratch).collect()}
    assert report == {
        ("media_engagement", "source_file"): (3, 3), ("media_engagement", "media_id"): (3, 3), ("media_engagement", "rate"): (3, 1),
        ("media_engagement", "stats.plays"): (3, 2), ("media_engagement", "stats.Plays"): (3, 1),
        ("media_events", "media_id"): (4, 4), ("media_events", "pulled_at"): (4, 4), ("media_events", "received_at"): (4, 1),
        ("media_events", "tags"): (4, 2), ("media_events", "Tags"): (4, 1), ("media_events", "odd `key.1"): (4, 1)}
    with exact_names(spark):
        table = current_table(spark, f"{scratch}/processed/media_events")
        assert {r.tags for r in table.collect()} == {"{}", None, ""} and {r.media_id for r in table.collect()} == {"m"}
    assert current_table(spark, f"{scratch}/processed/media_metadata") is None
    assert spark.read.parquet(f"{scratch}/quarantine/media_events").count() == 1


def test_keys_that_are_data_are_refused(spark):
    rows = spark.range(20).select(F.create_map(F.col("id").cast("string"), F.lit("x")).alias("values"))
    assert len(widened(rows, "values").columns) == 20
    with pytest.raises(ValueError):
        widened(rows, "values", most_columns=19)
