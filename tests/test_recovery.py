"""Jobs that run again, meet empty input or lose a part of their work. All rows are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from funnelkit.functions.times import parse_day, parse_instant
from funnelkit.operators import media as MD
from funnelkit.plans import booking_jobs as bj
from funnelkit.plans import marts as M
from funnelkit.plans import media_jobs as mj
from funnelkit.plans import webhook_jobs as wj
from funnelkit.sources.sinks import current_table, publish, replace_if_not_empty, write_version
from tests.conftest import utc

EVENTS = "media_id string, pulled_at timestamp, event string"


def _event(media, day, key):
    body = json.dumps({"received_at": f"2025-05-{day:02d}T10:00:00Z", "event_key": key})
    return media, utc(2025, 6, 1), body


def _files(spark, root):
    rows = spark.read.text(f"{root}/media_id=*/dt=*/events_*.json", wholetext=True).select(
        "value", F.col("_metadata.file_path").alias("path")).collect()
    return {r.path.split("media_id=")[1]: len(json.loads(r.value)) for r in rows}


def test_second_pull_keeps_files_and_lands_only_newer_events(spark, scratch):
    first = [_event("a", d, f"k{d}") for d in (1, 2, 3)] + [_event("b", 1, "x")]
    start = spark.createDataFrame([], "media_id string, cursor string")
    places = [f"{scratch}/{x}" for x in ("raw", "cursors", "report")]
    landed = mj.run_video_pull(spark, spark.createDataFrame(first, EVENTS), start, *places, "2025-06-01T00:00:00Z", k=2)
    assert landed.count() == 3
    assert spark.read.parquet(f"{places[2]}/backlog").select("event_key").collect() == [("k1",)]

    events = spark.createDataFrame([*first, _event("a", 9, "k9")], EVENTS)
    mj.run_video_pull(spark, events, mj.stored_cursors(spark, places[1]), *places, "2025-07-01T00:00:00Z")
    assert _files(spark, places[0]) == {"a/dt=2025-06-01/events_000000.json": 2, "b/dt=2025-06-01/events_000000.json": 1,
                                       "a/dt=2025-07-01/events_000000.json": 1}
    assert dict(mj.stored_cursors(spark, places[1]).filter("media_id = 'a'").collect())["a"].day == 9


def test_monthly_pulls_start_from_stored_cursors(spark, scratch):
    event = lambda media, pulled, at, key: (media, utc(2025, pulled, 3), json.dumps({"received_at": at and f"2025-{at}T00:00:00Z", "event_key": key}))
    rows = [event("a", 1, "01-02", "x"), event("a", 1, "01-02", "x"), event("a", 2, "01-02", "x"), event("a", 2, "01-01", "old"),
            event("a", 3, "02-05", "y"), event("a", 3, None, "z"), event("b", 2, None, "n"), ("b", utc(2025, 1, 1), "broken")]
    places = [f"{scratch}/{x}" for x in ("raw", "cursors", "report")]
    pulls = lambda: {(r.media_id, r.run_date.month): (r.events, r.cursor and (r.cursor.month, r.cursor.day))
                     for r in mj.run_monthly_pulls(spark, spark.createDataFrame(rows, EVENTS), *places).collect()}
    expected = {("a", 2): (2, (1, 2)), ("a", 4): (2, (2, 5)), ("b", 3): (1, None)}
    assert pulls() == expected
    files = _files(spark, places[0])
    assert files == {"a/dt=2025-02-01/events_000000.json": 2, "a/dt=2025-04-01/events_000000.json": 2, "b/dt=2025-03-01/events_000000.json": 1}
    assert pulls() == expected and _files(spark, places[0]) == files


def test_a_media_that_cannot_be_landed_leaves_the_others_done(spark, scratch):
    places = [f"{scratch}/{x}" for x in ("raw", "cursors", "report")]
    # A file where a folder should be keeps the media's events from landing.
    spark.range(1).select(F.lit("x").alias("value")).coalesce(1).write.text(f"{scratch}/blocker")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(scratch).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path(places[0]))
    fs.rename(fs.globStatus(path(f"{scratch}/blocker/part-*"))[0].getPath(), path(f"{places[0]}/media_id=a"))
    events = spark.createDataFrame([_event("a", 1, "k"), _event("b", 1, "x")], EVENTS)
    start = spark.createDataFrame([], "media_id string, cursor string")
    landed = mj.run_video_pull(spark, events, start, *places, "2025-06-01T00:00:00Z")
    assert [r.media_id for r in landed.collect()] == ["b"]
    assert [r.media_id for r in mj.stored_cursors(spark, places[1]).collect()] == ["b"]
    assert [r.media_id for r in spark.read.parquet(f"{places[2]}/failed").collect()] == ["a"]


@pytest.mark.parametrize("broken", M.MART_NAMES)
def test_each_mart_fails_alone(spark, scratch, data_root, monkeypatch, broken):
    bookings = bj._bookings(spark, f"{data_root}/sf0.001").limit(20)
    spend = bj._spend(spark, f"{data_root}/sf0.001").limit(20)
    leads = spark.createDataFrame([("2025-05-01",)], "date_created string")
    message = "x" * 5000
    seen = []

    def fail(*_):
        seen.append(1)
        raise ValueError(message)

    if broken == "daily_calls_booked_by_source":
        whole, calls = M.daily_calls_booked_by_source, iter([fail])
        monkeypatch.setattr(M, broken, lambda b: next(calls, whole)(b))
    else:
        monkeypatch.setattr(M, broken, fail)
    report = {r.mart: r for r in bj.rebuild_marts(spark, bookings, spend, leads, f"{scratch}/marts").collect()}
    assert [m for m, r in report.items() if r.status == "failed"] == [broken] and seen
    assert message in report[broken].error
    for mart in set(M.MART_NAMES) - {broken}:
        assert spark.catalog.tableExists(f"default.{mart}")


def test_booking_ingestion_without_an_accepted_request(spark, scratch, data_root):
    none = wj._deliveries(spark, f"{data_root}/sf0.001").limit(0)
    assert wj.land_deliveries(spark, none, scratch).count() == 0


def test_own_keys_and_unchecked_signatures(spark, scratch, data_root):
    requests = wj._deliveries(spark, f"{data_root}/sf0.001")
    strange = wj.Signing(crm=b"other", booking=b"other")
    assert wj.land_deliveries(spark, requests, f"{scratch}/a", signing=strange).count() == 0
    unchecked = wj.Signing(crm=b"other", booking=b"other", check=False)
    checked = wj.land_deliveries(spark, requests, f"{scratch}/b").count()
    assert wj.land_deliveries(spark, requests, f"{scratch}/c", signing=unchecked).count() > checked > 0


def test_a_new_version_counts_once_it_is_complete_and_has_rows(spark, scratch):
    table = f"{scratch}/t"
    assert replace_if_not_empty(spark.range(0), table).count() == 0 and current_table(spark, table) is None
    assert replace_if_not_empty(spark.range(3), table).count() == 3
    assert replace_if_not_empty(spark.range(0), table).count() == 3
    broken = spark.range(8).select(F.when(F.col("id") > 6, F.raise_error(F.lit("made up for the test")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="made up"):
        write_version(broken, table)
    assert current_table(spark, table).count() == 3
    assert replace_if_not_empty(spark.range(4), table).count() == current_table(spark, table).count() == 4


def test_a_mart_that_fails_while_writing_keeps_its_old_version(spark, scratch):
    broken = lambda: spark.range(5).select(F.assert_true(F.col("id") < 3).alias("x"))
    assert publish(spark, [("kept_mart", lambda: spark.range(5))], scratch).first().status == "success"
    assert publish(spark, [("kept_mart", broken)], scratch).first().status == "failed"
    assert spark.table("kept_mart").count() == 5
    publish(spark, [("kept_mart", lambda: spark.range(0).toDF("other"))], scratch)
    assert spark.table("kept_mart").columns == ["other"] and spark.table("kept_mart").count() == 0


def test_a_final_line_break_is_not_part_of_a_time(spark):
    row = spark.createDataFrame([("2025-01-01T00:00:00Z\n", "2025-01-01\n")], "t string, d string")
    assert row.select(parse_instant(F.col("t")), parse_day(F.col("d"))).first() == (None, None)


def test_very_large_and_very_fine_amounts_are_summed(spark):
    rows = spark.createDataFrame([("a", 1e20), ("a", 1.0), ("b", 0.1), ("b", 0.2), ("b", 1e-12), ("c", None)], "k string, x double")
    sums = dict(rows.groupBy("k").agg(M.money_sum(F.col("x"))).collect())
    assert sums == {"a": 1e20, "b": pytest.approx(0.300000000001, abs=1e-15), "c": None}


def test_cursors_are_read_as_text_and_as_times(spark):
    text = spark.createDataFrame([("a", "2025-05-01T00:00:00Z"), ("b", "junk")], "media_id string, cursor string")
    parsed = MD.parse_cursors(text)
    assert MD.parse_cursors(parsed).collect() == parsed.collect()
