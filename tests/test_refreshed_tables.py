"""Spend landing, the second look-up of lead owners and the media summary, on rows worked out by hand."""

from funnelkit.operators.media import media_performance
from funnelkit.plans.booking_jobs import spend_provider_files_job
from funnelkit.plans.webhook_jobs import backfill_lead_owners
from funnelkit.sources.sinks import current_table, write_version
from tests.conftest import utc

LEADS = ("lead_id string, display_name string, status_label string, date_created string, lead_owner string, "
         "lead_email string, funnel string, processed_at string")


def test_a_pull_lands_listed_files_unmodified_and_keeps_earlier_ones(spark, scratch):
    key = "raw/ad_spend/dt=2025-03-0{0}/spend_data_2025-03-0{0}.json"
    name = "spend_data_2025-03-0{}.json"
    odd_body = ' [\r\n{"spend": "ü"} '
    tables = {
        "spend_files": ([(key.format(2), utc(2025, 3, 3), "old")], "source_file string, landed_at timestamp, body string"),
        "spend_index": ([(utc(2025, 3, 9), str([name.format(d) for d in (2, 3, 4)]).replace("'", '"'))],
                        "fetched_at timestamp, body string"),
        # The fourth day's file is listed but missing, and the fifth day's is not listed.
        "spend_provider_files": ([(name.format(2), "revised"), (name.format(3), odd_body), (name.format(5), "[]")],
                                 "file_name string, body string"),
    }
    for table, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{table}.parquet")
    landed = {tuple(r) for r in spend_provider_files_job(spark, scratch).collect()}
    assert landed == {(key.format(2), "old", False), (key.format(3), odd_body, True)}


def test_missing_owners_are_filled_once_and_stored_ones_stay(spark, scratch):
    rows = [("a", "A", None, None, None, "", "kept", "t"), ("b", None, None, None, " ", None, None, "t"),
            ("c", None, None, None, None, "", None, "t"), ("d", None, None, None, None, None, None, "t")]
    records = spark.createDataFrame([
        ("a", '{"lead_owner": "Ann", "lead_email": "a@x.example", "funnel": "new"}'),
        ("b", '{"lead_owner": "Bob", "lead_email": "", "funnel": 7}'), ("c", '{"lead_owner": "Cy'), ("e", "{}")],
        "lead_id string, body string")
    table = f"{scratch}/leads"
    write_version(spark.createDataFrame(rows, LEADS), table)
    first = backfill_lead_owners(current_table(spark, table), records, table)
    expected = {("a", "A", None, None, "Ann", "a@x.example", "kept", "t", True)} | {(*r, False) for r in rows[1:]}
    assert {tuple(r) for r in first.collect()} == expected
    again = backfill_lead_owners(current_table(spark, table), records, table)
    assert {tuple(r) for r in again.collect()} == {(*r[:-1], False) for r in expected}


def test_media_summary_takes_newest_readable_snapshots_and_distinct_viewers(spark):
    path = "raw/video_stats/media_id={}/dt=2025-03-0{}/{}.json"
    snapshots = spark.createDataFrame([
        (path.format("m", 1, "metadata"), utc(2025, 3, 1), '{"name": "Old", "duration": 9}'),
        (path.format("m", 2, "metadata"), utc(2025, 3, 2), '{"name": "New", "duration": "9"}'),
        (path.format("m", 3, "metadata"), utc(2025, 3, 3), '{"name": "Cut'),
        (path.format("m", 1, "engagement"), utc(2025, 3, 1), '{"stats": {"play_count": 12}}'),
        (path.format("n", 1, "engagement"), utc(2025, 3, 1), "[]"),
        (path.format("o", 1, "notes"), utc(2025, 3, 1), "{}")], "source_file string, written_at timestamp, body string")
    event = '{{"event_key": "{}", "visitor_key": "{}", "percent_viewed": {}}}'
    events = spark.createDataFrame([(m, utc(2025, 3, 1), e) for m, e in [
        ("m", event.format("1", "x", 0.25)), ("m", event.format("1", "x", 0.25)), ("m", event.format("2", "x", 0.75)),
        ("m", event.format("3", "y", 0.25)), ("m", event.format("4", "z", "null")), ("p", "broken"), ]],
        "media_id string, pulled_at timestamp, event string")
    assert {tuple(r) for r in media_performance(events, snapshots).collect()} == {
        ("m", "New", None, 12, 4, 3, 0.5), ("n", None, None, None, 0, 0, None), ("p", None, None, None, 0, 0, None)}
