"""Video snapshot and event jobs over a folder of landed tables."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.functions import json as J
from funnelkit.functions.times import as_utc
from funnelkit.operators import documents as D
from funnelkit.operators import media as MD
from funnelkit.operators.viewers import viewer_identities
from funnelkit.operators.wide import column_fill
from funnelkit.session import exact_names, new_work_dir
from funnelkit.sources.files import path_exists, write_array_files
from funnelkit.sources.raw_files import scan_by_kind
from funnelkit.sources.sinks import register, replace_if_not_empty, write_version
from funnelkit.tables import read_table

log = logging.getLogger(__name__)

# Time of the batch pull run.
DEFAULT_PULL_AS_OF = "2026-03-01T00:00:00+00:00"


def _events(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "video_events")


def _cursors(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "media_cursors")


def raw_scan_by_kind_job(spark: SparkSession, tables: str) -> DataFrame:
    """Snapshot files by kind with the media id from their path."""
    return scan_by_kind(read_table(spark, tables, "video_snapshots"))


def _quarantine(snapshots: DataFrame, kind: str, out: str) -> None:
    bad = D.quarantine_rows(MD.snapshots_of_kind(snapshots, kind), f"media_{kind}", D.object_document(F.col("body")))
    bad.write.mode("overwrite").parquet(f"{out}/quarantine/media_{kind}")


def media_metadata_transform_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the media metadata table; unreadable metadata files are quarantined."""
    out, snapshots = new_work_dir(spark, "media"), read_table(spark, tables, "video_snapshots")
    _quarantine(snapshots, "metadata", out)
    return replace_if_not_empty(MD.media_metadata(snapshots), f"{out}/processed/media_metadata")


def rebuild_video_tables(spark: SparkSession, snapshots: DataFrame, events: DataFrame, out: str) -> DataFrame:
    """Rebuild the tables media_metadata, media_engagement and media_events with whatever fields were delivered.

    Each replaces its old version under ``{out}/processed`` and in the catalog; one without rows leaves
    the old version. Unreadable documents go to ``{out}/quarantine``. Returns each written table's
    columns with the number of rows that have a value there: (table_name, column_name, table_rows, filled).
    """
    for kind in ("metadata", "engagement"):
        _quarantine(snapshots, kind, out)
    unreadable = events.filter(~D.object_document(F.col("event")))
    unreadable.write.mode("overwrite").parquet(f"{out}/quarantine/media_events")
    builders = {"media_metadata": lambda: MD.media_metadata(snapshots), "media_engagement": lambda: MD.media_engagement(snapshots),
                "media_events": lambda: MD.media_events(events)}
    report = f"{out}/report"
    with exact_names(spark):
        for name, build in builders.items():
            table = build()
            if not table.isEmpty():
                path = write_version(table, f"{out}/processed/{name}")
                register(spark, name, path)
                column_fill(spark.read.parquet(path)).write.mode("overwrite").parquet(f"{report}/table_name={name}")
    columns = spark.read.schema("column_name string, table_rows long, filled long, table_name string").parquet(report)
    return columns.select("table_name", "column_name", "table_rows", "filled")


def video_tables_rebuild_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the three video tables and report their columns."""
    return rebuild_video_tables(spark, read_table(spark, tables, "video_snapshots"), _events(spark, tables), new_work_dir(spark, "video-tables"))


def engagement_leaf_values_job(spark: SparkSession, tables: str) -> DataFrame:
    """Engagement snapshots flattened to one row per dotted leaf path."""
    return MD.engagement_leaf_values(read_table(spark, tables, "video_snapshots"))


def media_event_fields_job(spark: SparkSession, tables: str) -> DataFrame:
    """Pulled events as typed rows."""
    return MD.media_event_fields(_events(spark, tables))


def media_event_key_profile_job(spark: SparkSession, tables: str) -> DataFrame:
    """Top-level keys of pulled events and how often each appears."""
    return MD.media_event_key_profile(_events(spark, tables))


def incremental_media_events_job(spark: SparkSession, tables: str) -> DataFrame:
    """Events newer than their media's cursor."""
    return MD.incremental_media_events(_events(spark, tables), _cursors(spark, tables))


def newest_events_per_media_job(spark: SparkSession, tables: str) -> DataFrame:
    """The newest 1000 new events per media."""
    new = MD.new_events(_events(spark, tables), _cursors(spark, tables))
    return MD.newest_events(new).drop("event")


def advance_cursor_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each media's cursor moved to its newest new event."""
    return MD.advance_cursor(MD.new_events(_events(spark, tables), _cursors(spark, tables)), _cursors(spark, tables))


def media_pull_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    """New and landed event counts per tracked media."""
    events, cursors = _events(spark, tables), _cursors(spark, tables)
    return MD.media_pull_summary(events, cursors, MD.new_events(events, cursors))


def media_visitor_reach_approx_job(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct visitors per media."""
    return MD.media_visitor_reach_approx(_events(spark, tables))


def media_performance_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    """What each media is called now, how often it was played and how far its viewers watched."""
    return MD.media_performance(_events(spark, tables), read_table(spark, tables, "video_snapshots"))


def viewer_identities_job(spark: SparkSession, tables: str) -> DataFrame:
    """Which visitor keys of the video host belong to one person."""
    return viewer_identities(_events(spark, tables))


def stored_cursors(spark: SparkSession, cursor_table: str) -> DataFrame:
    """(media_id, cursor) after all pulls so far; none before the first."""
    schema = "media_id string, cursor timestamp"
    if not path_exists(spark, cursor_table):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema).parquet(f"{cursor_table}/pull=*")
    return stored.groupBy("media_id").agg(F.max("cursor").alias("cursor"))


def run_video_pull(spark: SparkSession, events: DataFrame, cursors: DataFrame, raw_root: str,
                   cursor_table: str, report_table: str, as_of: datetime | str,
                   k: int | None = MD.EVENTS_PER_PULL) -> DataFrame:
    """One pull: land each media's newest ``k`` new events as one JSON array file, then move cursors.

    Files go to ``{raw_root}/media_id={id}/dt={day}/events_{HHMMSS}.json`` beside those of earlier
    pulls. New events beyond ``k`` are kept in ``{report_table}/backlog``. Cursors are written last,
    as a part of their own that ``stored_cursors`` reads with the others; a media whose file could
    not be landed keeps its cursor and is reported in ``{report_table}/failed``. Returns the landed
    events with their raw keys; without a limit they have no rank. Repeating a finished pull
    changes nothing.
    """
    moment = as_utc(as_of)
    day, stamp = moment.strftime("%Y-%m-%d"), moment.strftime("%H%M%S")
    pull = f"pull={day}T{stamp}"
    landed_part = f"{report_table}/landed/{pull}"
    if path_exists(spark, f"{cursor_table}/{pull}/_SUCCESS"):
        return spark.read.parquet(landed_part)

    # A media's order of landing: newest first, then by event key, with a number that tells equal events apart.
    event_key = J.string_of(F.col("v"), "$.event_key")
    place = F.struct((-F.coalesce(F.unix_micros("received_at"), F.lit(-(1 << 62)))).alias("newest"), event_key.isNull().alias("keyless"),
                     event_key.alias("event_key"), F.monotonically_increasing_id().alias("number"))
    name = F.concat(F.lit("media_id="), "media_id", F.lit(f"/dt={day}/events_{stamp}.json"))
    MD.new_events(events, cursors).select("media_id", event_key.alias("event_key"), "received_at", "event", place.alias("place"), name.alias("source_file")) \
        .write.mode("overwrite").parquet(f"{report_table}/new/{pull}")
    new = spark.read.parquet(f"{report_table}/new/{pull}")
    landed = new.withColumn("rank", F.lit(None).cast("int"))
    if k is not None:
        # Each task keeps k events of a media at most; what lies behind the last one that landed is the backlog.
        landed = new.withColumn("rank", F.row_number().over(Window.partitionBy("media_id").orderBy("place"))).filter(F.col("rank") <= k)
        last = landed.filter(F.col("rank") == k).select("media_id", F.col("place").alias("last"))
        new.join(last, "media_id").filter("place > last").drop("place", "last", "source_file") \
            .write.mode("overwrite").parquet(f"{report_table}/backlog/{pull}")

    files = write_array_files(landed.withColumnRenamed("event", "body"), raw_root, "place")
    failed = files.filter("error is not null").select("source_file", F.regexp_extract("source_file", "^media_id=(.*)/dt=", 1).alias("media_id"), "error")
    failed.select("media_id", "error").write.mode("overwrite").parquet(f"{report_table}/failed/{pull}")
    (landed.join(failed, "source_file", "left_anti").withColumn("raw_key", F.concat(F.lit("raw/video_stats/"), "source_file"))
     .select("media_id", "rank", "event_key", "received_at", "raw_key").write.mode("overwrite").parquet(landed_part))
    MD.media_pull_summary(events, cursors, new, k).write.mode("overwrite").parquet(f"{report_table}/summary/{pull}")
    MD.advance_cursor(new.join(failed, "source_file", "left_anti").select("media_id", "received_at"), cursors) \
        .write.mode("overwrite").parquet(f"{cursor_table}/{pull}")
    return spark.read.parquet(landed_part)


def run_monthly_pulls(spark: SparkSession, events: DataFrame, raw_root: str, cursor_table: str, report_table: str) -> DataFrame:
    """Pull the whole history month by month, each pull from the cursors that the last one stored.

    An event belongs to the pull on the first day of the month after its ``pulled_at``. Returns what
    each pull landed for each media: (media_id, run_date, raw_key, events, cursor).
    """
    month = F.add_months(F.trunc("pulled_at", "month"), 1)
    reports = []
    for (day,) in events.select(month.alias("day")).distinct().orderBy("day").collect():
        landed = run_video_pull(spark, events.filter(month == F.lit(day)), stored_cursors(spark, cursor_table), raw_root,
                                cursor_table, report_table, day.isoformat(), k=None)
        after = spark.read.parquet(f"{cursor_table}/pull={day}T000000").select("media_id", "cursor")
        counts = landed.groupBy("media_id", "raw_key").agg(F.count("*").alias("events"))
        reports.append(counts.join(after, "media_id", "left").select("media_id", F.lit(day).alias("run_date"), "raw_key", "events", "cursor"))
    empty = spark.createDataFrame([], "media_id string, run_date date, raw_key string, events long, cursor timestamp")
    return reduce(DataFrame.union, reports, empty)


def repeated_video_pulls_job(spark: SparkSession, tables: str) -> DataFrame:
    """Backload the history of video events by monthly pulls into an empty landing area."""
    root = new_work_dir(spark, "video-history")
    return run_monthly_pulls(spark, _events(spark, tables), f"{root}/raw/video_stats", f"{root}/cursors", f"{root}/report")


def video_pull_run_job(spark: SparkSession, tables: str, as_of: str = DEFAULT_PULL_AS_OF) -> DataFrame:
    """Run one video pull over the pulled events and the stored cursors."""
    root = new_work_dir(spark, "video-pull")
    return run_video_pull(spark, _events(spark, tables), _cursors(spark, tables), f"{root}/raw/video_stats",
                          f"{root}/cursors", f"{root}/report", as_of)
