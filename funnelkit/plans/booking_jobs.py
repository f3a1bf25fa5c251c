"""Booking, spend and mart jobs over a folder of landed tables.

Each ``*_job`` function takes a session and the folder holding the landed tables
(``booking_files``, ``spend_files``, ``channel_map``, ``stored_leads`` ...) and returns
the job's result as a DataFrame. Jobs that publish tables write them under a fresh
folder in the cluster's shared checkpoint location and return what they wrote.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators import bookings as B
from funnelkit.operators import documents as D
from funnelkit.operators import meetings as MT
from funnelkit.operators import spend as S
from funnelkit.plans import marts as M
from funnelkit.session import new_work_dir
from funnelkit.sources.files import write_files
from funnelkit.sources.raw_files import scan_raw_json, snapshot_kind
from funnelkit.sources.sinks import publish, replace_if_not_empty
from funnelkit.tables import read_table, written

log = logging.getLogger(__name__)


def _bookings(spark: SparkSession, tables: str) -> DataFrame:
    return B.flatten_bookings(read_table(spark, tables, "booking_files"), read_table(spark, tables, "channel_map"))


def _spend(spark: SparkSession, tables: str) -> DataFrame:
    return S.dedup_spend(S.flatten_spend(read_table(spark, tables, "spend_files")))


def _spend_rows(spark: SparkSession, tables: str) -> DataFrame:
    return S.flatten_spend(read_table(spark, tables, "spend_files"))


# Processed tables -----------------------------------------------------------------


def rebuild_bookings(spark: SparkSession, docs: DataFrame, channel_map: DataFrame, out_root: str) -> DataFrame:
    """Flatten, attribute and type booking documents; quarantine unreadable ones; overwrite the table.

    Writes ``{out_root}/quarantine/bookings`` and ``{out_root}/processed/bookings`` (kept
    as it was when the new result is empty) and returns the published table.
    """
    bad = D.quarantine_rows(docs, "bookings", D.object_document(F.col("body")))
    bad.write.mode("overwrite").parquet(f"{out_root}/quarantine/bookings")
    return replace_if_not_empty(B.flatten_bookings(docs, channel_map), f"{out_root}/processed/bookings")


def rebuild_spend(spark: SparkSession, files: DataFrame, out_root: str, keep: str = "first") -> DataFrame:
    """Flatten usable spend files, warn about conflicting amounts, deduplicate and overwrite the table."""
    bad = D.quarantine_rows(files, "spend", D.array_of_objects_document(F.col("body")))
    bad.write.mode("overwrite").parquet(f"{out_root}/quarantine/spend")
    # One row per (channel, date): small next to the rows, and every report below is read from it.
    summary = S.key_summary(S.flatten_spend(files), keep=keep).persist()
    try:
        sample = S.spend_conflict_sample(S.conflicts_of(summary)).collect()
        if sample:
            log.warning("%d (channel, date) keys have differing spend across files; first: %s",
                        sample[0]["total_conflicts"], [(r["channel"], str(r["date"])) for r in sample])
        stats = S.stats_of(summary).first()
        log.info("spend dedup: %s -> %s rows (%s removed)", stats["rows_before"], stats["rows_after"], stats["rows_removed"])
        return replace_if_not_empty(S.chosen_of(summary), f"{out_root}/processed/spend")
    finally:
        summary.unpersist()


def bookings_transform_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the processed bookings table from all landed booking documents."""
    out = new_work_dir(spark, "bookings")
    return rebuild_bookings(spark, read_table(spark, tables, "booking_files"),
                            read_table(spark, tables, "channel_map"), out)


def attribute_channel_job(spark: SparkSession, tables: str) -> DataFrame:
    """(source_file, event_type_id, channel) for every landed booking document."""
    return B.attribute_channel(read_table(spark, tables, "booking_files"), read_table(spark, tables, "channel_map"))


def corrupt_document_split_job(spark: SparkSession, tables: str) -> DataFrame:
    """Good or quarantined status of every booking, spend and metadata/engagement snapshot document.

    The quarantined documents are also written to a quarantine table.
    """
    booking_docs = read_table(spark, tables, "booking_files")
    spend_docs = read_table(spark, tables, "spend_files")
    snaps = read_table(spark, tables, "video_snapshots").withColumn("_kind", snapshot_kind(F.col("source_file")))
    meta = snaps.filter(F.col("_kind") == "metadata")
    engage = snaps.filter(F.col("_kind") == "engagement")
    checks = [
        (booking_docs, "bookings", D.object_document(F.col("body"))),
        (spend_docs, "spend", D.array_of_objects_document(F.col("body"))),
        (meta, "media_metadata", D.object_document(F.col("body"))),
        (engage, "media_engagement", D.object_document(F.col("body"))),
    ]
    out = new_work_dir(spark, "quarantine")
    checked = [D.checked_documents(docs, name, good) for docs, name, good in checks]
    checked[0].unionByName(checked[1]).unionByName(checked[2]).unionByName(checked[3]) \
        .write.mode("overwrite").parquet(f"{out}/checked")
    written = spark.read.parquet(f"{out}/checked")
    written.filter(F.col("status") == D.QUARANTINED).select("dataset", "source_file", "body") \
        .write.mode("overwrite").parquet(f"{out}/quarantine")
    written = written.select("dataset", "source_file", "status")
    return written


# Spend -----------------------------------------------------------------------------


def flatten_spend_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every element of every usable spend file, before deduplication."""
    return _spend_rows(spark, tables)


def spend_transform_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the processed spend table: one amount per (channel, date), oldest file wins."""
    return rebuild_spend(spark, read_table(spark, tables, "spend_files"), new_work_dir(spark, "spend"))


def spend_dedup_keep_last_job(spark: SparkSession, tables: str) -> DataFrame:
    """Spend table where the newest file's amount wins."""
    return S.dedup_spend(_spend_rows(spark, tables), keep="last")


def spend_conflicts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Channel-days whose overlapping files disagree on the amount."""
    return S.spend_conflicts(_spend_rows(spark, tables))


def spend_dedup_stats_job(spark: SparkSession, tables: str) -> DataFrame:
    """Spend rows before and after overlap removal."""
    return S.spend_dedup_stats(_spend_rows(spark, tables))


def spend_conflict_sample_job(spark: SparkSession, tables: str) -> DataFrame:
    """The first ten conflicting keys with the total number of conflicts."""
    return S.spend_conflict_sample(S.spend_conflicts(_spend_rows(spark, tables)))


def spend_overlap_profile_job(spark: SparkSession, tables: str) -> DataFrame:
    """Copies, files and distinct amounts of each channel-day before deduplication."""
    return S.spend_overlap_profile(_spend_rows(spark, tables))


# Marts -----------------------------------------------------------------------------


def daily_calls_booked_by_source_job(spark: SparkSession, tables: str) -> DataFrame:
    """Calls booked per UTC day and marketing source."""
    return M.daily_calls_booked_by_source(_bookings(spark, tables))


def cost_per_booking_by_channel_job(spark: SparkSession, tables: str) -> DataFrame:
    """Spend, distinct bookings and cost per booking per spend channel."""
    bookings = written(_bookings(spark, tables).select("channel", "booked_at", "booking_id"), "channel-cost")
    return M.cost_per_booking_by_channel(written(_spend(spark, tables), "channel-cost-spend"), bookings)


def cost_per_booking_true_spend_job(spark: SparkSession, tables: str) -> DataFrame:
    """Channel cost with each day's spend counted once."""
    return M.cost_per_booking_true_spend(written(_spend(spark, tables), "true-spend"), _bookings(spark, tables))


def bookings_trend_over_time_job(spark: SparkSession, tables: str) -> DataFrame:
    """Daily bookings per source with a running total."""
    return M.bookings_trend_over_time(M.daily_calls_booked_by_source(_bookings(spark, tables)))


def channel_attribution_job(spark: SparkSession, tables: str) -> DataFrame:
    """Bookings, spend and cost per booking by source and campaign tag."""
    return M.channel_attribution(_bookings(spark, tables), _spend(spark, tables))


def channel_attribution_split_spend_job(spark: SparkSession, tables: str) -> DataFrame:
    """Campaign attribution with each day's spend split across its bookings."""
    bookings = _bookings(spark, tables).select("channel", "booked_at", "booking_id", "campaign_raw")
    return M.channel_attribution_split_spend(written(bookings, "split-spend"), _spend(spark, tables))


def booking_volume_by_timeslot_job(spark: SparkSession, tables: str) -> DataFrame:
    """Bookings by UTC hour and ISO weekday of booking time."""
    return M.booking_volume_by_timeslot(_bookings(spark, tables))


def meeting_load_per_employee_job(spark: SparkSession, tables: str) -> DataFrame:
    """Meetings per first host, with weeks counted without the year."""
    return M.meeting_load_per_employee(_bookings(spark, tables))


def meeting_load_year_aware_job(spark: SparkSession, tables: str) -> DataFrame:
    """Meetings per first host, with weeks told apart by ISO year."""
    return M.meeting_load_per_employee(_bookings(spark, tables), year_aware=True)


def channel_performance_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    """Daily bookings per source beside the day's count of created leads."""
    daily = M.daily_calls_booked_by_source(_bookings(spark, tables))
    return M.channel_performance_summary(daily, read_table(spark, tables, "stored_leads"))


def booking_outcomes_by_source_job(spark: SparkSession, tables: str) -> DataFrame:
    """How many booked calls of each source still stand, were canceled or rescheduled."""
    rows = B.flatten_bookings(read_table(spark, tables, "booking_files"), read_table(spark, tables, "channel_map"), carry=("landed_at",))
    return M.booking_outcomes_by_source(B.latest_states(rows.select("booking_id", "landed_at", "source_file", "channel", "status", "rescheduled")))


def daily_funnel_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    """Spend, leads and bookings of each day, and what a lead and a booking cost."""
    return M.daily_funnel_summary(_spend(spark, tables), read_table(spark, tables, "stored_leads"), _bookings(spark, tables))


def spend_booking_lag_job(spark: SparkSession, tables: str, first_day: str = "2025-03-01", last_day: str = "2026-02-28") -> DataFrame:
    """How each channel's daily spend goes along with its bookings 0 to 14 days later."""
    daily = M.daily_calls_booked_by_source(_bookings(spark, tables))
    return M.spend_booking_lag(_spend(spark, tables), daily, first_day, last_day)


def host_double_bookings_job(spark: SparkSession, tables: str) -> DataFrame:
    """The times at which hosts have two meetings or more at once."""
    return MT.double_bookings(written(MT.host_meetings(read_table(spark, tables, "booking_files")), "host-meetings"))


def rebuild_marts(spark: SparkSession, bookings: DataFrame, spend: DataFrame, leads: DataFrame,
                  marts_root: str) -> DataFrame:
    """Publish the seven marts under ``marts_root``; report (mart, status, error) for each.

    Each mart is built from the processed tables alone, so one that fails takes no other with it.
    """
    builders = [
        ("daily_calls_booked_by_source", lambda: M.daily_calls_booked_by_source(bookings)),
        ("cost_per_booking_by_channel", lambda: M.cost_per_booking_by_channel(spend, bookings)),
        ("bookings_trend_over_time", lambda: M.bookings_trend_over_time(M.daily_calls_booked_by_source(bookings))),
        ("channel_attribution", lambda: M.channel_attribution(bookings, spend)),
        ("booking_volume_by_timeslot", lambda: M.booking_volume_by_timeslot(bookings)),
        ("meeting_load_per_employee", lambda: M.meeting_load_per_employee(bookings)),
        ("channel_performance_summary", lambda: M.channel_performance_summary(
            M.daily_calls_booked_by_source(bookings), leads)),
    ]
    return publish(spark, builders, marts_root)


def marts_rebuild_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild bookings and spend, then publish all seven marts with a status per mart."""
    out = new_work_dir(spark, "marts")
    bookings = rebuild_bookings(spark, read_table(spark, tables, "booking_files"),
                                read_table(spark, tables, "channel_map"), out)
    spend = rebuild_spend(spark, read_table(spark, tables, "spend_files"), out)
    return rebuild_marts(spark, bookings, spend, read_table(spark, tables, "stored_leads"), f"{out}/marts")


# Diagnostics and spend pull ----------------------------------------------------------


def channel_map_coverage_job(spark: SparkSession, tables: str) -> DataFrame:
    """Mapped event types without bookings and unmapped ones with their meeting names."""
    from funnelkit.plans.diagnostics import channel_map_coverage

    return channel_map_coverage(_bookings(spark, tables), read_table(spark, tables, "channel_map"))


def utm_quality_profile_job(spark: SparkSession, tables: str) -> DataFrame:
    """What the campaign tag on bookings holds."""
    from funnelkit.plans.diagnostics import utm_quality_profile

    return utm_quality_profile(_bookings(spark, tables))


def mart_count_reconciliation_job(spark: SparkSession, tables: str) -> DataFrame:
    """Bookings per source in the marts against the base table."""
    from funnelkit.plans.diagnostics import mart_count_reconciliation

    out = new_work_dir(spark, "reconcile")
    bookings = rebuild_bookings(spark, read_table(spark, tables, "booking_files"),
                                read_table(spark, tables, "channel_map"), out)
    spend = _spend(spark, tables)
    return mart_count_reconciliation(bookings, M.daily_calls_booked_by_source(bookings),
                                     M.channel_attribution(bookings, spend),
                                     M.cost_per_booking_by_channel(spend, bookings))


def spend_pull_plan_for(spark: SparkSession, landed: DataFrame, index_snapshots: DataFrame,
                        first_day: str, last_day: str) -> DataFrame:
    """The pull status of every day from ``first_day`` to ``last_day`` (inclusive)."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))).alias("day"))
    return S.spend_pull_plan(days, landed, index_snapshots)


def run_spend_pull(spark: SparkSession, landed: DataFrame, index_snapshots: DataFrame, raw_root: str, report: str,
                   first_day: str, last_day: str, published: DataFrame | None = None) -> DataFrame:
    """Plan the pull and land each 'ingested' day's published file under its storage key below ``raw_root``.

    ``published`` holds the provider's files as (file_name, body); without it nothing is landed. The
    bodies are written byte for byte. A file that can't be written is listed in ``{report}/failed``,
    and the other days are done; since it isn't there, the next pull tries it again. Files landed
    earlier are not touched. An unreadable index counts as nothing published. Returns the plan.
    """
    plan = spend_pull_plan_for(spark, landed, index_snapshots, first_day, last_day)
    plan.write.mode("overwrite").parquet(f"{report}/plan")
    written = spark.read.parquet(f"{report}/plan")
    if published is not None:
        fetch = written.filter(F.col("status") == "ingested").join(published, "file_name")
        done = write_files(fetch.select(S.spend_file_key(F.col("day")).alias("source_file"), "body"), raw_root)
        done.filter("error is not null").write.mode("overwrite").parquet(f"{report}/failed")
    return written


def spend_pull_run_job(spark: SparkSession, tables: str) -> DataFrame:
    """Pull status of each day from 2025-03-02 to 2026-02-28 against the landed files and the index."""
    root = new_work_dir(spark, "spend-pull")
    return run_spend_pull(spark, read_table(spark, tables, "spend_files"), read_table(spark, tables, "spend_index"),
                          f"{root}/landing", f"{root}/report", "2025-03-02", "2026-02-28")


def spend_provider_files_job(spark: SparkSession, tables: str) -> DataFrame:
    """The landed spend files after a pull that fetches the provider's published ones.

    Files landed earlier stay as they were. A listed file that the provider lacks is tried again by the next pull.
    """
    root = new_work_dir(spark, "spend-pull")
    landed = read_table(spark, tables, "spend_files")
    run_spend_pull(spark, landed, read_table(spark, tables, "spend_index"), f"{root}/landing", f"{root}/report",
                   "2025-03-02", "2026-02-28", read_table(spark, tables, "spend_provider_files"))
    fetched = scan_raw_json(spark, f"{root}/landing")
    return landed.select("source_file", "body", F.lit(False).alias("landed_now")).union(
        fetched.select("source_file", "body", F.lit(True)))
