"""Pulled video events as a stream, filtered against each media's moving cursor.

Pulls are handled in ``pulled_at`` order. The cursor a pull is compared with is the
greatest of the stored cursor and the event times of all earlier pulls: an event an
earlier pull dropped was at or below that pull's cursor, so taking every earlier
event into the maximum gives the same cursor as taking only the kept ones. Per media
the state is therefore three values (last pull, maximum time before it, maximum time
in it), stored per batch id under the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelkit.operators import media as MD
from funnelkit.streaming.common import latest_version, run_until_caught_up

STATE_SCHEMA = T.StructType([
    T.StructField("media_id", T.StringType()),
    T.StructField("last_pull", T.TimestampType()),
    T.StructField("max_before", T.TimestampType()),
    T.StructField("max_at", T.TimestampType()),
])


def keep_against_moving_cursor(events: DataFrame, cursors: DataFrame, state: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Kept event rows of one batch and the new per-media state.

    ``events`` are raw video_events rows; ``state`` is the previous state (or None).
    """
    spark = events.sparkSession
    if state is None:
        state = spark.createDataFrame([], STATE_SCHEMA)
    parsed = MD.parse_events(events)
    pulls = parsed.groupBy("media_id", "pulled_at").agg(F.max("received_at").alias("_pmax"))
    earlier = Window.partitionBy("media_id").orderBy("pulled_at").rowsBetween(Window.unboundedPreceding, -1)
    pulls = pulls.withColumn("_batch_before", F.max("_pmax").over(earlier))
    base = MD.parse_cursors(cursors).withColumnRenamed("cursor", "_c0")
    pulls = pulls.join(state, "media_id", "left").join(base, "media_id", "left")
    same_pull = F.col("last_pull").isNotNull() & (F.col("pulled_at") <= F.col("last_pull"))
    cursor = F.when(same_pull, F.greatest("_c0", "max_before")).otherwise(
        F.greatest("_c0", "max_before", "max_at", "_batch_before"))
    per_pull = pulls.select("media_id", "pulled_at", cursor.alias("_cursor"))
    rows = parsed.join(per_pull, ["media_id", "pulled_at"], "left")
    keep = F.col("_cursor").isNull() | F.col("received_at").isNull() | (F.col("received_at") > F.col("_cursor"))
    kept = rows.filter(keep).select("media_id", "pulled_at", "received_at", "event")

    newest = parsed.groupBy("media_id").agg(F.max("pulled_at").alias("_bp"))
    stats = parsed.join(newest, "media_id").groupBy("media_id", "_bp").agg(
        F.max(F.when(F.col("pulled_at") < F.col("_bp"), F.col("received_at"))).alias("_below"),
        F.max(F.when(F.col("pulled_at") == F.col("_bp"), F.col("received_at"))).alias("_at"),
    )
    merged = state.join(stats, "media_id", "full")
    moved = F.col("_bp").isNotNull() & (F.col("last_pull").isNull() | (F.col("_bp") > F.col("last_pull")))
    new_state = merged.select(
        "media_id",
        F.when(moved, F.col("_bp")).otherwise(F.col("last_pull")).alias("last_pull"),
        F.when(moved, F.greatest("max_before", "max_at", "_below")).otherwise(
            F.greatest("max_before", "_below")).alias("max_before"),
        F.when(moved, F.col("_at")).otherwise(F.greatest("max_at", "_at")).alias("max_at"),
    )
    return kept, new_state


def ingest_stream(spark: SparkSession, events_stream: DataFrame, cursors: DataFrame, root: str) -> None:
    """Append kept events to ``root/events/batch=<id>`` and state to ``root/_checkpoint/cursor_state``."""
    state_dir = f"{root}/_checkpoint/cursor_state"

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = latest_version(spark, state_dir, batch_id)
        kept, new_state = keep_against_moving_cursor(batch, cursors, previous)
        kept.write.mode("overwrite").parquet(f"{root}/events/batch={batch_id}")
        new_state.write.mode("overwrite").parquet(f"{state_dir}/batch={batch_id}")

    run_until_caught_up(events_stream, handle, f"{root}/_checkpoint/query")


def ingested_events(spark: SparkSession, root: str) -> DataFrame:
    """Every event row the stream kept."""
    return spark.read.parquet(f"{root}/events").select("media_id", "pulled_at", "received_at", "event")


def kept_events_batch(events: DataFrame, cursors: DataFrame) -> DataFrame:
    """The stream's final result computed in one batch: per pull, compare with the prefix maximum."""
    kept, _ = keep_against_moving_cursor(events, cursors, None)
    return kept
