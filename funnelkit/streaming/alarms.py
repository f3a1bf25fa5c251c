"""Dead-letter alarm as a stream over the message attempt log.

Per message, Spark's state store keeps the first three distinct attempts (never more), in
partitions by message id, until the message's retention is over. The moment a message's first
three attempts are known to have failed it emits one dead letter with the third attempt's time.
Each micro-batch then adds its dead letters' five-minute window counts to the alarm table,
stored as a version per batch id, so the work per batch follows the batch's input. The attempt
log is read in attempt order, as it is written.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from funnelkit.operators import leads as L
from funnelkit.streaming.common import latest_version, run_until_caught_up, version_ids


class FirstAttempts(StatefulProcessor):
    """Keeps each message's first ``n`` attempts and reports it once when all of them failed.

    Repeats of an attempt count once. A message's record goes ``retention_ms`` after its last
    change, when the queue has dropped the message and no further attempt can follow.
    """

    def __init__(self, n: int, retention_ms: int):
        self.n, self.retention_ms = n, retention_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.first = handle.getValueState("first", "at array<long>, succeeded array<boolean>, error array<long>", self.retention_ms)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        known = set(zip(*self.first.get(), strict=True)) if self.first.exists() else set()
        first = sorted(known | {(r.at, r.succeeded, r.error) for r in rows})[:self.n]
        if set(first) != known:
            self.first.update(tuple(map(list, zip(*first, strict=True))))
        failed = lambda attempts: len(attempts) == self.n and not any(a[1] for a in attempts)
        if failed(first) and not failed(known):
            yield Row(message_id=key[0], dead_us=first[-1][0])


def dead_letters(attempts_stream: DataFrame, retention_days: float = L.DEAD_LETTER_RETENTION_DAYS) -> DataFrame:
    """A stream of (message_id, dead_at): one row per message, when it becomes a dead letter."""
    attempts = attempts_stream.select("message_id", F.unix_micros("attempted_at").alias("at"), "succeeded", F.xxhash64("error").alias("error"))
    step = FirstAttempts(L.DEAD_AFTER_FAILURES, max(round(retention_days * 86_400_000), 1))
    dead = attempts.groupBy("message_id").transformWithState(step, "message_id string, dead_us long", "append", "processingTime")
    return dead.select("message_id", F.timestamp_micros("dead_us").alias("dead_at"))


def alarm_stream(spark: SparkSession, attempts_stream: DataFrame, root: str, minutes: int = 5) -> None:
    """Add each batch's dead letters to ``root/alarm/batch=<id>``, window by window."""
    alarm_dir = f"{root}/alarm"

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = L.dead_letters_per_window(batch, minutes)
        previous = latest_version(spark, alarm_dir, batch_id)
        if previous is not None:
            counts = counts.unionByName(previous.select("window_start", "window_end", "dead_letters"))
        merged = counts.groupBy("window_start", "window_end").agg(F.sum("dead_letters").cast("bigint").alias("dead_letters"))
        merged.write.mode("overwrite").parquet(f"{alarm_dir}/batch={batch_id}")

    run_until_caught_up(dead_letters(attempts_stream), handle, f"{root}/_checkpoint/query")


def current_alarm(spark: SparkSession, root: str) -> DataFrame:
    """The alarm table after the newest processed batch."""
    ids = version_ids(spark, f"{root}/alarm")
    if not ids:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, dead_letters bigint")
    return spark.read.parquet(f"{root}/alarm/batch={max(ids)}")
