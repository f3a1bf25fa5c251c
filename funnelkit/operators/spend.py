"""Daily ad-spend files: flatten, deduplicate overlapping files, and profile the overlap.

Each landed file is a JSON array covering the 30 days up to its day, so one
(channel, date) appears in many files. Deduplication is a grouped ``min``/``max`` of
(source_file, pos), which aggregates map-side and is immune to hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions import json as J
from funnelkit.functions.times import parse_day
from funnelkit.operators.documents import array_of_objects

# A spend amount given as text must be a plain decimal number.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

SPEND_COLUMNS = ["date", "channel", "spend", "source_file"]


def flatten_spend(files: DataFrame) -> DataFrame:
    """(source_file, pos, date, channel, spend): one row per element of every usable file.

    A file is usable when its body is a JSON array whose elements are all objects;
    otherwise the whole file is skipped.
    """
    parsed = J.with_parsed(files.select("source_file", "body"), "body").drop("body")
    usable = parsed.filter(array_of_objects(F.col("v")))
    elements = usable.select(
        "source_file",
        F.posexplode(F.try_variant_get(F.col("v"), "$", "array<variant>")).alias("pos", "e"),
    )
    e = F.col("e")
    amount = J.field(e, "$.spend")
    amount_kind = J.kind(amount)
    amount_text = F.try_variant_get(amount, "$", "string")
    spend = (
        F.when(amount_kind == "NUMBER", F.try_variant_get(amount, "$", "double"))
        .when((amount_kind == "STRING") & amount_text.rlike(_DECIMAL_TEXT), amount_text.try_cast("double"))
    )
    return elements.select(
        "source_file",
        F.col("pos").cast("int").alias("pos"),
        parse_day(J.string_of(e, "$.date")).alias("date"),
        J.text_of(e, "$.channel").alias("channel"),
        spend.alias("spend"),
    )


def key_summary(rows: DataFrame, keep: str = "first") -> DataFrame:
    """(channel, date, copies, distinct_amounts, k): one grouped pass over the spend rows.

    ``k`` is the chosen element as a (source_file, pos, spend) struct: ``keep="first"``
    takes the lexicographically smallest file, then smallest position, so the oldest
    amount wins even over a revision or when null; ``keep="last"`` takes the newest
    file's element. Null keys group together. The rebuild derives the deduplicated
    table, the conflicts and the row counts from this one summary; unused columns are
    pruned when only one of them is wanted.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    pick = F.min if keep == "first" else F.max
    return rows.groupBy("channel", "date").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("spend").alias("distinct_amounts"),
        pick(F.struct("source_file", "pos", "spend")).alias("k"),
    )


def chosen_of(summary: DataFrame) -> DataFrame:
    """(date, channel, spend, source_file): the kept element of every key."""
    return summary.select("date", "channel", F.col("k.spend").alias("spend"), F.col("k.source_file").alias("source_file"))


def conflicts_of(summary: DataFrame) -> DataFrame:
    """(channel, date, distinct_amounts) for non-null keys whose files disagree on a non-null amount."""
    keyed = summary.filter(F.col("channel").isNotNull() & F.col("date").isNotNull())
    return keyed.filter(F.col("distinct_amounts") > 1).select("channel", "date", "distinct_amounts")


def stats_of(summary: DataFrame) -> DataFrame:
    """One row: rows before deduplication, distinct keys after it, and rows removed."""
    totals = summary.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).cast("bigint").alias("rows_after"),
    )
    return totals.withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))


def dedup_spend(rows: DataFrame, keep: str = "first") -> DataFrame:
    """One row per (channel, date), null keys grouping together; see ``key_summary`` for ``keep``."""
    return chosen_of(key_summary(rows, keep))


def spend_conflicts(rows: DataFrame) -> DataFrame:
    """(channel, date, distinct_amounts) for keys whose files disagree on a non-null amount."""
    return conflicts_of(key_summary(rows))


def spend_dedup_stats(rows: DataFrame) -> DataFrame:
    """One row: rows before deduplication, distinct keys after it, and rows removed."""
    return stats_of(key_summary(rows))


def spend_conflict_sample(conflicts: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` conflicting keys by (channel, date), each with the total conflict count."""
    first = conflicts.select("channel", "date").orderBy("channel", "date").limit(n)
    total = conflicts.agg(F.count(F.lit(1)).alias("total_conflicts"))
    # The total is a single row, so broadcasting it is bounded by construction.
    joined = first.withColumn("_one", F.lit(1)).join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one")
    return joined.select("channel", "date", F.col("total_conflicts").cast("bigint"))


def spend_overlap_profile(rows: DataFrame) -> DataFrame:
    """(channel, date, copies, files, amounts) before deduplication, null keys in own groups."""
    return rows.groupBy("channel", "date").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("source_file").alias("files"),
        F.countDistinct("spend").alias("amounts"),
    )


def listed_file_names(index_snapshots: DataFrame) -> DataFrame:
    """(file_name): names listed by the newest index snapshot.

    A JSON array lists its string elements; an object lists the strings of its
    ``files`` array; anything else lists nothing.
    """
    newest = index_snapshots.agg(F.max_by("body", "fetched_at").alias("body"))
    v = J.parse(F.col("body"))
    listed = F.when(J.starts_as_object(F.col("body")), F.try_variant_get(v, "$.files", "array<variant>")) \
        .otherwise(F.try_variant_get(v, "$", "array<variant>"))
    elements = F.coalesce(listed, F.array().cast("array<variant>"))
    names = newest.select(F.explode(elements).alias("e")).filter(F.schema_of_variant(F.col("e")) == "STRING")
    return names.select(F.try_variant_get(F.col("e"), "$", "string").alias("file_name")).distinct()


def spend_file_key(day: Column) -> Column:
    """Raw key of a day's spend file."""
    d = F.date_format(day, "yyyy-MM-dd")
    return F.concat(F.lit("raw/ad_spend/dt="), d, F.lit("/spend_data_"), d, F.lit(".json"))


def spend_pull_plan(days: DataFrame, landed_files: DataFrame, index_snapshots: DataFrame) -> DataFrame:
    """(day, status, file_name): already_ingested, not_yet_available or ingested, first match wins."""
    planned = days.select("day", F.concat(F.lit("spend_data_"), F.date_format("day", "yyyy-MM-dd"),
                                          F.lit(".json")).alias("file_name"), spend_file_key(F.col("day")).alias("_key"))
    landed = landed_files.select(F.col("source_file").alias("_key")).distinct().withColumn("_landed", F.lit(True))
    listed = listed_file_names(index_snapshots).withColumn("_listed", F.lit(True))
    joined = planned.join(landed, "_key", "left").join(listed, "file_name", "left")
    status = (
        F.when(F.col("_landed"), F.lit("already_ingested"))
        .when(F.col("_listed").isNull(), F.lit("not_yet_available"))
        .otherwise(F.lit("ingested"))
    )
    return joined.select("day", status.alias("status"), "file_name")
