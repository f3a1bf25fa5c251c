"""Video host feeds: snapshot tables, pulled events, per-media cursors and pull reports.

Events are kept when they are newer than their media's ingestion cursor. Per-media
work (cursor joins, newest-k, counts) uses broadcast cursors and map-side partial
aggregation, so the media holding most events never lands in a single task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions import json as J
from funnelkit.functions.times import parse_instant
from funnelkit.operators.wide import widened
from funnelkit.sources.raw_files import media_id_from_path, snapshot_kind

EVENTS_PER_PULL = 1000

METADATA_COLUMNS = ["media_id", "hashed_id", "name", "type", "duration", "created", "updated", "status",
                    "source_file"]


def _objects(df: DataFrame, text_col: str) -> DataFrame:
    parsed = J.with_parsed(df, text_col)
    return parsed.filter(J.is_object_text(F.col(text_col), F.col("v")))


def snapshots_of_kind(snapshots: DataFrame, kind: str) -> DataFrame:
    """Snapshot files of one kind with ``media_id`` from their path."""
    kinded = snapshots.withColumn("kind", snapshot_kind(F.col("source_file")))
    return kinded.filter(F.col("kind") == kind).withColumn("media_id", media_id_from_path(F.col("source_file")))


def media_metadata(snapshots: DataFrame) -> DataFrame:
    """One typed row per metadata snapshot that is a JSON object (one per media per day)."""
    docs = _objects(snapshots_of_kind(snapshots, "metadata"), "body")
    v = F.col("v")
    return docs.select(
        "media_id",
        F.coalesce(J.non_empty(J.string_of(v, "$.hashedId")), J.text_of(v, "$.hashed_id")).alias("hashed_id"),
        J.text_of(v, "$.name").alias("name"),
        J.text_of(v, "$.type").alias("type"),
        J.number_of(v, "$.duration").alias("duration"),
        parse_instant(J.text_of(v, "$.created")).alias("created"),
        parse_instant(J.text_of(v, "$.updated")).alias("updated"),
        J.text_of(v, "$.status").alias("status"),
        "source_file",
    )


_NODE = "array<struct<path:string,value:variant,raw:string>>"


def _fields(value: Column, raw: Column, prefix: Column) -> Column:
    """An object's fields as nodes: path, value as Variant, and its JSON text.

    The Variant gives each value's kind; the text, from Spark's JSON reader, keeps
    numbers as the document spells them (``1.0`` stays ``1.0``).
    """
    texts = F.from_json(raw, "map<string,string>")
    fields = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
    return F.transform(fields, lambda f: F.struct(
        F.concat(prefix, f["key"]).alias("path"), f["value"].alias("value"), F.element_at(texts, f["key"]).alias("raw"))).cast(_NODE)


def document_leaves(value: Column, body: Column) -> Column:
    """All leaves of a parsed JSON object as an array of (path, value, raw), path being its keys joined by dots.

    Objects are entered level by level within the row, so documents of any depth take one pass; a
    document has no more levels than opening braces. Arrays are leaves, and empty objects vanish.
    """
    is_object = lambda node: F.coalesce(F.schema_of_variant(node["value"]).startswith("OBJECT"), F.lit(False))

    def enter(found: Column, _: Column) -> Column:
        deeper = F.transform(F.filter(found["open"], is_object), lambda n: _fields(n["value"], n["raw"], F.concat(n["path"], F.lit("."))))
        leaves = F.filter(found["open"], lambda n: ~is_object(n))
        return F.struct(F.flatten(deeper).cast(_NODE).alias("open"), F.concat(found["leaves"], leaves).cast(_NODE).alias("leaves"))

    braces = F.length(body) - F.length(F.replace(body, F.lit("{"), F.lit("")))
    start = F.struct(_fields(value, body, F.lit("")).alias("open"), F.array().cast(_NODE).alias("leaves"))
    return F.aggregate(F.sequence(F.lit(1), F.greatest(braces, F.lit(1))), start, enter, lambda found: found["leaves"])


def _engagement_leaves(snapshots: DataFrame) -> DataFrame:
    docs = _objects(snapshots_of_kind(snapshots, "engagement"), "body")
    return docs.select("source_file", "media_id", document_leaves(F.col("v"), F.col("body")).alias("leaves"))


def engagement_leaf_values(snapshots: DataFrame) -> DataFrame:
    """(source_file, media_id, path, value_json): one row per leaf of each engagement object; JSON null is 'null'."""
    leaf = _engagement_leaves(snapshots).select("source_file", "media_id", F.inline("leaves"))
    text = F.when(J.kind(F.col("value")) == "STRING", F.to_json("value")).otherwise(F.coalesce("raw", F.lit("null")))
    return leaf.select("source_file", "media_id", "path", text.alias("value_json"))


def media_engagement(snapshots: DataFrame) -> DataFrame:
    """One row per readable engagement snapshot, with a text column for every leaf path that any of them has."""
    values = F.map_from_entries(F.transform("leaves", lambda n: F.struct(n["path"], n["raw"])))
    return widened(_engagement_leaves(snapshots).select("source_file", "media_id", values.alias("values")), "values")


def media_events(events: DataFrame) -> DataFrame:
    """One row per readable event, repeats kept, with a column for every top-level key that any event has.

    ``media_id`` and ``pulled_at`` are those of the pull, and ``received_at`` is a time; all other
    columns hold text.
    """
    values = F.from_json(F.col("event"), "map<string,string>").alias("values")
    return widened(parse_events(events).select("media_id", "pulled_at", "received_at", values), "values")


def parse_events(events: DataFrame) -> DataFrame:
    """Pulled events whose text is a JSON object, with ``v`` and the typed ``received_at``."""
    parsed = _objects(events, "event")
    return parsed.withColumn("received_at", parse_instant(J.string_of(F.col("v"), "$.received_at")))


def _nested_json(variant, path: str, raw):
    """JSON text of a field: absent -> null; strings quoted; null -> 'null'; others as written."""
    value = J.field(variant, path)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(J.kind(value) == "STRING", F.to_json(value))
        .otherwise(F.coalesce(raw, F.lit("null")))
    )


def media_event_fields(events: DataFrame) -> DataFrame:
    """Typed event rows; nested values kept as JSON text, media id from the pull, no dedup.

    Nested values are taken as text by Spark's JSON reader, which keeps numbers as
    the document spells them; the Variant decides presence and kind.
    """
    e = parse_events(events).withColumn(
        "_raw", F.from_json(F.col("event"), "struct<conversion_data:string, tags:string>"))
    v = F.col("v")
    return e.select(
        "media_id", "pulled_at", "received_at",
        J.string_of(v, "$.event_key").alias("event_key"),
        J.string_of(v, "$.visitor_key").alias("visitor_key"),
        J.number_of(v, "$.percent_viewed").alias("percent_viewed"),
        _nested_json(v, "$.conversion_data", F.col("_raw.conversion_data")).alias("conversion_data"),
        _nested_json(v, "$.tags", F.col("_raw.tags")).alias("tags"),
    )


def media_event_key_profile(events: DataFrame) -> DataFrame:
    """(key, events): how many object events carry each top-level key."""
    e = _objects(events, "event")
    keys = F.array_distinct(F.map_keys(F.try_variant_get(F.col("v"), "$", "map<string,variant>")))
    return e.select(F.explode(keys).alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("events"))


def parse_cursors(cursors: DataFrame) -> DataFrame:
    """(media_id, cursor) as instants: text is parsed (null when invalid), timestamps stay as they are."""
    cursor = F.col("cursor")
    if cursors.schema["cursor"].dataType.typeName() != "timestamp":
        cursor = parse_instant(cursor)
    return cursors.select("media_id", cursor.alias("cursor"))


def _with_cursor(parsed_events: DataFrame, cursors: DataFrame) -> DataFrame:
    c = parse_cursors(cursors).withColumnRenamed("media_id", "_c_media")
    return parsed_events.join(c, parsed_events["media_id"] == c["_c_media"], "left").drop("_c_media")


def new_events(events: DataFrame, cursors: DataFrame) -> DataFrame:
    """Parsed events newer than their media's cursor; no cursor or no time keeps the event."""
    e = _with_cursor(parse_events(events), cursors)
    keep = F.col("cursor").isNull() | F.col("received_at").isNull() | (F.col("received_at") > F.col("cursor"))
    return e.filter(keep)


def incremental_media_events(events: DataFrame, cursors: DataFrame) -> DataFrame:
    """(media_id, pulled_at, received_at, event) for every new event row, repeats kept."""
    return new_events(events, cursors).select("media_id", "pulled_at", "received_at", "event")


def newest_events(new: DataFrame, k: int | None = EVENTS_PER_PULL) -> DataFrame:
    """(media_id, rank, event_key, received_at, event) for the ``k`` newest new events per media.

    Ranked by time descending (null last), then event key ascending (null last). The
    rank filter lets Spark cut each task's candidates to ``k`` per media before the
    shuffle, so a media with most of the events ships at most ``k`` rows per task.
    """
    ranked = new.withColumn("event_key", J.string_of(F.col("v"), "$.event_key"))
    order = Window.partitionBy("media_id").orderBy(
        F.col("received_at").desc_nulls_last(), F.col("event_key").asc_nulls_last())
    ranked = ranked.withColumn("rank", F.row_number().over(order))
    if k is not None:
        ranked = ranked.filter(F.col("rank") <= k)
    return ranked.select("media_id", F.col("rank").cast("int"), "event_key", "received_at", "event")


def advance_cursor(new: DataFrame, cursors: DataFrame) -> DataFrame:
    """(media_id, cursor, advanced): the greatest of the old cursor and the new events' times."""
    newest = new.filter(F.col("received_at").isNotNull()).groupBy("media_id").agg(
        F.max("received_at").alias("_newest"))
    old = parse_cursors(cursors).withColumnRenamed("cursor", "_old")
    joined = old.join(newest, "media_id", "full")
    cursor = F.greatest(F.col("_old"), F.col("_newest"))
    advanced = F.coalesce(cursor > F.col("_old"), F.col("_old").isNull())
    return joined.select("media_id", cursor.alias("cursor"), advanced.alias("advanced")).filter(
        F.col("cursor").isNotNull())


def media_pull_summary(events: DataFrame, cursors: DataFrame, new: DataFrame,
                       k: int | None = EVENTS_PER_PULL) -> DataFrame:
    """(media_id, new_events, landed_events) for every media in the cursors or the events."""
    tracked = cursors.select("media_id").unionByName(events.select("media_id")).distinct()
    counts = new.groupBy("media_id").agg(F.count(F.lit(1)).alias("_n"))
    out = tracked.join(counts, "media_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return out.select("media_id", n.alias("new_events"), (n if k is None else F.least(n, F.lit(k))).cast("bigint").alias("landed_events"))


def media_visitor_reach_approx(events: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """(media_id, visitors_estimate): HyperLogLog++ estimate of distinct visitor keys per media."""
    e = _objects(events, "event").withColumn("_visitor", J.string_of(F.col("v"), "$.visitor_key"))
    return e.filter(F.col("_visitor").isNotNull()).groupBy("media_id").agg(
        F.approx_count_distinct("_visitor", relative_error).cast("double").alias("visitors_estimate"))


def media_performance(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each media's current name, duration and play count beside its distinct events, viewers and mean share watched.

    The newest readable snapshot of each kind gives the current values, even where it lacks one. A
    viewer counts with the greatest share of the media they watched. Events pulled twice count once,
    and media known only from unreadable documents have a row too.
    """
    def newest(kind: str, *values: Column) -> DataFrame:
        docs = _objects(snapshots_of_kind(snapshots, kind), "body").select("media_id", "written_at", "source_file", F.struct(*values).alias("s"))
        return docs.groupBy("media_id").agg(F.max_by("s", F.struct("written_at", "source_file")).alias("s")).select("media_id", "s.*")

    v = F.col("v")
    plays = J.field(v, "$.stats.play_count")
    metadata = newest("metadata", J.string_of(v, "$.name").alias("name"), J.number_of(v, "$.duration").alias("duration"))
    engagement = newest("engagement", F.when(F.schema_of_variant(plays) == "BIGINT", F.try_variant_get(plays, "$", "bigint")).alias("play_count"))

    # One row per event and one per viewer, so that a single pass counts both without gathering a media in one task.
    fields = media_event_fields(events).select("media_id", F.explode(F.array(
        F.struct(F.lit(False).alias("is_viewer"), F.col("event_key").alias("key"), F.lit(None).cast("double").alias("viewed")),
        F.struct(F.lit(True).alias("is_viewer"), F.col("visitor_key").alias("key"), F.col("percent_viewed").alias("viewed")))).alias("e"))
    distinct = fields.select("media_id", "e.*").filter("key is not null").groupBy("media_id", "is_viewer", "key").agg(F.max("viewed").alias("viewed"))
    counts = distinct.groupBy("media_id").agg(
        F.count_if(~F.col("is_viewer")).alias("events"), F.count_if("is_viewer").alias("viewers"), F.avg("viewed").alias("mean_viewed"))

    media = events.select("media_id")
    for kind in ("metadata", "engagement"):
        media = media.union(snapshots_of_kind(snapshots, kind).select("media_id"))
    joined = media.filter("media_id is not null").distinct()
    for part in (metadata, engagement, counts):
        joined = joined.join(part, "media_id", "left")
    return joined.select("media_id", "name", "duration", "play_count", F.coalesce("events", F.lit(0)).alias("events"),
                         F.coalesce("viewers", F.lit(0)).alias("viewers"), "mean_viewed")
