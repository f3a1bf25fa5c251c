"""Writes pages as WARC archives and reads archives back, whatever their payloads hold."""

from __future__ import annotations

import unicodedata
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.llm.frames import written
from funnelkit.session import new_work_dir
from funnelkit.tables import read_table

MAGIC = "WARC/1.1\r\n"
BREAK = "\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Records in one archive file at most; a reader sorts the boundaries of a file together.
RECORDS_PER_FILE = 100_000


def base32_sha1(text: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in upper-case base 32."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(text), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*digits)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, folder: str, compression: str = "none") -> None:
    """Write each of ``pages`` (page_id, url, html) as a record to archives in ``folder``.

    ``compression`` is ``none``, or ``gzip`` for files that take less room but that a single task each reads.

    Of pages with equal payloads, the one with the largest page_id becomes the response, and the
    others become revisits that refer to it and leave the payload out. Pages that share this
    page_id are all responses. A null html is an empty payload.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    uri = escaped(F.coalesce(F.col("url").cast("string"), F.lit("")))
    pages = pages.select(F.col("page_id").cast("long"), uri.alias("uri"), html.alias("html"), base32_sha1(html).alias("digest"))
    kept = pages.groupBy("digest").agg(F.max("page_id").alias("kept"))
    pages = pages.join(kept, "digest")
    again = ~F.col("page_id").eqNullSafe(F.col("kept"))
    size = F.octet_length("html").cast("string")
    fields = {
        "WARC-Type": F.when(again, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page_id")),
        "WARC-Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(again, REVISIT),
        "WARC-Refers-To": F.when(again, _record_id(F.col("kept"))),
        "X-Payload-Length": size,
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.when(again, "0").otherwise(size),
    }
    # concat_ws leaves out the fields that are null.
    header = F.concat_ws(BREAK, *[F.concat(F.lit(f"{k}: "), v) for k, v in fields.items()])
    record = F.concat(F.lit(MAGIC), header, F.lit(2 * BREAK), F.when(again, "").otherwise(F.col("html")), F.lit(BREAK))
    pages.select(record.alias("value")).write.option("lineSep", BREAK).option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder, compression=compression)


def _field(name: str) -> Column:
    """A field of the header, whose lines end in CR LF and in nothing else."""
    return F.nullif(F.regexp_extract("header", rf"(?is)(?:\A|\r\n){name}: *(.*?) *(?:\r\n|\z)", 1), F.lit(""))


def escaped(uri: Column) -> Column:
    """``uri`` with every control character and every kind of space or line break as percent escapes."""
    odd = [chr(c) for c in range(0x3001) if not chr(c).isprintable() and unicodedata.category(chr(c)) != "Cn" or chr(c).isspace()]
    escapes = F.create_map(*[F.lit(x) for c in odd for x in (c, quote(c))])
    spelled = F.array_join(F.transform(F.split(uri, ""), lambda c: F.coalesce(F.try_element_at(escapes, c), c)), "")
    return F.when(uri.rlike(r"[\p{C}\p{Z}]"), spelled).otherwise(uri)


def _candidates(spark: SparkSession, folder: str, with_payload: bool) -> DataFrame:
    """A row for each place in the archives that looks like the start of a record.

    What follows it up to the next such place is ``whole`` if it is as long as its header says.
    """
    found = spark.read.option("lineSep", MAGIC).text(folder).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), F.substring_index("value", 2 * BREAK, 1).alias("header"))
    content = _field("Content-Length").try_cast("long")
    found = found.withColumns({"bytes": F.octet_length("value"), "needed": F.octet_length("header") + content + 4 * len(BREAK)})
    whole = F.coalesce(F.col("needed") == F.col("bytes"), F.lit(False))
    body = F.expr("substring(value, length(header) + 5, length(value) - length(header) - 8)")
    return found.select("file", "block", "row", "bytes", "needed", "header", whole.alias("whole"),
                        F.when(whole, F.octet_length(body)).alias("body_bytes"), F.when(whole, base32_sha1(body)).alias("body_digest"),
                        F.when(F.lit(with_payload) | ~whole, F.col("value")).alias("value"))


def _reachable(breaks: DataFrame) -> DataFrame:
    """The ``breaks`` (file, at, to) that a walk from each file's first one meets, by pointer jumping.

    Every round doubles the distance that the pointers ``to`` span.
    """
    reached = breaks.groupBy("file").agg(F.min("at").alias("at"))
    jumps, n = breaks.select("file", "at", "to").filter("to is not null"), -1
    while (now := reached.count()) != n:
        n = now
        reached = written(reached.union(reached.join(jumps, ["file", "at"]).select("file", F.col("to").alias("at"))).distinct(), "reached")
        after = jumps.select("file", F.col("at").alias("to"), F.col("to").alias("next"))
        jumps = written(jumps.join(after, ["file", "to"]).select("file", "at", F.col("next").alias("to")), "jumps")
    return reached


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the archives in ``folder``.

    Tasks split uncompressed files wherever a record could begin, also inside payloads. A record is real if
    the chain of lengths from the start of its file leads to it; anything else belongs to the
    payload around it. What follows a damaged length is not reachable and left out.

    Rows (page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload): for a
    revisit, size and digest are those of the payload it refers to, and ``payload`` is null.
    """
    found = written(_candidates(spark, folder, with_payload), "record_candidates")
    order = Window.partitionBy("file").orderBy("block", "row")
    # A file's first row is what stands before the first record: nothing.
    spots = found.select("file", "block", "row", "bytes", "needed", "whole").withColumns({
        "at": F.row_number().over(order) - 1, "end": F.sum(F.col("bytes") + len(MAGIC)).over(order)})
    spots = spots.filter("at > 0").withColumn("start", F.col("end") - F.col("bytes") - 2 * len(MAGIC))
    later = Window.partitionBy("file").orderBy("at").rowsBetween(0, Window.unboundedFollowing)
    spots = written(spots.withColumn("break", F.min(F.when(~F.col("whole"), F.col("at"))).over(later)), "record_spots")

    # Only where a record is not whole can the chain skip a candidate.
    target = spots.select("file", F.col("start").alias("next"), F.col("at").alias("target"), F.col("break").alias("to"))
    breaks = spots.filter("not whole").withColumn("next", F.col("start") + len(MAGIC) + F.col("needed"))
    size = spots.groupBy("file").agg(F.max("at").alias("last"), (F.max("end") - len(MAGIC)).alias("size"))
    breaks = breaks.select("file", "at", "next").join(target, ["file", "next"], "left").join(size, "file")
    ends = F.col("next") == F.col("size")
    breaks = written(breaks.select("file", "at", "to", F.coalesce("target", F.col("last") + 1).alias("target"),
                                   (F.col("target").isNotNull() | F.coalesce(ends, F.lit(False))).alias("sound")), "record_breaks")
    owners = breaks.join(_reachable(breaks), ["file", "at"]).select(
        "file", F.col("at").alias("owner"), "sound", F.explode(F.sequence("at", F.col("target") - 1)).alias("at"))

    rows = found.join(spots.select("file", "block", "row", "at"), ["file", "block", "row"])
    plain = rows.join(owners, ["file", "at"], "left_anti").filter("whole")
    parts = rows.join(owners.filter("sound"), ["file", "at"]).groupBy("file", "owner").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("at", "value")))["value"], MAGIC).alias("value"))
    joined = parts.withColumn("header", F.substring_index("value", 2 * BREAK, 1))
    body = F.expr("substring(value, length(header) + 5, length(value) - length(header) - 8)")
    joined = joined.select("header", F.octet_length(body).alias("body_bytes"), base32_sha1(body).alias("body_digest"), "value")
    records = plain.select("header", "body_bytes", "body_digest", "value").union(joined)

    page = lambda name: F.regexp_extract(_field(name), "<urn:page:(.*)>", 1).try_cast("long")
    revisit = _field("WARC-Type") == "revisit"
    return records.select(
        page("WARC-Record-ID").alias("page_id"), _field("WARC-Target-URI").alias("url"), _field("WARC-Type").alias("record_type"),
        F.when(revisit, page("WARC-Refers-To")).alias("refers_to"),
        F.when(revisit, _field("X-Payload-Length").try_cast("long")).otherwise(F.col("body_bytes").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.replace(_field("WARC-Payload-Digest"), F.lit("sha1:"), F.lit(""))).otherwise(F.col("body_digest")).alias("payload_digest"),
        F.when(~revisit & F.lit(with_payload), body).alias("payload"))


def archive_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every page as its record in freshly written archives tells it."""
    folder = new_work_dir(spark, "archives")
    write_archives(read_table(spark, tables, "pages"), folder, compression="gzip")
    return read_archives(spark, folder, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
