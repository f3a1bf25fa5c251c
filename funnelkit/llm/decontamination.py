"""Finds benchmark passages in documents by a prefix-filtered join.

An item is covered by windows of 13 consecutive words (or one window, if it is shorter). A
document can hold a window only if it holds all its three-word shingles, and so the rarest of
them. That one alone is joined: it is the window's necessary prefix when its shingles are
ordered by how often the corpus holds them. The words around each match are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelkit.llm.frames import fresh_name, row_key, written
from funnelkit.llm.words import LETTERS, LOWER, chunks, find_words, shingles
from funnelkit.tables import read_table

WINDOW = 13
SHINGLE = 3
# One word in so many may come from items before a document counts as contaminated.
HIT_SHARE = 20
# Bits of the filter that tells tasks which shingles to look at; its size doesn't depend on the data.
FILTER_BITS = 1 << 23


def _clean(data: np.ndarray) -> bytes:
    return np.where(LETTERS[data], LOWER[data], 0x20).astype(np.uint8).tobytes()


def item_windows(texts: pa.Array) -> pa.Array:
    """Each item's words and the hashes of its shingles, which are as short as the item if need be."""
    words, tokens = [], []
    # One row at a time, since a chunk can hold several short texts.
    for chunk in (next(chunks(texts.slice(row, 1))) for row in range(len(texts))):
        found = find_words(chunk, LETTERS, LOWER)
        words.append([w.decode() for w in _clean(chunk.data).split()])
        tokens.append(shingles(found, min(SHINGLE, max(len(found.hashes), 1)))[0].view(np.int64))
    return pa.StructArray.from_arrays([pa.array(words, pa.list_(pa.string())), pa.array(tokens, pa.list_(pa.int64()))], ["words", "tokens"])


ITEM = T.StructType([T.StructField("words", T.ArrayType(T.StringType())), T.StructField("tokens", T.ArrayType(T.LongType()))])


def token_filter(tokens: DataFrame) -> np.ndarray:
    """A bit table of the column ``token``; at most FILTER_BITS / 64 rows reach the driver."""
    bit = F.col("token").bitwiseAND(F.lit(FILTER_BITS - 1))
    one = F.expr("shiftleft(1L, cast(token & 63 as int))")
    rows = tokens.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(one).alias("bits")).collect()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    for row in rows:
        table[row["at"]] = row.bits
    return table.view(np.uint64)


def _look_up(table: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    bit = tokens & np.uint64(FILTER_BITS - 1)
    return (table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def token_counts(docs: DataFrame, table: np.ndarray, widths: list[int]) -> DataFrame:
    """How often the texts hold each shingle that ``table`` lets through: rows (token, n)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for chunk in chunks(batch.column(0)):
                words = find_words(chunk, LETTERS, LOWER)
                for width in widths:
                    tokens = shingles(words, width)[0]
                    found.append(tokens[_look_up(table, tokens)])
            tokens, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(n.astype(np.int64))], ["token", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


def prefix_segments(items: DataFrame, docs: DataFrame) -> DataFrame:
    """The stretches of item words that join documents by one shingle each.

    Neighbouring windows often have the same rarest shingle; together they make one segment. Rows
    (item, token, offset, words, window): the joined shingle begins at ``offset`` in ``words``, and
    a match counts from ``window`` words on.
    """
    tokens = items.select("item", F.posexplode("tokens").alias("at", "token"), F.least(F.size("words"), F.lit(SHINGLE)).alias("width"))
    widths = [r.width for r in tokens.select("width").distinct().collect()]
    counts = token_counts(docs, token_filter(tokens), widths)
    rank = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token", "at")
    ranks = tokens.join(counts, "token", "left").groupBy("item").agg(F.collect_list(F.struct("at", rank.alias("rank"))).alias("ranks"))
    ranked = items.join(ranks, "item").withColumn("ranks", F.sort_array("ranks")["rank"])
    window = F.least(F.size("words"), F.lit(WINDOW))
    per_window = window - F.least(F.size("words"), F.lit(SHINGLE)) + 1
    starts = F.sequence(F.lit(0), F.size("words") - window)
    rarest = F.transform(starts, lambda i: F.struct(i.alias("start"), F.array_min(F.slice("ranks", i + 1, per_window)).alias("rank")))
    found = ranked.select("item", "words", window.alias("window"), F.explode(rarest).alias("w"))
    found = found.groupBy("item", F.col("w.rank.token").alias("token"), F.col("w.rank.at").alias("at")).agg(
        F.min("w.start").alias("start"), F.max("w.start").alias("stop"), F.first("words").alias("words"), F.first("window").alias("window"))
    return found.select("item", "token", (F.col("at") - F.col("start")).alias("offset"), "window",
                        F.slice("words", F.col("start") + 1, F.col("stop") - F.col("start") + F.col("window")).alias("words"))


def document_matches(table: np.ndarray, widths: list[int]):
    """A function from texts to their word counts and to what stands around each shingle that ``table`` lets through."""
    def find(texts: pa.Array) -> pa.Array:
        counts, rows = [np.zeros(0, np.int64)], []
        for chunk in chunks(texts):
            words = find_words(chunk, LETTERS, LOWER)
            n = np.bincount(words.text, minlength=len(chunk.offsets) - 1)
            first = np.cumsum(n) - n
            matches: list[list[dict]] = [[] for _ in n]
            for width in widths:
                tokens, at = shingles(words, width)
                for i in np.flatnonzero(_look_up(table, tokens)):
                    text = words.text[at[i]]
                    low = max(at[i] - WINDOW + width, first[text])
                    high = min(at[i] + WINDOW, first[text] + n[text])
                    matches[text].append({"token": int(tokens[i].view(np.int64)), "at": int(at[i] - first[text]), "lead": int(at[i] - low),
                                          "around": _clean(chunk.data[words.starts[low]:words.ends[high - 1]]).decode()})
            counts.append(n)
            rows += matches
        return pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), pa.array(rows, MATCHES)], ["n_words", "matches"])

    return find


MATCHES = pa.list_(pa.struct([("token", pa.int64()), ("at", pa.int32()), ("lead", pa.int32()), ("around", pa.string())]))
DOCUMENT = "struct<n_words: bigint, matches: array<struct<token: bigint, at: int, lead: int, around: string>>>"


def common_run(around: pa.Array, lead: pa.Array, words: pa.Array, offset: pa.Array, window: pa.Array) -> pa.Array:
    """How far item and document agree left and right of the joined shingle's first word, if that fills a window."""
    out = []
    for text, i, item, j, least in zip(*[c.to_pylist() for c in (around, lead, words, offset, window)], strict=True):
        text = text.split()
        left = right = 0
        while left < min(i, j) and text[i - left - 1] == item[j - left - 1]:
            left += 1
        while right < min(len(text) - i, len(item) - j) and text[i + right] == item[j + right]:
            right += 1
        out.append({"left": left, "right": right} if left + right >= least and right else None)
    return pa.array(out, pa.struct([("left", pa.int32()), ("right", pa.int32())]))


def _covered(spans: Column) -> Column:
    """How many positions the (start, stop) spans cover together."""
    add = lambda s, x: F.struct((s["n"] + F.greatest(F.lit(0), x["stop"] - F.greatest(s["upto"], x["start"]))).alias("n"),
                                F.greatest(s["upto"], x["stop"]).alias("upto"))
    return F.aggregate(F.array_sort(spans), F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")), add, lambda s: s["n"])


def item_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """For every distinct row (doc_id, text): its words, the words inside item passages, and the items.

    Words are runs of ASCII letters and digits and of all other characters beyond ASCII, without
    case for A to Z. Null texts have no words, and items without words match nothing. Rows
    (row, n_words, n_hit, item_ids), ``row`` being the row's key; equal rows give one row. Items of
    equal words are searched once.
    """
    read = items.select("item_id", F.arrow_udf(item_windows, ITEM).asNondeterministic()(F.col("text").cast("string")).alias("i"))
    read = written(read.select("item_id", "i.*", F.md5(F.array_join("i.words", " ")).alias("item")).filter(F.size("words") > 0), "items")
    segments = written(prefix_segments(read.select("item", "words", "tokens").dropDuplicates(["item"]), docs), "segments")
    widths = [r.width for r in segments.select(F.least("window", F.lit(SHINGLE)).alias("width")).distinct().collect()]

    find = F.arrow_udf(document_matches(token_filter(segments), widths), DOCUMENT).asNondeterministic()
    scanned = written(docs.select(row_key().alias("row"), find(F.col("text").cast("string")).alias("d")).select("row", "d.*"), "scanned_documents")
    run = F.arrow_udf(common_run, "struct<left: int, right: int>").asNondeterministic()
    matches = scanned.select("row", F.inline("matches")).join(segments, "token")
    matches = matches.withColumn("run", run("around", "lead", "words", "offset", "window")).filter("run is not null")
    span = F.struct((F.col("at") - F.col("run.left")).alias("start"), (F.col("at") + F.col("run.right")).alias("stop"))
    found = matches.groupBy("row").agg(_covered(F.collect_set(span)).cast("long").alias("n_hit"), F.collect_set("item").alias("found"))
    ids = (found.select("row", F.explode("found").alias("item")).join(read.select("item", "item_id"), "item")
           .groupBy("row").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    found = found.drop("found").join(ids, "row")
    return scanned.select("row", "n_words").distinct().join(found, "row", "left").select(
        "row", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.expr("cast(array() as array<string>)")).alias("item_ids"))


def _contaminated() -> Column:
    return (F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those of which a twentieth or more stands in benchmark items; other rows stay unchanged."""
    key = fresh_name(docs, "row")
    bad = item_hits(docs, items).filter(_contaminated()).select(F.col("row").alias(key))
    return docs.withColumn(key, row_key()).join(bad, key, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def contamination_report(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document stands in benchmark items, in which, and the verdict."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    hits = item_hits(docs, read_table(spark, tables, "benchmark"))
    return docs.select("doc_id", row_key().alias("row")).join(hits, "row").select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), _contaminated().alias("contaminated"))
