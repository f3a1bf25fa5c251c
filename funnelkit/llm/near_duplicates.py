"""Near-duplicate documents by consistent weighted sampling.

Every text is a bag of five-word shingles weighted by TF-IDF. Improved consistent weighted
sampling draws a shingle from each bag so that two bags draw the same one with a chance equal
to their weighted Jaccard similarity. Several draws together make a band; texts that agree in
a band are compared, and the exact weighted similarity decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelkit.llm.frames import fresh_name, written
from funnelkit.llm.words import LETTERS, LOWER, Chunk, Words, chunks, find_words, mix, shingles
from funnelkit.operators.components import components
from funnelkit.tables import read_table

WIDTH = 5
SIMILARITY = 0.8
# Two texts of similarity 0.8 agree in none of the bands once in 14,000 times; two of 0.3 agree in one once in 17.
BANDS, DRAWS = 24, 5
# Shingles are counted by the lower bits of their hash, so the table's size is fixed.
COUNTERS = 1 << 18
# Added to every inverse document frequency. Without it, the shingles of a large group of copies
# would weigh so little that a few changed words outweigh them.
SMOOTHING = 24.0

# Texts and bytes of text in a block of a bucket, on average; a task compares two blocks at a time.
BLOCK_TEXTS, BLOCK_BYTES = 512, 1 << 21

_COLUMNS = 1 << 11
_TABLE = 1 << 16
_BLOCK = 1 << 12


def text_shingles(words: Words, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted (text, shingle) keys and the text of each; a text of fewer words than five is one shingle.

    A key holds the text's index in its upper 12 bits and 52 bits of the shingle's hash.
    """
    hashes, first = shingles(words, WIDTH)
    text = words.text[first]
    n_words = np.bincount(words.text, minlength=n_texts)
    for width in range(1, WIDTH):
        whole, at = shingles(words, width)
        short = n_words[words.text[at]] == width
        hashes, text = np.append(hashes, whole[short]), np.append(text, words.text[at[short]])
    keys = np.sort((text.astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(12)))
    return keys, (keys >> np.uint64(52)).astype(np.int64)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct value of sorted ``keys`` begins, and how often it occurs."""
    begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return begin, np.diff(np.append(begin, len(keys)))


def _counter(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64(COUNTERS - 1)).astype(np.int64)


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """The smoothed inverse document frequency for each counter, over all documents.

    Each task counts into one table of fixed size, and the tables are added up in blocks.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, n = np.zeros(COUNTERS + _BLOCK, np.int64), 0
        for batch in batches:
            n += len(batch)
            for chunk in chunks(batch.column(0)):
                keys, _ = text_shingles(find_words(chunk, LETTERS, LOWER), len(chunk.offsets) - 1)
                table[:COUNTERS] += np.bincount(_counter(keys[_distinct(keys)[0]]), minlength=COUNTERS)
        table[COUNTERS] = n
        if n:
            yield blocks(enumerate(table.reshape(-1, _BLOCK)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        if sums:
            yield blocks(sums.items())

    def blocks(items) -> pa.RecordBatch:
        numbers, counts = zip(*items, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array([c.tobytes() for c in counts], pa.binary())],
                                          ["block", "counts"])

    schema = "block int, counts binary"
    sums = docs.select(F.col("text").cast("string")).mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).collect()
    table = np.zeros(COUNTERS + _BLOCK, np.int64)
    for row in sums:
        table[row.block * _BLOCK:(row.block + 1) * _BLOCK] = np.frombuffer(row.counts, np.int64)
    n = max(table[COUNTERS], 1)
    return (SMOOTHING + np.log(n / np.maximum(table[:COUNTERS], 1))).astype(np.float32)


def _draw_tables() -> tuple[np.ndarray, ...]:
    """Random values that the sampling looks up by shingle: a gamma variate, its inverse, the log of another one, and a uniform one."""
    rng = np.random.Generator(np.random.PCG64(11))
    scale = rng.gamma(2, 1, _TABLE)
    # 64 keeps the logs positive, so that their bits sort like the numbers.
    log_c = np.log(rng.gamma(2, 1, _TABLE)) + 64 - scale
    return tuple(x.astype(np.float32) for x in (scale, 1 / scale, log_c, rng.random(_TABLE)))


def band_keys(chunk: Chunk, weights: np.ndarray, tables) -> np.ndarray:
    """One row of band keys for each text; texts without words have zeros."""
    scale, inverse, log_c, shift = tables
    n_texts = len(chunk.offsets) - 1
    out = np.zeros((n_texts, BANDS), np.uint64)
    keys, _ = text_shingles(find_words(chunk, LETTERS, LOWER), n_texts)
    begin, repeats = _distinct(keys)
    if not len(begin):
        return out
    keys = keys[begin]
    text = (keys >> np.uint64(52)).astype(np.int64)
    log_weight = np.log(repeats * weights[_counter(keys)]).astype(np.float32)
    shingle = mix(keys & np.uint64((1 << 52) - 1))
    low, identity = shingle.astype(np.uint32), (shingle >> np.uint64(32)).astype(np.uint32)
    firsts, _ = _distinct(text)
    odd = (mix(np.arange(1, BANDS * DRAWS + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
    for band, factors in enumerate(odd.reshape(BANDS, DRAWS)):
        key = np.full(len(firsts), band + 1, np.uint64)
        for factor in factors:
            at = ((low * factor) >> np.uint32(16)).astype(np.intp)
            b = shift.take(at)
            step = inverse.take(at)
            step *= log_weight
            step += b
            np.floor(step, out=step)
            drawn = step.astype(np.int32).view(np.uint32)
            drawn *= factor
            drawn ^= identity
            step -= b
            step *= scale.take(at)
            rank = (log_c.take(at) - step).view(np.uint32).astype(np.uint64)
            rank <<= np.uint64(32)
            rank |= drawn
            key = mix(key * np.uint64(31) + (np.minimum.reduceat(rank, firsts) & np.uint64(0xFFFFFFFF)))
        out[text[firsts], band] = key
    return out


def weighted_similarity(left: pa.Array, right: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts; two texts without words have 0."""
    out = np.zeros(len(left))
    sizes = np.array([len(a or "") + len(b or "") for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True)])
    blocks = np.cumsum(sizes) // (1 << 20)
    for rows in np.split(np.arange(len(left)), np.flatnonzero(np.diff(blocks)) + 1):
        for rows in np.split(rows, range(2000, len(rows), 2000)):
            if not len(rows):
                continue
            both = pa.concat_arrays([left.slice(rows[0], len(rows)), right.slice(rows[0], len(rows))])
            chunk = next(chunks(both, 1 << 62))
            keys, text = text_shingles(find_words(chunk, LETTERS, LOWER), len(both))
            shingle = keys & np.uint64((1 << 52) - 1)
            order = np.lexsort((shingle, text % len(rows)))
            pair, shingle, on_left = text[order] % len(rows), shingle[order], text[order] < len(rows)
            begin = np.flatnonzero(np.append(True, (shingle[1:] != shingle[:-1]) | (pair[1:] != pair[:-1]))) if len(order) else order
            if not len(begin):
                continue
            lefts = np.add.reduceat(on_left.astype(np.int64), begin)
            rights = np.diff(np.append(begin, len(order))) - lefts
            weight = weights[_counter(shingle[begin])].astype(float)
            shared = np.bincount(pair[begin], weight * np.minimum(lefts, rights), len(rows))
            joined = np.bincount(pair[begin], weight * np.maximum(lefts, rights), len(rows))
            out[rows] = shared / np.maximum(joined, 1e-9)
    return out


def joined_texts(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """For each text the index of the first one that it is joined with by links of the required similarity.

    All pairs are compared at once: the weight that two texts share is a product of two rows of a
    matrix. A shingle's second occurrence in a text is a column of its own, and a shingle that one
    text alone has needs none.
    """
    n = len(texts)
    chunk = next(chunks(pa.array(texts, pa.large_string()), 1 << 62))
    keys, text = text_shingles(find_words(chunk, LETTERS, LOWER), n)
    begin, repeats = _distinct(keys)
    weight = weights[_counter(keys)].astype(float)
    total = np.bincount(text, weight, n)
    occurrence = np.arange(len(keys)) - np.repeat(begin, repeats)
    column = np.unique(mix((keys & np.uint64((1 << 52) - 1)) + (occurrence.astype(np.uint64) << np.uint64(52))), return_inverse=True)[1]
    common = np.bincount(column)[column] > 1 if len(column) else np.zeros(0, bool)
    order = np.flatnonzero(common)[np.argsort(column[common], kind="stable")]
    column = np.unique(column[order], return_inverse=True)[1]
    shared = np.zeros((n, n))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        part = slice(*np.searchsorted(column, (low, low + _COLUMNS)))
        held = np.zeros((n, _COLUMNS))
        held[text[order[part]], column[part] - low] = np.sqrt(weight[order[part]])
        shared += held @ held.T
    linked = shared >= (SIMILARITY - 1e-12) * np.maximum(total[:, None] + total - shared, 1e-9)
    np.fill_diagonal(linked, True)
    first = np.arange(n)
    while True:
        least = np.where(linked, first, n).min(axis=1)
        if (least == first).all():
            return first
        first = least


def near_duplicate_classes(docs: DataFrame, name: str = "class_id") -> DataFrame:
    """``docs`` (doc_id, text) as rows (doc_id, text_md5, ``name``, root): near copies share a class.

    A class is a connected component of texts linked by a similarity of 0.8 or more, named by
    its least doc_id. Where ids are null or repeated, classes can share that name, but never their
    ``root``, the key of one of their texts. Equal texts always share a class; null counts as the
    empty text. Texts without words share a class only with their exact copies. The result has one
    row for each distinct text.

    In every bucket of texts that agree in a band, all are first compared with the bucket's least
    text, which settles groups of copies without forming their pairs. In buckets that then still
    hold texts of different classes, every text is compared with every other, so no link between
    classes is missed. Large buckets are cut into blocks, and tasks compare block with block.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    weights = spark.sparkContext.broadcast(shingle_weights(docs))
    tables = _draw_tables()

    def bands(texts: pa.Array) -> pa.Array:
        rows = [band_keys(c, weights.value, tables) for c in chunks(texts)] or [np.zeros((0, BANDS), np.uint64)]
        keys = np.concatenate(rows).view(np.int64)
        lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel())
        return lists

    find = F.arrow_udf(bands, T.ArrayType(T.LongType())).asNondeterministic()
    sampled = docs.select("doc_id", F.md5("text").alias("node"), find("text").alias("bands"))
    nodes = written(sampled.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")), "sampled_texts")

    keys = nodes.select("node", F.explode("bands").alias("key")).filter("key <> 0")
    shared = keys.groupBy("key").agg(F.count("*").alias("n"), F.min("node").alias("a")).filter("n > 1").select("key", "a")
    buckets = written(keys.join(shared, "key"), "buckets")
    texts = docs.withColumn("node", F.md5("text")).join(buckets.select("node").distinct(), "node", "left_semi")
    texts = written(texts.groupBy("node").agg(F.first("text").alias("text")), "compared_texts")

    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(weighted_similarity(left, right, weights.value))

    similar = F.arrow_udf(alike, T.DoubleType()).asNondeterministic()
    pairs = (buckets.filter("node > a").select("a", F.col("node").alias("b")).distinct()
             .join(texts.select(F.col("node").alias("b"), F.col("text").alias("right")), "b")
             .join(texts.select(F.col("node").alias("a"), F.col("text").alias("left")), "a"))
    first = written(pairs.select("a", "b", similar("left", "right").alias("similarity")).filter(F.col("similarity") >= SIMILARITY)
                    .select("a", "b"), "links")
    labels = components(first)

    placed = buckets.select("key", "node").join(labels, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    size = texts.select("node", F.octet_length("text").alias("bytes"))
    mixed = placed.join(size, "node").groupBy("key").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
    # Two texts are settled by the first comparison.
    mixed = mixed.filter("low <> high and n > 2").select("key", F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("bytes") / BLOCK_BYTES)).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), "blocks")
    spread = (placed.join(mixed, "key").select("key", "node", block.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
              .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "node"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found: list[tuple[str, str]] = []
        for _, group in groupby(rows, key=lambda row: row[0]):
            members = list(group)
            joined = joined_texts([text for *_, text in members], weights.value).tolist()
            found += [(members[j][1], members[i][1]) for i, j in enumerate(joined) if i != j]
            if len(found) > 10_000:
                yield links(found)
                found = []
        yield links(found)

    def links(found: list[tuple[str, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([pair[i] for pair in found], pa.string()) for i in (0, 1)], ["a", "b"])

    blocks = spread.join(texts, "node").select("group", "node", "text").repartition("group").sortWithinPartitions("group")
    more = written(blocks.mapInArrow(compare, "a string, b string"), "links")
    if not more.isEmpty():
        labels = components(more.union(labels.select("root", "node")))
    placed = nodes.select("node", "doc_id").join(labels, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = placed.groupBy("root").agg(F.min("doc_id").alias(name))
    return placed.join(names, "root").select("doc_id", F.col("node").alias("text_md5"), name, "root")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, unchanged: the one with the least id (of equal rows, one).

    Documents without an id stay only where their whole class has none. Different classes each keep
    a document, also where those have the same id or none.
    """
    text_key, rank = fresh_name(docs, "text_key"), fresh_name(docs, "copy_rank")
    first = near_duplicate_classes(docs).filter("doc_id <=> class_id").groupBy("root").agg(
        F.min("text_md5").alias(text_key), F.first("class_id").alias(rank)).drop("root")
    kept = docs.withColumn(text_key, F.md5(F.coalesce(F.col("text").cast("string"), F.lit("")))).join(first, text_key)
    return kept.filter(F.col("doc_id").eqNullSafe(F.col(rank))).dropDuplicates([text_key]).drop(text_key, rank)


def near_duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """The class of every document, and whether it is the one that would stay."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    classes = near_duplicate_classes(docs).select("text_md5", "class_id")
    keyed = docs.select("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("text_md5"))
    return keyed.join(classes, "text_md5").select("doc_id", "class_id", F.expr("doc_id <=> class_id").alias("kept"))
