"""A quality score for documents: a linear classifier over n-grams, learnt from labelled documents.

Each n-gram that a text holds counts once, scaled by how much more often good texts hold it than
bad ones (the Naive Bayes log-count ratio). A support vector machine is then fitted on the scaled
n-grams by dual coordinate descent, and its margins are mapped onto chances.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.words import NOT_SPACE, Chunk, Words, chunks, find_words, mix, shingles
from funnelkit.tables import read_table

# Most labelled documents that the classifier is fitted on.
TRAINING_ROWS = 4000
BUCKET_BITS = 18
BYTES, WORDS = 4, 3
LEAST_SCORE = 0.7
# Stands for a word that repeats the one before it, whatever the word is.
_AGAIN = np.uint64(zlib.crc32(b"again"))


def ngrams(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text in a chunk: index of the text, and bucket of the n-gram's hash.

    N-grams are runs of four bytes and of one to three words. A word equal to the one before it
    counts as a repeat, so that texts of any repeated word look alike.
    """
    data, offsets = chunk.data, chunk.offsets
    found = []
    n = len(data) - BYTES + 1
    if n > 0:
        text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint32), np.diff(offsets))
        runs = np.zeros(n, np.uint32)
        for i in range(BYTES):
            runs |= data[i:n + i].astype(np.uint32) << np.uint32(8 * i)
        runs = (runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
        found.append(((text[:n] << np.uint32(BUCKET_BITS)) | runs)[text[:n] == text[BYTES - 1:]])
    words = find_words(chunk, NOT_SPACE)
    hashes = words.hashes.copy()
    again = (words.hashes[1:] == words.hashes[:-1]) & (words.text[1:] == words.text[:-1])
    hashes[1:][again] = _AGAIN
    words = Words(hashes, words.text, words.starts, words.ends)
    for width in range(1, WORDS + 1):
        runs, first = shingles(words, width)
        runs = mix(runs + np.uint64(width)) >> np.uint64(64 - BUCKET_BITS)
        found.append((words.text[first].astype(np.uint32) << np.uint32(BUCKET_BITS)) | runs.astype(np.uint32))
    keys = np.unique(np.concatenate(found))
    return (keys >> np.uint32(BUCKET_BITS)).astype(np.int64), (keys & np.uint32((1 << BUCKET_BITS) - 1)).astype(np.int64)


@dataclass(frozen=True)
class Classifier:
    """A weight for each bucket of n-grams, and the line that maps margins onto log-odds."""

    weights: np.ndarray
    bias: float
    slope: float
    start: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for chunk in chunks(texts):
            text, bucket = ngrams(chunk)
            held = np.bincount(text, minlength=len(chunk.offsets) - 1)
            out.append(self.bias + np.bincount(text, self.weights[bucket], len(held)) / np.sqrt(np.maximum(held, 1)))
        return np.concatenate(out)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The chance of each text being good, from 0 to 1."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.start, -500, 500)))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """For each bucket, the log of its share among the good rows' n-grams over that among the bad ones', with one added to each count."""
    counts = [1 + np.bincount(np.concatenate([r for r, g in zip(rows, good, strict=True) if g == kind]), minlength=1 << BUCKET_BITS)
              for kind in (True, False)]
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def fit_margin(rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, cost: float = 1.0, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear support vector machine with hinge loss, by dual coordinate descent.

    Each round visits all rows in a new order and moves each row's dual variable to its best value
    between 0 and its cost; both classes cost the same in total.
    """
    signs = np.where(good, 1.0, -1.0)
    limits = cost * np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    values = [ratios[r] / np.sqrt(max(len(r), 1)) for r in rows]
    norms = np.array([v @ v + 1 for v in values])
    weights, bias, dual = np.zeros(len(ratios)), 0.0, np.zeros(len(rows))
    order = np.random.Generator(np.random.PCG64(5))
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(rows)):
            slope = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - slope / norms[i], 0.0), limits[i])
            if new != dual[i]:
                step = (new - dual[i]) * signs[i]
                weights[rows[i]] += step * values[i]
                bias += step
                moved = max(moved, abs(step))
                dual[i] = new
        if moved < 1e-3:
            break
    return weights * ratios, bias


def fit_chances(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and start of the line from margins to log-odds, by Newton's method; targets stay off 0 and 1."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, line = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        step = np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - chance) - 1e-3 * (line - [1, 0]))
        line = line + step * min(1, 5 / max(np.abs(step).max(), 1e-9))
    return max(float(line[0]), 1e-3), float(line[1])


def fit_classifier(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Classifier:
    """Learn to tell good from bad documents on at most ``training_rows`` labelled ones.

    The sample is drawn by a hash of the id, so it is the same on each run. A document labelled
    both ways counts as bad. Every fifth row of the sample is left out of the fit, and turns
    margins into chances. With fewer than ten rows of a kind every text gets the share of good ones.
    """
    sample = (labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))

    def read(texts: pa.Array) -> pa.Array:
        lists = []
        for chunk in chunks(texts):
            text, bucket = ngrams(chunk)
            ends = np.searchsorted(text, np.arange(len(chunk.offsets)))
            lists += [bucket[a:b].astype(np.int32).tobytes() for a, b in zip(ends, ends[1:])]
        return pa.array(lists, pa.binary())

    held = F.arrow_udf(read, "binary").asNondeterministic()(F.col("text").cast("string"))
    found = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "quality", held.alias("held"))
             .orderBy(F.xxhash64("doc_id"), F.hash("held")).limit(training_rows).collect())
    rows, good = [np.frombuffer(r.held, np.int32) for r in found], np.array([r.quality > 0 for r in found], bool)
    if min(good.sum(), (~good).sum()) < 10:
        share = (good.sum() + 1) / (len(good) + 2)
        return Classifier(np.zeros(1 << BUCKET_BITS), 0.0, 1.0, float(np.log(share / (1 - share))))
    apart = np.arange(len(rows)) % 5 == 4
    fitted = [r for r, a in zip(rows, apart, strict=True) if not a]
    ratios = log_count_ratios(fitted, good[~apart])
    weights, bias = fit_margin(fitted, good[~apart], ratios)
    margins = np.array([bias + weights[r].sum() / np.sqrt(max(len(r), 1)) for r in rows])
    return Classifier(weights.astype(np.float32), bias, *fit_chances(margins[apart], good[apart]))


def with_score(docs: DataFrame, name: str, classifier: Classifier) -> DataFrame:
    """``docs`` with a column ``name``: the chance of each whole text being good. A null text counts as empty."""
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(classifier.scores(texts))

    return docs.withColumn(name, F.arrow_udf(score, "double").asNondeterministic()(F.col("text").cast("string")))


def is_held_out(doc_id: str) -> Column:
    """Whether a document is kept out of training, so that scores can be tried on it."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 4 == 2


def text_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """The score of every document, from a classifier that has seen none of the held-out labels."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    classifier = fit_classifier(docs, read_table(spark, tables, "labels").filter(~is_held_out("doc_id")))
    return with_score(docs, "score", classifier).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", F.when(F.col("score") >= LEAST_SCORE, 1).otherwise(0).alias("predicted"))
