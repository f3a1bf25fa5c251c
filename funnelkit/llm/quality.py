"""Quality rules: fixed limits on document statistics, then boosted trees for the rest."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelkit.llm.boosting import Trees, fit_trees
from funnelkit.llm.frames import fresh_name
from funnelkit.llm.words import NOT_SPACE, byte_set, chunks, find_words, per_text, shingles
from funnelkit.tables import read_table

# Most labelled documents that the trees are fitted on.
TRAINING_ROWS = 4000
# Least score (chance of being a good document) of a document that stays.
LEAST_SCORE = 0.5
FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# What the trees read, and how each may move the score: 1 up, -1 down, 0 either way.
FEATURES = {"log_words": 0, "word_length": 0, "symbols_per_word": -1, "repeated_words": -1, "repeated_lines": -1,
            "upper_case": -1, "shouts_per_word": -1, "bars_per_word": -1, "digits": 0, "commas_and_stops": 0,
            "distinct_words": 0}

_NEWLINE = byte_set((0x0A, 0x0A))
_LINE = ~_NEWLINE
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CHARACTER = ~byte_set((0x80, 0xBF))


def _text_counts(chunk) -> dict[str, np.ndarray]:
    data, offsets = chunk.data, chunk.offsets
    n_texts = len(offsets) - 1
    words = find_words(chunk, NOT_SPACE)
    count = partial(np.bincount, minlength=n_texts)
    out = {"n_words": count(words.text)}
    counted = lambda table: per_text(table[data], offsets)
    out["word_chars"] = counted(NOT_SPACE & _CHARACTER)
    out["n_symbols"] = counted(_SYMBOLS)

    lines = find_words(chunk, _LINE)
    filled = np.zeros(len(data) + 1, np.int64)
    np.cumsum(NOT_SPACE[data], out=filled[1:])
    real = np.flatnonzero(filled[lines.ends] > filled[lines.starts])
    again = _repeats(lines.hashes[real], lines.text[real])
    out["n_dup_lines"] = count(lines.text[real][again])

    windows, first = shingles(words, REPEAT_WINDOW)
    twice = first[_repeats(windows, words.text[first], with_first=True)]
    cover = np.zeros(len(words.text) + 1, np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + REPEAT_WINDOW, -1)
    out["n_repeat_words"] = count(words.text[np.cumsum(cover[:-1]) > 0])

    each = np.maximum(out["n_words"], 1)
    chars = np.maximum(out["word_chars"], 1)
    order = np.lexsort((words.hashes, words.text))
    new = np.ones(len(order), bool)
    new[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (words.text[order][1:] != words.text[order][:-1])
    out |= {
        "log_words": np.log1p(out["n_words"]),
        "word_length": out["word_chars"] / each,
        "symbols_per_word": out["n_symbols"] / each,
        "repeated_words": out["n_repeat_words"] / each,
        "repeated_lines": out["n_dup_lines"] / np.maximum(count(lines.text[real]), 1),
        "upper_case": counted(byte_set((0x41, 0x5A))) / chars,
        "shouts_per_word": counted(byte_set((0x21, 0x21), (0x3F, 0x3F))) / each,
        "bars_per_word": counted(byte_set((0x7C, 0x7C))) / each,
        "digits": counted(byte_set((0x30, 0x39))) / chars,
        "commas_and_stops": counted(byte_set((0x2C, 0x2C), (0x2E, 0x2E))) / each,
        "distinct_words": count(words.text[order][new]) / each,
    }
    return out


def _repeats(hashes: np.ndarray, text: np.ndarray, with_first: bool = False) -> np.ndarray:
    """Indexes of hashes that occurred earlier in the same text; ``with_first`` adds the first occurrences."""
    order = np.lexsort((hashes, text))
    same = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    found = np.zeros(len(order), bool)
    found[1:] = same
    if with_first:
        found[:-1] |= same
    return order[found]


def document_statistics(texts: pa.Array, trees: Trees | None = None) -> pa.StructArray:
    """The statistics of each text, and its verdict where ``trees`` are given."""
    parts = [_text_counts(c) for c in chunks(texts)] or [_text_counts(next(chunks(pa.array([""]))))]
    table = {k: np.concatenate([p[k] for p in parts])[:len(texts)] for k in parts[0]}
    failed = (table["n_words"] < FEWEST_WORDS) | (100 * table["n_repeat_words"] > MOST_REPEATED_PERCENT * table["n_words"])
    features = np.stack([table[k] for k in FEATURES], axis=1).astype(float)
    score = trees.scores(features) if trees else np.ones(len(texts))
    columns = {k: pa.array(table[k].astype(np.int64)) for k in COUNTS}
    columns |= {"base_failed": pa.array(failed), "score": pa.array(score), "kept": pa.array(~failed & (score >= LEAST_SCORE)),
                "features": pa.FixedSizeListArray.from_arrays(features.ravel(), features.shape[1]).cast(pa.list_(pa.float64()))}
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


STATISTICS = T.StructType([*[T.StructField(c, T.LongType()) for c in COUNTS], T.StructField("base_failed", T.BooleanType()),
                           T.StructField("score", T.DoubleType()), T.StructField("kept", T.BooleanType()),
                           T.StructField("features", T.ArrayType(T.DoubleType()))])


def with_statistics(docs: DataFrame, name: str, trees: Trees | None = None) -> DataFrame:
    """``docs`` with a struct column ``name`` of each text's statistics and verdict.

    A null text counts as empty and fails. Repeated rows are judged alike. Other columns stay.
    """
    def judge(texts: pa.Array) -> pa.Array:
        return document_statistics(texts, trees)

    return docs.withColumn(name, F.arrow_udf(judge, STATISTICS).asNondeterministic()(F.col("text").cast("string")))


def fit_quality_trees(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Trees | None:
    """Fit trees that tell good from bad documents on at most ``training_rows`` labelled ones.

    The sample is drawn by a hash of the id, so it is the same on each run. A document that is
    labelled both ways counts as bad. Without labels of both kinds the result is None, and then
    only the fixed limits decide.
    """
    sample = (labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = (with_statistics(texts, "found").select("doc_id", "quality", "found.features", "found.base_failed")
            .orderBy(F.xxhash64("doc_id"), F.hash("features")).limit(training_rows).collect())
    rows = [r for r in rows if not r.base_failed]
    good = np.array([r.quality > 0 for r in rows], float)
    if not len(rows) or good.min() == good.max():
        return None
    return fit_trees(np.array([r.features for r in rows]), good, np.array(list(FEATURES.values())))


def quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the rules, unchanged."""
    name = fresh_name(docs, "quality_found")
    return with_statistics(docs, name, fit_quality_trees(docs, labels)).filter(F.col(name)["kept"]).drop(name)


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    trees = fit_quality_trees(docs, read_table(spark, tables, "labels"))
    return with_statistics(docs, "found", trees).select(
        "doc_id", *[f"found.{c}" for c in COUNTS], "found.base_failed", "found.kept", "found.score")
