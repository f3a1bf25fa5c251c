"""The way from raw documents to training sequences, stage by stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from funnelkit.llm.decontamination import drop_contaminated
from funnelkit.llm.frames import written
from funnelkit.llm.line_spread import drop_widespread_lines
from funnelkit.llm.near_duplicates import drop_near_duplicates
from funnelkit.llm.packing import TOKENIZER, pack
from funnelkit.llm.quality import quality_rules
from funnelkit.tables import read_table


def judge_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules, which learn from the table of labels."""
    return quality_rules(docs, read_table(spark, sf_dir, "labels"))


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave lines that many sites share only where they come first, and bring n_chars up to date."""
    return drop_widespread_lines(docs, length="n_chars")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold too much of the benchmark's items."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and give each piece its place in a training sequence."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality rules", judge_quality),
    ("line deduplication", clean_lines),
    ("near-duplicate removal", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the table of documents through all stages; each is written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
