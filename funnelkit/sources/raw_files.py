"""Raw document folders: every JSON object under a root, keyed by its relative path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.sources.files import read_files


def scan_raw_json(spark: SparkSession, root: str, name_glob: str = "*.json") -> DataFrame:
    """(source_file, body): each file under ``root`` whose name matches ``name_glob`` as one text.

    Files are read whole (line breaks kept), empty ones too; ``source_file`` is the path relative
    to ``root`` with '/' separators.
    """
    return read_files(spark, root, name_glob).select("source_file", F.col("content").cast("string").alias("body"))


def snapshot_kind(source_file: Column) -> Column:
    """'metadata', 'engagement' or 'events' from a snapshot file's name, null for other files.

    The name (after the last '/') must end in .json and start with the kind's word
    ('events_' for events); names are case-sensitive.
    """
    name = F.substring_index(source_file, "/", -1)
    json_file = source_file.endswith(".json")
    return (
        F.when(json_file & name.startswith("metadata"), F.lit("metadata"))
        .when(json_file & name.startswith("engagement"), F.lit("engagement"))
        .when(json_file & name.startswith("events_"), F.lit("events"))
    )


def media_id_from_path(source_file: Column) -> Column:
    """Text between the first 'media_id=' and the next '/', null when absent or empty."""
    return F.nullif(F.regexp_extract(source_file, r"media_id=([^/]*)/", 1), F.lit(""))


def scan_by_kind(files: DataFrame) -> DataFrame:
    """(source_file, kind, media_id) for snapshot files of a known kind; others are ignored."""
    kinded = files.select("source_file", snapshot_kind(F.col("source_file")).alias("kind"))
    return kinded.filter(F.col("kind").isNotNull()).withColumn("media_id", media_id_from_path(F.col("source_file")))
