"""Replacing processed tables and publishing marts, so that readers always find a whole table.

A new version of a table goes to a folder of its own. Readers are sent there only once it is
complete, so a run that dies while writing leaves the old version in place.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

log = logging.getLogger(__name__)

PUBLISH_SCHEMA = T.StructType([
    T.StructField("mart", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
])


def write_version(df: DataFrame, table: str) -> str:
    """Write ``df`` as the newest version of the table at the path ``table``; returns the version's folder."""
    path = f"{table.rstrip('/')}/version={datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return path


def current_table(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete version of the table at the path ``table``, or None if there is none."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table.rstrip('/')}/version=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    versions = [status.getPath().getParent().toString() for status in found or []]
    return spark.read.parquet(max(versions)) if versions else None


def replace_if_not_empty(df: DataFrame, table: str) -> DataFrame:
    """Replace the table at the path ``table`` with ``df``; an empty result leaves the old table.

    Returns the table as it is afterwards. Old versions stay until they are cleared away.
    """
    if df.isEmpty():
        log.warning("empty result, keeping the existing table at %s", table)
        return current_table(df.sparkSession, table) or df
    return df.sparkSession.read.parquet(write_version(df, table))


def register(spark: SparkSession, name: str, path: str) -> None:
    """Make ``name`` stand for the Parquet files at ``path``, in one step for all its readers."""
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{path}`")


def publish(spark: SparkSession, builders: list[tuple[str, Callable[[], DataFrame]]], root: str) -> DataFrame:
    """Fully replace each named table (even when empty), stored under ``root`` and listed in the catalog.

    A failure of one table is recorded, leaves its old version and does not stop the others.
    Returns (mart, status, error) in the given order.
    """
    report = []
    for name, build in builders:
        try:
            register(spark, name, write_version(build(), f"{root.rstrip('/')}/{name}"))
            report.append((name, "success", None))
        except Exception as err:
            log.exception("failed to publish %s", name)
            report.append((name, "failed", f"{type(err).__name__}: {err}"))
    return spark.createDataFrame(report, PUBLISH_SCHEMA)
