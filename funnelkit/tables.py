"""Reading landed input tables by name, and tables written on the way through a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelkit.session import configure, new_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``{folder}/{name}.parquet``.

    Also applies the session settings the jobs rely on (UTC days among them), so a job
    started from any session computes the same days.
    """
    configure(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once under a fresh shared work folder and read back.

    What reads it in several branches computes it once, and starts from a short lineage whose
    files outlive a lost executor.
    """
    path = new_work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
