"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.session import new_work_dir


def fresh_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added while ``df`` already has such a column (in any case)."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def written(df: DataFrame, name: str, partition_by: Iterable[str] = ()) -> DataFrame:
    """``df`` written as Parquet to the cluster's shared folder and read back.

    Cuts the lineage: what follows reads files that outlive a lost executor, and reads the
    same rows each time even where they were numbered or drawn at random.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """A key of the columns doc_id and text; rows that are equal in both, nulls too, share it."""
    part = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(""))
    return F.md5(F.concat(part("doc_id"), F.lit(":"), part("text")))
