"""Values that pass from row to row in the order of time, for keys of any size.

A key's rows are ordered day by day. Each day hands one value on to the others, so the rows of a
frequent key are spread over many tasks, and the only window over a whole key holds a row a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, key: str, at: str, value: str, name: str) -> DataFrame:
    """``rows`` with ``name``, the sum of ``value`` up to and including each row in its key's order of ``at``.

    Times must differ within a key and not be null. ``rows`` is read twice.
    """
    dated = rows.withColumn("_day", F.to_date(at))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy(key, "_day").agg(F.sum(value).alias("_sum"))
    days = days.select(key, "_day", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    upto = Window.partitionBy(key, "_day").orderBy(at).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dated.join(days, [key, "_day"]).withColumn(name, F.col("_before") + F.sum(value).over(upto)).drop("_day", "_before")


def neighbour(rows: DataFrame, key: str, at: str, value: str, name: str, after: bool = False) -> DataFrame:
    """``rows`` with ``name``, the ``value`` of the row before in its key's order of ``at``, or of the row ``after``.

    It is null for the first row, or the last. Values and times must not be null, and times must
    differ within a key. ``rows`` is read twice.
    """
    order = (lambda c: F.col(c).desc()) if after else (lambda c: F.col(c).asc())
    edge = F.min_by if after else F.max_by
    dated = rows.withColumn("_day", F.to_date(at))
    days = dated.groupBy(key, "_day").agg(edge(value, at).alias("_edge"))
    days = days.select(key, "_day", F.lag("_edge").over(Window.partitionBy(key).orderBy(order("_day"))).alias("_other_day"))
    same_day = F.lag(value).over(Window.partitionBy(key, "_day").orderBy(order(at)))
    return dated.join(days, [key, "_day"]).withColumn(name, F.coalesce(same_day, "_other_day")).drop("_day", "_other_day")
