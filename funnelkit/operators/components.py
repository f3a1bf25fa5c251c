"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.tables import written


def components(edges: DataFrame) -> DataFrame:
    """The class of every node of ``edges`` (a, b): rows (node, root), root being the class's least node.

    Alternates two steps until nothing changes: every node links its larger neighbours to its
    least neighbour, then links its smaller neighbours to the least of them. Each step is a
    grouped minimum and a join, and the edges never grow in number. Edges with a null end are
    left out; repeated edges and loops are harmless.
    """
    edges = edges.select("a", "b").filter("a is not null and b is not null and a <> b")
    stars, before = written(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "stars"), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars
        before = state
        both = stars.union(stars.select("root", "node")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("node"), F.col("m").alias("root")).filter("node <> root")
        stars = written(small.union(least.select("u", "m")).distinct(), "stars")
