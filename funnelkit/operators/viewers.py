"""People behind the visitor keys of a video host, told by the addresses that they left."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions import json as J
from funnelkit.functions.text import ascii_lower
from funnelkit.operators.components import components
from funnelkit.operators.media import parse_events
from funnelkit.tables import written


def viewer_identities(events: DataFrame) -> DataFrame:
    """(visitor_key, person_key, visitor_keys, addresses): which visitor keys are one person.

    Keys that gave the same e-mail address belong together, also through a chain of addresses.
    Letters A to Z compare in either case. A person is named by the least of the keys. A visitor
    without an address is a person of their own.
    """
    v = F.col("v")
    email = J.non_empty(ascii_lower(J.string_of(v, "$.conversion_data.fields.email")))
    # Visitor keys come before addresses in the order of nodes, so the least node of a person is a key.
    seen = parse_events(events).select(F.concat(F.lit("0"), J.string_of(v, "$.visitor_key")).alias("visitor"),
                                       F.concat(F.lit("1"), email).alias("address"))
    seen = written(seen.filter("visitor is not null").distinct(), "viewer-addresses")

    roots = components(seen.filter("address is not null").select(F.col("visitor").alias("a"), F.col("address").alias("b")))
    sizes = roots.groupBy("root").agg((F.count_if(F.col("node").startswith("0")) + 1).alias("visitor_keys"),
                                      F.count_if(F.col("node").startswith("1")).alias("addresses"))
    linked = roots.union(sizes.select("root", "root")).join(sizes, "root")
    visitors = seen.select(F.col("visitor").alias("node")).distinct().join(linked, "node", "left")
    return visitors.select(
        F.substring("node", 2, 1 << 30).alias("visitor_key"),
        F.substring(F.coalesce("root", "node"), 2, 1 << 30).alias("person_key"),
        F.coalesce("visitor_keys", F.lit(1)).cast("long").alias("visitor_keys"),
        F.coalesce("addresses", F.lit(0)).cast("long").alias("addresses"))
