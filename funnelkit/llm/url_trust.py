"""Allows or blocks web addresses by rules, and by trust spread over links where no rule fits."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.frames import fresh_name, written
from funnelkit.tables import read_table


class Rule(NamedTuple):
    """Holds for ``host`` and its subdomains, where the path begins with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
# Share of its score that a host passes on.
DAMPING = 0.7
# The spread goes on at least until a round moves less than this share of all trust.
TOLERANCE = 0.01
# Share of distrust in a host's scores from which on it is blocked.
BLOCKED_FROM = 0.5
_STEPS = 4
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host and the path of an address; both empty without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url.cast("string"), r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return _lower(part(1)), part(2)


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _domains(host: Column) -> Column:
    """The host and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def _suspect() -> Column:
    # The margin keeps ties blocked, whichever way their sums are rounded.
    return F.col("distrust") >= (BLOCKED_FROM - 1e-9) * (F.col("trust") + F.col("distrust"))


def host_scores(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Trust and distrust of hosts by personalised PageRank: rows (host, trust, distrust).

    ``links`` (source, target, n) counts the links between hosts, ``seeds`` (host, trusted,
    blocked) the pages that rules allow or block. Trust follows the links from trusted seeds.
    Distrust goes against them from blocked seeds, to the hosts that link there. Each adds up to 1
    at most. A table without links leaves the seeds' own scores. The spread ends when a round
    reaches no further host and changes no host's verdict, so distant hosts get their scores too.
    """
    score = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    by_host = lambda scores: scores.groupBy("host").agg(score("trust"), score("distrust"))
    forth = links.select(F.lit("trust").alias("kind"), "source", "target", "n")
    back = links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "n")
    edges = forth.union(back).filter("source <> target").groupBy("kind", "source", "target").agg(F.sum("n").alias("n"))
    out = edges.groupBy("kind", "source").agg(F.sum("n").alias("out"))
    edges = written(edges.join(out, ["kind", "source"]).select("kind", "source", "target", (F.col("n") / F.col("out")).alias("share")), "host_links")

    start = seeds.select("host", F.inline(F.array(F.struct(F.lit("trust").alias("kind"), F.col("trusted").alias("n")),
                                                  F.struct(F.lit("distrust").alias("kind"), F.col("blocked").alias("n"))))).filter("n > 0")
    whole = start.groupBy("kind").agg(F.sum("n").alias("whole"))
    start = written(start.join(whole, "kind").select("kind", "host", ((1 - DAMPING) * F.col("n") / F.col("whole")).alias("score")), "seed_scores")
    scores, before = start, None
    while not edges.isEmpty():
        after = scores
        for _ in range(_STEPS):
            passed = after.withColumnRenamed("host", "source").join(edges, ["kind", "source"]).select(
                "kind", F.col("target").alias("host"), (DAMPING * F.col("score") * F.col("share")).alias("score"))
            after = start.union(passed).groupBy("kind", "host").agg(F.sum("score").alias("score")).filter("score > 0")
        after = written(after, "host_scores")
        moved = after.unionByName(scores.withColumn("score", -F.col("score"))).groupBy("kind", "host").agg(F.sum("score").alias("d"))
        moved = moved.agg(F.sum(F.abs("d"))).first()[0] or 0
        verdict = F.xxhash64("host", F.col("trust") > 0, F.col("distrust") > 0, _suspect())
        state = by_host(after).agg(F.count("*"), F.sum(verdict.cast("decimal(38,0)"))).first()
        scores = after
        if moved < TOLERANCE and state == before:
            break
        before = state
    return by_host(scores)


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``pages`` (url, html, ...) with the columns host, path, rule and verdict.

    The longest rule that fits decides. Without one, a host is blocked if half of its scores or
    more is distrust; a host that neither reaches is allowed. Hosts are linked by the absolute
    links in their pages, and a subdomain and its domain by belonging together. Addresses without
    a host, null ones too, fit no rule and are allowed. Columns of the result's names are replaced.
    """
    spark = pages.sparkSession
    pages = pages.drop("host", "path", "rule", "verdict")
    host, path = host_and_path(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path})
    table = spark.createDataFrame([(*r, r.host + r.path) for r in rules], "verdict string, domain string, start string, rule string")

    counted = written(pages.select("host", "path").groupBy("host", "path").agg(F.count("*").alias("n")), "host_paths")
    hosts = counted.select("host").distinct()
    fitting = (hosts.select("host", F.explode(_domains(F.col("host"))).alias("domain")).join(table, "domain").groupBy("host")
               .agg(F.sort_array(F.collect_list(F.struct(F.length("rule").alias("n"), "rule", "start", "verdict")), asc=False).alias("rules")))
    fitting = written(hosts.join(fitting, "host", "left"), "host_rules")
    decided = lambda rules_, at: F.get(F.filter(rules_, lambda r: at.startswith(r["start"])), F.lit(0))

    verdict = F.col("r.verdict")
    seeds = counted.join(fitting, "host").withColumn("r", decided(F.col("rules"), F.col("path"))).groupBy("host").agg(
        F.coalesce(F.sum(F.when(verdict == "allow", F.col("n"))), F.lit(0)).alias("trusted"),
        F.coalesce(F.sum(F.when(verdict == "block", F.col("n"))), F.lit(0)).alias("blocked"))
    named = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all(F.col("html").cast("string"), F.lit(_LINK), F.lit(1))).alias("target"))
    named = named.groupBy("source", _lower(F.col("target")).alias("target")).agg(F.count("*").alias("n"))
    above = hosts.select(F.col("host").alias("source"), F.explode(F.slice(_domains(F.col("host")), 2, 100)).alias("target"))
    above = above.join(hosts.withColumnRenamed("host", "target"), "target").select("source", "target", F.lit(1).alias("n"))
    links = named.union(above).union(above.select("target", "source", "n")).filter("source <> '' and target <> ''")
    scores = host_scores(links, seeds.filter("host <> ''"))

    known = fitting.join(scores, "host", "left").select(
        "host", F.col("rules").alias("found_rules"), F.when(_suspect(), "block").otherwise("allow").alias("found_verdict"))
    names = {c: fresh_name(pages, c) for c in ("found_rules", "found_verdict", "found_rule")}
    judged = pages.join(known.withColumnsRenamed(names), "host").withColumn(
        names["found_rule"], decided(F.col(names["found_rules"]), F.col("path")))
    found = F.col(names["found_rule"])
    return judged.withColumns({"rule": found["rule"], "verdict": F.coalesce(found["verdict"], names["found_verdict"])}).drop(*names.values())


def url_report(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict on every page's address, and the rule it rests on."""
    return judge_urls(read_table(spark, tables, "pages")).select("page_id", "host", "path", "rule", "verdict")
