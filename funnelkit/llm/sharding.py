"""A uniform shuffle into shards of exact size.

Which rows of an input partition go to which shard is a matter of two draws: how many go to
each shard, and which ones. The counts of all partitions form a matrix with given row sums
(the partitions' sizes) and column sums (the shards'), drawn from the multivariate
hypergeometric distribution, as a full random permutation would give them. Each partition then
permutes its own rows, and each shard what it receives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.llm.frames import fresh_name, written
from funnelkit.tables import read_table

SHARDS = 16
# Partitions whose counts are drawn one after another in one row; blocks of them are drawn side by side.
BLOCK = 1024
# Rows that are put in order together, about.
SORTED_ROWS = 20_000


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _uniform(*parts: Column) -> Column:
    """A number in (0, 1) that depends only on ``parts``."""
    return (F.xxhash64(*parts).bitwiseAND(F.lit((1 << 52) - 1)) + F.lit(0.5)) / F.lit(float(1 << 52))


def hypergeometric(draws: Column, marked: Column, total: Column, chance: Column) -> Column:
    """How many of ``draws`` balls, taken from ``total`` of which ``marked`` are marked, are marked.

    ``chance`` in (0, 1) selects the value by the distribution function. The function is summed
    over ten standard deviations and more to either side of the mean; what lies beyond is less
    than a double can tell from nothing.
    """
    def pick(mean: Column) -> Column:
        spread = F.sqrt(mean * (total - marked) / F.greatest(total, F.lit(1)) * (total - draws) / F.greatest(total - 1, F.lit(1)))
        half = F.ceil(spread * 10).cast("long") + 20
        low = F.greatest(F.lit(0).cast("long"), draws - (total - marked), F.floor(mean) - half)
        values = F.sequence(low, F.least(draws, marked, F.floor(mean) + half))
        rise = lambda x: ((marked - x).cast("double") * (draws - x)) / ((x + 1).cast("double") * (total - marked - draws + x + 1))
        add = lambda s, x: F.struct((s["w"] * rise(x)).alias("w"), (s["sum"] + s["w"]).alias("sum"))
        whole = F.aggregate(values, F.struct(F.lit(1.0).alias("w"), F.lit(0.0).alias("sum")), add, lambda s: s["sum"])
        walk = lambda s, x: F.struct((s["w"] * rise(x)).alias("w"), (s["left"] - s["w"]).alias("left"),
                                     F.when(s["left"] > 0, x).otherwise(s["at"]).alias("at"))
        start = lambda w: F.struct(F.lit(1.0).alias("w"), (chance * w).alias("left"), low.alias("at"))
        return _let(whole, lambda w: F.aggregate(values, start(w), walk, lambda s: s["at"]))

    mean = draws.cast("double") * marked / F.greatest(total, F.lit(1))
    return F.when((draws == 0) | (marked == 0), F.lit(0).cast("long")).when(marked == total, draws).otherwise(_let(mean, pick))


def _deal(sizes: Column, room: Column, *seed: Column) -> Column:
    """For each of ``sizes`` in turn, how many of its rows go into each shard's remaining ``room``."""
    no_counts = F.expr("cast(array() as array<bigint>)")

    def one(size: Column, left: Column, number: Column) -> Column:
        def step(s: Column, free: Column) -> Column:
            chance = _uniform(*seed, number, F.size(s["out"]))
            return _let(hypergeometric(s["rows"], free, s["total"], chance), lambda x: F.struct(
                (s["rows"] - x).alias("rows"), (s["total"] - free).alias("total"), F.array_append(s["out"], x).alias("out")))

        total = F.aggregate(left, F.lit(0).cast("long"), lambda a, b: a + b)
        start = F.struct(size.alias("rows"), total.alias("total"), no_counts.alias("out"))
        return F.aggregate(left, start, step, lambda s: s["out"])

    def next_size(s: Column, size: Column) -> Column:
        return _let(one(size, s["left"], F.size(s["rows"])), lambda row: F.struct(
            F.zip_with(s["left"], row, lambda a, b: a - b).alias("left"), F.array_append(s["rows"], row).alias("rows")))

    start = F.struct(room.alias("left"), F.expr("cast(array() as array<array<bigint>>)").alias("rows"))
    return F.aggregate(sizes, start, next_size, lambda s: s["rows"])


def communication_matrix(sizes: DataFrame, room: list[int], seed: int) -> DataFrame:
    """Rows (part, counts): how many rows of each part go to each shard.

    ``sizes`` has rows (part, n), with parts numbered from 0. ``room`` holds the shards' sizes and
    adds up to all rows.
    """
    blocks = (sizes.groupBy(F.floor(F.col("part") / BLOCK).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("part", "n"))).alias("parts"), F.sum("n").alias("n")))
    whole = blocks.agg(F.sort_array(F.collect_list(F.struct("block", "n"))).alias("blocks"))
    dealt = whole.select(F.explode(F.arrays_zip(F.col("blocks.block").alias("block"), _deal(
        F.col("blocks.n"), F.array(*[F.lit(n).cast("long") for n in room]), F.lit(seed)).alias("room"))).alias("b"))
    blocks = blocks.join(dealt.select("b.block", "b.room"), "block")
    rows = F.arrays_zip(F.col("parts.part").alias("part"),
                        _deal(F.col("parts.n"), F.col("room"), F.lit(seed), F.col("block")).alias("counts"))
    return blocks.select(F.explode(rows).alias("r")).select("r.part", "r.counts")


def shuffle_into_shards(rows: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """``rows`` with a ``shard`` and a ``slot`` in it, as after a uniform random permutation.

    Shard sizes differ by one at most, and slots run from 0 without gaps. Repeated rows count one
    by one, nulls don't matter, and an empty input gives an empty result. Columns that are already
    named shard or slot are replaced.
    """
    rows = rows.drop("shard", "slot")
    names = {n: fresh_name(rows, n) for n in ("part", "number", "order", "rank", "counts", "bucket", "before")}
    part, number, order, rank, counts, bucket, before = names.values()
    numbered = rows.withColumns({part: F.spark_partition_id(), number: F.monotonically_increasing_id()})
    numbered = written(numbered.withColumn(order, F.xxhash64(F.lit(seed), part, number)), "numbered_rows")

    sizes = written(numbered.groupBy(F.col(part).alias("part")).agg(F.count("*").alias("n")), "part_sizes")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = communication_matrix(sizes, room, seed).toDF(part, counts)

    upto = F.transform(counts, lambda _, i: F.aggregate(F.slice(counts, F.lit(1), i + 1), F.lit(0).cast("long"), lambda a, b: a + b))
    local = numbered.withColumn(rank, F.row_number().over(Window.partitionBy(part).orderBy(order, number)))
    placed = local.join(matrix.select(part, upto.alias(counts)), part)
    placed = placed.withColumn("shard", F.size(F.filter(counts, lambda c: c < F.col(rank))))

    buckets = total // (shards * SORTED_ROWS) + 8
    again = F.xxhash64(F.lit(seed + 1), order, number)
    placed = placed.withColumns({order: again}).withColumn(
        bucket, F.least(F.floor(F.shiftrightunsigned(order, 11) / F.lit(float(1 << 53)) * buckets), F.lit(buckets - 1)))
    placed = written(placed.drop(part, counts, rank), "sharded_rows")
    offsets = placed.groupBy("shard", bucket).agg(F.count("*").alias(before))
    earlier = Window.partitionBy("shard").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = offsets.withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    within = F.row_number().over(Window.partitionBy("shard", bucket).orderBy(order, number))
    placed = placed.withColumn(rank, within).join(offsets, ["shard", bucket])
    return placed.select(*[F.col(f"`{c}`") for c in rows.columns], "shard", (F.col(before) + F.col(rank) - 1).cast("long").alias("slot"))


def shard_report(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document goes, with its size and a checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"))
    return shuffle_into_shards(docs).withColumn("grown_shard", F.lit(None).cast("int"))
