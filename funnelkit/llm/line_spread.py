"""Removes lines that stand on many sites, such as menus, notices and passages copied around."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.frames import fresh_name, written
from funnelkit.tables import read_table

# Distinct sites from which on a line counts as boilerplate.
MIN_SITES = 10
# Lines of so many words don't recur by chance, so two sites are enough for them.
LONG_LINE = 50
_LONG_SPACED = rf"^\s*+(?:\S++\s++){{{LONG_LINE - 1}}}\S"
# In scripts written without spaces, two characters count as a word.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_LONG_UNSPACED = rf"^(?:[^{_UNSPACED}]*+[{_UNSPACED}]){{{2 * LONG_LINE}}}"
# Binary logarithm of the sketches' size; their standard error is 1.04 / sqrt(2 ** 12), or 1.6 %.
SKETCH_BITS = 12
_MARGIN = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _is_long(line: Column) -> Column:
    # So many words fill twice as many bytes, less one. Unspaced scripts take three bytes a character, most others one or two.
    size = F.octet_length(line)
    return (size >= 2 * LONG_LINE - 1) & (line.rlike(_LONG_SPACED) | ((size >= 2 * F.length(line)) & line.rlike(_LONG_UNSPACED)))


def _kept(lines: Column, removed: Column) -> Column:
    """``lines`` without those at the sorted indexes ``removed``, put together from the stretches between them."""
    bounds = F.concat(F.array(F.lit(-1)), removed, F.array(F.size(lines)))
    stretch = lambda i: F.slice(lines, F.get(bounds, i) + 2, F.get(bounds, i + 1) - F.get(bounds, i) - 1)
    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(removed)), stretch))


def drop_widespread_lines(docs: DataFrame, min_sites: int = MIN_SITES, site: str = "source",
                          removed_lines: str | None = None, length: str | None = None) -> DataFrame:
    """``docs`` with each line that occurs on ``min_sites`` sites or more left only where it comes first.

    For lines of 50 words or more, two sites are enough. The occurrence that stays is the one in the document of least doc_id, so what copies share is
    kept once. Lines are compared without the spaces around them; empty lines stay. A null text
    stays null, a null site counts as one more site, and a document that loses every line keeps
    its row with an empty text. ``removed_lines`` names a column to add with the number of lines
    taken out, and ``length`` one that holds the text's length in characters and follows changes.
    Equal rows are treated alike.

    Sketches of the sites are built only for shorter lines that occur ``min_sites`` times at least.
    Where a sketch's estimate is too near the threshold to decide, the sites are counted exactly.
    """
    mark, cut = fresh_name(docs, "text_mark"), fresh_name(docs, "cut_lines")
    text, line = F.col("text").cast("string"), F.trim(F.col("line"))
    spots = docs.select(F.col("doc_id").alias("doc"), F.xxhash64(text).alias("mark"),
                        F.coalesce(F.concat(F.lit("="), F.col(site).cast("string")), F.lit("")).alias("site"),
                        F.posexplode(_lines(text)).alias("at", "line"))
    spots = written(spots.filter(line != "").select("doc", "mark", "site", "at", F.xxhash64(line).alias("h"), F.hash(line).alias("g"),
                                                    _is_long(line).alias("long")),
                    "line_spots")

    line_key = ["h", "g"]
    key = F.xxhash64("site")
    often = spots.groupBy(*line_key, "long").agg(F.count("*").alias("n"), (F.min(key) < F.max(key)).alias("shared"))
    often = often.filter(F.when(F.col("long"), F.col("shared")).otherwise(F.col("n") >= min_sites)).select(*line_key)
    often = written(spots.join(often, line_key), "repeated_lines")
    spread = often.filter("not long").groupBy(*line_key).agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
    spread = written(spread.filter(F.col("sites") >= min_sites * (1 - _MARGIN) - 1), "line_sites")
    unsure = F.col("sites") <= min_sites * (1 + _MARGIN) + 1
    exact = (often.join(spread.filter(unsure).select(*line_key), line_key).groupBy(*line_key, "site").count()
             .groupBy(*line_key).agg(F.count("*").alias("sites")).filter(F.col("sites") >= min_sites))
    wide = spread.filter(~unsure).select(*line_key).union(exact.select(*line_key)).union(often.filter("long").select(*line_key).distinct())

    place = F.struct(F.col("doc").isNull().alias("last"), "doc", "mark", "at")
    first = often.groupBy(*line_key).agg(F.min(place).alias("first"))
    # One row a line, whose size is known once written: a small table is broadcast, beside a large one a common line is split.
    wide = written(wide.join(first, line_key), "wide_lines")
    extra = often.join(wide, line_key).filter(~F.col("first").eqNullSafe(place))
    cuts = extra.groupBy("doc", "mark").agg(F.sort_array(F.collect_set("at")).alias(cut))

    cuts = cuts.select(F.col("doc").alias(f"{cut}_doc"), F.col("mark").alias(mark), cut)
    out = docs.join(cuts, (F.xxhash64(text) == F.col(mark)) & F.col("doc_id").eqNullSafe(F.col(f"{cut}_doc")), "left")
    clean = F.when(F.col(cut).isNull(), F.col("text")).otherwise(F.array_join(_kept(_lines(text), F.col(cut)), "\n"))
    out = out.select(*[clean.alias(c) if c.lower() == "text" else F.col(f"`{c}`") for c in docs.columns], F.size(cut).alias(cut))
    if length:
        kind = docs.schema[length].dataType
        out = out.withColumn(length, F.when(F.col(cut) > 0, F.length("text").cast(kind)).otherwise(F.col(length)))
    if removed_lines:
        out = out.withColumn(removed_lines, F.greatest(F.coalesce(cut, F.lit(0)), F.lit(0)).cast("long"))
    return out.drop(cut)


def widespread_line_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text without the lines that other sites share, and how many went."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source", "text")
    return drop_widespread_lines(docs, removed_lines="n_removed")
