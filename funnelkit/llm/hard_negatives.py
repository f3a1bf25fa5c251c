"""Hard negatives for training an embedding model: near rows of another label, found by exact search.

Vectors hold whole numbers, and scores are their exact inner products. A matrix product in float32
is exact only below 2**24, so vectors are multiplied modulo several small primes, and the signed
scores are put together from the remainders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.frames import written

# Most values in a tile of rows, and most rows in a tile of anchors; a task multiplies one by the other.
TILE_VALUES = 1 << 17
ANCHOR_ROWS = 256
# Tiles of anchors in a partition, and the most of them whose results a task holds before it hands them on.
ANCHOR_TILES = 16
HELD_TILES = 256
# Scores must stay below this, so that they and the primes' products are exact in a double.
MOST_SCORE = 1 << 41
_ANY = 1 << 62

_TILE = "ids binary, labels binary, vectors binary, width int, largest long, windows binary"
_FOUND = "anchor_id long, about_id long, other_id long, score long"


def whole_numbers(vector: str, scale: int) -> Column:
    """Every component times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _packed(rows: DataFrame, most_rows: int) -> DataFrame:
    """Rows (id, label, vector, windows) packed into tiles, written and read back."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            lengths = np.diff(lists.offsets.to_numpy())
            width = max(int(lengths.max(initial=0)), 1)
            values = np.zeros((len(lengths), width), np.int64)
            values[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
            windows = batch.column("windows")
            wide = np.column_stack([np.repeat(np.arange(len(windows)), np.diff(windows.offsets.to_numpy())),
                                    *(windows.flatten().field(i).to_numpy() for i in range(3))]).astype(np.int64)
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("id", "label"))
            step = max(min(TILE_VALUES // width, most_rows), 1)
            for i in range(0, len(ids), step):
                part = values[i:i + step]
                own = wide[(wide[:, 0] >= i) & (wide[:, 0] < i + step)] - [i, 0, 0, 0]
                largest = max(-int(part.min()), int(part.max()))
                yield pa.RecordBatch.from_pylist([{
                    "ids": ids[i:i + step].tobytes(), "labels": labels[i:i + step].tobytes(), "vectors": part.clip(-_ANY, _ANY).astype(np.float64).tobytes(),
                    "width": width, "largest": largest, "windows": own.tobytes()}], _arrow_tile)

    _arrow_tile = pa.schema([("ids", pa.binary()), ("labels", pa.binary()), ("vectors", pa.binary()),
                             ("width", pa.int32()), ("largest", pa.int64()), ("windows", pa.binary())])
    return written(rows.mapInArrow(pack, _TILE), "vector_tiles")


def choose_primes(width: int, largest: int) -> list[int]:
    """Odd primes, so small that products of remainders add up exactly in float32, so many that scores are unique."""
    bound = width * largest ** 2
    if bound > MOST_SCORE:
        raise ValueError(f"inner products of these vectors can reach {bound}, beyond {MOST_SCORE}; use a smaller scale")
    most, primes, product = int(2 * (2 ** 24 / width) ** 0.5), [], 1
    for p in range(min(most, 1021), 2, -1):
        if product > 2 * bound:
            break
        if all(p % q for q in range(2, int(p ** 0.5) + 1)):
            primes.append(p)
            product *= p
    if product <= 2 * bound:
        raise ValueError(f"vectors of {width} components are too long for exact products")
    return primes


def _centred(x: np.ndarray, p: int) -> np.ndarray:
    return x - p * np.rint(x / p)


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all rows of ``left`` with all of ``right``, both given as remainders for each prime."""
    total, product = 0, 1
    for a, b, p in zip(left, right, primes, strict=True):
        rest = (a @ b.T).astype(np.float64)
        total = total + product * _centred((_centred(rest, p) - _centred(total, p)) * pow(product, -1, p), p)
        product *= p
    return total


class _Best:
    """The best rows so far for each window of a tile of anchors: highest score first, ties by smaller id."""

    def __init__(self, tile: dict, width: int, primes: list[int]):
        self.ids, self.labels, self.remainders = _tile_arrays(tile, width, primes)
        self.anchor, self.about, self.low, self.high = np.frombuffer(tile["windows"], np.int64).reshape(-1, 4).T
        self.least = self.low.astype(float)
        self.window, self.other, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def offer(self, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray, same_label: bool, most: int) -> None:
        fits = (labels == self.labels[:, None]) == same_label
        fits &= ids != self.ids[:, None]
        scores = scores[self.anchor]
        window, row = np.nonzero(fits[self.anchor] & (scores >= self.least[:, None]) & (scores <= self.high[:, None]))
        if not len(window):
            return
        window, other = np.append(self.window, window), np.append(self.other, ids[row])
        score = np.append(self.score, scores[window[len(self.window):], row])
        order = np.lexsort((other, -score, window))
        window, other, score = window[order], other[order], score[order]
        place = np.arange(len(window)) - np.searchsorted(window, window)
        kept = place < most
        self.window, self.other, self.score = window[kept], other[kept], score[kept]
        last = place == most - 1
        self.least[window[last]] = score[last]

    def rows(self) -> pa.RecordBatch:
        columns = [self.ids[self.anchor[self.window]], self.about[self.window], self.other, self.score.astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "about_id", "other_id", "score"])


def _tile_arrays(tile: dict, width: int, primes: list[int]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    vectors = np.frombuffer(tile["vectors"]).reshape(-1, tile["width"])
    vectors = np.pad(vectors, ((0, 0), (0, width - tile["width"])))
    return (np.frombuffer(tile["ids"], np.int64), np.frombuffer(tile["labels"], np.int64),
            [_centred(vectors, p).astype(np.float32) for p in primes])


def _search(tiles: DataFrame, anchors: DataFrame, same_label: bool, most: int) -> DataFrame:
    """For each anchor's windows, the best ``most`` rows of the same (or another) label with scores inside.

    All anchors meet all rows, tile by tile; Spark sends the anchors to every task if it finds them
    small, and pairs partitions otherwise. A task hands on ``most`` rows for each window at most.
    """
    size = tiles.agg(F.max("width"), F.max("largest")).first()
    width, primes = size[0] or 1, choose_primes(size[0] or 1, size[1] or 0)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, _Best] = {}
        rows, last = None, None
        for batch in batches:
            for pair in batch.to_pylist():
                if pair["row"]["ids"] != last:
                    last, rows = pair["row"]["ids"], _tile_arrays(pair["row"], width, primes)
                key = pair["anchor"]["ids"]
                if key not in held:
                    if len(held) == HELD_TILES:
                        yield from (best.rows() for best in held.values())
                        held = {}
                    held[key] = _Best(pair["anchor"], width, primes)
                held[key].offer(*rows[:2], exact_scores(held[key].remainders, rows[2], primes), same_label, most)
        yield from (best.rows() for best in held.values())

    as_struct = lambda df, name: df.select(F.struct(*df.columns).alias(name))
    found = as_struct(tiles, "row").crossJoin(as_struct(anchors, "anchor")).mapInArrow(search, _FOUND)
    return (found.withColumn("place", F.expr("row_number() over (partition by anchor_id, about_id order by score desc, other_id)"))
            .filter(F.col("place") <= most))


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """Rows of other labels that score close to, but clearly below, an anchor's nearest rows of its own label.

    ``rows`` has the columns id, label and vector (an array of whole numbers); ``is_anchor`` picks
    the rows to search for. An anchor's positives are the ``positives`` other rows of its label with
    the highest inner products. For each of them the result has the ``negatives`` rows of other labels
    that score highest among those between ``low_percent`` and ``high_percent`` of the positive's score:
    anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Ties go to the smaller id. Rows with a null id, label, vector or component take no part. Of rows
    that share an id, the one with the least label and vector counts. A vector shorter than others
    is filled up with zeros. An empty table gives an empty one.
    """
    usable = rows.select("id", "label", "vector").filter("id is not null and label is not null and not exists(vector, x -> x is null)")
    once = lambda df: df.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector")
    window = lambda about, low, high: F.struct(about.cast("long").alias("about"), low.cast("long").alias("low"), high.cast("long").alias("high"))
    none = F.array().cast("array<struct<about:long,low:long,high:long>>")
    tiles = _packed(once(usable).withColumn("windows", none), TILE_VALUES)

    anchors = written(once(usable.filter(is_anchor)), "anchors")
    parts = anchors.count() // (ANCHOR_ROWS * ANCHOR_TILES) + 1
    whole = F.array(window(F.lit(0), F.lit(-_ANY), F.lit(_ANY)))
    near = _search(tiles, _packed(anchors.repartition(parts).withColumn("windows", whole), ANCHOR_ROWS), True, positives)
    near = written(near.select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    floor = lambda x: F.expr(f"({x} - pmod({x}, 100)) div 100")
    bounds = near.groupBy("anchor_id").agg(F.collect_list(window(
        F.col("positive_id"), -floor(f"(-{low_percent} * positive_score)"), floor(f"({high_percent} * positive_score)"))).alias("windows"))
    wanted = anchors.join(bounds, F.col("id") == F.col("anchor_id")).drop("anchor_id").repartition(parts)
    found = _search(tiles, _packed(wanted, ANCHOR_ROWS), False, negatives)
    return (found.withColumnRenamed("about_id", "positive_id").join(near, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", F.col("place").alias("rank"), F.col("other_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
