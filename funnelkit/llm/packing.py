"""Packs tokenised documents into training sequences of fixed length.

Harmonic packing: a piece of length n belongs to class k, the number of such pieces that fit
into a sequence, and each sequence of the class takes exactly k of them. Workers fill their own
sequences without talking to each other; only what is left in unfinished ones moves on.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.frames import written
from funnelkit.llm.words import LOWER, byte_set, chunks, find_words
from funnelkit.tables import read_table

CAPACITY = 4096
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
# Pieces shorter than CAPACITY / MOST_PIECES share the last class.
MOST_PIECES = 256
# A document's rest stays whole if it wastes at most this share of its length.
WASTE = 1 / 32
# Workers whose unfinished sequences one worker of the next round joins.
FAN_IN = 16
# Most parts of words whose tokens a task remembers.
REMEMBERED_PARTS = 600_000
# Latin, Greek and Cyrillic letters lie below this code point.
LETTERS_END = 0x500
_IN_WORD = ~byte_set((0x0A, 0x0A), (0x20, 0x20))
# ASCII letters are 1, and ASCII characters that never share a token with them are 2.
_KIND = np.zeros(256, np.uint8)
_KIND[byte_set((0x21, 0x26), (0x28, 0x40), (0x5B, 0x60), (0x7B, 0x7E))] = 2
_KIND[byte_set((0x41, 0x5A), (0x61, 0x7A))] = 1

PIECE = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, ids binary"


def piece_class(length: int) -> int:
    """How many pieces of this length share a sequence."""
    return min(CAPACITY // length, MOST_PIECES)


def cut(tokens: int) -> list[int]:
    """Lengths of the pieces of a document: full sequences, then pieces that waste little of theirs."""
    pieces = [CAPACITY] * (tokens // CAPACITY)
    rest = tokens % CAPACITY
    while rest:
        k = piece_class(rest)
        whole = k == MOST_PIECES or CAPACITY // k - rest <= rest * WASTE
        pieces.append(rest if whole else CAPACITY // (k + 1))
        rest -= pieces[-1]
    return pieces


class TokenReader:
    """Turns texts into the ids that the tokenizer at ``path`` gives, special tokens included.

    The tokenizer never joins characters over a space or a line break, nor an ASCII letter with ASCII
    punctuation (but for apostrophes) or a digit, and ignores the case of letters. So each
    distinct part between such places is tokenised once and then looked up by its hash. Texts that
    hold a special token are tokenised whole. The table of parts lives as long as the reader, and
    starts anew when full.

    A part of letters alone is a single word to the tokenizer, which changes each letter on its own.
    Such parts go straight to its model, without the patterns that look for words.
    """

    def __init__(self, path: str):
        # A task has one core, so threads of the tokenizer's own only cost time.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        plain = {c: self.tokenizer.normalizer.normalize_str(c) for c in map(chr, range(LETTERS_END)) if c.isalpha()}
        plain = {c: n for c, n in plain.items() if len(n) == 1 and n.isalpha()}
        self.spelling = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(n)[0][0] for c, n in plain.items()}
        self.is_word = re.compile(f"[{''.join(plain)}]+").fullmatch
        self._forget()

    def _forget(self) -> None:
        # Sorted hashes of the known parts, and where the ids of each begin and how many they are.
        self.known, self.begin, self.length = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _tokenise(self, parts: list[str]) -> list[list[int]]:
        lists = [[t.id for t in self.model.tokenize(p.translate(self.spelling))] if self.is_word(p) else None for p in parts]
        others = [i for i, ids in enumerate(lists) if ids is None]
        if others:
            for i, found in zip(others, self.tokenizer.encode_batch_fast([parts[i] for i in others], add_special_tokens=False), strict=True):
                lists[i] = found.ids
        return lists

    def _learn(self, hashes: np.ndarray, parts: list[str]) -> None:
        lists = self._tokenise(parts)
        length = np.fromiter(map(len, lists), np.int64, len(lists))
        at = np.searchsorted(self.known, hashes)
        self.begin = np.insert(self.begin, at, len(self.ids) + np.cumsum(length) - length)
        self.length = np.insert(self.length, at, length)
        self.known = np.insert(self.known, at, hashes)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(lists), np.uint32, length.sum()))

    def _read_parts(self, texts: pa.Array) -> Iterator[bytes]:
        for chunk in chunks(texts):
            if len(self.known) > REMEMBERED_PARTS:
                self._forget()
            kind = _KIND[chunk.data]
            parts = find_words(chunk, _IN_WORD, LOWER, np.flatnonzero(kind[1:] + kind[:-1] == 3) + 1)
            hashes, first, place = np.unique(parts.hashes, return_index=True, return_inverse=True)
            new = np.searchsorted(self.known, hashes, "right") == np.searchsorted(self.known, hashes)
            if new.any():
                spans = zip(parts.starts[first[new]].tolist(), parts.ends[first[new]].tolist(), strict=True)
                data = chunk.data.tobytes()
                self._learn(hashes[new], [data[a:b].decode() for a, b in spans])
            number = np.searchsorted(self.known, hashes)[place]
            begin, length = self.begin[number], self.length[number]
            after = np.append(0, np.cumsum(length))
            ids = self.ids[np.repeat(begin - after[:-1], length) + np.arange(after[-1])].astype("<u4").tobytes()
            bounds = (4 * after[np.searchsorted(parts.text, np.arange(len(chunk.offsets)))]).tolist()
            yield from (ids[a:b] for a, b in zip(bounds, bounds[1:]))

    def read(self, texts: pa.Array) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit bytes; a null text has none."""
        whole = pc.fill_null(pc.match_substring_regex(texts, self.special), False) if self.special else pa.array([False] * len(texts))
        for at, (ids, special) in enumerate(zip(self._read_parts(texts), whole.to_pylist(), strict=True)):
            yield np.array(self.tokenizer.encode(texts[at].as_py(), add_special_tokens=False).ids, "<u4").tobytes() if special else ids


class _Filler:
    """Fills sequences class by class and numbers them within this task and round."""

    def __init__(self, level: int):
        self.open: dict[int, list[tuple]] = defaultdict(list)
        self.next = ((level << 24) + TaskContext.get().partitionId()) << 32
        self.rows: list[tuple] = []

    def add(self, piece: tuple) -> None:
        k = piece_class(piece[2])
        self.open[k].append(piece)
        if len(self.open[k]) == k:
            self.close(self.open.pop(k))

    def close(self, pieces: list[tuple], number: bool = True) -> None:
        offset = 0
        for piece in pieces:
            self.rows.append((*piece, self.next if number else None, offset if number else None))
            offset += piece[2]
        self.next += number

    def take(self) -> pa.RecordBatch:
        columns = zip(*self.rows, strict=True) if self.rows else [[]] * 8
        kinds = [*[pa.int64()] * 5, pa.binary(), pa.int64(), pa.int64()]
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids", "sequence_id", "offset"]
        batch = pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, kinds, strict=True)], names)
        self.rows = []
        return batch


def _first_fit(pieces: list[tuple], filler: _Filler) -> None:
    """Put the last unfinished pieces, longest first, into the first sequence with room."""
    bins: list[list[tuple]] = []
    room = np.zeros(len(pieces), np.int64)
    for piece in sorted(pieces, key=lambda p: -p[2]):
        at = int(np.argmax(room[:len(bins)] >= piece[2])) if bins else 0
        if not bins or room[at] < piece[2]:
            at = len(bins)
            bins.append([])
            room[at] = CAPACITY
        bins[at].append(piece)
        room[at] -= piece[2]
    for found in bins:
        filler.close(found)


def pack(docs: DataFrame, tokenizer: str, with_ids: bool = False) -> DataFrame:
    """The pieces of all documents and their places in sequences of at most 4096 tokens.

    Each document is tokenised whole and ends with an end token, so a null or empty text is one
    token long. Every token lies in exactly one piece. The rows hold the document's id, the
    piece's first token and length, a checksum of its ids, the document's tokens, the sequence
    and the offset in it; ``with_ids`` adds the ids as bytes. Repeated rows are packed one by one.
    """
    path = os.fspath(tokenizer)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, filler = TokenReader(path), _Filler(0)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                for doc_id, ids in zip(part.column(0).to_pylist(), reader.read(part.column(1)), strict=True):
                    ids = memoryview(ids + end)
                    start = 0
                    for length in cut(len(ids) // 4):
                        piece = ids[4 * start:4 * (start + length)]
                        filler.add((doc_id, start, length, zlib.crc32(piece), len(ids) // 4, bytes(piece) if with_ids else None))
                        start += length
                yield filler.take()
        yield from leave_open(filler)

    def leave_open(filler: _Filler) -> Iterator[pa.RecordBatch]:
        for pieces in filler.open.values():
            filler.close(pieces, number=False)
        yield filler.take()

    def join(level: int, last: bool):
        def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filler = _Filler(level)
            for batch in batches:
                for row in zip(*[c.to_pylist() for c in batch.columns[:6]], strict=True):
                    filler.add(row)
                yield filler.take()
            if last:
                _first_fit([p for pieces in filler.open.values() for p in pieces], filler)
                yield filler.take()
            else:
                yield from leave_open(filler)

        return fill

    schema = f"{PIECE}, sequence_id bigint, offset bigint"
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = written(docs.mapInArrow(tokenise, schema), "packed")
    done, workers, level = [], max(docs.rdd.getNumPartitions(), 1), 0
    while True:
        done.append(rows.filter("sequence_id is not null"))
        if level and workers == 1:
            break
        workers, level = -(-workers // FAN_IN), level + 1
        rest = rows.filter("sequence_id is null").repartition(workers)
        rows = written(rest.mapInArrow(join(level, workers == 1), schema), "packed")
    packed = done[0]
    for more in done[1:]:
        packed = packed.union(more)
    return packed if with_ids else packed.drop("ids")


def sequences(pieces: DataFrame) -> DataFrame:
    """The training sequences (sequence_id, ids) of ``pieces`` that carry their ids.

    A sequence is padded with end tokens to 4096, except where its length is a power of two.
    """
    def pad(ids: pa.Array) -> pa.Array:
        out = []
        for parts in ids.to_pylist():
            found = np.frombuffer(b"".join(parts), "<u4").astype(np.int64)
            short = 0 if len(found) & (len(found) - 1) == 0 else CAPACITY - len(found)
            out.append(np.append(found, np.full(short, END_OF_DOCUMENT)))
        return pa.array(out, pa.list_(pa.int64()))

    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    return pieces.groupBy("sequence_id").agg(parts.alias("ids")).withColumn("ids", F.arrow_udf(pad, "array<bigint>")("ids"))


def packing_report(spark: SparkSession, tables: str) -> DataFrame:
    """The packed pieces of all documents, tokenised by the vocabulary in TOKENIZER_DIR."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
