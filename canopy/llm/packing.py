"""Pack tokenised documents into as few fixed-length training sequences as possible.

Texts are tokenised once; what follows works on piece lengths only. The
packing is planned on the histogram of lengths, which has at most as many
rows as a sequence has tokens, whatever the size of the corpus. First,
Martello and Toth's dominance criterion fixes small sets of pieces that no
other choice can beat: a piece with the one that fills its sequence exactly,
or with the largest that fits when no two others fit. Best-fit in decreasing
order packs the rest. Each length's pieces are numbered across partitions
with per-partition counts, and a piece finds its place by length and number.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.common import slices
from canopy.session import materialize

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long"


SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_RUN = 2000


class ByteEncoder:
    """Token ids of a byte-level BPE file of the ``tokenizers`` library.

    ``tiktoken`` gives the same ids from the same vocabulary in a third of the
    time, but slows down on very long words and knows no special tokens. Texts
    with either go through the library itself, which is loaded when the first
    one comes.
    """

    def __init__(self, path: str | None = None):
        import tiktoken

        self.path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
        with open(self.path, encoding="utf-8") as file:
            stored = json.load(file)
        special = [token["content"] for token in stored["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in word): i for word, i in stored["model"]["vocab"].items() if word not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def slow(self):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return Tokenizer.from_file(self.path)

    def ids(self, text: str) -> list[int]:
        long = len(text) > LONG_RUN and (max(map(len, text.split()), default=LONG_RUN) >= LONG_RUN or " " * LONG_RUN in text or "\n" * LONG_RUN in text)
        if long or (self.special and self.special.search(text)):
            return self.slow.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


def cut(n: int, size: int) -> Iterator[tuple[int, int]]:
    """Start and length of the pieces of ``n`` tokens: full ones, preceded by the remainder if there is one."""
    start, length = 0, n % size or size
    while start < n:
        yield start, min(length, n)
        start, length = start + length, size


def tokenize_pieces(docs: DataFrame, size: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """One row per piece of every document, with its checksum and its number among the partition's pieces of that length.

    A null text counts as empty and yields the end token alone.
    """

    def run(batches):
        encoder, part, seen = ByteEncoder(tokenizer), TaskContext.get().partitionId(), defaultdict(int)
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for rows in slices(texts, 1_000_000):
                out = []
                for doc_id, text in zip(doc_ids[rows], texts[rows]):
                    ids = np.array([*encoder.ids(text or ""), END_ID], dtype="<u4")
                    for piece, (start, length) in enumerate(cut(len(ids), size)):
                        crc = zlib.crc32(ids[start : start + length].tobytes())
                        out.append((doc_id, piece, start, length, crc, part, seen[length]))
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, _PIECES)


class Plan:
    """Places for a histogram of lengths. Bins with equal content are handled together, so time does not depend on counts."""

    def __init__(self, counts: dict[int, int], size: int):
        self.size, self.bins = size, 0
        self.left = np.zeros(size + 1, dtype=np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self.used = np.zeros(size + 1, dtype=np.int64)
        self.runs: list[tuple[int, int, int, int, int]] = []
        self._reduce()
        self._best_fit()

    def _put(self, length: int, first: int, bins: int, each: int, offset: int, items: int | None = None) -> None:
        """Put the next pieces of a length into ``bins`` bins from ``first`` on, ``each`` in a bin, from ``offset`` on."""
        items = bins * each if items is None else items
        self.runs.append((length, int(self.used[length]), each, first, offset))
        self.used[length] += items
        self.left[length] -= items

    def _open(self, bins: int) -> int:
        self.bins += bins
        return self.bins - bins

    def _reduce(self) -> None:
        """Fix dominating sets: they lose nothing against any packing of the same pieces."""
        for length in range(self.size, 0, -1):
            while self.left[length]:
                room = self.size - length
                self.left[length] -= 1
                fitting = np.flatnonzero(self.left[: room + 1])
                two_smallest = 2 * fitting[0] if len(fitting) and self.left[fitting[0]] > 1 else sum(fitting[:2]) if len(fitting) > 1 else room + 1
                self.left[length] += 1
                if not len(fitting):
                    bins = 1 if 2 * length <= self.size else int(self.left[length])
                    self._put(length, self._open(bins), bins, 1, 0)
                    continue
                partner = int(fitting[-1])
                if partner != room and two_smallest <= room:
                    break
                if partner == length:
                    bins = int(self.left[length]) // 2
                    self._put(length, self._open(bins), bins, 2, 0)
                    continue
                bins = int(min(self.left[length], self.left[partner]))
                first = self._open(bins)
                self._put(length, first, bins, 1, 0)
                self._put(partner, first, bins, 1, length)

    def _best_fit(self) -> None:
        open_bins: dict[int, list[tuple[int, int]]] = defaultdict(list)
        rooms = np.zeros(self.size + 1, dtype=bool)
        for length in range(self.size, 0, -1):
            while n := int(self.left[length]):
                fitting = np.flatnonzero(rooms[length:])
                if len(fitting):
                    room = length + int(fitting[0])
                    first, bins = open_bins[room].pop()
                else:
                    room = self.size
                    bins = -(-n // (room // length))
                    first = self._open(bins)
                each = min(room // length, n)
                filled = min(bins, n // each)
                self._put(length, first, filled, each, self.size - room)
                for left, start, count in ((room - each * length, first, filled), (room, first + filled, bins - filled)):
                    if count:
                        open_bins[left].append((start, count))
                        rooms[left] = True
                rooms[room] = bool(open_bins[room])

    def places(self) -> tuple[np.ndarray, ...]:
        """Columns of the runs, ordered by length and first number: length, first number, pieces in a bin, first bin, offset."""
        return tuple(np.array(sorted(self.runs), dtype=np.int64).reshape(-1, 5).T)


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the rows of a stored ``tokenize_pieces`` table."""
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_part.select("length", "part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = pieces.sparkSession.sparkContext.broadcast(Plan(histogram, size).places())

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        lengths, numbers, each, bins, offsets = places.value
        span = np.int64(1) << 50
        wanted, number = length.to_numpy(), number.to_numpy()
        run = np.searchsorted(lengths * span + numbers, wanted * span + number, side="right") - 1
        nth = number - numbers[run]
        return pd.DataFrame({"sequence_id": bins[run] + nth // each[run], "offset": offsets[run] + nth % each[run] * wanted})

    placed = pieces.join(firsts, ["length", "part"]).withColumn("_at", place("length", F.col("_first") + F.col("place")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "_at.sequence_id", "_at.offset")


def pack_documents(docs: DataFrame, size: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack every piece; repeated rows are packed as often as they occur."""
    return pack(materialize(tokenize_pieces(docs, size, tokenizer), "pieces"), size)
