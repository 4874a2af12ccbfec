"""Find and remove benchmark passages with an FM-index over each shard of documents.

A shard is a run of documents within a task. Its words become symbols of the
benchmark's vocabulary. Stretches of known words that are too short to hold a
benchmark window cannot match and are left out. The rest is indexed by its
Burrows-Wheeler transform in a wavelet matrix. All benchmark windows are
searched at once, backwards, by rank queries. Occurrences are located by
walking to the next sampled suffix position, and merged into removal spans.

The benchmark is read in blocks of a bounded number of windows. Each block
takes one pass over the documents, so a large benchmark costs passes, not memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.common import slices
from canopy.session import materialize

WINDOW_WORDS = 10
#: Items of the benchmark that share one pass, and the distance of sampled suffix positions.
BLOCK_ITEMS = 20_000
SAMPLING = 8

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_PLACE = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


def words(text: str | None) -> list[bytes]:
    """Lower-case words: runs of ASCII letters and digits and of any other character beyond ASCII. Null has none."""
    return _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


class WaveletMatrix:
    """Rank and access over an integer sequence, for many queries at once."""

    def __init__(self, sequence: np.ndarray, levels: int):
        self.levels, self.ones, self.zeros = levels, [], []
        for level in reversed(range(levels)):
            bits = sequence >> level & 1
            self.ones.append(np.r_[0, np.cumsum(bits)])
            self.zeros.append(int(len(bits) - self.ones[-1][-1]))
            sequence = sequence[np.argsort(bits, kind="stable")]

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its end."""
        starts = np.zeros_like(ends)
        for depth, level in enumerate(reversed(range(self.levels))):
            ones, up = self.ones[depth], symbols >> level & 1 == 1
            starts = np.where(up, self.zeros[depth] + ones[starts], starts - ones[starts])
            ends = np.where(up, self.zeros[depth] + ones[ends], ends - ones[ends])
        return ends - starts

    def access(self, at: np.ndarray) -> np.ndarray:
        symbols = np.zeros_like(at)
        for depth in range(self.levels):
            ones = self.ones[depth]
            up = ones[at + 1] > ones[at]
            symbols = symbols << 1 | up
            at = np.where(up, self.zeros[depth] + ones[at], at - ones[at])
        return symbols


def suffix_order(sequence: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in lexicographic order, by prefix doubling."""
    rank, step, n = np.unique(sequence, return_inverse=True)[1].astype(np.int64), 1, len(sequence)
    while True:
        second = np.zeros(n, dtype=np.int64)
        second[: max(0, n - step)] = rank[step:] + 1
        key = rank * (n + 1) + second
        order = np.argsort(key, kind="stable")
        ranked = np.cumsum(np.r_[0, key[order][1:] != key[order][:-1]])
        rank = np.empty(n, dtype=np.int64)
        rank[order] = ranked
        if ranked[-1] == n - 1:
            return order
        step *= 2


class FMIndex:
    """Counts and locates patterns in a sequence of symbols from 1 on; 0 is the end mark."""

    def __init__(self, sequence: np.ndarray, symbols: int):
        sequence = np.r_[sequence, 0]
        order = suffix_order(sequence)
        self.before = np.r_[0, np.cumsum(np.bincount(sequence, minlength=symbols + 1))]
        self.matrix = WaveletMatrix(sequence[order - 1], max(1, int(symbols).bit_length()))
        self.sampled = np.where(order % SAMPLING == 0, order, -1)
        self.length = len(sequence)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of the patterns, one per row, all of one length."""
        low = np.zeros(len(patterns), dtype=np.int64)
        high = np.full(len(patterns), self.length, dtype=np.int64)
        alive = np.arange(len(patterns))
        for column in reversed(range(patterns.shape[1])):
            symbols = patterns[alive, column]
            low[alive] = self.before[symbols] + self.matrix.rank(symbols, low[alive])
            high[alive] = self.before[symbols] + self.matrix.rank(symbols, high[alive])
            alive = alive[high[alive] > low[alive]]
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows, by steps back to a sampled one."""
        found, steps, walking = np.empty(len(rows), dtype=np.int64), 0, np.arange(len(rows))
        rows = rows.copy()
        while len(walking):
            at = self.sampled[rows[walking]]
            found[walking[at >= 0]] = at[at >= 0] + steps
            walking = walking[at < 0]
            symbols = self.matrix.access(rows[walking])
            rows[walking] = self.before[symbols] + self.matrix.rank(symbols, rows[walking])
            steps += 1
        return found


class Windows:
    """The distinct word windows of a block of benchmark items, by length, with the items that hold them."""

    def __init__(self, items: list[tuple[str, str | None]], size: int = WINDOW_WORDS):
        self.vocabulary: dict[bytes, int] = {}
        holders: dict[int, dict[tuple[int, ...], set[str]]] = {}
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text)]
            length = min(size, len(ids))
            for start in range(len(ids) - length + 1 if ids else 0):
                holders.setdefault(length, {}).setdefault(tuple(ids[start : start + length]), set()).add(item)
        self.by_length = {n: (np.array(list(w), dtype=np.int64), [sorted(i) for i in w.values()]) for n, w in holders.items()}

    def _kept(self, ids: np.ndarray) -> np.ndarray:
        """Marks the words in a stretch of words of some length's windows that is long enough for one of them."""
        kept = np.zeros(len(ids), dtype=bool)
        for length, (patterns, _) in self.by_length.items():
            used = np.zeros(len(self.vocabulary) + 1, dtype=bool)
            used[patterns] = True
            edges = np.flatnonzero(np.diff(np.r_[False, used[ids], False]))
            for start, end in edges.reshape(-1, 2)[edges[1::2] - edges[::2] >= length]:
                kept[start:end] = True
        return kept

    def find(self, texts: list[str | None]) -> list[tuple[int, np.ndarray, list[str]]]:
        """For each text: its number of words, which of them are in an occurrence, and the items that occur."""
        coded, sizes = [], []
        for text in texts:
            found = words(text)
            coded += [*map(self.vocabulary.get, found, repeat(0)), 0]
            sizes.append(len(found))
        ids = np.array(coded, dtype=np.int64)
        starts = np.cumsum([0, *(n + 1 for n in sizes)])
        change = np.zeros(len(ids) + 1, dtype=np.int64)
        items: list[set[str]] = [set() for _ in texts]
        kept = self._kept(ids)
        if kept.any():
            gap = len(self.vocabulary) + 1
            places = np.flatnonzero(kept | np.r_[False, kept[:-1]])
            index = FMIndex(np.where(kept[places], ids[places], gap), gap)
            for length, (patterns, holders) in self.by_length.items():
                low, high = index.search(patterns)
                hit = np.flatnonzero(high > low)
                counts = (high - low)[hit]
                which = np.repeat(hit, counts)
                rows = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + low[which]
                at = places[index.locate(rows)]
                np.add.at(change, at, 1)
                np.add.at(change, at + length, -1)
                owners = np.searchsorted(starts, at, side="right") - 1
                for owner, window in set(zip(owners.tolist(), which.tolist())):
                    items[owner].update(holders[window])
        covered = np.cumsum(change)[:-1] > 0
        return [(n, covered[s : s + n], sorted(i)) for n, s, i in zip(sizes, starts, items)]


def removal_spans(text: str, hit: np.ndarray) -> list[int]:
    """Start and end characters, one after the other, of the stretches of hit words."""
    edges = np.flatnonzero(np.diff(np.r_[False, hit, False])).reshape(-1, 2)
    if not len(edges):
        return []
    places = [m.span() for m in _PLACE.finditer(text)]
    return [p for first, end in edges for p in (places[first][0], places[end - 1][1])]


_FOUND = "n_words long, hit binary, items array<string>, n_hit long, spans array<int>"


def _search(shared):
    """A function of text and earlier finds that adds those of the shared windows, and tells which characters they cover."""

    @F.pandas_udf(_FOUND)
    def search(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        for texts, before in batches:
            texts, old_hits, old_items, out = list(texts), list(before["hit"]), list(before["items"]), []
            for part in slices(texts):
                for text, (n, hit, items), old, more in zip(texts[part], shared.value.find(texts[part]), old_hits[part], old_items[part]):
                    if old is not None:
                        hit, items = hit | np.unpackbits(np.frombuffer(old, np.uint8), count=n).astype(bool), sorted({*items, *more})
                    out.append((n, np.packbits(hit).tobytes(), items, int(hit.sum()), removal_spans(text or "", hit)))
            yield pd.DataFrame(out, columns=["n_words", "hit", "items", "n_hit", "spans"])

    # So that Spark searches once where a filter and a projection both use the result.
    return search.asNondeterministic()


def find_benchmark(docs: DataFrame, benchmark: DataFrame, column: str = "benchmark", window: int = WINDOW_WORDS) -> DataFrame:
    """Add the struct ``column``: ``n_words``, ``n_hit``, the ``items`` found and their ``spans`` in characters.

    An item shorter than the window is searched as a whole; one without words
    is ignored. A null text has no words. The items of a block are collected,
    at most ``BLOCK_ITEMS`` at a time.
    """
    passages = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string")).where("item IS NOT NULL AND text IS NOT NULL")
    blocks = max(1, -(-passages.count() // BLOCK_ITEMS))
    previous = f"_{column}_before"
    found = docs.withColumn(previous, F.lit(None).cast("struct<n_words:bigint,hit:binary,items:array<string>,n_hit:bigint,spans:array<int>>"))
    for block in range(blocks):
        rows = passages.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect() if blocks > 1 else passages.collect()
        shared = docs.sparkSession.sparkContext.broadcast(Windows([(r["item"], r["text"]) for r in rows], window))
        found = found.withColumn(previous, _search(shared)(F.col("text").cast("string"), F.col(previous)))
        if block < blocks - 1:
            found = materialize(found, "benchmark-pass")

    old = F.col(previous)
    return found.withColumn(column, F.struct(*[old[name].alias(name) for name in ("n_words", "n_hit", "items", "spans")])).drop(previous)


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark windows, and a digest of the items whose windows occur."""
    found = find_benchmark(docs.select("doc_id", "text"), benchmark)
    at = F.col("benchmark")
    return found.select(
        "doc_id",
        at["n_words"].alias("n_words"),
        at["n_hit"].alias("n_hit"),
        F.size(at["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(at["items"], ","), 256).alias("items_sha256"),
        (at["n_hit"] > 0).alias("contaminated"),
    )


def remove_spans(text, spans):
    """The text without the given character spans."""
    kept = F.transform(F.sequence(F.lit(0), F.size(spans), F.lit(2)), lambda i: F.substring(text, F.when(i == 0, 1).otherwise(F.get(spans, i - 1) + 1), F.coalesce(F.get(spans, i), F.length(text)) - F.when(i == 0, 0).otherwise(F.get(spans, i - 1))))
    return F.array_join(kept, "")
