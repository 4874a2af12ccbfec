"""Find the phrases of each language whose words belong together, by best-first growth with bounds.

A phrase scores by how much more often it occurs than its two parts would by
chance, at the cut that explains it best. Its parts occur at least as often as
the phrase, so no phrase that starts with a word of count ``f`` can score more
than ``n / f``. Phrases are therefore grown from the rarest allowed first words
on, a limited number of words at first. A language is settled once no phrase of
its next first word can rank before its last wanted phrase, so most of its words
are often never expanded. Among equal bounds, words go in the order in which
equal scores rank.

Texts are read once and stored as numbers of words. Phrases grow by one word
at a time, and only where the shorter phrase is frequent. Which phrases are
looked for is told by bitmaps of bounded size. They may let other phrases
through, which costs time only, as exact counts follow.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from canopy.llm.common import slices
from canopy.session import materialize, temporary_tables

#: Bits for each phrase in a bitmap, and the most and fewest bits it has: 16 MB and 4 KB.
PHRASE_BITS, MOST_BITS, FEWEST_BITS = 32, 1 << 27, 1 << 15
#: First words are expanded in steps: each language's rarest ones, about so many, then so many times as many at each further step.
FIRST_WORDS, STEP = 32_768, 8
#: Groups in which the words of a language are put in order.
GROUPS = 64
#: Phrase occurrences that a task holds before it counts them.
BLOCK_ROWS = 1_000_000
#: Characters that are stored together.
BLOCK_CHARS = 1_000_000

#: ASCII upper case to lower case, tabs to blanks, and what ends a piece to a byte that no UTF-8 text holds.
_FOLD = bytearray(range(256)).lower()
_FOLD[9] = 32
for _mark in b".,;:!?\n\x0b\x0c\r":
    _FOLD[_mark] = 0xFF
_FOLD = bytes(_FOLD)
_END = b"\xff"


@dataclass(frozen=True)
class Mining:
    """Most words in a phrase, its least count, and how many phrases each language returns."""

    words: int = 5
    least: int = 100
    best: int = 2000


def _words(text: str | None) -> list[bytes]:
    """Lower-case words between blanks and tabs, with ``_END`` after each piece."""
    pieces = (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).replace(_END, b" \xff ")
    return [w for w in pieces.split(b" ") if w] + [_END]


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of one language together: their distinct words, with hash and count, and the texts as places in that list."""
    for batch in batches:
        langs, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for lang in sorted(set(langs)):
            own = [text for text, its in zip(texts, langs) if its == lang]
            for part in slices(own, BLOCK_CHARS):
                coded = pa.array([_END, *(w for text in own[part] for w in _words(text))], pa.binary()).dictionary_encode()
                codes, words = coded.indices.to_numpy(), coded.dictionary.to_pylist()
                seed = xxhash.xxh32_intdigest(lang.encode("utf-8", "surrogatepass"))
                keys = np.array([0, *(xxhash.xxh3_64_intdigest(w, seed) or 1 for w in words[1:])], dtype=np.uint64).view(np.int64)
                row = {"lang": lang, "codes": codes, "words": words[1:], "keys": keys, "counts": np.bincount(codes)[1:]}
                types = [pa.string(), pa.list_(pa.int32()), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], [*row])


def _mixed(keys: list[np.ndarray]) -> np.ndarray:
    """A hash of the phrases whose words stand in these columns."""
    out = np.full(len(keys[0]), len(keys), dtype=np.uint64)
    for key in keys:
        out = (out ^ key.view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out


class Bitmap:
    """A set of phrases of one length, in at most 16 MB."""

    def __init__(self, parts: list[Row], bits: int):
        self.last, self.bytes = np.uint64(bits - 1), np.zeros(bits // 8, dtype=np.uint8)
        for row in parts:
            at = (row["bucket"] - 1) * 4096
            self.bytes[at : at + 4096] = np.frombuffer(row["bits"], np.uint8)

    def holds(self, keys: list[np.ndarray]) -> np.ndarray:
        at = (_mixed(keys) & self.last).astype(np.int64)
        return self.bytes[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1


def _names(size: int) -> list[str]:
    return [f"w{i}" for i in range(size)]


def _bitmap(phrases: DataFrame, size: int) -> Bitmap:
    """The bitmap of the phrases in the columns w0, w1 and so on."""
    bits = min(MOST_BITS, max(FEWEST_BITS, 1 << (PHRASE_BITS * phrases.count()).bit_length()))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _mixed([c.to_numpy() for c in batch.columns]) & np.uint64(bits - 1)
            yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int64) + 1)], ["at"])

    at = phrases.select(*_names(size)).mapInArrow(place, "at long")
    parts = at.groupBy(F.bitmap_bucket_number("at").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    return Bitmap(parts.collect(), bits)


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The stored texts as places in a list of words, and the hashes of that list; 0 stands between pieces in both."""
    for batch in batches:
        for codes, keys in zip(batch.column("codes"), batch.column("keys")):
            yield codes.values.to_numpy(), keys.values.to_numpy()


def _tallied(rows: Iterator[dict[str, np.ndarray]], by: list[str], how: list[tuple[str, str]]) -> Iterator[pa.RecordBatch]:
    """Equal rows counted together within the task, a bounded number at a time."""
    held, size = [], 0

    def tally() -> Iterator[pa.RecordBatch]:
        found = pa.concat_tables(held).group_by(by).aggregate([([], "count_all"), *how])
        yield from found.select([*by, "count_all", *(f"{name}_{kind}" for name, kind in how)]).rename_columns([*by, "n", *(f"{kind}_{name}" for name, kind in how)]).to_batches()

    for row in rows:
        held.append(pa.table(row))
        size += len(held[-1])
        if size >= BLOCK_ROWS:
            yield from tally()
            held, size = [], 0
    if held:
        yield from tally()


def _grown(texts: DataFrame, first: Bitmap, shorter: Bitmap, words: Bitmap, size: int, least: int) -> DataFrame:
    """Count the phrases of ``size`` words (w0, w1 and so on) that start with a word in ``first`` and add a frequent one to a phrase in ``shorter``; keep frequent ones."""
    shared, names = texts.sparkSession.sparkContext.broadcast((first, shorter, words)), _names(size)

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
        begins, starts, frequent = shared.value
        for codes, keys in _streams(batches):
            if len(codes) < size:
                continue
            known = frequent.holds([keys]) & (keys != 0)
            at = np.flatnonzero((known & begins.holds([keys]))[codes[: len(codes) - size + 1]])
            for i in range(1, size):
                at = at[known[codes[at + i]]]
            at = at[starts.holds([keys[codes[at + i]] for i in range(size - 1)])]
            yield {name: keys[codes[at + i]] for i, name in enumerate(names)}

    kinds = ", ".join(f"{name} long" for name in names)
    found = texts.select("codes", "keys").mapInArrow(lambda batches: _tallied(phrases(batches), names, []), f"{kinds}, n long")
    return found.groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _measured(texts: DataFrame, wanted: DataFrame, longest: int) -> DataFrame:
    """How often each ``wanted`` phrase of 2 to ``longest`` words occurs (n), and whether one and the same word always precedes or follows it (fixed)."""
    names = _names(longest)
    columns = lambda size: [F.get("phrase", F.lit(i)).alias(name) for i, name in enumerate(_names(size))]
    bitmaps = {size: _bitmap(wanted.where(F.size("phrase") == size).select(*columns(size)), size) for size in range(2, longest + 1)}
    shared = texts.sparkSession.sparkContext.broadcast((_bitmap(wanted.select(*columns(1)).distinct(), 1), bitmaps))

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
        begins, looked_for = shared.value
        for codes, keys in _streams(batches):
            codes = np.r_[codes, np.zeros(longest, dtype=codes.dtype)]
            start = np.flatnonzero((begins.holds([keys]) & (keys != 0))[codes])
            for size in range(2, longest + 1):
                start = start[codes[start + size - 1] != 0]
                at = start[looked_for[size].holds([keys[codes[start + i]] for i in range(size)])]
                own = {name: keys[codes[at + i]] if i < size else np.zeros(len(at), dtype=np.int64) for i, name in enumerate(names)}
                yield own | {"before": keys[codes[at - 1]], "after": keys[codes[at + size]]}

    sides = [(side, end) for side in ("before", "after") for end in ("min", "max")]
    kinds = ", ".join(f"{name} long" for name in [*names, "n", *(f"{end}_{side}" for side, end in sides)])
    found = texts.select("codes", "keys").mapInArrow(lambda batches: _tallied(phrases(batches), names, sides), kinds)
    found = found.groupBy(*names).agg(F.sum("n").alias("n"), *[getattr(F, end)(f"{end}_{side}").alias(f"{end}_{side}") for side, end in sides])
    fixed = [(F.col(f"min_{side}") == F.col(f"max_{side}")) & (F.col(f"min_{side}") != 0) for side in ("before", "after")]
    found = found.select(F.array_remove(F.array(*names), F.lit(0).cast("long")).alias("phrase"), "n", (fixed[0] | fixed[1]).alias("fixed"))
    return found.join(wanted, "phrase", "left_semi")


def _score(n: Column, a: Column, left: Column, right: Column) -> Column:
    """1000 * a * n / (left * right), rounded down, in whole numbers of up to 38 digits."""
    wide = lambda c: c.cast("decimal(38,0)")
    share = wide(F.lit(1000)) * wide(a) * wide(n)
    product = wide(left) * wide(right)
    return ((share - share % product) / product).cast("long")


def _scored(texts: DataFrame, found: dict[int, DataFrame], words: DataFrame, how: Mining) -> DataFrame:
    """lang, phrase (as hashes), a, l, r, n and score of the grown phrases that no longer one stands for."""
    own = reduce(DataFrame.unionByName, [rows.select(F.array(*_names(size)).alias("phrase"), F.col("n").alias("a")) for size, rows in found.items()])
    parts = words.select(F.array("key").alias("part"), F.col("f").alias("count"))
    if how.words > 2:
        tails = own.select(F.explode(F.transform(F.sequence(F.lit(0), F.size("phrase") - 2), lambda i: F.slice("phrase", i + 1, F.size("phrase")))).alias("phrase"))
        wanted = materialize(tails.where(F.size("phrase") < how.words).distinct(), "wanted-phrases")
        measured = materialize(_measured(texts, wanted, how.words - 1), "phrase-parts")
        parts = parts.unionByName(measured.select(F.col("phrase").alias("part"), F.col("n").alias("count")))
        own = own.join(measured.where("fixed").select("phrase"), "phrase", "left_anti")
    cuts = own.select("phrase", "a", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cuts = cuts.select("phrase", "a", "k", F.slice("phrase", 1, F.col("k")).alias("head"), F.slice("phrase", F.col("k") + 1, F.size("phrase")).alias("tail"))
    cuts = cuts.join(parts.select(F.col("part").alias("head"), F.col("count").alias("l")), "head").join(parts.select(F.col("part").alias("tail"), F.col("count").alias("r")), "tail")
    sized = cuts.join(words.select(F.col("key").alias("_first"), "lang", "n"), F.get("phrase", F.lit(0)) == F.col("_first"))
    scores = sized.withColumn("score", _score(F.col("n"), F.col("a"), F.col("l"), F.col("r")))
    lowest = scores.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _spelled(scored: DataFrame, words: DataFrame) -> DataFrame:
    """The phrases as text: their words joined by blanks."""
    each = scored.select("phrase", F.posexplode("phrase").alias("place", "key")).join(words.select("key", "word"), "key")
    named = each.groupBy("phrase").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ").alias("text"))
    return scored.join(named, "phrase")


def collocations(docs: DataFrame, how: Mining = Mining()) -> DataFrame:
    """The best phrases of each language in ``docs`` (lang, text): lang, rank, phrase, a, l, r, n, score.

    ``a``, ``l`` and ``r`` count the phrase and its two parts, ``n`` all words
    of the language. Equal scores rank by count, then by phrase in byte order.
    A phrase is left out if a longer one of the same count holds it. Repeated
    rows count as often as they occur. Null texts hold no words; a null
    language is ``und``. Other columns are ignored. Words are told apart by
    64-bit hashes.
    """
    with temporary_tables(docs.sparkSession) as keep:
        rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")), F.col("text").cast("string")).where("text IS NOT NULL")
        texts = materialize(rows.mapInArrow(_encode, "lang string, codes array<int>, words array<binary>, keys array<long>, counts array<long>"), "encoded-texts")
        each = texts.select("lang", F.explode(F.arrays_zip(F.slice("keys", F.lit(2), F.size("keys")).alias("key"), F.col("words").alias("word"), F.col("counts").alias("f"))).alias("w"))
        counted = materialize(each.groupBy("lang", "w.key", "w.word").agg(F.sum("w.f").alias("f")).withColumn("word", F.col("word").cast("string")), "word-counts")
        sizes = counted.groupBy("lang").agg(F.sum("f").alias("n"))
        group = Window.partitionBy("lang", F.pmod("key", F.lit(GROUPS))).orderBy("f", "word")
        words = counted.where(F.col("f") >= how.least).join(F.broadcast(sizes), "lang").withColumn("w0", F.col("key"))
        words = materialize(words.withColumn("place", F.row_number().over(group)), "frequent-words")
        ends = _bitmap(words, 1)
        bound = _score(F.col("n"), F.col("f"), F.col("f"), F.col("f"))
        order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
        best, reached, limit, most = None, 0, max(1, FIRST_WORDS // GROUPS), words.agg(F.max("place")).first()[0] or 0
        while reached < most:
            first = words.where((F.col("place") > reached) & (F.col("place") <= limit))
            if best is not None:
                last = best.where(F.col("rank") == how.best).select("lang", F.struct("score", "a").alias("_last"), F.col("phrase").alias("_phrase"))
                own = F.struct(bound.alias("score"), F.col("f").alias("a"))
                first = first.join(F.broadcast(last), "lang", "left").where(F.col("_last").isNull() | (own > F.col("_last")) | ((own == F.col("_last")) & (F.col("word") < F.col("_phrase"))))
            reached, limit = limit, limit * STEP
            if first.isEmpty():
                continue
            begins = shorter = _bitmap(first, 1)
            found = {}
            for size in range(2, how.words + 1):
                found[size] = materialize(_grown(texts, begins, shorter, ends, size, how.least), "grown-phrases")
                shorter = _bitmap(found[size], size) if size < how.words else None
            # A bitmap may let other first words through. They belong to another step.
            found = {size: rows.join(first.select("w0"), "w0", "left_semi") for size, rows in found.items()}
            more = _spelled(materialize(_scored(texts, found, words, how), "scored-phrases"), words)
            more = more.select("lang", F.col("text").alias("phrase"), "a", "l", "r", "n", "score")
            both = more if best is None else more.unionByName(best.drop("rank"))
            ranked = both.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= how.best)
            best = materialize(ranked, "best-phrases")
        if best is None:
            return docs.sparkSession.createDataFrame([], "lang string, rank int, phrase string, a long, l long, r long, n long, score long")
        return keep(best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score"), "collocations")
