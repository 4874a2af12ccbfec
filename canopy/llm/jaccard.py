"""Exact similarity join of documents by the Jaccard coefficient of their word shingles.

Shingles are hashed, which gives them global orders: ascending and descending
by hash. Two sets that are similar enough must share a shingle among the
first few of either set, under any global order. The filters are applied one
after the other and their results intersected before any pair is verified:

1. Equal sets are one class from the start, so copies cost nothing.
2. A class stays only if enough of its first shingles occur in another class.
3. Over the remaining classes, shingles of a single class are counted. They
   cannot be shared, so they bound how similar a class can be to any other,
   and a class with too many of them is ruled out.
4. Classes that share a first shingle are compared with the one of them with
   the fewest unshared shingles. This links nearly all similar classes
   without listing the pairs of a group of near copies. Parity bitmaps rule
   out most short sets that differ too much before their sets are compared.
5. The remaining pairs, which lie in different components so far, are listed
   only if the counted bounds and the bitmaps allow the similarity. Among long
   sets, the distances to a common pivot rule out nearly all pairs of a group.

Pairs that also share a first shingle in descending order are verified on
their full sets. The result is exact: the bounds never exclude a true link.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.llm.components import components
from canopy.session import materialize, temporary_tables


#: Pivots whose distances are kept for each set, and 64-bit words in its parity bitmap. Any number gives the same result.
PIVOTS, PARITY_WORDS = 4, 16


@dataclass(frozen=True)
class Similarity:
    """Shingle length in words, and the least Jaccard coefficient in per cent."""

    words: int = 5
    percent: int = 80

    def missing(self, n: Column | int) -> Column | int:
        """How many of a set's ``n`` shingles a similar set can lack."""
        return F.floor(n * (100 - self.percent) / F.lit(100)).cast("int") if isinstance(n, Column) else n * (100 - self.percent) // 100

    def first(self, n: int) -> int:
        """How many first shingles are looked at before a class is ruled out."""
        return min(n, self.missing(n) + self.missing(n) // 2 + 2)

    def difference(self, n: Column) -> Column:
        """The largest symmetric difference of two similar sets of ``n`` shingles together."""
        return F.floor(n * (100 - self.percent) / F.lit(100 + self.percent))


def shingles(text: str | None, size: int) -> np.ndarray:
    """The sorted 64-bit hashes of the distinct shingles of lower-case words between ASCII white space.

    A text with fewer words is one shingle; without words the set is empty.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], dtype=np.uint64)
    if not len(hashes):
        return hashes.view(np.int64)
    size = min(size, len(hashes))
    mixed = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i : len(hashes) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed.view(np.int64))


def parity(shingles: np.ndarray) -> np.ndarray:
    """A bitmap of which buckets hold an odd number of shingles. Two sets differ in at least as many shingles as their bitmaps in bits."""
    counts = np.bincount(shingles & (64 * PARITY_WORDS - 1), minlength=64 * PARITY_WORDS)
    return np.packbits(counts & 1).view(np.int64)


def _apart(x: Column, y: Column) -> Column:
    """The number of bits in which two bitmaps differ."""
    return sum((F.bit_count(F.get(x, i).bitwiseXOR(F.get(y, i))) for i in range(PARITY_WORDS)), F.lit(0))


def _sets(docs: DataFrame, how: Similarity, whole: bool) -> DataFrame:
    """doc_id, size, digest and either the first or all shingles of every document's set, the latter with their parity bitmap."""

    def run(batches):
        for batch in batches:
            ids, sizes, digests, kept, bits = [], [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = shingles(text, how.words)
                ids.append(doc_id)
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                kept.append(found if whole else found[: how.first(len(found))])
                bits.append(parity(found) if whole else None)
            offsets = np.cumsum([0, *map(len, kept)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(kept) if kept else np.zeros(0, np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()), pa.array(digests, pa.binary()), lists, pa.array(bits, pa.list_(pa.int64()))], ["doc_id", "n", "digest", "shingles", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, n int, digest binary, shingles array<long>, bits array<long>")


def _candidates(sets: DataFrame, classes: DataFrame, how: Similarity) -> DataFrame:
    """Classes with as many of their first shingles among another class's first ones as any similar pair must have."""
    first = sets.where("n > 0").select(F.xxhash64("digest").alias("d"), F.explode("shingles").alias("s"))
    single = first.groupBy("s").agg(F.min("d").alias("d"), F.max("d").alias("_other")).where(F.col("d") == F.col("_other"))
    counts = single.groupBy("d").agg(F.count("*").alias("alone"))
    missing = how.missing(F.col("n"))
    shared = F.least("n", missing + F.floor(missing / 2) + 2) - F.coalesce("alone", F.lit(0))
    # The j-th shared shingle stands at most ``missing`` places later in either set. The smallest similar set looks at the fewest.
    smallest = F.ceil(F.col("n") * how.percent / F.lit(100)).cast("int")
    least = F.least(smallest - how.missing(smallest), F.floor(how.missing(smallest) / 2) + 2)
    found = classes.join(counts, F.xxhash64("digest") == F.col("d"), "left")
    return found.where(shared >= F.greatest(F.lit(1), least)).select("digest", "least_id")


def _verified(pairs: DataFrame, sets: DataFrame, how: Similarity) -> DataFrame:
    """The pairs (a, b) with their symmetric ``distance`` and whether they are ``similar``. Only the sets of some pair are moved."""
    pairs = materialize(pairs, "compared-pairs")
    paired = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = sets.join(paired, "id", "left_semi")
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("_x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("_y"))
    both = pairs.join(left, "a").join(right, "b")
    last = lambda s: F.slice(s, -(how.missing(F.size(s)) + 1), how.missing(F.size(s)) + 1)
    shared = F.size(F.array_intersect("_x", "_y"))
    sizes = F.size("_x") + F.size("_y")
    measured = both.select("a", "b", sizes.alias("_sizes"), shared.alias("_shared"), F.arrays_overlap(last(F.col("_x")), last(F.col("_y"))).alias("_second"))
    similar = F.col("_second") & (100 * F.col("_shared") >= how.percent * (F.col("_sizes") - F.col("_shared")))
    return measured.select("a", "b", (F.col("_sizes") - 2 * F.col("_shared")).alias("distance"), similar.alias("similar"))


def _links(sets: DataFrame, how: Similarity) -> DataFrame:
    """Links (a, b) that join every two similar classes of ``sets`` (id, n, shingles, bits), directly or through others."""
    each = sets.select("id", F.explode("shingles").alias("s"))
    single = each.groupBy("s").agg(F.min("id").alias("id"), F.count("*").alias("c")).where("c = 1")
    alone = single.groupBy("id").agg(F.count("*").cast("int").alias("alone"))
    bounds = sets.select("id", "n").join(alone, "id", "left").select("id", "n", F.coalesce("alone", F.lit(0)).alias("alone"))
    bounds = materialize(bounds.where(F.col("alone") <= how.missing(F.col("n"))), "set-bounds")
    heads = sets.select("id", F.slice("shingles", F.lit(1), how.missing(F.col("n")) + 1).alias("head"))
    first = materialize(heads.join(bounds, "id").select("id", "n", "alone", F.posexplode("head").alias("place", "s")), "first-shingles")
    common = first.groupBy("s").agg(F.count("*").alias("c")).where("c > 1").select("s")
    first = materialize(first.join(common, "s"), "shared-first-shingles")

    pivots = first.groupBy("s").agg(F.min(F.struct("alone", "id")).alias("pivot"))
    near = first.select("id", "s").join(pivots, "s").select(F.col("id").alias("a"), F.col("pivot.id").alias("b"), F.col("pivot.alone").alias("alone")).distinct()
    near = materialize(near, "pivots")
    marks = materialize(sets.select("id", "n", "bits").join(bounds.select("id"), "id"), "set-bitmaps")
    left, right = (marks.select(F.col("id").alias(k), F.col("n").alias(f"_n{k}"), F.col("bits").alias(f"_bits{k}")) for k in "ab")
    close = _apart(F.col("_bitsa"), F.col("_bitsb")) <= how.difference(F.col("_na") + F.col("_nb"))
    open_pairs = near.where("a <> b").join(left, "a").join(right, "b").where(close).select("a", "b")
    tried = materialize(_verified(open_pairs, sets, how).join(near, ["a", "b"]), "pivot-pairs")
    links = tried.where("similar").select("a", "b")

    groups = components(links).select(F.col("node").alias("id"), "root")
    reached = tried.select("a", "alone", "b", "distance").unionByName(near.where("a = b").select("a", "alone", "b", F.lit(0).alias("distance")))
    pivot = reached.groupBy(F.col("a").alias("id")).agg(F.slice(F.sort_array(F.collect_set(F.struct("alone", "b", "distance"))), 1, PIVOTS).alias("pivots"))
    known = marks.select("id", "bits").join(groups, "id", "left").join(pivot, "id", "left").select("id", F.coalesce("root", "id").alias("root"), "pivots", "bits")
    known = materialize(known, "set-groups")
    # There are many shingles to a set, so its bitmap and pivots join only those that are left.
    placed = first.join(known.select("id", "root"), "id")
    mixed = placed.groupBy("s").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x < y").select("s")
    placed = materialize(placed.join(mixed, "s").join(known.select("id", "pivots", "bits"), "id"), "open-shingles")

    x, y = placed.alias("x"), placed.alias("y")
    at = lambda name: (F.col(f"x.{name}"), F.col(f"y.{name}"))
    (n, m), (u, v), (i, j), (near_x, near_y) = at("n"), at("alone"), at("place"), at("pivots")
    most = how.difference(n + m)

    def allowed(p: Column, q: Column) -> Column:
        """Whether the distances to a pivot leave the two sets close enough, if both were compared with it."""
        shared = F.greatest(F.lit(0), F.least(p["distance"] - u, q["distance"] - v))
        return (p["b"] != q["b"]) | (p["distance"] + q["distance"] - 2 * shared <= most)

    possible = (
        (F.col("x.s") == F.col("y.s"))
        & (F.col("x.id") < F.col("y.id"))
        & (F.col("x.root") != F.col("y.root"))
        & (100 * F.least(n, m) >= how.percent * F.greatest(n, m))
        & (u + v <= most)
        & (i + j <= most)  # at the first shared shingle, all before it are differences
        & (_apart(F.col("x.bits"), F.col("y.bits")) <= most)
        & F.coalesce(F.forall(near_x, lambda p: F.forall(near_y, lambda q: allowed(p, q))), F.lit(True))
    )
    rest = x.join(y, possible).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()
    return links.unionByName(_verified(rest, sets, how).where("similar").select("a", "b"))


def similar_documents(docs: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """For every document: doc_id, n_shingles, and component_id, the smallest id it is linked with through similar texts.

    Documents without words are linked with nothing. Repeated rows are
    returned as often as they occur. ``set_digest`` is equal for equal sets.
    """
    with temporary_tables(docs.sparkSession) as keep:
        # The first shingles take the most room, and only this step needs them.
        with temporary_tables(docs.sparkSession) as keep_here:
            firsts = materialize(_sets(docs, how, whole=False), "first-shingle-sets")
            sets = keep(firsts.select("doc_id", "n", "digest"), "shingle-sets")
            classes = sets.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("least_id"), F.first("n").alias("n"))
            classes = keep_here(classes, "set-classes")
            near = keep_here(_candidates(firsts.select("n", "digest", "shingles"), classes, how), "near-classes")
        texts = docs.select("doc_id", "text").join(near.select(F.col("least_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
        full = _sets(texts, how, whole=True).join(near, "digest").dropDuplicates(["digest"])
        full = materialize(full.select(F.monotonically_increasing_id().alias("id"), "digest", "least_id", "n", "shingles", "bits"), "full-sets")

        groups = components(_links(full.select("id", "n", "shingles", "bits"), how))
        members = full.select(F.col("id").alias("node"), "digest", "least_id").join(groups, "node")
        smallest = members.groupBy("root").agg(F.min("least_id").alias("component_id"))
        linked = members.join(smallest, "root").select("digest", "component_id")
        named = keep(classes.join(linked, "digest", "left").select("digest", F.coalesce("component_id", "least_id").alias("component_id")), "set-components")
    found = sets.join(named, "digest", "left")
    return found.select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), F.hex("digest").alias("set_digest"))
