"""Rank documents for many queries by term-at-a-time evaluation with a limited set of accumulators.

Documents are read once into postings of the queries' terms. Each task turns
its documents into inverted lists and evaluates every query on them, rarest
term first. A document gets an accumulator when a term first reaches it. Once
the terms that remain cannot lift a new document to the kth partial score, no
more accumulators are created, and the remaining terms only update those that
exist, exactly. The best documents of all tasks are merged.

Weights and scores are integers, so the ranking does not depend on how the
documents are dealt out.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.common import slices
from canopy.session import materialize

#: Documents returned for each query, and the influence of a document's length in per cent.
BEST, LENGTH_PERCENT = 10, 75
#: Queries that share one pass over the documents, and postings that a task holds at a time.
BLOCK_QUERIES, BLOCK_POSTINGS = 20_000, 4_000_000
#: Groups in which the tasks' results are merged first.
MERGE_GROUPS = 1000

#: Turns ASCII upper case into lower case, and what ends a term into a blank.
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms(text: str | None) -> list[bytes]:
    """The terms of a text: runs of ASCII letters and digits and of any character beyond ASCII. Null has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def _read(shared):
    """A function listing, for each document with a term, its length in terms and how often it holds each query term."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for part in slices(texts):
                sizes, keys, counts, ends = [], [], [], [0]
                for text in texts[part]:
                    own = terms(text)
                    held = Counter(map(known.get, own))
                    held.pop(None, None)
                    sizes.append(len(own))
                    keys += held.keys()
                    counts += held.values()
                    ends.append(len(keys))
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(c, pa.int32())) for c in (keys, counts)]
                rows = pa.RecordBatch.from_arrays([ids[part], pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])
                yield rows.filter(pa.compute.greater(rows.column("n"), 0))

    return read


def _holders(size: int):
    """A function counting, within a task, the documents that hold each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, dtype=np.int64)
        for batch in batches:
            found += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(found[held])], ["term", "df"])

    return count


class Shard:
    """Inverted lists of some documents, with what each posting adds to a score."""

    def __init__(self, doc_ids: np.ndarray, lengths: np.ndarray, docs: np.ndarray, keys: np.ndarray, counts: np.ndarray, weights: np.ndarray):
        order = np.argsort(keys, kind="stable")
        self.doc_ids, self.docs, keys, tf = doc_ids, docs[order], keys[order], counts[order].astype(np.int64)
        self.gains = weights[keys] * (1_000_000_000 * tf // (1000 * tf + 8 * lengths[self.docs]))
        self.starts = np.searchsorted(keys, np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), dtype=np.int64)
        np.maximum.at(self.most, keys, self.gains)
        self.scores = np.zeros(len(doc_ids), dtype=np.int64)

    def best(self, wanted: list[tuple[int, int]], k: int = BEST) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents for the terms and their repeats, which come rarest first."""
        scores, limited = self.scores, False
        scores[:] = 0
        left = sum(int(self.most[term]) * repeats for term, repeats in wanted)
        top = 0
        for term, repeats in wanted:
            at = slice(self.starts[term], self.starts[term + 1])
            docs, gains = self.docs[at], self.gains[at] * repeats
            if not limited and left < top and len(scores) > k:
                limited = left < np.partition(scores, len(scores) - k)[len(scores) - k]
            if limited:
                alive = scores[docs] > 0
                docs, gains = docs[alive], gains[alive]
            scores[docs] += gains
            top = max(top, int(scores[docs].max(initial=0)))
            left -= int(self.most[term]) * repeats
        least = np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) > k else 0
        found = np.flatnonzero(scores >= max(1, least))
        found = found[np.lexsort((self.doc_ids[found], -scores[found]))[:k]]
        return self.doc_ids[found], scores[found]


def _search(shared, k: int):
    """A function ranking a task's documents for every query."""

    def rank(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, n_docs, n_terms = shared.value
        table = pa.Table.from_batches(parts).combine_chunks()
        column = lambda name: table.column(name).combine_chunks()
        held = np.diff(column("terms").offsets.to_numpy())
        lengths = 100 - LENGTH_PERCENT + LENGTH_PERCENT * column("n").to_numpy() * n_docs // n_terms
        docs = np.repeat(np.arange(len(held)), held)
        shard = Shard(column("doc_id").to_numpy(), lengths, docs, column("terms").flatten().to_numpy(), column("counts").flatten().to_numpy(), weights)
        part = TaskContext.get().partitionId()
        for number, wanted in enumerate(queries):
            ids, scores = shard.best(wanted, k)
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), number)), pa.array(ids), pa.array(scores), pa.array(np.full(len(ids), part))], ["query", "doc_id", "score", "part"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            parts.append(batch)
            size += len(batch.column(2).flatten())
            if size >= BLOCK_POSTINGS:
                yield from rank(parts)
                parts, size = [], 0
        if parts:
            yield from rank(parts)

    return search


def _best_of(found: DataFrame, k: int, *group: str | F.Column) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _ranked(docs: DataFrame, queries: list, k: int) -> DataFrame:
    """query (its number), rank, doc_id and score of the best documents for each list of terms."""
    context, numbers = docs.sparkSession.sparkContext, {}
    wanted = [Counter(numbers.setdefault(t, len(numbers)) for t in query) for query in queries]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    postings = materialize(rows.mapInArrow(_read(context.broadcast(numbers)), "doc_id long, n long, terms array<int>, counts array<int>"), "postings")
    size = postings.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(1)).alias("terms")).first()
    counts = np.zeros(len(numbers), dtype=np.int64)
    for row in postings.select("terms").mapInArrow(_holders(len(numbers)), "term int, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
        counts[row["term"]] = row["df"]
    weights = np.array([math.floor(1000 * math.log((2 * size["docs"] + 2) / (2 * df + 1))) for df in counts.tolist()], dtype=np.int64)
    ordered = [sorted(q.items(), key=lambda term: (counts[term[0]], term[0])) for q in wanted]
    shared = context.broadcast((ordered, weights, size["docs"], size["terms"]))
    found = postings.mapInArrow(_search(shared, k), "query long, doc_id long, score long, part long")
    return _best_of(_best_of(found, k, "query", F.pmod("part", F.lit(MERGE_GROUPS))), k, "query").select("query", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """For each of ``items`` (item_id, text), its ``k`` best ``docs`` (doc_id, text): item_id, rank, doc_id, score.

    Equal scores rank by ascending id. Only scores above 0 count, so an item
    without terms, or whose terms no document holds, has no row. Rows with a
    null or empty text hold no term, and rows without an id cannot be
    returned. Repeated documents are ranked one after the other; repeated
    items are ranked each on their own. Items are collected in blocks of at
    most about ``BLOCK_QUERIES``.
    """
    spark, asked = docs.sparkSession, items.select("item_id", F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    blocks, out = max(1, -(-asked.count() // BLOCK_QUERIES)), None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        found = _ranked(docs, [terms(r["text"]) for r in rows], k).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        out = found if out is None else out.unionByName(found)
    return out
