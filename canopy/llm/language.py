"""Language identification as a mixture of languages in each document.

Labelled texts give the share of every hashed character n-gram (one to three
characters) in each language. A document's language proportions are then
found by expectation-maximisation over its n-grams and all languages. From
the largest share down, a language joins the document's set if the likelihood
gained outweighs a penalty for each added language, and leaves it again if
those that joined later make up for it. The prediction is the language with
the largest share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.common import held_out

#: Most labelled texts that the n-gram table is learned from, and the buckets of that table.
MAX_TRAINING_TEXTS = 20_000
BUCKETS = 1 << 15
ORDERS = 3
SMOOTHING = 0.5
STEPS = 10
UNKNOWN = "und"
_BLOCK = 1 << 19


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the text's character n-grams by bucket, taken over the whole text in blocks."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    for start in range(0, len(points), _BLOCK):
        block = points[start : start + _BLOCK + ORDERS - 1]
        key = np.full(len(block), 17, dtype=np.uint32)
        for order in range(ORDERS):
            key = (key[: len(block) - order] * np.uint32(0x01000193)) ^ block[order:]
            counts += np.bincount((key[:_BLOCK] * np.uint32(0x9E3779B1)) >> np.uint32(17), minlength=BUCKETS)
    return counts


def train(docs: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> tuple[list[str], np.ndarray]:
    """Language names and their n-gram log shares, from at most about ``max_texts`` labelled texts.

    Every language gets an equal part of that bound; a hash of the text picks
    which of its texts count. Rows without text or language teach nothing.
    """
    labelled = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select(F.col("text").cast("string"), F.col("lang").cast("string"))
    totals = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not totals:
        return [], np.zeros((BUCKETS, 0), dtype=np.float32)
    quota = max(1, max_texts // len(totals))
    keep = F.create_map(*[F.lit(x) for lang, n in totals.items() for x in (lang, min(1.0, quota / n))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003 < keep[F.col("lang")]

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[lang] = sums.get(lang, 0) + ngram_counts(text)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([v.astype("<u4").tobytes() for v in sums.values()], pa.binary())], ["lang", "counts"])

    names = sorted(totals)
    table = np.zeros((len(names), BUCKETS))
    for row in labelled.where(drawn).repartition(16).mapInArrow(count, "lang string, counts binary").toLocalIterator():
        table[names.index(row["lang"])] += np.frombuffer(row["counts"], dtype="<u4")
    table += SMOOTHING
    return names, np.ascontiguousarray((table / table.sum(axis=1, keepdims=True)).T, dtype=np.float32)


def proportions(shares: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, float]:
    """Mixture weights of the columns of ``shares`` that best explain the weighted rows, and the log-likelihood."""
    mix = np.full(shares.shape[1], 1 / shares.shape[1])
    for _ in range(STEPS if len(mix) > 1 else 0):
        mix = weights @ (shares * mix / (shares @ mix)[:, None]) / weights.sum()
    return mix, float(weights @ np.log(shares @ mix))


def mixture(text: str, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the document's languages and their proportions, the largest first."""
    counts = ngram_counts(text)
    buckets = np.flatnonzero(counts > 0)
    weights = counts[buckets] / ORDERS
    shares = table[buckets].astype(np.float64)
    penalty = np.log(weights.sum() + 1) * 2
    everything, _ = proportions(shares, weights)
    first, *others = map(int, np.argsort(-everything, kind="stable"))
    chosen = [first]
    mix, best = proportions(shares[:, chosen], weights)
    for k in others:
        wider, value = proportions(shares[:, [*chosen, k]], weights)
        if value - best > penalty:
            chosen, mix, best = [*chosen, k], wider, value
    for k in [chosen[i] for i in np.argsort(mix, kind="stable")] if len(chosen) > 1 else []:
        rest = [other for other in chosen if other != k]
        if rest:
            narrower, value = proportions(shares[:, rest], weights)
            if best - value <= penalty:
                chosen, mix, best = rest, narrower, value
    rank = np.argsort(-mix, kind="stable")
    return np.array(chosen)[rank], mix[rank]


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """Add the struct ``language``: the predicted ``lang``, its ``score``, and all ``languages`` with their ``shares``.

    The score is the share of the predicted language, lowered where the text is
    too short to tell languages apart. A null text, or one without any letter,
    is ``und`` with score 0, as is every text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, languages array<string>, shares array<double>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names, table = shared.value
        for texts in batches:
            out = []
            for text in texts:
                if not names or text is None or not any(map(str.isalpha, text)):
                    out.append((UNKNOWN, 0.0, [], []))
                    continue
                chosen, mix = mixture(text, table)
                certain = 1 - 1 / (len(names) + len(text))
                out.append((names[chosen[0]], float(min(1.0, mix[0] * certain)), [names[k] for k in chosen], mix.tolist()))
            yield pd.DataFrame(out, columns=["lang", "score", "languages", "shares"])

    return docs.withColumn("language", predict(F.col("text").cast("string")))


def predict_languages(docs: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> DataFrame:
    """Learn from the documents that are not held out, then predict every document's language."""
    model = train(docs.where(~held_out(F.col("doc_id"))), max_texts)
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.languages", "language.shares")
