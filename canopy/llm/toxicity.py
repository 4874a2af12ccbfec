"""Toxicity scores from a weighted finite-state grammar over clauses.

Words are read as letters: an insult (by stem, with a weight learned from
labelled documents), a verb of harm, somebody addressed, a negation, a verb of
speaking. Four small transducers rewrite the letters of a clause. The first
puts threats together, the second tells whom an insult is aimed at, the third
and the fourth mark what is denied or only reported. They are composed into
one transducer, which hands on every insult and threat with its weight and the
kind of path that led to it. The document's score is a logistic function of
the weights by kind, so labelled data decide how much a negation or a
quotation excuses. Threats count from the start, also where no labelled
document holds one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.common import held_out

#: Most labelled documents of each class that the weights are learned from.
MAX_TRAINING_DOCUMENTS = 10_000
STEMS = (4, 5, 6)
#: Least evidence for a stem: the log-likelihood ratio, in nats, against its being as common in both classes.
LEAST_EVIDENCE = 12.0
THRESHOLD = 0.3

#: Words by the letter that they stand for. Verbs that follow whom they harm, as in German, are ``strike``.
LETTERS = {
    "harm": "kill hurt beat shoot stab burn destroy strangle murder".split(),
    "strike": "töten umbringen schlagen verletzen erschießen verbrennen tuer frapper blesser brûler matar golpear herir quemar".split(),
    "target": "you your yours u du dein deine ihr tu toi tú usted ustedes vosotros".split(),
    "object": "dich dir euch te vous os ti".split(),
    "negation": "not no never neither nor cannot nicht kein keine keinen nie niemals pas jamais aucun nunca jamás ningún ninguna".split(),
    "report": "said says say wrote called quoted claimed sagte sagt schrieb nannte dit disait écrit appelé dijo dice escribió llamó".split(),
    "insult": [],
    "pause": [","],
}

#: By state and letter: the next state, the letter handed on, and the arc's weight. State 0 is the start; other letters pass unchanged.
Transducer = dict[int, dict[str, tuple[int, str, float]]]
THREAT: Transducer = {
    0: {"harm": (1, "", 1), "strike": (1, "", 1), "object": (2, "object", 1)},
    1: {"target": (0, "threat", 1), "object": (0, "threat", 1)},
    2: {"strike": (2, "threat", 1), "harm": (1, "", 1)},
}
TARGET: Transducer = {
    0: {"target": (1, "", 1), "object": (1, "", 1), "threat": (1, "threat", 1)},
    1: {"insult": (1, "aimed insult", 1)},
}
NEGATION: Transducer = {
    0: {"negation": (1, "", 1)},
    1: {"insult": (1, "denied insult", 0.5), "aimed insult": (1, "denied insult", 0.5), "threat": (1, "denied threat", 0.2), "pause": (0, "", 1)},
}
REPORT: Transducer = {
    0: {"report": (1, "", 1)},
    1: {
        "insult": (1, "reported insult", 0.5), "aimed insult": (1, "reported insult", 0.5), "denied insult": (1, "reported insult", 1),
        "threat": (1, "reported threat", 0.3), "denied threat": (1, "reported threat", 1),
    },
}
GRAMMAR = (THREAT, TARGET, NEGATION, REPORT)
#: The kinds of composed paths that count.
KINDS = ("insult", "aimed insult", "denied insult", "reported insult", "threat", "denied threat", "reported threat")
#: Log-odds that a threat of weight 1 adds before any document is seen.
THREAT_LOG_ODDS = 8.0
PRIOR = np.array([0.0] * len(KINDS) + [THREAT_LOG_ODDS if "threat" in kind else 0.0 for kind in KINDS])

_TOKEN = re.compile(r"[^\W\d_]+(?:(?<=n)['’]t\b)?|[.!?;:,\n]")
_BREAKS = frozenset(".!?;:\n")
Lexicon = dict[str, tuple[int, int]]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that hands each letter through ``first`` and then ``second``; weights multiply."""
    numbers, arcs = {(0, 0): 0}, {}
    waiting = [(0, 0)]
    while waiting:
        a, b = state = waiting.pop()
        arcs[numbers[state]] = own = {}
        for letter in LETTERS:
            to_a, between, weight = first.get(a, {}).get(letter, (a, letter, 1))
            to_b, out, more = second.get(b, {}).get(between, (b, between, 1))
            if (to_a, to_b) not in numbers:
                numbers[to_a, to_b] = len(numbers)
                waiting.append((to_a, to_b))
            own[letter] = (numbers[to_a, to_b], out, weight * more)
    return arcs


def _word_counts(texts: DataFrame) -> DataFrame:
    words = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")
    return texts.select("toxic", words).where("word <> ''").groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))


def learn_lexicon(texts: DataFrame, bad: int, good: int) -> Lexicon:
    """Words and stems (written ``abcd*``) that mark toxic documents, with their document counts in both classes."""
    words = _word_counts(texts)
    stems = F.explode(F.array(F.col("word"), *[F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in STEMS])).alias("entry")
    entries = words.select(stems, "bad", "good").where("entry IS NOT NULL").groupBy("entry").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    base = bad / max(1, bad + good)
    share = F.col("bad") / (F.col("bad") + F.col("good"))
    evidence = F.col("bad") * F.log(share / base) + F.when(F.col("good") > 0, F.col("good") * F.log((1 - share) / (1 - base))).otherwise(0)
    found = entries.where((F.col("bad") > 0) & (share > base) & (evidence >= LEAST_EVIDENCE))
    return {r["entry"]: (int(r["bad"]), int(r["good"])) for r in found.toLocalIterator()}


class Grammar:
    """The composed transducers: text in, weight by kind of path out."""

    def __init__(self, lexicon: Lexicon, bad: int, good: int, parts: Sequence[Transducer] = GRAMMAR):
        self.lexicon, self.prior = lexicon, np.log((good + 1) / (bad + 1))
        self.arcs = reduce(compose, parts)
        self.letters = {word: (letter, 1.0) for letter, words in LETTERS.items() for word in words}
        self.known: dict[str, tuple[str, float]] = {}

    def weight(self, word: str, label: int | None = None) -> float:
        """The strongest entry that accepts the word; ``label`` takes the document that is being learned from out of the counts."""
        best = 0.0
        for entry in (word, *(word[:n] + "*" for n in STEMS if len(word) > n)):
            if entry in self.lexicon:
                bad, good = self.lexicon[entry]
                if label is not None:
                    bad, good = bad - label, good - 1 + label
                if bad > 0:
                    best = max(best, np.log((bad + 0.5) / (max(good, 0) + 0.5)) + self.prior)
        return best

    def letter(self, word: str, label: int | None = None) -> tuple[str, float]:
        """What the word stands for, and its weight; an empty letter for most words."""
        if label is None and word in self.known:
            return self.known[word]
        found = self.letters.get(word)
        if found is None:
            insult = self.weight(word, label)
            found = ("insult", insult) if insult > 0 else ("negation", 1.0) if word.endswith(("n't", "n’t")) else ("", 0.0)
        if label is None and len(self.known) < 200_000:
            self.known[word] = found
        return found

    def kinds(self, text: str, label: int | None = None) -> list[float]:
        """Summed and largest weight of each kind of path, over the clauses of the whole text."""
        total, most = dict.fromkeys(KINDS, 0.0), dict.fromkeys(KINDS, 0.0)
        state = 0
        for word in _TOKEN.findall(text.lower()):
            if word in _BREAKS:
                state = 0
                continue
            letter, weight = self.letter(word, label)
            if letter:
                state, out, arc = self.arcs[state][letter]
                if out in total:
                    total[out] += weight * arc
                    most[out] = max(most[out], weight * arc)
        return [*np.log1p([*total.values()]), *most.values()]


def fit(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, steps: int = 60) -> np.ndarray:
    """Logistic regression with a ridge around ``PRIOR``, by Newton steps; no kind of path may lower the score."""
    x = np.c_[np.ones(len(features)), features]
    start = np.r_[0.0, PRIOR]
    beta = start.copy()
    free = np.ones(x.shape[1], dtype=bool)
    ridge = np.r_[1e-3, np.full(x.shape[1] - 1, 0.5)]
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weights * (labels - p)) - ridge * (beta - start)
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.zeros_like(beta)
        step[free] = np.linalg.solve(curve[np.ix_(free, free)], slope[free])
        beta += np.clip(step, -2, 2)
        below = np.r_[False, beta[1:] < 0]
        beta[below], free = 0, free & ~below
        if np.abs(step).max() < 1e-6:
            break
    return beta


Model = tuple[Lexicon, int, int, np.ndarray]


def train(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> Model:
    """Learn stems and weights of paths from at most ``max_documents`` labelled documents of each class.

    A hash of the id picks the documents. Their weights in the fit restore the
    share of each class among all labels. A document with several labels
    counts as toxic if one of them says so. Without labels every score is 0.
    """
    rated = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max((F.col("toxic") > 0).cast("int")).alias("toxic"))
    totals = {r["toxic"]: r["n"] for r in rated.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not totals.get(1):
        return {}, 0, 0, np.r_[-30.0, np.zeros(2 * len(KINDS))]
    order = F.xxhash64(F.col("doc_id").cast("string"))
    drawn = rated.where("toxic = 1").orderBy(order, "doc_id").limit(max_documents).unionByName(rated.where("toxic = 0").orderBy(order, "doc_id").limit(max_documents))
    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(drawn), "doc_id").where("text IS NOT NULL").select("text", "toxic").dropDuplicates(["text"]).persist()
    found = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    bad, good = found.get(1, 0), found.get(0, 0)
    lexicon = learn_lexicon(texts, bad, good)
    shared = docs.sparkSession.sparkContext.broadcast((lexicon, bad, good))

    @F.pandas_udf("array<double>")
    def read(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        grammar = Grammar(*shared.value)
        for text, toxic in batches:
            yield pd.Series([grammar.kinds(t, int(y)) for t, y in zip(text, toxic)])

    rows = texts.select("toxic", read("text", "toxic").alias("x")).collect()
    texts.unpersist()
    if not rows:
        return {}, 0, 0, np.r_[-30.0, np.zeros(2 * len(KINDS))]
    y = np.array([r["toxic"] for r in rows], dtype=float)
    share = {k: totals.get(k, 0) / max(1, found.get(k, 0)) for k in (0, 1)}
    scale = len(rows) / max(1e-9, sum(share[int(v)] for v in y))
    return lexicon, bad, good, fit(np.array([r["x"] for r in rows]), y, np.array([share[int(v)] * scale for v in y]))


def score_toxicity(docs: DataFrame, model: Model, column: str = "toxicity") -> DataFrame:
    """Add ``column``: the probability that a document is toxic. A null or empty text gets the score of a text with no match."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon, bad, good, beta = shared.value
        grammar = Grammar(lexicon, bad, good)
        for texts in batches:
            x = np.array([grammar.kinds(t or "") for t in texts]).reshape(-1, 2 * len(KINDS))
            yield pd.Series(1 / (1 + np.exp(-np.clip(beta[0] + x @ beta[1:], -30, 30))))

    return docs.withColumn(column, score(F.col("text").cast("string")))


def predict_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> DataFrame:
    """Learn from the labelled documents that are not held out, then score every document."""
    model = train(docs, labels.where(~held_out(F.col("doc_id"))), max_documents)
    scored = score_toxicity(docs.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
