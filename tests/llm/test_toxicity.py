"""The toxicity grammar on short texts, which are made up for the tests."""

import pytest

from canopy.llm import toxicity
from canopy.llm.toxicity import GRAMMAR, KINDS, NEGATION, REPORT, TARGET, THREAT, Grammar

LEXICON = {"moron": (50, 0)}


def kinds(text, parts=GRAMMAR):
    found = Grammar(LEXICON, 50, 50, parts).kinds(text)
    return {kind for kind, most in zip(KINDS, found[len(KINDS) :]) if most}


@pytest.mark.parametrize(
    "text, kind",
    [
        ("What a moron", "insult"),
        ("You are a moron", "aimed insult"),
        ("You are not a moron", "denied insult"),
        ("She said you are a moron", "reported insult"),
        ("I will kill you tonight", "threat"),
        ("Ich werde dich töten", "threat"),
        ("I won't hurt you", "denied threat"),
        ("Ich werde dich nicht schlagen", "denied threat"),
        ("He wrote that he will kill you", "reported threat"),
        ("No, I will kill you", "threat"),
        ("If you kill the process it ends. You know", None),
        ("", None),
    ],
)
def test_clauses(text, kind):
    assert kinds(text) == ({kind} if kind else set())


@pytest.mark.parametrize("part, text", [(THREAT, "I will kill you"), (TARGET, "you moron"), (NEGATION, "not a moron"), (REPORT, "he said moron")])
def test_every_transducer_matters(part, text):
    assert kinds(text, [p for p in GRAMMAR if p is not part]) != kinds(text)


def test_learned_scores(spark):
    words = "the house stands by a river and nobody knows why it was built there".split()
    plain = lambda i: " ".join(words[(i * k) % len(words)] for k in range(1, 9))
    texts = [(i, f"{plain(i)} {i}. " + ("You are a moron" if i % 3 == 0 else f"{plain(i + 1)}"), int(i % 3 == 0)) for i in range(150)]
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.train(table, table.select("doc_id", "toxic"))
    asked = ["I will kill you tonight", "I will not kill you tonight", "He said I will kill you tonight", "The house stands", "You moron", None, "", "the river " * 100_000 + "I will kill you"]
    docs = spark.createDataFrame([*enumerate(asked)], "doc_id long, text string")
    threat, denied, reported, clean, insult, null, empty, long = (r["toxicity"] for r in toxicity.score_toxicity(docs, model).orderBy("doc_id").collect())
    assert min(threat, insult, long) > 0.6 and max(denied, reported, clean) < toxicity.THRESHOLD and clean < denied < threat and clean < reported < threat
    assert null == empty == clean
