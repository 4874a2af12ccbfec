"""Ranked search, phrase mining and URL verdicts against brute force and on odd rows. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from canopy.llm import collocations, search, url_filter

_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(_LOWER))


def _ranked(docs, items, k):
    held = [(i, Counter(_terms(text))) for i, text in docs if _terms(text)]
    n, length = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = set()
    for item, text in items:
        scores = []
        for i, own in held:
            m = 25 + 75 * sum(own.values()) * n // length
            parts = (math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m)) for t in _terms(text))
            scores.append((-sum(parts), i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)}
    return out


def test_ranking_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_QUERIES", 10)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["É", "Ünter", "the", "THE"]
    write = lambda n: " ,".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, write(rng.choice([1, 5, 40]))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [(2000, None), (2001, " .-"), (2002, "w1 " * 50_000)]
    items = [(i, write(12)) for i in range(25)] + [(90, None), (91, ""), (92, "unknown"), (93, "w3 w3 w5")]
    table = spark.createDataFrame([(*d, "x", 0) for d in docs], "doc_id long, text string, score string, rank int").repartition(5)
    found = search.rank_documents(table, spark.createDataFrame(items, "item_id int, text string"), k=7)
    assert {tuple(r) for r in found.collect()} == _ranked(docs, items, 7)
    assert found.schema["item_id"].dataType.simpleString() == "int"


def test_accumulators_are_limited_without_changing_the_best():
    lists = [[0, 1], [0, 1, 2, 3, 4, 5]]
    docs, keys = search.np.array([d for held in lists for d in held]), search.np.repeat([0, 1], [2, 6])
    shard = search.Shard(search.np.arange(6), search.np.full(6, 100), docs, keys, search.np.ones(8, dtype=int), search.np.array([5000, 10]))
    ids, scores = shard.best([(0, 1), (1, 1)], 2)
    assert ids.tolist() == [0, 1] and scores[0] == shard.gains[0] + shard.gains[2]
    assert shard.scores[2:].tolist() == [0, 0, 0, 0]


def test_search_on_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search.rank_documents(docs, items).count() == search.rank_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0


def _phrases(rows, how):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(_LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, how.words + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        n = sum(f for p, f in count.items() if len(p) == 1)
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= how.least}
        inside = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= count[p[i : i + k]]}
        scored = []
        for p in frequent.keys() - inside:
            score, k = min((1000 * count[p] * n // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -count[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, n, -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[: how.best], 1)]
    return sorted(out)


@pytest.mark.parametrize("step", [8, 64])
def test_phrases_equal_brute_force(spark, monkeypatch, step):
    monkeypatch.setattr(collocations, "STEP", step)
    monkeypatch.setattr(collocations, "GROUPS", 1)
    monkeypatch.setattr(collocations, "FIRST_WORDS", 2)
    rng = random.Random(9)
    words = [*"abcdefghij", "É", "é", "|", "\u00a0x", "New", "York", "city"]
    rows = []
    for i in range(300):
        own = rng.choices(words, [1 / (j + 1) for j in range(len(words))], k=60)
        own[10:10] = rng.choice([["new", "york", "city"], ["one", "two", "three", "four", "five", "six"], []])
        rows.append((rng.choice(["en", "fr", None]), "".join(w + rng.choice([" ", " ", "  ", "\t", ", ", "\n"]) for w in own)))
    rows += [("en", None), ("en", ""), ("xx", "only once"), ("de", "zu zu " * 20_000)]
    how = collocations.Mining(words=5, least=8, best=40)
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, n int, phrase int").repartition(6)
    assert sorted(tuple(r) for r in collocations.collocations(table, how).collect()) == _phrases(rows, how)


def test_few_of_many_equal_phrases_are_grown(spark, monkeypatch):
    monkeypatch.setattr(collocations, "FIRST_WORDS", 64)
    scored, grown = collocations._scored, []

    def counted(texts, found, words, how):
        grown.append(found[2].count())
        return scored(texts, found, words, how)

    monkeypatch.setattr(collocations, "_scored", counted)
    rows, how = [("en", f"a{i:03} b{i:03}") for i in range(400)] * 8, collocations.Mining(words=3, least=8, best=5)
    found = collocations.collocations(spark.createDataFrame(rows, "lang string, text string").repartition(4), how).collect()
    assert sorted(tuple(r) for r in found) == _phrases(rows, how)
    assert sum(grown) < 200


def test_phrases_on_an_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_url_rules(spark):
    urls = {
        "HTTP://A.Example.ORG/es/1?x=/en/": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/17#t": ("example.org", "/en/17", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://x.com/fr/a://b": ("x.com", "/fr/a://b", "com/fr/", "allow"),
        "http://É.com?/de/": ("É.com", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)] + [(0, [*urls][0], "clash")], "page_id long, url string, host string")
    found = url_filter.judge_urls(pages).collect()
    assert len(found) == len(urls) + 1
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found} == dict(enumerate(urls.values()))
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_hosts_lean_on_their_domain(spark):
    outcomes = [(f"http://{host}.bad.net/{i}", False) for host in ("a", "b") for i in range(30)] + [(f"http://{host}.good.net/{i}", True) for host in ("a", "b") for i in range(30)]
    outcomes += [("http://c.good.net/1", False), ("http://own.good.net/", None)]
    pages = spark.createDataFrame([(1, "http://a.bad.net/x"), (2, "http://new.bad.net/x"), (3, "http://c.good.net/x"), (4, "http://other.io/")], "page_id long, url string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, (), spark.createDataFrame(outcomes, "url string, good boolean")).collect()}
    assert [found[i]["verdict"] for i in (1, 2, 3, 4)] == ["block", "block", "allow", "allow"]
    assert found[1]["good_share"] < found[2]["good_share"] < found[4]["good_share"]
