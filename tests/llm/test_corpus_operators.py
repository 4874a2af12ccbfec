"""Corpus operators against brute force, exact round trips and hand-made edge cases. All texts are made up for the tests."""

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from canopy.llm import archive, decontamination, fingerprint, jaccard, language, licenses, packing, personal_data, toxicity, web_text
from canopy.session import scratch_path

DOCS = "doc_id long, text string, lang string, score double"


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and blank texts, repeated rows, a very long text, and a column whose name clashes with results."""
    rows = [(1, None, "en", 0.5), (2, "", None, None), (3, " \n ", "en", 1.0), (4, "one two", "en", 0.0), (4, "one two", "en", 0.0), (None, "one two", None, 0.0), (5, "lorem ipsum dolor " * 20_000, "la", 0.0)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_similar_documents_equal_brute_force(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(900)}" for _ in range(rng.choice([4, 30, 120]))]
        for _ in range(12):
            words = [w if rng.random() > 0.02 else f"x{rng.randrange(10**6)}" for w in base]
            texts.append(" ".join(words))
    how = jaccard.Similarity(words=3, percent=80)
    sets = [set(jaccard.shingles(t, 3).tolist()) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = jaccard.similar_documents(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), how).collect()
    assert {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in found} == {i: (root[i], len(s)) for i, s in enumerate(sets)}


def test_similar_documents_on_odd_rows(odd):
    rows = jaccard.similar_documents(odd).collect()
    assert len(rows) == 7
    assert {r["component_id"] for r in rows if r["n_shingles"] == 1} == {4}
    assert all(r["component_id"] == r["doc_id"] for r in rows if r["n_shingles"] == 0)


def test_first_shingles_are_removed_before_sets_are_compared(spark, odd, monkeypatch):
    folder, links, seen = os.path.dirname(scratch_path(spark, "any")), jaccard._links, []

    def watched(sets, how):
        seen.append([name for name in os.listdir(folder) if name.startswith(("first-shingle-sets", "near-classes"))])
        return links(sets, how)

    monkeypatch.setattr(jaccard, "_links", watched)
    assert jaccard.similar_documents(odd).count() == 7
    assert [name.rsplit("-", 1)[0] for name in seen[0]] == ["near-classes"]


def test_bitmaps_and_pivots_join_only_the_shingles_that_are_left(spark, monkeypatch):
    store, plans = jaccard.materialize, {}

    def watched(df, label):
        plans[label] = df._jdf.queryExecution().optimizedPlan()
        return store(df, label)

    def children(plan):
        return [plan.children().apply(i) for i in range(plan.children().size())]

    def columns(plan):
        return {plan.output().apply(i).name() for i in range(plan.output().size())}

    monkeypatch.setattr(jaccard, "materialize", watched)
    words = [f"w{i}" for i in range(60)]
    jaccard.similar_documents(spark.createDataFrame([(i, " ".join([*words, f"x{i}"])) for i in range(3)], "doc_id long, text string")).collect()
    plan = plans["open-shingles"]
    while plan.nodeName() != "Join":
        (plan,) = children(plan)
    assert {"s", "bits", "pivots"} <= columns(plan)
    below = children(plan)
    while below:
        plan = below.pop()
        assert "s" not in columns(plan) or not {"bits", "pivots"} & columns(plan)
        below += children(plan)


def test_only_sets_of_a_pair_are_moved_to_compare_them(spark):
    sets = spark.createDataFrame([(1, [1, 2, 3]), (2, [1, 2, 3]), (3, [7])], "id long, shingles array<long>")
    compared = jaccard._verified(spark.createDataFrame([(1, 2)], "a long, b long"), sets, jaccard.Similarity())
    assert [tuple(r) for r in compared.collect()] == [(1, 2, 0, True)]
    assert "LeftSemi" in compared._jdf.queryExecution().optimizedPlan().toString()


def test_contamination_equals_brute_force(spark):
    rng = random.Random(5)
    words = lambda n: [rng.choice("ab cd ef gh ij kl".split()) for _ in range(n)]
    items = [(i, " ".join(words(rng.choice([1, 5, 14, 25])) if i else "")) for i in range(8)] + [(99, None)]
    texts = [" ".join(words(40) + re.findall(r"\w+", rng.choice(items[:8])[1]) + words(5)) for _ in range(30)] + [None, ""]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.find_benchmark(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for i, text in enumerate(texts):
        own, hit, held = (text or "").split(), set(), set()
        for item, passage in items:
            parts = (passage or "").split()
            size = min(10, len(parts))
            for a in range(len(parts) - size + 1 if parts else 0):
                for b in range(len(own) - size + 1):
                    if own[b : b + size] == parts[a : a + size]:
                        hit.update(range(b, b + size))
                        held.add(str(item))
        assert (found[i]["benchmark"]["n_hit"], found[i]["benchmark"]["items"]) == (len(hit), sorted(held))


def test_packing_fills_every_sequence_without_gaps(odd):
    rows = packing.pack_documents(odd, size=64).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) == -(-sum(r["length"] for r in rows) // 64)


def test_token_ids_equal_the_library():
    from tokenizers import Tokenizer

    encoder = packing.ByteEncoder()
    library = Tokenizer.from_file(encoder.path)
    texts = ["", "plain words, 12 of them\n\n  é", "before <|endoftext|> after", "<|endoftext|>", "x" * 5000, "a  b\t\tc " * 50, "\u00a0日本語 🙂 don't"]
    for text in texts:
        assert encoder.ids(text) == library.encode(text, add_special_tokens=False).ids
    assert len(encoder.ids("<|endoftext|>")) == 1


def test_identifiers():
    text = "a@b.co, 10.0.0.256 10.0.0.25, 4111 1111 1111 1111 and +1 (048) 555-4142; @x.y"
    assert [(personal_data.KINDS[k], text[s:e]) for s, k, e in personal_data.identifiers(text)] == [("email", "a@b.co"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (048) 555-4142")]


def test_a_name_that_always_stands_by_an_address_is_removed(spark):
    rows = [(i, f"word{i} thing{i} Zebulon mail z@example.com other{i} stuff{i}") for i in range(6)] + [(100 + i, f"mail goes here{i}") for i in range(60)]
    found = personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all("Zebulon" not in r["text"] and "[EMAIL]" in r["text"] for r in found if r["doc_id"] < 100)
    assert all(r["text"].startswith("mail goes") for r in found if r["doc_id"] >= 100)


@pytest.mark.parametrize("ending", ["", " copy{}"])
def test_a_short_name_by_an_address_is_removed_despite_copies(spark, ending):
    told = [f"first{i} second{i} third{i} fourth{i} fifth{i} Kim mail k@example.com sixth{i} seventh{i} eighth{i} ninth{i} tenth{i}" for i in range(3)]
    texts = told + [told[0] + ending.format(i) for i in range(200)] + [f"mail goes here{i}" for i in range(300)]
    found = personal_data.sanitise(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert all("Kim" not in r["text"] for r in found) and all(r["text"].startswith("mail goes") for r in found if r["doc_id"] >= 203)


def test_archive_round_trip(spark, tmp_path):
    page = "<p>é</p>\r\n\r\n" * 200
    rows = [(-7, "http://a/1", page), (2**62 + 5, "http://a/2\r\nWARC-Type: x", page), (3, None, None), (4, "http://a/4", "short"), (5, "http://a/5", "short"), (6, "http://a/6", page * 2000), (6, "http://a/6", page * 2000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = sorted(map(tuple, archive.archive_pages(pages, f"{tmp_path}/pages").collect()))
    encoded = [(i, (html or "").encode()) for i, _, html in rows]
    kinds = {-7: ("revisit", 2**62 + 5)}
    assert found == sorted((i, len(html), hashlib.sha1(html).hexdigest(), *kinds.get(i, ("response", None))) for i, html in encoded)
    for r in archive.restore(spark, f"{tmp_path}/pages").collect():
        head, _, block = bytes(r["record"]).partition(b"\r\n\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert len(block) == length + 4 and (b"WARC-Type: revisit" in head or block[:-4].endswith(bytes(r["payload"])))
    assert spark.read.parquet(f"{tmp_path}/pages/payloads").count() == 4
    assert archive.archive_pages(pages.limit(0)).count() == 0


def test_a_changed_payload_is_noticed(spark, tmp_path):
    records, payloads = archive.page_records(spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string"))
    archive.store(records, payloads, f"{tmp_path}/good")
    stored = spark.read.parquet(f"{tmp_path}/good/payloads")
    stored.withColumn("payload", F.lit(b"other")).write.parquet(f"{tmp_path}/bad/payloads")
    spark.read.parquet(f"{tmp_path}/good/records").write.parquet(f"{tmp_path}/bad/records")
    with pytest.raises(Exception, match="does not match its digest"):
        archive.restore(spark, f"{tmp_path}/bad").collect()


def test_page_text_without_furniture(spark):
    page = '<title>T</title><div class="menu">Home</div><div><h2>Head {0}</h2><p>One &amp; {0}<p>Two <i>it{0}</i></div><div class="comments"><p>nice {0}</p></div><div>fixed</div>'
    pages = spark.createDataFrame([(i, "http://h/x", page.format(i)) for i in range(6)] + [(9, None, None)], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in web_text.extract_text(pages).collect()}
    assert found[2] == "Head 2\n\nOne & 2\n\nTwo it2" and found[9] == ""


def test_scripts_with_less_than_signs_end_at_their_own_tag():
    page = "<script>for(i=0;i<n;i++)f(i)</script><article><p>One</p><STYLE>a<b{}</style ><p>Two</p></article><script>if(a<b)c()</script>"
    assert [text for *_, text in web_text.blocks(page)] == ["One", "Two"]


@pytest.mark.parametrize(
    "page, text",
    [
        ('<div class="site no-sidebar"><article><p>Body</p></article></div>', "Body"),
        ('<form id="aspnetForm"><div class="menu">Home</div><main><p>Body</p></main></form>', "Body"),
        ('<form id="aspnetForm"><div class="menu">Home</div><h1>Head</h1><p>Body</p><form><p>Search</p></form></form>', "Head\n\nBody"),
        ('<main><div class="post comments-open"><p>Body</p></div><div class="comments-area"><p>Nice</p></div></main>', "Body"),
        ('<article><header class="entry-header"><h1>Head</h1><p>by Ann</p></header><p>Body</p></article>', "Head\n\nBody"),
        ('<article><section class="social-history"><p>Body</p></section><div class="social-links">Like</div></article>', "Body"),
        ('<article><p title="a > b">Body</p><p data-x=\'"\'>More</p></article>', "Body\n\nMore"),
        ('<article><p>Body</p></article><div class="comments"><article><p>Nice</p></article></div>', "Body"),
        ('<div class="comments"><article><p>Nice</p></article></div><div class="site-header"><article><p>Body</p></article></div>', "Nice\n\nBody"),
        ("<article><p it's>Body</p> isn't <b>lost</b></article>", "Body\n\nisn't lost"),
    ],
)
def test_article_text_on_common_layouts(spark, page, text):
    pages = spark.createDataFrame([(1, "http://h/x", page), (1, "http://h/x", page)], "page_id long, url string, html string")
    assert [r["text"] for r in web_text.extract_text(pages).collect()] == [text] * 2


def test_page_text_spread_over_several_elements(spark):
    page = '<div class="content"><h1>Head</h1><div class="intro"><p>Opening</p></div><div class="body"><p>The rest, which is the longest part</p></div></div>'
    pages = spark.createDataFrame([(1, "http://h/x", page)], "page_id long, url string, html string")
    assert web_text.extract_text(pages).first()["text"] == "Head\n\nOpening\n\nThe rest, which is the longest part"


def test_furniture_is_found_where_every_page_has_its_own_ids(spark):
    page = '<div id="post-{0}"><p>Text {0}</p></div><div id="end-{0}"><div>Imprint</div></div>'
    pages = spark.createDataFrame([(i, f"http://h/{i}", page.format(i)) for i in range(6)], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in web_text.extract_text(pages).collect()} == {i: f"Text {i}" for i in range(6)}


@pytest.mark.parametrize("element", ['article id="post-77"', 'div class="story"'])
def test_an_article_under_several_addresses_keeps_its_text(spark, element):
    copy = f'<{element}><h1>Head</h1><p>One long story of many words</p><blockquote>Quote</blockquote></{element.split()[0]}><section>Item {{0}}</section>'
    other = '<div class="list"><p>Another page, number {0}</p></div><section>Item {0}</section>'
    pages = spark.createDataFrame([(i, f"http://h/{i}", (copy if i < 5 else other).format(i)) for i in range(8)], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in web_text.extract_text(pages).collect()}
    assert all(found[i].startswith("Head\n\nOne long story of many words\n\nQuote") for i in range(5))


def test_fingerprints_cover_every_row_in_order(odd):
    rows = fingerprint.fingerprint_neighbours(odd).collect()
    assert len(rows) == 7 and len({r["fingerprint"] for r in rows if r["n_chars"] == 7}) == 1
    assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in rows)


def test_licenses(spark):
    docs = spark.createDataFrame([(1, "x\nReleased under the MIT License.\ny"), (2, None), (3, "Licensed under CC BY-NC 4.0."), (4, "nothing of the kind")], "doc_id long, text string")
    assert {(r["doc_id"], r["license"], r["dice"]) for r in licenses.find_licenses(docs).collect()} == {(1, "MIT", 1.0), (3, "CC-BY-NC-4.0", 1.0)}


def test_held_out_accuracy(spark, medium):
    docs, labels = spark.read.parquet(f"{medium}/documents.parquet"), spark.read.parquet(f"{medium}/labels.parquet")
    found = language.predict_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.98
    rated = toxicity.predict_toxicity(docs, labels).where("held_out").join(labels, "doc_id").toPandas()
    assert rated[rated["toxic"] == 1]["score"].mean() > rated[rated["toxic"] == 0]["score"].mean() + 0.3


def test_a_second_language_is_found_among_many():
    rng = random.Random(7)
    letters = [*["abcdefgh"[i:] + "abcdefgh"[:i] for i in range(8)], "hgfedcba", "αβγδεζηθ"]
    write = lambda k, n: " ".join("".join(rng.choices(letters[k], range(1, 9), k=5)) for _ in range(n))
    table = language.np.array([language.ngram_counts(write(k, 8000)) for k in range(10)]) + language.SMOOTHING
    table = (table / table.sum(axis=1, keepdims=True)).T
    chosen, mix = language.mixture(write(0, 700) + " " + write(9, 300), table)
    assert chosen.tolist() == [0, 9] and abs(mix[1] - 0.3) < 0.05


def test_models_on_odd_and_empty_tables(spark, odd):
    assert {r["lang_pred"] for r in language.predict_languages(odd).collect() if not (r["doc_id"] or 4) > 3} == {"und"}
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r["predicted"] for r in toxicity.predict_toxicity(odd, none).collect()} == {0}
    empty = odd.limit(0)
    assert jaccard.similar_documents(empty).count() == packing.pack_documents(empty).count() == fingerprint.fingerprint_neighbours(empty).count() == 0
