"""Find and sanitise personal data: direct identifiers, and words that give them away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern. Other words can disclose the same people: a name that only ever
stands beside one address is as good as the address. The corpus tells which:
for each word near an identifier, the pointwise mutual information of the two
is compared with the information content of the identifier. A word that
conveys most of it is a disclosing term and is generalised or removed
wherever it occurs. Each distinct context counts once, and so does each
distinct text or passage with a term, so copies prove nothing.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from canopy.session import materialize

KINDS = ("email", "ip", "card", "phone", "term")
#: Words on either side of an identifier that may disclose it, and how many distinct contexts must show it.
CONTEXT_WORDS, LEAST_CONTEXTS = 5, 3
#: Shorter words are examined too, but do not use up the words on either side.
LONG_WORD = 4
#: Share of an identifier's information content that a term may convey.
DISCLOSURE = 0.9
#: Terms that are looked for in one pass.
BLOCK_TERMS = 200_000

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[^\W_]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            end = domain.end()
            yield start, end


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (its place in KINDS) and end of every direct identifier, in order. Takes time linear in the text."""
    found = [(start, 0, end) for start, end in _emails(text)] if "@" in text else []
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 12:
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((match.start(), 2, match.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def _near(words: list[str]) -> list[str]:
    """The first words up to the last of ``CONTEXT_WORDS`` long ones."""
    long = [i for i, word in enumerate(words) if len(word) >= LONG_WORD]
    return words[: long[CONTEXT_WORDS - 1] + 1] if len(long) >= CONTEXT_WORDS else words


def contexts(text: str) -> list[tuple[str, list[str]]]:
    """Each identifier of a text, with the words near it."""
    spans, out = identifiers(text), []
    for start, _, end in spans:
        left, right = text[max(0, start - 40 * CONTEXT_WORDS) : start], text[end : end + 40 * CONTEXT_WORDS]
        near = _near(_TERM.findall(left)[::-1]) + _near(_TERM.findall(right))
        out.append((text[start:end].lower(), sorted({w.lower() for w in near})))
    return out


def _contexts(texts: pd.Series) -> pd.Series:
    return pd.Series([[{"entity": e, "terms": t} for e, t in contexts(text)] if text else [] for text in texts])


def _term_places(shared):
    """A function listing, within a task, the distinct texts and passages that hold each term, up to the term's limit."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits, open_terms = shared.value, set(shared.value)
        places: dict[str, tuple[set[int], set[int]]] = {}
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words = _TERM.findall(text.lower()) if text else []
                held = open_terms.intersection(words)
                if not held:
                    continue
                whole = zlib.crc32(text.encode("utf-8", "surrogatepass"))
                for i, word in enumerate(words):
                    if word in held:
                        texts, passages = places.setdefault(word, (set(), set()))
                        if len(texts) < limits[word]:
                            texts.add(whole)
                        if len(passages) < limits[word]:
                            passages.add(zlib.crc32(" ".join(words[max(0, i - CONTEXT_WORDS) : i + CONTEXT_WORDS + 1]).encode("utf-8", "surrogatepass")))
                        if len(texts) >= limits[word] and len(passages) >= limits[word]:
                            held.discard(word)
                            open_terms.discard(word)
        rows = [(term, *map(list, found)) for term, found in places.items()]
        columns = [*zip(*rows)] or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())))], ["term", "texts", "passages"])

    return find


def _row_blocks(terms: DataFrame) -> Iterator[list[Row]]:
    """The rows of ``terms``, dealt by the column ``term`` into lists of bounded size."""
    count = max(1, -(-terms.count() * 5 // (BLOCK_TERMS * 4)))
    for block in range(count):
        rows = terms.where(F.pmod(F.xxhash64("term"), F.lit(count)) == block).collect()
        if rows:
            yield rows


def _blocks(terms: DataFrame) -> Iterator[frozenset[str]]:
    """The column ``term`` in sets of bounded size."""
    return (frozenset(r["term"] for r in rows) for rows in _row_blocks(terms))


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """The distinct words (``term``) that disclose an identifier, by their co-occurrence over all of ``docs``."""
    near = docs.where("text IS NOT NULL").select(F.explode(F.pandas_udf(_contexts, "array<struct<entity:string,terms:array<string>>>")(F.col("text").cast("string"))).alias("c")).select("c.entity", "c.terms")
    context = materialize(near.distinct(), "identifier-contexts")
    entities = context.groupBy("entity").agg(F.count("*").alias("n_entity")).where(F.col("n_entity") >= LEAST_CONTEXTS)
    pairs = context.select("entity", F.explode("terms").alias("term")).groupBy("entity", "term").agg(F.count("*").alias("n_both")).where(F.col("n_both") >= LEAST_CONTEXTS)
    pairs = materialize(pairs.join(entities, "entity"), "disclosure-pairs")
    texts = docs.where("text IS NOT NULL").select(F.col("text").cast("string").alias("text"))
    total = F.lit(float(texts.select(F.xxhash64("text")).distinct().count()))
    content = F.log(total / F.least(F.col("n_entity"), total))
    most = F.col("n_both") * total / F.col("n_entity") * F.exp(-DISCLOSURE * content)
    limits = materialize(pairs.groupBy("term").agg((F.max(F.ceil(most)) + 1).alias("most")), "term-limits")
    counts = None
    for block in _row_blocks(limits):
        shared = docs.sparkSession.sparkContext.broadcast({r["term"]: r["most"] for r in block})
        found = texts.mapInArrow(_term_places(shared), "term string, texts array<long>, passages array<long>")
        distinct = lambda name: F.size(F.array_distinct(F.flatten(F.collect_list(name))))
        found = found.groupBy("term").agg(F.least(distinct("texts"), distinct("passages")).alias("n_term"))
        counts = found if counts is None else counts.unionByName(found)
    if counts is None:
        return pairs.select("term").limit(0)
    conveyed = F.log(F.col("n_both") * total / (F.col("n_entity") * F.greatest("n_term", "n_both")))
    return pairs.join(counts, "term").where((conveyed > 0) & (conveyed >= DISCLOSURE * content)).select("term").distinct()


def _spans(shared):
    @F.pandas_udf("array<struct<start:int,kind:int,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            found = identifiers(text) if text else []
            if text and shared.value:
                taken = [(s, e) for s, _, e in found]
                words = [m.span() for m in _TERM.finditer(text) if m[0].lower() in shared.value]
                found = sorted(found + [(s, 4, e) for s, e in words if not any(s < b and a < e for a, b in taken)])
            out.append([{"start": s, "kind": k, "end": e} for s, k, e in found])
        return pd.Series(out)

    return spans


def find_personal_data(docs: DataFrame, column: str = "personal") -> DataFrame:
    """Add ``column``: all spans of the text as (start, kind, end), in characters, in order. A null text has none."""
    terms = materialize(disclosing_terms(docs), "disclosing-terms")
    context, text = docs.sparkSession.sparkContext, F.col("text").cast("string")
    found = docs.withColumn(column, _spans(context.broadcast(frozenset()))(text))
    for number, block in enumerate(_blocks(terms)):
        found = found if number == 0 else materialize(found, "personal-data-pass")
        more = _spans(context.broadcast(block))(text)
        found = docs.withColumn(column, more) if number == 0 else found.withColumn(column, F.array_sort(F.array_union(column, more)))
    return found


def _sanitised(texts: pd.Series, spans: pd.Series) -> pd.Series:
    out = []
    for text, found in zip(texts, spans):
        if text is None or not len(found):
            out.append(text)
            continue
        parts, at = [], 0
        for span in found:
            if span["start"] >= at:
                word = text[span["start"] : span["end"]]
                label = KINDS[span["kind"]].upper() if span["kind"] < 4 else "NUMBER" if word.isdigit() else "NAME" if word[0].isupper() else ""
                parts += [text[at : span["start"]], f"[{label}]" if label else ""]
            at = max(at, span["end"])
        out.append("".join([*parts, text[at:]]))
    return pd.Series(out, dtype=object)


def sanitise(docs: DataFrame) -> DataFrame:
    """The same rows with identifiers replaced by their kind, and disclosing terms generalised or removed."""
    # Stored in between, so that a task needs one Python worker at a time.
    found = materialize(find_personal_data(docs, "_personal"), "personal-data")
    return found.withColumn("text", F.pandas_udf(_sanitised, "string")(F.col("text").cast("string"), F.col("_personal"))).select(*docs.columns)


def personal_data(docs: DataFrame) -> DataFrame:
    """Per document: the number of identifiers by kind, a digest of their spans, and all spans as text."""
    found = find_personal_data(docs.select("doc_id", "text"))
    kinds = F.array(*map(F.lit, KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
    base = F.filter("personal", lambda s: s["kind"] < 4)
    number = lambda kind: F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[number(i).alias(f"n_{k}") for i, k in enumerate(KINDS[:4])], F.sha2(written(base), 256).alias("base_sha256"), written(F.col("personal")).alias("spans"))
