"""Extract the main text of web pages, without the furniture that each host's own pages tell apart.

A page becomes a stream of blocks, each with the path of elements that holds
it. Elements that by name or class hold menus, comments, adverts and the like
are never main text. Where a page has a main element, all other text in it is
the page's text, however often the host repeats it.

On pages without one, each run of blocks with one path fills a place. A place
where a host's pages differ is a slot, and says what the page says. A place
with the same text on different pages is the host's furniture. Places are
compared by a grouped aggregate of checksums, so no host is gathered in one
task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.llm.common import slices
from canopy.session import materialize

#: Comments, tags, text and stray brackets. A quoted attribute value may hold ``>``.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?/]?[a-zA-Z](?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+(?:>|\Z)|[^<]+|<""", re.DOTALL)
_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9-]*)")
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_RAW = frozenset("script style noscript template textarea iframe svg canvas object title".split())
#: The closing tag of each element whose content is not text; whatever stands before it is not read as tags.
_RAW_END = {name: re.compile(rf"</{name}(?:[\s/][^>]*)?(?:>|\Z)", re.IGNORECASE) for name in _RAW}
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd mark q ruby s samp small span strike strong sub sup time tt u var wbr br".split())
_ASIDE = frozenset("head nav footer aside form button select dialog menu".split())
_MAIN = frozenset(("article", "main", "articlebody"))
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Words in class, id or role that name what is not main text, and those that may stand beside them in one name.
#: With any other word the name means something else, as in ``no-sidebar`` or ``social-history``.
_FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising adbox banner breadcrumb breadcrumbs byline comment comments consent cookie cookies "
    "disclaimer discussion disqus footer form header login masthead menu modal nav navbar navigation newsletter notice pagination pager popup "
    "promo promoted recommended related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget".split()
)
_BESIDE = frozenset(
    "area bar block body bottom box button buttons col column container content count entry feed field fixed form global group head icon icons inner item items "
    "left link links list main media module page panel post posts primary right row secondary section site slot small sticky text title top trail unit wrap wrapper".split()
)
#: Elements whose start ends an open element of the same kind, and where the search for it stops.
_CLOSES = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "option": ("select",)}

Block = tuple[str, bool, bool, str]


class Element:
    """An open element: its tag, its name in paths, and whether it is, holds or cannot be main text."""

    __slots__ = ("tag", "path", "main", "aside", "header", "holds_main")

    def __init__(self, tag: str, kind: tuple[str, bool, bool, bool]):
        self.tag, (self.path, self.main, self.aside, self.header), self.holds_main = tag, kind, False


@lru_cache(maxsize=4096)
def _kind(tag: str, token: str) -> tuple[str, bool, bool, bool]:
    """An element's name in paths, whether it is a main element, whether it is furniture, and whether it is a header.

    Names with digits often number the page itself, so paths leave them out.
    """
    names = [n for found in _NAMES.findall(token) for n in "".join(found).lower().split()] if "=" in token else []
    main = tag in _MAIN or bool(_MAIN.intersection(names))
    words = [{w for w in re.split(r"[-_]+", name) if w and not w.isdigit()} for name in names]
    named = [w & _FURNITURE for w in words if w <= _FURNITURE | _BESIDE]
    header = tag == "header" or {"header"} in named
    aside = tag in _ASIDE or (tag not in ("html", "body") and not main and any(found - {"header"} for found in named))
    return ".".join([tag, *(n for n in names if not any(map(str.isdigit, n)))]), main, aside, header


def _aside(own: list[Element], around_main: bool) -> bool:
    """Whether text in these elements is furniture. Headers are, but for an article's headings.

    ``around_main`` also counts furniture that holds a main element.
    """
    main = next((i for i, e in enumerate(own) if e.main), len(own))
    heading = own[-1].tag in _HEADINGS
    return any((e.aside or (e.header and (i < main or not heading))) and (around_main or not e.holds_main) for i, e in enumerate(own))


def blocks(html: str) -> list[Block]:
    """The page's text blocks in order: path, whether in a main element, whether in furniture, and text.

    An element that holds the page's main element is not furniture, unless
    there is a main element outside it: comments can be articles, too.
    """
    found: list[tuple[list[Element], str]] = []
    stack: list[Element] = []
    text: list[str] = []
    at = 0

    def flush() -> None:
        words = " ".join(unescape("".join(text)).split()) if text else ""
        text.clear()
        if words:
            found.append(([e for e in stack if e.tag not in _INLINE], words))

    def push(tag: str, name: str, token: str) -> None:
        element = Element(tag, _kind(name, token))
        if element.main or name == "h1":
            for outer in stack:
                outer.holds_main |= element.main
                outer.aside &= outer.tag != "form"  # a form around the whole page
        stack.append(element)

    while at < len(html):
        token = _TOKEN.match(html, at)[0]
        at += len(token)
        tag = _TAG.match(token) if token[0] == "<" else None
        if tag is None:
            if token[0] != "<" or token == "<":
                text.append(token)
            continue
        name = tag[2].lower()
        if name in _RAW:
            if not tag[1] and not token.endswith("/>"):
                end = _RAW_END[name].search(html, at)
                at = end.end() if end else len(html)
            continue
        if name in _INLINE and name != "br":
            if not tag[1] and name not in _VOID and _kind(name, token)[2]:
                flush()
                push(name + "*", name, token)
            elif tag[1] and stack and stack[-1].tag == name + "*":
                flush()
                stack.pop()
            continue
        if name == "br":
            text.append(" ")
            continue
        flush()
        if tag[1]:
            opened = next((i for i in reversed(range(len(stack))) if stack[i].tag == name), None)
            if opened is not None:
                del stack[opened:]
        elif name not in _VOID:
            ends = ("p", ()) if stack and any(e.tag == "p" for e in stack[-3:]) else (name, _CLOSES[name]) if name in _CLOSES else None
            if ends:
                for i in reversed(range(len(stack))):
                    if stack[i].tag in ends[1]:
                        break
                    if stack[i].tag == ends[0]:
                        del stack[i:]
                        break
            push(name, name, token)
    flush()
    inside = [any(e.main for e in own) for own, _ in found]
    strict = any(main and not _aside(own, True) for main, (own, _) in zip(inside, found))
    return [("/".join(e.path for e in own), main, bool(own) and _aside(own, strict or not main), words) for main, (own, words) in zip(inside, found)]


def _key(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def read_page(html: str | None) -> tuple[str | None, int, list[dict]]:
    """The page's text if its main element tells it, a checksum that stands for the page, and its places outside a main element.

    The text is None where only the host's other pages can tell it. Then the places carry their texts.
    The page's large runs, at least half as long as its longest, stand for it. So copies with another menu or date count as one page.
    """
    page = blocks(html or "")
    inside = [text for _, main, aside, text in page if main and not aside]
    runs = [(*held, "\n\n".join(b[3] for b in run)) for held, run in groupby(page, key=lambda b: b[:3])]
    own = [text for _, main, aside, text in runs if not aside and (main or not inside)]
    most = max(map(len, own), default=0)
    large = "\n\n".join(text for text in own if 2 * len(text) >= most)
    seen: Counter[str] = Counter()
    places = []
    for path, main, aside, text in runs:
        if not main and not aside:
            seen[path] += 1
            places.append({"place": _key(f"{path} {seen[path]}"), "check": _key(text), "text": None if inside else text})
    return "\n\n".join(inside) if inside or not places else None, _key(large), places


def host(url: Column) -> Column:
    """The host of a URL in lower case; empty where there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places = pa.list_(pa.struct([("place", pa.int64()), ("check", pa.int64()), ("text", pa.string())]))
    for batch in batches:
        htmls = batch.column("html").to_pylist()
        for part in slices(htmls):
            texts, pages, found = zip(*map(read_page, htmls[part]))
            same = [batch.column(name)[part] for name in ("page_id", "url", "row")]
            yield pa.RecordBatch.from_arrays([*same, pa.array(texts, pa.string()), pa.array(pages, pa.int64()), pa.array(found, places)], ["page_id", "url", "row", "text", "page", "places"])


def furniture(read: DataFrame) -> DataFrame:
    """The places (host, place) that hold one and the same text on different pages of a host."""
    places = read.select("host", "page", F.explode("places").alias("at")).groupBy("host", F.col("at.place").alias("place"))
    ends = places.agg(*[end(c).alias(f"{name}_{c.split('.')[-1]}") for c in ("at.check", "page") for name, end in (("min", F.min), ("max", F.max))])
    return ends.where("min_check = max_check AND min_page < max_page").select("host", "place")


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page (page_id, url, html) and its length. A null or empty page has an empty text."""
    rows = pages.select("page_id", "url", F.monotonically_increasing_id().alias("row"), F.col("html").cast("string").alias("html"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:3])
    read = materialize(rows.mapInArrow(_read, f"{kinds}, text string, page long, places array<struct<place:long,check:long,text:string>>"), "page-texts")
    read = read.withColumn("host", host(F.col("url")))
    unsure = read.where("text IS NULL")
    found = unsure.select("row", "host", F.explode("places.place").alias("place")).join(furniture(read), ["host", "place"]).groupBy("row").agg(F.collect_set("place").alias("fixed"))
    own = F.filter("places", lambda at: ~F.coalesce(F.array_contains("fixed", at["place"]), F.lit(False)))
    told = unsure.join(found, "row", "left").withColumn("text", F.array_join(F.transform(own, lambda at: at["text"]), "\n\n"))
    texts = read.where("text IS NOT NULL").select("page_id", "url", "text").unionByName(told.select("page_id", "url", "text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
