"""The main text of web pages.

The word streams of a host's pages are concatenated and indexed by a suffix array; long runs that distinct pages share are
boilerplate, and unique runs are main text.  Then markup is asked, as authors also repeat themselves and adverts differ from
page to page: an article with unique text is kept whole, and menus, footers, adverts and the like go, unique or not.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import common
from .runs import small_batches

#: Words of a run that makes it boilerplate when another page has it too (a power of two).
RUN = 8
#: Pages of one host, and bytes of them, that are compared in one task, about; a larger host is split evenly, and runs that
#: its parts share are found by their hashes.
PAGES, BYTES = 4096, 12_000_000
#: Such larger hosts whose sizes may be sent to every task; with more, they are joined instead.
SENT = 100_000

#: What the markup says of text: it is the article; nothing; it is an article in a wrapper whose class sounds like a menu or
#: the like; it lies in such a wrapper outside any article; it isn't the article.
CONTENT, OPEN, WRAPPED, BESIDE, CHROME = range(5)
#: Elements whose text is never part of an article, and those that may also wrap a whole page.
ASIDE = frozenset("nav footer aside menu dialog button fieldset select datalist template noscript object svg annotation".split())
WRAPPING = frozenset("form header".split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog menu menubar toolbar".split())
#: Words of a class or id that mark what isn't the article, and words that tell of a state or of other parts of the page.
COMMENT = frozenset("comment comments disqus".split())
MARKED = COMMENT | frozenset("nav navigation navbar menu footer sidebar ad ads advert advertisement adsense banner sponsored promo "
                             "cookie cookies consent notice notices popup modal newsletter subscribe signup login search share "
                             "sharing social related recommended breadcrumb breadcrumbs pagination toolbar widget".split())
STATE = frozenset("no not has with without hide is open closed enabled disabled on off".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr img button select object svg noscript template input "
                   "math mi mn mo ms mtext mrow mfrac msup msub msubsup msqrt mroot mover munder munderover mstyle mspace "
                   "mpadded mphantom semantics annotation".split())
#: Elements without an end tag; they hold no text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose start ends an open paragraph, and elements whose start ends an open one of the same sort.
BLOCKS = frozenset("address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
                   "h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split())
ITEMS = {"li": ("li",), "dd": ("dd", "dt"), "dt": ("dd", "dt"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
#: Elements that keep what they hold from ending something outside them.
WALLS = frozenset("table td th caption button object template".split())
LISTS = {"li": ("ul", "ol", "menu"), "dd": ("dl",), "dt": ("dl",)}

#: Comments, elements that hold no markup, other declarations, and tags.  Each form also ends where the page ends, so that
#: every character is read once.  Quotes count only after an equals sign.
_attributes = r"""(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>]*+))*+(?:>|\Z)"""
_markup = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(script|style|textarea|title|iframe|noembed|noframes)(?=[\s/>]){_attributes}.*?(?:</\1(?=[\s/>])[^>]*+(?:>|\Z)|\Z)"
    r"|<(?:[!?]|/(?![a-z]))[^>]*+(?:>|\Z)"
    rf"|<(?P<name>/?[a-z][^\s/>]*+)(?P<attributes>{_attributes})", re.S | re.I)
_attribute = re.compile(r"""([^\s/=>]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]*+))?+""")
_telling = re.compile("class|id|role", re.I)
_word = re.compile("[a-z0-9]+")


def _own_kind(name: str, attributes: str) -> int | None:
    """What an element's name, role, class and id say of its text, if anything."""
    whole = name in ("article", "main")
    kind = CHROME if name in ASIDE else BESIDE if name in WRAPPING else CONTENT if whole else None
    if kind == CHROME or name in ("html", "body") or not _telling.search(attributes):
        return kind
    for key, value in _attribute.findall(attributes):
        key, value = key.lower(), value.strip("\"'").lower()
        if key == "role":
            if value in ROLES:
                return CHROME
            if value in ("main", "article"):
                kind, whole = CONTENT, True
        elif key in ("class", "id"):
            for token in value.split():
                words = {w for w in _word.findall(token) if not w.isdigit()}
                if MARKED.isdisjoint(words) or not STATE.isdisjoint(words):
                    continue
                if words <= COMMENT or not whole and not COMMENT.isdisjoint(words):
                    return CHROME
                if not whole:
                    kind = BESIDE
    return kind


def _inside(outer: int, own: int | None) -> int:
    """The kind of text in an element with a kind of its own, which lies in text of the kind ``outer``."""
    if own is None or outer == CHROME:
        return outer
    if own == BESIDE:
        return CHROME if outer in (CONTENT, WRAPPED) else BESIDE
    return WRAPPED if own == CONTENT and outer in (BESIDE, WRAPPED) else own


def runs(page: str) -> list[tuple[int, str]]:
    """A page's text: first that of its articles, one run for each, then the rest in order as runs of one kind.

    Elements end where HTML lets authors leave out their end tags.  The time is linear in the page's length.
    """
    article: list[str] = []
    articles = [article]
    rest: list[tuple[int, list[str]]] = []
    stack: list[tuple[str, int]] = []
    where: dict[str, list[int]] = {}  # the places of an element's name in the stack
    walls: list[int] = []

    def last(names) -> int:
        return max((where[n][-1] for n in names if where.get(n)), default=-1)

    def cut(size: int) -> None:
        while len(stack) > size:
            gone = stack.pop()[0]
            where[gone].pop()
            if gone in WALLS:
                walls.pop()

    def add(text: str) -> None:
        if kind == CONTENT:
            article.append(text)
        elif rest and rest[-1][0] == kind:
            rest[-1][1].append(text)
        else:
            rest.append((kind, [text]))

    kind, at = OPEN, 0
    for m in _markup.finditer(page):
        if m.start() > at:
            text = page[at:m.start()]
            add(html.unescape(text) if "&" in text else text)
        at, name = m.end(), m["name"]
        if name is None:
            continue
        name = name.lower()
        ends, name = name[0] == "/", name.lstrip("/")
        if name not in INLINE:
            article.append(" ")
            if rest:
                rest[-1][1].append(" ")
        wall = walls[-1] if walls else -1
        if ends:
            place = last((name,))
            if place >= (0 if name in WALLS or name in ("tr", "article", "main", "body") else wall + 1):
                cut(place)
        else:
            if name in BLOCKS and (place := last(("p",))) > wall:
                cut(place)
            if name in ITEMS and (place := last(ITEMS[name])) > max(last(LISTS.get(name, ("table",))), wall if name in LISTS else -1):
                cut(place)
            if name in VOID:
                continue
            own = _own_kind(name, m["attributes"])
            outer = stack[-1][1] if stack else OPEN
            if name == "header" and outer in (CONTENT, WRAPPED):
                own = None
            if own is not None or name not in INLINE or where.get(name):
                where.setdefault(name, []).append(len(stack))
                if name in WALLS:
                    walls.append(len(stack))
                stack.append((name, _inside(outer, own)))
                if outer != CONTENT and stack[-1][1] == CONTENT and name not in INLINE:
                    article = []
                    articles.append(article)
        kind = stack[-1][1] if stack else OPEN
    if at < len(page):
        add(html.unescape(page[at:]))
    out = [*((CONTENT, a) for a in articles), *rest]
    return [(k, t) for k, t in ((k, " ".join("".join(x).split())) for k, x in out) if t]


def shared_runs(words: np.ndarray, page: np.ndarray, run: int = RUN, more: np.ndarray | None = None) -> np.ndarray:
    """Which words lie in a run of so many that another page has too.  ``more``: where further such runs begin.

    The suffix array is built by doubling: once suffixes are ranked by their first k words, pairs of ranks rank them by
    2k.  It stops at ``run`` words, as longer common beginnings make no difference.  Negative words match nothing.
    """
    n = len(words)
    rank = np.unique(np.where(words < 0, words - np.arange(n), words), return_inverse=True)[1].astype(np.int64)
    k = 1
    while k < run and n:
        following = np.r_[rank[k:], np.full(min(k, n), -1)][:n]
        rank = np.unique(rank * (n + 1) + following + 1, return_inverse=True)[1].astype(np.int64)
        k *= 2
    array = np.argsort(rank, kind="stable")
    firsts = np.flatnonzero(np.r_[True, np.diff(rank[array]) > 0]) if n else np.empty(0, np.int64)
    low, high = (f.reduceat(page[array], firsts) if n else firsts for f in (np.minimum, np.maximum))
    begins = (low != high)[rank] if n else np.empty(0, bool)
    if more is not None:
        begins[more] = True
    edges = np.zeros(n + run, np.int64)
    np.add.at(edges, np.flatnonzero(begins), 1)
    np.add.at(edges, np.flatnonzero(begins) + run, -1)
    return np.cumsum(edges)[:n] > 0


class Streams:
    """The words of all pages of a host or a part of it, one page after the other.

    ``numbers`` has a number for each page; pages with one number are copies and count as one page.  ``places`` tells where
    each run of a page's text begins that may be main text: page, kind, place and words.
    """

    def __init__(self, pages: list[list[tuple[int, str]]], numbers: list[int]):
        index: dict[str, int] = {}
        words, sizes, self.places, at = [], [], [], 0
        for p, parts in enumerate(pages):
            first = at
            for kind, text in parts:
                split = text.split(" ")
                if kind in (CONTENT, OPEN, WRAPPED):
                    self.places.append((p, kind, at, len(split), text))
                words.append(np.array([*(index.setdefault(w, len(index)) for w in split), -1], np.int64))
                at += len(split) + 1
            sizes.append(at - first)
        self.words, self.names = np.concatenate([np.empty(0, np.int64), *words]), list(index)
        self.page = np.repeat(np.array(numbers, np.int64), sizes)

    def hashes(self, run: int = RUN) -> tuple[np.ndarray, np.ndarray]:
        """Where each run of so many words begins, and its hash, which is the same in every task."""
        n = len(self.words) - run + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        codes = pd.util.hash_array(np.array(self.names, object), categorize=False)[self.words]
        total = np.zeros(n, np.uint64)
        for i in range(run):
            total = (total ^ codes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
        ends = np.r_[0, np.cumsum(self.words < 0)]
        begins = np.flatnonzero(ends[run:] == ends[:-run])
        return begins, total[begins].view(np.int64)


def main_texts(pages: list[list[tuple[int, str]]], numbers: list[int], elsewhere: np.ndarray, run: int = RUN) -> list[str]:
    """The main text of each page of a host, given the pages' runs of text.

    An article of which other pages have every word is a notice or a teaser, if the page has another one.  On a page without
    an article, what no other page has is kept.  ``numbers`` is as for Streams; ``elsewhere`` has hashes of runs that are
    boilerplate by pages not given here.
    """
    streams, more = Streams(pages, numbers), None
    if len(elsewhere):
        begins, hashes = streams.hashes(run)
        more = begins[np.isin(hashes, elsewhere)]
    shared = shared_runs(streams.words, streams.page, run, more)
    articles: list[list[tuple[bool, str]]] = [[] for _ in pages]
    others: list[list[str]] = [[] for _ in pages]
    for p, kind, at, size, text in streams.places:
        gone = shared[at:at + size]
        if kind == CONTENT:
            articles[p].append((not gone.all(), text))
        elif not articles[p]:
            others[p] += [w for w, g in zip(text.split(" "), gone.tolist()) if not g]
    return [" ".join([t for own, t in a if own] or [t for _, t in a] or o) for a, o in zip(articles, others)]


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars.

    Needs page_id, url and html; other columns are ignored.  A null or empty page gives an empty text, and pages without a
    host are compared with each other.  Pages of a host with equal text count as one page, so copies keep their text.
    Repeated rows give repeated results.  Each page is read once and its text shuffled once, to the other pages of its host.
    Parts of a large host exchange their runs if it has a page without an article or with several; no other page's text
    depends on them.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", "^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    rows = pages.select(F.struct("page_id", "url").alias("key"), host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    size = F.greatest(F.count("*") / PAGES, F.sum(F.octet_length("html")) / BYTES)
    large = common.saved(rows.groupBy(F.col("host").alias("of")).agg(F.ceil(size).alias("parts")).filter("parts > 1"))
    few = F.broadcast if large.limit(SENT + 1).count() <= SENT else lambda some: some
    rows = rows.join(few(large), F.col("host") == F.col("of"), "left")
    rows = rows.select("key", "host", F.coalesce(F.pmod(F.xxhash64("key"), "parts"), F.lit(-1)).alias("part"), "html")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for b in small_batches(batches, 3):
            found = [runs(t) for t in b.column(3).to_pylist()]
            numbers = [xxhash.xxh64_intdigest(" ".join(t for _, t in r).encode("utf-8", "replace")) >> 1 for r in found]
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:3], pa.array(numbers, pa.int64()), pa.array([[k for k, _ in r] for r in found], pa.list_(pa.int8())),
                 pa.array([[t for _, t in r] for r in found], pa.list_(pa.string()))],
                names=["key", "host", "part", "number", "kinds", "texts"])

    shape = f"key {rows.schema['key'].dataType.simpleString()}, host string, part bigint, number bigint, kinds array<tinyint>, texts array<string>"
    runs_of = lambda some: [list(zip(k, t)) for k, t in zip(some.kinds, some.texts)]

    def compare(some: pd.DataFrame, elsewhere: pd.DataFrame) -> pd.DataFrame:
        texts = main_texts(runs_of(some), some.number.tolist(), elsewhere.run.to_numpy())
        return pd.DataFrame({"page_id": [k["page_id"] for k in some.key], "url": [k["url"] for k in some.key], "text": texts})

    def open_pages(some: pd.DataFrame) -> pd.DataFrame:
        """Whether a part of a host has a page without an article or with several."""
        asks = any(list(k).count(CONTENT) != 1 for k in some.kinds)
        return pd.DataFrame([(some.host.iloc[0], some.part.iloc[0], asks)], columns=["host", "part", "asks"])

    def summed(some: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        """Each distinct run of a part of a host, with the smallest and the largest number of the pages that have it."""
        if asked.empty or some.empty:
            return pd.DataFrame(columns=["run", "low", "high", "host", "part"], dtype=object)
        streams = Streams(runs_of(some), some.number.tolist())
        begins, hashes = streams.hashes()
        found = pd.DataFrame({"run": hashes, "page": streams.page[begins]}).groupby("run").page.agg(["min", "max"]).reset_index()
        return found.set_axis(["run", "low", "high"], axis=1).assign(host=some.host.iloc[0], part=some.part.iloc[0])

    kind = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    done = rows.filter("part < 0").mapInArrow(read, shape).groupBy("host").applyInPandas(
        lambda some: compare(some, pd.DataFrame({"run": []})), kind)
    if large.limit(1).count():
        split = rows.filter("part >= 0").mapInArrow(read, shape)
        parts = split.groupBy("host", "part").applyInPandas(open_pages, "host string, part bigint, asks boolean")
        asked = parts.join(parts.filter("asks").select("host").distinct(), "host")
        found = split.groupBy("host", "part").cogroup(asked.groupBy("host", "part")).applyInPandas(
            summed, "run bigint, low bigint, high bigint, host string, part bigint")
        both = found.groupBy("host", "run").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.collect_list("part").alias("in"))
        both = both.filter((F.size("in") > 1) & (F.col("low") != F.col("high"))).select("host", F.explode("in").alias("part"), "run")
        done = done.union(split.groupBy("host", "part").cogroup(both.groupBy("host", "part")).applyInPandas(compare, kind))
    return done.withColumn("n_chars", F.length("text").cast("long"))
