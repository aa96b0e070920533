"""Main text of web pages by comparing each page with its nearest neighbour.

Pages of one host share a template: menus, notices and footers repeat from
page to page while the article changes.  Pages are ordered by URL path within
their host, each is aligned with the neighbour whose path is most alike
(longest common subsequence of text lines), and lines that both have are
template.  Copies of a page say nothing about its template, so neighbours are
the nearest pages with another text.  The markup settles the rest: what stands in menus, forms, adverts
or comments goes even on a host with one page, and paragraphs of a declared
article stay even when another article quotes them.
"""

from __future__ import annotations

import os.path
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from itertools import chain, islice
from typing import NamedTuple
from urllib.parse import urlsplit

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

UNSEEN = frozenset("head script style noscript template iframe svg canvas object title".split())
BESIDE = frozenset("nav aside footer button select textarea menu dialog".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th figcaption caption".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in class and id names, and roles, that mark what surrounds an article.
BESIDE_NAMES = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie "
                         "cookies consent disqus footer menu nav navbar navigation newsletter notice popup promo "
                         "related reply replies share sharing sidebar social sponsor sponsored subscribe toolbar "
                         "widget complementary contentinfo".split())
# Whole names of search boxes; results of a search are text of their page.
SEARCH_BOXES = frozenset("search searchbox searchform searchbar search-box search-form search-bar search_box search_form "
                         "search_bar".split())
# Words in class and id names of adverts inside a sentence.
ADVERTS = frozenset("ad ads advert adverts advertisement promo sponsor sponsored".split())
# Class and id names of blocks that hold readers' comments.
COMMENTS = re.compile(r"(?:comments?|repl(?:y|ies)|disqus)"
                      r"(?:[_-](?:\d+|list|area|section|thread|block|box|body|wrap|wrapper|container))*")
# Pages that share this much of their unmarked text are copies of each other.
COPY_SHARE = 0.75
ROWS_PER_BATCH = 500
# Pages of the next task, in both directions, that a task reads to find the neighbours of its own.
MARGIN = 4


class Line(NamedTuple):
    text: str
    beside: bool  # in a menu, footer, form, advert, ...
    article: bool  # in a declared article
    paragraph: bool  # in a paragraph, heading, list item, ...
    form: bool = False  # in a form


class PageLines(HTMLParser):
    """Collects the visible text lines of a page with what their markup says about them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.words: list[str] = []
        self.open: list[tuple[str, str]] = []  # (tag, role) of open blocks
        self.open_tags: Counter[str] = Counter()
        self.depth = {"unseen": 0, "beside": 0, "comments": 0, "article": 0, "paragraph": 0, "form": 0}

    def end_line(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words = []
        if text:
            self.lines.append(Line(text, self.depth["beside"] + self.depth["comments"] > 0, self.depth["article"] > 0,
                                   self.depth["paragraph"] > 0, self.depth["form"] > 0))

    def role(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        if tag in UNSEEN:
            return "unseen"
        if tag in ("html", "body"):
            return ""
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
        if any(COMMENTS.fullmatch(name) for name in names.split()):
            return "comments"
        named = not (BESIDE_NAMES.isdisjoint(re.split(r"[^a-z0-9]+", names)) and SEARCH_BOXES.isdisjoint(names.split()))
        if tag in ("article", "main"):
            # Names such as "has-sidebar" tell of the layout, unless the article stands in such a block.
            return "comments" if self.depth["comments"] else "beside" if named and self.depth["beside"] else "article"
        if tag in BESIDE or tag == "header" and not self.depth["article"] or named:
            return "beside"
        return "form" if tag == "form" else "paragraph" if tag in PARAGRAPHS else ""

    def start_inline(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """Adverts inside a sentence are left out; tags of the same name are counted to find their end."""
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id")).lower()
        advert = names and not ADVERTS.isdisjoint(re.split(r"[^a-z0-9]+", names))
        if advert or self.open_tags[tag]:
            self.open.append((tag, "unseen" if advert else ""))
            self.open_tags[tag] += 1
            self.depth["unseen"] += bool(advert)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" or tag == "img":
            self.words.append(" ")
        if tag in VOID:
            return
        if tag in INLINE:
            self.start_inline(tag, attrs)
            return
        self.end_line()
        role = self.role(tag, attrs)
        if role == "article":  # an article ends whatever was left open before it
            while self.open and self.depth["beside"] + self.depth["unseen"] + self.depth["form"]:
                self.close_last()
        elif tag in PARAGRAPHS and self.open and self.open[-1][0] == tag:
            self.close_last()
        self.open.append((tag, role))
        self.open_tags[tag] += 1
        if role:
            self.depth[role] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in VOID:
            return
        if tag not in INLINE:
            self.end_line()
        if self.open_tags[tag]:
            while self.close_last() != tag:
                pass

    def close_last(self) -> str:
        tag, role = self.open.pop()
        self.open_tags[tag] -= 1
        if role:
            self.depth[role] -= 1
        return tag

    def handle_data(self, data: str) -> None:
        if not self.depth["unseen"]:
            self.words.append(data)


def page_lines(html: str) -> list[Line]:
    """Lines of a page.  Forms stand beside the article, but one that holds all text of the page is just its frame."""
    parser = PageLines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    if all(line.form for line in parser.lines):
        return parser.lines
    return [line._replace(beside=True) if line.form else line for line in parser.lines]


def common_lines(first: list[str], second: list[str]) -> set[int]:
    """Positions in ``first`` of a longest common subsequence with ``second``.

    One big integer holds a whole column of the alignment table as bits, so
    long pages take few steps.
    """
    places: dict[str, int] = {}
    for i, line in enumerate(first):
        places[line] = places.get(line, 0) | 1 << i
    row, rows = (1 << len(first)) - 1, []
    full = row
    for line in second:
        match = row & places.get(line, 0)
        row = (row + match | row - match) & full
        rows.append(row)
    found, i, j = set(), len(first), len(second)
    while i and j:
        if rows[j - 1] >> i - 1 & 1:
            i -= 1
        else:
            j -= 1
            if not j or rows[j - 1] >> i - 1 & 1:
                i -= 1
                found.add(i)
    return found


def main_text(lines: list[Line], neighbour: list[Line] | None) -> str:
    """Lines of the article, two line feeds apart."""
    shared = common_lines([x.text for x in lines], [x.text for x in neighbour]) if neighbour else set()
    declared = any(x.article for x in lines)
    return "\n\n".join(x.text for i, x in enumerate(lines) if not x.beside and (
        x.article and (x.paragraph or i not in shared) if declared else i not in shared))


class Page(NamedTuple):
    host: str
    page_id: object
    url: str | None
    path: str
    lines: list[Line]
    own: bool = True  # not just read as a neighbour


def are_copies(first: list[Line], second: list[Line]) -> bool:
    """Whether two pages have nearly the same text outside of menus, adverts and the like."""
    texts = [[x.text for x in lines if not x.beside] for lines in (first, second)]
    other = set(texts[1])
    shared = sum(len(text) for text in texts[0] if text in other)
    return shared >= COPY_SHARE * max(sum(map(len, t)) for t in texts)


def _nearest(path: str, before: Page | None, after: Page | None) -> list[Line] | None:
    """Lines of the neighbour whose path shares the longer beginning."""
    likeness = [len(os.path.commonprefix([path, page.path])) if page else -1 for page in (before, after)]
    nearest = before if likeness[0] >= likeness[1] else after
    return nearest.lines if nearest else None


def main_texts(pages: Iterable[Page]) -> Iterator[tuple[object, str | None, str]]:
    """``page_id``, ``url`` and main text of pages that come in order of host and URL."""
    before: Page | None = None
    copies: list[Page] = []  # they wait for the next page with another text
    known: dict[Line, Line] = {}  # copies share their lines in memory
    for page in chain(pages, [None]):
        if page and not page.lines:
            if page.own:
                yield page.page_id, page.url, ""
            continue
        if copies:
            near = page is not None and page.host == copies[0].host
            if not near or not are_copies(copies[0].lines, page.lines):
                for copy in filter(lambda x: x.own, copies):
                    yield copy.page_id, copy.url, main_text(copy.lines, _nearest(copy.path, before, page if near else None))
                before = copies[-1] if near else None
                copies, known = [], {}
        if page:
            copies.append(page._replace(lines=[known.setdefault(x, x) for x in page.lines]))


def _key(host: str, url: str | None, page_id: object) -> tuple:
    """The order in which Spark sorts pages, nulls first."""
    return host, url is not None, url or "", page_id is not None, page_id


def _with_margins(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows dealt to one task per key range, with the rows next to each range as copies that are not ``own``.

    The ranges come from the keys alone.  The driver holds the first and last
    ``MARGIN`` keys of each range.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = T.ArrayType(rows.select(*order).schema)
    schema = T.StructType([T.StructField("first", keys), T.StructField("last", keys)])
    arrow = to_arrow_schema(schema)

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, last = [], []
        for batch in batches:
            if len(first) < MARGIN:
                first += batch.slice(0, MARGIN - len(first)).to_pylist()
            last = (last + batch.slice(max(0, batch.num_rows - MARGIN)).to_pylist())[-MARGIN:]
        if first:
            yield pa.RecordBatch.from_pylist([{"first": first, "last": last}], schema=arrow)

    found = (rows.select(*order).repartitionByRange(tasks, *order).sortWithinPartitions(*order)
             .mapInArrow(ends, schema))
    ranges = sorted(([_key(*k) for k in row["first"]], [_key(*k) for k in row["last"]]) for row in found.collect())
    starts = [first[0] for first, _ in ranges]
    # The keys between which each task reads; a range with few rows does not end the margin of the next.
    lowest, before = [], []
    for first, last in ranges:
        lowest.append(before[0] if before else first[0])
        before = (before + last)[-MARGIN:]
    highest, after = [], []
    for first, last in reversed(ranges):
        highest.insert(0, after[-1] if after else last[-1])
        after = (first + after)[:MARGIN]

    @F.pandas_udf("array<struct<task:int,own:boolean>>")
    def places(host: pd.Series, url: pd.Series, page_id: pd.Series) -> pd.Series:
        found = []
        for values in zip(host, url, page_id):
            key = _key(*[None if pd.isna(value) else value for value in values])
            task = max(0, bisect_right(starts, key) - 1)
            readers = range(bisect_left(highest, key), bisect_right(lowest, key))
            found.append([(task, True), *((reader, False) for reader in readers if reader != task)])
        return pd.Series(found)

    placed = rows.withColumn("_place", F.explode(places(*order)))
    return (placed.select(*rows.columns, F.col("_place.own").alias("own"), F.col("_place.task").alias("_task"))
            .repartitionById(max(1, len(ranges)), "_task").drop("_task"))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page, one row per input row.

    Character references are decoded and white space inside a block becomes
    one space.  Null and empty pages, and pages without an article, give the
    empty text.  Pages without a URL count as one host.

    Pages are split over tasks in order of host and URL, so a large host takes
    many tasks.  A task also reads the ``MARGIN`` pages on either side of its own, so
    that pages at a border meet their neighbours too; only among more copies of
    one page than that does a page at a border miss one.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(host.alias("_host"), F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                        F.col(html_col).alias("html"))
    order = ["_host", "url", "page_id"]
    ordered = _with_margins(rows, order).sortWithinPartitions(*order)
    schema = T.StructType([T.StructField("page_id", pages.schema[id_col].dataType), T.StructField("url", T.StringType()),
                           T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (Page(host.as_py(), page_id.as_py(), url.as_py(), _path(url.as_py()), page_lines(html.as_py() or ""),
                      own.as_py()) for batch in batches for host, page_id, url, html, own in zip(*batch.columns))
        texts = main_texts(pages)
        while rows := [(*row, len(row[2])) for row in islice(texts, ROWS_PER_BATCH)]:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    return ordered.mapInArrow(run, schema)


def _path(url: str | None) -> str:
    try:
        return urlsplit(url or "").path
    except ValueError:
        return url or ""
