"""The article text of web pages, by a style tree of each site.

Pages are parsed into text blocks with the path of elements around them. Blocks whose
elements say that they are menus, adverts, forms or the like go at once. For the rest,
the pages of a host are merged: each path gets an importance from how much its
presentation and its content vary over the site, as entropies between 0 and 1. Paths
that look and read alike on page after page are part of the site's frame, and their
blocks are removed from every page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

#: Elements whose content is never article text.
DROPPED = frozenset("script style template noscript nav aside form button select option textarea iframe object svg annotation canvas audio video head title dialog menu".split())
#: Elements that are dropped outside an article only; inside they hold its title or notes.
FRAME = frozenset(("header", "footer"))
#: Words of class and id names that mark parts other than the article.
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices "
    "notification alert newsletter subscribe subscription signup login sidebar menu menus nav navbar navigation breadcrumb breadcrumbs "
    "pagination pager share sharing social related recommended comment comments reply replies respond disqus popup modal overlay widget "
    "copyright".split()
)
FRAME_NAMES = frozenset("header footer masthead topbar".split())
ALL_NAMES = DROPPED_NAMES | FRAME_NAMES
COMMENT_NAMES = frozenset(("comment", "comments", "reply"))
#: Names with these words tell how a page is laid out (has-sidebar), not what an element is.
STATE_WORDS = frozenset("has no not with without layout free open closed show hide enabled disabled".split())
MAIN = frozenset(("article", "main"))
#: Elements whose names never count: site generators make them from a heading's own words.
TEXT = frozenset("html body h1 h2 h3 h4 h5 h6 p".split())
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that an opening tag closes if they are still open.
CLOSED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Where the search for such an element ends.
SCOPES = frozenset("ul ol dl table article section div main body".split())

#: Below this importance a path belongs to the site's frame ...
LEAST_IMPORTANCE = 0.3
#: ... if at least this many pages of the host show it.
LEAST_PAGES = 10
BROADCAST_PATHS = 100_000
NO_ELEMENT = ("", 0, False, False, False, None, None)


class _Named:
    """An element whose name marks it as no part of the article."""

    __slots__ = ("outer", "depth")

    def __init__(self, outer: _Named | None):
        self.outer, self.depth = outer, outer.depth + 1 if outer else 1


def _is_named(names: str, marks: frozenset) -> bool:
    """Whether a name in ``names`` has a word of ``marks`` and doesn't just tell the layout."""
    if marks.isdisjoint(re.split(r"[^a-z]+", names)):
        return False
    words = (set(re.split(r"[^a-z]+", name)) for name in names.split())
    return any(not marks.isdisjoint(w) and STATE_WORDS.isdisjoint(w) for w in words)


class _Page(HTMLParser):
    """Collects the text of every block in page order, with the named elements around it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # tag, path, dropped, inside an article, inside a block with a class there, innermost
        # named element, the one around the article; a path is a hash of its elements, so deep
        # nesting takes no more memory than its tags
        self.open: list[tuple[str, int, bool, bool, bool, _Named | None, _Named | None]] = []
        self.number = Counter()  # open elements of each tag
        self.found: list[tuple[int, bool, bool, _Named | None, list[tuple[_Named | None, str]]]] = []
        self.text: list[tuple[_Named | None, str]] = []

    def end_block(self) -> None:
        if self.text:
            _, path, _, article, classed, _, around = self.open[-1] if self.open else NO_ELEMENT
            self.found.append((path, article, classed, around, self.text))
        self.text = []

    def layout(self) -> set[_Named | None]:
        """The named elements that hold the article and so are the page's layout.

        There are none if an article stands outside all of them, or if more text does than
        the article has.
        """
        sizes: dict[_Named | None, int] = {}
        free = 0
        for _, article, _, around, text in self.found:
            for named, data in text:
                size = len(data.strip())
                free += size if named is None else 0
                if article and named is around and size:
                    sizes[around] = sizes.get(around, 0) + size
        held: set[_Named | None] = {None}
        if sizes and None not in sizes:
            outer = max(sizes, key=lambda x: (-x.depth, sizes[x]))
            if sizes[outer] > free:
                while outer:
                    held.add(outer)
                    outer = outer.outer
        return held

    def blocks(self) -> list[tuple[int, bool, bool, str]]:
        held = self.layout()
        joined = (
            (path, article, classed, " ".join("".join(data for named, data in text if named in held).split()))
            for path, article, classed, _, text in self.found
        )
        return [block for block in joined if block[-1]]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self.end_block()
            self.close_implied(("p",) if tag not in CLOSED_BY else ("p", *CLOSED_BY[tag]))
        elif tag == "br":
            self.text.append((None, " "))
        if tag in VOID:
            return
        _, path, dropped, article, classed, named, around = self.open[-1] if self.open else NO_ELEMENT
        given = {name: value or "" for name, value in attrs}
        names, role = f"{given.get('class', '')} {given.get('id', '')}".lower(), given.get("role", "").lower()
        main = tag in MAIN or role in MAIN
        dropped = (
            dropped or tag in DROPPED or "hidden" in given or role in DROPPED_ROLES or not article and tag in FRAME
            or "article" in (tag, role) and _is_named(names, COMMENT_NAMES)
        )
        if not main and tag not in TEXT and names != " " and _is_named(names, DROPPED_NAMES if article else ALL_NAMES):
            named = _Named(named)
        if main and not article:
            article, around = True, named
        if tag in BLOCKS:
            classes = sorted(given.get("class", "").split())
            path = xxh3_64_intdigest(".".join([tag, *classes]), seed=path) >> 1
            classed = tag not in MAIN and (classed or bool(classes))
        self.open.append((tag, path, dropped, article, classed, named, around))
        self.number[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing on other than void elements

    def close_implied(self, tags: tuple[str, ...]) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                self.number[self.open.pop(i)[0]] -= 1
                if len(tags) == 1:
                    return
            elif self.open[i][0] in SCOPES:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        if not self.number[tag]:
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                end = len(self.open) if tag in BLOCKS else i + 1
                self.number.subtract(element[0] for element in self.open[i:end])
                del self.open[i:end]
                return
            if tag not in BLOCKS and self.open[i][0] in BLOCKS and self.open[i][0] != "p":
                return

    def handle_data(self, data: str) -> None:
        _, _, dropped, _, _, named, _ = self.open[-1] if self.open else NO_ELEMENT
        if not dropped:
            self.text.append((named, data))


def page_blocks(html: str | None) -> list[tuple[int, bool, bool, str]]:
    """(path, in an article, in a block with a class there, text) of every block that its elements don't rule out.

    Where a page marks an article or its main part, blocks outside it are left out.
    """
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    blocks = page.blocks()
    return [block for block in blocks if block[1]] or blocks


def _host(url: str | None) -> str:
    return re.sub(r"^[a-z][a-z0-9+.-]*://|[/?#].*$", "", (url or "").lower())


def site_frames(pages: DataFrame, least_importance: float = LEAST_IMPORTANCE, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``(host, path)`` of the site-wide frame: blocks of low importance on many pages.

    ``pages`` has ``id``, ``url`` and ``html``. Copies of a page on its host are one page.
    A path counts once a page: its
    presentation is the number of blocks it has there, its content their texts. Paths
    that consist of plain elements inside an article are its body and never frame.
    """

    def described(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for url, html, page in zip(frame["url"], frame["html"], frame["page"]):
                merged: dict[int, list[str]] = {}
                for path, article, classed, text in page_blocks(html):
                    if classed or not article:
                        merged.setdefault(path, []).append(text)
                rows += [(_host(url), path, page, len(texts), "\n".join(texts)) for path, texts in merged.items()]
            yield pd.DataFrame(rows, columns=["host", "path", "page", "blocks", "text"])

    n = F.sum("n")
    values = F.array(F.struct(F.lit("look").alias("of"), F.col("blocks").cast("long").alias("value")), F.struct(F.lit("content").alias("of"), F.col("content").alias("value")))
    both = (
        pages.select("url", "html", F.xxhash64("html").alias("page"))
        .mapInPandas(described, "host string, path long, page long, blocks int, text string")
        .groupBy("host", "path", "page").agg(F.first("blocks").alias("blocks"), F.first(F.xxhash64("text")).alias("content"))
        .select("host", "path", F.inline(values))
        .groupBy("host", "path", "of", "value").agg(F.count("*").alias("n"))
        .groupBy("host", "path", "of")
        # entropy of the values, 1 where every page has its own
        .agg(n.alias("pages"), ((F.log(n) - F.sum(F.col("n") * F.log("n")) / n) / F.nullif(F.log(n), F.lit(0.0))).alias("entropy"))
        .where(F.col("pages") >= least_pages)
        .groupBy("host", "path").agg(F.max("entropy").alias("importance"))
    )
    return both.where(F.col("importance") < least_importance).select("host", "path")


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``(key, url, text, n_chars)`` per row of ``pages``: the article's text.

    White space inside a block becomes one space; blocks are joined by line feeds in page
    order. Null or empty pages, and pages without an article's text, give an empty text.
    A null url belongs to a site without a name. Repeated rows are pages of their own.
    Entropies over a few pages say little, so a site's frame is learned only from blocks that
    at least ``LEAST_PAGES`` different pages of a host have; smaller sites lose what their
    elements give away, and nothing else.
    """
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.col(html).alias("html"))
    frames = site_frames(rows).groupBy("host").agg(F.collect_set("path").alias("frame")).persist()
    if frames.select(F.coalesce(F.sum(F.size("frame")), F.lit(0))).first()[0] <= BROADCAST_PATHS:
        frames = F.broadcast(frames)
    host = F.regexp_replace(F.lower(F.coalesce("url", F.lit(""))), r"^[a-z][a-z0-9+.-]*://|[/?#].*$", "")

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for page, frame in zip(batch["html"], batch["frame"]):
                dull = set() if frame is None else set(frame)
                texts.append("\n".join(text for path, *_, text in page_blocks(page) if path not in dull))
            yield pd.DataFrame({"id": batch["id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    return (
        rows.withColumn("host", host).join(frames, "host", "left").select("id", "url", "html", "frame")
        .mapInPandas(joined, "id long, url string, text string, n_chars long")
        .withColumnRenamed("id", key)
    )
