"""Main text of web pages by host-wide consensus on where the article stands.

Every page scores its own containers; Spark adds up the votes of a host's
pages for each generalised tag-class path, and the pages are read again with
the winning paths of their host. A page that has none of them uses its own
best container.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never article text.
SKIPPED = frozenset("head title script style noscript template nav footer header aside form menu button select textarea "
                    "iframe object svg canvas audio video dialog".split())
#: Elements that stand inside a line of text; all others end it.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter output q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Parts of class, id and role names that mark page furniture.
FURNITURE = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|header|"
    r"login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|pager|popup|promo\w*|related|replies|reply|"
    r"respond|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[^a-z])").search
#: Marked elements with names of discussions: long ones hold comments and are no frame around the article.
DISCUSSION = re.compile(r"comment|disqus|repl(?:y|ies)|respond").search
#: Elements that are article text whatever their names; a heading's id is a link target made of its words.
NEVER_FURNITURE = frozenset("html body article main h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("body article main section div td center".split())
#: Opening one of these ends an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
                           "main menu nav ol p pre section table ul".split())
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
VOTES = "host string, path string, score double"
TEXTS = "page_id long, url string, text string"


@dataclass
class Block:
    """One line of running text with the paths of the containers around it, outermost first."""

    paths: tuple[str, ...]
    text: str
    linked: int


class PageReader(HTMLParser):
    """Collects the text blocks of one page outside of page furniture.

    Elements with furniture names are numbered in page order; those in ``kept``
    are read like any other. ``frames()`` tells which ones should be.
    """

    def __init__(self, kept: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open: list[tuple[str, bool, tuple[str, ...]]] = []  # tag, skipped, container paths
        self._kept = kept
        self._least: list[float] = []  # share of the page's running text from which a marked element is no furniture
        self._held: Counter[int] = Counter()  # running text in each marked element, and under -1 in the page
        self._cores: Counter[int] = Counter()  # elements that articles stand in or start with, counted likewise
        self._marks: list[tuple[int, ...] | None] = []  # marked elements around each open one; None in what is never text
        self._words: list[str] = []
        self._linked = 0

    def _state(self) -> tuple[bool, tuple[str, ...]]:
        return self._open[-1][1:] if self._open else (False, ("",))

    def _end_block(self) -> None:
        text = " ".join("".join(self._words).split())
        if text:
            self.blocks.append(Block(self._state()[1], text, self._linked))
        self._words, self._linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self._end_block()
            if tag in ENDS_PARAGRAPH:
                self._close("p", ("table", "td", "th", "button"))
            elif tag in SIBLINGS:
                for sibling in SIBLINGS[tag]:
                    self._close(sibling, ("table", "ul", "ol", "dl", "select"))
        elif tag == "br":
            self._words.append(" ")
        if tag in VOID:
            return
        skipped, paths = self._state()
        marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower() if attrs else ""
        around = self._marks[-1] if self._marks else ()
        if around is None or tag in SKIPPED or any(k in ("hidden", "aria-hidden") and v != "false" for k, v in attrs):
            skipped, around = True, None
        elif marks and tag not in NEVER_FURNITURE and FURNITURE(marks):
            number = len(self._least)
            # A section with an id only is a link target of the article, like a heading.
            target = tag == "section" and not any(k in ("class", "role") for k, _ in attrs)
            self._least.append(0.9 if DISCUSSION(marks) else 0.0 if target else 0.5)
            skipped, around = skipped or number not in self._kept, (*around, number)
        if tag in CONTAINERS:
            kind = next((v for k, v in attrs if k == "class" and v), "")
            names = sorted({re.sub(r"\d+", "0", n) for n in kind.lower().split()})
            paths = (*paths, f"{paths[-1]}/{'.'.join((tag, *names))}")
        if tag in ("article", "main", "h1") and around is not None:
            self._cores.update((-1, *around))
        self._open.append((tag, skipped, paths))
        self._marks.append(around)

    def _close(self, tag: str, walls: tuple[str, ...] = ()) -> None:
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at][0] == tag:
                del self._open[at:], self._marks[at:]
                return
            if self._open[at][0] in walls:
                return

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._end_block()
        if tag not in VOID:
            self._close(tag, () if tag in ("body", "html", "table") else ("table",) if tag not in INLINE else ("p", "div", "td", "li"))

    def handle_data(self, data):
        around = self._marks[-1] if self._marks else ()
        if around is None:
            return
        size = len(data.strip())
        linked = size if any(tag == "a" for tag, *_ in self._open[-3:]) else 0
        for number in (-1, *around):
            self._held[number] += size - 2 * linked
        if not self._state()[0]:
            self._words.append(data)
            self._linked += linked

    def frames(self) -> frozenset[int]:
        """Marked elements that are no furniture: they hold much of the page's running text, and its article if one is marked up."""
        return frozenset(n for n, least in enumerate(self._least) if self._held[n] > 0 and self._held[n] >= least * self._held[-1]
                         and (not least or self._cores[n] or not self._cores[-1]))


def read_blocks(html: str | None) -> list[Block]:
    """Text blocks of a page in page order; broken markup gives what can be read."""
    reader = read_page(html or "", frozenset())
    if kept := reader.frames():
        reader = read_page(html or "", kept)
    return reader.blocks


def read_page(html: str, kept: frozenset[int]) -> PageReader:
    reader = PageReader(kept)
    reader.feed(html)
    reader.close()
    reader._end_block()
    return reader


def score_containers(blocks: list[Block]) -> dict[str, float]:
    """Characters of running text in each container, less those in links; outer containers lose a tenth per level,
    so that the innermost one with nearly all of the text wins."""
    scores: Counter[str] = Counter()
    for block in blocks:
        weight = float(len(block.text) - 2 * block.linked)
        for path in reversed(block.paths):
            scores[path] += weight
            weight *= 0.9
    return dict(scores)


def best_container(blocks: list[Block]) -> str | None:
    scores = score_containers(blocks)
    return max(scores, key=lambda p: (scores[p], p)) if scores else None


def host_of(url):
    """Host of a URL column without its port; null and odd URLs share the empty host."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))


def vote_on_paths(pages: DataFrame, least_share: float = 0.2) -> DataFrame:
    """host and paths: the container paths that hold at least ``least_share`` of the votes of the host's pages."""

    def vote(batches):
        for batch in batches:
            votes: Counter[tuple[str, str]] = Counter()
            for host, html in zip(batch["host"], batch["html"]):
                blocks = read_blocks(html)
                if path := best_container(blocks):
                    votes[host, path] += 1
            yield pd.DataFrame([(h, p, float(n)) for (h, p), n in votes.items()], columns=["host", "path", "score"])

    votes = pages.select(host_of(F.col("url")).alias("host"), "html").mapInPandas(vote, VOTES)
    totals = votes.groupBy("host", "path").agg(F.sum("score").alias("score"))
    share = F.col("score") / F.sum("score").over(Window.partitionBy("host"))
    return (totals.withColumn("share", share).where(F.col("share") >= least_share)
            .groupBy("host").agg(F.collect_list("path").alias("paths")))


def extract_main_text(pages: DataFrame, least_share: float = 0.2) -> DataFrame:
    """page_id, url and text of every page: the blocks of the article, joined by line feeds.

    Null and empty pages, and pages without running text, give an empty text.
    """
    paths = vote_on_paths(pages, least_share)
    rows = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host")).join(paths, "host", "left")

    def extract(batches):
        for batch in batches:
            texts = [article_text(html, () if paths is None else tuple(paths)) for html, paths in zip(batch["html"], batch["paths"])]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})

    return rows.select("page_id", "url", "html", "paths").mapInPandas(extract, TEXTS)


def article_text(html: str | None, paths: tuple[str, ...]) -> str:
    """Text of the blocks under the page's best-scored path among ``paths``, or under its own best container."""
    blocks = read_blocks(html)
    scores = score_containers(blocks)
    known = [p for p in paths if scores.get(p, 0) > 0]
    chosen = max(known, key=lambda p: (scores[p], p)) if known else best_container(blocks)
    if chosen is not None:
        chosen = widen(chosen, blocks)
    return "\n".join(b.text for b in blocks if chosen in b.paths)


def widen(chosen: str, blocks: list[Block]) -> str:
    """The outermost container around ``chosen`` that adds nothing but headings, leads and closing text.

    An article or main element may add text in containers of its own, others
    only what stands in them directly. A block that is mostly links ends it.
    """
    around = next(b.paths[:b.paths.index(chosen)] for b in blocks if chosen in b.paths)
    for path in reversed(around):
        added = [b for b in blocks if path in b.paths and chosen not in b.paths]
        whole = path.rpartition("/")[2].split(".")[0] in ("article", "main")
        if any(2 * b.linked > len(b.text) or not (whole or b.paths[-1] == path) for b in added):
            break
        chosen = path
    return chosen
