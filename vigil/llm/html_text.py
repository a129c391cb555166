"""Main text of web pages by host-wide agreement on where it lies.

On each page every container is scored by the text of its paragraphs. Pages of
a host share their templates, so the pages vote on generalised paths of tags and
classes, and each page's text is then taken from the path its host agreed on, or
from what holds the rest of the article around it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.llm.common import in_small_batches, stored
from vigil.llm.urls import host_of

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr img".split())
# Elements whose content is never part of an article.
LEFT_OUT = set("head title nav aside form script style noscript template button select textarea iframe object svg math canvas audio video dialog menu footer".split())
# Names in a class, id or role that mark such content, alone or with words for parts of a page.
LEFT_OUT_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsored promo promotion banner cookie cookies consent notice notices popup modal newsletter subscribe signup "
    "sidebar menu nav navbar navigation breadcrumb breadcrumbs share sharing social comment comments respond disqus related recommended footer masthead pagination "
    "search login complementary contentinfo".split()
)
PAGE_PARTS = set(
    "area articles bar block body bottom box btn button buttons card cards container content desktop footer form global header icons inner item items left letter line link links "
    "list main mobile outer page panel post posts primary right row secondary section site slot stories sub thread top unit widget widgets wrap wrapper x".split()
)
TEXT_BLOCKS = set("p h1 h2 h3 h4 h5 h6 li pre blockquote td th dt dd figcaption".split())
PARTS_OF_LISTS = set("ul ol dl li table thead tbody tfoot tr td th".split())
# Parts of an article whose ids are made from its headings.
NAMED_BY_TEXT = set("h1 h2 h3 h4 h5 h6 p section".split())
_NAME = re.compile(r"[a-z]+")
_LONGEST_PATH = 240
# What closes an open element of the same group.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


def _marks_left_out(name: str) -> bool:
    """Whether a name such as ``share`` or ``related-posts`` marks what is left out; ``related-work`` does not."""
    words = set(_NAME.findall(name))
    return bool(words & LEFT_OUT_NAMES) and words <= LEFT_OUT_NAMES | PAGE_PARTS


@dataclass
class Element:
    tag: str
    parent: Element | None
    path: str
    left_out: bool
    linked: bool
    text: list = field(default_factory=list)  # pieces of text and child elements
    score: float = 0.0


class PageTree(HTMLParser):
    """The elements of a page, tolerant of missing and misplaced end tags."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("", None, "", False, False)
        self.elements = [self.root]
        self.feed(html)
        self.close()

    def _close_open(self, tags: set[str], within: set[str]) -> None:
        """Close the nearest open element of ``tags``, unless one of ``within`` is met first."""
        at = self.open
        while at.parent and at.tag not in tags:
            if at.tag in within:
                return
            at = at.parent
        if at.parent:
            self.open = at.parent

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE and tag not in VOID:
            self._close_open({"p"}, {"article", "main", "section", "div", "td", "li", "body", "table", "button", "blockquote", "aside", "header", "footer"})
        if tag in _CLOSES:
            self._close_open(_CLOSES[tag], {"ul", "ol", "dl", "table", "select"})
        if tag in VOID:
            if tag not in INLINE:
                self.open.text.append(" ")
            return
        above = self.open
        inside_article = "/article" in above.path or "/main" in above.path
        telling = ("class", "role") if inside_article and tag in NAMED_BY_TEXT else ("class", "id", "role")
        names = [n for key, value in attrs if key in telling and value for n in value.lower().split()]
        left_out = (
            above.left_out
            or tag in LEFT_OUT
            or (tag == "header" and not inside_article)
            or (tag not in ("html", "body", "article", "main") and any(map(_marks_left_out, names)))
            or any(key == "hidden" for key, _ in attrs)
        )
        name = tag
        for key, value in attrs:
            if key == "class" and value and value.split():
                name = f"{tag}.{re.sub('[0-9]+', '', value.split()[0])}"
        path = above.path if len(above.path) < _LONGEST_PATH else f"~{crc32(above.path.encode()):08x}"
        element = Element(tag, above, f"{path}/{name}", left_out, above.linked or tag == "a")
        above.text.append(element)
        self.elements.append(element)
        self.open = element

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            at = self.open
            while at.parent and at.tag != tag and at.tag in INLINE:
                at = at.parent
            if at.tag == tag and at.parent:
                self.open = at.parent
        elif tag not in VOID:
            self._close_open({tag}, {"table"} if tag in ("p", "li", "div") else set())

    def handle_data(self, data: str) -> None:
        if not self.open.left_out:
            self.open.text.append(data)

    def score(self) -> dict[str, float]:
        """The best score of each path. A block's text counts for its parent, and half for the one above."""
        for element in self.elements[::-1]:
            own = 0 if element.linked else sum(len(t) for t in element.text if type(t) is str and not t.isspace())
            block = element
            while block.tag in INLINE and block.parent:
                block = block.parent
            if own and block.parent:
                holder = block.parent if block.tag in TEXT_BLOCKS else block
                while holder.tag in PARTS_OF_LISTS and holder.parent:
                    holder = holder.parent
                holder.score += own
                if holder.parent:
                    holder.parent.score += own / 2
            elif own:
                block.score += own
        best: dict[str, float] = {}
        for element in self.elements:
            if element.score:
                best[element.path] = max(best.get(element.path, 0), element.score)
        return best

    def _prose(self) -> dict[int, int]:
        """By element, how much unlinked text the blocks in it have."""
        amount: dict[int, int] = {}
        for element in self.elements[::-1]:
            block = element
            while block.tag in INLINE and block.parent:
                block = block.parent
            if block.tag in TEXT_BLOCKS and not element.linked:
                amount[id(element)] = amount.get(id(element), 0) + sum(len(t) for t in element.text if type(t) is str and not t.isspace())
            if element.parent:
                amount[id(element.parent)] = amount.get(id(element.parent), 0) + amount.get(id(element), 0)
        return amount

    def text_at(self, path: str) -> str:
        """The text of the articles that the elements at ``path`` belong to, blocks apart by one space."""
        chosen = [e for e in self.elements if e.path == path and not e.left_out]
        prose = self._prose() if chosen else {}
        whole = {id(_article_around(e, prose)) for e in chosen}
        found: list[str] = []
        inside: set[int] = set()
        for element in self.elements:
            if element.parent and id(element.parent) in inside:
                inside.add(id(element))  # part of one that was taken
            elif id(element) in whole:
                inside.add(id(element))
                _gather(element, found)
        return " ".join("".join(found).split())


def _article_around(element: Element, prose: dict[int, int]) -> Element:
    """The highest article or main element around ``element``, or else the highest container below the body that adds prose."""
    best, marked, at = element, None, element
    while at.parent and at.tag not in ("body", "html"):
        if at.tag in ("article", "main"):
            marked = at
        if prose.get(id(at), 0) > prose.get(id(best), 0):
            best = at
        at = at.parent
    return marked or best


def _gather(top: Element, found: list[str]) -> None:
    """Append the text below ``top`` in page order, with a space wherever a block begins or ends."""
    waiting: list = [top]
    while waiting:
        item = waiting.pop()
        if type(item) is str:
            found.append(item)
        elif not item.left_out:
            edge = [] if item.tag in INLINE else [" "]
            waiting += [*edge, *reversed(item.text), *edge]


def container_scores(html: str | None) -> dict[str, float]:
    """Paths of a page's containers with their scores, the best one 1."""
    scores = PageTree(html).score() if html else {}
    top = max(scores.values(), default=1)
    return {path: score / top for path, score in scores.items()}


def main_text(html: str | None, path: str | None) -> str:
    """The text at ``path``, or at the page's own best container where ``path`` has none."""
    if not html:
        return ""
    tree = PageTree(html)
    text = tree.text_at(path) if path is not None else ""
    if not text:
        scores = tree.score()
        text = tree.text_at(max(scores, key=lambda p: (scores[p], p))) if scores else ""
    return text


@F.arrow_udf(T.ArrayType(T.StructType().add("path", "string").add("score", "double")))
def _scores(pages: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("path", pa.string()), ("score", pa.float64())]))
    return pa.array([[{"path": p, "score": s} for p, s in container_scores(h.as_py()).items()] for h in pages], kind)


@F.arrow_udf(T.StringType())
def _texts(pages: pa.Array, paths: pa.Array) -> pa.Array:
    return pa.array([main_text(h.as_py(), p.as_py()) for h, p in zip(pages, paths)], pa.string())


def agreed_paths(pages: DataFrame) -> DataFrame:
    """``host`` and ``path``: of each host, the container path with most votes."""
    votes = pages.select(host_of(F.col("url")).alias("host"), F.explode(_scores("html")).alias("vote"))
    counted = votes.groupBy("host", "vote.path").agg(F.sum("vote.score").alias("votes"))
    return counted.groupBy("host").agg(F.max(F.struct("votes", "path")).alias("best")).select("host", "best.path")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text, for every row of ``pages``.

    A null or empty page, and one without any text outside menus and the like,
    has the empty text. Pages without a host vote together.
    """
    agreed = stored(agreed_paths(in_small_batches(pages)), "agreed_paths").withColumnRenamed("host", "of_host")
    rows = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    return rows.join(agreed, F.col("host") == F.col("of_host"), "left").select("page_id", "url", _texts("html", "path").alias("text"))
