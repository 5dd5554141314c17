"""Main text of web pages by two passes over their blocks.

The first pass decides blocks that are clear by themselves: boilerplate elements, blocks that
are mostly links, and long blocks with a share of stop words as running text has.  If the long
blocks of a page have hardly any together, its language isn't listed, and all of them pass.  The second
lets the others, mostly short ones, take the label of the nearest decided neighbour.  Where a
page marks its article, only blocks in it can be text.  An article inside a boilerplate element,
such as a wrapper named after its sidebar or a list of comments, counts if the page has no other
article and less text outside.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resync.llm.arrow_text import bounded

SHORT_CHARS = 70
MIN_STOP_SHARE = 0.1
MAX_LINK_SHARE = 0.5

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i in is it its not of on or she that
the their they this to was we were which with you
au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous par
pas plus pour que qui sa se ses son sont sur un une vous
aber als am auf aus bei das dem den der die durch ein eine einen einer er es für hat ich ihr im ist
mit nach nicht noch oder sich sie sind so und von vor war werden wie wir wird zu zum zur
al como con del el ella ellos era fue ha hay la las lo los más me mi muy no nos o para pero por
porque ser si sin sobre su sus también te tiene un una y ya yo
""".split())

#: Elements that never hold article text.
BOILERPLATE_TAGS = frozenset("""
nav footer aside form button select textarea noscript template iframe svg canvas object audio video
dialog menu script style head title
""".split())

#: Words in class, id or role attributes that mark boilerplate elements.
BOILERPLATE_WORDS = frozenset("""
ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
consent contentinfo cookie cookies disqus footer login menu modal nav navbar navigation newsletter
notice notices pager pagination popup promo promotion recommended related replies reply search share
sharing sidebar signup social sponsor sponsored subscribe widget
""".split())

BLOCK_TAGS = frozenset("""
address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td
tfoot th thead tr ul
""".split())

VOID_TAGS = frozenset("area base col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))

#: A comment, a declaration, or a tag with its name and attributes.  Every alternative either
#: ends within the next few tags or takes the rest of the page, so scanning stays linear.
MARKUP = re.compile(r"""
    <!--(?:.*?-->|.*+)
  | <[!?][^>]*+>
  | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/<>]*+)
     (?P<attributes>(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^<>])*+)>
""", re.VERBOSE | re.DOTALL)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.IGNORECASE)
#: Names that tell how a page is laid out, not what an element holds.
LAYOUT = re.compile(r"""(?<![a-z])(?:has|no|with|without)[-_][^\s"']*""")
#: Their content is not markup and runs to their end tag.
RAW_TAGS = {tag: re.compile(f"</{tag}", re.IGNORECASE) for tag in ("script", "style", "textarea", "title")}


@dataclass
class Block:
    """A run of text between block-level tags."""

    article: int                  # which article element it is in; 0: none; below 0: one in boilerplate
    boilerplate: bool
    heading: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0               # characters inside links
    text: str = ""
    words: int = 0                # counted in long blocks only, as are stop words
    stops: int = 0
    good: bool | None = None
    judged: bool = False          # decided by its own text

    def count(self) -> None:
        """Reject blocks that can't be text, and count the words of long ones."""
        if self.boilerplate or self.linked > MAX_LINK_SHARE * len(self.text) and not self.heading:
            self.good = False
        elif len(self.text) >= SHORT_CHARS:
            words = re.findall(r"[^\W\d_]+", self.text.lower())
            self.words, self.stops = len(words), sum(map(STOP_WORDS.__contains__, words))


def decide(blocks: list[Block]) -> None:
    """Pass one: mark the blocks that are clear by themselves as text or not."""
    for block in blocks:
        block.count()
    unlisted = sum(b.stops for b in blocks) < MIN_STOP_SHARE * sum(b.words for b in blocks)
    for block in blocks:
        if block.good is None and len(block.text) >= SHORT_CHARS:
            if block.words and unlisted or block.stops and block.stops >= MIN_STOP_SHARE * block.words:
                block.good = block.judged = True
            elif not block.article:
                block.good, block.judged = False, True


class Outline:
    """Follows the open elements of a page and collects its blocks in order.

    Only elements that matter here are kept open: blocks, links, and boilerplate.
    """

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, article, boilerplate
        self.names: Counter[str] = Counter()
        self.articles = 0
        self.current: Block | None = None

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.current = None
            self.end_implied("li" if tag == "li" else "p")
        elif tag == "br":
            self.text(" ")
            return
        elif tag == "a":
            self.end(tag)
        _, article, outer = self.open[-1]
        marks = set(re.split("[^a-z]+", LAYOUT.sub("", " ".join(MARKS.findall(attributes)).lower()))) if attributes else set()
        own = tag not in ("html", "body") and (
            tag in BOILERPLATE_TAGS or not marks.isdisjoint(BOILERPLATE_WORDS)
            or not article and (tag == "header" or "header" in marks))
        boilerplate = outer or own
        if tag in ("article", "main") and not own and (outer or not article):
            self.articles += 1
            article = -self.articles if outer else self.articles
            boilerplate = False
        if tag not in VOID_TAGS and (tag in BLOCK_TAGS or tag == "a" or boilerplate != outer):
            self.open.append((tag, article, boilerplate))
            self.names[tag] += 1

    def end_implied(self, tag: str) -> None:
        """A new block ends an open paragraph; a new list item ends the one before."""
        depth = len(self.open) - 1
        while depth and self.open[depth][0] not in BLOCK_TAGS:
            depth -= 1
        if self.open[depth][0] == tag:
            self.close(depth)

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.current = None
        if self.names[tag]:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][0] == tag:
                    self.close(depth)
                    return
                if tag not in BLOCK_TAGS and self.open[depth][0] in BLOCK_TAGS:
                    return

    def close(self, depth: int) -> None:
        self.names.subtract(tag for tag, _, _ in self.open[depth:])
        del self.open[depth:]

    def text(self, data: str) -> None:
        tag, article, boilerplate = self.open[-1]
        if self.current is None or self.current.boilerplate != boilerplate:
            heading = any(name in HEADINGS for name, _, _ in self.open[-3:])
            self.current = Block(article, boilerplate, heading)
            self.blocks.append(self.current)
        self.current.parts.append(data)
        if self.names["a"]:
            self.current.linked += len(data)


def page_blocks(html: str) -> list[Block]:
    """All blocks of a page in order; character references are decoded."""
    outline, at = Outline(), 0
    while found := MARKUP.search(html, at):
        if found.start() > at:
            outline.text(unescape(html[at:found.start()]))
        at, tag = found.end(), (found["tag"] or "").lower()
        if found["end"]:
            outline.end(tag)
        elif tag in RAW_TAGS:
            close = RAW_TAGS[tag].search(html, at)
            at = close.start() if close else len(html)
        elif tag:
            outline.start(tag, found["attributes"])
    if at < len(html):
        outline.text(unescape(html[at:]))
    return outline.blocks


def inherit(blocks: list[Block]) -> None:
    """Pass two: undecided blocks take the label of a decided neighbour.

    A heading goes with the next decided block, as it belongs to what is below it.  Other blocks
    take the label of the nearest one that was judged by its own text: menus and footers say
    nothing about the paragraph next to them.  Blocks of an article look within it only.  If both
    sides are as near, or there is no neighbour, a block of an article is text and another is not.
    """
    near: list[list[tuple[int, bool]]] = [[] for _ in blocks]
    below: list[bool | None] = [None] * len(blocks)
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last: dict[int, int] = {}
        decided: dict[int, bool] = {}
        for i in order:
            block = blocks[i]
            if block.good is not None:
                decided[block.article] = block.good
                if block.judged:
                    last[block.article] = i
                continue
            below[i] = decided.get(block.article)  # the second turn comes from below
            if block.article in last:
                j = last[block.article]
                near[i].append((abs(i - j), bool(blocks[j].good)))
    for block, found, next_good in zip(blocks, near, below):
        if block.good is None:
            closest = {good for distance, good in found if distance == min(found)[0]}
            if block.heading and next_good is not None:
                closest = {next_good}
            block.good = closest.pop() if len(closest) == 1 else bool(block.article)


def main_text(html: str) -> str:
    """The page's main text, one line per block; empty if it has none."""
    blocks = []
    for block in page_blocks(html):
        block.text = " ".join("".join(block.parts).split())
        if block.text:
            blocks.append(block)
    decide(blocks)
    inherit(blocks)
    good = [b for b in blocks if b.good]
    inside = [b for b in good if b.article > 0]
    outside = inside or [b for b in good if not b.article]
    if not any(len(b.text) >= SHORT_CHARS for b in inside) and (
            sum(len(b.text) for b in good if b.article < 0) > sum(len(b.text) for b in outside)):
        good = [b for b in good if b.article]
    else:
        good = outside
    return "\n".join(b.text for b in good)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the html column replaced by the main text.

    Null, empty and text-free pages give an empty text.  Repeated rows give the same text; all
    other columns stay, but for one that is already called ``text_col``.
    """
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in (html_col, text_col)]
    slim = pages.select(*kept, F.col(html_col).alias(text_col))

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text_col):
            texts = [main_text(html or "") for html in batch.column(text_col).to_pylist()]
            yield batch.set_column(batch.num_columns - 1, text_col, pa.array(texts, pa.string()))

    return slim.mapInArrow(extract, slim.schema)
