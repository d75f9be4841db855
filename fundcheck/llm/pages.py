"""The main text of web pages, by rules on their blocks of text.

The first pass decides a block by its place in the page, its length, its share
of link text and its share of stop words.  Short blocks that this leaves open
get the label of the nearest decided blocks in the second pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcheck.llm.batches import text_slices

#: Frequent function words of German, English, Spanish and French.
STOP_WORDS = frozenset("""
aber als am an auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im in ist mit nach
nicht noch oder sich sie sind so über um und von war wenn wie wird zu zum zur
a and are as at be by for from had have he his i is it not of on or that the they this to was we were which with you
al como con de del el en entre era es esta la las lo los más no para pero por que se sin son su sus un una y ya
au aux avec ce cette dans des du elle est et il ils je le les leur mais ne nous on ou où par pas plus pour qu que
qui sa ses son sont sur une vous""".split())

#: Elements without a closing tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose closing tag may be missing; they only separate blocks.
LOOSE = frozenset("dd dt li p tbody td tfoot th thead tr option".split())
#: Elements that belong to the line of text around them.
INLINE = frozenset("""a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span
strike strong sub sup time tt u var wbr""".split())
#: Elements that never hold article text.
OUTSIDE = frozenset("""aside audio button canvas dialog footer head iframe menu nav noscript object script select
style svg template textarea title video""".split())
#: Parts of a class, id or role that name what readers wrote.
READER_PARTS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond)(?:$|[\s_-]|\d)", re.IGNORECASE)
#: Parts that name something other than the article, or what it stands beside: an
#: element with such a name may also be a wrapper of the whole page.
OTHER_PARTS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|dialog|disqus|"
    r"foot|footer|form|gdpr|header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|"
    r"pager|popup|promo\w*|related|replies|respond|search|share|sharing|sidebar|signup|skip|social|sponsor\w*|"
    r"subscribe|tags|toolbar|widget)(?:$|[\s_-]|\d)", re.IGNORECASE)

#: Characters from which a block is long, and from which it is no longer short.
LONG, SHORT = 200, 70
#: Shares of link text and of stop words that decide a block.
MOST_LINKS, MANY_STOPS, SOME_STOPS = 0.5, 0.25, 0.15


@dataclass
class Block:
    text: str
    linked: int
    in_article: bool
    outside: bool
    heading: bool
    named: int  # the innermost element around it whose name speaks against it


@dataclass
class Open:
    """An open element and what it makes of the text in it."""

    tag: str = ""
    outside: bool = False
    in_article: bool = False
    named: int = 0


class Blocks(HTMLParser):
    """Splits a page into blocks of text; a broken page never fails."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[Block] = []
        self.open = [Open()]
        self.places: dict[str, list[int]] = {}  # of open elements, by tag
        self.walls = [0]  # places of those that inline tags don't reach across
        self.parents = [0]  # of elements whose names speak against them
        self.parts: list[str] = []
        self.linked, self.links, self.heading = 0, 0, False

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            top = self.open[-1]
            self.found.append(Block(text, self.linked, top.in_article, top.outside, self.heading, top.named))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        top, inline = self.open[-1], tag in INLINE
        named = {k: v or "" for k, v in attrs}
        names = [] if tag in ("html", "body", "article", "main") else [named.get(k, "") for k in ("class", "id", "role")]
        outside = (tag in OUTSIDE or "hidden" in named or any(map(READER_PARTS.search, names))
                   or re.search(r"display\s*:\s*none", named.get("style", "")) is not None)
        doubtful = not outside and (tag == "form" or tag == "header" and not top.in_article
                                    or any(map(OTHER_PARTS.search, names)))
        if not inline and tag != "br" or (outside or doubtful) and not top.outside:
            self.end_block()
        if tag in VOID:
            return
        if tag == "a":
            self.links += 1
        if tag in LOOSE and not outside and not doubtful:
            return
        if tag[0] == "h" and tag[1:].isdigit():
            self.heading = True
        if doubtful:
            self.parents.append(top.named)
        self.places.setdefault(tag, []).append(len(self.open))
        if not inline:
            self.walls.append(len(self.open))
        self.open.append(Open(tag, top.outside or outside,
                              top.in_article or tag in ("article", "main") or named.get("role") == "main",
                              len(self.parents) - 1 if doubtful else top.named))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        at = self.places[tag][-1] if self.places.get(tag) else 0
        own, above = self.open[at], self.open[max(0, at - 1)]
        if tag not in INLINE and tag not in VOID or (own.outside, own.named) != (above.outside, above.named):
            self.end_block()
        if at and (tag not in INLINE or at > self.walls[-1]):
            while len(self.open) > at:
                self.places[self.open.pop().tag].pop()
            while self.walls[-1] >= at:
                self.walls.pop()
        if tag[0] == "h" and tag[1:].isdigit():
            self.heading = False

    def wrappers(self) -> list[bool]:
        """For each element whose name speaks against it, whether it holds more
        than half of the page's running text and so wraps the article."""
        prose = [0] * len(self.parents)
        for block in self.found:
            if not block.outside and len(block.text) >= SHORT and _stop_share(block) >= SOME_STOPS:
                prose[block.named] += len(block.text)
        for element in range(len(prose) - 1, 0, -1):
            prose[self.parents[element]] += prose[element]
        wraps = [True]
        for element, parent in enumerate(self.parents[1:], 1):
            wraps.append(wraps[parent] and 2 * prose[element] > prose[0])
        return wraps

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if self.links:
            self.linked += len(data.strip())


def _stop_share(block: Block) -> float:
    words = block.text.lower().split()
    return sum(w.strip(".,;:!?()\"'") in STOP_WORDS for w in words) / len(words)


def _decide(block: Block) -> bool | None:
    """Whether a block is main text; None if it is too short to tell."""
    size = len(block.text)
    if block.outside or block.linked > MOST_LINKS * size:
        return False
    stops = _stop_share(block)
    if block.in_article:
        return True if size >= SHORT or stops >= SOME_STOPS else None
    if size < SHORT:
        return None
    if stops >= MANY_STOPS or size >= LONG and stops >= SOME_STOPS:
        return True
    return False if size >= LONG and not stops else None


def main_text(html: str) -> str:
    """The blocks of main text in page order, joined by an empty line.

    If an article or main element holds text, blocks outside such elements are
    no main text.  A short block between two decided ones with different
    labels takes that of the nearer; a tie goes to the block after a heading
    and else to the one before."""
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    blocks, wraps = parser.found, parser.wrappers()
    for block in blocks:
        block.outside |= not wraps[block.named]
    framed = any(b.in_article and not b.outside for b in blocks)
    labels = [False if framed and not b.in_article else _decide(b) for b in blocks]
    # What its place in the page rules out says nothing about its neighbours.
    decided = [i for i, x in enumerate(labels)
               if x is not None and not blocks[i].outside and (blocks[i].in_article or not framed)]
    before, at, chosen = None, 0, []
    for i, block in enumerate(blocks):
        while at < len(decided) and decided[at] <= i:
            before, at = decided[at], at + 1
        label = labels[i]
        if label is None:
            after = decided[at] if at < len(decided) else None
            near = [x for x in (before, after) if x is not None]
            near.sort(key=lambda x: (abs(x - i), (x < i) if block.heading else (x > i)))
            label = labels[near[0]] if near else framed or block.heading
        if label:
            chosen.append(block.text)
    return "\n\n".join(chosen)


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col``, ``text`` and ``n_chars`` of every page; a null
    page is an empty one, and a page without main text has an empty text."""
    types = {f.name: f.dataType.simpleString() for f in pages.schema}

    def batches(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(source, 2):
            texts = [main_text(h or "") for h in part.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], [id_col, url_col, "text", "n_chars"])

    return pages.select(*[F.col(c) for c in (id_col, url_col, html_col)]).mapInArrow(
        batches, f"`{id_col}` {types[id_col]}, `{url_col}` {types[url_col]}, text string, n_chars long")
