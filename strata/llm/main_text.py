"""Main text of web pages by scoring the tree of elements.

Every paragraph earns points for its length and its commas and passes them on to the
elements around it, less the farther out they are. The element with the most points,
discounted by the share of its text that is links, holds the article; siblings that
look like parts of it are kept too. Elements whose class or id reads like a menu or an
advert score low, and what they hold counts for no element around them. They are left
out unless the article lies within them, as on a page of class ``no-sidebar``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Elements whose content is never part of an article.
DROPPED_TAGS = frozenset(
    "head title nav header footer aside form menu dialog button select textarea iframe object svg canvas noscript template".split())

# Words of a class or id that often mark such parts where the element doesn't.
MARKING_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus disclaimer footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices pagination popup "
    "promo promotion related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())

# Elements that start a new block of text; the other ones run within a line.
BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead "
    "title tr ul".split())
PARAGRAPHS = frozenset("p pre li td th dd dt blockquote h1 h2 h3 h4 h5 h6 figcaption caption".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Which open elements a start tag ends, as pages may leave out end tags.
ENDS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "td": {"td", "th"}, "th": {"td", "th"},
        "tr": {"tr", "td", "th"}, "option": {"option"}, "body": {"head"}}
HOLDS = frozenset("ul ol dl table article section div main body".split())

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style)\b[^>]*>.*?(?:</(?P=raw)[^>]*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|<[!?/][^>]*>", re.IGNORECASE | re.DOTALL)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


# What the score of a marked element is multiplied by.
MARKED_WEIGHT = 0.1


class Element:
    """An open or closed element; its number and ``last`` span those inside it.

    ``mark`` is the innermost marked element that it lies in, itself included.
    """

    __slots__ = ("tag", "parent", "number", "last", "dropped", "mark", "weight", "points", "chars", "link_chars")

    def __init__(self, tag: str, parent: Element | None, number: int, attributes: str = "") -> None:
        self.tag, self.parent, self.number, self.last = tag, parent, number, number
        self.dropped = tag in DROPPED_TAGS or (parent is not None and parent.dropped)
        marked = tag not in ("html", "body", "main", "article") and is_marked(attributes)
        self.mark = self if marked else parent and parent.mark
        self.weight = (parent.weight if parent else 1) * (MARKED_WEIGHT if marked else 1)
        self.points, self.chars, self.link_chars = 0.0, 0, 0

    def worth(self) -> float:
        return self.weight * self.points * (1 - self.link_chars / max(self.chars, 1))

    def holds(self, other: Element) -> bool:
        return self.number <= other.number <= self.last

    def outwards(self) -> Iterator[Element]:
        """The element and those around it, up to the first that is marked."""
        up = self
        while up:
            yield up
            up = None if up.mark is up else up.parent


def is_marked(attributes: str) -> bool:
    """Whether a class, id or role has one of the marking words."""
    if not attributes:
        return False
    words = (word for found in MARKS.findall(attributes) for word in re.split(r"[\W_]+", "".join(found).lower()))
    return not MARKING_WORDS.isdisjoint(words)


def parse(html: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """The elements of a page in order, and its blocks of text with their elements.

    Text of dropped elements is left out.
    """
    top = Element("", None, 0)
    elements, blocks, at = [top], [], top
    parts: list[str] = []
    links, linked = 0, 0  # open links, and characters within them in this block
    skipped, depth = "", 0  # a marked element within a line, and how many of its kind are open

    def close_block() -> None:
        nonlocal linked, depth
        if parts:
            if text := " ".join("".join(parts).split()):
                blocks.append((at, text))
                for up in at.outwards():
                    up.chars += len(text)
                    up.link_chars += min(linked, len(text))
            parts.clear()
        linked = depth = 0

    def leave(element: Element) -> None:
        nonlocal at
        while at is not element:
            at.last = len(elements) - 1
            at = at.parent
        at.last = len(elements) - 1
        at = at.parent

    position = 0
    for found in MARKUP.finditer(html):
        if found.start() > position and not at.dropped and not depth:
            text = html[position:found.start()]
            parts.append(unescape(text) if "&" in text else text)
            linked += len(text) if links else 0
        position = found.end()
        if not (tag := found["tag"]):
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if found["end"] else 1
        if tag not in BLOCKS and tag not in DROPPED_TAGS:
            if depth:
                depth += (-1 if found["end"] else 1) * (tag == skipped)
            elif not found["end"] and tag not in EMPTY and is_marked(found["attributes"]):
                skipped, depth = tag, 1
            continue
        close_block()
        if found["end"]:
            up = at
            while up and up.tag != tag:
                up = up.parent
            if up:
                leave(up)
        elif tag not in EMPTY:
            # A block ends an open paragraph, and an item ends the one before it.
            ended, up = ENDS.get(tag, ()), at
            while up and up.tag not in HOLDS:
                if up.tag in ended or up.tag == "p":
                    leave(up)
                    up = at
                else:
                    up = up.parent
            links = 0
            at = Element(tag, at, len(elements), found["attributes"])
            elements.append(at)
    if not at.dropped:
        parts.append(unescape(html[position:]))
    close_block()
    leave(top)
    return elements, blocks


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by single spaces."""
    elements, blocks = parse(html or "")
    if not blocks:
        return ""
    for element, text in blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        inner = element.tag in PARAGRAPHS and element.mark is not element and element.parent
        for distance, up in enumerate((inner or element).outwards()):
            up.points += points / (1, 2, 6, 9, 12)[min(distance, 4)]
    best = max(elements, key=Element.worth)
    for up in best.outwards():  # of two that score alike, one that is tagged as an article wins
        if up.tag == "article" and up.worth() >= best.worth() / 2:
            best = up
            break
    kept = [best]
    if best.tag not in ("article", "main", "body"):
        for other in elements:
            if other.parent is best.parent and other is not best and other.chars and not other.dropped and other.mark is not other:
                density = other.link_chars / other.chars
                part = other.worth() >= max(best.worth() / 5, 3 * other.weight) or other.tag in PARAGRAPHS
                if part and density < 0.25:
                    kept.append(other)
    return " ".join(text for element, text in blocks if any(part.holds(element) for part in kept)
                    and (not element.mark or element.mark.holds(best)))


def main_text_of(html: Column) -> Column:
    """The main text of an HTML column; empty for pages that are null or hold none.

    Depends on the page alone, so repeated rows give equal texts. Pages of any length are read whole.
    """
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return extract(html)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every stored page and its length in characters."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    texts = pages.select("page_id", "url", main_text_of(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
