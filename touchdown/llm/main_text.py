"""Main text of web pages by composite text density.

Every element gets its number of characters per tag, lowered where links hold
much of the text.  The element whose children have the largest sum of
densities is the core of the page; the lowest density on its way up to the
body tells which other elements belong to the text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchdown.llm.storage import text_session

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt rtc s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold an article's text.
DROPPED = frozenset("head title script style noscript template iframe object svg math canvas audio video nav footer aside "
                    "button select option textarea input dialog menu".split())
#: Words in class, id or role that mark a part of the page as something else than its article.
MARKS = frozenset("ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
                  "consent cookie cookies disqus footer gdpr login masthead menu menubar modal nav navbar navigation "
                  "newsletter notice notices pagination popup promo promoted promotion related replies reply respond "
                  "share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar "
                  "complementary contentinfo alert alertdialog dialog search".split())
#: Class names that start so only tell how a part is laid out, as in "no-sidebar".
LAYOUT = ("no", "has", "with", "without", "is")
#: Marks of readers' comments, which may well be longer than the article.
REPLIES = frozenset("comment comments disqus replies reply respond".split())
#: A marked part with so many times the text outside all marked parts is no side matter but wraps the article.
WRAPS = 4
#: What hides all that follows until it ends.
HIDING = re.compile(r"<!--|<(script|style)\b", re.IGNORECASE)
#: What a head may hold; any other start tag ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements of running text; the core of a page is what holds them.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption".split())
#: Start tags that end an open paragraph.
ENDS_P = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
                   "h6 header hr main menu nav ol p pre section table ul".split())
#: Start tags that end an open element of the same kind, up to the element that holds them.
ENDS_LIKE = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
             "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
             "option": ({"option"}, {"select"})}
WORDS = re.compile(r"[a-z]+")


class Node:
    """An element: ``parts`` are its texts and child elements in page order.

    ``marked`` parts are dropped unless they turn out to wrap the article; those
    marked as ``replies`` always go.
    """

    __slots__ = ("tag", "parent", "parts", "dropped", "marked", "replies", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Node | None, dropped: bool = False):
        self.tag, self.parent, self.parts, self.dropped = tag, parent, [], dropped
        self.marked = self.replies = False
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


class TreeBuilder(HTMLParser):
    """Builds the tree of a page, closing what authors leave open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)
        self.open = Counter()

    def _close(self, tags: set[str] | frozenset[str], within: set[str] | frozenset[str] = frozenset()) -> None:
        if not any(self.open[t] for t in tags):
            return
        node, left = self.at, []
        while node.parent is not None and node.tag not in within:
            left.append(node.tag)
            if node.tag in tags:
                self.at = node.parent
                self.open.subtract(left)
                return
            node = node.parent

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            self._close({"head"})
            return
        if self.at.tag == "head" and tag not in IN_HEAD:
            self._close({"head"})
        if tag in ENDS_P:
            self._close({"p"}, {"table", "td", "th", "button", "object"})
        if tag in ENDS_LIKE:
            self._close(*ENDS_LIKE[tag])
        node = Node(tag, self.at, tag in DROPPED)
        self._mark(node, attrs)
        self.at.parts.append(node)
        if tag not in VOID:
            self.at = node
            self.open[tag] += 1

    def _mark(self, node: Node, attrs) -> None:
        inside = self.open["article"] or self.open["main"]
        if node.tag == "header":
            node.dropped = not inside
            return
        node.marked = node.tag == "form"
        whole = node.tag in ("article", "main") and not inside
        for name, value in attrs:
            value = (value or "").lower()
            if name == "hidden" or name == "aria-hidden" and value == "true":
                node.dropped = True
            if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
                node.dropped = True
            if name in ("class", "id", "role"):
                names = [WORDS.findall(x) for x in value.split()]
                said = {w for n in names if n and n[0] not in LAYOUT for w in n} & MARKS
                node.replies |= bool(said & REPLIES)
                node.marked |= bool(said & REPLIES if whole else said)

    def handle_endtag(self, tag):
        self._close({tag}, frozenset() if tag not in INLINE else ENDS_P)

    def handle_data(self, data):
        self.at.parts.append(data)


def _drop_marked(root: Node) -> None:
    """Drops the marked parts other than those that wrap the article.

    A wrapper holds an ``article`` or ``main`` that is not marked itself, or nearly all text outside other marked parts.
    """
    order, stack, chars, holds = [], [root], Counter(), set()
    while stack:
        node = stack.pop()
        order.append(node)
        stack += [p for p in node.parts if isinstance(p, Node) and not p.dropped]
    for node in reversed(order):
        chars[node] += sum(len("".join(p.split())) for p in node.parts if isinstance(p, str))
        if node.tag in ("article", "main") and not node.marked:
            holds.add(node)
        if node.parent is not None:
            if not node.marked:
                chars[node.parent] += chars[node]
            if node in holds and not node.replies:
                holds.add(node.parent)
    for node in order:
        if node.marked:
            node.dropped = node.replies or not (node in holds or chars[node] > WRAPS * chars[root])


def _density(chars: int, tags: int, link_chars: int, link_tags: int, linked: float) -> float:
    """Characters per tag, lowered by the share of them in links; ``linked`` is that share in the whole page."""
    if not chars:
        return 0.0
    tags, link_chars, link_tags = max(tags, 1), max(link_chars, 1), max(link_tags, 1)
    plain = math.log(max(chars * tags / (link_chars * link_tags), 1.0))
    return chars / tags * plain / math.log(chars * link_chars / max(chars - link_chars, 1) + linked * chars + math.e)


def _measure(root: Node) -> list[Node]:
    """Counts characters and tags bottom-up, then densities; returns the kept elements in page order.

    Tags that only format text, such as ``b``, are not counted.
    """
    order, stack, own = [], [root], {}
    while stack:
        node = stack.pop()
        order.append(node)
        stack += [p for p in reversed(node.parts) if isinstance(p, Node) and not p.dropped]
    for node in reversed(order):
        own[node] = sum(len("".join(p.split())) for p in node.parts if isinstance(p, str))
        node.chars += own[node]
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, 1
        if node.parent is not None:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + (node.tag == "a" or node.tag not in INLINE)
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    linked = root.link_chars / max(root.chars, 1)
    for node in order:
        node.density = _density(node.chars, node.tags, node.link_chars, node.link_tags, linked)
    for node in order:
        node.total = _density(own[node], 1, 0, 0, linked) + sum(
            p.density for p in node.parts if isinstance(p, Node) and not p.dropped)
    return order


def _article(root: Node) -> list[Node]:
    """The elements that hold the main text, in page order, none within another.

    An ``article`` around the core belongs to the text as a whole, and so do
    its neighbours that are dense enough, within ``main`` if the page has one
    there.  A ``main`` whose core lies in no ``article`` is the text as it is.
    """
    _drop_marked(root)
    order = _measure(root)
    core = max((n for n in order if n.tag not in INLINE and n.tag not in PARAGRAPHS), key=lambda n: n.total)
    way = [core]
    while way[-1].parent is not None:
        way.append(way[-1].parent)
    threshold = min(n.density for n in way)
    core = next((n for n in way if n.tag in ("article", "main")), core)
    top = next((n for n in way if n.tag == "main"), root)
    chosen, stack, way = [], [top], set(way)
    while stack:
        node = stack.pop()
        if node is core or node not in way and node.density >= threshold and node.chars:
            chosen.append(node)
        elif node in way:
            stack += [p for p in reversed(node.parts) if isinstance(p, Node) and not p.dropped]
    return chosen


def _shown(html: str) -> str:
    """The page without comments, scripts and styles; one that never ends hides the rest of the page."""
    kept, at = [], 0
    while start := HIDING.search(html, at):
        kept.append(html[at:start.start()])
        if start[1]:
            end = re.compile(f"</{start[1]}[^>]*>", re.IGNORECASE).search(html, start.end())
        else:
            end = re.compile("-?>").match(html, start.end()) or re.compile("--!?>").search(html, start.end())
        if not end:
            return "".join(kept)
        at = end.end()
    return "".join(kept) + html[at:]


def main_text(html: str | None) -> str:
    """The article of a page: one line per block, white space within a block as one space.

    Null or empty pages, and pages without text, give an empty string.
    """
    if not html:
        return ""
    builder = TreeBuilder()
    builder.feed(_shown(html))
    builder.close()
    blocks, words = [], []

    def end_block():
        line = " ".join("".join(words).split())
        if line:
            blocks.append(line)
        words.clear()

    stack: list = list(reversed(_article(builder.root)))
    while stack:
        part = stack.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            words.append(part)
        elif not part.dropped:
            if part.tag in INLINE:
                words.append(" " if part.tag == "br" else "")
                stack += reversed(part.parts)
            else:
                end_block()
                stack.append(None)
                stack += reversed(part.parts)
    end_block()
    return "\n".join(blocks)


def extract_main_text(pages: DataFrame, html: str = "html", carry: list[str] | None = None) -> DataFrame:
    """Adds ``text`` and its length ``n_chars`` to the columns ``carry`` (by default all but the page itself).

    They take the place of columns of these names.  Every row gives a row,
    repeated ones and those without a key too; an empty table gives an empty result.
    """
    text_session(pages.sparkSession)
    carry = [c for c in pages.columns if c != html] if carry is None else carry
    carry = [c for c in carry if c not in ("text", "n_chars")]

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None).astype(object)

    found = F.pandas_udf(extract, "string")(F.col(html))
    row = F.struct(*[F.col(f"`{c}`") for c in carry]).alias("page")
    return pages.select(row, found.alias("text")).select("page.*", "text", F.length("text").cast("long").alias("n_chars"))
