"""Main text of web pages, found by scoring the element tree.

Every text block passes points for its length and commas to the elements that
hold it, less the further up they are. Points count less where much of the text
is links. The element with the most points is kept, or the ``article`` or
``main`` around it, together with those of its siblings that score well too.
Navigation, headers, footers, sidebars, notices, adverts, forms, scripts, styles
and reader comments never count and are left out wherever they stand. What still
counts is an article inside a form or a menu, as some pages are one form and others
forget to end a menu, and the headings in an article's own header.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.arrow_text import steps

#: A comment, an element whose content is no text, a tag, or a declaration.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|iframe|textarea|svg|math|select|object|canvas|audio|video)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+|[^>]*+)>"""
    r"|<[!?/][^>]*+>|<[a-z/!?][^<>]*\Z", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li pre dt dd figcaption caption td th summary address".split())
CONTAINERS = frozenset(
    "html body main article section div blockquote ul ol dl table thead tbody tfoot tr figure details center hgroup".split())
BLOCKS = PARAGRAPHS | CONTAINERS
#: Elements that a new one of the key ends, unless an element of the second set stands between.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
UNWANTED_ELEMENTS = frozenset("nav header footer aside form button menu dialog label fieldset".split())
#: Words in class, id or role that mark what is not part of an article.
UNWANTED_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs header masthead footer sidebar aside widget complementary contentinfo search notice cookie "
    "cookies consent gdpr alert popup modal overlay newsletter subscribe signup login form comment comments disqus reply "
    "replies share sharing social related recommended pagination pager".split())
#: Words that make a class tell of a state or a list found, as in has-sidebar, and not of what the element is.
STATE_WORDS = frozenset("has no with without is open closed enabled disabled results".split())
WORD = re.compile(r"[a-z]+")
SENTENCE_ENDS = frozenset(".!?\u2026\u3002")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: A form or menu without an article is a text if it has this many more characters outside links than in them.
LEAST_IN_FORM = 80
#: How far an element is left out: not, as a form or menu, as an article's header, or with all it holds.
INSIDE, IN_FORM, IN_TITLE, OUTSIDE = range(4)
#: Elements that count again inside one that is left out.
REOPENED = {IN_FORM: frozenset(("article", "main")), IN_TITLE: HEADINGS}


def _unwanted(tag: str, attributes: str) -> bool:
    if tag in UNWANTED_ELEMENTS:
        return True
    if tag in ("html", "body", "article", "main") and "comment" not in attributes:
        return False
    names = (WORD.findall(name) for m in ATTRIBUTE.findall(attributes) for name in "".join(m[1:]).lower().split())
    return any(not UNWANTED_WORDS.isdisjoint(words) and STATE_WORDS.isdisjoint(words) for words in names)


class _Tree:
    """Elements of a page by number: the parent of each, and the text blocks in page order."""

    def __init__(self, html: str, forms: bool = False):
        self.forms = forms  # whether the text of forms and menus counts
        self.tags, self.parents = ["html"], [-1]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters of it in links
        self.stack = [(0, "html", INSIDE, False)]  # element, tag, how far it is left out, link
        self.pieces: list[str] = []
        self.linked = 0
        at = 0
        for m in MARKUP.finditer(html):
            if m.start() > at:
                self._text(html[at:m.start()])
            at = m.end()
            if m[3]:
                (self._end if m[2] else self._start)(m[3].lower(), m[4])
        if at < len(html):
            self._text(html[at:])
        self._flush()

    def _text(self, text: str) -> None:
        _, _, left_out, link = self.stack[-1]
        if not left_out:
            text = unescape(text) if "&" in text else text
            self.pieces.append(text)
            self.linked += len(text) if link else 0

    def _flush(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.blocks.append((self.stack[-1][0], text, self.linked))
            self.pieces, self.linked = [], 0

    def _close(self, tags: set[str], barriers: frozenset[str] | set[str]) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][1] in tags:
                if any(s[1] in BLOCKS or s[2] for s in self.stack[i:]):
                    self._flush()
                del self.stack[i:]
                return
            if self.stack[i][1] in barriers:
                return

    def _start(self, tag: str, attributes: str) -> None:
        if tag in VOID:
            if tag in ("br", "hr"):
                self.pieces.append(" ")
            return
        if tag in ("html", "body"):
            return
        left_out = self._left_out(tag, attributes)
        if tag in BLOCKS or left_out:
            self._close({"p"}, BLOCKS - {"p"})
            self._flush()
        if tag in ENDED_BY:
            self._close(*ENDED_BY[tag])
        element, _, outside, link = self.stack[-1]
        if tag in REOPENED.get(outside, ()):
            outside = INSIDE
        if tag in BLOCKS:
            self.tags.append(tag)
            self.parents.append(element)
            element = len(self.tags) - 1
        self.stack.append((element, tag, max(outside, left_out), link or tag == "a"))

    def _left_out(self, tag: str, attributes: str) -> int:
        if tag in ("form", "nav"):
            return INSIDE if self.forms else IN_FORM
        if tag == "header" and any(s[1] in ("article", "main") for s in self.stack):
            return IN_TITLE
        return OUTSIDE if _unwanted(tag, attributes) else INSIDE

    def _end(self, tag: str, _: str) -> None:
        self._close({tag}, frozenset() if tag in BLOCKS or tag in UNWANTED_ELEMENTS else BLOCKS)


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one a line. Null and pages without text give ''."""
    if not html:
        return ""
    tree = _Tree(html)
    if tree.blocks:
        return _best_text(tree)
    tree = _Tree(html, forms=True)
    unlinked = sum(len(text) - 2 * linked for _, text, linked in tree.blocks)
    return _best_text(tree) if unlinked >= LEAST_IN_FORM else ""


def _best_text(tree: _Tree) -> str:
    n = len(tree.tags)
    points, length, linked = [0.0] * n, [0] * n, [0] * n
    for element, text, in_links in tree.blocks:
        worth = 1 + text.count(",") + min(len(text) / 100, 3)
        share = 0 if tree.tags[element] in PARAGRAPHS else 1
        while element >= 0:
            length[element] += len(text)
            linked[element] += in_links
            points[element] += worth / share if share else 0
            share += 1
            element = tree.parents[element]
    scores = [p * (1 - min(1.0, b / a)) if a else 0.0 for p, a, b in zip(points, length, linked)]
    best = max(range(n), key=lambda i: (scores[i], -i))
    around = best
    while around > 0:
        if tree.tags[around] in ("article", "main"):
            best = around
        around = tree.parents[around]
    ends = {element: text[-1] for element, text, _ in tree.blocks}
    kept = {best} | {i for i in range(1, n) if best and tree.parents[i] == tree.parents[best] and length[i]
                     and (scores[i] >= max(10, 0.2 * scores[best])
                          or tree.tags[i] in PARAGRAPHS and length[i] > 80 and linked[i] < 0.25 * length[i]
                          or not linked[i] and (tree.tags[i] in HEADINGS and i < best or tree.tags[i] == "p" and ends.get(i, "") in SENTENCE_ENDS))}
    for i in range(1, n):  # parents come before their children
        if tree.parents[i] in kept:
            kept.add(i)
    return "\n".join(text for element, text, _ in tree.blocks if element in kept)


def extract_main_text(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """(key, url, text, n_chars) for each page; ``n_chars`` counts code points."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "html"):
            texts = [main_text(h) for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["key", "url", "text", "n_chars"])

    rows = pages.select(F.col(key).alias("key"), F.col("url"), F.col(html).alias("html"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(extract, f"key {kind}, url string, text string, n_chars long").withColumnRenamed("key", key)
