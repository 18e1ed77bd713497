"""Main text of web pages by the distribution of text over lines.

Markup is stripped into lines, one for each block. Sums of the text outside links
over a sliding window of lines rise where an article begins (the surge) and fall
where it ends (the dive), compared with what is usual around the page's own text.
Every dense stretch of the main section stays, with the headings before it, so
menus in plain blocks drop out. Paragraphs are text however short they are.

Blocks that are never part of an article (menus, adverts, reader comments and the
like) are left out. Forms and names of classes only hint at such blocks: one that
holds the article is kept.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import accumulate, compress

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from stayframe.llm.batches import Rows, map_texts

#: Lines whose text lengths are summed.
WINDOW = 3
#: Share of the usual sum around the page's text from which lines are dense.
DENSE = 0.1
#: Share of a page's text that its articles hold if they are its main section.
MAIN = 0.25
#: Elements that never belong to an article's text.
BESIDE = set(
    "script style noscript template head title svg iframe object textarea select canvas nav header footer aside menu "
    "dialog button fieldset".split()
)
SECTIONS = {"article", "main", "body"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose start ends an open element of these kinds.
LOOSE = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Words that name an advert, and a block that may lie beside the article.
ADVERTS = set("ad ads advert adverts advertisement advertisements advertising sponsor sponsors sponsored promo promos promotion".split())
BESIDE_WORDS = ADVERTS | set(
    "banner sidebar side menu nav navbar navigation breadcrumb breadcrumbs header masthead footer comment comments "
    "commentlist respond replies disqus cookie cookies consent notice notices gdpr popup modal overlay newsletter subscribe "
    "signup login share sharing social related recommended widget widgets toolbar search complementary contentinfo skip "
    "hidden".split()
)
#: Words that may stand beside them in a name. Any other gives it another meaning:
#: "related-posts" lies beside an article, "related-work" may be a part of it.
PLACES = set(
    "area articles bar block body bottom box button buttons container content form global group icons inner item items left "
    "link links list main media outer page panel post posts primary right row secondary section site slot stories top unit "
    "wrap wrapper".split()
)
#: Elements of running text. Inside an article their names tell of adverts only.
WRITING = INLINE | HEADINGS | {"p", "pre", "blockquote", "li", "dt", "dd", "td", "th"}

#: A comment, a declaration, or a tag with its slash, name and attributes. The last
#: group is set if the page ends within the tag.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^"'>]|"[^"<]*"|'[^'<]*'|["'])*+)(?:>|(\Z))""", re.DOTALL
)
#: Tags where no more are closed: each ends where the next one begins.
BROKEN = re.compile(r"<(/?)([a-zA-Z][^\s/<>]*+)([^<>]*+)>?")
#: Elements whose content is text up to their end tag.
RAW_ENDS = {t: re.compile(rf"</{t}\b", re.IGNORECASE) for t in ("script", "style", "textarea", "title", "iframe", "noscript")}
ATTRIBUTE = re.compile(r"""([^\s"'>/=]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|[^\s"'>]+))?""")


@dataclass
class Line:
    """Text of a block, its length outside links, and where it stands: in an
    article or main element, as a heading, surely as part of the article."""

    text: str
    plain: int
    inside: bool
    heading: bool
    sure: bool


@dataclass
class Doubt:
    """A form, or an element named like one beside the article: its lines, and
    whether it holds an article."""

    start: int
    end: int = 0
    article: bool = False


def hints(attributes: str) -> tuple[bool, set[str]]:
    """Whether an element is hidden, and which words for blocks beside the article
    its class names, id and role consist of."""
    hidden, words = False, set()
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        hidden |= name == "hidden" or (name == "aria-hidden" and value == "true")
        if name in ("class", "id", "role"):
            for own in value.split():
                parts = set(re.split(r"[\W\d_]+", own)) - {""}
                if parts <= BESIDE_WORDS | PLACES:
                    words |= parts & BESIDE_WORDS
    return hidden, words


class Lines:
    """Splits a page into lines: texts of blocks in page order, without blocks
    beside the article."""

    def __init__(self, html: str):
        self.lines: list[Line] = []
        self.words: list[str] = []
        self.linked = 0
        self.depth = {"a": 0, "article": 0, "main": 0}
        self.open: list[tuple[str, bool, Doubt | None]] = []
        # Of the open elements: where each kind and the sections are, the blocks, the doubtful ones.
        self.places: dict[str, list[int]] = defaultdict(list)
        self.sections, self.blocks, self.doubtful = [-1], [""], []
        self.doubts: list[Doubt] = []
        self.articles, self.titled = 0, False
        self.beside = at = 0
        markup = MARKUP
        while m := markup.search(html, at):
            if markup is MARKUP and m[4] is not None:
                markup = BROKEN
                continue
            self.text(html[at : m.start()])
            at = m.end()
            if not m[2]:
                continue
            tag = m[2].lower()
            if tag not in INLINE:
                self.end_line()
            if m[1]:
                self.end(tag)
            elif tag not in VOID:
                if tag in RAW_ENDS:
                    close = RAW_ENDS[tag].search(html, at)
                    at = close.start() if close else len(html)
                self.start(tag, m[3])
        self.text(html[at:])
        self.end_line()
        self.leave(0)
        self.drop_beside()

    def text(self, raw: str) -> None:
        if raw and not self.beside:
            self.words.append(raw)
            if self.depth["a"]:
                self.linked += len(raw)

    def end_line(self) -> None:
        if self.words:
            if text := " ".join(unescape("".join(self.words)).split()):
                block = self.blocks[-1]
                plain, article = max(len(text) - self.linked, 0), self.depth["article"] > 0
                signs = article + (block == "p") + (2 * plain >= len(text))
                self.lines.append(Line(text, plain, article or self.depth["main"] > 0, block in HEADINGS, signs >= 2))
            self.words, self.linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in LOOSE and self.open and self.open[-1][0] in LOOSE[tag]:
            self.leave(len(self.open) - 1)
        inside = self.depth["article"] or self.depth["main"]
        beside, doubt = tag in BESIDE and not (tag == "header" and inside), None
        hidden, words = hints(attributes) if attributes else (False, set())
        named = bool(words & ADVERTS if inside and tag in WRITING else words)
        if tag in ("article", "main") and not self.beside:
            # Reader comments are often articles too, named as what they are.
            if not named or not self.articles:
                self.trust_around()
            self.articles += 1
        elif not beside and tag not in SECTIONS:
            beside = hidden or named and tag in INLINE
            if not beside and not self.beside and (named or tag == "form"):
                doubt = Doubt(len(self.lines))
                self.doubts.append(doubt)
        if tag == "h1" and inside and not self.beside and not self.titled:
            self.trust_around()
            self.titled = True
        self.places[tag].append(len(self.open))
        if tag in SECTIONS:
            self.sections.append(len(self.open))
        if tag not in INLINE:
            self.blocks.append(tag)
        if doubt:
            self.doubtful.append(doubt)
        self.open.append((tag, beside, doubt))
        self.beside += beside
        if tag in self.depth:
            self.depth[tag] += 1

    def trust_around(self) -> None:
        """What is open holds the article or its title."""
        for around in reversed(self.doubtful):
            if around.article:
                break
            around.article = True

    def leave(self, depth: int) -> None:
        """Ends the open element at a depth and all within it."""
        for tag, beside, doubt in reversed(self.open[depth:]):
            self.beside -= beside
            self.places[tag].pop()
            if tag in SECTIONS:
                self.sections.pop()
            if tag not in INLINE:
                self.blocks.pop()
            if doubt:
                doubt.end = len(self.lines)
                self.doubtful.pop()
            if tag in self.depth:
                self.depth[tag] -= 1
        del self.open[depth:]

    def drop_beside(self) -> None:
        """Removes the lines of doubtful elements, except those that hold an
        article or, on a page without any, most of the text."""
        sizes = [0, *accumulate(len(line.text) for line in self.lines)]
        kept = np.ones(len(self.lines), bool)
        for d in self.doubts:
            most = not self.articles and 2 * (sizes[d.end] - sizes[d.start]) > sizes[-1]
            if not d.article and not most:
                kept[d.start : d.end] = False
        self.lines = list(compress(self.lines, kept))

    def end(self, tag: str) -> None:
        if (places := self.places.get(tag)) and (tag in SECTIONS or places[-1] > self.sections[-1]):
            self.leave(places[-1])


def dense(lines: list[Line]) -> np.ndarray:
    """Which lines belong to a dense stretch or its headings."""
    lengths = np.array([line.plain for line in lines], float)
    sums = np.convolve(lengths, np.ones(WINDOW))[WINDOW // 2 :][: len(lengths)]
    least = DENSE * (sums @ lengths) / max(lengths.sum(), 1)
    steps = np.diff(np.concatenate([[0], sums >= least, [0]]))
    kept = np.array([line.sure for line in lines])
    # Windows reach beyond a stretch: it begins and ends with a line of some length.
    own = kept | (lengths >= least / WINDOW)
    for surge, dive in zip(np.flatnonzero(steps > 0), np.flatnonzero(steps < 0), strict=True):
        if len(at := np.flatnonzero(own[surge:dive])):
            kept[surge + at[0] : surge + at[-1] + 1] = True
    for i in range(len(lines) - 1, -1, -1):
        if lines[i].heading and not kept[i]:
            kept[i] = kept[i + 1 : i + 1 + WINDOW].any()
    return kept


def main_text(html: str) -> str:
    """The article's blocks in page order, joined by one space."""
    lines = Lines(html).lines
    inside = [line for line in lines if line.inside]
    if inside and sum(line.plain for line in inside) >= MAIN * sum(line.plain for line in lines):
        lines = inside
    return " ".join(line.text for line in compress(lines, dense(lines))) if lines else ""


def extract_main_text(
    pages: DataFrame, id_column: str = "page_id", html_column: str = "html", others: tuple[str, ...] = ("url",)
) -> DataFrame:
    """``id_column``, ``others``, ``text`` and its length ``n_chars`` for every
    page. A null or empty page has an empty text; repeated rows give repeated
    rows."""
    named = [id_column, *others]

    def work(chunks: Iterator[Rows]) -> Iterator[Rows]:
        for rows in chunks:
            texts = [main_text(row[-1]) for row in rows]
            yield [(*row[:-1], text, len(text)) for row, text in zip(rows, texts, strict=True)]

    kinds = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in named)
    return map_texts(pages, [*named, html_column], work, f"{kinds}, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracts the main text of all crawled pages."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
