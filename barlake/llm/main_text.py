"""Main text of web pages by text-to-tag ratios.

The standard library's parser streams through a page. Text is gathered in
lines, one per block element; elements that never hold the article (scripts,
menus, and anything whose class, id or role names an advert, a notice, a comment
section and the like) are passed over. So are the controls and labels of forms,
and whole forms without an article, top heading or long line, unless they hold
most text of the page. Each line has a ratio of its text to its tags. Ratios are
smoothed with a Gaussian, which lifts short lines between long ones, and a
threshold splits lines into content and the rest; top headings and prose are
content however long the other lines are. The article is the outermost article
or main element, or else the innermost section, that holds all content outside
links; its lines are kept whole, short ones included, but for lists of links
below the threshold.

Defined results: a null page is an empty one; a page without text gives an
empty text; unclosed and stray tags are closed and skipped as browsers do.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.text import read

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
PASSED_OVER = frozenset("head script style noscript template nav footer aside iframe svg canvas button select textarea dialog menu object".split())
LABELS = frozenset("label legend datalist".split())
SECTIONS = frozenset("html body main article section div td form".split())
BLOCKS = SECTIONS | frozenset(
    "address blockquote caption center dd details dl dt fieldset figcaption figure footer h1 h2 h3 h4 h5 h6 header hr li nav ol p pre summary table tbody tfoot thead title tr ul".split()
)
ENDS_PARAGRAPH = BLOCKS - {"td", "caption", "tbody", "thead", "tfoot", "tr"}

# Words in a class, id or role that mark an element as no part of the article.
ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|comments?|replies|disqus|sidebar|side|menu|nav\w*|"
    r"breadcrumbs?|foot(?:er)?|masthead|site-header|topbar|share|sharing|social|related|recommended|newsletter|subscribe|signup|login|popup|modal|"
    r"complementary|contentinfo|search|pagination|pager|skip-link)(?:$|[\s_-])|(?:^|\s)widget(?:$|[\s_-])",
    re.IGNORECASE,
)

# Names that say what else a page has, such as "has-sidebar" around an article.
OF_LAYOUT = re.compile(r"(?:^|(?<=\s))(?:no|has|with|without)-\S*", re.IGNORECASE)

SPREAD = 1.0
LISTED = 0.9
"""Share of a line's text in links from which it counts as a list of links."""

LONG = 100
"""Characters outside links from which a line shows that the form around it holds text to read."""

PROSE = 10
"""Characters a tag, of a line or smoothed, from which a line is content whatever the page's threshold."""


@dataclass
class Line:
    sections: tuple[int, ...]
    text: list[str] = field(default_factory=list)
    tags: int = 0
    linked: int = 0
    heading: bool = False


class Lines(HTMLParser):
    """Collects the lines of a page with their tags and the sections they lie in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.skipped_from: int | None = None
        self.sections: list[int] = []
        self.articles: set[int] = set()
        self.forms: set[int] = set()
        self.around_text: set[int] = set()
        self.seen = self.links = 0
        self.lines = [Line(())]

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Read a malformed declaration as a comment, as browsers do."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ENDS_PARAGRAPH and "p" in self.open and self.open[-1] != "button":
            self.end("p")
        elif tag == "li" and "li" in self.open:
            self.end("li", within=("ul", "ol"))
        if self.skipped_from is None:
            if tag in BLOCKS:
                self.new_line()
            elif tag == "br":
                self.lines[-1].text.append(" ")
            self.lines[-1].tags += 1
            self.lines[-1].heading |= tag == "h1"
        if tag in VOID:
            return
        self.open.append(tag)
        if self.skipped_from is None:
            marks = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
            heads_page = tag == "header" and not self.articles.intersection(self.sections)
            hidden = any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)
            labels = tag in LABELS and self.forms.intersection(self.sections)
            if tag in PASSED_OVER or labels or heads_page or hidden or marks and tag not in ("html", "body", "main", "article") and ASIDE.search(OF_LAYOUT.sub("", marks)):
                self.skipped_from = len(self.open) - 1
            elif tag in SECTIONS:
                self.seen += 1
                self.sections.append(self.seen)
                self.lines[-1].sections = tuple(self.sections)
                if tag in ("article", "main"):
                    self.articles.add(self.seen)
                elif tag == "form":
                    self.forms.add(self.seen)
            elif tag == "a":
                self.links += 1
            if self.skipped_from is None and tag in ("article", "main", "h1"):
                self.around_text.update(self.sections)

    def handle_endtag(self, tag: str) -> None:
        self.end(tag)

    def end(self, tag: str, within: tuple[str, ...] = ()) -> None:
        """Close an open element and all that lie in it; a stray end tag is skipped."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at] == tag:
                break
            if self.open[at] in within:
                return
        else:
            return
        while len(self.open) > at:
            closed = self.open.pop()
            if self.skipped_from is not None:
                if len(self.open) == self.skipped_from:
                    self.skipped_from = None
                    self.new_line()
                continue
            self.lines[-1].tags += 1
            if closed in SECTIONS:
                self.sections.pop()
            elif closed == "a":
                self.links -= 1
            if closed in BLOCKS:
                self.new_line()

    def new_line(self) -> None:
        if self.lines[-1].text:
            self.lines.append(Line(tuple(self.sections)))
        else:
            self.lines[-1].sections = tuple(self.sections)

    def handle_data(self, data: str) -> None:
        if self.skipped_from is None:
            self.lines[-1].text.append(data)
            if self.links:
                self.lines[-1].linked += len(data.strip())


def smoothed(ratios: np.ndarray, spread: float = SPREAD) -> np.ndarray:
    """Gaussian smoothing; weights beyond the ends are left out."""
    reach = int(np.ceil(2 * spread))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / spread) ** 2)
    return np.convolve(ratios, weights)[reach:-reach] / np.convolve(np.ones(len(ratios)), weights)[reach:-reach]


def threshold(ratios: np.ndarray) -> float:
    """The middle between the centres of the low and the high ratios (two-means on a line)."""
    low, high = ratios.min(), ratios.max()
    for _ in range(20):
        upper = ratios > (low + high) / 2
        if upper.all() or not upper.any():
            break
        low, high = ratios[~upper].mean(), ratios[upper].mean()
    return (low + high) / 2


def without_forms(found: list[tuple[str, Line]], parser: Lines) -> list[tuple[str, Line]]:
    """The lines that lie in no form or in one that holds text to read; all lines if the others have most of the text."""
    read = parser.around_text.union(*(line.sections for text, line in found if len(text) - line.linked >= LONG))
    rest = [(text, line) for text, line in found if read.issuperset(parser.forms.intersection(line.sections))]
    return rest if 2 * sum(len(text) for text, _ in rest) > sum(len(text) for text, _ in found) else found


def main_text(html: str) -> str:
    """The main text of one page: blocks in page order, parted by an empty line."""
    parser = Lines()
    parser.feed(html)
    parser.close()
    found = [(" ".join("".join(line.text).split()), line) for line in parser.lines]
    found = [(text, line) for text, line in found if text]
    if not found:
        return ""
    if parser.forms:
        found = without_forms(found, parser)
    lengths = np.array([len(text) for text, _ in found], float)
    own = np.log1p(lengths / np.array([max(line.tags, 1) for _, line in found]))
    ratios = smoothed(own)
    content = ratios >= threshold(ratios)
    listed = np.array([line.linked for _, line in found]) >= LISTED * lengths
    prose = (np.maximum(own, ratios) >= np.log1p(PROSE)) | np.array([line.heading for _, line in found])
    held = (content | prose) & ~listed
    around = set.intersection(*(set(found[at][1].sections) for at in np.flatnonzero(held if held.any() else content)))
    # Inner sections have higher numbers; an article or main element around the content is taken whole.
    article = min(parser.articles & around, default=max(around, default=None))
    kept = [text for (text, line), good in zip(found, content | ~listed, strict=True) if good and (article is None or article in line.sections)]
    return "\n\n".join(kept)


def extracted(html: str) -> Column:
    """The main text of a column of pages."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return extract(F.coalesce(F.col(html), F.lit("")))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = read(spark, folder, "pages").select("page_id", "url", extracted("html").alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
