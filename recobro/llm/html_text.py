"""Extract the main text of web pages.

The page is read once as a stream of parser events and cut into lines, one for each
block of text.  Each line has a text-to-tag ratio; smoothed with a Gaussian and cut at
a threshold, the ratios show where the content clusters.  The smallest page element
that holds the clustered lines is the content region, and all of its lines are kept,
short ones too, except those in elements that are navigation, notices, adverts,
forms or reader comments by their tag, role or class.  Layout elements can have such
names as well, so one that holds the article or most of the clustered text is read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Elements whose text is never shown.
SKIPPED_TAGS = frozenset(
    "script style noscript template head title button select textarea iframe object svg canvas audio video datalist".split()
)
#: Elements that are not the article, however much text they have.
SIDE_TAGS = frozenset("nav footer aside menu".split())
#: Elements that interrupt a line of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody "
    "td tfoot th thead title tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What the HTML standard lets an opening tag close without an end tag: opened tag, closed tags.
IMPLIED_ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
#: Words that name something other than the article in a class, id or role.
BOILERPLATE = re.compile(
    r"ads?|advert[a-z]*|adsense|banner|sponsor[a-z]*|promo[a-z]*|nav[a-z]*|menu[a-z]*|breadcrumbs?|sidebar|side|footer|"
    r"masthead|header|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|newsletter|subscribe|subscription|signup|"
    r"login|search|share|sharing|social|related|recommended|comments?|commentlist|disqus|respond|replies|widget|"
    r"toolbar|pagination|pager|copyright|legal|disclaimer|skip|contentinfo|complementary|dialog|alertdialog|form"
)
#: Words that say where such a part stands or how it is built: "site-header", "cookie-bar".
PLACES = frozenset(
    "site global main top bottom left right primary secondary mobile desktop sticky fixed floating list item items box "
    "block area inner outer wrap wrapper container bar link links button buttons icon icons posts articles stories news "
    "message policy unit slot group".split()
)
#: What a part can belong to: "post-comments" are comments, but a "post-header" has the headline.
ARTICLE_WORDS = frozenset("post entry article page blog story section".split())
#: Parts that are often longer than a short article.
LONG_PARTS = re.compile(r"comment|disqus|respond|replies|cookie|consent|gdpr|related|recommended")
WHITE_SPACE = re.compile(r"\s+")
SMOOTHING = 1.0


@lru_cache(maxsize=10_000)
def _boilerplate_name(names: str) -> str:
    """The first of some class names that as a whole names something other than the article, or nothing."""
    for name in names.lower().split():
        words = set(re.split("[-_]+", name))
        named = {x for x in words if BOILERPLATE.fullmatch(x)}
        about = PLACES if "header" in named else PLACES | ARTICLE_WORDS
        if named and all(x in about or not x or x.isdigit() for x in words - named):
            return name
    return ""


@dataclass(slots=True)
class _Element:
    """An element of the page with what it inherits from those around it; element 0 is the page."""

    tag: str = ""
    parent: int = 0
    #: Why its text is left out (a tag or class name), and whether no element around it says the same.
    name: str = ""
    is_outermost: bool = False
    #: Whether it stands in (or is) an element that is left out, never shown, beside the article, or often long.
    left_out: bool = False
    unseen: bool = False
    beside: bool = False
    long_part: bool = False
    #: The outermost article or main element around it.
    article: int = 0
    #: Place among the open elements of the paragraph that the next block ends.
    paragraph: int = -1


class _Lines(HTMLParser):
    """Collects lines of text with the elements that they stand in and the tags around them.

    Text in elements that are not the article is left out, except in those numbered in ``kept``.
    Elements are numbered in page order, so those inside an element directly follow it.  No
    step looks at all open elements, as pages with unclosed tags can nest very deeply.
    """

    def __init__(self, kept: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.kept = kept
        self.elements = [_Element()]
        self.open = [0]
        self.n_open: Counter[str] = Counter()  # open elements by tag, and by "." and name
        self.lines: list[tuple[str, int, int]] = []  # text, element, tags
        self.parts: list[str] = []
        self.n_tags = 0
        # The same with the text that is left out, but only its length.
        self.all_lines: list[tuple[int, int, int]] = []
        self.other_parts: list[str] = []
        self.other_element = 0
        self.n_all_tags = 0

    def end_line(self) -> None:
        text = WHITE_SPACE.sub(" ", "".join(self.parts)).strip()
        other = WHITE_SPACE.sub(" ", "".join(self.other_parts)).strip()
        self.parts, self.other_parts = [], []
        if text:
            self.lines.append((text, self.open[-1], self.n_tags))
            self.all_lines.append((len(text), self.open[-1], self.n_all_tags))
            self.n_tags = 0
        if other:
            self.all_lines.append((len(other), self.other_element, self.n_all_tags))
        if text or other:
            self.n_all_tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        self.n_tags += 1
        self.n_all_tags += 1
        if tag in VOID_TAGS:
            return
        if tag in BLOCK_TAGS and self.elements[self.open[-1]].paragraph > 0:
            self._close(self.elements[self.open[-1]].paragraph)
        while self.elements[self.open[-1]].tag in IMPLIED_ENDS.get(tag, ()):
            self._close(len(self.open) - 1)
        number, around = len(self.elements), self.elements[self.open[-1]]
        name = "" if number in self.kept else self._boilerplate(tag, attrs, bool(around.article))
        paragraph = len(self.open) if tag == "p" else -1 if tag in BLOCK_TAGS else around.paragraph
        self.elements.append(
            _Element(
                tag,
                self.open[-1],
                name,
                bool(name) and not self.n_open[f".{name}"],
                around.left_out or bool(name),
                around.unseen or tag in SKIPPED_TAGS,
                around.beside or name in SIDE_TAGS,
                around.long_part or bool(name and LONG_PARTS.search(name)),
                around.article or (number if tag in ("article", "main") else 0),
                paragraph,
            )
        )
        self.open.append(number)
        self.n_open.update((tag, f".{name}"))

    def _close(self, depth: int) -> None:
        """End the open element at this place and all inside it."""
        for number in self.open[depth:]:
            self.n_open.subtract((self.elements[number].tag, f".{self.elements[number].name}"))
        del self.open[depth:]

    def _boilerplate(self, tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> str:
        """What marks an element as something other than the article, or nothing."""
        if tag in SKIPPED_TAGS or tag in SIDE_TAGS or tag in ("form", "dialog"):
            return tag
        if tag == "header":  # an article's own header holds its headline
            return "" if in_article else tag
        if tag in ("html", "body", "main", "article"):
            return ""
        named = dict(attrs)
        if "hidden" in named or named.get("aria-hidden") == "true":
            return "hidden"
        return next(filter(None, (_boilerplate_name(named.get(k) or "") for k in ("class", "id", "role"))), "")

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        self.n_tags += 1
        self.n_all_tags += 1
        if self.n_open[tag] > 0:
            depth = len(self.open) - 1
            while self.elements[self.open[depth]].tag != tag:
                depth -= 1
            self._close(depth)

    def handle_data(self, data: str) -> None:
        element = self.elements[self.open[-1]]
        if not element.left_out:
            self.parts.append(data)
        elif not data.isspace():
            self.n_tags = 0
            if not element.unseen:
                self.other_parts.append(data)
                self.other_element = self.open[-1]

    def sums(self, sizes: dict[int, int]) -> list[int]:
        """For each element, the sum of ``sizes`` over itself and all elements inside it."""
        total = [sizes.get(e, 0) for e in range(len(self.elements))]
        for e in range(len(total) - 1, 0, -1):
            total[self.elements[e].parent] += total[e]
        return total


def _content_lines(lengths: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Which lines have a smoothed text-to-tag ratio of at least one standard deviation (or the mean, if lower)."""
    ratios = lengths / np.maximum(tags, 1)
    reach = np.arange(-2, 3)
    kernel = np.exp(-(reach**2) / (2 * SMOOTHING**2))
    padded = np.pad(ratios, 2)
    smooth = np.convolve(padded, kernel / kernel.sum(), "valid")
    return smooth >= min(smooth.std(), smooth.mean())


def _read_page(html: str, kept: frozenset[int] = frozenset()) -> _Lines:
    page = _Lines(kept)
    page.feed(html)
    page.close()
    page.end_line()
    return page


def _article_holders(page: _Lines) -> frozenset[int]:
    """Elements that are left out although they hold the article.

    These are all around a main element, or around an article element with more text than
    the page has elsewhere, and those whose name stands for most of the clustered text.
    """
    if len(page.all_lines) == len(page.lines):
        return frozenset()
    content = _content_lines(np.array([x[0] for x in page.all_lines]), np.array([x[2] for x in page.all_lines]))
    sizes, by_name, by_article = Counter(), Counter(), Counter()
    total = shown = 0
    for (length, number, _), chosen in zip(page.all_lines, content):
        if not chosen:
            continue
        element = page.elements[number]
        by_article[element.article] += length
        if not element.beside:
            total += length
            shown += 0 if element.left_out else length
            sizes[number] += length
    for element, size in zip(page.elements, page.sums(sizes)):
        if element.is_outermost:
            by_name[element.name] += size
    main_names = {n for n, size in by_name.items() if size > total * (0.9 if LONG_PARTS.search(n) else 0.5)}
    holders = {e for e, element in enumerate(page.elements) if element.name in main_names}
    seen = {0}
    for article, size in by_article.items():
        around = page.elements[article].parent
        if page.elements[article].tag == "main" or (size > shown and not page.elements[around].long_part):
            while around not in seen:
                seen.add(around)
                if page.elements[around].name:
                    holders.add(around)
                around = page.elements[around].parent
    return frozenset(holders)


def main_text(html: str | None) -> str:
    """The main text of one page; empty for NULL, empty or text-free pages.

    Broken markup is read as far as it goes; unclosed elements end with their parent.
    """
    if not html:
        return ""
    page = _read_page(html)
    holders = _article_holders(page)
    if holders:
        page = _read_page(html, holders)
    shown = page.lines
    if not shown:
        return ""
    content = _content_lines(np.array([len(x[0]) for x in shown]), np.array([x[2] for x in shown]))

    # An article or main element that holds clustered content is the region; else the smallest element with all of it.
    weights, chosen_lines = Counter(), Counter()
    for (text, number, _), chosen in zip(shown, content):
        if chosen:
            chosen_lines[number] += 1
            weights[page.elements[number].article] += len(text)
    del weights[0]
    if weights:
        region = max(weights, key=lambda e: (weights[e], -e))
    else:
        every = chosen_lines.total()
        region = max(e for e, n in enumerate(page.sums(chosen_lines)) if n == every)
        while region and page.elements[region].tag in ("p", "h1", "h2", "h3", "h4", "li", "b", "i", "span", "a", "em", "strong"):
            region = page.elements[region].parent
    end = region + page.sums(dict.fromkeys(range(len(page.elements)), 1))[region]
    return " ".join(text for text, number, _ in shown if region <= number < end)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``; repeated rows stay repeated."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(x) for x in batch.pop("html")]
            batch["text"], batch["n_chars"] = texts, [len(x) for x in texts]
            yield batch

    rows = pages.select("page_id", "url", "html")
    page_id = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInPandas(extract, f"page_id {page_id}, url string, text string, n_chars long")
