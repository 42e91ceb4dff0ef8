"""Main text of web pages from parser events and text density.

The standard library's parser streams a page's tags and text. Every block of
text becomes a line with its share of text among text and tags. These shares,
smoothed over neighbouring lines with a Gaussian, rise where the page has prose.
Lines above a threshold form regions; the container that holds most of their text
is the article, and all of its own lines are kept, the short ones included. If the
page marks no article itself, regions and headings outside the container stay too.
Lines in navigation, adverts, comments and the like count as without text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset("address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split())
_SKIPPED = frozenset("aside button canvas dialog fieldset footer form head header iframe input menu nav noscript object option script select style svg template textarea title video audio".split())
#: Words in an element's class, id or role that tell what it is for.
_ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|discussion|disqus|footer|gdpr|header|masthead|menu|modal|navbar|nav|navigation"
    r"|newsletter|notices?|alert|popup|promo\w*|recommended|related|replies|search|share|sharing|sidebar|side|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Those that also tell it of an element inside the article, by its class or role. An id there is mostly the anchor of a link.
_ASIDE_WITHIN = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|comments?|cookies?|consent|disqus|newsletter|popup|promo\w*|recommended|related|replies|sharing|share|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Ids inside the article that hold reader comments.
_COMMENT_IDS = frozenset("comments comment-list disqus_thread replies respond".split())
#: Elements that end an open element of the same line, as HTML leaves out many end tags.
_ENDS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HOLDERS = frozenset("article aside body div dl fieldset footer form header main nav ol section table ul td blockquote".split())

#: Elements that can hold a whole article.
_CONTAINERS = frozenset("article body center div main section td".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that mark the article.
_MARKS = frozenset(("article", "main"))
#: Elements whose names say nothing about what they are for, once inside the article.
_TEXTS = _HEADINGS | frozenset("b blockquote code dd dl dt em figcaption figure header i li ol p pre span strong table tbody td th thead tr ul".split())


class _Lines(HTMLParser):
    """Collects lines: text, number of tags, the element around it, and whether it is beside the article.

    Elements are numbered as they begin, so each has a smaller parent.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, int, bool, bool]] = []
        self.lines: list[tuple[str, int, int, bool]] = []
        self.parents = [0]
        self.articles: set[int] = set()
        self.containers: set[int] = set()
        self.headings: set[int] = set()
        self.parts: list[str] = []
        self.tags = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, element, beside, _ = self.stack[-1] if self.stack else ("", 0, False, False)
            self.lines.append((text, self.tags, element, beside))
        self.parts, self.tags = [], 0

    def _close(self, tags: set[str] | frozenset[str]) -> None:
        """Closes the innermost open element of these, unless a holder of its own kind of content lies between."""
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] in tags:
                del self.stack[i:]
                return
            if self.stack[i][0] in _HOLDERS:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self._end_line()
            self._close({"p"})
            if tag in _ENDS:
                self._close(_ENDS[tag])
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag in _VOID:
            return
        _, parent, beside, within = self.stack[-1] if self.stack else ("", 0, False, False)
        element = len(self.parents)
        self.parents.append(parent)
        beside = beside or self._is_beside(tag, {k: v for k, v in attrs if v}, within)
        for tags, found in ((_MARKS, self.articles), (_CONTAINERS, self.containers), (_HEADINGS, self.headings)):
            if tag in tags:
                found.add(element)
        self.stack.append((tag, element, beside, within or tag in _MARKS))

    @staticmethod
    def _is_beside(tag: str, attrs: dict[str, str], within: bool) -> bool:
        """Whether an element is no part of the article, by its tag or by what it is called."""
        if tag in _SKIPPED and not (within and tag == "header"):
            return True
        if within:
            named = f"{attrs.get('class', '')} {attrs.get('role', '')}"
            return tag not in _TEXTS and tag not in _MARKS and bool(_ASIDE_WITHIN.search(named)) or attrs.get("id", "").lower() in _COMMENT_IDS
        named = " ".join(attrs[k] for k in ("class", "id", "role") if k in attrs)
        if tag == "article":
            return bool(_ASIDE.search(named.split(" ")[0]))
        return tag not in ("html", "body", "main") and bool(_ASIDE.search(named))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_line()
        self.tags += 1
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                return
            if self.stack[i][0] in _HOLDERS and tag not in _HOLDERS:
                return

    def handle_data(self, data: str) -> None:
        if not self.stack or self.stack[-1][0] not in ("script", "style"):
            self.parts.append(data)

    def close(self) -> None:
        super().close()
        self._end_line()


def _smoothed(values: np.ndarray, sigma: float) -> np.ndarray:
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    sums, weights = (np.convolve(x, kernel)[reach : reach + len(values)] for x in (values, np.ones(len(values))))
    return sums / weights


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """The blocks of the article, with two line breaks between them; empty if there are none."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    lines = parser.lines
    density = np.array([0.0 if beside else len(text) / (1 + tags) for text, tags, _, beside in lines])
    if not density.any():
        return ""
    smooth = _smoothed(density, sigma)
    chosen = (smooth >= smooth.mean() - 0.5 * smooth.std() - 1e-9) & (density > 0)
    chosen = chosen if chosen.any() else density > 0
    held = [0] * len(parser.parents)
    for (text, _, element, _), is_in in zip(lines, chosen, strict=True):
        held[element] += len(text) if is_in else 0
    whole = sum(held)
    for element in range(len(held) - 1, 0, -1):
        held[parser.parents[element]] += held[element]

    def inside(roots: set[int]) -> list[bool]:
        """Whether each element is one of these or within one."""
        found = [False] * len(held)
        for element in range(1, len(held)):
            found[element] = element in roots or found[parser.parents[element]]
        return found

    marked = [e for e in parser.articles if held[e]]
    if marked:
        around = inside({max(marked, key=lambda e: (held[e], e))})
        return "\n\n".join(text for text, _, element, beside in lines if not beside and around[element])
    # Later elements lie deeper: the last that still holds nearly all of the text is the closest around it.
    root = max((e for e in parser.containers if held[e] and held[e] >= 0.9 * whole), default=None)
    around = inside(parser.headings | {root})
    return "\n\n".join(text for (text, _, element, beside), is_in in zip(lines, chosen, strict=True) if not beside and (is_in or root is None or around[element]))


@F.arrow_udf(T.StringType())
def page_text(html: pa.Array) -> pa.Array:
    """The main text of each whole page; that of a null page is empty."""
    return pa.array([main_text(x) for x in html.to_pylist()], pa.string())


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, with its length in code points."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", page_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
