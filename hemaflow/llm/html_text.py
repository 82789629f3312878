"""The main text of web pages.

The parser's events are streamed into blocks: runs of text between block-level tags. A page's menus,
adverts and the like are known by their tags and names, unless they hold the article or most of the
text, as wrappers named after their layout do. Of what is left, each block has the ratio of its text
to its tags; smoothed with a Gaussian, the ratio is high where people write for readers. Regions that
reach the page's threshold are the main text, short blocks in them included. An article is one region,
and is judged like any other.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without content, which no end tag closes.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start and end a block of text.
BLOCK = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose text is not shown as part of the page.
UNSEEN = frozenset("button canvas dialog head iframe noscript object script select style svg template textarea title".split())
#: Elements beside the main text; so is a header outside an article.
BESIDE = frozenset("aside footer nav".split())
#: Elements that are regions of their own.
REGION = frozenset("article form main".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Names (class, id, role) of parts that hold no main text.
PARTS = (
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|login"
    r"|masthead|menu|modal|nav\w*|newsletter|notices?|popup|promo\w*|related|repl(?:y|ies)|search|shar(?:e|ing)|sidebar|signup"
    r"|social|sponsor\w*|subscri\w*|toolbar|widget)"
)
NAMES = re.compile(rf"{PARTS}(?:$|[\s_-])", re.IGNORECASE)
#: Within an article such a word must be what the name is about: "reader-comments" and "ad-box" are, "share-price" is not.
NAMES_IN_ARTICLE = re.compile(
    rf"{PARTS}(?:[_-](?:area|bar|block|box|buttons?|container|inner|items?|links?|list|section|slot|unit|wrap(?:per)?|\d+))*(?:$|\s)", re.IGNORECASE
)
SIGMA = 1.0


@dataclass
class Block:
    text: str
    tags: int
    region: int
    stretch: int  # what the ratio is smoothed over
    part: int
    article: int


@dataclass
class Element:
    tag: str
    unseen: bool = False
    part: int = 0  # the innermost part around it that may be left out
    region: int = 0  # of the innermost article around it
    article: int = 0  # the innermost article or main element around it


@dataclass
class Part:
    """An element that is left out, unless it holds the article or, when only its name speaks against it, most of the text."""

    parent: int
    named: bool
    size: int = 0


class Blocks(HTMLParser):
    """Collects the text blocks of a page, with the region and the part that each is in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[Block] = []
        self.page_parts = [Part(0, False)]  # the first is the page itself
        self.article_parts = [0]  # the part that each article is in
        self.open = [Element("")]
        self.open_tags: Counter[str] = Counter()
        self.texts: list[str] = []
        self.tags = self.region = self.stretch = 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self.texts).split()):
            at = self.open[-1]
            self.found.append(Block(text, self.tags, at.region or self.region, self.stretch, at.part, at.article))
        self.texts, self.tags = [], 0

    def _new_region(self, new_stretch: bool) -> None:
        self._end_block()
        self.region += 1
        self.stretch += new_stretch

    def handle_starttag(self, tag, attrs):
        if tag == "p" and any(e.tag == "p" for e in self.open[-3:]):
            self.handle_endtag("p")
        if tag in BLOCK:
            self._end_block()
        if tag in VOID:
            self.texts.append(" " if tag == "br" else "")
            self.tags += 1
            return
        around = self.open[-1]
        new = Element(tag, around.unseen or tag in UNSEEN, around.part, around.region, around.article)
        beside = tag in BESIDE or (tag == "header" and not around.article)
        nameless = tag in ("html", "body", "article", "main") or tag in HEADINGS or (tag == "section" and around.article)
        names = "" if nameless else " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        named = tag in BLOCK and (NAMES_IN_ARTICLE if around.article else NAMES).search(names)
        if not new.unseen and (beside or named):
            self._new_region(tag in REGION)
            self.page_parts.append(Part(around.part, not beside))
            new.part = len(self.page_parts) - 1
        elif tag in REGION or (tag in UNSEEN and not around.unseen):
            self._new_region(tag in REGION)
        if tag in ("article", "main"):
            self.article_parts.append(new.part)
            new.article = len(self.article_parts) - 1
            new.region = self.region if tag == "article" else around.region
        self.open.append(new)
        self.open_tags[tag] += 1
        self.tags += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if not self.open_tags[tag]:
            return
        at = next(i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag == tag)
        closed = self.open[at:]
        ends_region = any(e.tag in REGION for e in closed)
        if ends_region or closed[-1].part != self.open[at - 1].part:
            self._new_region(ends_region)
        elif any(e.tag in BLOCK for e in closed):
            self._end_block()
        self.open_tags.subtract(e.tag for e in closed)
        del self.open[at:]

    def handle_data(self, data):
        if not self.open[-1].unseen:
            self.texts.append(data)

    def close(self):
        super().close()
        self._end_block()

    def kept(self) -> list[Block]:
        """The blocks that are in no part left out."""
        parts, articles = self.page_parts, [0] * len(self.article_parts)
        for block in self.found:
            parts[block.part].size += len(block.text)
            articles[block.article] += len(block.text) if block.article else 0
        for part in reversed(parts[1:]):
            parts[part.parent].size += part.size
        around_article, at = set(), self.article_parts[articles.index(max(articles))]
        while at:
            around_article.add(at)
            at = parts[at].parent
        keep = [True]
        for i, part in enumerate(parts[1:], 1):
            keep.append(keep[part.parent] and (i in around_article or (part.named and 2 * part.size > parts[0].size)))
        return [b for b in self.found if keep[b.part]]


def smoothed(ratios: np.ndarray) -> np.ndarray:
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * SIGMA**2))
    return np.convolve(np.pad(ratios, 3, mode="edge"), kernel / kernel.sum(), mode="valid")


def main_text(html: str) -> str:
    """The main text of a page: its blocks in order, one a line, with single spaces inside them."""
    parser = Blocks()
    parser.feed(html)
    parser.close()
    blocks = parser.kept()
    if not blocks:
        return ""
    ratios = np.array([len(b.text) / (1 + b.tags) for b in blocks])
    borders = np.flatnonzero(np.diff([b.stretch for b in blocks])) + 1
    smooth = np.concatenate([smoothed(part) for part in np.split(ratios, borders)])
    best: dict[int, float] = {}
    for block, value in zip(blocks, smooth.tolist(), strict=True):
        best[block.region] = max(value, best.get(block.region, 0.0))
    threshold = min(float(smooth.std()), max(best.values()))
    return "\n".join(b.text for b in blocks if best[b.region] >= threshold)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page (page_id, url, text, n_chars) its main text and that text's number of characters.

    A null, empty or text-free page has an empty text. Broken markup is read as far as it goes.
    Repeated rows give repeated results; other columns are ignored.
    """

    @F.arrow_udf("string")
    def text(html: pa.Array) -> pa.Array:
        return pa.array((main_text(h or "") for h in html.to_pylist()), pa.string())

    return pages.select("page_id", "url", text(F.col("html").cast("string")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
