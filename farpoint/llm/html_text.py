"""Main text of web pages by composite text density.

Each element has a density: the characters in it per tag, lowered where many
of them are link text. The element whose children's densities add up to the
most holds the article. Neighbouring elements that are as dense as the
thinnest element between it and the page's body belong to it as well.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm.core import map_arrow, strings, table

#: Elements that never hold article text.
SKIPPED = frozenset("head script style noscript template nav footer aside form button select textarea "
                    "iframe object svg canvas audio video dialog menu".split())
#: Words in an element's class, id or role that mark it as something other than the article, unless it holds that.
NOT_ARTICLE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|sponsor(?:ed)?|promos?|banners?|cookies?|consent|notices?|popup|"
    r"modal|newsletter|subscribe|navigation|navbar|nav|menu|breadcrumbs?|sidebar|footer|masthead|comments?|disqus|"
    r"related|share|sharing|social|widget|complementary|contentinfo|search)(?:$|[\s_-])", re.I)
#: Elements that name the page's main content.
MAIN = frozenset(["article", "main"])
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp "
                   "small span strike strong sub sup time tt u var img wbr br".split())
#: Elements that end an open element of the same group, up to the one that contains them.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table tbody thead tfoot body html article main section div".split())


class _Page(HTMLParser):
    """The elements that may hold article text, and their texts in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.marked = [-1], ["html"], [False]
        self.chars, self.link_chars, self.tags, self.link_tags = [0], [0], [1], [0]
        self.texts: list[tuple[int, int, str]] = []  # element, block, text
        self.open: list[tuple[str, int]] = [("html", 0)]  # element -1: skipped
        self.links = self.block = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        inline = tag in INLINE
        if not inline:
            self.block += 1
            self._close({"p"}, SCOPES | {"table"})
        if tag in CLOSES:
            self._close(CLOSES[tag], SCOPES - {"div", "section"})
        node = self.open[-1][1]
        if tag in VOID:
            if tag == "br" and node >= 0:
                self.texts.append((node, self.block, " "))
            if node >= 0:
                self.tags[node] += 1
            return
        if node >= 0:
            named = any(k in ("class", "id", "role") and v and NOT_ARTICLE.search(v) for k, v in attrs)
            header = tag == "header" and not any(t in MAIN for t, _ in self.open)
            if tag in SKIPPED or header:
                node = -1
            else:
                self.parent.append(node)
                self.tag.append(tag)
                self.marked.append(named and tag not in MAIN and tag not in ("html", "body"))
                for counts, first in ((self.chars, 0), (self.link_chars, 0), (self.tags, 1),
                                      (self.link_tags, int(tag == "a"))):
                    counts.append(first)
                node = len(self.parent) - 1
        self.links += tag == "a"
        self.open.append((tag, node))

    def _close(self, tags: set[str], stop: frozenset[str] | set[str]) -> None:
        """End the innermost open element of ``tags``, unless a ``stop`` element lies within it."""
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in tags:
                self._cut(k)
                return
            if self.open[k][0] in stop:
                return

    def _cut(self, k: int) -> None:
        self.links -= sum(t == "a" for t, _ in self.open[k:])
        del self.open[k:]

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block += 1
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                self._cut(k)
                return
            if tag in INLINE and self.open[k][0] not in INLINE:
                return  # an inline end tag doesn't end the block around it

    def handle_data(self, data: str) -> None:
        node = self.open[-1][1]
        if node >= 0:
            self.texts.append((node, self.block, data))
            size = len(data) if data.strip() else 0
            self.chars[node] += size
            if self.links:
                self.link_chars[node] += size


def _left_out(page: _Page) -> list[bool]:
    """Whether each element lies in one that its class, id or role marks as no part of the article.

    Such words also stand on wrappers of the whole page. A marked element stays
    if it is little more than a wrapper of the longest article, or if it has most
    of the page's text, unless that article lies beside it and is most of the rest.
    """
    size = list(page.chars)
    for node in range(len(size) - 1, 0, -1):  # children come after their parents
        size[page.parent[node]] += size[node]
    article = max((k for k, tag in enumerate(page.tag) if tag in MAIN), key=size.__getitem__, default=0)
    around, up = set(), page.parent[article]
    while up >= 0:
        around.add(up)
        up = page.parent[up]
    within = [False] * len(size)
    for node in range(1, len(size)):
        within[node] = node == article or within[page.parent[node]]

    def stays(node: int) -> bool:
        if node in around and 2 * size[article] > size[node]:
            return True
        beside = article > 0 and node not in around and not within[node] and 2 * size[article] > size[0] - size[node]
        return 2 * size[node] > size[0] and not beside

    out = [False] * len(size)
    for node in range(1, len(size)):
        out[node] = out[page.parent[node]] or page.marked[node] and not stays(node)
    return out


def _densities(page: _Page, left_out: list[bool]) -> list[float]:
    """Characters per tag of each element, lowered by its share of link text; 0 for what is left out."""
    for node in range(len(page.parent) - 1, 0, -1):
        up = page.parent[node]
        if left_out[node]:
            page.chars[node] = 0
            continue
        for counts in (page.chars, page.link_chars, page.tags, page.link_tags):
            counts[up] += counts[node]
    body_share = page.link_chars[0] / max(page.chars[0], 1)
    out = []
    for chars, links, tags, link_tags in zip(page.chars, page.link_chars, page.tags, page.link_tags):
        if not chars:
            out.append(0.0)
            continue
        base = math.log(chars / max(chars - links, 1) * links + body_share * chars + math.e)
        ratio = chars / max(links, 1) * tags / max(link_tags, 1)
        out.append(chars / tags * max(math.log(ratio), 0) / max(math.log(base), 1) if base > 1 else 0.0)
    return out


def main_text(html: str) -> str:
    """The article of a page, its blocks joined by empty lines; empty if there is none."""
    page = _Page()
    page.feed(html)
    page.close()
    left_out = _left_out(page)
    density = _densities(page, left_out)
    sums = [0.0] * len(density)
    for node in range(1, len(density)):
        sums[page.parent[node]] += density[node]
    best = max(range(len(sums)), key=lambda k: (sums[k], density[k]))
    path = [best]
    while page.parent[path[-1]] >= 0:
        path.append(page.parent[path[-1]])
    threshold = min(density[node] for node in path)
    up = page.parent[best]
    chosen = {best} | {k for k, p in enumerate(page.parent) if p == up >= 0 and density[k] >= threshold > 0}
    inside = [False] * len(density)
    for node in range(len(density)):
        inside[node] = not left_out[node] and (
            node in chosen or page.parent[node] >= 0 and inside[page.parent[node]])
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.texts:
        if inside[node]:
            blocks.setdefault(block, []).append(text)
    texts = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n\n".join(t for t in texts if t)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page.

    A null or empty page, and one without article text, has an empty text.
    Repeated rows are all kept; other columns are ignored.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(html) for html in strings(batch["html"]).to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"])

    named = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return map_arrow(named, run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(table(spark, data_dir, "pages"))
