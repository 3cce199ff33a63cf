"""Extract the main text of web pages by scoring the page's tree.

Every paragraph gives points for its length and its commas to the elements around it, less the share
of its text that is links. The element with the most points holds the article; siblings that read
like a part of it are kept as well. Elements whose names speak of adverts, comments or the like are judged once
they are read: one that holds the article is only a wrapper.
"""

from __future__ import annotations

import re
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--(?:[\s\S]*?-->|[\s\S]*)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')|[="'])*+)>"""
    r"|<[!?/][^>]*>"
    r"|<(?=[a-zA-Z/!?])[\s\S]*"  # a tag that the page's end cuts off
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements whose content isn't markup.
_RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "xmp"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
#: Elements that never hold article text. A header within an article does.
_OUTSIDE = {"nav", "footer", "aside", "button", "select", "dialog", "head", "svg", "object", "menu"}
#: Words in a class, id or role that mark what isn't article text.
_MARKS = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice notices popup promo promotion promoted related "
    "reply replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget contentinfo complementary".split()
)
_ARTICLE = {"article", "main"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_CLOSED_BY_BLOCK = {"p"}
_SAME_CLOSES = {"li", "dt", "dd", "tr", "td", "th", "option"}


def _marked(attributes: str) -> bool:
    for groups in _NAMED.findall(attributes):
        if not _MARKS.isdisjoint(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", "".join(groups)).lower())):
            return True
    return False


class _Page:
    """The blocks of text of one page and the elements around them, in page order."""

    def __init__(self, html: str) -> None:
        self.tags, self.parents, self.ends = ["html"], [-1], [0]
        self.blocks: list[tuple[int, str, float]] = []
        self.stack = [0]  # open block elements
        self.text: list[str] = []
        self.doubtful: list[int] = []  # elements that may be no part of the article
        self.linked = self.links = 0
        self.read(html)

    def flush(self) -> None:
        if self.text:
            if text := " ".join("".join(self.text).split()):
                self.blocks.append((self.stack[-1], text, min(1.0, self.linked / len(text))))
            self.text, self.linked = [], 0

    def close(self, depth: int) -> None:
        self.flush()
        for node in self.stack[depth:]:
            self.ends[node] = len(self.tags) - 1
        del self.stack[depth:]
        self.links = 0

    def read(self, html: str) -> None:
        at, skip = 0, None  # skip: the element left out and how many of its kind are open
        while at < len(html):
            found = _TOKEN.search(html, at)
            end = found.start() if found else len(html)
            if end > at and not skip:
                text = html[at:end]
                self.text.append(unescape(text) if "&" in text else text)
                if self.links:
                    self.linked += end - at
            if not found:
                break
            at = found.end()
            closing, tag, attributes = found.groups()
            if not tag:
                continue
            tag = tag.lower()
            if tag in _RAW and not closing:
                stop = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(html, at)
                at = stop.end() if stop else len(html)
            elif skip:
                if tag == skip[0]:
                    skip = (tag, skip[1] + (-1 if closing else 1))
                    skip = skip if skip[1] else None
            elif tag in _INLINE:
                if tag == "a":
                    self.links = 0 if closing else 1
            elif tag in _VOID:
                self.text.append("" if tag == "wbr" else " ")
                if tag == "hr":
                    self.flush()
            elif closing:
                for depth in range(len(self.stack) - 1, 0, -1):
                    if self.tags[self.stack[depth]] == tag:
                        self.close(depth)
                        break
                else:
                    self.flush()
            else:
                self.open(tag)
                inside = any(self.tags[n] in _ARTICLE for n in self.stack)
                if tag in _OUTSIDE or tag == "header" and not inside:
                    self.close(len(self.stack) - 1)
                    if not attributes.endswith("/"):
                        skip = (tag, 1)
                elif tag == "form" or tag not in {"html", "body", *_ARTICLE} and _marked(attributes):
                    self.doubtful.append(self.stack[-1])
        self.close(0)

    def open(self, tag: str) -> None:
        self.flush()
        top = self.tags[self.stack[-1]]
        if top in _CLOSED_BY_BLOCK or tag in _SAME_CLOSES and top == tag:
            self.close(len(self.stack) - 1)
        self.tags.append(tag)
        self.parents.append(self.stack[-1])
        self.ends.append(0)
        self.stack.append(len(self.tags) - 1)

    def totals(self, value) -> list[float]:
        """Running sums over the elements of a value of their own blocks; totals[end + 1] - totals[n] is that
        of element n with all it holds."""
        own = [0.0] * len(self.tags)
        for node, text, linked in self.blocks:
            own[node] += value(text, linked)
        return list(accumulate(own, initial=0.0))

    def within(self, nodes) -> list[bool]:
        """Whether each element lies in one of these or is one."""
        edges = [0] * (len(self.tags) + 1)
        for node in nodes:
            edges[node] += 1
            edges[self.ends[node] + 1] -= 1
        return [n > 0 for n in accumulate(edges)]

    def drop_doubtful(self) -> None:
        """Drop doubtful elements, but for those around the article: its first heading or element, or over
        half of the page's text if it has none."""
        anchor = next((n for n, t in enumerate(self.tags) if t == "h1" or t in _ARTICLE), None)
        plain = self.totals(lambda text, linked: len(text) * (1 - linked))
        around = lambda n, end: plain[end + 1] - plain[n] > plain[-1] / 2 if anchor is None else n <= anchor <= end
        dropped = self.within(n for n in self.doubtful if not around(n, self.ends[n]))
        self.blocks = [b for b in self.blocks if not dropped[b[0]]]

    def main_text(self) -> str:
        self.drop_doubtful()
        if not self.blocks:
            return ""
        points = [10.0 if t in _ARTICLE else 0.0 for t in self.tags]
        own = [0.0] * len(self.tags)
        for node, text, linked in self.blocks:
            value = (0.1 + min(len(text) / 100, 3) + text.count(",")) * (1 - linked)
            holder = self.parents[node] if self.tags[node] in {"p", "pre", "blockquote", "li", "td", *_HEADINGS} else node
            own[node] += value
            points[holder] += value
            if self.parents[holder] >= 0:
                points[self.parents[holder]] += value / 2
        held = {h for n, _, _ in self.blocks for h in self.around(n)}
        best = max(held, key=lambda n: (points[n], -n))
        if article := [n for n in self.around(best) if self.tags[n] in _ARTICLE]:
            best = article[-1]
        beside = [n for n in range(1, len(self.tags)) if self.parents[n] == self.parents[best]]
        length, links = self.totals(lambda text, _: len(text)), self.totals(lambda text, linked: len(text) * linked)
        reads_on = lambda n: links[self.ends[n] + 1] - links[n] < 0.3 * max(1, length[self.ends[n] + 1] - length[n])
        part = {n for n in beside if n == best or points[n] + own[n] > 1 and reads_on(n)}
        first, last = min(part, default=best), max(part, default=best)
        # Headings and short lists between parts of the article belong to it.
        kept = self.within(part | {n for n in beside if first < n < last and reads_on(n)} | {best})
        return " ".join(t for n, t, _ in self.blocks if kept[n])

    def around(self, node: int) -> list[int]:
        out = []
        while node >= 0:
            out.append(node)
            node = self.parents[node]
        return out


def main_text(html: str | None) -> str:
    """The article of a page: blocks in page order, joined by one space. Empty if there is none."""
    return _Page(html).main_text() if html else ""


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page; text is empty for null html."""

    @F.arrow_udf("string")
    def text_of(html: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py()) for h in html], pa.string())

    texts = pages.select("page_id", "url", text_of("html").alias("text"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
