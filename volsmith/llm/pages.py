"""Main text of web pages by tag-path ratios.

Text blocks that share a root-to-leaf path of block elements belong together. Each path gets
the length and punctuation of all its text, smoothed with that of the whole element around
it. The best path leads to the content element, of which every block is kept, however short.
Where that is an article or main element, nothing else is kept; elsewhere, only paths far below
the best are dropped. Elements whose tag, class or id names page furniture take no part, unless
the name is that of a layout element around the main text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that never hold the main text.
FURNITURE = set("head title script style noscript template nav footer aside button select textarea iframe svg menu dialog".split())
#: Words of class and id names that mark page furniture or reader comments.
NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies discussion disqus feedback footer menu modal nav navbar "
    "navigation newsletter notice popup promo recommended related replies respond share sharing sidebar social sponsored subscribe toolbar trending widget".split()
)
#: Words that such names are joined with. Inside an article, a name with any other word, as in share-prices, is one of the article's own.
NAME_PARTS = set("articles bar block body bottom box button buttons container form icons inner item items left links list module panel posts right row section stories text top wrap wrapper".split())
#: Whole names of elements with reader comments, which can be longer than the page's own text.
COMMENTS = {"comment", "comments", "disqus", "disqus_thread", "feedback", "replies", "respond"}
#: Elements inside a line of text; all others begin a new block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new block of the given kind closes.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that end an open paragraph.
ENDS_PARAGRAPH = set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
#: Elements that are parts of a text and never hold all of it.
PARTS = set("blockquote dd details dl dt figure header li ol pre section table tbody tfoot thead tr ul".split())
CONTENT, HEADINGS = {"article", "main"}, {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Outside a content element without a name, a path is kept from this part of the best path's figure on.
LEAST = 0.1


def furniture_name(value: str, inside: bool) -> bool:
    """Whether a class, id or role names page furniture, outside or inside an article."""
    for name in value.lower().split():
        parts = re.split("[-_]+", name)
        if not NAMES.isdisjoint(parts) and (not inside or all(p in NAMES or p in NAME_PARTS or p.isdigit() for p in parts)):
            return True
    return False


class _Blocks(HTMLParser):
    """Collects text blocks with their paths; unclosed elements end with their parents.

    Paths and noted elements are trees, in which each node knows its parent, so that a page
    takes time in proportion to its length, however deep it nests. Noted are forms, elements
    named like furniture, articles and main elements: only the whole page tells which of them
    are furniture, so each piece of text keeps the innermost one around it.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        #: Tag, whether it is hidden, whether it lies in an article or main element, its path and its noted element.
        self.open: list[tuple[str, bool, bool, int, int]] = [("", False, False, 0, 0)]
        self.tags: Counter[str] = Counter()
        self.text: list[tuple[str, int]] = []
        self.pieces: list[tuple[int, list[tuple[str, int]]]] = []
        #: Parent and last tag of each path, and the children by parent and tag.
        self.paths: list[tuple[int, str]] = [(-1, "")]
        self.children: dict[tuple[int, str], int] = {}
        #: Parent and kind of each noted element.
        self.noted: list[tuple[int, str]] = [(-1, "")]

    def flush(self) -> None:
        if self.text:
            self.pieces.append((self.open[-1][3], self.text))
            self.text = []

    def furniture(self) -> list[bool]:
        """For each noted element, whether it is furniture or lies in such an element.

        It is not if it holds the main text: if it is around a main element, the longest
        article, or most of the page's paragraph text. Articles named like furniture, as single
        comments are, do not count.
        """
        length, paragraphs = [0] * len(self.noted), [0] * len(self.noted)
        prose = self.below({"p"})
        for path, pieces in self.pieces:
            for text, note in pieces:
                size = len(text.strip())
                length[note] += size
                paragraphs[note] += size * prose[path]
        for note in range(len(self.noted) - 1, 0, -1):
            parent = self.noted[note][0]
            length[parent] += length[note]
            paragraphs[parent] += paragraphs[note]
        articles = [n for n, (_, kind) in enumerate(self.noted) if kind == "article"]
        longest = max(articles, key=length.__getitem__, default=0)
        holds = [False] * len(self.noted)
        for note in range(len(self.noted) - 1, 0, -1):
            parent, kind = self.noted[note]
            holds[parent] |= holds[note] or kind == "main" or note == longest
        hidden = [False] * len(self.noted)
        for note in range(1, len(self.noted)):
            parent, kind = self.noted[note]
            most = 2 * paragraphs[note] > paragraphs[0] and kind != "comments"
            hidden[note] = hidden[parent] or kind in ("named", "comments") and not holds[note] and not most
        return hidden

    def below(self, tags: set[str]) -> list[bool]:
        """For each path, whether one of the tags is on it."""
        found = [False] * len(self.paths)
        for path in range(1, len(self.paths)):
            found[path] = found[self.paths[path][0]] or self.paths[path][1] in tags
        return found

    def blocks(self) -> Iterator[tuple[int, str]]:
        """Path and text of every block that is not furniture."""
        hidden = self.furniture()
        for path, pieces in self.pieces:
            text = " ".join("".join(text for text, note in pieces if not hidden[note]).split())
            if text:
                yield path, text

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.flush()
            if tag in ENDS_PARAGRAPH:
                self.close_element("p")
            for at in range(len(self.open) - 1, 0, -1) if tag in CLOSED_BY else ():
                if self.open[at][0] in CLOSED_BY[tag]:
                    self.cut(at)
                    break
                if self.open[at][0] in ("ul", "ol", "dl", "table", "select"):
                    break
        _, hidden, inside, path, note = self.open[-1]
        if tag in VOID:
            if tag == "br":
                self.text.append((" ", note))
            return
        hidden |= tag in FURNITURE or tag == "header" and not inside
        names = [value for name, value in attrs if name in ("class", "id", "role") and value and furniture_name(value, inside)]
        kind = tag if tag == "main" or tag == "article" and not names else "named" if tag == "form" else ""
        if names and tag not in CONTENT | HEADINGS | {"html", "body"}:
            kind = "comments" if any(not COMMENTS.isdisjoint(value.lower().split()) for value in names) else "named"
        if kind and not hidden:
            self.noted.append((note, kind))
            note = len(self.noted) - 1
        if tag not in INLINE:
            if (path, tag) not in self.children:
                self.children[path, tag] = len(self.paths)
                self.paths.append((path, tag))
            path = self.children[path, tag]
        self.tags[tag] += 1
        self.open.append((tag, hidden, inside or tag in CONTENT, path, note))

    def cut(self, at: int) -> None:
        """Close an open element and all inside it."""
        self.tags.subtract(tag for tag, *_ in self.open[at:])
        del self.open[at:]

    def close_element(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1) if self.tags[tag] else ():
            if self.open[at][0] == tag:
                self.cut(at)
                break
            if tag == "p" and self.open[at][0] not in INLINE:
                break

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        self.close_element(tag)

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.text.append((data, self.open[-1][4]))

    def content_element(self, path: int) -> int:
        """The outermost article or main element on a block's path, or else the nearest element that can hold a whole text."""
        found, at = -1, path
        while at > 0:
            if self.paths[at][1] in CONTENT:
                found = at
            at = self.paths[at][0]
        if found < 0:
            found = max(0, self.paths[path][0])
            while self.paths[found][1] in PARTS:
                found = self.paths[found][0]
        return found


def main_text(html: str | None) -> str:
    """The page's main text, one line for each block; empty if the page has none."""
    page = _Blocks()
    page.feed(html or "")
    page.close()
    page.flush()
    blocks = list(page.blocks())
    own, around = [0.0] * len(page.paths), [0.0] * len(page.paths)
    for path, text in blocks:
        own[path] += len(text) + 10.0 * sum(map(text.count, ".,;:!?"))
    for path in range(len(page.paths) - 1, -1, -1):
        around[path] += own[path]
        if path:
            around[page.paths[path][0]] += around[path]
    fused = [0.5 * x + 0.5 * around[max(0, parent)] if x else 0.0 for x, (parent, _) in zip(own, page.paths, strict=True)]
    best = max(range(len(fused)), key=fused.__getitem__)
    content = page.content_element(best)
    least = float("inf") if page.paths[content][1] in CONTENT else LEAST * fused[best]
    inside = [False] * len(page.paths)
    for path, (parent, _) in enumerate(page.paths):
        inside[path] = path == content or path > 0 and inside[parent]
    return "\n".join(text for path, text in blocks if inside[path] or fused[path] >= least)


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text. A null page gives the empty text."""
    texts = F.pandas_udf(lambda html: html.map(main_text).astype(object), "string")
    return pages.select("page_id", "url", texts(F.coalesce("html", F.lit(""))).alias("text"))
