"""Main text of web pages, from parser events and the density of text between tags.

A page is read once as a stream of tags and text and cut into lines at block elements. Lines
with much text for their tags, smoothed over their neighbours, form the content clusters. They
decide what the article is: a block that holds them is content whatever it is called, and a
block named like a menu, notice or advert is left out only if the content lies elsewhere.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from dirweave.session import map_frames

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
REPEATED = frozenset("li dd dt td th tr".split())  # each ends the one before it
# elements without text for readers, and elements that rarely hold the article
SILENT = frozenset("button canvas head iframe noscript object script select style svg template textarea title".split())
ASIDE = frozenset("aside dialog footer form menu nav".split())
ASIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
# words in a class or id that mark menus, adverts, notices, sharing and the like, and reader comments
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|consent|cookies?|footer|gdpr|login|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|recommend\w*|"
    r"related|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])")
READER_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond)(?:$|[\s_-])")
_CUT_TAG = re.compile(r"<[A-Za-z/!?]")


class PageLines(HTMLParser):
    """Cuts a page into lines; each has its text, the tags before it and the element around it.

    What holds for an element and all within it is handed down as it opens, and the open elements of
    each tag name have a stack of their own, so the time for a page grows with its length alone.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.tags = [-1], [""]
        self.silent, self.in_article, self.in_heading = [False], [False], [False]
        self.aside, self.reader, self.named = [False], [False], [False]  # by the element itself
        self.open = [0]
        self.open_tags: dict[str, list[int]] = defaultdict(list)  # depths by tag name
        self.open_blocks = [0]  # depths
        self.lines: list[tuple[str, int, int]] = []
        self.text: list[str] = []
        self.tag_count = 0

    def break_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tag_count, self.open[-1]))
            self.tag_count = 0
        self.text.clear()

    def close_to(self, depth: int) -> None:
        for e in reversed(self.open[depth:]):
            self.open_tags[self.tags[e]].pop()
        del self.open[depth:]
        while self.open_blocks[-1] >= depth:
            self.open_blocks.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.break_line()
            around = self.tags[self.open[self.open_blocks[-1]]]
            if around == "p" or around == tag and tag in REPEATED:
                self.close_to(self.open_blocks[-1])
        elif tag == "br":
            self.text.append(" ")
        self.tag_count += 1
        if tag in VOID:
            return
        at, named = self.open[-1], dict(attrs)
        name, own_id = ((named.get(k) or "").lower() for k in ("class", "id"))
        exempt = tag in ("html", "body", "main", "article")
        reader = bool(READER_NAMES.search(name) or tag not in HEADINGS and READER_NAMES.search(own_id))
        by_id = not exempt and tag not in HEADINGS and bool(ASIDE_NAMES.search(own_id) or READER_NAMES.search(own_id))
        # sections and parts of articles often get their ids from the words of a heading
        unsure = self.in_article[at] or tag == "section"
        self.aside.append(tag in ASIDE or tag == "header" and not self.in_article[at]
                          or (named.get("role") or "").lower() in ASIDE_ROLES
                          or not exempt and bool(ASIDE_NAMES.search(name) or READER_NAMES.search(name))
                          or tag == "article" and reader or by_id and not unsure)
        self.reader.append(reader)
        self.named.append(by_id and unsure)
        self.silent.append(self.silent[at] or tag in SILENT or "hidden" in named)
        self.in_article.append(self.in_article[at] or tag in ("article", "main"))
        self.in_heading.append(self.in_heading[at] or tag in HEADINGS)
        self.parents.append(at)
        self.tags.append(tag)
        self.open_tags[tag].append(len(self.open))
        if tag in BLOCKS:
            self.open_blocks.append(len(self.open))
        self.open.append(len(self.tags) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # browsers ignore the slash

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.break_line()
        self.tag_count += 1
        depths = self.open_tags[tag]
        if depths and (tag in BLOCKS or depths[-1] > self.open_blocks[-1]):
            self.close_to(depths[-1])

    def handle_data(self, data: str) -> None:
        if not self.silent[self.open[-1]]:
            self.text.append(data)

    def handed_down(self, own: list[bool]) -> np.ndarray:
        """For each element, whether it or one around it is marked."""
        within = [False] * len(own)
        for e, mark in enumerate(own):
            within[e] = mark or e > 0 and within[self.parents[e]]
        return np.array(within)

    def summed_up(self, lines: list[tuple[str, int, int]], weights: np.ndarray) -> np.ndarray:
        """For each element, the weights of all lines in it."""
        total = np.zeros(len(self.tags))
        np.add.at(total, [at for *_, at in lines], weights)
        for e in range(len(total) - 1, 0, -1):
            total[self.parents[e]] += total[e]
        return total


def content_lines(lines: list[tuple[str, int, int]], sigma: float = 1.0) -> np.ndarray:
    """Which lines belong to content clusters: text per tag, smoothed, over its threshold."""
    ratio = np.array([len(text) / max(1, tags) for text, tags, _ in lines])
    reach = int(np.ceil(3 * sigma))
    bell = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    weight = np.convolve(np.ones(len(ratio)), bell)[reach:reach + len(ratio)]
    smooth = np.convolve(ratio, bell)[reach:reach + len(ratio)] / weight
    return smooth >= min(ratio.std(), smooth.max())


def asides(page: PageLines, dense_text: np.ndarray) -> np.ndarray:
    """For each element, whether it lies in an aside; ``dense_text`` has the characters that each line adds to a cluster.

    Every line counts for the innermost block around it that is marked as an aside. If such a block has
    more of the clusters than all unmarked text, or has the page's article while unmarked text has none, it
    and the blocks around it hold the content, so their marks don't count. Reader comments may be longer than
    the article, so only an article in them counts. Blocks that only their id names are asides if most of
    their text lies outside the clusters.
    """
    chars = np.array([len(text) for text, *_ in page.lines], float)
    dense, all_text = page.summed_up(page.lines, dense_text), page.summed_up(page.lines, chars)
    marked = [m or n and dense[e] < all_text[e] / 2 for e, (m, n) in enumerate(zip(page.aside, page.named, strict=True))]
    owner = [0] * len(marked)
    for e in range(1, len(marked)):
        owner[e] = e if marked[e] else owner[page.parents[e]]
    held = np.zeros(len(marked))
    np.add.at(held, [owner[at] for *_, at in page.lines], dense_text)
    leads = np.zeros(len(marked), bool)  # blocks with an article, or the page's title, of their own
    for e, tag in enumerate(page.tags):
        if tag in ("article", "main") and dense[e] and not marked[e] or tag == "h1":
            leads[owner[e]] = True
    reader = page.handed_down(page.reader)
    score = [(bool(leads[e]), held[e]) if held[e] and (leads[e] or not reader[e]) else (False, 0.0) for e in range(len(held))]
    best = max(range(len(score)), key=score.__getitem__)
    while best > 0:
        marked[best] = False
        best = page.parents[best]
    return page.handed_down(marked)


def main_text(html: str | None) -> str:
    """The article of a page: one line for each block; empty for a page without text."""
    page = PageLines()
    page.feed(html or "")
    if _CUT_TAG.match(page.rawdata):
        page.rawdata = ""  # the page ends inside a tag
    page.close()
    page.break_line()
    if not page.lines:
        return ""
    chars = np.array([len(text) for text, *_ in page.lines])
    aside = asides(page, chars * content_lines(page.lines))
    lines = [line for line in page.lines if not aside[line[2]]]
    if not lines:
        return ""
    is_dense = content_lines(lines)
    content = page.summed_up(lines, np.array([len(text) for text, *_ in lines]) * is_dense)
    inside = page.handed_down([tag == "article" for tag in page.tags])
    if not content[[e for e, tag in enumerate(page.tags) if tag == "article"]].any():
        # without an article, go down while one element holds all content and no heading stays outside
        headings = page.summed_up(lines, np.array([page.in_heading[at] for *_, at in lines], float))
        region = 0
        for e in range(1, len(page.tags)):
            if (page.parents[e] == region and page.tags[e] in BLOCKS - HEADINGS - {"p", "li"}
                    or page.tags[e] in ("html", "body")) and content[e] == content[region] \
                    and headings[e] == headings[region]:
                region = e
        inside = page.handed_down([e == region for e in range(len(page.tags))])
    return "\n".join(text for (text, _, at), dense in zip(lines, is_dense, strict=True) if inside[at] or dense)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page, whole pages read.

    Returns one row for each row of ``pages``: page_id, url, text (empty if there is none) and
    n_chars (code points). Null html counts as an empty page.
    """
    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            texts = [main_text(h) for h in f["html"]]
            yield pd.DataFrame({"page_id": f["page_id"], "url": f["url"], "text": texts,
                                "n_chars": list(map(len, texts))})

    id_type = pages.schema["page_id"].dataType.simpleString()
    return map_frames(pages.select("page_id", "url", "html"), extract, f"page_id {id_type}, url string, text string, n_chars long")
