"""Which of a page's links belong to which of its text lines.

All of a frame's link domains are looked for at once, with one automaton that runs over the frame's lines
once, and all words of its lines likewise in its links. Each line then carries its own two links, so
no list of links has to travel with every line. Needs pyahocorasick on the executors.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable

import ahocorasick

from dirweave.config import BLOCK_IFRAME, BLOCK_TEXT

CONTEXT_LINES = 3   # lines before and after a line that may name its website
MIN_WORD = 4        # shortest word of a name that can tell a link
_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_LEAD = re.compile(r"^https?://(?:www\.)?")


def _automaton(texts: Iterable[str]) -> ahocorasick.Automaton:
    """Finds all ``texts`` in one pass, overlapping ones too."""
    automaton = ahocorasick.Automaton()
    for text in texts:
        automaton.add_word(text, text)
    automaton.make_automaton()
    return automaton


def links_near(lines: list[str], urls: list[str]) -> list[str | None]:
    """For each line the first link whose bare domain stands in the lines around it."""
    usable = [u for u in urls if u.startswith("http") and not any(b in u.lower() for b in BLOCK_IFRAME)]
    ranks: dict[str, int] = {}
    for rank, url in enumerate(usable):
        if domain := _LEAD.sub("", url.lower()).partition("/")[0]:
            ranks.setdefault(domain, rank)
    best = [len(usable)] * len(lines)
    if ranks and lines:
        lowered = [line.lower() for line in lines]
        starts, ends, at = [], [], 0
        for line in lowered:
            starts.append(at)
            ends.append(at + len(line))
            at += len(line) + 1
        for last, domain in _automaton(ranks).iter(" ".join(lowered)):
            # the lines that the find touches must all be near
            first_line = bisect_right(starts, last + 1 - len(domain)) - 1
            last_line = bisect_left(ends, last + 1)
            for i in range(max(0, last_line - CONTEXT_LINES), min(len(lines), first_line + CONTEXT_LINES + 1)):
                best[i] = min(best[i], ranks[domain])
    return [usable[rank] if rank < len(usable) else None for rank in best]


def links_named(lines: list[str], urls: list[str]) -> tuple[list[str | None], str | None]:
    """For each line the first link that holds one of its longer words, and the frame's first link.

    Lines without such a link have null.
    """
    usable = [u for u in dict.fromkeys(urls) if u.startswith("http") and not any(b in u for b in BLOCK_TEXT)]
    if not usable:
        return [None] * len(lines), None
    words = [[w for w in _SPACE.split(line.lower()) if len(w) >= MIN_WORD] for line in lines]
    first: dict[str, int] = {}
    if any(words):
        automaton = _automaton({w for line in words for w in line})
        for rank, url in enumerate(usable):
            for _, word in automaton.iter(url.lower()):
                first.setdefault(word, rank)
    ranks = [min((first[w] for w in line if w in first), default=None) for line in words]
    return [None if rank is None else usable[rank] for rank in ranks], usable[0]


def line_link_batches(batches):
    """Add line_links, the links of each line, and first_link to batches of frames with lines and links."""
    import pyarrow as pa

    link_t = pa.struct([("near", pa.string()), ("named", pa.string())])
    for batch in batches:
        line_links, first_links = [], []
        for lines, links in zip(batch.column("lines").to_pylist(), batch.column("links").to_pylist(), strict=True):
            urls = [link["abs_href"] for link in links if link["abs_href"] is not None]
            named, first = links_named(lines, urls)
            line_links.append([{"near": a, "named": b} for a, b in zip(links_near(lines, urls), named, strict=True)])
            first_links.append(first)
        yield (batch.append_column("line_links", pa.array(line_links, pa.list_(link_t)))
               .append_column("first_link", pa.array(first_links, pa.string())))
