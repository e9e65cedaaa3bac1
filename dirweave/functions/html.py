"""Small HTML reader used inside Arrow batch functions.

One pass over a document yields its visible text lines, its links, iframe
and script sources, and an element outline (line and link ranges per
element) from which cards and panels are cut. Spark calls it once per page
through ``mapInArrow``; everything after that is DataFrame work.

Line rule: text inside head, script, style and comments is ignored; every
element except the inline ones below starts and ends a line, and so does
``br``. Whitespace runs collapse to one space and empty lines are dropped.
Unclosed elements end where their parent (or the document) ends, an unclosed
head where the body starts, and a tag cut off at the end of a truncated document
is dropped. Reading takes time in proportion to the page, however many elements stay open.

The module only imports the standard library and pyarrow so that worker
processes can run it without the rest of the package installed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser
from urllib.parse import urljoin

# Elements that do not break a text line.
INLINE_TAGS = frozenset(("a", "span", "b", "i", "em", "strong", "small", "label", "button", "font"))
# Elements that never have content or an end tag.
VOID_TAGS = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link",
                       "meta", "param", "source", "track", "wbr"))
# Elements whose text is never visible.
HIDDEN_TAGS = frozenset(("head", "script", "style"))
# Ancestors that make up a listing card around a directions control.
CARD_TAGS = frozenset(("div", "li", "article", "section"))

_TAG_START = re.compile(r"<[A-Za-z/!?]")


class Element:
    __slots__ = ("tag", "attrs", "line_start", "line_end", "link_start", "link_end",
                 "raw_start", "raw_end", "card", "hidden", "text_start")

    def __init__(self, tag, attrs, card, hidden):
        self.tag = tag
        self.attrs = attrs
        self.card = card  # the nearest element around it that can be a card, or -1
        self.hidden = hidden
        self.line_start = self.line_end = 0
        self.link_start = self.link_end = 0
        self.raw_start = self.raw_end = 0
        self.text_start = None  # for controls: visible characters before it


class Document(HTMLParser):
    """Parsed view of one HTML document."""

    def __init__(self, html: str, control_text: str | None = None):
        super().__init__(convert_charrefs=True)
        self.lines: list[str] = []
        self.links: list[str] = []          # href of every visible <a href>, trimmed
        self.link_elements: list[int] = []  # element index of each link
        self.iframes: list[str] = []
        self.scripts: list[str] = []
        self.head_scripts: list[str] = []   # those of the page head
        self.elements: list[Element] = []
        self.controls: list[int] = []       # a/button elements containing control_text
        self._control_text = control_text
        self._buf: list[str] = []
        self._stack: list[int] = []
        self._open: dict[str, list[int]] = defaultdict(list)  # places on the stack of each tag's open elements
        self._hidden = 0
        self._text_length = 0       # visible characters so far
        self._text_tail = ""        # the last of them, where control_text may have begun
        self._control_at = -1       # where control_text last began
        self._line_offsets = [0]
        m = _TAG_START.search(html, html.rfind(">") + 1)
        if m:
            html = html[:m.start()]
        self._src = html
        self._line_offsets.extend(m.end() for m in re.finditer("\n", html))
        self.feed(html)
        if self.rawdata.startswith("<") and self.rawdata[1:2] not in ("", " "):
            self.rawdata = ""  # the page ends inside a tag, maybe behind a quote that never closed
        self.close()
        while self._stack:
            self._pop(len(self._src))
        self._break()

    # -- helpers -----------------------------------------------------------
    def _offset(self) -> int:
        line, col = self.getpos()
        return self._line_offsets[line - 1] + col

    def _in_head(self) -> bool:
        return bool(self._open["head"])

    def _break(self) -> None:
        if self._buf:
            text = " ".join("".join(self._buf).split())
            self._buf = []
            if text:
                self.lines.append(text)

    def _pop(self, raw_end: int) -> None:
        idx = self._stack.pop()
        el = self.elements[idx]
        self._open[el.tag].pop()
        if el.tag not in INLINE_TAGS:
            self._break()
        el.line_end = len(self.lines)
        el.link_end = len(self.links)
        el.raw_end = raw_end
        if el.tag in HIDDEN_TAGS:
            self._hidden -= 1
        if el.text_start is not None and self._control_at >= el.text_start:
            self.controls.append(idx)

    # -- parser callbacks --------------------------------------------------
    def handle_starttag(self, tag, attrs):
        if tag == "body" and self._in_head():
            self.handle_endtag("head")
        amap = {}
        for k, v in attrs:
            if k not in amap:
                amap[k] = "" if v is None else v
        hidden = self._hidden > 0 or tag in HIDDEN_TAGS
        card = -1
        if self._stack:
            parent = self._stack[-1]
            card = parent if self.elements[parent].tag in CARD_TAGS else self.elements[parent].card
        el = Element(tag, amap, card, hidden)
        idx = len(self.elements)
        self.elements.append(el)
        el.raw_start = self._offset()
        if tag == "br" or tag not in INLINE_TAGS:
            self._break()
        el.line_start = len(self.lines)
        el.link_start = len(self.links)
        if not hidden:
            if tag == "a" and "href" in amap:
                self.links.append(amap["href"].strip())
                self.link_elements.append(idx)
            elif tag == "iframe" and "src" in amap:
                self.iframes.append(amap["src"].strip())
        if tag == "script" and "src" in amap:
            self.scripts.append(amap["src"].strip())
            if self._in_head():
                self.head_scripts.append(self.scripts[-1])
        if tag in VOID_TAGS:
            el.line_end = len(self.lines)
            el.link_end = len(self.links)
            el.raw_end = el.raw_start
            return
        if tag in HIDDEN_TAGS:
            self._hidden += 1
        if self._control_text and tag in ("a", "button") and not hidden:
            el.text_start = self._text_length
        self._open[tag].append(len(self._stack))
        self._stack.append(idx)

    def handle_endtag(self, tag):
        if self._open[tag]:
            pos, end = self._open[tag][-1], self._offset()
            while len(self._stack) > pos:
                self._pop(end)

    def handle_data(self, data):
        if self._hidden:
            return
        self._buf.append(data)
        if self._control_text:
            text = self._text_tail + data
            found = text.rfind(self._control_text)
            if found >= 0:
                self._control_at = self._text_length - len(self._text_tail) + found
            self._text_length += len(data)
            self._text_tail = text[max(0, len(text) - len(self._control_text) + 1):]

    # -- derived views -----------------------------------------------------
    def element_lines(self, idx: int) -> list[str]:
        el = self.elements[idx]
        return self.lines[el.line_start:el.line_end]

    def element_links(self, idx: int) -> list[str]:
        el = self.elements[idx]
        return self.links[el.link_start:el.link_end]

    def markup(self, idx: int) -> str:
        el = self.elements[idx]
        return self._src[el.raw_start:el.raw_end]

    def cards(self) -> list[int]:
        """Distinct nearest card ancestors of the controls, in document order."""
        cards = {self.elements[idx].card for idx in self.controls} - {-1}
        return sorted(cards, key=lambda i: (self.elements[i].line_start, i))


def resolve(base: str | None, href: str) -> str:
    """``href`` resolved against ``base`` by the standard relative-reference rules."""
    if not base:
        return href
    try:
        return urljoin(base, href)
    except ValueError:
        return href


# ---------------------------------------------------------------------------
# Arrow batch functions. Each takes an iterator of record batches and yields
# record batches; Spark runs them with DataFrame.mapInArrow.
# ---------------------------------------------------------------------------

PAGES_AT_ONCE = 32
BYTES_AT_ONCE = 1 << 20


def few_pages(batches, pages=PAGES_AT_ONCE, size=BYTES_AT_ONCE):
    """The same rows in batches of at most ``pages`` and ``size`` bytes of html; a larger page comes alone.

    A parsed page takes many times the memory of its text, and Spark's batches grow with the table.
    """
    import pyarrow.compute as pc

    for batch in batches:
        start = held = 0
        for row, length in enumerate(pc.binary_length(batch.column("html")).to_pylist()):
            length = length or 0
            if row > start and (row - start == pages or held + length > size):
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += length
        if start < batch.num_rows:
            yield batch.slice(start)


def _rows(batch, names):
    cols = [batch.column(n).to_pylist() for n in names]
    return zip(*cols)


def frame_outline_batches(batches, keys=("page_id", "frame_no"), control_text="Get Directions"):
    """Lines, links, iframes and cards of each page frame (url, html columns)."""
    import pyarrow as pa

    link_t = pa.struct([("href", pa.string()), ("abs_href", pa.string())])
    card_t = pa.struct([("pos", pa.int32()), ("lines", pa.list_(pa.string())),
                        ("hrefs", pa.list_(pa.string()))])
    for batch in few_pages(batches):
        out = {k: batch.column(k) for k in keys}
        url_col = batch.column("url")
        lines, links, iframes, cards = [], [], [], []
        for url, html in zip(url_col.to_pylist(), batch.column("html").to_pylist()):
            doc = Document(html or "", control_text)
            lines.append(doc.lines)
            links.append([{"href": h, "abs_href": resolve(url, h)} for h in doc.links])
            iframes.append(doc.iframes)
            cs = []
            for c in doc.cards():
                cl = doc.element_lines(c)
                if cl:
                    cs.append({"pos": doc.elements[c].line_start, "lines": cl,
                               "hrefs": [resolve(url, h) for h in doc.element_links(c)]})
            cards.append(cs)
        out["url"] = url_col
        out["lines"] = pa.array(lines, pa.list_(pa.string()))
        out["links"] = pa.array(links, pa.list_(link_t))
        out["iframes"] = pa.array(iframes, pa.list_(pa.string()))
        out["cards"] = pa.array(cards, pa.list_(card_t))
        yield pa.RecordBatch.from_pydict(out)


def site_page_batches(batches):
    """Lines, link hrefs, iframe and script sources (all, and the head's alone) of fetched pages."""
    import pyarrow as pa

    strs = pa.list_(pa.string())
    for batch in few_pages(batches):
        lines, links, iframes, scripts, head_scripts = [], [], [], [], []
        for html in batch.column("html").to_pylist():
            doc = Document(html or "")
            lines.append(doc.lines)
            links.append(doc.links)
            iframes.append(doc.iframes)
            scripts.append(doc.scripts)
            head_scripts.append(doc.head_scripts)
        out = {n: batch.column(n) for n in batch.schema.names if n != "html"}
        out["lines"] = pa.array(lines, strs)
        out["links"] = pa.array(links, strs)
        out["iframes"] = pa.array(iframes, strs)
        out["scripts"] = pa.array(scripts, strs)
        out["head_scripts"] = pa.array(head_scripts, strs)
        yield pa.RecordBatch.from_pydict(out)


def search_anchor_batches(batches):
    """Result anchors of stored search pages: (layout, href) in document order."""
    import pyarrow as pa

    anchor_t = pa.struct([("layout", pa.string()), ("href", pa.string())])
    for batch in few_pages(batches):
        anchors = []
        for html in batch.column("html").to_pylist():
            doc = Document(html or "")
            found = []
            for el in doc.elements:
                if el.tag != "a" or el.hidden:
                    continue
                href = el.attrs.get("href")
                href = href.strip() if href is not None else None
                if el.attrs.get("data-testid") == "result-title-a":
                    found.append({"layout": "new", "href": href})
                if "result__a" in el.attrs.get("class", "").split():
                    found.append({"layout": "classic", "href": href})
            anchors.append(found)
        out = {n: batch.column(n) for n in batch.schema.names if n != "html"}
        out["anchors"] = pa.array(anchors, pa.list_(anchor_t))
        yield pa.RecordBatch.from_pydict(out)


PANEL_CLASS_WORDS = ("modal", "panel", "drawer", "inner", "content")


def panel_section_batches(batches, max_elements=20, markers=("Directions", "Website")):
    """Panel-like sections of detail panels that show contact controls.

    Candidates are the first ``max_elements`` divs whose class names a panel
    or whose role is dialog, or failing those the first elements of any kind;
    a candidate is kept when its markup mentions one of ``markers``. Each kept
    section gives its links and text lines in document order.
    """
    import pyarrow as pa

    sec_t = pa.struct([("idx", pa.int32()), ("links", pa.list_(pa.string())),
                       ("text", pa.string())])
    for batch in few_pages(batches):
        sections = []
        for html in batch.column("html").to_pylist():
            doc = Document(html or "")
            cand = [i for i, el in enumerate(doc.elements)
                    if el.tag == "div" and (any(w in el.attrs.get("class", "") for w in PANEL_CLASS_WORDS)
                                            or el.attrs.get("role") == "dialog")][:max_elements]
            if not cand:
                cand = list(range(min(max_elements, len(doc.elements))))
            kept = []
            for i in cand:
                mk = doc.markup(i)
                if any(m in mk for m in markers):
                    kept.append({"idx": len(kept), "links": doc.element_links(i),
                                 "text": " ".join(doc.element_lines(i))})
            sections.append(kept)
        out = {n: batch.column(n) for n in batch.schema.names if n != "html"}
        out["sections"] = pa.array(sections, pa.list_(sec_t))
        yield pa.RecordBatch.from_pydict(out)
