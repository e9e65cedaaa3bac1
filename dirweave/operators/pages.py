"""Rendered map pages: frame outlines, lines, links, cards and embeds.

Each page frame is parsed once (``mapInArrow``) into an outline row holding
its lines, links, iframe sources and cards. The outline is then partitioned
by ``page_id``: every later per-frame window, per-frame deduplication and
per-page choice reuses that partitioning, so the parsed pages are shuffled
once and the raw HTML never is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dirweave.config import (BLOCK_CARD, BUTTON_LABELS, CATEGORY_LABELS, EMBED_FALLBACK,
                             EMBED_MARKER)
from dirweave.functions import html as H
from dirweave.functions.addresses import looks_like_address
from dirweave.functions.line_links import line_link_batches
from dirweave.functions.urls import contains_any
from dirweave.session import ship_package

OUTLINE_SCHEMA = (
    "page_id bigint, frame_no int, url string, lines array<string>, "
    "links array<struct<href:string,abs_href:string>>, iframes array<string>, "
    "cards array<struct<pos:int,lines:array<string>,hrefs:array<string>>>"
)

LINE_LINKS_SCHEMA = f"{OUTLINE_SCHEMA}, line_links array<struct<near:string,named:string>>, first_link string"

FRAME = ("page_id", "frame_no")


def frame_outlines(pages: DataFrame, line_links: bool = False) -> DataFrame:
    """One outline row per distinct (page_id, frame_no), partitioned by page_id.

    Copies of a frame are identical, so one parsed copy is kept. With ``line_links`` each line's own links are
    found while the page is parsed: the one named near it and the one that shares a word with it.
    """
    ship_package(pages.sparkSession)
    parsed = pages.select("page_id", "frame_no", "url", "html")
    if line_links:
        parsed = parsed.mapInArrow(lambda batches: line_link_batches(H.frame_outline_batches(batches)), LINE_LINKS_SCHEMA)
    else:
        parsed = parsed.mapInArrow(H.frame_outline_batches, OUTLINE_SCHEMA)
    return parsed.repartition("page_id").dropDuplicates(list(FRAME))


def frame_window(*order: str) -> Window:
    return Window.partitionBy(*FRAME).orderBy(*(order or ("pos",)))


def page_lines(outlines: DataFrame, *carry: str) -> DataFrame:
    """One row per visible text line: (page_id, frame_no, pos, text) plus ``carry`` columns."""
    return outlines.select(*FRAME, *carry, F.posexplode("lines").alias("pos", "text")).withColumn(
        "pos", F.col("pos").cast("int"))


def page_links(outlines: DataFrame) -> DataFrame:
    """One row per link: (page_id, frame_no, pos, href, abs_href) in document order."""
    return (outlines.select(*FRAME, F.posexplode("links").alias("pos", "link"))
            .select(*FRAME, F.col("pos").cast("int").alias("pos"),
                    F.col("link.href").alias("href"), F.col("link.abs_href").alias("abs_href")))


def distinct_links(links: DataFrame) -> DataFrame:
    """Each distinct href of a frame once, at its first position."""
    return links.groupBy(*FRAME, "href").agg(F.min("pos").alias("pos"))


def usable_link(url: Column, blocklist=BLOCK_CARD) -> Column:
    """An ``http`` link whose lower-cased text contains no blocked string."""
    return url.startswith("http") & ~contains_any(F.lower(url), blocklist)


def external_links(links: DataFrame, blocklist=BLOCK_CARD) -> DataFrame:
    """Resolved links that leave for the web and name no blocked site, order and repeats kept."""
    return (links.filter(usable_link(F.col("abs_href"), blocklist))
            .select(*FRAME, "pos", F.col("abs_href").alias("href")))


def address_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(looks_like_address("text"))


def heading_category(text: Column) -> Column:
    """'R' or 'M' for a section heading line, else null."""
    t = F.lower(F.trim(text))
    out = F.lit(None).cast("string")
    for cat, labels in reversed(list(CATEGORY_LABELS.items())):
        out = F.when(t.isin(*labels), F.lit(cat)).otherwise(out)
    return out


def category_before(text: Column) -> Column:
    """Category of the last heading strictly before the current line of the frame."""
    w = frame_window("pos").rowsBetween(Window.unboundedPreceding, -1)
    return F.last(heading_category(text), ignorenulls=True).over(w)


def extract_cards(outlines: DataFrame) -> DataFrame:
    """One row per card: (page_id, frame_no, pos, lines, hrefs)."""
    return (outlines.select(*FRAME, "url", F.explode("cards").alias("card"))
            .select(*FRAME, F.col("card.pos").alias("pos"), F.col("card.lines").alias("lines"),
                    F.col("card.hrefs").alias("hrefs"), "url"))


def cards_with_category(outlines: DataFrame) -> DataFrame:
    """Cards with the category of the last section heading before their first line.

    Card and heading rows are merged into one ordered stream per frame; cards
    sort before a line at the same position so only earlier headings count.
    """
    cards = extract_cards(outlines).withColumns({"kind": F.lit(0),
                                                 "cat": F.lit(None).cast("string")})
    heads = (page_lines(outlines).select(*FRAME, "pos", F.lit(1).alias("kind"),
                                         heading_category(F.col("text")).alias("cat"))
             .filter(F.col("cat").isNotNull()))
    w = frame_window("pos", "kind").rowsBetween(Window.unboundedPreceding, -1)
    return (cards.unionByName(heads, allowMissingColumns=True)
            .withColumn("category", F.last("cat", ignorenulls=True).over(w))
            .filter(F.col("kind") == 0)
            .drop("kind", "cat"))


def tag_cards(outlines: DataFrame) -> DataFrame:
    """(page_id, frame_no, pos, category) of every card."""
    return cards_with_category(outlines).select(*FRAME, "pos", "category")


def discover_embed(outlines: DataFrame, marker: str = EMBED_MARKER,
                   fallback: str = EMBED_FALLBACK) -> DataFrame:
    """Per page, the first frame-0 iframe source naming the map marker, else ``fallback``."""
    first = F.get(F.filter("iframes", lambda s: s.contains(marker)), 0)
    return (outlines.select("page_id", F.when(F.col("frame_no") == 0, first).alias("embed"))
            .groupBy("page_id").agg(F.max("embed").alias("embed"))
            .select("page_id", F.coalesce("embed", F.lit(fallback)).alias("embed_url")))


def is_label(line: Column) -> Column:
    return F.lower(line).isin(*BUTTON_LABELS)
