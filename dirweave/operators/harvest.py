"""Listing harvests from rendered pages: by text lines, by the finder rule, and by cards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dirweave.config import BLOCK_CARD, FINDER_MIN_ROWS, PHONE_PATTERN
from dirweave.functions.addresses import is_strict_address, looks_like_address, parse_address
from dirweave.functions.phones import format_phone
from dirweave.functions.text import blank_to_null, is_blank, key_part
from dirweave.functions.urls import contains_any
from dirweave.operators.pages import (FRAME, category_before, frame_window, is_label, page_lines,
                                      usable_link)

LISTING_OUT = ("page_id", "frame_no", "pos", "name", "street", "city", "state", "zip",
               "website", "phone", "source")


# -- line harvest -----------------------------------------------------------

def annotated_lines(outlines: DataFrame) -> DataFrame:
    """Page lines with everything the line harvests derive from neighbouring lines.

    ``outlines`` have line links. Adds: ``is_address``; ``name`` (nearest earlier line longer than two
    characters not mentioning dispensary); ``context`` (lines pos-3..pos+3,
    lower-cased); ``category`` (last heading before the line); ``strict``;
    ``bounded_name`` (nearest of the three previous lines that is not a strict
    address); ``context_link`` (first link whose bare domain occurs in the context); and
    ``name_link`` (first link with a longer word of the bounded name, else the frame's first link).
    """
    lines = (outlines.select(*FRAME, "url", "first_link", F.posexplode(F.arrays_zip("lines", "line_links")).alias("pos", "line"))
             .select(*FRAME, "url", "first_link", F.col("pos").cast("int").alias("pos"), F.col("line.lines").alias("text"),
                     F.col("line.line_links.near").alias("context_link"), F.col("line.line_links.named").alias("_named")))
    w_before = frame_window().rowsBetween(Window.unboundedPreceding, -1)
    w_ctx = frame_window().rowsBetween(-3, 3)
    w = frame_window()
    name_ok = (F.length(F.col("text")) > 2) & ~F.lower(F.col("text")).contains("dispensary")
    non_strict = F.when(~F.col("strict"), F.struct("text", "_named"))
    return (lines
            .withColumn("is_address", looks_like_address(F.col("text")))
            .withColumn("strict", is_strict_address(F.col("text")))
            .withColumn("name", F.last(F.when(name_ok, F.col("text")), ignorenulls=True).over(w_before))
            .withColumn("context", F.lower(F.concat_ws(" ", F.collect_list("text").over(w_ctx))))
            .withColumn("category", category_before(F.col("text")))
            .withColumn("_bounded", F.coalesce(*[F.lag(non_strict, k).over(w) for k in (1, 2, 3)]))
            .withColumn("bounded_name", F.col("_bounded.text"))
            .withColumn("name_link", F.coalesce("_bounded._named", "first_link"))
            .drop("_bounded", "_named", "first_link"))


def line_candidates(lines: DataFrame) -> DataFrame:
    """One listing candidate per address line, before validation."""
    parsed = parse_address(F.col("text"), "loose")
    return (lines.filter("is_address")
            .select(*FRAME, "pos", blank_to_null(F.col("name")).alias("name"),
                    parsed["street"].alias("street"), parsed["city"].alias("city"),
                    parsed["state"].alias("state"), parsed["zip"].alias("zip"),
                    F.col("context_link").alias("website"),
                    F.lit(None).cast("string").alias("phone"),
                    F.col("url").alias("source"), "category"))


def line_listings(lines: DataFrame, with_category: bool = False) -> DataFrame:
    """Valid line candidates, the first (smallest pos) per (name, street) within each frame."""
    c = line_candidates(lines).withColumns(
        {"street": blank_to_null(F.col("street")), "city": blank_to_null(F.col("city"))})
    valid = c.filter(~is_blank("name") & (~is_blank("street") | ~is_blank("city")))
    kw = Window.partitionBy(*FRAME, key_part("name"), key_part("street"))
    kept = valid.withColumn("_first", F.min("pos").over(kw)).filter(F.col("pos") == F.col("_first"))
    cols = list(LISTING_OUT) + (["category"] if with_category else [])
    return kept.select(*cols)


def best_frames(outlines: DataFrame, lines: DataFrame) -> DataFrame:
    """Per page the frame with the most line listings; the later frame wins a tie."""
    frames = outlines.select(*FRAME)
    counts = line_listings(lines).groupBy(*FRAME).agg(F.count(F.lit(1)).alias("n"))
    per_frame = (frames.join(counts, list(FRAME), "left")
                 .withColumn("n", F.coalesce("n", F.lit(0)).cast("long")))
    best = F.max_by(F.struct("frame_no", "n"), F.struct("n", "frame_no"))
    return (per_frame.groupBy("page_id").agg(best.alias("b"))
            .select("page_id", F.col("b.frame_no").alias("frame_no"), F.col("b.n").alias("n")))


def harvest_lines(lines: DataFrame, with_category: bool = False) -> DataFrame:
    """Line listings of each page's best frame only.

    A frame with no listings can only win when every frame of its page is
    empty, and then contributes no rows, so the choice is made with windows
    over the listings themselves and needs no join.
    """
    rows = line_listings(lines, with_category=True)
    per_frame = Window.partitionBy(*FRAME)
    per_page = Window.partitionBy("page_id")
    rows = rows.withColumn("_n", F.count(F.lit(1)).over(per_frame))
    rows = rows.withColumn("_best", F.max(F.struct("_n", "frame_no")).over(per_page))
    out = rows.filter(F.col("frame_no") == F.col("_best.frame_no"))
    cols = list(LISTING_OUT) + (["category"] if with_category else [])
    return out.select(*cols)


# -- finder harvest ---------------------------------------------------------

def finder_candidates(lines: DataFrame) -> DataFrame:
    """Strict address lines with their bounded name, parsed address and name link."""
    parsed = parse_address(F.col("text"), "strict")
    return (lines.filter("strict")
            .select(*FRAME, "pos", F.coalesce(F.col("bounded_name"), F.lit("")).alias("name"),
                    parsed["street"].alias("street"), parsed["city"].alias("city"),
                    parsed["state"].alias("state"), parsed["zip"].alias("zip"),
                    F.col("name_link").alias("website"),
                    F.col("url").alias("source")))


def union_frames(lines: DataFrame, min_rows: int = FINDER_MIN_ROWS) -> DataFrame:
    """Finder rows of each page's top document, plus every iframe's when it has fewer than min_rows."""
    c = finder_candidates(lines)
    kw = Window.partitionBy(*FRAME, key_part("name"), key_part("street"))
    c = c.withColumn("_first", F.min("pos").over(kw)).filter(F.col("pos") == F.col("_first"))
    n_top = F.count_if(F.col("frame_no") == 0).over(Window.partitionBy("page_id"))
    return (c.withColumn("_n0", n_top)
            .filter((F.col("frame_no") == 0) | (F.col("_n0") < min_rows))
            .select(*FRAME, "pos", "name", "street", "city", "state", "zip", "website", "source"))


def harvest_finder(lines: DataFrame) -> DataFrame:
    """Finder rows with a name and a street, the first per page and (name, street)."""
    rows = union_frames(lines).filter(~is_blank("name") & ~is_blank("street"))
    kw = Window.partitionBy("page_id", key_part("name"), key_part("street"))
    first = F.min(F.struct("frame_no", "pos")).over(kw)
    return (rows.withColumn("_first", first)
            .filter((F.col("frame_no") == F.col("_first.frame_no")) & (F.col("pos") == F.col("_first.pos")))
            .withColumn("phone", F.lit(None).cast("string"))
            .select(*LISTING_OUT))


# -- card harvest -----------------------------------------------------------

def _first_line(lines: Column, pred) -> Column:
    return F.get(F.filter(lines, pred), 0)


def card_fields(cards: DataFrame) -> DataFrame:
    """Name, address line and website read from each card (no stand-ins yet)."""
    return cards.withColumns({
        "_name": _first_line(F.col("lines"), lambda l: ~is_label(l)),
        "_addr": _first_line(F.col("lines"), lambda l: looks_like_address(l)),
        "website": F.get(F.filter("hrefs", lambda h: usable_link(h, BLOCK_CARD)), 0),
    })


def card_listings(cards: DataFrame) -> DataFrame:
    """One listing per card: name, loose-parsed address, first unblocked website.

    When a card lacks a name or an address line, its first two lines stand in
    for what is missing; shorter cards give nothing.
    """
    c = card_fields(cards)
    complete = F.col("_name").isNotNull() & F.col("_addr").isNotNull()
    c = (c.filter(complete | (F.size("lines") >= 2))
         .withColumn("name", F.coalesce("_name", F.get("lines", 0)))
         .withColumn("address", F.coalesce("_addr", F.get("lines", 1))))
    parsed = parse_address(F.col("address"), "loose")
    out = c.select(*FRAME, "pos", blank_to_null(F.col("name")).alias("name"),
                   blank_to_null(parsed["street"]).alias("street"),
                   blank_to_null(parsed["city"]).alias("city"), parsed["state"].alias("state"),
                   parsed["zip"].alias("zip"), blank_to_null(F.col("website")).alias("website"),
                   F.col("url").alias("source"))
    return out.filter(~is_blank("name") & (~is_blank("street") | ~is_blank("city")))


def card_contact_rows(cards: DataFrame, address_mode: str = "split",
                      normalize: bool = False) -> DataFrame:
    """Website and phone shown on each card with a name and an address line.

    The phone is the last ``tel:`` link reduced to digits and ``+``, else the
    first phone-shaped run in the card's text; ``normalize`` formats it and
    drops invalid values.
    """
    c = card_fields(cards).filter(F.col("_name").isNotNull() & F.col("_addr").isNotNull())
    parsed = parse_address(F.col("_addr"), address_mode)
    tels = F.filter("hrefs", lambda h: F.lower(h).startswith("tel:"))
    tel = F.regexp_replace(F.try_element_at(tels, F.lit(-1)), r"[^0-9+]", "")
    text_phone = F.regexp_extract(F.concat_ws(" ", "lines"), PHONE_PATTERN, 0)
    phone = F.when(F.size(tels) > 0, tel).otherwise(F.when(text_phone != "", text_phone))
    if normalize:
        phone = format_phone(phone)
    return c.select(*FRAME, "pos", F.col("_name").alias("name"),
                    parsed["street"].alias("street"), parsed["city"].alias("city"),
                    "website", phone.alias("phone"))


def latest_per_key(rows: DataFrame, order: tuple[str, ...] = ("page_id", "frame_no", "pos")) -> DataFrame:
    """The whole row latest in ``order`` per (name, street, city) key."""
    keyed = rows.select(key_part("name").alias("key_name"), key_part("street").alias("key_street"),
                        key_part("city").alias("key_city"),
                        F.struct(*rows.columns).alias("_row"), F.struct(*order).alias("_ord"))
    return (keyed.groupBy("key_name", "key_street", "key_city")
            .agg(F.max_by("_row", "_ord").alias("_row"))
            .select("key_name", "key_street", "key_city", "_row.*"))


def card_contacts(cards: DataFrame) -> DataFrame:
    """Card contacts keyed by (name, street, city), the latest card winning whole."""
    rows = card_contact_rows(cards)
    return latest_per_key(rows).select("key_name", "key_street", "key_city", "name", "street",
                                       "city", "website", "phone")


def first_per_key(rows: DataFrame, order=("page_id", "frame_no", "pos")) -> DataFrame:
    """The whole row first in ``order`` per (name, street, city) key."""
    keyed = rows.select(key_part("name").alias("k1"), key_part("street").alias("k2"),
                        key_part("city").alias("k3"), F.struct(*rows.columns).alias("_row"),
                        F.struct(*order).alias("_ord"))
    return keyed.groupBy("k1", "k2", "k3").agg(F.min_by("_row", "_ord").alias("_row")).select("_row.*")
