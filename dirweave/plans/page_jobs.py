"""Jobs over rendered map pages: lines, links, addresses, cards and the three harvests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirweave.functions.addresses import parse_address
from dirweave.operators import harvest as Hv
from dirweave.operators import pages as P
from dirweave.operators.ordering import number_rows
from dirweave.plans.output import observed, report, write_table
from dirweave.session import cut_lineage
from dirweave.sources.tables import map_pages

FRAME = P.FRAME


def _outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.frame_outlines(map_pages(spark, data_dir))


def _linked_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.frame_outlines(map_pages(spark, data_dir), line_links=True)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Hv.annotated_lines(_linked_outlines(spark, data_dir))


def page_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered, non-empty visible text lines of every page frame."""
    return P.page_lines(_outlines(spark, data_dir)).select(*FRAME, "pos", "text")


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link of every page frame in document order, raw and resolved."""
    return P.page_links(_outlines(spark, data_dir))


def distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct link of a frame at its first position."""
    return P.distinct_links(P.page_links(_outlines(spark, data_dir))).select(*FRAME, "href", "pos")


def external_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved off-site links that name no blocked site."""
    return P.external_links(P.page_links(_outlines(spark, data_dir)))


def address_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page lines that look like an address in the state."""
    return P.address_lines(P.page_lines(_outlines(spark, data_dir))).select(*FRAME, "pos", "text")


def _parse_lines(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    lines = P.page_lines(_outlines(spark, data_dir))
    if mode == "split":
        lines = lines.filter(F.col("text").contains("NJ"))
    parsed = parse_address(F.col("text"), mode)
    return lines.select(*FRAME, "pos", parsed["street"].alias("street"),
                        parsed["city"].alias("city"), parsed["state"].alias("state"),
                        parsed["zip"].alias("zip"))


def parse_addresses_loose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address parts of every line by the permissive prefix pattern."""
    return _parse_lines(spark, data_dir, "loose")


def parse_addresses_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address parts of every line by the strict whole-line pattern."""
    return _parse_lines(spark, data_dir, "strict")


def parse_addresses_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street and city of lines naming the state, by comma position."""
    return _parse_lines(spark, data_dir, "split")


def pair_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each address line with the nearest earlier line that can be a name."""
    return (_lines(spark, data_dir).filter("is_address")
            .select(*FRAME, "pos", F.col("text").alias("address"), "name"))


def pair_names_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each strict address line with the nearest of the three previous non-address lines."""
    return (_lines(spark, data_dir).filter("strict")
            .select(*FRAME, "pos", F.col("text").alias("address"),
                    F.col("bounded_name").alias("name")))


def line_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each address line with its lower-cased neighbourhood text (lines pos-3..pos+3)."""
    return _lines(spark, data_dir).filter("is_address").select(*FRAME, "pos", "context")


def link_by_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each address line with the first page link whose bare domain appears around it."""
    return _lines(spark, data_dir).filter("is_address").select(*FRAME, "pos", F.col("context_link").alias("website"))


def link_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each finder candidate with the first link containing a word of its name."""
    return _lines(spark, data_dir).filter("strict").select(*FRAME, "pos", F.col("name_link").alias("website"))


def line_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-harvested listings of every frame, deduplicated per frame."""
    return Hv.line_listings(_lines(spark, data_dir))


def best_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, the frame yielding the most line listings (a later frame wins a tie)."""
    # stored, so that the pages are parsed once for both uses
    outlines = cut_lineage(_linked_outlines(spark, data_dir), "outlines")
    return Hv.best_frames(outlines, Hv.annotated_lines(outlines))


def harvest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings of each page's best frame, written as the line-harvest listing table."""
    rows = Hv.harvest_lines(_lines(spark, data_dir))
    out = write_table(rows, spark, "harvest_lines")
    per_frame = write_table(out.groupBy(*FRAME).agg(F.count(F.lit(1)).alias("rows")), spark,
                            "harvest_lines_rows_per_frame")
    report(spark, "harvest_lines", {"rows": out.count(), "frames": per_frame.count()})
    return out


def harvest_medical_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medical listings of each page's best frame, written as the medical list."""
    rows = Hv.harvest_lines(_lines(spark, data_dir), with_category=True)
    return write_table(rows.filter(F.col("category") == "M"), spark, "harvest_medical_lines")


def union_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finder rows of each top document, plus iframe rows when it yields fewer than ten."""
    return Hv.union_frames(_lines(spark, data_dir))


def harvest_finder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings by the finder rule, written as the finder listing table."""
    return write_table(Hv.harvest_finder(_lines(spark, data_dir)), spark, "harvest_finder")


def discover_embed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embedded map of each page (first matching frame-0 iframe, else the fallback)."""
    return P.discover_embed(_outlines(spark, data_dir))


def extract_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing cards: the block around each Get Directions control, with lines and links."""
    return P.extract_cards(_outlines(spark, data_dir)).select(*FRAME, "pos", "lines", "hrefs")


def tag_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adult-use (R) or medical (M) tag of each card by the last heading before it."""
    return P.tag_cards(_outlines(spark, data_dir))


def card_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One listing read out of each card."""
    return Hv.card_listings(P.extract_cards(_outlines(spark, data_dir)))


def card_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Website and phone of each card keyed by name, street and city, the last card winning."""
    return Hv.card_contacts(P.extract_cards(_outlines(spark, data_dir)))


HARVEST_COLUMNS = ("ord", "name", "street", "city", "state", "zip", "website", "phone", "source")


def _card_harvest(spark: SparkSession, cards: DataFrame, name: str, category: str | None) -> DataFrame:
    read, obs = observed(cards, name, cards_read=F.count(F.lit(1)))
    kept = Hv.first_per_key(Hv.card_listings(read)).withColumn("phone", F.lit(None).cast("string"))
    numbered = number_rows(spark, kept, ("page_id", "frame_no", "pos"), name)
    cols = list(HARVEST_COLUMNS)
    if category:
        numbered = numbered.withColumn("category", F.lit(category))
        cols.append("category")
    out = write_table(numbered.select(*cols), spark, name)
    report(spark, name, {"cards_read": obs.get.get("cards_read", 0), "listings_kept": out.count()})
    return out


def harvest_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, deduplicated listings read from map cards, numbered and written."""
    return _card_harvest(spark, P.extract_cards(_outlines(spark, data_dir)), "harvest_cards", None)


def harvest_medical_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medical listings read from map cards, numbered and written as the medical list."""
    cards = P.cards_with_category(_outlines(spark, data_dir)).filter(F.col("category") == "M")
    return _card_harvest(spark, cards, "harvest_medical_cards", "M")
