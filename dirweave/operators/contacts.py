"""Contact details from detail panels, and merging contacts into the listing table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirweave.config import BLOCK_PANEL
from dirweave.functions import html as H
from dirweave.functions.phones import format_phone, text_phones
from dirweave.functions.text import is_blank, key_part
from dirweave.operators.pages import usable_link
from dirweave.session import ship_package

SECTIONS_SCHEMA = ("panel_id bigint, card_ord bigint, name string, street string, city string, "
                   "opened_at timestamp, sections array<struct<idx:int,links:array<string>,text:string>>")

DOC_SCHEMA_EXTRA = ("lines array<string>, links array<string>, iframes array<string>, scripts array<string>, "
                    "head_scripts array<string>")

KEY = ("key_name", "key_street", "key_city")


def document_parts(df: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Lines, link hrefs, iframe and script sources of an ``html`` column; ``keep`` columns carried."""
    ship_package(df.sparkSession)
    schema = df.select(*keep).schema.simpleString()[len("struct<"):-1].replace(":", " ")
    return df.select(*keep, "html").mapInArrow(H.site_page_batches, f"{schema}, {DOC_SCHEMA_EXTRA}")


def panel_sections(panels: DataFrame) -> DataFrame:
    """Panels with their kept contact sections (links and text, in document order)."""
    ship_package(panels.sparkSession)
    cols = ("panel_id", "card_ord", "name", "street", "city", "opened_at", "html")
    return panels.select(*cols).mapInArrow(H.panel_section_batches, SECTIONS_SCHEMA)


def _section_phone(section: Column) -> Column:
    tels = F.filter(section["links"], lambda h: F.lower(h).startswith("tel:"))
    valid_tels = F.filter(F.transform(tels, lambda h: format_phone(h)), lambda p: p.isNotNull())
    return F.coalesce(F.get(valid_tels, 0), F.get(text_phones(section["text"]), 0))


def panel_contacts(panels: DataFrame) -> DataFrame:
    """Website and phone read from each panel, the latest per business key.

    Website: the first usable link over the kept sections. Phone: in the first
    section that has one, its first valid ``tel:`` link, else its first text
    phone.
    """
    s = panel_sections(panels)
    links = F.flatten(F.transform("sections", lambda x: x["links"]))
    website = F.get(F.filter(links, lambda h: usable_link(h, BLOCK_PANEL)), 0)
    phone = F.get(F.filter(F.transform("sections", _section_phone), lambda p: p.isNotNull()), 0)
    rows = (s.select("panel_id", "opened_at", "name", "street", "city",
                     website.alias("website"), phone.alias("phone"))
            .filter(~(is_blank("name") & is_blank("street")))
            .filter(F.col("website").isNotNull() | F.col("phone").isNotNull()))
    keyed = rows.select(key_part("name").alias("key_name"), key_part("street").alias("key_street"),
                        key_part("city").alias("key_city"),
                        F.struct("website", "phone", "panel_id").alias("c"),
                        F.struct("opened_at", "panel_id").alias("o"))
    return (keyed.groupBy(*KEY).agg(F.max_by("c", "o").alias("c"))
            .select(*KEY, "c.website", "c.phone", "c.panel_id"))


def fill_missing(base: DataFrame, contacts: DataFrame) -> DataFrame:
    """Fill blank websites and phones of ``base`` from ``contacts`` on the entity key.

    A left join on the (name, street, city) key: every base row stays, and
    each field is filled independently and only where blank. ``contacts`` must
    hold one row per key (key_name, key_street, key_city, website, phone).
    Adaptive execution broadcasts the contact side when its measured size
    allows and splits a skewed key on the base side otherwise.
    """
    c = contacts.select(*KEY, F.col("website").alias("_c_website"), F.col("phone").alias("_c_phone"))
    keyed = base.withColumns({"key_name": key_part("name"), "key_street": key_part("street"),
                              "key_city": key_part("city")})
    joined = keyed.join(c, list(KEY), "left")
    return (joined
            .withColumn("website_filled", F.col("website").isNull() & F.col("_c_website").isNotNull())
            .withColumn("phone_filled", F.col("phone").isNull() & F.col("_c_phone").isNotNull())
            .withColumn("website", F.coalesce("website", "_c_website"))
            .withColumn("phone", F.coalesce("phone", "_c_phone"))
            .drop(*KEY, "_c_website", "_c_phone"))
