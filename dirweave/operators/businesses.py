"""One business told from many rows: merging its listings, checking its phones, keeping its history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dirweave.config import BUTTON_LABELS, CATEGORY_LABELS, DIRECTORY_HOSTS, SOCIAL_HOSTS
from dirweave.functions.phones import normalize_phone
from dirweave.functions.text import key_part, strip_ws
from dirweave.functions.urls import bare_domain, canonical_url, contains_any, lower_site, url_authority
from dirweave.operators import listings as L
from dirweave.operators.components import connected_components

KEY = ("key_name", "key_street", "key_city")
DETAILS = ("city", "state", "zip", "phone", "website")


def _plain(c: str) -> Column:
    """Text as it is compared: trimmed, lower case, straight apostrophes; null stays null."""
    return F.translate(F.lower(strip_ws(c)), "‘’", "''")


def is_business_name(c: str) -> Column:
    """False for the labels of card buttons and section headings, which harvests take for names."""
    headings = [h for labels in CATEGORY_LABELS.values() for h in labels]
    return ~F.lower(strip_ws(c)).isin(*BUTTON_LABELS, *headings)


def business_members(listings: DataFrame) -> DataFrame:
    """(ord, business_id) for every listing; business_id is the smallest ord of its business.

    Listings at the same street and city are one business when they share a name, a valid
    phone or the domain of a site of their own (no social or directory site). Such links
    chain. Each shared value links its listings to the first of them, so a value that very
    many listings share gives one link for each, not one for each pair.
    """
    host = F.col("host")
    shared = F.array(
        F.struct(F.lit("name").alias("kind"), F.when(is_business_name("name"), F.col("name")).alias("value")),
        F.struct(F.lit("phone").alias("kind"), F.col("phone").alias("value")),
        F.struct(F.lit("domain").alias("kind"),
                 F.when(~contains_any(host, SOCIAL_HOSTS + DIRECTORY_HOSTS), bare_domain(host)).alias("value")))
    place = ("street", "city")
    rows = (L.clean_listings(listings)
            .select("ord", *[_plain(c).alias(c) for c in ("name", *place)], normalize_phone("phone").alias("phone"),
                    lower_site("website").alias("website"))
            .withColumn("host", F.lower(url_authority(canonical_url("website"))))
            .select("ord", *place, F.inline(shared))
            .dropna(subset=[*place, "value"]))
    first = rows.groupBy(*place, "kind", "value").agg(F.min("ord").alias("first"), F.count(F.lit(1)).alias("n"))
    links = rows.join(first.filter("n > 1"), [*place, "kind", "value"]).select(F.col("ord").alias("a"), F.col("first").alias("b"))
    roots = connected_components(links).withColumnRenamed("node", "ord")
    return (listings.select("ord").join(roots, "ord", "left")
            .select("ord", F.coalesce("root", "ord").alias("business_id")))


def master_records(listings: DataFrame, members: DataFrame) -> DataFrame:
    """One record for each business: every field from the first listing, by ord, that has it."""
    rows = L.load_listings(listings).withColumn("phone", normalize_phone("phone")).join(members, "ord")

    def first(value: Column, where: Column) -> Column:
        return F.min_by(value, F.when(where, F.col("ord")))

    named = F.col("name").isNotNull()
    kept = [first(strip_ws(c), F.col(c).isNotNull()).alias(c)
            for c in ("street", "city", "state", "zip", "website", "phone", "category")]
    return rows.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.coalesce(first(strip_ws("name"), named & is_business_name("name")), first(strip_ws("name"), named)).alias("name"),
        *kept)


def confirm_phones(claims: DataFrame, sources: tuple[str, ...]) -> DataFrame:
    """Each business's phones with the sources that give them, and which phone is confirmed.

    ``claims`` holds (key_name, key_street, key_city, phone, source) in any number of repeats. A
    phone is confirmed if two sources or more give it and every other phone of the business
    has fewer. ``sources`` sets their order.
    """
    order = F.array(*map(F.lit, sources))
    phones = (claims.filter((F.col("key_name") != "") & F.col("phone").isNotNull())
              .groupBy(*KEY, "phone").agg(F.collect_set("source").alias("found"))
              .withColumn("sources", F.filter(order, lambda s: F.array_contains("found", s)))
              .withColumn("n", F.size("sources")))
    of_business = Window.partitionBy(*KEY)
    return (phones.withColumn("most", F.max("n").over(of_business))
            .withColumn("leaders", F.count_if(F.col("n") == F.col("most")).over(of_business))
            .select(*KEY, "phone", "sources",
                    ((F.col("n") >= 2) & (F.col("n") == F.col("most")) & (F.col("leaders") == 1)).alias("confirmed")))


def history_rows(parsed: DataFrame) -> DataFrame:
    """Feed records as history entries: business key, time and cleaned details; unusable ones left out."""
    usable = F.col("parsed") & L.is_valid()
    return parsed.filter(usable).select(
        key_part("name").alias("key_name"), key_part("street").alias("key_street"), "rec_id", "received_at",
        "city", "state", L.repair_zip("zip").alias("zip"), normalize_phone("phone").alias("phone"),
        canonical_url("website").alias("website"))


def business_versions(rows: DataFrame) -> DataFrame:
    """What each business's details were and from when until when, one row for each change.

    Records follow each other by received_at, then rec_id, whenever they were taken in.
    """
    in_time = Window.partitionBy("key_name", "key_street").orderBy("received_at", "rec_id")
    details = F.struct(*DETAILS)
    return (rows.withColumn("_before", F.lag(details).over(in_time))
            .filter(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(details))
            .select("key_name", "key_street", F.row_number().over(in_time).alias("version"), "rec_id", *DETAILS,
                    F.col("received_at").alias("valid_from"), F.lead("received_at").over(in_time).alias("valid_to")))


def compare_sides(listed: DataFrame, official: DataFrame) -> DataFrame:
    """Match two listing tables by name, street and city, and tell which details differ.

    Both hold one row for each key. Returns the key, status (listed only, official only, changed
    or same), changes (of zip, website and phone, those with different values) and the listed ord.
    """
    def side(df: DataFrame, *carry: str) -> DataFrame:
        row = F.struct(*carry, L.repair_zip(strip_ws("zip")).alias("zip"), canonical_url("website").alias("website"),
                       normalize_phone("phone").alias("phone"))
        return df.select(*[key_part(c).alias(f"key_{c}") for c in ("name", "street", "city")], row.alias("row"))

    both = side(listed, "ord").withColumnRenamed("row", "l").join(
        side(official).withColumnRenamed("row", "o"), list(KEY), "full_outer")
    differs = F.array(*[F.when(F.col(f"l.{c}") != F.col(f"o.{c}"), F.lit(c)) for c in ("zip", "website", "phone")])
    changes = F.filter(differs, lambda c: c.isNotNull())
    status = (F.when(F.col("o").isNull(), "listed only").when(F.col("l").isNull(), "official only")
              .when(F.size(changes) > 0, "changed").otherwise("same"))
    return both.select(*KEY, status.alias("status"), changes.alias("changes"), F.col("l.ord").alias("ord"))
