"""Jobs over the stored listing table: cleaning, selection, keys, URLs and phones.

Each job takes a session and the folder holding the input tables and
returns a DataFrame; none of them needs Python workers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dirweave.config import (BANNED_CRAWL, BANNED_SEARCH, CONTACT_PATHS_URL_FIRST,
                             DIRECTORY_HOSTS, LISTING_COLUMNS, SOCIAL_HOSTS)
from dirweave.functions.phones import normalize_phone
from dirweave.functions.text import is_blank, key_part
from dirweave.functions.urls import (bare_domain, canonical_url, host_matches, url_authority,
                                     url_origin)
from dirweave.operators import listings as L
from dirweave.sources.csv_io import write_listings_csv
from dirweave.sources.published import publish
from dirweave.sources.tables import listings, read_table
from dirweave.session import run_path


def clean_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every blank-like value of the listing columns becomes null."""
    return L.clean_listings(listings(spark, data_dir))


def load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored listing table bound by name, blanks as null, ZIP codes repaired."""
    return L.load_listings(listings(spark, data_dir))


def valid_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a business name and a street or a city."""
    return L.valid_listings(L.clean_listings(listings(spark, data_dir)))


def valid_listings_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with both a business name and a street."""
    return L.valid_listings(L.clean_listings(listings(spark, data_dir)), rule="strict")


def pending_search_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named rows without a website: the input of a website search."""
    return L.pending_rows(L.clean_listings(listings(spark, data_dir)), "search")


def pending_crawl_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a website, phone or not: the input of a site crawl."""
    return L.pending_rows(L.clean_listings(listings(spark, data_dir)), "crawl")


def entity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity key of each listing: trimmed, lower-cased name, street and city."""
    return listings(spark, data_dir).select(
        "ord", *[key_part(c).alias(f"key_{c}") for c in ("name", "street", "city")])


def dedupe_first_name_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """First valid listing per (name, street), as feed and line harvests keep."""
    valid = L.valid_listings(L.clean_listings(listings(spark, data_dir)))
    return L.dedupe_first(valid, ("name", "street"))


def dedupe_first_name_street_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """First valid listing per (name, street, city), as card harvests keep."""
    valid = L.valid_listings(L.clean_listings(listings(spark, data_dir)))
    return L.dedupe_first(valid, ("name", "street", "city"))


def dedupe_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last row per (name, street, city), whole, as the contact merges keep."""
    return L.dedupe_last(L.clean_listings(listings(spark, data_dir)), ("name", "street", "city"))


def normalize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phones as (AAA) BBB-CCCC; anything that is not ten digits becomes null."""
    return listings(spark, data_dir).select("ord", normalize_phone("phone").alias("phone"))


def normalize_phones_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phones as (AAA) BBB-CCCC; other non-blank values kept as trimmed text."""
    return listings(spark, data_dir).select(
        "ord", normalize_phone("phone", keep_invalid=True).alias("phone"))


def canonicalize_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Websites reduced to scheme, host and path, without a trailing slash."""
    return listings(spark, data_dir).select("ord", canonical_url("website").alias("website"))


def canonicalize_urls_keep_slash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Websites reduced to scheme, host and path, trailing slash kept."""
    return listings(spark, data_dir).select(
        "ord", canonical_url("website", strip_slash=False).alias("website"))


def url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host (lower-cased, port kept), origin and bare domain of each website."""
    site = canonical_url("website")
    host = F.lower(url_authority(site))
    return listings(spark, data_dir).select(
        "ord", host.alias("host"), url_origin(site).alias("origin"),
        bare_domain(host).alias("domain"))


def _classify(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    df = listings(spark, data_dir).select("ord", F.lower(url_authority(canonical_url("website")))
                                          .alias("host"))
    return df.select(
        "ord", "host",
        host_matches("host", BANNED_SEARCH, mode).alias("banned_search"),
        host_matches("host", BANNED_CRAWL, mode).alias("banned_crawl"),
        host_matches("host", DIRECTORY_HOSTS, mode).alias("directory"),
        host_matches("host", SOCIAL_HOSTS, mode).alias("social"),
    ).withColumns({c: F.when(F.col("host").isNotNull(), F.col(c))
                   for c in ("banned_search", "banned_crawl", "directory", "social")})


def classify_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag websites as search-banned, crawl-banned, directory or social by host substring."""
    return _classify(spark, data_dir, "substring")


def classify_hosts_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag websites by host suffix, so look-alike hosts are not flagged."""
    return _classify(spark, data_dir, "suffix")


def contact_frontier(spark: SparkSession, data_dir: str,
                     paths: tuple[str, ...] = CONTACT_PATHS_URL_FIRST) -> DataFrame:
    """Ordered contact-page URLs of each listing website."""
    df = L.pending_rows(listings(spark, data_dir).select("ord", "website"), "crawl")
    origin = url_origin(canonical_url("website"))
    return (df.select("ord", origin.alias("origin"),
                      F.posexplode(F.array(*[F.lit(p) for p in paths])).alias("priority", "path"))
            .select("ord", F.col("priority").cast("int"),
                    F.concat("origin", "path").alias("url")))


def export_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listing table as one headed CSV in the fixed column order and ord order.

    It becomes the current ``listings_export``; earlier exports stay readable in their own folders.
    """
    df = listings(spark, data_dir).select("ord", *LISTING_COLUMNS)
    path = run_path(spark, "listings_export")
    write_listings_csv(df, path)
    publish(spark, "listings_export", [path])
    return df


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing source: rows, distinct businesses, and rows with a website or a valid phone.

    A curation report: which harvest or feed contributes how much, and how
    complete its contact details are. Rows without a name are no business. Blank-like values count as missing; a
    phone counts when it formats as ten digits.
    """
    df = L.clean_listings(listings(spark, data_dir))
    key = F.concat_ws("|", key_part("name"), key_part("street"), key_part("city"))
    return (df.groupBy("source")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.countDistinct(F.when(F.col("name").isNotNull(), key)).alias("businesses"),
                 F.count("website").alias("with_website"),
                 F.count(normalize_phone("phone")).alias("with_phone")))


def dedupe_listings_fuzzy_apostrophes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity keys that differ from another only by curly or straight apostrophes, for merging."""
    parts = ("name", "street", "city")
    keys = (entity_keys(spark, data_dir).groupBy(*(f"key_{p}" for p in parts))
            .agg(F.count(F.lit(1)).alias("listings"), F.min("ord").alias("first_ord"))
            .withColumns({f"merged_{p}": F.translate(f"key_{p}", "‘’", "''") for p in parts}))
    merged = [f"merged_{p}" for p in parts]
    return (keys.withColumn("spellings", F.count(F.lit(1)).over(Window.partitionBy(*merged)))
            .filter("spellings > 1")
            .select(*(f"key_{p}" for p in parts), *merged, "listings", "first_ord"))


def regional_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and known businesses for each city and month, from the city's first business on.

    A business is new in the month (UTC) in which it was first harvested. Months without new
    businesses have a row too, up to the latest month of the listing table.
    """
    # days since 1970 don't depend on the session's time zone
    day = F.date_from_unix_date(F.floor(F.unix_seconds("harvested_at") / 86400).cast("int"))
    stored = (read_table(spark, data_dir, "listings", "name", "street", "city", "harvested_at")
              .withColumn("harvested_at", day))
    named = stored.filter(~is_blank("name") & ~is_blank("city"))
    first = (named.groupBy(*(key_part(c).alias(c) for c in ("name", "street", "city")))
             .agg(F.min("harvested_at").alias("first")))
    new = (first.groupBy("city", F.trunc("first", "month").alias("month"))
           .agg(F.count(F.lit(1)).alias("new_businesses")))
    last = stored.agg(F.trunc(F.max("harvested_at"), "month").alias("last"))
    months = (new.groupBy("city").agg(F.min("month").alias("begin")).join(F.broadcast(last))  # one row
              .select("city", F.explode(F.sequence("begin", "last", F.expr("interval 1 month"))).alias("month")))
    so_far = Window.partitionBy("city").orderBy("month")
    return (months.join(new, ["city", "month"], "left").fillna(0, ["new_businesses"])
            .withColumn("total_businesses", F.sum("new_businesses").over(so_far)))
