"""Jobs on whole businesses: master records, phone checks, history, reconciliation, publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirweave.functions.phones import normalize_phone
from dirweave.functions.text import key_part, strip_ws
from dirweave.functions.urls import bare_domain, canonical_url, lower_site, url_authority
from dirweave.operators import businesses as B
from dirweave.operators import contacts as C
from dirweave.operators import crawl as Cr
from dirweave.operators import listings as L
from dirweave.operators import search as S
from dirweave.operators.feed import normalize_records
from dirweave.plans.contact_jobs import card_contacts_for_merge
from dirweave.plans.crawl_jobs import site_pages
from dirweave.plans.feed_jobs import clean_feed
from dirweave.plans.output import report, write_table
from dirweave.plans.search_jobs import search_results
from dirweave.session import cut_lineage
from dirweave.sources.csv_io import read_listings
from dirweave.sources.feed import read_open_data
from dirweave.sources.tables import detail_panels, feed_records, listings
from dirweave.streaming import jobs as St

NAME_AND_PLACE = ("name", "street", "city")
PHONE_SOURCES = ("listings", "feed", "cards", "panels", "site")


def merge_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One master record for each business; a table that maps every listing to its business is written."""
    rows = listings(spark, data_dir)
    members = write_table(B.business_members(rows), spark, "business_members")
    return B.master_records(rows, members)


def verify_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every business's phones, the sources that give them, and which phone is confirmed."""
    rows = L.clean_listings(listings(spark, data_dir))
    pages = site_pages(spark, data_dir, rows, "url_first")
    sites = Cr.crawl_targets(rows).join(Cr.site_lookup(rows, pages, "url_first"), "website").select("ord", "phone")

    def claims(df: DataFrame, source: str) -> DataFrame:
        keys = [F.col(k) if k in df.columns else key_part(k.removeprefix("key_")).alias(k) for k in C.KEY]
        return df.select(*keys, normalize_phone("phone").alias("phone"), F.lit(source).alias("source"))

    by_source = (rows, normalize_records(feed_records(spark, data_dir)), card_contacts_for_merge(spark, data_dir),
                 C.panel_contacts(detail_panels(spark, data_dir)), rows.drop("phone").join(sites, "ord"))
    all_claims = claims(by_source[0], PHONE_SOURCES[0])
    for df, source in zip(by_source[1:], PHONE_SOURCES[1:], strict=True):
        all_claims = all_claims.unionByName(claims(df, source))
    return B.confirm_phones(all_claims, PHONE_SOURCES)


def business_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business's details over time, kept current from the feed records that have arrived.

    A run reads and cleans only records that arrived since the last one; late records take
    their place in time.
    """
    root = St.state_dir(spark, "business_history", data_dir)
    rows = St.keep_history(spark, St.arriving(spark, data_dir, "feed_records"), root)
    return write_table(B.business_versions(rows), spark, "business_history")


def reconcile_files(spark: SparkSession, listings_csv: str, export_json: str | None,
                    export_csv: str | None = None) -> DataFrame:
    """Compare a curated listing file with an official export: what is missing on either side or changed.

    The export is read from its JSON file, or from its CSV form if that fails.
    """
    listed = L.dedupe_first(L.valid_listings(L.load_listings(read_listings(spark, listings_csv))), NAME_AND_PLACE)
    return B.compare_sides(listed, clean_feed(read_open_data(spark, export_json, export_csv)))


def publish_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The finished directory: every distinct dispensary once, with website, phone and menu platform."""
    kept = L.dedupe_first(L.valid_listings(L.clean_listings(listings(spark, data_dir))), NAME_AND_PLACE)
    searched = S.fill_websites(kept, S.pick_best_sites(S.search_queries(kept), search_results(spark, data_dir)))
    base = cut_lineage(searched.drop("website_filled").withColumn("website", lower_site("website")), "publishable")
    pages = site_pages(spark, data_dir, base, "url_first")
    final = Cr.apply_site_lookup(base, Cr.site_lookup(base, pages, "url_first"))
    platforms = Cr.detect_platforms(Cr.crawl_targets(base), pages, lambda _: pages)
    out = write_table(final.join(platforms, "ord", "left").select(
        "ord", strip_ws("name").alias("dispensary_name"), strip_ws("street").alias("address"),
        strip_ws("city").alias("city"), bare_domain(F.lower(url_authority(canonical_url("website")))).alias("website"),
        normalize_phone("phone", keep_invalid=True).alias("phone"), "platform"), spark, "published_directory", order_by="ord")
    report(spark, "publish_directory", out.agg(*[F.count(c).alias(c) for c in ("ord", "website", "phone", "platform")])
           .first().asDict())
    return out
