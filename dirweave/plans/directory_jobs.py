"""Directory-level jobs: feed upsert, the end-to-end build, and fetching pending sites."""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirweave.config import CONTACT_PATHS_URL_FIRST, STORED_COLUMNS
from dirweave.functions.phones import normalize_phone
from dirweave.functions.urls import canonical_url, url_origin
from dirweave.operators import contacts as C
from dirweave.operators import crawl as Cr
from dirweave.operators import harvest as Hv
from dirweave.operators import listings as L
from dirweave.operators import pages as P
from dirweave.operators import search as S
from dirweave.operators import upsert as U
from dirweave.operators.ordering import number_rows
from dirweave.plans.crawl_jobs import site_pages
from dirweave.plans.feed_jobs import clean_feed
from dirweave.plans.output import report, write_table
from dirweave.session import cut_lineage, output_root, run_path
from dirweave.sources.csv_io import write_csv
from dirweave.sources.published import current_version, publish
from dirweave.sources.tables import (detail_panels, feed_records, listings, map_pages,
                                     search_pages)
from dirweave.streaming.fetching import resumable_fetch
from dirweave.streaming.jobs import state_dir


def _feed_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_feed(feed_records(spark, data_dir))


def _digest(text: str) -> str:
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def upsert_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the cleaned feed into the deduplicated listing table, writing only touched buckets.

    Each input folder has a directory of its own. It is made from the listings once, and anew when
    their table has changed; later runs only merge the feed into it.
    """
    name = f"directory/{_digest(data_dir)}"
    stored = listings(spark, data_dir)
    rows, sums = stored.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*stored.columns).cast("decimal(38,0)"))).first()
    if U.directory_seed(spark, name) != f"{rows}:{sums}":
        target = L.dedupe_first(L.valid_listings(L.clean_listings(stored)), ("name", "street", "city"))
        U.create_directory(spark, name, target.select(*STORED_COLUMNS), seed=f"{rows}:{sums}")
    report(spark, "upsert_directory", U.upsert_directory(spark, name, _feed_source(spark, data_dir)))
    return U.read_directory(spark, name)


def build_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole directory end to end.

    1. Harvest map cards (tagged R/M by section) and add them after the stored
       listing rows; keep the first row per (name, street, city).
    2. Upsert the cleaned open-data feed: fill blank fields, add new businesses.
    3. Fill blank websites and phones from card contacts, then panel contacts.
    4. Search stored results for named rows still without a website.
    5. Crawl the stored site fetches URL-first: landing addresses, phones.
    6. Format phones, number the rows and write Parquet and CSV.
    """
    base = L.clean_listings(listings(spark, data_dir))
    max_ord = base.agg(F.max("ord")).first()[0] or 0
    # pages are parsed once and the outline is shared by the harvest and the contact merge
    outlines = cut_lineage(P.frame_outlines(map_pages(spark, data_dir)), "build_outlines")
    cards = P.cards_with_category(outlines)
    harvested = (Hv.card_listings(cards.drop("category"))
                 .join(cards.select("page_id", "frame_no", "pos", "category"),
                       ["page_id", "frame_no", "pos"], "left"))
    first_cards = number_rows(spark, Hv.first_per_key(harvested), ("page_id", "frame_no", "pos"),
                              "build_cards")
    card_rows = first_cards.select(
        (F.col("ord") + F.lit(max_ord)).alias("ord"), "name", "street", "city", "state", "zip",
        "website", F.lit(None).cast("string").alias("phone"), "source", "category")
    rows = L.dedupe_first(L.valid_listings(base.unionByName(card_rows)), ("name", "street", "city"))

    name = f"build_directory/merged-{_digest(data_dir)}"
    U.create_directory(spark, name, rows.select(*STORED_COLUMNS))
    merged = U.upsert_directory(spark, name, _feed_source(spark, data_dir))
    directory = U.read_directory(spark, name)

    card_contacts = Hv.latest_per_key(Hv.card_contact_rows(
        P.extract_cards(outlines), "loose", normalize=True))
    filled = C.fill_missing(directory, card_contacts.select(*C.KEY, "website", "phone"))
    filled = C.fill_missing(filled.drop("website_filled", "phone_filled"),
                            C.panel_contacts(detail_panels(spark, data_dir)))
    filled = write_table(filled.drop("website_filled", "phone_filled"), spark,
                         "build_directory/contacts")

    results = S.latest_results(S.search_anchors(search_pages(spark, data_dir)))
    # businesses added from the feed are numbered after every listed one, by rec_id
    last_ord = filled.agg(F.max("ord")).first()[0] or 0
    added = number_rows(spark, filled.filter(F.col("ord").isNull()).drop("ord"), ("rec_id",),
                        "build_added", column="_n")
    full = (filled.filter(F.col("ord").isNotNull())
            .unionByName(added.withColumn("ord", F.col("_n") + F.lit(last_ord)).drop("_n")))
    picks = S.pick_best_sites(S.search_queries(full), results)
    searched = write_table(S.fill_websites(full, picks).drop("website_filled"), spark,
                           "build_directory/searched")

    pages = site_pages(spark, data_dir, searched, "url_first")
    enriched = Cr.apply_site_lookup(searched, Cr.site_lookup(searched, pages, "url_first"))
    final = enriched.withColumn("phone", normalize_phone("phone", keep_invalid=True))
    out = write_table(final.select(*STORED_COLUMNS, "rec_id", "website_changed", "phone_filled"),
                      spark, "build_directory/final", order_by="ord")
    csv = run_path(spark, "build_directory/csv")
    write_csv(out, csv)
    publish(spark, "build_directory/csv", [csv])
    stats = Cr.enrichment_stats(out).first().asDict()
    stats.update(merged)
    report(spark, "build_directory", stats)
    return out


def fetch_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every pending site and its contact pages over HTTP and store the responses.

    Pending URLs are each listing website's canonical form, its origin and
    its contact pages. Requests that fail are stored as misses. A run that was stopped is taken up by
    the next call; after a finished one the next call fetches everything anew.
    """
    sites = Cr.crawl_targets(listings(spark, data_dir)).select(canonical_url("website").alias("start"))
    origin = url_origin(F.col("start"))
    urls = sites.select(F.explode(F.array("start", origin, *[
        F.concat(origin, F.lit(p)) for p in CONTACT_PATHS_URL_FIRST])).alias("url"))
    root = state_dir(spark, "fetch_pages", data_dir)
    finished = posixpath.relpath(root, output_root(spark))
    number = current_version(spark, finished)[0]
    run = posixpath.join(root, f"run-{number + 1}")
    responses = resumable_fetch(urls, run)
    publish(spark, finished, [run], after=number)
    publish(spark, "fetched_pages", [run])
    return responses
