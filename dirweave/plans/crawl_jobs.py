"""Site-crawl jobs over the stored crawl: page phones, site resolution, enrichment, platforms."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dirweave.config import STORED_COLUMNS
from dirweave.operators import crawl as Cr
from dirweave.operators import listings as L
from dirweave.plans.output import report, write_table
from dirweave.operators.site_rounds import crawl_from_nothing
from dirweave.session import cut_lineage, run_path
from dirweave.sources.tables import listings, site_fetches

ENRICHED_COLUMNS = STORED_COLUMNS + ("website_changed", "phone_filled")


def stored_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored responses with their places, for jobs that read only some of the bodies."""
    return Cr.stored_responses(site_fetches(spark, data_dir))


def site_pages(spark: SparkSession, data_dir: str, websites: DataFrame, profile: str,
               heads: DataFrame | None = None) -> DataFrame:
    """The parsed pages that a crawl of ``websites`` can ask for, written once."""
    fetches = stored_crawl(spark, data_dir)
    heads = Cr.latest_heads(fetches) if heads is None else heads
    sites = cut_lineage(Cr.crawl_targets(websites).select("website").distinct(), "crawled_websites")
    return write_table(Cr.site_pages(fetches, heads, sites, profile), spark, "crawl_pages")


def _targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return Cr.crawl_targets(listings(spark, data_dir))


def page_phones_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phones of every loading page from tel: links and text together; the first chosen."""
    return Cr.page_phones(Cr.crawl_pages(site_fetches(spark, data_dir)), "union")


def page_phones_tel_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phones of every loading page, text phones only when no tel: link is valid."""
    return Cr.page_phones(Cr.crawl_pages(site_fetches(spark, data_dir)), "tel_first")


def _resolve(spark: SparkSession, data_dir: str, profile: str) -> DataFrame:
    heads = Cr.latest_heads(stored_crawl(spark, data_dir))
    return Cr.per_site(_targets(spark, data_dir),
                       lambda sites: Cr.resolve_sites(sites, heads, profile), f"resolve_{profile}")


def resolve_sites_origin_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing page of each listing website, origin tried before the full URL."""
    return _resolve(spark, data_dir, "origin_first").select("ord", "landing_url", "site")


def resolve_sites_url_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing page of each listing website, canonical URL tried before its origin."""
    return _resolve(spark, data_dir, "url_first").select("ord", "landing_url", "site")


def _first_contact_phone(spark: SparkSession, data_dir: str, profile: str) -> DataFrame:
    pages = site_pages(spark, data_dir, listings(spark, data_dir), profile)

    def phones(sites: DataFrame) -> DataFrame:
        resolved = Cr.resolve_sites(sites, pages, profile)
        return resolved.select("ord", "website", "landing_url").join(
            Cr.contact_phones(resolved, pages, profile), "ord", "left")

    found = Cr.per_site(_targets(spark, data_dir), phones, f"contact_{profile}")
    return found.filter(F.col("landing_url").isNotNull()).select("ord", "phone")


def first_contact_phone_origin_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone of each resolved site: landing page, else the first contact page with one."""
    return _first_contact_phone(spark, data_dir, "origin_first")


def first_contact_phone_url_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone of each resolved site with tel: links preferred, contact pages on the original origin."""
    return _first_contact_phone(spark, data_dir, "url_first")


def directory_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone and site of listings whose website is a directory page, hopping once to a brand site."""
    on_directory = _targets(spark, data_dir).filter(Cr.on_directory(F.col("website")))
    return Cr.directory_hop(on_directory, site_pages(spark, data_dir, on_directory, "url_first"))


def guess_websites(spark: SparkSession, data_dir: str) -> DataFrame:
    """A responding .com/.org/.net site guessed from the name of listings without a website."""
    return Cr.guess_websites(listings(spark, data_dir), Cr.latest_heads(stored_crawl(spark, data_dir)))


def crawl_sites(spark: SparkSession, listing_rows: DataFrame, fetch: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, str]:
    """Crawl the listings' sites with ``fetch`` and store every answer.

    Returns the answers and the folder of this run, which ``enrich_sites`` takes as ``crawl_dir``.
    """
    folder = run_path(spark, "crawled_sites")
    answers = crawl_from_nothing(listing_rows, fetch, posixpath.join(folder, "rounds"))
    path = posixpath.join(folder, "site_fetches.parquet")
    (answers.withColumn("fetched_at", F.coalesce("fetched_at", F.current_timestamp())).write.parquet(path))
    return spark.read.schema(answers.schema).parquet(path), folder


def stored_answers(fetches: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A fetcher that answers from an earlier crawl: each URL's latest stored response."""
    fetches = Cr.stored_responses(fetches)
    latest = cut_lineage(Cr.with_bodies(fetches, Cr.latest_heads(fetches)).select(
        "request_url", "status", "final_url", "fetched_at", "html"), "latest_responses")
    return lambda urls: latest.join(urls, F.col("request_url") == F.col("url"), "left_semi")


def crawl_listing_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl all listings' sites from nothing, with the stored responses as the web.

    One row for each page that some listing needs, with how many listings need it.
    """
    answers, _ = crawl_sites(spark, listings(spark, data_dir), stored_answers(site_fetches(spark, data_dir)))
    return answers.select("request_url", "status", "final_url", "html", "listings")


def enrich_sites(spark: SparkSession, data_dir: str, profile: str, guess: bool = False,
                 name: str | None = None, crawl_dir: str | None = None) -> DataFrame:
    """Listings with websites replaced by their landing address and blank phones filled.

    Pages come from the crawl stored in ``crawl_dir``, by default that of ``data_dir``.
    """
    name = name or f"enrich_sites_{profile}"
    crawl_dir = crawl_dir or data_dir
    heads = Cr.latest_heads(stored_crawl(spark, crawl_dir))
    base = L.clean_listings(listings(spark, data_dir))
    guessed = None
    if guess:
        g = Cr.guess_websites(base, heads).select("ord", F.col("website").alias("_guess"))
        base = (base.join(g, "ord", "left")
                .withColumn("website", F.coalesce("website", "_guess")))
        guessed = F.col("_guess").isNotNull()
    pages = site_pages(spark, crawl_dir, base, profile, heads)
    enriched = Cr.apply_site_lookup(base, Cr.site_lookup(base, pages, profile))
    if guessed is not None:
        enriched = enriched.withColumn("website_changed", F.col("website_changed") | guessed).drop("_guess")
    out = write_table(enriched.select(*ENRICHED_COLUMNS), spark, name, order_by="ord")
    report(spark, name, Cr.enrichment_stats(out).first().asDict())
    return out


def enrich_sites_origin_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-first crawl: websites replaced by their landing address, blank phones filled."""
    return enrich_sites(spark, data_dir, "origin_first")


def enrich_sites_url_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL-first crawl with a directory hop: canonical landing addresses and blank phones filled."""
    return enrich_sites(spark, data_dir, "url_first")


def enrich_sites_with_guessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-first crawl after giving named listings without a website a responding guess."""
    return enrich_sites(spark, data_dir, "origin_first", guess=True, name="enrich_sites_with_guessing")


def enrichment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters of a URL-first crawl run: rows, websites changed, phones filled, rows changed."""
    return Cr.enrichment_stats(enrich_sites_url_first(spark, data_dir))


def detect_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu platform of each listing's site from its host or its landing page's embeds and links."""
    fetches = stored_crawl(spark, data_dir)
    return Cr.detect_platforms(_targets(spark, data_dir), Cr.latest_heads(fetches),
                               lambda landings: Cr.parse_responses(Cr.page_bodies(fetches, landings)))


def platform_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per menu platform and their share of listings with a website."""
    labels = detect_platforms(spark, data_dir)
    counts = (labels.groupBy(F.coalesce("platform", F.lit("none")).alias("platform"))
              .agg(F.count(F.lit(1)).alias("listings")))
    # one row per platform label: the total is taken over a handful of rows
    total = F.sum("listings").over(Window.partitionBy())
    return counts.select("platform", "listings", (F.col("listings") / total).alias("share"))
