"""Menu platforms over repeated crawl runs: which one a site uses now, and which sites switched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dirweave.functions.urls import url_authority
from dirweave.operators import crawl as Cr
from dirweave.operators.contacts import document_parts
from dirweave.session import cut_lineage
from dirweave.sources.tables import listings, read_table


def _page_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The platform of every response that loads, as a whole page and of the scripts in its head.

    Pages are read where they are stored, so only these short labels are shuffled.
    """
    loaded = read_table(spark, data_dir, "run_fetches").filter("status < 400 and html is not null")
    parts = document_parts(loaded, ("request_url", "run_no", "fetched_at", "fetch_id"))
    return parts.select("request_url", "run_no", "fetched_at", "fetch_id", F.struct(
        Cr.page_platform().alias("platform"),
        Cr.first_platform(F.col("head_scripts"), F.lower(url_authority("request_url"))).alias("head_platform")).alias("found"))


def platform_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites whose menu platform differs from that of their last earlier run with a page.

    A run's latest page counts. Runs follow each other by number, as they overlap in time.
    """
    pages = (_page_platforms(spark, data_dir).groupBy("request_url", "run_no")
             .agg(F.max_by("found", F.struct("fetched_at", "fetch_id")).alias("found")))
    label = F.coalesce(Cr.website_platform(F.col("request_url")), "found.platform", F.lit("none"))
    runs = Window.partitionBy("request_url").orderBy("run_no")
    return (pages.select("request_url", "run_no", label.alias("to_platform"))
            .withColumns({"previous_run": F.lag("run_no").over(runs), "from_platform": F.lag("to_platform").over(runs)})
            .filter("from_platform != to_platform")
            .select("request_url", "run_no", "previous_run", "from_platform", "to_platform"))


def detect_platforms_scripts_in_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu platform of each listing's site from its latest crawled page, and that of the page head alone."""
    pages = cut_lineage(
        _page_platforms(spark, data_dir).groupBy("request_url")
        .agg(F.max_by("found", F.struct("run_no", "fetched_at", "fetch_id")).alias("found"))
        .select("request_url", F.col("request_url").alias("final_url"), F.lit(True).alias("loads"), "found"), "page_platforms")

    def label(sites: DataFrame) -> DataFrame:
        landed = Cr.resolve_sites(sites, pages, "url_first")
        return (landed.join(pages.select(F.col("request_url").alias("landing_url"), "found"), "landing_url", "left")
                .select("ord", "website", F.coalesce(Cr.website_platform(F.col("website")), "found.platform").alias("platform"),
                        "found.head_platform"))

    return Cr.per_site(Cr.crawl_targets(listings(spark, data_dir)), label, "platform_sites").select(
        "ord", "platform", "head_platform")
