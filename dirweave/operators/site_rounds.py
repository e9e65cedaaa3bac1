"""Crawling websites from nothing, one request for each site and round.

A round asks for the next page of every unsettled site, reads the answers, and decides what each
site needs next: its origin, a contact page, the brand site behind a directory page, or another
guess. So only pages that earlier answers make necessary are requested, sites that share a page
share its answer, and thousands of sites move on at once. Every round is stored, so a lost
executor repeats at most one round's work and no finished request.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirweave.config import CONTACT_PATHS_URL_FIRST, GUESS_SUFFIXES
from dirweave.functions.text import clean_value, is_blank
from dirweave.functions.urls import canonical_url, url_origin
from dirweave.operators.crawl import brand_site, name_slug, on_directory, parse_responses


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _begin(website: Column, hop: bool = True) -> Column:
    """Phase, next URLs and origin of a site whose crawl begins at ``website``."""
    def step(start: Column) -> Column:
        landing = F.array_distinct(F.array(start, url_origin(start)))
        directory = F.coalesce(on_directory(website), F.lit(False)) & F.lit(hop)
        return F.struct(F.when(directory, "directory").otherwise("landing").alias("phase"),
                        F.when(directory, F.array(website)).otherwise(landing).alias("todo"),
                        url_origin(start).alias("origin"))

    return _once(canonical_url(website), step)


def first_steps(listings: DataFrame) -> DataFrame:
    """What to ask for first: one row for each distinct website, or guessed name of listings without one.

    Returns site, listings (how many rows share it), phase, todo and origin.
    """
    website = clean_value("website", nan_aware=True)
    sites = (listings.select(website.alias("site")).filter(F.col("site").isNotNull())
             .groupBy("site").agg(F.count(F.lit(1)).alias("listings")))
    known = sites.select("site", "listings", _begin(F.col("site")).alias("next"))
    guesses = F.struct(F.lit("guess").alias("phase"), F.array(*[
        F.concat(F.lit("https://"), F.col("slug"), F.lit(s)) for s in GUESS_SUFFIXES]).alias("todo"),
        F.lit(None).cast("string").alias("origin"))
    named = (listings.filter(website.isNull() & ~is_blank("name")).select(name_slug("name").alias("slug"))
             .filter(F.length("slug") >= 4).groupBy("slug").agg(F.count(F.lit(1)).alias("listings"))
             .select(F.concat(F.lit("name:"), "slug").alias("site"), "listings", guesses.alias("next")))
    return known.unionByName(named).select("site", "listings", "next.*")


def _next_step() -> Column:
    """Phase, next URLs and origin of a site after the answer to the first URL in its list."""
    def stay(todo: Column) -> Column:
        return F.struct("phase", todo.alias("todo"), "origin")

    contact = F.struct(F.lit("contact").alias("phase"), F.array(*[
        F.concat("origin", F.lit(path)) for path in CONTACT_PATHS_URL_FIRST]).alias("todo"), "origin")
    phase, settled = F.col("phase"), stay(F.array().cast("array<string>"))
    return (F.when(F.col("phone").isNotNull() & (phase != "guess"), settled)
            .when((phase == "guess") & F.col("responds"), _begin(F.col("request_url")))
            .when(phase == "directory", F.when(F.col("brand").isNotNull(), _begin(F.col("brand"), hop=False)).otherwise(settled))
            .when((phase == "landing") & F.col("loads"), contact)
            .otherwise(stay(F.slice("todo", F.lit(2), F.size("todo")))))


def _read(answers: DataFrame) -> DataFrame:
    """What a crawl needs to know of each answer."""
    loads = F.col("status").isNotNull() & (F.col("status") < 400) & F.col("html").isNotNull()
    pages = parse_responses(answers.withColumn("loads", F.coalesce(loads, F.lit(False))))
    phone = F.get("phones_tel_first", 0)
    return pages.select("request_url", F.coalesce(F.col("status") < 400, F.lit(False)).alias("responds"), "loads",
                        phone.alias("phone"), brand_site(phone).alias("brand"))


def crawl_from_nothing(listings: DataFrame, fetch: Callable[[DataFrame], DataFrame], folder: str) -> DataFrame:
    """Request every page that the listings' sites need, each URL once.

    ``fetch`` takes a frame of distinct URLs (url) and returns their answers (request_url, status,
    final_url, fetched_at, html). Rounds are stored in ``folder``, a new one for each crawl.
    Returns the answers with listings, the number of listing rows that needed each page; a URL
    without an answer has nulls.
    """
    spark = listings.sparkSession

    def store(df: DataFrame, table: str, n: int) -> DataFrame:
        path = posixpath.join(folder, table, f"round={n}")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def all_rounds(table: str, like: DataFrame) -> DataFrame:
        return spark.read.schema(like.schema).parquet(posixpath.join(folder, table, "round=*"))

    open_sites, read, n = store(first_steps(listings), "sites", 0), None, 0
    while not open_sites.isEmpty():
        asked = open_sites.select("site", "listings", F.get("todo", 0).alias("url"))
        urls = asked.select("url").distinct()
        if read is not None:
            urls = urls.join(read.withColumnRenamed("request_url", "url"), "url", "left_anti")
        urls = store(urls, "urls", n)
        answers = store(urls.join(fetch(urls).withColumnRenamed("request_url", "url"), "url", "left")
                        .select(F.col("url").alias("request_url"), "status", "final_url", "fetched_at", "html"), "answers", n)
        read = all_rounds("read", store(_read(answers), "read", n))
        step = (open_sites.withColumn("request_url", F.get("todo", 0)).join(read, "request_url")
                .select("site", "listings", _next_step().alias("next")).select("site", "listings", "next.*"))
        n += 1
        open_sites = store(step.filter(F.size("todo") > 0), "sites", n)
    if read is None:  # no listing has a website or a name
        return spark.createDataFrame([], "request_url string, status int, final_url string, fetched_at timestamp, "
                                         "html string, listings bigint")
    needed = (all_rounds("sites", open_sites).select("site", "listings", F.get("todo", 0).alias("request_url")).distinct()
              .groupBy("request_url").agg(F.sum("listings").alias("listings")))
    return all_rounds("answers", answers).join(needed, "request_url")
