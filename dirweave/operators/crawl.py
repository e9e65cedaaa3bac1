"""Site crawl over stored HTTP responses: landing pages, contact pages and phones.

A request for a URL becomes an equi-join to the stored crawl on
``request_url``. Each listing's candidate URLs are exploded with a priority
and the first that loads (and has a phone) is taken with ``min_by``, so
"stop at the first hit" needs no per-row loop. A chain's site shared by many
listings is a hot join key; adaptive execution splits such partitions, and
the crawl side holds one row per URL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from dirweave.config import (BANNED_CRAWL, CONTACT_PATHS_ORIGIN_FIRST, CONTACT_PATHS_URL_FIRST,
                             DIRECTORY_HOSTS, GUESS_SUFFIXES, PHONE_PATTERN, PLATFORM_SIGNATURES)
from dirweave.functions.phones import format_phone
from dirweave.functions.text import clean_value, is_blank
from dirweave.functions.urls import (canonical_url, contains_any, host_matches, resolve_host,
                                     url_authority, url_origin)
from dirweave.operators.contacts import document_parts
from dirweave.session import cut_lineage

PROFILES = {
    # order of tries, slash kept on the start URL, site as landed, contact base, paths, phone policy
    "origin_first": dict(origin_first=True, strip_slash=False, canonical_site=False,
                         base="site", paths=CONTACT_PATHS_ORIGIN_FIRST, policy="union"),
    "url_first": dict(origin_first=False, strip_slash=True, canonical_site=True,
                      base="start", paths=CONTACT_PATHS_URL_FIRST, policy="tel_first"),
}


def stored_responses(fetches: DataFrame) -> DataFrame:
    """A crawl with each response's place, its file and row. A crawl that isn't stored yet is written first."""
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    try:
        return fetches.select("*", *place)
    except AnalysisException:
        return cut_lineage(fetches, "crawl").select("*", *place)


def with_bodies(fetches: DataFrame, places: DataFrame, most_files: int = 10_000) -> DataFrame:
    """Add the html that ``stored_responses`` has at each (file, row) of ``places``; other files aren't opened.

    Beyond ``most_files`` the list of files isn't worth sending along, and all are read.
    """
    names = [r["file"] for r in places.select("file").distinct().limit(most_files + 1).collect()]
    bodies = fetches.select("file", "row", "html")
    if len(names) <= most_files:
        bodies = bodies.filter(F.col("file").isin(names))
    return bodies.join(places, ["file", "row"])


def latest_heads(fetches: DataFrame) -> DataFrame:
    """The latest stored response of each request_url: an index of the crawl without its bodies.

    ``fetches`` comes from ``stored_responses``. Returns request_url, fetched_at, status, final_url, digest (of
    the body, null without one), loads (a non-null status below 400 with a body), file and row. The latest
    fetched_at counts, then the greatest body. All bodies are read once, for their digests; after that only those of
    URLs whose responses differ at their latest time are read, to compare them.
    """
    time = F.unix_micros("fetched_at")
    digest = F.when(F.col("html").isNotNull(), F.xxhash64("html")).alias("digest")
    index = cut_lineage(fetches.select("request_url", "fetched_at", F.struct("status", "final_url", digest).alias("head"),
                                       "file", "row"), "crawl-index")
    ends = cut_lineage(
        index.groupBy("request_url")
        .agg(F.max(F.struct(time.alias("t"), "head", "file", "row")).alias("greatest"),
             F.min(F.struct((-time).alias("t"), "head")).alias("least"), F.max("fetched_at").alias("fetched_at"))
        .withColumn("one", F.col("greatest.head").eqNullSafe(F.col("least.head"))), "latest-responses")
    heads = ends.filter("one").select("request_url", "fetched_at", "greatest.head.*", "greatest.file", "greatest.row")
    tied = ends.filter("not one").select("request_url", "fetched_at")
    if not tied.isEmpty():
        places = index.join(tied, ["request_url", "fetched_at"], "left_semi")
        heads = heads.unionByName(cut_lineage(
            with_bodies(fetches, places).groupBy("request_url", "fetched_at")
            .agg(F.max(F.struct("html", "head.status", "head.final_url", "head.digest", "file", "row")).alias("r"))
            .select("request_url", "fetched_at", "r.status", "r.final_url", "r.digest", "r.file", "r.row"), "tied-responses"))
    return heads.withColumn("loads", F.col("status").isNotNull() & (F.col("status") < 400)
                            & F.col("digest").isNotNull())


def _valid(phones: Column) -> Column:
    return F.filter(F.transform(phones, lambda p: format_phone(p)), lambda p: p.isNotNull())


def crawl_pages(fetches: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Latest response per URL with its parsed page: links, embeds and phones under both policies.

    Columns: request_url, status, final_url, loads, links, iframes, scripts,
    phones_union, phones_tel_first. Pages that do not load carry no parts.
    ``heads``, rows of ``latest_heads``, restricts the pages to those URLs, so no other
    page is parsed.
    """
    if heads is None:
        fetches = stored_responses(fetches)
        heads = latest_heads(fetches)
    return parse_responses(page_bodies(fetches, heads)).unionByName(
        heads.filter("not loads").select("request_url", "status", "final_url", "loads"), allowMissingColumns=True)


def page_bodies(fetches: DataFrame, heads: DataFrame) -> DataFrame:
    """The responses of ``heads`` that load, with their bodies."""
    return with_bodies(fetches, heads.filter("loads")).drop("file", "row")


def _tries(websites: DataFrame, profile: str) -> DataFrame:
    """(url) a crawl asks for first: every website's canonical URL and its origin."""
    start = canonical_url(F.col("website"), strip_slash=PROFILES[profile]["strip_slash"])
    return websites.select(F.explode(F.array(start, url_origin(start))).alias("url"))


def _asked(websites: DataFrame, heads: DataFrame, profile: str) -> DataFrame:
    """Heads of all URLs that a crawl of ``websites`` may ask for, brand sites not included."""
    p = PROFILES[profile]
    tries = _tries(websites, profile)
    base = tries
    if p["base"] == "site":
        base = (heads.filter("loads").join(tries, F.col("request_url") == F.col("url"), "left_semi")
                .select(F.col("final_url").alias("url")))
    contact = base.select(url_origin("url").alias("origin")).distinct().select(
        F.explode(F.array(*[F.concat("origin", F.lit(path)) for path in p["paths"]])).alias("url"))
    urls = tries.union(contact).union(websites.select("website"))
    return heads.join(urls, F.col("request_url") == F.col("url"), "left_semi")


def site_pages(fetches: DataFrame, heads: DataFrame, websites: DataFrame, profile: str,
               parse: Callable[[DataFrame, DataFrame], DataFrame] = crawl_pages) -> DataFrame:
    """Parsed pages, as ``parse`` gives them, that a crawl of ``websites`` can ask for.

    URL-first crawls also get the pages of the brand sites that directory pages lead to.
    """
    asked = cut_lineage(_asked(websites, heads, profile), "asked-pages")
    pages = cut_lineage(parse(fetches, asked), "site_pages")
    if profile == "origin_first":
        return pages
    brands = (pages.filter(on_directory(F.col("request_url")))
              .select(brand_site(F.get("phones_tel_first", 0)).alias("website"))
              .filter(F.col("website").isNotNull()).distinct())
    more = cut_lineage(_asked(brands, heads, profile).join(pages, "request_url", "left_anti"), "asked-pages")
    return pages.unionByName(parse(fetches, more), allowMissingColumns=True)


def parse_responses(latest: DataFrame, *keep: str) -> DataFrame:
    """Parse chosen responses (request_url, status, final_url, html, loads) into page parts and phones; ``keep`` columns carried."""
    body = latest.withColumn("html", F.when(F.col("loads"), F.col("html")))
    parts = document_parts(body, ("request_url", *keep, "status", "final_url", "loads"))
    tel = _valid(F.filter("links", lambda h: h.startswith("tel:")))
    text = _valid(F.regexp_extract_all(F.concat_ws(" ", "lines"), F.lit(PHONE_PATTERN), 0))
    return parts.select(
        "request_url", *keep, "status", "final_url", "loads", "links", "iframes", "scripts",
        F.when(F.col("loads"), F.array_distinct(F.concat(tel, text))).alias("phones_union"),
        F.when(F.col("loads"), F.array_distinct(F.when(F.size(tel) > 0, tel).otherwise(text)))
        .alias("phones_tel_first"))


def page_phones(pages: DataFrame, policy: str) -> DataFrame:
    """(request_url, phones, phone) of every page that loads, under ``policy``."""
    col = {"union": "phones_union", "tel_first": "phones_tel_first"}[policy]
    return (pages.filter("loads")
            .select("request_url", F.col(col).alias("phones"), F.get(col, 0).alias("phone")))


def crawl_targets(listings: DataFrame) -> DataFrame:
    """(ord, website) of listings with a website, trimmed."""
    return (listings.select("ord", clean_value("website", nan_aware=True).alias("website"))
            .filter(F.col("website").isNotNull()))


def resolve_sites(targets: DataFrame, pages: DataFrame, profile: str) -> DataFrame:
    """Landing page of each target website under a crawl profile.

    Returns (ord, website, start, landing_url, site). ``origin_first`` tries
    the origin, then the URL (slash kept) and keeps the landed URL as it is;
    ``url_first`` tries the canonical URL, then its origin, and canonicalises
    the landed URL. With no landing page, site is the input (or start URL).
    """
    p = PROFILES[profile]
    start = canonical_url(F.col("website"), strip_slash=p["strip_slash"])
    t = targets.withColumn("start", start).withColumn("_origin", url_origin(F.col("start")))
    tries = (F.array("_origin", "start") if p["origin_first"] else F.array("start", "_origin"))
    cands = t.select("ord", "website", "start", F.posexplode(tries).alias("priority", "url"))
    loaded = pages.filter("loads").select(F.col("request_url").alias("url"), "final_url",
                                          F.lit(True).alias("_hit"))
    hits = cands.join(loaded, "url", "left")
    pick = F.min_by(F.struct(F.when(F.col("_hit"), F.col("url")).alias("landing"), "final_url"),
                    F.struct(F.col("_hit").isNull(), F.col("priority")))
    best = (hits.groupBy("ord", "website", "start").agg(pick.alias("b"))
            .select("ord", "website", "start", F.col("b.landing").alias("landing_url"),
                    F.col("b.final_url").alias("final_url")))
    landed = canonical_url(F.col("final_url")) if p["canonical_site"] else F.col("final_url")
    fallback = F.col("start") if p["canonical_site"] else F.col("website")
    return best.withColumn("site", F.when(F.col("landing_url").isNotNull(), landed)
                           .otherwise(fallback)).drop("final_url")


def _contact_urls(profile: str) -> Column:
    p = PROFILES[profile]
    base = url_origin(F.col("site") if p["base"] == "site" else F.col("start"))
    return F.array(F.col("landing_url"), *[F.concat(base, F.lit(path)) for path in p["paths"]])


def _first_phone(hits: DataFrame) -> Column:
    return F.min_by("phone", F.when(F.col("phone").isNotNull(), F.col("priority")))


def contact_phones(resolved: DataFrame, pages: DataFrame, profile: str) -> DataFrame:
    """(ord, phone): the landing page's phone, else the first contact page that loads with one."""
    cands = (resolved.filter(F.col("landing_url").isNotNull())
             .select("ord", F.posexplode(_contact_urls(profile)).alias("priority", "url")))
    phones = page_phones(pages, PROFILES[profile]["policy"]).select(F.col("request_url").alias("url"), "phone")
    hits = cands.join(phones, "url", "left")
    return hits.groupBy("ord").agg(_first_phone(hits).alias("phone"))


def site_and_phone(targets: DataFrame, pages: DataFrame, profile: str) -> DataFrame:
    """(ord, website, landing_url, site, phone) of each target under a profile.

    Landing page and contact pages are candidates of one join to the page
    phones, and one aggregation per target keeps the first phone found.
    """
    resolved = resolve_sites(targets, pages, profile)
    urls = F.when(F.col("landing_url").isNotNull(), _contact_urls(profile))
    cands = resolved.select("ord", "website", "landing_url", "site",
                            F.posexplode_outer(urls).alias("priority", "url"))
    phones = page_phones(pages, PROFILES[profile]["policy"]).select(F.col("request_url").alias("url"), "phone")
    hits = cands.join(phones, "url", "left")
    return hits.groupBy("ord", "website", "landing_url", "site").agg(_first_phone(hits).alias("phone"))


def per_site(targets: DataFrame, fn, name: str) -> DataFrame:
    """Apply ``fn`` once per distinct website of ``targets`` and join its rows back by website.

    ``fn`` takes and returns frames keyed by ``ord``; here each website stands
    in as its own key, so a site shared by many listings is crawled once and
    never becomes a hot key in the crawl joins.
    """
    sites = cut_lineage(targets.select("website").distinct().withColumn("ord", F.col("website")), name)
    found = fn(sites).drop("website").withColumnRenamed("ord", "website")
    return targets.join(found, "website", "left")


def site_lookup(websites: DataFrame, pages: DataFrame, profile: str) -> DataFrame:
    """(website, site, phone) for each distinct trimmed website under a crawl profile.

    Every site is resolved and crawled once however many listings share it,
    so a chain's website is no hot key in the crawl joins. URL-first crawls
    send directory websites through the directory hop.
    """
    t = cut_lineage(websites.select(clean_value("website", nan_aware=True).alias("website"))
                    .filter(F.col("website").isNotNull()).distinct()
                    .withColumn("ord", F.col("website")), "crawl_sites")
    if profile == "origin_first":
        found = site_and_phone(t, pages, profile).select("ord", "site", "phone")
    else:
        direct = t.filter(~F.coalesce(on_directory(F.col("website")), F.lit(False)))
        found = (site_and_phone(direct, pages, profile).select("ord", "site", "phone")
                 .unionByName(directory_hop(t, pages)))
    return found.withColumnRenamed("ord", "website")


def sites_for(base: DataFrame, lookup: DataFrame) -> DataFrame:
    """(ord, site, phone) of each listing with a website, from a site lookup table."""
    return (crawl_targets(base).join(lookup, "website", "left")
            .select("ord", "site", "phone"))


def found_sites(base: DataFrame, pages: DataFrame, profile: str) -> DataFrame:
    """(ord, site, phone) for every listing with a website under a crawl profile."""
    return sites_for(base, site_lookup(base, pages, profile))


def _brand_link(h: Column) -> Column:
    """A web link whose host is neither a directory nor a crawl-banned site."""
    return ((h.startswith("http://") | h.startswith("https://"))
            & ~contains_any(F.lower(url_authority(h)), DIRECTORY_HOSTS + BANNED_CRAWL))


def brand_site(phone: Column) -> Column:
    """The first brand link of a loaded directory page, which matters if the page has no phone."""
    return F.when(F.col("loads") & phone.isNull(), F.get(F.filter("links", _brand_link), 0))


def on_directory(website: Column) -> Column:
    return contains_any(F.lower(url_authority(website)), DIRECTORY_HOSTS)


def directory_hop(targets: DataFrame, pages: DataFrame) -> DataFrame:
    """(ord, site, phone) for targets whose website is on a directory host.

    The directory page's own phone wins; failing that the first brand link on
    it (off directory and banned hosts) is resolved and crawled URL-first.
    """
    d = targets.filter(on_directory(F.col("website")))
    page = pages.select(F.col("request_url").alias("website"), "loads",
                        F.get("phones_tel_first", 0).alias("dir_phone"), "links")
    j = (d.join(page, "website", "left")
         .withColumn("loads", F.coalesce("loads", F.lit(False)))
         .withColumn("brand", brand_site(F.col("dir_phone"))))
    hop = site_and_phone(j.filter(F.col("brand").isNotNull())
                         .select("ord", F.col("brand").alias("website")), pages, "url_first")
    hop = hop.select("ord", F.col("site").alias("_hop_site"), F.col("phone").alias("_hop_phone"))
    out = j.join(hop, "ord", "left")
    return out.select(
        "ord",
        F.when(F.col("brand").isNotNull(), F.col("_hop_site")).otherwise(F.col("website")).alias("site"),
        F.when(F.col("brand").isNotNull(), F.col("_hop_phone"))
        .otherwise(F.when(F.col("loads"), F.col("dir_phone"))).alias("phone"))


def name_slug(name: str) -> Column:
    """A business name as it may stand in a domain: its letters a to z and digits only."""
    return F.regexp_replace(F.lower(F.col(name)), "[^a-z0-9]", "")


def guess_websites(listings: DataFrame, pages: DataFrame, suffixes=GUESS_SUFFIXES) -> DataFrame:
    """(ord, website): the first ``https://{slug}{suffix}`` that responds for named rows without a website.

    Guesses are tried once per distinct slug, then joined back to the listings.
    """
    rows = (listings.filter(~is_blank("name") & is_blank("website", nan_aware=True))
            .select("ord", name_slug("name").alias("slug")).filter(F.length("slug") >= 4))
    slugs = rows.select("slug").distinct()
    cands = slugs.select("slug", F.posexplode(F.array(*[
        F.concat(F.lit("https://"), F.col("slug"), F.lit(s)) for s in suffixes])).alias("priority", "url"))
    responds = (pages.filter(F.col("status").isNotNull() & (F.col("status") < 400))
                .select(F.col("request_url").alias("url")))
    best = (cands.join(responds, "url", "left_semi")
            .groupBy("slug").agg(F.min_by("url", "priority").alias("website")))
    return rows.join(best, "slug").select("ord", "website")


def _apply(j: DataFrame) -> DataFrame:
    trimmed = clean_value("website", nan_aware=True)
    changed = F.col("_site").isNotNull() & (F.col("_site") != "") & (
        trimmed.isNull() | (F.col("_site") != trimmed))
    filled = F.col("phone").isNull() & F.col("_phone").isNotNull()
    return (j.withColumn("website_changed", F.coalesce(changed, F.lit(False)))
            .withColumn("phone_filled", filled)
            .withColumn("website", F.when(F.col("website_changed"), F.col("_site"))
                        .otherwise(F.col("website")))
            .withColumn("phone", F.when(F.col("phone_filled"), F.col("_phone"))
                        .otherwise(F.col("phone")))
            .drop("_site", "_phone"))


def apply_crawl(listings: DataFrame, found: DataFrame) -> DataFrame:
    """Overwrite websites that resolved elsewhere and fill blank phones; flag both changes.

    ``found`` holds (ord, site, phone); ``listings`` must be cleaned already.
    """
    f = found.select("ord", F.col("site").alias("_site"), F.col("phone").alias("_phone"))
    return _apply(listings.join(f, "ord", "left"))


def with_site_lookup(listings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add each listing's resolved site and phone (_site, _phone) by its trimmed website.

    Listings without a website have nothing to look up and stay out of the join, where they would
    all share one key.
    """
    f = lookup.select(F.col("website").alias("_w"), F.col("site").alias("_site"),
                      F.col("phone").alias("_phone"))
    keyed = listings.withColumn("_w", clean_value("website", nan_aware=True))
    found = keyed.filter(F.col("_w").isNotNull()).join(f, "_w", "left")
    return found.unionByName(keyed.filter(F.col("_w").isNull()), allowMissingColumns=True).drop("_w")


def apply_found(listings: DataFrame) -> DataFrame:
    """Put the looked-up site and phone into the listing columns."""
    return _apply(listings)


def apply_site_lookup(listings: DataFrame, lookup: DataFrame) -> DataFrame:
    """``apply_crawl`` straight from a (website, site, phone) lookup: one join on the trimmed website."""
    return apply_found(with_site_lookup(listings, lookup))


def enrichment_stats(enriched: DataFrame) -> DataFrame:
    """One row of run counters: rows, websites changed, phones filled, rows changed."""
    return enriched.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("website_changed").alias("websites_changed"),
        F.count_if("phone_filled").alias("phones_filled"),
        F.count_if(F.col("website_changed") | F.col("phone_filled")).alias("rows_changed"))


def platform_label(host: Column, signatures=PLATFORM_SIGNATURES) -> Column:
    """The menu platform that a lower-cased host belongs to, whatever its port."""
    host = F.regexp_replace(host, ":[0-9]*$", "")
    out = F.lit(None).cast("string")
    for sig, label in reversed(signatures):
        out = F.when(host_matches(host, [sig], "suffix"), F.lit(label)).otherwise(out)
    return out


def first_platform(refs: Column, page_host: Column) -> Column:
    """The platform of the first of ``refs`` that belongs to one, resolved against the page's host."""
    labels = F.transform(refs, lambda r: platform_label(resolve_host(r, page_host)))
    return F.get(F.filter(labels, lambda label: label.isNotNull()), 0)


def page_platform() -> Column:
    """The platform that a parsed page (request_url, iframes, scripts, links) embeds, loads or links."""
    refs = F.concat(*[F.coalesce(c, F.array().cast("array<string>")) for c in ("iframes", "scripts", "links")])
    return first_platform(refs, F.lower(url_authority("request_url")))


def website_platform(website: Column) -> Column:
    return platform_label(F.lower(url_authority(canonical_url(website))))


def detect_platforms(targets: DataFrame, heads: DataFrame, parse: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(ord, platform) from the website's host, else the hosts its landing page embeds or links.

    Landing pages are found from the heads alone. ``parse`` gets the heads of those that matter and returns their
    pages; others that it returns do no harm.
    """
    def label(sites: DataFrame) -> DataFrame:
        resolved = cut_lineage(resolve_sites(sites, heads, "url_first")
                               .withColumn("known", website_platform(F.col("website"))), "landing-pages")
        landings = cut_lineage(heads.join(resolved.filter("known is null").select(F.col("landing_url").alias("request_url")),
                                          "request_url", "left_semi"), "landing-heads")
        labels = parse(landings).filter("loads").select(
            F.col("request_url").alias("landing_url"), page_platform().alias("_page"))
        return (resolved.join(labels, "landing_url", "left")
                .select("ord", "website", F.coalesce("known", "_page").alias("platform")))
    return per_site(targets, label, "platform_sites").select("ord", "platform")
