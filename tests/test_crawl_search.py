"""Crawl, search and merge operators on small made-up tables."""

import datetime

from pyspark.sql import functions as F

from dirweave.operators import contacts as C
from dirweave.operators import crawl as Cr
from dirweave.operators import listings as L

T0 = datetime.datetime(2025, 1, 1)
FETCH = "request_url string, status int, final_url string, fetched_at timestamp, html string"


def fetches(spark, rows):
    return spark.createDataFrame([(u, s, f, T0 + datetime.timedelta(minutes=i), h)
                                  for i, (u, s, f, h) in enumerate(rows)], FETCH)


def targets(spark, rows):
    return spark.createDataFrame(rows, "ord long, website string")


def test_latest_response_wins_and_phone_policies(spark):
    rows = fetches(spark, [
        ("https://a.example", 200, "https://a.example", "<p>old 609-555-0100</p>"),
        ("https://a.example", 200, "https://a.example",
         '<a href="tel:+1-201-555-0111">call</a><p>Text (609) 555-0122</p>'),
        ("https://b.example", 503, "https://b.example", None),
    ])
    pages = Cr.crawl_pages(rows)
    union = {r["request_url"]: r["phones"] for r in Cr.page_phones(pages, "union").collect()}
    tel = {r["request_url"]: r["phone"] for r in Cr.page_phones(pages, "tel_first").collect()}
    assert union == {"https://a.example": ["(201) 555-0111", "(609) 555-0122"]}
    assert tel == {"https://a.example": "(201) 555-0111"}


def test_profiles_differ_on_deep_links_and_contact_paths(spark):
    pages = Cr.crawl_pages(fetches(spark, [
        ("https://shop.example", 200, "https://shop.example", "<p>home</p>"),
        ("https://shop.example/menu", 200, "https://shop.example/menu", "<p>menu</p>"),
        ("https://shop.example/store", 200, "https://shop.example/store", "<p>(609) 555-0101</p>"),
        ("https://shop.example/about", 200, "https://shop.example/about", "<p>(609) 555-0199</p>"),
    ]))
    t = targets(spark, [(1, "https://shop.example/menu/")])
    origin_first = Cr.site_and_phone(t, pages, "origin_first").first()
    url_first = Cr.site_and_phone(t, pages, "url_first").first()
    assert (origin_first["landing_url"], origin_first["phone"]) == ("https://shop.example", "(609) 555-0199")
    assert (url_first["landing_url"], url_first["phone"]) == ("https://shop.example/menu", "(609) 555-0101")


def test_redirect_replaces_website_but_keeps_phone(spark):
    pages = Cr.crawl_pages(fetches(spark, [
        ("https://old.example", 200, "https://www.new.example/", "<p>(609) 555-0101</p>")]))
    base = spark.createDataFrame([(1, "A", "old.example", "(201) 555-0100")],
                                 "ord long, name string, website string, phone string")
    out = Cr.apply_crawl(base, Cr.found_sites(base, pages, "url_first")).first()
    assert (out["website"], out["phone"], out["website_changed"], out["phone_filled"]) == \
        ("https://www.new.example/", "(201) 555-0100", True, False)


def test_directory_page_phone_or_hop(spark):
    pages = Cr.crawl_pages(fetches(spark, [
        ("https://weedmaps.com/d/1", 200, "https://weedmaps.com/d/1",
         '<a href="tel:6095550101">c</a><a href="https://brand.example/">brand</a>'),
        ("https://weedmaps.com/d/2", 200, "https://weedmaps.com/d/2",
         '<a href="https://leafly.com/x">l</a><a href="https://brand2.example/">brand</a>'),
        ("https://brand2.example", 200, "https://brand2.example", "<p>(201) 555-0102</p>"),
    ]))
    t = targets(spark, [(1, "https://weedmaps.com/d/1"), (2, "https://weedmaps.com/d/2")])
    got = {r["ord"]: (r["site"], r["phone"]) for r in Cr.directory_hop(t, pages).collect()}
    assert got == {1: ("https://weedmaps.com/d/1", "(609) 555-0101"),
                   2: ("https://brand2.example", "(201) 555-0102")}


def test_guesses_need_a_long_slug_and_a_response(spark):
    pages = Cr.crawl_pages(fetches(spark, [
        ("https://mapleleaf.org", 200, "https://mapleleaf.org", "<p>x</p>"),
        ("https://mapleleaf.net", 200, "https://mapleleaf.net", "<p>x</p>"),
        ("https://a1.com", 200, "https://a1.com", "<p>x</p>")]))
    rows = spark.createDataFrame([(1, "Maple Leaf!", None), (2, "A-1!", None), (3, "Maple Leaf", "x.example")],
                                 "ord long, name string, website string")
    got = {r["ord"]: r["website"] for r in Cr.guess_websites(rows, pages).collect()}
    assert got == {1: "https://mapleleaf.org"}


ANCHORS = "search_id long, query string, searched_at timestamp, anchors array<struct<layout:string,href:string>>"


def test_fill_missing_never_overwrites(spark):
    base = spark.createDataFrame([(1, "Shop", "1 Main St", "Trenton", None, "(609) 555-0100")],
                                 "ord long, name string, street string, city string, website string, phone string")
    contacts = spark.createDataFrame([("shop", "1 main st", "trenton", "https://shop.example", "(201) 555-0100")],
                                     "key_name string, key_street string, key_city string, website string, phone string")
    out = C.fill_missing(base, contacts).first()
    assert (out["website"], out["phone"]) == ("https://shop.example", "(609) 555-0100")


def test_dedupe_first_and_last(spark):
    df = spark.createDataFrame([
        (1, "Shop", "1 Main St", "Trenton", "(609) 555-0100"),
        (2, "SHOP ", "1 main st", "Camden", None),
        (3, "shop", "1 Main St", "Trenton", None),
    ], "ord long, name string, street string, city string, phone string")
    assert L.dedupe_first(df, ("name", "street")).count() == 1
    assert L.dedupe_first(df, ("name", "street", "city")).count() == 2
    last = {r["ord"]: r["phone"] for r in L.dedupe_last(df, ("name", "street", "city")).collect()}
    assert last == {2: None, 3: None}


def test_only_files_with_wanted_pages_are_read(spark, tmp_path):
    # made-up responses, one file for each site; the last site has two responses at its latest time
    sites = [(f"https://s{i}.example", 200, f"https://s{i}.example/", T0, f"<p>{i}</p>") for i in range(6)]
    for row in [*sites, (*sites[5][:4], "<p>zz</p>")]:
        spark.createDataFrame([row], FETCH).coalesce(1).write.mode("append").parquet(str(tmp_path / "crawl"))
    crawl = Cr.stored_responses(spark.read.parquet(str(tmp_path / "crawl")))
    heads = Cr.latest_heads(crawl)
    assert heads.count() == 6
    wanted = heads.filter(F.col("request_url").isin("https://s2.example", "https://s5.example"))
    files = {r["file"] for r in wanted.collect()}
    for part in (tmp_path / "crawl").glob("*.parquet"):
        if part.name not in {f.rsplit("/", 1)[1] for f in files}:
            part.write_bytes(b"made unreadable for this test")
    assert {r["html"] for r in Cr.page_bodies(crawl, wanted).collect()} == {"<p>2</p>", "<p>zz</p>"}
    # the index alone tells which pages load, without any body
    assert "html" not in heads._jdf.queryExecution().optimizedPlan().toString()
