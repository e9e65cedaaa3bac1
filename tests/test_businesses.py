"""Jobs on whole businesses, on rows made up for these tests."""

import datetime

import pytest

from dirweave.functions.html import Document
from dirweave.operators import businesses as B
from dirweave.plans import business_jobs, crawl_jobs, platform_jobs
from dirweave.sources.csv_io import CSV_OPTIONS

LISTING = ("ord long, name string, street string, city string, state string, zip string, website string, "
           "phone string, source string, category string")


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_listings_of_one_business_are_merged(spark):
    listings = spark.createDataFrame([
        (1, "Get Directions", "1 Main St", "Salem", "NJ", "7304", None, "(609) 555-0101", "a", None),
        (2, " Joe’s Leaf ", "1 main st ", "SALEM", "NJ", None, "HTTPS://www.joes.example/x", "609 555 0101", "a", "R"),
        (3, "Joe's Leaf", "1 Main St", "Salem", "NJ", None, None, "nan", "a", None),
        (4, "Other", "1 Main St", "Salem", "NJ", None, "joes.example", None, "a", None),
        (5, "Joe's Leaf", "2 Main St", "Salem", "NJ", None, None, None, "a", None),
        (6, "Get Directions", "1 Main St", "Salem", "NJ", None, "https://facebook.com/a", None, "a", None),
        (7, "Get Directions", "1 Main St", "Salem", "NJ", None, "https://facebook.com/b", None, "a", None),
        (8, None, None, None, None, None, None, None, "a", None),
    ], LISTING)
    members = B.business_members(listings)
    assert rows(members, "ord") == [(1, 1), (2, 1), (3, 1), (4, 1), (5, 5), (6, 6), (7, 7), (8, 8)]
    first = B.master_records(listings, members).orderBy("business_id").first()
    assert first.asDict() == {
        "business_id": 1, "listings": 4, "name": "Joe’s Leaf", "street": "1 Main St", "city": "Salem", "state": "NJ",
        "zip": "07304", "website": "HTTPS://www.joes.example/x", "phone": "(609) 555-0101", "category": "R"}


def test_a_phone_is_confirmed_if_more_sources_give_it_than_any_other(spark):
    claims = spark.createDataFrame(
        [("a", "", "", "1", "site"), ("a", "", "", "1", "feed"), ("a", "", "", "1", "feed"), ("a", "", "", "2", "cards"),
         ("b", "", "", "1", "feed"), ("b", "", "", "1", "site"), ("b", "", "", "2", "feed"), ("b", "", "", "2", "cards"),
         ("c", "", "", "1", "feed"), ("", "", "", "1", "feed"), ("c", "", "", None, "site")],
        "key_name string, key_street string, key_city string, phone string, source string")
    found = B.confirm_phones(claims, ("feed", "cards", "site")).select("key_name", "phone", "sources", "confirmed")
    assert rows(found, "key_name", "phone") == [
        ("a", "1", ["feed", "site"], True), ("a", "2", ["cards"], False),
        ("b", "1", ["feed", "site"], False), ("b", "2", ["feed", "cards"], False), ("c", "1", ["feed"], False)]


def feed(spark, folder, *records):
    start = datetime.datetime(2025, 1, 1)
    data = [(i, 0, start + datetime.timedelta(days=day), payload) for i, day, payload in records]
    (spark.createDataFrame(data, "rec_id long, batch_no int, received_at timestamp, payload string")
     .coalesce(1).write.mode("append").parquet(f"{folder}/feed_records.parquet"))


def test_history_takes_in_late_records_and_repeats_unchanged(spark, tmp_path):
    entry = '{"name": "%s", "address": "1 Main St", "city": "%s"}'
    feed(spark, tmp_path, (1, 1, entry % ("Leaf", "Salem")), (2, 5, entry % ("LEAF", "Salem")), (3, 6, "no json"))
    seen = ["key_name", "version", "rec_id", "city"]

    def history():
        return rows(business_jobs.business_history(spark, str(tmp_path)).select(*seen), "version")

    assert history() == history() == [("leaf", 1, 1, "Salem")]
    feed(spark, tmp_path, (4, 3, entry % ("Leaf", "Trenton")))
    assert history() == [("leaf", 1, 1, "Salem"), ("leaf", 2, 4, "Trenton"), ("leaf", 3, 2, "Salem")]


@pytest.mark.parametrize("as_csv", [False, True])
def test_files_are_reconciled(spark, tmp_path, as_csv):
    listed = [(1, "Leaf", "1 Main St", "Salem", "NJ", "7304", "leaf.example", "6095550101", "a", None),
              (2, "Gone", "2 Main St", "Salem", "NJ", None, None, None, "a", None),
              (3, "Moved, Inc", "3 Main St", "Salem", "NJ", "07304", None, "6095550103", "a", None)]
    spark.createDataFrame(listed, LISTING).write.options(**CSV_OPTIONS).csv(f"{tmp_path}/listings")
    export = tmp_path / "export"
    if as_csv:
        export.write_text('name,address,city,zip,phone\nLEAF,1 Main St,Salem,07304,(609) 555-0101\n'
                          '"Moved, Inc",3 Main St,Salem,07304,6095550199\nNew,4 Main St,Salem,,\n')
    else:
        export.write_text('[{"name": "LEAF", "address": "1 Main St", "city": "Salem", "zip": 7304}\n,{"Name": "Moved, Inc", '
                          '"address": "3 Main St", "city": "Salem", "phone": "6095550199"},\n'
                          '{"name": "New", "address": "4 Main St", "city": "Salem"}]\n')
    paths = (None, str(export)) if as_csv else (str(export), None)
    found = business_jobs.reconcile_files(spark, f"{tmp_path}/listings", *paths)
    assert rows(found.select("key_name", "status", "changes", "ord"), "key_name") == [
        ("gone", "listed only", [], 2), ("leaf", "same", [], 1), ("moved, inc", "changed", ["phone"], 3),
        ("new", "official only", [], None)]


def test_platform_switches_follow_run_numbers(spark, tmp_path):
    script = '<html><head><script src="//%s/x.js"></script><body><a href="/">Home</a></body></html>'
    day = [datetime.datetime(2025, 1, d) for d in range(1, 9)]
    site = "https://leaf.example"
    fetches = [(1, 1, site, 200, site, day[0], script % "cdn.example"),
               (2, 2, site, 200, site, day[4], script % "menu.Dutchie.com:443"),
               (3, 3, site, 503, site, day[5], None),
               (4, 4, site, 200, site, day[3], script % "notdutchie.com"),
               (5, 4, site, 200, site, day[2], script % "dutchie.com")]
    spark.createDataFrame(fetches, "fetch_id long, run_no int, request_url string, status int, final_url string, "
                          "fetched_at timestamp, html string").write.parquet(f"{tmp_path}/run_fetches.parquet")
    assert rows(platform_jobs.platform_switches(spark, str(tmp_path)), "run_no") == [
        (site, 2, 1, "none", "Dutchie"), (site, 4, 2, "Dutchie", "none")]


def test_an_unclosed_head_ends_where_the_body_starts():
    doc = Document("<head><script src=a></script><body><script src=b></script><a href=c>Text</a>")
    assert (doc.head_scripts, doc.scripts, doc.links, doc.lines) == (["a"], ["a", "b"], ["c"], ["Text"])


def test_a_crawl_from_nothing_serves_the_enrichment(spark, sf001):
    asked = []

    def fetch(urls):
        asked.extend(r.url for r in urls.collect())
        return stored(urls)

    stored = crawl_jobs.stored_answers(crawl_jobs.site_fetches(spark, sf001))
    answers, folder = crawl_jobs.crawl_sites(spark, crawl_jobs.listings(spark, sf001), fetch)
    assert len(asked) == len(set(asked)) == answers.count()
    fresh = crawl_jobs.enrich_sites(spark, sf001, "url_first", crawl_dir=folder)
    assert rows(fresh, "ord") == rows(crawl_jobs.enrich_sites_url_first(spark, sf001), "ord")
