"""Published tables: versions, readers of earlier results, and the directory merge."""

import pytest
from pyspark.sql import functions as F

from dirweave.operators import upsert as U
from dirweave.plans import directory_jobs, listing_jobs, page_jobs
from dirweave.sources import published
from dirweave.sources.csv_io import read_listings


def rows(df):
    return sorted(map(repr, df.collect()))


def test_the_newest_run_is_current_and_earlier_results_stay(spark, sf001, data_root):
    first = page_jobs.harvest_cards(spark, sf001)
    before = rows(first)
    assert rows(published.read_current(spark, "harvest_cards")) == before
    version, _ = published.current_version(spark, "harvest_cards")
    second = page_jobs.harvest_cards(spark, f"{data_root}/odd")
    assert published.current_version(spark, "harvest_cards")[0] == version + 1
    assert rows(published.read_current(spark, "harvest_cards")) == rows(second) != before
    assert rows(first) == before


def test_each_export_replaces_the_one_before(spark, sf001):
    for _ in range(2):
        out = listing_jobs.export_listings(spark, sf001)
        (folder,) = published.current_folders(spark, "listings_export")
        assert read_listings(spark, folder).count() == out.count()


def test_a_run_cannot_overwrite_a_version_it_has_not_seen(spark, tmp_path):
    number = published.publish(spark, "made_up_table", [str(tmp_path / "a")])
    published.publish(spark, "made_up_table", [str(tmp_path / "b")], after=number)
    with pytest.raises(published.TableChanged):
        published.publish(spark, "made_up_table", [str(tmp_path / "c")], after=number)
    assert published.current_folders(spark, "made_up_table")[0].endswith("b")
    assert published.current_version(spark, "never_made") == (0, {})


# made-up businesses: ord, name, street, city, state, zip, website, phone, source, category
LISTED = [(i, f"Shop {i}", f"{i} Main St", "Salem", "NJ", None, None if i % 2 else f"https://shop{i}.example", None, "list", "R")
          for i in range(60)]
LISTING = "ord long, name string, street string, city string, state string, zip string, website string, phone string, source string, category string"
FEED = "rec_id long, name string, street string, city string, state string, zip string, phone string, website string, source string"


def merged(listed, feed):
    """The merge in plain Python: blanks are filled, new businesses added."""
    out = {tuple(x.lower() for x in r[1:4]): [*r, None] for r in listed}
    for rec_id, name, street, city, state, zip_, phone, website, source in sorted(feed, reverse=True):
        key = (name.lower(), street.lower(), city.lower())
        if key not in out or out[key][0] is None:
            out[key] = [None, name, street, city, state, zip_, website, phone, source, None, rec_id]
        else:
            row = next(list(r) for r in listed if tuple(x.lower() for x in r[1:4]) == key)
            fill = dict(zip((4, 5, 6, 7), (state, zip_, website, phone)))
            out[key] = [fill[i] if i in fill and v is None else v for i, v in enumerate(row)] + [rec_id]
    return sorted(map(repr, map(tuple, out.values())))


def test_directory_merge_leaves_other_buckets_alone(spark):
    name = "made_up_directory"
    U.create_directory(spark, name, spark.createDataFrame(LISTED, LISTING))
    start = U.read_directory(spark, name)
    feed = [(1, "SHOP 1", "1 Main St", "Salem", "NJ", "08079", "(609) 555-0101", "https://one.example", "feed"),
            (2, "Shop 1", "1 Main St", "salem", "NJ", "99999", None, None, "feed"),
            (3, "New Shop", "9 Side St", "Ewing", "NJ", None, None, None, "feed")]
    old = published.current_folders(spark, name)
    counts = U.upsert_directory(spark, name, spark.createDataFrame(feed, FEED))
    assert counts == {"rows_updated": 1, "rows_inserted": 1}
    assert sorted(repr(tuple(r)) for r in U.read_directory(spark, name).collect()) == merged(LISTED, feed)
    new = published.current_folders(spark, name)
    assert len(set(new) - set(old)) <= 2 and len(set(new) & set(old)) >= len(old) - 2
    assert start.count() == len(LISTED) and start.filter("rec_id is not null").count() == 0


def test_input_folders_have_directories_of_their_own(spark, sf001, data_root):
    first = directory_jobs.upsert_directory(spark, sf001)
    before = rows(first)
    other = directory_jobs.upsert_directory(spark, f"{data_root}/odd")
    assert rows(other) != before
    assert rows(directory_jobs.upsert_directory(spark, sf001)) == before == rows(first)


def test_months_do_not_depend_on_the_time_zone(spark, sf001):
    zone = spark.conf.get("spark.sql.session.timeZone")
    want = rows(listing_jobs.regional_growth(spark, sf001).select("city", F.col("month").cast("string"), "total_businesses"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert rows(listing_jobs.regional_growth(spark, sf001).select("city", F.col("month").cast("string"), "total_businesses")) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
