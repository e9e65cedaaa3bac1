"""CSV round trips, the page fetcher with a stand-in transport, and stream restarts."""

import datetime
import json
import os
import tempfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dirweave.sources.csv_io import read_listings, write_listings_csv
from dirweave.sources.fetch import fetch_pages

LISTING = ("ord long, name string, street string, city string, state string, zip string, "
           "website string, phone string, source string")


def test_csv_round_trip_keeps_text_and_order(spark):
    rows = [(2, 'Shop "B", LLC', "Suite 3, 1 Main St", "Camden", "NJ", "08101", None, "(609) 555-0101", "feed"),
            (1, "Multi\nLine", "8 Oak St", "Trenton", "NJ", "07001", "https://a.example", None, "page")]
    df = spark.createDataFrame(rows, LISTING)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    write_listings_csv(df, path)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "name,street,city,state,zip,website,phone,source"
    back = read_listings(spark, path).orderBy("ord").collect()
    assert [r["name"] for r in back] == ["Multi\nLine", 'Shop "B", LLC']
    assert back[0]["zip"] == "07001" and back[1]["street"] == "Suite 3, 1 Main St"


def test_the_task_that_writes_the_csv_file_sorts_nothing(spark, tmp_path, monkeypatch):
    from pyspark.sql import DataFrame

    def sorts_alone(*_):
        raise AssertionError("one task would sort the whole table")

    monkeypatch.setattr(DataFrame, "sortWithinPartitions", sorts_alone)
    monkeypatch.setattr(type(spark.range(1)), "sortWithinPartitions", sorts_alone)
    df = spark.range(20000).select(((F.col("id") * 7919) % 20000).alias("ord")).repartition(7)
    for c in ("name", "street", "city", "state", "zip", "website", "phone", "source"):
        df = df.withColumn(c, F.col("ord").cast("string") if c == "name" else F.lit(None).cast("string"))
    write_listings_csv(df, str(tmp_path / "out"))
    (file,) = (tmp_path / "out").glob("*.csv")
    assert [line.split(",")[0] for line in file.read_text().splitlines()[1:]] == [str(i) for i in range(20000)]


def test_fetch_pages_with_stand_in_transport(spark):
    # made-up responses standing in for the network
    def transport(url, timeout):
        if url == "http://down.example/":
            raise OSError("unreachable")
        if url.endswith("/missing"):
            return 404, url, "gone"
        return 200, url.replace("http://", "https://"), f"<p>{url}</p>"

    urls = spark.createDataFrame([("http://a.example/",), ("http://a.example/missing",),
                                  ("http://down.example/",), ("http://a.example/",),
                                  ("http://down.example/b",)], "url string")
    got = {r["request_url"]: r for r in fetch_pages(urls, transport, pause=0.0, partitions=2).collect()}
    assert len(got) == 4
    assert got["http://down.example/b"]["status"] == 200  # a failed request stops no other
    assert got["http://a.example/"]["status"] == 200
    assert got["http://a.example/"]["final_url"] == "https://a.example/"
    assert got["http://a.example/missing"]["html"] is None
    assert got["http://down.example/"]["status"] is None and got["http://down.example/"]["error"]


FEED = "rec_id long, batch_no int, received_at timestamp, payload string"


def _feed_rows():
    t = datetime.datetime(2025, 1, 1)
    rec = [
        (5, {"name": "Shop A", "address": "1 Main St", "city": "Trenton"}),
        (9, {"Business_Name": "Shop B", "location": {"address": "2 Oak St", "city": "Camden"}}),
        (3, {"NAME": "shop a ", "ADDRESS": "1 MAIN ST", "phone": "6095550101"}),
        (7, {"name": "Shop C"}),
        (8, {"name": "  ", "retailer_name": "Shop D", "town": "Ewing", "zip": 8618}),
    ]
    return [(r, i, t + datetime.timedelta(hours=i), json.dumps(p)) for i, (r, p) in enumerate(rec)] + \
        [(11, 6, t, "not json")]


SHOP = "ord long, name string, street string, city string, state string, zip string, website string, phone string, source string, category string"
FETCH = "request_url string, status int, final_url string, fetched_at timestamp, html string"


def test_groups_that_were_saved_outlast_a_failed_job(spark, tmp_path):
    from dirweave.streaming.sinks import in_groups, save_groups, saved_rows

    numbered, groups = in_groups(spark.range(100).withColumnRenamed("id", "ord"), 20, "ord")
    fails = F.when(F.col("ord") == 99, F.raise_error(F.lit("made to fail"))).otherwise(F.col("ord"))
    with pytest.raises(Exception, match="made to fail"):
        save_groups(numbered, groups, lambda rows: rows.withColumn("ord", fails.cast("long")), str(tmp_path / "out"))
    left = saved_rows(spark, str(tmp_path / "out"), "ord long").count()
    assert left % 20 == 0 and left <= 80


def test_many_groups_share_a_task_and_are_saved_one_by_one(spark, tmp_path):
    from dirweave.streaming.sinks import in_groups, save_batches, save_groups, saved_rows

    numbered, groups = in_groups(spark.range(6000).withColumnRenamed("id", "ord"), 2, "ord")
    save_groups(numbered, groups, lambda rows: rows, str(tmp_path / "out"), 2)
    assert sorted(r["ord"] for r in saved_rows(spark, str(tmp_path / "out"), "ord long").collect()) == list(range(6000))
    assert len(list((tmp_path / "out").glob("*.parquet"))) < 300
    # a task that is stopped midway leaves what it has saved

    def stopped():
        yield pa.RecordBatch.from_pydict({"ord": [1, 2]})
        yield pa.RecordBatch.from_pydict({"ord": [3]})
        raise RuntimeError("stopped midway")

    (tmp_path / "left").mkdir()
    with pytest.raises(RuntimeError, match="stopped midway"):
        list(save_batches(stopped(), (tmp_path / "left").as_uri()))
    assert sorted(r["ord"] for r in saved_rows(spark, str(tmp_path / "left"), "ord long").collect()) == [1, 2, 3]


def test_open_data_export_from_json_or_csv(spark):
    from dirweave.sources.feed import read_open_data
    from dirweave.operators.feed import normalize_records
    folder = tempfile.mkdtemp(prefix="export-")
    # a made-up export in two landed forms
    with open(os.path.join(folder, "rows.json"), "w", encoding="utf-8") as fh:
        json.dump([{"Business_Name": "Shop A", "Address": "1 Main St", "zip": 7001},
                   {"name": "Shop B", "location": {"address": "2 Oak St", "city": "Camden"}}], fh)
    with open(os.path.join(folder, "rows.csv"), "w", encoding="utf-8") as fh:
        fh.write('dispensary_name,street_address,zipcode\n"Shop, C",3 Elm St,07002\n')
    got = normalize_records(read_open_data(spark, json_path=os.path.join(folder, "rows.json")))
    rows = sorted((r["name"], r["street"], r["city"], r["zip"]) for r in got.collect())
    assert rows == [("Shop A", "1 Main St", None, "7001"), ("Shop B", "2 Oak St", "Camden", None)]
    got = normalize_records(read_open_data(spark, json_path=os.path.join(folder, "missing.json"),
                                           csv_path=os.path.join(folder, "rows.csv")))
    assert [(r["name"], r["street"], r["zip"]) for r in got.collect()] == [("Shop, C", "3 Elm St", "07002")]


def test_feed_export_with_keys_in_two_spellings(spark, tmp_path):
    from dirweave.operators.feed import normalize_records
    from dirweave.sources.feed import read_open_data

    # made-up records
    (tmp_path / "export.json").write_text('[{"Name": "A", "zip": 7001}, {"name": "B", "location": {"city": "Ewing"}}]')
    got = normalize_records(read_open_data(spark, str(tmp_path / "export.json"))).orderBy("rec_id").collect()
    assert [(r["name"], r["zip"], r["city"]) for r in got] == [("A", "07001", None), ("B", None, "Ewing")] or \
        [(r["name"], r["zip"], r["city"]) for r in got] == [("A", "7001", None), ("B", None, "Ewing")]
    bad = spark.createDataFrame([("{'name':'x'}",), ('{"name":"x"} garbage',), ('{"name":"x"}',), ("[1]",)], "payload string")
    assert [r["parsed"] for r in normalize_records(bad).collect()] == [False, False, True, False]


def test_large_feed_export_is_read_in_parallel(spark, tmp_path):
    from dirweave.sources.feed import read_open_data

    # made-up records, one on each line, as a list and broken off
    records = [{"name": f"Shop  {i}", "tags": ["a", "b"], "at": {"city": "Ewing]"}} for i in range(3000)]
    lines = [json.dumps(r) for r in records]
    (tmp_path / "before.json").write_text("[" + "\n,".join(lines) + "\n]")
    (tmp_path / "after.json").write_text("[\n" + ",\n".join(lines) + "]\n")
    (tmp_path / "spread.json").write_text(json.dumps(records, indent=1))
    (tmp_path / "joined.json").write_text(json.dumps(records, indent=1).replace("},\n {", "}, {"))
    (tmp_path / "cut.json").write_text("[" + "\n,".join(lines))
    (tmp_path / "rows.csv").write_text("name\nfrom csv\n")
    largest = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for name in ("before", "after", "spread", "joined"):
            got = read_open_data(spark, f"{tmp_path}/{name}.json")
            assert [json.loads(r["payload"])["name"] for r in got.orderBy("rec_id").collect()] == [r["name"] for r in records]
            assert got.rdd.getNumPartitions() > 1
        got = read_open_data(spark, f"{tmp_path}/cut.json", f"{tmp_path}/rows.csv").collect()
        assert [json.loads(r["payload"])["name"] for r in got] == ["from csv"]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", largest)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_indented_export_with_brackets_and_quotes_in_strings(spark, tmp_path):
    from dirweave.sources.feed import read_open_data

    # made-up records whose strings look like markup of the export itself
    records = [{"name": 'a "}, {" b', "x": "\\"}, {}, {"name": "[", "at": {"city": "]}", "list": [{"k": "{"}, {"k": 1}]}}, {"name": "é\n}"}]
    (tmp_path / "export.json").write_text(json.dumps([*records, None], indent=2))
    (tmp_path / "bad.json").write_text(json.dumps(records, indent=2).replace('"name": "["', '"name" "["'))
    (tmp_path / "cut.json").write_text(json.dumps(records, indent=2)[:-1])
    (tmp_path / "empty.json").write_text("[\n]\n")
    (tmp_path / "rows.csv").write_text("name\nfrom csv\n")
    got = read_open_data(spark, f"{tmp_path}/export.json").orderBy("rec_id").collect()
    assert [json.loads(r["payload"]).get("name") for r in got] == [r.get("name") for r in records]
    assert json.loads(json.loads(got[2]["payload"])["at"]) == records[2]["at"]
    for name in ("bad", "cut", "empty"):
        got = read_open_data(spark, f"{tmp_path}/{name}.json", f"{tmp_path}/rows.csv").collect()
        assert [json.loads(r["payload"])["name"] for r in got] == ["from csv"]
