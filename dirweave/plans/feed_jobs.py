"""Open-data feed jobs: parse records, ingest them as listings, list the distinct businesses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirweave.config import FEED_SOURCE
from dirweave.functions.phones import normalize_phone
from dirweave.functions.urls import canonical_url
from dirweave.operators import listings as L
from dirweave.operators.feed import feed_listings, normalize_records, usable_feed_row
from dirweave.plans.output import observed, report, write_table
from dirweave.sources.tables import feed_records

FEED_OUT = ("rec_id", "name", "street", "city", "state", "zip", "phone", "website", "source")


def parse_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed record in the standard listing columns, none dropped or merged."""
    return normalize_records(feed_records(spark, data_dir)).select(
        "rec_id", "name", "street", "city", "state", "zip", "phone", "website", "received_at")


def clean_feed(records: DataFrame) -> DataFrame:
    """Valid feed listings, first record (smallest rec_id) per (name, street)."""
    rows = feed_listings(records)
    return L.dedupe_first(rows.select(*FEED_OUT, "parsed"), ("name", "street"), order="rec_id",
                          where=usable_feed_row()).drop("parsed")


def ingest_open_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings from the feed, one per business name and street, written as the base table.

    Payloads that are not JSON objects go to a quarantine table instead.
    """
    records = feed_records(spark, data_dir)
    parsed = normalize_records(records)
    write_table(parsed.filter(~F.col("parsed")).select("rec_id", "batch_no", "received_at", "payload"), spark, "feed_quarantine")
    rows = parsed.withColumn("source", F.lit(FEED_SOURCE))
    counted, obs = observed(rows, "feed_ingest", rows_read=F.count(F.lit(1)),
                            rows_valid=F.count_if(usable_feed_row()))
    kept = L.dedupe_first(counted.select(*FEED_OUT, "parsed"), ("name", "street"), order="rec_id",
                          where=usable_feed_row()).drop("parsed")
    out = write_table(kept, spark, "base_listings")
    n_kept = out.count()
    n_valid = obs.get.get("rows_valid", 0)
    report(spark, "ingest_open_data", {"rows_read": obs.get.get("rows_read", 0),
                                       "rows_kept": n_kept,
                                       "duplicates_removed": n_valid - n_kept})
    return out


def feed_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct feed businesses with a clean phone and a canonical website."""
    kept = clean_feed(feed_records(spark, data_dir))
    return kept.select("rec_id", "name", "street", "city", "state", "zip",
                       normalize_phone("phone").alias("phone"),
                       canonical_url("website").alias("website"))
