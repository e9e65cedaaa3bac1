"""Readers for the stored input tables (one Parquet dataset per table)."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


# Declared schemas of the stored input tables: reads bind these columns by name and
# never infer or merge schemas across files.
SCHEMAS = {
    "listings": ("ord bigint, name string, street string, city string, state string, zip string, "
                 "website string, phone string, source string, category string, harvested_at timestamp"),
    "feed_records": "rec_id bigint, batch_no int, received_at timestamp, payload string",
    "map_pages": "page_id bigint, frame_no int, url string, captured_at timestamp, html string",
    "detail_panels": ("panel_id bigint, card_ord bigint, name string, street string, city string, "
                      "opened_at timestamp, html string"),
    "search_pages": "search_id bigint, query string, searched_at timestamp, html string",
    "site_fetches": ("request_url string, status int, final_url string, fetched_at timestamp, "
                     "html string"),
    "run_fetches": ("fetch_id bigint, run_no int, request_url string, status int, final_url string, "
                    "fetched_at timestamp, html string"),
}


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; naming columns lets the scan read only those."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(posixpath.join(data_dir, f"{name}.parquet"))
    return df.select(*columns) if columns else df


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvested and curated listing rows, bound by column name."""
    return read_table(spark, data_dir, "listings", "ord", "name", "street", "city", "state",
                      "zip", "website", "phone", "source", "category")


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_records", "rec_id", "batch_no", "received_at", "payload")


def map_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "map_pages", "page_id", "frame_no", "url", "html")


def detail_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detail_panels", "panel_id", "card_ord", "name", "street",
                      "city", "opened_at", "html")


def search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_pages", "search_id", "query", "searched_at", "html")


def site_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_fetches", "request_url", "status", "final_url",
                      "fetched_at", "html")
