"""Helpers to compare a Spark job with reference SQL run by DuckDB over the same tables."""

import datetime
import math
import os

import duckdb

TABLES = ("listings", "feed_records", "map_pages", "detail_panels", "search_pages", "site_fetches")


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql, columns):
    rel = con.sql(sql)
    cols = ", ".join(f'"{c}"' for c in columns)
    out = con.sql(f"SELECT {cols} FROM rel").fetchall()
    return sorted((tuple(_norm(x) for x in r) for r in out), key=repr)


def assert_same(spark_df, con, sql):
    got = rows_of_spark(spark_df)
    want = rows_of_sql(con, sql, spark_df.columns)
    if got != want:
        g, w = set(got), set(want)
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                             f"unexpected {sorted(g - w, key=repr)[:3]}; missing {sorted(w - g, key=repr)[:3]}")
