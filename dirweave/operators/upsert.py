"""Merging source rows into a bucketed directory table in place.

The directory is a published table whose folders hold a hash bucket of its entity key each. An
upsert reads only the buckets its source rows fall in, merges them with a full outer join on the
key, and writes just those buckets. The new version names the new folders and, for all other
buckets, the ones it had before. A result that was read earlier therefore stays as it was.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirweave.functions.text import key_part
from dirweave.session import cut_lineage, output_path, run_path
from dirweave.sources.published import current_version, hadoop_path, publish

KEY = ("key_name", "key_street", "key_city")
FILLABLE = ("street", "city", "state", "zip", "website", "phone")
DIRECTORY_COLUMNS = ("ord", "name", "street", "city", "state", "zip", "website", "phone",
                     "source", "category", "rec_id")
DIRECTORY_SCHEMA = "ord long, " + ", ".join(f"{c} string" for c in DIRECTORY_COLUMNS[1:-1]) + ", rec_id long"
ROWS_PER_BUCKET = 1_000_000


def with_key(df: DataFrame, buckets: int) -> DataFrame:
    """Add the (name, street, city) key columns and the key's hash bucket."""
    keyed = df.withColumns({"key_name": key_part("name"), "key_street": key_part("street"),
                            "key_city": key_part("city")})
    return keyed.withColumn("bucket", F.pmod(F.xxhash64(*KEY), F.lit(buckets)).cast("int"))


def _write_buckets(spark: SparkSession, name: str, rows: DataFrame) -> dict[str, str]:
    """Write rows with a bucket column to a new run folder; the folder of each bucket that has rows.

    Rebalancing gives a large bucket several tasks and small ones a task together.
    """
    run = run_path(spark, name)
    (rows.select(*DIRECTORY_COLUMNS, "bucket").hint("rebalance", "bucket")
     .write.partitionBy("bucket").parquet(run))
    path, fs = hadoop_path(spark, run)
    found = [s.getPath().getName() for s in fs.listStatus(path)]
    return {f.split("=")[1]: posixpath.join(run, f) for f in found if f.startswith("bucket=")}


def _publish(spark: SparkSession, name: str, folders: dict[str, str], after: int, **more) -> None:
    order = sorted(folders, key=int)
    publish(spark, name, [folders[b] for b in order], after=after, bucket_numbers=order, **more)


def _bucket_folders(spark: SparkSession, name: str, contents: dict) -> dict[str, str]:
    return {b: output_path(spark, name, f) for b, f in zip(contents["bucket_numbers"], contents["folders"], strict=True)}


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    reader = spark.read.schema(DIRECTORY_SCHEMA)
    return reader.parquet(*folders) if folders else spark.createDataFrame([], DIRECTORY_SCHEMA)


def create_directory(spark: SparkSession, name: str, df: DataFrame, seed: str = "", rows_per_bucket: int = ROWS_PER_BUCKET) -> None:
    """Publish listing rows as directory ``name``, in place of what it held.

    The number of buckets follows from the number of rows. ``seed`` is kept with the table and tells what it was made from.
    """
    rows = df if "rec_id" in df.columns else df.withColumn("rec_id", F.lit(None).cast("long"))
    rows = cut_lineage(rows.select(*DIRECTORY_COLUMNS), "directory-rows")
    after, _ = current_version(spark, name)
    buckets = 16 * (1 + rows.count() // (16 * rows_per_bucket))
    _publish(spark, name, _write_buckets(spark, name, with_key(rows, buckets)), after, buckets=buckets, seed=seed)


def directory_seed(spark: SparkSession, name: str) -> str | None:
    """What directory ``name`` was made from; None if there is none."""
    return current_version(spark, name)[1].get("seed")


def upsert_directory(spark: SparkSession, name: str, source: DataFrame) -> dict:
    """Merge ``source`` rows (one per key, smallest rec_id) into directory ``name``.

    A matched row keeps its non-blank values and takes the source's value for
    each blank fillable field; ord, source and category stay. Unmatched source
    rows are added with ord and category null. Returns the counts of rows
    updated and inserted.
    """
    after, contents = current_version(spark, name)
    buckets, folders = contents["buckets"], _bucket_folders(spark, name, contents)
    src = with_key(source, buckets)
    src = cut_lineage(src.groupBy(*KEY, "bucket")
                      .agg(F.min_by(F.struct(*[c for c in source.columns]), "rec_id").alias("s"))
                      .select(*KEY, "bucket", *[F.col(f"s.{c}").alias(f"s_{c}") for c in source.columns]), "upsert-source")
    # bucket numbers only, so their count is bounded by that of the buckets
    touched = [str(r["bucket"]) for r in src.select("bucket").distinct().collect()]
    target = with_key(_read(spark, [folders[b] for b in touched if b in folders]), buckets)
    j = target.join(src, list(KEY) + ["bucket"], "full_outer")
    # directory rows always carry a name; rows only in the source have none on the target side
    in_target = F.col("name").isNotNull()
    merged = cut_lineage(j.select(
        "bucket",
        F.when(in_target, F.col("ord")).alias("ord"),
        F.when(in_target, F.col("name")).otherwise(F.col("s_name")).alias("name"),
        *[F.when(in_target, F.coalesce(F.col(c), F.col(f"s_{c}"))).otherwise(F.col(f"s_{c}")).alias(c)
          for c in FILLABLE],
        F.when(in_target, F.col("source")).otherwise(F.col("s_source")).alias("source"),
        F.when(in_target, F.col("category")).alias("category"),
        F.coalesce(F.col("s_rec_id"), F.when(in_target, F.col("rec_id"))).alias("rec_id"),
        F.when(in_target & F.col("s_rec_id").isNotNull(), F.lit("updated"))
        .when(~in_target, F.lit("inserted")).alias("_change")), "upsert-merged")
    counts = {r["_change"]: r["n"] for r in merged.groupBy("_change").agg(F.count(F.lit(1)).alias("n"))
              .filter(F.col("_change").isNotNull()).collect()}
    if touched:
        _publish(spark, name, folders | _write_buckets(spark, name, merged), after, buckets=buckets, seed=contents["seed"])
    return {"rows_updated": counts.get("updated", 0), "rows_inserted": counts.get("inserted", 0)}


def read_directory(spark: SparkSession, name: str) -> DataFrame:
    """The directory's current version."""
    _, contents = current_version(spark, name)
    return _read(spark, list(_bucket_folders(spark, name, contents).values()))
