"""Listing tables as headed UTF-8 CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirweave.config import LISTING_COLUMNS
from dirweave.session import cut_lineage, ship_package
from dirweave.sources.files import open_store

CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_listings(spark: SparkSession, path: str, order_column: str = "ord") -> DataFrame:
    """Read a headed CSV listing file by column name.

    Every value stays a string (ZIP codes keep leading zeros); standard columns
    missing from the file are added as null, extra columns are kept. Input
    order is captured as ``ord`` from the file position of each row.
    """
    df = (spark.read.options(**CSV_OPTIONS)
          .option("inferSchema", "false").option("multiLine", "true")
          .csv(path))
    for c in LISTING_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    if order_column not in df.columns:
        df = df.withColumn(order_column, F.monotonically_increasing_id())
    else:
        df = df.withColumn(order_column, F.col(order_column).cast("long"))
    extra = [c for c in df.columns if c not in LISTING_COLUMNS and c != order_column]
    return df.select(order_column, *LISTING_COLUMNS, *extra)


def read_in_order(batches, files: list[str]):
    """The rows of Parquet ``files``, one file after the other, a few thousand at a time."""
    import pyarrow.parquet as pq

    for _ in batches:
        for file in files:
            store, path = open_store(file)
            with store.open_input_file(path) as source:
                yield from pq.ParquetFile(source).iter_batches(batch_size=5000)


def write_listings_csv(df: DataFrame, path: str, order_column: str = "ord") -> None:
    """Overwrite ``path`` with one headed CSV file in the fixed column order and ``ord`` order.

    The rows are sorted by many tasks and stored. One file means one task, which only copies the sorted rows,
    so its memory doesn't grow with the table. Quotes inside values are doubled and fields with commas, quotes or line
    breaks are quoted.
    """
    spark = df.sparkSession
    ship_package(spark)
    # names of stored files follow the order of the tasks that sorted them
    rows = cut_lineage(df.orderBy(order_column).select(*LISTING_COLUMNS), "sorted-listings")
    files = sorted(rows.inputFiles())
    (spark.range(0, 1, 1, 1).mapInArrow(lambda batches: read_in_order(batches, files), rows.schema)
     .write.mode("overwrite").options(**CSV_OPTIONS).csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV files in the fixed column order, one for each part of ``df``, at the new folder ``path``."""
    df.select(*LISTING_COLUMNS).write.options(**CSV_OPTIONS).csv(path)
