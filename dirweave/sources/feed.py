"""Landed open-data exports as feed records.

The export arrives as a JSON array of records or, failing that, as its CSV
download. Both are turned into feed records (rec_id, payload) whose payload
is the record as a JSON object, so one normaliser handles every key spelling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from dirweave.session import cut_lineage

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# up to the next closing brace or opening bracket outside a string, or the end: no record starts in between
_PIECE = rf'((?:[^"}}\[]++|{_STRING})*+(?:\}}\s*,?|\[|\z))'


def _as_records(payload: DataFrame) -> DataFrame:
    return payload.select(F.monotonically_increasing_id().alias("rec_id"), "payload")


def _records_by_line(spark: SparkSession, json_path: str) -> DataFrame | None:
    """The records of an export whose lines each hold whole records; None for other exports.

    Spark splits such a file, so its size has no bound. Every file must open and close its array,
    or a download that broke off would pass for a whole one.
    """
    lines = (spark.read.text(json_path).select("value", F.col("_metadata.file_path").alias("file"))
             .withColumn("at", F.monotonically_increasing_id())
             .withColumn("value", F.btrim("value", F.lit(" \t\r"))).filter("value != ''"))
    bare = F.regexp_replace("value", r"^[\[,]|[\],]$", "")
    parsed = F.from_json(F.concat(F.lit("["), bare, F.lit("]")), "array<map<string,string>>")
    files = lines.groupBy("file").agg(
        F.min_by(F.col("value").startswith("["), "at").alias("opens"),
        F.max_by(F.col("value").endswith("]"), "at").alias("closes"),
        F.bool_and(parsed.isNotNull() & ~F.exists(parsed, lambda x: x.isNull())).alias("whole"))
    if not files.agg(F.bool_and(F.expr("opens and closes and whole"))).first()[0]:
        return None
    return lines.select(F.explode(parsed).alias("record"))


def _records_over_lines(spark: SparkSession, json_path: str) -> DataFrame | None:
    """The records of an export that may run over several lines; None if it isn't whole.

    Strings in JSON hold no line breaks, so brackets can be counted line by line. Each part that
    Spark reads counts its own; a small table with one row for each part says how deep it starts
    and which record it continues. No task needs more than one part and the records it shares.
    """
    def brackets(text: Column, kinds: str) -> Column:
        return F.length(text) - F.length(F.translate(text, kinds, ""))

    part, order = ["file", "block"], ["at", "nth"]
    pieces = (spark.read.text(json_path)
              .select("value", "_metadata.file_path", "_metadata.file_block_start",
                      F.monotonically_increasing_id().alias("at")).toDF("value", *part, "at")
              .select(*part, "at", F.posexplode(F.split(F.regexp_replace("value", _PIECE, "$1\n"), "\n")).alias("nth", "piece"))
              .filter(F.btrim("piece", F.lit(" \t\r")) != "")
              .withColumn("bare", F.regexp_replace("piece", _STRING, "0"))
              .withColumn("rise", brackets(F.col("bare"), "[{") - brackets(F.col("bare"), "]}"))
              .withColumn("starts", F.ltrim("bare", F.lit(", \t\r")).startswith("{")).drop("bare"))
    pieces = cut_lineage(pieces, "export-pieces")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    depths = (pieces.groupBy(*part).agg(F.sum("rise").alias("total"))
              .withColumn("depth", F.coalesce(F.sum("total").over(earlier), F.lit(0))))
    if not depths.groupBy("file").agg(F.sum("total").alias("n")).filter("n != 0").isEmpty():
        return None  # the download broke off
    so_far = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = (pieces.join(depths.drop("total"), part)
              .withColumn("after", F.col("depth") + F.sum("rise").over(so_far))
              .withColumn("starts", F.col("starts") & (F.col("after") - F.col("rise") == 1))
              .withColumn("record", F.last(F.when(F.col("starts"), F.struct("block", *order)), ignorenulls=True).over(so_far)))
    continued = (placed.groupBy(*part).agg(F.max("record").alias("latest"))
                 .select(*part, F.last("latest", ignorenulls=True).over(earlier).alias("open_record")))
    text = F.when(F.col("after") == 0, F.regexp_replace("piece", r"\]\s*$", "")).otherwise(F.col("piece"))
    records = (placed.join(continued, part)
               .withColumn("record", F.coalesce("record", "open_record")).filter("record is not null")
               .groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("block", *order, text.alias("text")))).alias("parts"))
               .withColumn("text", F.regexp_replace(F.array_join("parts.text", " "), r",\s*$", ""))
               .select("file", "record", F.from_json(F.concat(F.lit("["), "text", F.lit("]")), "array<map<string,string>>").alias("parsed")))
    records = cut_lineage(records, "export-records")
    if not records.filter("parsed is null").isEmpty():
        return None
    return records.orderBy("file", "record").select(F.explode("parsed").alias("record")).filter("record is not null")


def read_open_data(spark: SparkSession, json_path: str | None = None,
                   csv_path: str | None = None) -> DataFrame:
    """Feed records from a landed JSON array, or from the CSV export when the JSON is unusable.

    JSON values are read as text (numbers keep their digits), and each record keeps its own keys,
    however others spell them. CSV values are text and ZIP codes keep their leading zeros.
    ``rec_id`` follows file order.
    """
    if json_path:
        try:
            records = _records_by_line(spark, json_path)
            if records is None:
                records = _records_over_lines(spark, json_path)
            if records is not None and not records.isEmpty():
                return _as_records(records.select(F.to_json("record").alias("payload")))
        except AnalysisException:
            if not csv_path:
                raise
    if not csv_path:
        raise ValueError("the export holds no records")
    df = (spark.read.option("header", "true").option("inferSchema", "false")
          .option("escape", '"').option("multiLine", "true").csv(csv_path))
    return _as_records(df.select(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("payload")))
