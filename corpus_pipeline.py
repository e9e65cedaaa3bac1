"""Clean and mix a corpus: toxic documents, copies, near-copies and benchmark leaks go, and the
sources of what is left are mixed to their target weights.

Each stage takes (spark, docs, data_dir) and returns documents; its output is written before the
next stage reads it, so a failed run can go on from the last stage that finished. Rows are told apart
by their place in the stored input, so documents without an id or with a repeated one are judged each
by their own text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from dirweave.llm import decontaminate, exact_dedup, mixing, simhash, toxicity
from dirweave.session import cut_lineage

KEY, PLACE = "_row_key", "_row_place"  # names that no input has


def _keyed(docs: DataFrame) -> DataFrame:
    """Add a unique key to each row; keys sort like doc_id, null ids last.

    It holds the row's place in its Parquet file, which stays the same however often the file is
    read, so stored documents need no copy. Others are stored first.
    """
    place = F.concat_ws(":", F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index"))
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", place.alias("row")).alias(KEY)
    try:
        return docs.select("*", key)
    except AnalysisException:
        return cut_lineage(docs, "documents").select("*", key)


def _by_key(docs: DataFrame) -> DataFrame:
    """Keyed documents with the key as their doc_id."""
    return docs.withColumn("doc_id", F.col(KEY)).drop(KEY)


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Keyed ``docs`` without the rows whose key is a doc_id in ``rejected``, and without the keys."""
    gone = cut_lineage(rejected.select(F.col("doc_id.row").alias(PLACE)).distinct(), "rejected")
    return docs.join(gone, F.col(f"{KEY}.row") == F.col(PLACE), "left_anti").drop(KEY)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject the documents that the tagger, learned from the labels, finds toxic."""
    docs = _keyed(docs)
    tagger = toxicity.learn_tagger(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _without(docs, toxicity.tag_documents(_by_key(docs), tagger).filter("score >= 0.5"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with equal texts."""
    docs = _keyed(docs)
    return _without(docs, exact_dedup.exact_duplicates(_by_key(docs)).filter(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    docs = _keyed(docs)
    groups = simhash.near_duplicates(_by_key(docs))
    return _without(docs, groups.filter(F.col("doc_id.row") != F.col("component_id.row")))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject the documents that hold a benchmark item."""
    docs = _keyed(docs)
    return _without(docs, decontaminate.find_leaks(_by_key(docs), spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the words that the mix takes of each document as column taken; documents it takes nothing of go.

    A column taken of an earlier mix is replaced.
    """
    docs = _keyed(docs)
    taken = mixing.mix_sources(docs, row_id=KEY).filter("taken > 0").select(F.col(f"{KEY}.row").alias(PLACE), "taken")
    return docs.drop("taken").join(taken, F.col(f"{KEY}.row") == F.col(PLACE)).drop(KEY, PLACE)


STAGES = [("toxicity", drop_toxic), ("exact dedup", drop_copies), ("near dedup", drop_near_copies),
          ("decontamination", drop_leaks), ("mixing", mix)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over ``<data_dir>/documents.parquet``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
