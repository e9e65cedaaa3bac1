"""Exact duplicates by a tree of merged digest runs.

Every task sorts the digests of its own documents into a run that holds each distinct text
once. Runs are then merged a few at a time, round by round, until one run per digest is left.
A text that a third of all documents share reaches a merge at most once per run, so no task
ever gathers a group of copies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirweave.session import cut_lineage

WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def merge_runs(runs: DataFrame, fan_in: int, rounds: int) -> DataFrame:
    """Merge runs of (run, digest, check, best, copies) to one row per digest and check.

    Runs are numbered below ``fan_in ** rounds``; a round merges ``fan_in`` neighbours. The
    smallest ``best`` stays. It is a struct, so Spark aggregates by sorting: a task writes a
    sorted run, and a merge reads sorted runs. ``check`` belongs to the key, so digests are
    merged only where an independent hash and the text's length agree too.
    """
    def merge(level: DataFrame, _) -> DataFrame:
        return (level.withColumn("run", F.expr(f"run div {fan_in}"))
                .groupBy("run", "digest", "check")
                .agg(F.min("best").alias("best"), F.sum("copies").alias("copies")))

    return reduce(merge, range(rounds), runs).drop("run")


def exact_duplicates(docs: DataFrame, fan_in: int = 16, rounds: int = 2) -> DataFrame:
    """Group documents whose texts are equal apart from ASCII white space.

    Returns one row for each row of ``docs``: doc_id, keep_id (of its group, the document with
    the most code points, then the smallest doc_id), group_size, kept and text_sha256 (of the
    text without white space). Null texts count as empty; null doc_ids come last. Exactly one row
    of each group is kept, also where rows repeat a doc_id or have none.
    """
    text = without_space(F.col("text"))
    hashed = cut_lineage(docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), F.length(F.coalesce("text", F.lit(""))).alias("chars"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.struct(F.xxhash64(text).alias("hash"), F.length(text).alias("chars")).alias("check")),
        "text-digests")
    runs = hashed.select(
        F.pmod(F.spark_partition_id(), F.lit(fan_in ** rounds)).alias("run"), "digest", "check",
        F.struct((-F.col("chars")).alias("less_text"), F.col("doc_id").isNull().alias("no_id"),
                 "doc_id", "row").alias("best"),
        F.lit(1).cast("long").alias("copies"))
    groups = merge_runs(runs, fan_in, rounds)
    # a text with very many copies makes one large join partition, which adaptive execution splits
    return (hashed.join(groups, ["digest", "check"])
            .select("doc_id", F.col("best.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
                    (F.col("row") == F.col("best.row")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
