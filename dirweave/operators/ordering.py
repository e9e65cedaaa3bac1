"""Dense row numbers in a global order without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dirweave.session import cut_lineage


def number_rows(spark: SparkSession, df: DataFrame, order: tuple[str, ...], name: str,
                column: str = "ord") -> DataFrame:
    """Add ``column`` = 1, 2, ... following ``order``.

    The rows are range-partitioned and sorted, tagged with their partition and
    in-partition position, and written once so the numbering is stable. The
    per-partition counts (one row per partition, a bound set by the cluster,
    not the data) give each partition its offset.
    """
    tagged = (df.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    stored = cut_lineage(tagged, f"numbering-{name}")
    offsets = (stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_off", F.sum("_n").over(
                   Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
               .select("_pid", F.coalesce("_off", F.lit(0)).alias("_off")))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (stored.join(F.broadcast(offsets), "_pid")
            .withColumn(column, (F.col("_off") + local + 1).cast("long"))
            .drop("_pid", "_mid", "_off"))
