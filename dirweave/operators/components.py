"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirweave.session import cut_lineage


def _closer(edges: DataFrame, only_smaller: bool) -> DataFrame:
    """Tie every node's neighbours to the smallest node among them and itself.

    ``edges`` holds (a, b) with a > b. With ``only_smaller`` the smaller neighbours are tied,
    else the larger ones. Nothing gathers a node's neighbours: the smallest one is an
    aggregate, and a join hands it out.
    """
    both = edges if only_smaller else edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("least"))
    tied = both.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"), F.col("a").alias("node"))
    if only_smaller:
        tied = tied.select("a", "b").union(least.select("a", F.col("least").alias("b")))
    else:
        tied = tied.filter(F.col("a") > F.col("node")).select("a", "b")
    return tied.filter("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches, as (node, root), for nodes with a link.

    ``edges`` holds links (a, b) in either direction. Links are replaced by links to ever
    smaller nodes until every node has one link, to its root; the number of passes grows with
    the logarithm of the nodes. Each pass is stored, so a lost executor repeats one pass.
    """
    links = cut_lineage(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        links = cut_lineage(_closer(_closer(links, False), True), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())
