"""Fetching many pages so that a stopped run goes on where it was.

The URLs wait in a stored queue. A host with many of them is asked by several tasks at once: each of its
lanes may only start a request in time slots of its own, so two requests to a host never start less than the
pause apart, whichever tasks send them and whenever these start. The executors' clocks must agree to within a
fraction of the pause.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirweave.session import cut_lineage
from dirweave.sources.fetch import FETCH_SCHEMA, Transport, distinct_urls, fetch_clustered, http_transport, url_host
from dirweave.streaming.sinks import save_tasks, saved_rows


def with_slots(urls: DataFrame, lanes: int, urls_per_lane: int) -> DataFrame:
    """Give each URL its host's number of lanes, its lane and its turn.

    Within a turn a lane has about ``urls_per_lane`` URLs. Lanes and turns come from hashes, so no host's URLs
    need to be sorted or gathered.
    """
    hosts = urls.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    host_lanes = F.least(F.lit(lanes), F.ceil(F.col("n") / urls_per_lane)).cast("int")
    turns = F.ceil(F.col("n") / (lanes * urls_per_lane))
    return urls.join(hosts, "host").select(
        "url", "host", host_lanes.alias("lanes"), F.pmod(F.xxhash64("url", F.lit("lane")), host_lanes).cast("int").alias("lane"),
        F.pmod(F.xxhash64("url", F.lit("turn")), turns).cast("int").alias("turn"))


def resumable_fetch(urls: DataFrame, path: str, transport: Transport = http_transport, timeout: float = 12.0,
                    pause: float = 0.2, url_column: str = "url", lanes: int = 4, urls_per_lane: int = 100,
                    urls_per_save: int = 2000) -> DataFrame:
    """Fetch each distinct URL that ``path`` has no response to yet, and return all responses stored there.

    Tasks of about ``urls_per_save`` URLs each store their responses as they end. After a stop only the URLs of
    unfinished tasks are asked again; failed requests count as answered, with their error. Turns run one after
    the other, and only hosts with more than ``lanes * urls_per_lane`` URLs take part in later ones. Hosts that
    gave no answer in their first turn have all their other URLs in the second: they need no pauses, and little is lost
    if that turn is stopped.
    """
    spark = urls.sparkSession
    known = saved_rows(spark, path, FETCH_SCHEMA).select(F.col("request_url").alias("url"))
    queue = cut_lineage(with_slots(distinct_urls(urls, url_column).join(known, "url", "left_anti"), lanes, urls_per_lane), "fetch-queue")

    def fetch(due: DataFrame, n: int) -> None:
        tasks = max(ceil(n / urls_per_save), min(n, spark.sparkContext.defaultParallelism))
        due = due.repartition(tasks, "host", "lane").sortWithinPartitions("host", "lane")
        save_tasks(fetch_clustered(due, transport, timeout, pause), path)

    if first := queue.filter("turn = 0").count():
        fetch(queue.filter("turn = 0"), first)
    later = queue.filter("turn > 0")
    if not later.isEmpty():
        answering = (saved_rows(spark, path, FETCH_SCHEMA).filter("status is not null")
                     .select(url_host("request_url").alias("host"), F.lit(True).alias("answers")).distinct())
        later = cut_lineage(later.join(answering, "host", "left")
                            .withColumn("turn", F.when(F.col("answers"), F.col("turn")).otherwise(1)), "later-turns")
        # one row for each turn
        for turn, n in sorted(later.groupBy("turn").count().collect()):
            fetch(later.filter(F.col("turn") == turn), n)
    return saved_rows(spark, path, FETCH_SCHEMA)
