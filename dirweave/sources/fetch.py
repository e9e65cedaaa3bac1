"""Fetching web pages into the stored crawl table.

Distinct URLs are grouped by host so one task owns each host: it follows
redirects, waits ``pause`` seconds between two requests to the same host, asks
other hosts meanwhile and gives up after ``timeout`` seconds. A failure
or a status of 400 or more is a miss for that URL alone. The transport is
injectable, so the job runs unchanged against a recorded crawl or a test double.

Fetching is a side effect: Spark may rerun a task, so write the result once
(``write_fetches``) and read the stored table afterwards, and keep
speculative execution off for this job. ``streaming.fetching`` stores responses as they
arrive and spreads the pages of one host over tasks.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby, islice
from operator import itemgetter
from queue import Full, Queue

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirweave.session import map_frames

FETCH_SCHEMA = ("request_url string, status int, final_url string, fetched_at timestamp, "
                "html string, error string")

Transport = Callable[[str, float], tuple[int | None, str | None, str | None]]


def http_transport(url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
    """GET ``url`` following redirects: (status, final URL, body text)."""
    import urllib.error
    import urllib.request

    req = urllib.request.Request(url, headers={"User-Agent": "Mozilla/5.0 (directory crawler)"})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            body = resp.read().decode(resp.headers.get_content_charset() or "utf-8", "replace")
            return resp.status, resp.geturl(), body
    except urllib.error.HTTPError as e:
        return e.code, e.geturl(), None


def _next_slot(now: float, pause: float, lane: int, lanes: int) -> float:
    """When the next time slot of ``lane`` starts; the slots of a host's lanes follow each other by ``pause``."""
    return now + (lane * pause - now) % (lanes * pause)


def _ask(lane: list[tuple], transport: Transport, timeout: float, pause: float) -> Iterator[tuple]:
    """The answers to one lane's URLs, asked one after the other."""
    last_call, silent = 0.0, False
    for url, _, number, lanes in lane:
        status = final = body = err = None
        if lanes > 1 and pause and not silent:
            last_call = _next_slot(max(time.time(), last_call + pause / 2), pause, number, lanes)
            time.sleep(max(0.0, last_call - time.time()))
        elif lanes == 1 and last_call:
            time.sleep(max(0.0, last_call + pause - time.time()))
        try:
            status, final, body = transport(url, timeout)
        except Exception as e:  # a failed request says nothing about the host's other pages
            err, silent = f"{type(e).__name__}: {e}", True
        else:  # a host that gave no answer needs no pause
            silent = False
            if lanes == 1:
                last_call = time.time()
        if status is not None and status >= 400:
            body = None
        yield url, status, final, pd.Timestamp.now(tz="UTC"), body, err


def _side_by_side(lanes: Iterator[list[tuple]], ask: Callable[[list[tuple]], Iterator[tuple]], at_once: int) -> Iterator[tuple]:
    """The answers of all lanes as they arrive; ``at_once`` lanes are asked at the same time."""
    answers: Queue = Queue(at_once)  # bodies are large, so few of them wait
    ended = threading.Event()

    def hand_over(answer) -> None:
        while not ended.is_set():
            try:
                return answers.put(answer, timeout=1)
            except Full:
                pass

    def work(lane: list[tuple]) -> None:
        try:
            for answer in ask(lane):
                hand_over(answer)
                if ended.is_set():
                    return
            hand_over(None)
        except BaseException as e:  # ends the task, not only this thread
            hand_over(e)

    pool, running = ThreadPoolExecutor(at_once), 0
    try:
        while True:
            while running < at_once and (lane := next(lanes, None)):
                pool.submit(work, lane)
                running += 1
            if not running:
                return
            answer = answers.get()
            if isinstance(answer, BaseException):
                raise answer
            if answer is None:
                running -= 1
            else:
                yield answer
    finally:
        ended.set()
        pool.shutdown(wait=False, cancel_futures=True)


def _fetch_partition(transport: Transport, timeout: float, pause: float, at_once: int, frame_rows: int = 50):
    columns = ["request_url", "status", "final_url", "fetched_at", "html", "error"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for f in frames for row in zip(f["url"], f["host"], f["lane"], f["lanes"], strict=True))
        lanes = (list(lane) for _, lane in groupby(rows, key=itemgetter(1, 2)))
        answers = _side_by_side(lanes, lambda lane: _ask(lane, transport, timeout, pause), at_once)
        while out := list(islice(answers, frame_rows)):  # bodies are large: hand them over in small frames
            yield pd.DataFrame(out, columns=columns)
    return run


def url_host(url: str) -> Column:
    return F.lower(F.regexp_extract(url, r"//([^/?#]*)", 1))


def distinct_urls(urls: DataFrame, url_column: str = "url") -> DataFrame:
    """Each URL once, with its host."""
    return (urls.select(F.col(url_column).alias("url")).filter(F.col("url").isNotNull()).distinct()
            .withColumn("host", url_host("url")))


def fetch_clustered(urls: DataFrame, transport: Transport, timeout: float, pause: float, at_once: int = 32) -> DataFrame:
    """Fetch rows of (url, host, lane, lanes), each lane of a host within one partition and its rows together.

    A task asks ``at_once`` lanes at the same time, so slow hosts and pauses don't hold up the others.
    """
    return map_frames(urls, _fetch_partition(transport, timeout, pause, at_once), FETCH_SCHEMA)


def fetch_pages(urls: DataFrame, transport: Transport = http_transport, timeout: float = 12.0,
                pause: float = 0.2, url_column: str = "url", partitions: int | None = None) -> DataFrame:
    """Fetch each distinct URL once; one row per request in the crawl table schema.

    URLs are clustered by host (``repartition`` on the host, then sorted) so
    per-host pauses hold inside one task while different hosts run in parallel.
    """
    # an explicit partition count keeps adaptive execution from merging the few, small
    # partitions into one task: fetch parallelism follows hosts, not bytes
    parts = partitions or urls.sparkSession.sparkContext.defaultParallelism * 4
    clustered = distinct_urls(urls, url_column).repartition(parts, "host").sortWithinPartitions("host", "url")
    return fetch_clustered(clustered.withColumns({"lane": F.lit(0), "lanes": F.lit(1)}), transport, timeout, pause)


def write_fetches(fetches: DataFrame, path: str) -> DataFrame:
    """Store fetched responses once (append) and return the stored table."""
    fetches.write.mode("append").parquet(path)
    return fetches.sparkSession.read.parquet(path)
