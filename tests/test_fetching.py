"""The stored fetch queue, with a made-up web in place of the network."""

import time
from itertools import pairwise

import pytest

from dirweave.sources.fetch import FETCH_SCHEMA, fetch_pages
from dirweave.streaming.fetching import resumable_fetch
from dirweave.streaming.sinks import saved_rows


class Stopped(BaseException):
    """Ends a task, as a lost executor would."""


def made_up_web(log, broken=None):
    def transport(url, timeout):
        with open(log, "a") as f:
            f.write(f"{time.time()} {url}\n")
        if broken and broken in url:
            time.sleep(2)  # lets other tasks end first
            raise Stopped
        return 200, url, f"<p>{url}</p>"
    return transport


def asked(log):
    return [line.split() for line in log.read_text().splitlines()]


def test_a_stopped_fetch_repeats_nothing_that_was_stored(spark, tmp_path):
    urls = [f"http://host{h}.example/{i}" for h in range(20) for i in range(3)]
    table, path = spark.createDataFrame([(u,) for u in [*urls, urls[0], None]], "url string"), str(tmp_path / "responses")
    options = {"pause": 0.0, "urls_per_save": 5}
    with pytest.raises(Exception, match="Stopped"):
        resumable_fetch(table, path, made_up_web(tmp_path / "first", "host7.example/1"), **options)
    stored = {r["request_url"] for r in saved_rows(spark, path, FETCH_SCHEMA).collect()}
    assert 0 < len(stored) < len(urls)
    got = resumable_fetch(table, path, made_up_web(tmp_path / "second"), **options)
    assert sorted(r["request_url"] for r in got.collect()) == sorted(urls)
    assert sorted(u for _, u in asked(tmp_path / "second")) == sorted(set(urls) - stored)
    resumable_fetch(table, path, made_up_web(tmp_path / "third"), **options)
    assert not (tmp_path / "third").exists()


def test_tasks_that_share_a_host_keep_its_pause(spark, tmp_path):
    def slow(url, timeout, note=made_up_web(tmp_path / "log")):
        answer = note(url, timeout)
        time.sleep(0.5)
        return answer

    urls = [f"http://big.example/{i}" for i in range(40)]
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    got = resumable_fetch(table, str(tmp_path / "responses"), slow, pause=0.2, lanes=4, urls_per_lane=5, urls_per_save=2)
    assert sorted(r["request_url"] for r in got.collect()) == sorted(urls)
    starts = sorted(float(at) for at, _ in asked(tmp_path / "log"))
    assert min(b - a for a, b in pairwise(starts)) > 0.1   # slots are 0.2 s apart; a busy machine may start late
    assert any(b - a < 0.45 for a, b in pairwise(starts))  # one task alone would wait for each answer


def test_no_urls(spark, tmp_path):
    assert resumable_fetch(spark.createDataFrame([], "url string"), str(tmp_path / "none")).count() == 0


def test_hosts_without_an_answer_take_few_jobs(spark, tmp_path):
    def dead(url, timeout):
        if "alive" not in url:
            raise OSError("no such host")
        return 200, url, None

    urls = [f"http://{host}.example/{i}" for host, n in (("gone", 400), ("alive", 6)) for i in range(n)]
    table, path = spark.createDataFrame([(u,) for u in urls], "url string"), tmp_path / "responses"
    spark.sparkContext.setJobGroup("dead-host", "")
    got = resumable_fetch(table, str(path), dead, pause=0.01, lanes=2, urls_per_lane=2)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("dead-host"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    rows = got.collect()
    assert sorted(r["request_url"] for r in rows) == sorted(urls)
    assert all((r["status"] is None) == ("gone" in r["request_url"]) for r in rows)
    assert jobs < 50  # 100 turns, if they ran one by one


def test_a_task_asks_several_hosts_at_once(spark, tmp_path):
    def slow(url, timeout, note=made_up_web(tmp_path / "log")):
        answer = note(url, timeout)
        time.sleep(0.5)
        return answer

    table = spark.createDataFrame([(f"http://host{h}.example/",) for h in range(20)], "url string")
    assert len(fetch_pages(table, slow, partitions=1).collect()) == 20
    starts = [float(at) for at, _ in asked(tmp_path / "log")]
    assert max(starts) - min(starts) < 5  # 9.5 s, if they were asked one by one
