"""Feed jobs agree with their reference SQL, odd payloads included."""

import os

import pytest

from dirweave.plans import feed_jobs as J
from dirweave.plans import feed_sql as Q
from tests.oracle import assert_same, duck

CASES = [
    (J.parse_feed_records, Q.PARSE_FEED_RECORDS_SQL),
    (J.ingest_open_data, Q.INGEST_OPEN_DATA_SQL),
    (J.feed_directory, Q.FEED_DIRECTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feed_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
