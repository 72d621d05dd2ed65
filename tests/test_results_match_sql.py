"""Tests that every job with a reference SQL query matches that query on each test dataset."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from ordermill import cli, jobs, streaming
from ordermill.operators import joins
from ordermill.plain_sql import load_job_sql
from tests.support.compare import assert_matches_sql

STATEMENTS = load_job_sql(jobs, streaming)
JOBS = {job.__name__: job for job in cli.JOBS}


@pytest.fixture(
    scope="module", params=["small_shop", "awkward_shop", "empty_shop", "skewed_shop"]
)
def comparisons(spark, request) -> dict[str, Future]:
    """Return a future per job for its SQL comparison on one dataset, run concurrently for speed.

    The skewed dataset simulates large tables, so broadcast joins are disabled for it.
    It also uses a session time zone far from UTC, which must not affect the results.
    """
    folder = request.getfixturevalue(request.param)
    session = spark.newSession()

    def compare_with_sql(name: str) -> None:
        assert_matches_sql(JOBS[name](session, folder), STATEMENTS[name], folder)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        if request.param == "skewed_shop":
            patch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
            session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        return {name: pool.submit(compare_with_sql, name) for name in STATEMENTS}


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
