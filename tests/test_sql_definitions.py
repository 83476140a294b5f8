"""Tests that every job with an SQL definition returns exactly the same rows as that query."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from frostline.catalog import get_all_jobs, get_sql_definitions
from frostline.operators.sequences import HOT_KEY_ROWS, HOT_KEY_ROWS_SETTING
from tests.support import assert_matches_job_sql

# Each case maps to its input fixture and hot-key threshold (the row count above which a key is split into chunks).
CASES = {
    "a week of fleet data": ("fleet_dir", HOT_KEY_ROWS),
    "odd rows": ("odd_dir", 40),
    "empty tables": ("empty_dir", HOT_KEY_ROWS),
}


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit the selected comparisons to a thread pool up front, as one job on small tables leaves most cores idle."""
    data_dirs = {
        case: request.getfixturevalue(fixture) for case, (fixture, _) in CASES.items()
    }
    jobs = get_all_jobs()

    def compare(case: str, name: str) -> None:
        session = spark.newSession()
        session.conf.set(HOT_KEY_ROWS_SETTING, str(CASES[case][1]))
        assert_matches_job_sql(
            jobs[name](session, data_dirs[case]), name, data_dirs[case]
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (params["case"], params["name"]): pool.submit(compare, **params)
            for params in selected_params
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", get_sql_definitions())
@pytest.mark.parametrize("case", CASES)
def test_job_matches_sql_definition(comparisons, case, name):
    comparisons[case, name].result()
