"""Test jobs against their reference SQL, if any, on sample, adversarial and empty tables."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallymark import settings
from tallymark.jobs import discover_jobs, has_sql
from tests.generated import SchoolDataset
from tests.support import assert_matches_sql, sample_dir, write_tables

JOBS = discover_jobs()
CASES = ["sample", "hostile", "hostile_split", "empty"]

# Force small tables through the code paths for large, skewed data, in a non-UTC session with
# automatic broadcast joins and partition coalescing disabled.
SPLIT_SETTINGS = {
    settings.MAX_GROUP_ROWS: 25,
    settings.MAX_REPLAY_EDITS: 25,
    settings.MAX_BROADCAST_KEYS: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="module")
def folder_of(school_dir, tmp_path_factory) -> Callable[[str], str]:
    data_dirs = {
        "hostile": school_dir,
        "hostile_split": write_tables(
            tmp_path_factory.mktemp("split"), **SchoolDataset(seed=3).tables
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }
    return lambda case: data_dirs.get(case) or sample_dir("sf0.001")


@pytest.fixture(scope="module")
def results(request, spark, folder_of):
    """Yield a future for each selected (job, case). The jobs are small, so run them in parallel."""
    split_session = spark.newSession()
    for key, value in SPLIT_SETTINGS.items():
        split_session.conf.set(key, value)

    def run_job(job: str, case: str):
        return JOBS[job](
            split_session if case == "hostile_split" else spark, folder_of(case)
        ).toArrow()

    selected = [item for item in request.session.items if item.module is request.module]
    keys = [
        (item.callspec.params["job"], item.callspec.params["case"]) for item in selected
    ]
    pool = ThreadPoolExecutor(6)
    yield {key: pool.submit(run_job, *key) for key in keys}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", [name for name in JOBS if has_sql(name)])
@pytest.mark.parametrize("case", CASES)
def test_job_matches_reference_sql(results, folder_of, case, job):
    assert_matches_sql(results[job, case].result(), job, folder_of(case))


@pytest.mark.parametrize("job", [name for name in JOBS if not has_sql(name)])
@pytest.mark.parametrize("case", ["empty"])
def test_job_without_sql_returns_no_rows_for_empty_input(results, case, job):
    assert results[job, case].result().num_rows == 0
