"""Every job against its plain SQL statement, on sample, odd, messy and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from clickloom.jobs import get_all_jobs, get_reference_sql
from tests.support import assert_matches_sql, assert_shape, in_session, get_sample_dir

JOBS = get_all_jobs()


@pytest.fixture(scope="module", params=["sample", "odd", "messy", "empty"])
def dataset(request):
    return request.param


@pytest.fixture(scope="module")
def row_counts(request, spark, dataset):
    """Checks the selected jobs side by side, as none of them can keep the cores busy alone."""
    given = {"sample": "sf0.01", "odd": "odd"}.get(dataset)
    folder = (
        get_sample_dir(given) if given else request.getfixturevalue(f"{dataset}_dir")
    )
    if dataset == "odd" and not Path(folder).is_dir():
        pytest.skip("there is no copy of the samples with nulls and repeated rows")

    def check(job):
        return assert_matches_sql(
            job(spark, folder), folder, get_reference_sql(job), job.__name__
        )

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in selected]
    names = [case["name"] for case in cases if case.get("dataset") == dataset]
    pool = ThreadPoolExecutor(5, initializer=in_session, initargs=[spark])
    yield {name: pool.submit(check, JOBS[name]) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_reference_sql(job)]
)
def test_job_equals_its_sql(row_counts, dataset, name):
    rows = row_counts[name].result()
    assert rows > 0 or dataset == "empty", "agreeing on no rows proves nothing"


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if not get_reference_sql(job)]
)
def test_job_without_sql_survives_empty_tables(spark, empty_dir, name):
    fixed_rows = 5 if name == "rating_drivers" else 0
    result = JOBS[name](spark, empty_dir)
    assert len(rows := result.collect()) == fixed_rows
    assert_shape(name, result, rows)
