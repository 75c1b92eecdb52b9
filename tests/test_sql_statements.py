"""Tests that every job with an exact result matches its reference SQL query."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from pricewright import plans, streaming
from pricewright.jobs import all_jobs
from tests.support.comparing import assert_same_rows, run_sql

JOBS = all_jobs()
STATEMENTS = {
    name.lower(): statement
    for package in (plans, streaming)
    for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    if module.name.endswith("_sql")
    for name, statement in vars(importlib.import_module(module.name)).items()
    if name.lower() in JOBS
}


@pytest.fixture(scope="module", params=["odd_dir", "small_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, request, folder):
    """Yield futures for the selected jobs, which run concurrently because each uses few cores."""
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(lambda job: job(spark, folder).toArrow(), JOBS[name])
            for name in dict.fromkeys(selected_jobs)
        }


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(folder, results, name):
    assert_same_rows(results[name].result(), run_sql(STATEMENTS[name], folder))


@pytest.mark.parametrize(
    "name",
    [
        "target_encoding_apply",
        "encoding_baseline_run",
        "onehot_capped",
        "robust_scale",
        "train_test_drift",
        "price_intervals",
        "pseudo_select_by_spread",
        "submission_check",
        "tfidf_test_weights",
        "stream_smape_monitor",
    ],
)
def test_job_matches_reference_sql_without_broadcast_joins(
    spark, as_on_a_cluster, small_dir, name
):
    assert_same_rows(JOBS[name](spark, small_dir), run_sql(STATEMENTS[name], small_dir))
