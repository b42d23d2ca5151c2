"""Check each job against its reference SQL, if any, on typical, edge-case and empty tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_tables_equal, run_sql
from tickerloom.cli import JOBS
from tickerloom.plans import collection, outside

PROVIDER_DEPENDENT_MODULES = (outside.__name__, collection.__name__)
OFFLINE_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__ not in PROVIDER_DEPENDENT_MODULES
]


def get_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), job_name.upper(), None)
    return None


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, as stage scheduling dominates runtime on small tables."""

    def run_job(name: str, folder: str):
        return JOBS[name](spark, folder).toArrow()

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_items
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (name, tables): pool.submit(run_job, name, request.getfixturevalue(tables))
            for name, tables in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name in OFFLINE_JOBS if get_reference_sql(name)]
)
def test_job_matches_reference_sql(request, results, name, tables):
    expected = run_sql(request.getfixturevalue(tables), get_reference_sql(name))
    assert_tables_equal(results[name, tables].result(), expected)
    assert len(expected) > 0 or tables != "data_dir"


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name in OFFLINE_JOBS if not get_reference_sql(name)]
)
def test_job_without_reference_sql_handles_edge_case_and_empty_tables(
    results, name, tables
):
    assert (len(results[name, tables].result()) == 0) == (tables == "empty_dir")
