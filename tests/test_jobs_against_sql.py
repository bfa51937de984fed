"""Compare every job that has a reference SQL query against that query, on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from tests.support import assert_tables_equal, run_sql
from txnlens import catalog

JOBS = catalog.discover_jobs()
SQL_QUERIES = {
    name: getattr(module, name.upper())
    for module in catalog.iter_job_modules()
    for name in JOBS
    if module.__name__.endswith("_sql") and hasattr(module, name.upper())
}


@pytest.fixture(scope="module")
def setups(spark, harsh, sample_dir, awkward_dir, empty_dir):
    return {
        "typical": (spark, sample_dir),
        "awkward": (harsh, awkward_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, spark, setups):
    """Run the selected jobs concurrently ahead of their tests, since one small job leaves most cores idle."""

    def run_job(name: str, tables: str):
        return JOBS[name](*setups[tables]).toArrow()

    # PySpark starts the callback server for the first stream, but that startup is not thread-safe.
    ensure_callback_server_started(spark.sparkContext._gateway)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_QUERIES)
@pytest.mark.parametrize("tables", ["typical", "awkward", "empty"])
def test_job_matches_reference_sql(results, setups, name, tables):
    assert_tables_equal(
        results[name, tables].result(timeout=900),
        run_sql(setups[tables][1], SQL_QUERIES[name]),
    )
