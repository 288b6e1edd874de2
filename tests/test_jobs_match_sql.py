"""Tests that every job with a reference SQL query matches that query's result on DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from importlib import import_module
from importlib.util import find_spec

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from bunkhouse.jobs.catalog import JOBS
from bunkhouse.jobs.reports_sql import STUDENT_AGES_TODAY
from tests.comparing import assert_same_rows, query_duckdb
from tests.sessions import create_stress_session

SNAPSHOTS = ("sample_dir", "awkward_dir", "empty_dir")
STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if find_spec(f"{job.__module__}_sql")
    and (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
    and statement is not STUDENT_AGES_TODAY
}


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since query planning dominates runtime on such small inputs."""

    def run_job(name: str, snapshot: str, data_dir: str) -> pa.Table:
        session = (
            create_stress_session(spark)
            if snapshot == "awkward_dir"
            else spark.newSession()
        )
        return JOBS[name](session, data_dir).toArrow()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    )
    cases = [(params["name"], params["snapshot"]) for params in selected_params]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(run_job, *case, request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("snapshot", SNAPSHOTS)
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(request, results, name, snapshot):
    expected = query_duckdb(STATEMENTS[name], request.getfixturevalue(snapshot))
    assert_same_rows(results[name, snapshot].result(), expected)


def test_student_ages_today_matches_sql_for_report_date(spark, awkward_dir):
    start_date = date.today()
    ages = JOBS["student_ages_today"](spark, awkward_dir).toArrow()
    (report_date,) = set(ages["report_date"].to_pylist())
    assert start_date <= report_date <= date.today()
    query = STUDENT_AGES_TODAY.replace("current_date", f"DATE '{report_date}'")
    assert_same_rows(ages, query_duckdb(query, awkward_dir))
