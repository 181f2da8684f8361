"""Test each job against its reference SQL in DuckDB on sample data, edge cases with hot keys, and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.support.compare import assert_results_equal, run_sql
from tests.support.exports import write_export
from tunelake.expected import load_expected_sql, has_expected_sql
from tunelake.jobs import all_jobs

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if has_expected_sql(name)]


@pytest.fixture(scope="module")
def folders(data_root, awkward_dir, tmp_path_factory) -> dict[str, str]:
    empty_dir = write_export(tmp_path_factory.mktemp("empty"))
    return {
        "sample": str(data_root / "sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(
    request, spark, slicing_spark, folders
) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future per selected test case. Cases run concurrently because small jobs spend most of their time waiting."""

    def run_job(export: str, name: str) -> pa.Table:
        return JOBS[name](
            slicing_spark if export == "awkward" else spark, folders[export]
        ).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["export"], case["name"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("export", ["sample", "awkward", "empty"])
def test_job_matches_expected_sql(results, folders, export, name):
    actual = results[export, name].result()
    assert_results_equal(actual, run_sql(folders[export], load_expected_sql(name)))
    assert actual.num_rows or export != "awkward"


@pytest.mark.parametrize("name", sorted(set(JOBS) - set(JOBS_WITH_SQL)))
@pytest.mark.parametrize("export", ["empty"])
def test_job_without_sql_handles_empty_tables(results, export, name):
    assert results[export, name].result().num_rows == (
        168 if name == "listen_volume_forecast" else 0
    )


@pytest.mark.parametrize(
    "other", [{"n": [1.0, 1.0]}, {"n": [1.001]}, {"m": [1.0]}, {"n": [1]}]
)
def test_assert_results_equal_detects_row_and_schema_mismatches(other):
    with pytest.raises(AssertionError):
        assert_results_equal(pa.table({"n": [1.0]}), pa.table(other))
