"""Test jobs with exact results against their SQL definitions, and all jobs on empty input."""

import pytest

from footfall.cli import discover_jobs
from footfall.definitions import defined_results
from tests.support import assert_same_rows, query_reference, records, write_tables

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", [name for name in JOBS if name in defined_results()])
def test_job_matches_sql_definition(
    spark, messy_data, sample_data, empty_data, side_by_side, name
):
    def check_job(name):
        for data in (messy_data, sample_data):
            rows = records(JOBS[name](spark, data))
            assert rows
            assert_same_rows(rows, query_reference(data, name))
        assert not records(JOBS[name](spark, empty_data))

    side_by_side(check_job)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in defined_results()]
)
def test_job_handles_empty_tables(spark, empty_data, side_by_side, name):
    def check_job(name):
        expected_row_counts = {"visit_forecast": 14, "report_stage_audit": 11}
        assert len(JOBS[name](spark, empty_data).collect()) == expected_row_counts.get(
            name, 0
        )

    side_by_side(check_job)
