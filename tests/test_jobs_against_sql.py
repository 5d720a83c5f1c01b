"""Compare each job that has reference SQL against the result of that query in DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from fairlake.census.schemas import INPUT_SCHEMAS
from fairlake.cli import jobs
from fairlake.session import temporary_settings
from tests.support import LARGE_DATA_CONF, SMALL, assert_same_rows, run_sql, write_input


def get_reference_sql(job) -> str | None:
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


JOBS_WITH_SQL = {name: job for name, job in jobs().items() if get_reference_sql(job)}
parametrize_jobs = pytest.mark.parametrize(
    "job", JOBS_WITH_SQL.values(), ids=JOBS_WITH_SQL.keys()
)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_SCHEMAS:
        write_input(input_dir, name, [])
    return str(input_dir)


@parametrize_jobs
def test_matches_sql_on_typical_input(spark, job):
    assert_same_rows(job(spark, SMALL), run_sql(SMALL, get_reference_sql(job)))


@parametrize_jobs
def test_matches_sql_on_edge_case_input(spark, awkward_dir, job):
    with temporary_settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            job(spark, awkward_dir), run_sql(awkward_dir, get_reference_sql(job))
        )


@parametrize_jobs
def test_matches_sql_on_empty_input(spark, empty_dir, job):
    assert_same_rows(job(spark, empty_dir), run_sql(empty_dir, get_reference_sql(job)))
