"""Test each job that has a SQL equivalent against DuckDB, using the edge-case tables."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from tarn.jobs import AREAS, get_all_jobs, get_area_jobs
from tests.duckdb_check import assert_same_rows, run_sql

PROPERTY_CHECKED_JOBS = {
    "approx_distinct_usage",
    "approx_task_quantiles",
    "backup_warehouse",
    "fit_task_runtime",
    "group_application_profiles",
    "mine_log_templates",
    "predict_container_failure",
    "query_event_paths",
}


def collect_sql_statements() -> dict[str, str]:
    sql_by_job = {}
    for area in AREAS:
        if find_spec(f"tarn.{area}.duckdb_sql"):
            constants = vars(import_module(f"tarn.{area}.duckdb_sql"))
            sql_by_job |= {
                n: constants[n.upper()]
                for n in get_area_jobs(area)
                if n.upper() in constants
            }
    return sql_by_job


def test_every_job_has_reference_sql_or_property_check():
    assert set(get_all_jobs()) == set(collect_sql_statements()) | PROPERTY_CHECKED_JOBS


@pytest.mark.parametrize("name", collect_sql_statements())
def test_job_matches_reference_sql(spark, as_at_scale, rough_dir, name):
    result = get_all_jobs()[name](spark, rough_dir).toArrow()
    assert result.num_rows > 0
    assert_same_rows(result, run_sql(collect_sql_statements()[name], rough_dir))
