"""Test that every job with a DuckDB reference query returns the same result as that query on dirty data."""

import importlib
import importlib.util

import pytest

from tallywave.__main__ import discover_jobs
from tallywave.plans import inputs
from tests.support import assert_same_table, query_duckdb


def _find_job_sql_pairs():
    for job in discover_jobs().values():
        sql_module_name = f"{job.__module__}_sql"
        if job.__module__ != inputs.__name__ and importlib.util.find_spec(
            sql_module_name
        ):
            if sql := getattr(
                importlib.import_module(sql_module_name), job.__name__.upper(), None
            ):
                yield pytest.param(job, sql, id=job.__name__)


@pytest.mark.parametrize(("job", "sql"), list(_find_job_sql_pairs()))
def test_job_matches_reference_sql(spark, rough_dir, job, sql):
    actual_df = job(spark, rough_dir)
    assert_same_table(actual_df.toArrow(), query_duckdb(rough_dir, sql))
    plan = actual_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
