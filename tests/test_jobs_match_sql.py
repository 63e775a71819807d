"""Tests that every job with a reference SQL query exactly matches DuckDB's result on the same tables."""

import importlib
import importlib.util

import pytest

from mentionmesh.cli import get_jobs
from tests.support import assert_matches_sql


def _jobs_with_sql():
    for name, job in get_jobs().items():
        if importlib.util.find_spec(f"{job.__module__}_sql"):
            if sql := getattr(
                importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
            ):
                yield pytest.param(job, sql, id=name)


@pytest.mark.parametrize(("job", "sql"), list(_jobs_with_sql()))
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), data_dir, sql)
