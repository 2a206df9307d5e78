"""Every job with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from hortiflow import jobs
from hortiflow.plans import sql
from tests.compare import assert_same

NAMES = sql.available()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_duckdb_small(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, sql.load(name))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_duckdb_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, sql.load(name))
