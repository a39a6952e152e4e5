"""Every job that has reference SQL returns exactly the rows DuckDB computes.

Runs on the smallest scale and, when present, on the ``odd`` tables (nulls,
repeated rows, repeated keys, variant ids).
"""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_matches
from tidewater.plans import sql
from tidewater.plans.catalog import JOBS


@pytest.mark.parametrize("name", sql.names())
def test_job_matches_reference_sql(spark, sf_small, name):
    df = JOBS[name](spark, sf_small)
    assert_matches(df, sf_small, sql.load(name))


@pytest.mark.parametrize("name", sql.names())
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    df = JOBS[name](spark, odd)
    assert_matches(df, odd, sql.load(name))
