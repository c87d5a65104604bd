"""Each job with reference SQL beside its code returns the same rows as that SQL run in DuckDB.

Runs on the sf0.01 tables and on the small tables with nulls, repeats and repeated keys.
"""

from __future__ import annotations

import pytest

from edupanel import jobs
from edupanel.plans.sql import available, reference_sql

from conftest import duck
from helpers import assert_same_rows

# SQL files that are building blocks of other statements, not results of a job.
HELPERS = {"field_codes", "decision_records", "decision_records_symmetric", "panel_unmasked"}
CHECKED = [n for n in available() if n not in HELPERS]
# Values rounded to 3 places may differ by one unit next to a rounding boundary.
ROUNDED = {"calibrate_mean_filled": 1.0001e-3, "staff_adjust_multiplier": 1.0001e-3}


def _compare(spark, base, name):
    got = getattr(jobs, name)(spark, base).toPandas()
    exp = duck(base).execute(reference_sql(name)).df()
    assert list(got.columns) == list(exp.columns), f"{name}: {list(got.columns)} vs {list(exp.columns)}"
    assert_same_rows(got, exp, tol=ROUNDED.get(name, 1e-9))


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql(spark, mid_dir, name):
    _compare(spark, mid_dir, name)


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    _compare(spark, odd_dir, name)
