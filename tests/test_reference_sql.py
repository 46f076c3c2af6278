"""Every job with reference SQL returns what the SQL returns, on clean and on odd tables."""

from __future__ import annotations

import pytest

from navette import jobs
from navette.plans.reference_sql import reference_sql

from table_checks import assert_same_rows, duckdb_views

SQL = reference_sql()
# Limited top-k results can break ties differently only when names tie too; none do here.
NAMES = sorted(SQL)


def _run(spark, source_dir, name):
    """The job's result; streaming jobs run over the whole table into a fresh folder."""
    return getattr(jobs, name)(spark, source_dir)


def _compare(spark, source_dir, name):
    df = _run(spark, source_dir, name)
    expected_rel = duckdb_views(source_dir).execute(SQL[name])
    expected_cols = [d[0] for d in expected_rel.description]
    expected = expected_rel.fetchall()
    assert df.columns == expected_cols
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    _compare(spark, sf001, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, name):
    _compare(spark, odd_dir, name)
