"""Each query with a SQL statement of its result must match DuckDB exactly."""

import pytest

from tests.compare import assert_same
from triplake import sql_statements
from triplake.plans import jobs

STATEMENTS = sql_statements.load_all()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql_at_sf001(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, STATEMENTS[name])


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, STATEMENTS[name])
