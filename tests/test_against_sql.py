"""Test that each deterministic job returns the same schema and rows as its reference ``.sql`` file."""

import pytest

from guestkeep.jobs import JOBS
from guestkeep.statements import statement_names
from tests.support import assert_matches_sql

JOBS_WITH_SQL = [
    job for jobs in JOBS.values() for job in jobs if job.__name__ in statement_names()
]

pytestmark = pytest.mark.parametrize("job", JOBS_WITH_SQL)


def test_matches_sql_on_typical_data(spark, medium, side_by_side, job):
    side_by_side(
        lambda job: assert_matches_sql(job(spark, medium), job.__name__, medium)
    )


def test_matches_sql_on_edge_cases_with_large_table_plans(
    spark, awkward, as_if_large, side_by_side, job
):
    side_by_side(
        lambda job: assert_matches_sql(job(spark, awkward), job.__name__, awkward)
    )


def test_matches_sql_on_extreme_values(spark, extreme, side_by_side, job):
    side_by_side(
        lambda job: assert_matches_sql(job(spark, extreme), job.__name__, extreme)
    )


def test_matches_sql_on_empty_tables(spark, empty, side_by_side, job):
    side_by_side(lambda job: assert_matches_sql(job(spark, empty), job.__name__, empty))
