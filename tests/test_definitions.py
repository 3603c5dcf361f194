"""Check that every job with a SQL definition returns the same result as that query.

Each job runs concurrently on all three datasets, which also verifies that runs can share a
SparkSession.
"""

from functools import partial

import pytest

from starmart.catalog import JOBS
from starmart.definitions import has_sql_definition
from starmart.operators.concurrency import run_concurrently
from tests.support.results import assert_matches_sql_definition

JOBS_WITH_SQL_DEFINITION = [name for name in JOBS if has_sql_definition(name)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
@pytest.mark.side_by_side
def test_job_matches_sql_definition(spark, name, small_dir, messy_dir, empty_dir):
    def check_job(data_dir):
        assert_matches_sql_definition(JOBS[name](spark, data_dir), name, data_dir)

    run_concurrently(
        spark,
        *[
            partial(check_job, data_dir)
            for data_dir in (small_dir, messy_dir, empty_dir)
        ]
    )
