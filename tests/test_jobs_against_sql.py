"""Tests that each job with an equivalent SQL query returns the same result as that query."""

import pytest

from skyledger.plans.catalog import discover_jobs
from skyledger.plans.sql import get_sql_statements
from tests.support import assert_same_rows, run_sql

STATEMENTS = get_sql_statements()


@pytest.mark.parametrize("data", ["medium", "awkward", "empty"])
@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(spark, data_dirs, job, data):
    expected = run_sql(data_dirs[data], STATEMENTS[job])
    actual = discover_jobs()[job](spark, data_dirs[data]).toArrow()

    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(actual, expected, ordered="\nORDER BY" in STATEMENTS[job])
