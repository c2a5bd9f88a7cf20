"""Each job with a reference SQL statement must return the same rows as DuckDB running it."""

import pytest

from helpers import diff, duck_rows, spark_rows
from tidemark.plans.reference_sql import CHECKED_JOBS


@pytest.mark.parametrize("name", sorted(CHECKED_JOBS))
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    job, sql = CHECKED_JOBS[name]
    got = spark_rows(job(spark, folder))
    want = duck_rows(folder, sql)
    assert got == want, f"{name} on {folder_fixture}:\n{diff(got, want)}"
