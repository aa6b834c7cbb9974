"""Every job with a reference SQL statement returns exactly the statement's rows."""

import pytest

from plumage import jobs, sql
from plumage.testing.compare import duckdb_connection, multiset_diff, spark_rows, sql_rows
from tests.conftest import tables_dir

# Statements named for what they compute rather than for their job.
JOB_OF = {"taxon_category_counts": "taxon_count_checkpoint"}

CASES = [(JOB_OF.get(n, n), n) for n in sql.names()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,statement", CASES)
def test_job_matches_reference_sql(spark, folder, job, statement):
    d = tables_dir(folder)
    con = duckdb_connection(d)
    got = spark_rows(getattr(jobs, job)(spark, d))
    want = sql_rows(con, sql.statement(statement))
    assert multiset_diff(got, want) == ""


def test_every_statement_has_a_job():
    for job, _ in CASES:
        assert hasattr(jobs, job), job
