"""Each query with a reference SQL statement returns exactly the rows DuckDB
computes from that statement, on the sf0.01 tables and on the small dirty
copy (nulls, repeated rows, repeated keys)."""

import os
import tempfile

import pytest

from audiencekit import jobs
from audiencekit.oracles import oracle_queries
from conftest import data_root
from sqlcheck import compare

SQL = oracle_queries(jobs.DEFAULT_AS_OF)

def with_new_state(job):
    """A job that keeps state, run on the tables alone."""
    return lambda spark, tables: job(spark, tables, jobs.DEFAULT_AS_OF, tempfile.mkdtemp(prefix="state-"))


# Jobs that take more than the tables, or whose name differs from the query they answer.
RENAMED = {
    "resend_failed_emails": with_new_state(jobs.resend_failed_emails),
    "voucher_reminder_campaign": with_new_state(jobs.voucher_reminder_campaign),
    "converted_in_window": jobs.email_conversions,
    "run_summary": jobs.log_run_summary,
    "skip_reasons": jobs.skip_reasons_report,
}


def job_for(name):
    return RENAMED.get(name) or getattr(jobs, name)


def folders():
    root = data_root()
    return [d for d in ("sf0.01", "odd") if os.path.isdir(f"{root}/{d}")]


@pytest.mark.parametrize("folder", folders())
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, name, folder):
    tables = f"{data_root()}/{folder}"
    ok, msg = compare(job_for(name)(spark, tables), SQL[name], tables)
    assert ok, msg


def test_every_reference_sql_has_a_job():
    for name in SQL:
        assert callable(job_for(name)), name
