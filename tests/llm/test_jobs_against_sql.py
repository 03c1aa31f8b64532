"""Compare jobs that have a SQL equivalent with DuckDB results on the sample tables."""

from __future__ import annotations

import pytest

from hopspan.llm import jobs, jobs_sql
from tests.llm.support import assert_same_multiset
from tests.support import run_sql

SQL_BY_JOB = {
    jobs.substring_dedup: jobs_sql.WORDS_WITHOUT_REPEATED_PASSAGES,
    jobs.line_dedup: jobs_sql.TEXTS_WITHOUT_COMMON_LINES,
    jobs.benchmark_decontamination: jobs_sql.BENCHMARK_OVERLAPS,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, small_tables, job):
    columns, expected = run_sql(SQL_BY_JOB[job], small_tables)
    result = job(spark, small_tables)
    assert result.columns == columns
    assert_same_multiset(result.collect(), expected)
