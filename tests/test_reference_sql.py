"""Jobs against SQL that states the same result, on the small tables and on odd ones.

The SQL stands beside the jobs as constants named like them.
"""

from __future__ import annotations

import pytest
from frames import assert_same_rows

from adledger.plans import dsp_jobs, history_jobs, history_sql, platform_jobs, report_jobs, schema_jobs, utm_jobs, utm_sql

MODULES = [dsp_jobs, history_jobs, platform_jobs, report_jobs, schema_jobs, utm_jobs]
CASES = {
    name: (job, sql)
    for module in (history_sql, utm_sql)
    for constant, sql in vars(module).items()
    if (name := constant.lower()) and constant.isupper()
    for job in [getattr(m, name) for m in MODULES if hasattr(m, name)]
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_small(spark, small_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_odd(spark, odd_dir, name):
    if odd_dir is None:
        pytest.skip("no odd tables")
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)
