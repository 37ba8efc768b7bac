"""Every job with reference SQL returns the same rows as that SQL in DuckDB.

Runs on the small table folders, including the one with NULLs, repeated rows and
repeated keys.
"""

import pytest

from stationlake.plans import analysis, catalog, config, jobs
from stationlake.plans.reference import jobs_with_reference_sql, reference_sql
from tests.conftest import data_root
from tests.frames import assert_same_rows, duckdb_result

JOBS = {}
for module in (analysis, catalog, config, jobs):
    for name in jobs_with_reference_sql():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def test_every_reference_sql_has_a_job():
    assert sorted(JOBS) == jobs_with_reference_sql()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", jobs_with_reference_sql())
def test_job_matches_reference_sql(spark, name, folder):
    base = f"{data_root()}/{folder}"
    actual = JOBS[name](spark, base).toPandas()
    expected = duckdb_result(base, reference_sql(name))
    assert_same_rows(actual, expected)
