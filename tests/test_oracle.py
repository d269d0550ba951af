"""Every job with reference SQL matches DuckDB on the small folder and on the odd copy
(nulls, repeated rows, repeated keys)."""

import pytest

from compare import assert_same_rows
from table_folders import data_dir
from parcelsight.catalog import JOBS

WITH_SQL = sorted(name for name, (_, sql) in JOBS.items() if sql is not None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_reference_sql(spark, duck_cache, name, folder):
    base = data_dir(folder)
    job, sql = JOBS[name]
    got = job(spark, base).collect()
    expected = duck_cache(base).execute(sql).fetchall()
    assert_same_rows(got, expected)
