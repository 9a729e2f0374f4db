"""Each query with reference SQL returns the same rows as that SQL run in DuckDB."""

import pytest

from aqflow import jobs
from aqflow.reference_sql import all_reference_sql
from compare import assert_same_rows, duck_rows
from helpers import tables_dir

SQL = all_reference_sql()
READ_ONLY = sorted(n for n in SQL if hasattr(jobs, n) and n not in {
    "register_stations", "ingest_exports", "append_daily_summaries", "build_insights_record"})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", READ_ONLY)
def test_query_matches_reference_sql(spark, name, folder):
    base = tables_dir(folder)
    df = getattr(jobs, name)(spark, base)
    cols, want = duck_rows(base, SQL[name])
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    assert_same_rows(df.collect(), want, name)
