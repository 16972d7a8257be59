"""Each panel-building job against its reference SQL, run by DuckDB.

The SQL states what the job returns; both run over the same Parquet
tables, on a regular scale factor and on the small copy with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest
from frames import duckdb_rows, mismatches

from panelwright.plans import jobs
from panelwright.plans.election_sql import BY_QUERY


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_job_matches_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    df = getattr(jobs, name)(spark, path)
    cols, ref = duckdb_rows(path, BY_QUERY[name])
    assert df.columns == cols
    assert mismatches(df.collect(), ref, rel=1e-6) == []
