"""Every query that has a DuckDB twin returns the same rows as the twin on the smallest tables."""

from __future__ import annotations

import pytest

from pricewatch import jobs
from pricewatch.oracles import ORACLE_SQL
from tests.compare import diff, duckdb_rows


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_duckdb(spark, small, name):
    df = jobs.JOBS[name](spark, small)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(small, ORACLE_SQL[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    only_spark, only_duck, sample_spark, sample_duck = diff(rows, expected)
    assert (only_spark, only_duck) == (0, 0), (sample_spark, sample_duck)
