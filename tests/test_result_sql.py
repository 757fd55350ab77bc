"""Every query that has result SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from clinlake import queries
from clinlake.plans.result_sql import result_sql, result_sql_all
from tests.compare import assert_same_bag, duckdb_rows

NAMES = sorted(result_sql_all())


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_result_sql(spark, sf001, untied_odd_dir, folder, name):
    sf001 = untied_odd_dir if folder == "odd" else sf001
    df = getattr(queries, name)(spark, sf001)
    cols, expected = duckdb_rows(sf001, result_sql(name))
    assert [c.lower() for c in cols] == df.columns
    actual = [tuple(r) for r in df.collect()]
    assert_same_bag(actual, expected, name)
