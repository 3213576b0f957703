"""Every named job against its expected-result SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from wxarchive.plans import queries
from wxarchive.plans.expected_sql import EXPECTED_SQL

# Jobs with expected-result SQL that live in the library (the streaming ones are checked elsewhere).
NAMES = sorted(n for n in EXPECTED_SQL if hasattr(queries, n))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, tables_root, name, folder):
    root = f"{tables_root}/{folder}"
    df = getattr(queries, name)(spark, root)
    cols, expected = duckdb_rows(root, EXPECTED_SQL[name])
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    assert_same_rows(df.collect(), expected, f"{name} on {folder}")
