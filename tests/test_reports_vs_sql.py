"""Each report against the SQL statement of its rows, run by DuckDB over the same tables."""

import os
from pathlib import Path

import pytest

from roadpulse.catalog import REPORTS
from tests.compare import assert_same_rows, duckdb_result

SQL_DIR = Path(__file__).resolve().parent.parent / "roadpulse" / "plans"
SQL = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


@pytest.mark.parametrize("folder", os.environ.get("REPORT_SQL_FOLDERS", "sf0.001,odd").split(","))
@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql(spark, data_root, name, folder):
    root = f"{data_root}/{folder}"
    actual = REPORTS[name](spark, root).toPandas()
    expected = duckdb_result(root, SQL[name])
    assert_same_rows(actual, expected)
