"""Test each job against the DuckDB reference query next to its module, where one exists."""

import inspect
from pathlib import Path

import duckdb
import pytest

from salesflow.jobs import JOBS
from salesflow.schemas import TABLE_SCHEMAS
from tests.support import assert_rows_equal

SQL_FILES = {
    name: Path(inspect.getfile(job)).with_name(f"{name}.sql")
    for name, job in JOBS.items()
}


@pytest.mark.parametrize(
    "name", [name for name, sql_file in SQL_FILES.items() if sql_file.exists()]
)
def test_job_matches_reference_sql(spark, tables, name):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{tables.path}/{table}.parquet").create_view(table)
        expected = connection.sql(SQL_FILES[name].read_text())
        result = JOBS[name](spark, tables.path)
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())
