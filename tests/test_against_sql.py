"""Check that each query with a SQL equivalent returns the same rows as that SQL."""

from importlib.resources import files

import pytest

from priceloupe.plans import sql
from priceloupe.plans.registry import discover_queries
from tests.brute_force import assert_rows_equal, run_sql

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if files(sql).joinpath(f"{name}.sql").is_file()
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_equivalent_sql(spark, data_dir, name):
    columns, expected = run_sql(sql.get_equivalent_sql(name), data_dir)
    result_df = QUERIES[name](spark, data_dir)
    assert result_df.columns == columns
    assert_rows_equal(result_df, expected)


def test_every_sql_file_has_a_registered_query():
    sql_files = {
        file.name for file in files(sql).iterdir() if file.name.endswith(".sql")
    }
    assert sql_files == {"clean_tables.sql", *(f"{name}.sql" for name in QUERIES)}
