"""Independent DuckDB SQL implementations of the exact queries, used as test oracles.

Each statement is stored in ``<query>.sql``. It expects the dataset's tables to be registered as
views of the same name, and may reference the cleaned tables defined in ``clean_tables.sql``.
"""

from importlib.resources import files


def with_clean_tables(select_sql: str) -> str:
    """Wrap a query with the ``clean_catalog``, ``priced`` and ``clean_feed`` definitions."""
    return f"{_read_sql('clean_tables')}SELECT * FROM (\n{select_sql})"


def get_equivalent_sql(query_name: str) -> str:
    """Return the complete SQL statement that produces the same rows as the named query."""
    return with_clean_tables(_read_sql(query_name))


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
