"""DuckDB reference SQL for the named queries, used by the tests to verify their results.

The statements expect the stored tables as views and favour clarity and correctness over performance.
"""

from importlib import resources


def _read_sql_file(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    filenames = (entry.name for entry in resources.files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql")
        for name in filenames
        if name.endswith(".sql") and not name.startswith("_")
    )


def with_shared_ctes(query: str) -> str:
    """Wrap ``query`` with the common table expressions shared by all statements."""
    return f"{_read_sql_file('_shared')}SELECT * FROM (\n{query})"


def load_statement(name: str) -> str:
    """Load the complete SQL statement for a named query."""
    return with_shared_ctes(_read_sql_file(name))
