"""Reference implementations of the queries in plain SQL for DuckDB.

The statements in ``sql/`` are written for clarity, not for scale, and the tests compare each query
with its reference statement. They read the input tables by name. A first line ``-- uses: a, b``
declares dependencies on other statements, which are included as CTEs.
"""

from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses:"


def has_statement(name: str) -> bool:
    """Return whether the query ``name`` has a reference SQL statement."""
    return (files(__package__) / "sql" / f"{name}.sql").is_file()


def statement(name: str) -> str:
    """Build the SQL statement for ``name``, including its transitive dependencies as CTEs."""
    statements: dict[str, str] = {}
    _collect_statements(name, statements)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_statements(name: str, statements: dict[str, str]) -> None:
    sql = (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    if sql.startswith(_DEPENDENCY_PREFIX):
        for dependency in (
            sql.splitlines()[0].removeprefix(_DEPENDENCY_PREFIX).split(",")
        ):
            _collect_statements(dependency.strip(), statements)
    statements.setdefault(name, sql)
