"""Reference SQL definitions of the queries, in DuckDB's dialect, used by the tests to verify Spark's results.

Each is stored in ``sql/<name>.sql`` and references the raw tables by name. A ``-- uses: a, b`` line
makes other definitions available to it as CTEs. Definitions in ``sql/shared`` are only used as dependencies.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def defined_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    return sorted(
        path.name.removesuffix(".sql") for path in _SQL_DIR.iterdir() if path.is_file()
    )


def _collect_definitions(name: str, definitions: dict[str, str]) -> None:
    if name in definitions:
        return
    path = _SQL_DIR / f"{name}.sql"
    sql = (path if path.is_file() else _SQL_DIR / "shared" / path.name).read_text(
        encoding="utf-8"
    )
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
        for dependency in dependencies.split(", "):
            _collect_definitions(dependency, definitions)
    definitions[name] = sql


def sql_definition(name: str) -> str:
    """Build a self-contained SQL statement that computes the query from the raw tables."""
    definitions: dict[str, str] = {}
    _collect_definitions(name, definitions)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in definitions.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
