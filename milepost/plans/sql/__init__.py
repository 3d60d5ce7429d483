"""Reference DuckDB queries that define each plan's expected result over the input tables.

The queries are written for clarity rather than scale, and the tests compare each plan with its reference query. A
query may reference the relations in ``shared/``, which are prepended as common table expressions (CTEs).
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_statements() -> dict[str, str]:
    """Return the complete SQL statement for each deterministic plan, keyed by plan name."""
    return {
        name: with_shared_ctes(sql) for name, sql in _read_sql_files(_SQL_DIR).items()
    }


def with_shared_ctes(statement: str) -> str:
    ctes = _read_sql_files(_SQL_DIR / "shared")
    cte_sql = ",\n".join(
        f"{name} AS (\n{ctes[name]})"
        for name in dict.fromkeys(_needed(statement, ctes))
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})" if cte_sql else statement


def _read_sql_files(directory: Path) -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in sorted(directory.glob("*.sql"))
    }


def _needed(sql: str, ctes: dict[str, str]) -> list[str]:
    """Return the shared CTEs that ``sql`` references, directly or transitively, in dependency order."""
    names = [name for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql) if name in ctes]
    return [
        dependency
        for name in names
        for dependency in (*_needed(ctes[name], ctes), name)
    ]
