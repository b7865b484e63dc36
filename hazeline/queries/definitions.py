"""Reference definitions of the queries in plain DuckDB SQL, not optimised for scale.

The files in `sql/` are independent implementations used to validate the Spark code. Each reads the
archive's tables and any other definitions listed in its `-- uses:` line.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def _text(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the transitive dependencies of `sql` as a name-to-SQL mapping in topological order."""
    dependencies: dict[str, str] = {}
    for names in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for name in names.split(", "):
            dependencies |= _resolve_dependencies(_text(name)) | {name: _text(name)}
    return dependencies


def with_definitions(sql: str) -> str:
    """Return `sql` as a single statement with its dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{cte_sql})"
        for name, cte_sql in _resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def get_definition_sql(name: str) -> str:
    """Return the SQL for the named definition, including its dependencies."""
    return with_definitions(_text(name))
