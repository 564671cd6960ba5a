"""Reference implementations of the queries in DuckDB SQL.

``sql/<query>.sql`` reads the input tables by name and may reference the shared CTEs in
``sql/terms``, such as ``valid_trips``. Trips come from ``raw_trips`` unless the file has a
``-- trips: <cte>`` directive. The tests compare each query's result with its reference SQL.
"""

import re
from pathlib import Path
from string import Template

_SQL_FOLDER = Path(__file__).parent / "sql"

# Arguments for DuckDB's regular expression functions.
_PATTERNS = {
    "not_blank": (
        r"'[^\x09-\x0D\x1C-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
        r"\x{2028}\x{2029}\x{205F}\x{3000}]'"
    ),
    "clock_time": r"'^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$'",
    "padding": r"'^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'",
    "utf16_order": r"'([\x{E000}-\x{FFFF}])', chr(1114111) || '\1', 'g'",
}


def sql_statements() -> dict[str, str]:
    """Return a self-contained SQL statement for each query that has one, keyed by query name."""
    return {
        name: prepend_ctes(statement)
        for name, statement in _read_statements(_SQL_FOLDER).items()
    }


def prepend_ctes(statement: str) -> str:
    """Render the statement template and prepend the CTEs it depends on."""
    source_match = re.search(r"^-- trips: (\w+)$", statement, re.MULTILINE)
    substitutions = {
        **_PATTERNS,
        "trips": source_match[1] if source_match else "raw_trips",
    }
    ctes = {
        name: Template(cte_sql).safe_substitute(substitutions)
        for name, cte_sql in _read_statements(_SQL_FOLDER / "terms").items()
    }
    statement = Template(statement).safe_substitute(substitutions)
    definitions = ",\n".join(
        f"{name} AS (\n{ctes[name]})"
        for name in _resolve_cte_dependencies(statement, ctes)
    )
    return (
        f"WITH {definitions}\nSELECT * FROM (\n{statement})"
        if definitions
        else statement
    )


def _resolve_cte_dependencies(statement: str, ctes: dict[str, str]) -> list[str]:
    """Return the statement's direct and transitive CTE dependencies in topological order."""
    dependencies: list[str] = []
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
        if name in ctes:
            dependencies += [*_resolve_cte_dependencies(ctes[name], ctes), name]
    return list(dict.fromkeys(dependencies))


def _read_statements(folder: Path) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(folder.glob("*.sql"))
    }
