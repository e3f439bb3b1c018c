"""Reference SQL definitions for validating job results with DuckDB.

Each package keeps its definitions in `sql/<name>.sql`. A definition is one SELECT over the input tables. It may
start with a line such as `-- uses: current_events, spells` to include other definitions as CTEs.
"""

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a SQL definition exists for `name`."""
    return name in _find_sql_files()


def _load_with_dependencies(name: str) -> dict[str, str]:
    """Load the SQL for a definition and its transitive dependencies, in topological order."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    first_line = sql.partition("\n")[0]
    definitions: dict[str, str] = {}
    if first_line.startswith(_USES_PREFIX):
        for dependency in first_line.removeprefix(_USES_PREFIX).split(","):
            definitions |= _load_with_dependencies(dependency.strip())
    return definitions | {name: sql}


def build_statement(name: str) -> str:
    """Build a single SQL statement over the input tables, including the definition's dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
