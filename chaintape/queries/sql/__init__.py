"""Reference DuckDB SQL for the queries, written against views named after the input tables.

Each ``.sql`` file is named after its query. An optional ``-- with: a, b`` directive on the first
line includes definitions from ``shared/`` as CTEs.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_WITH_DIRECTIVE = "-- with:"


def load_statements() -> dict[str, str]:
    """Return a mapping from query name to self-contained SQL statement."""
    return {
        path.stem: _build_statement(path) for path in sorted(_SQL_DIR.glob("*.sql"))
    }


def _build_statement(path: Path) -> str:
    text = path.read_text(encoding="utf-8")
    first_line, _, body = text.partition("\n")
    if not first_line.startswith(_WITH_DIRECTIVE):
        return text
    cte_names = first_line.removeprefix(_WITH_DIRECTIVE).replace(",", " ").split()
    ctes = {
        name: _build_statement(_SQL_DIR / "shared" / f"{name}.sql")
        for name in cte_names
    }
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{body})\n"
