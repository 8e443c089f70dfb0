"""DuckDB SQL equivalents of the exact (non-approximate) queries, written against the input tables.

Each file contains one SELECT. A first-line directive such as ``-- uses: clean_ledger`` declares the other files it
reads as tables. A name in double braces expands to that file's complete statement, so it can run on other input.
"""

import re
from importlib import resources

_USES_DIRECTIVE = "-- uses:"


def load_statement(name: str) -> str:
    """Load the named SQL file as a complete statement, including its dependencies."""
    return with_dependencies(_read_sql_file(name))


def with_dependencies(query: str) -> str:
    """Prepend a SELECT's transitive dependencies as common table expressions (CTEs)."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        first_line = sql.lstrip().partition("\n")[0]
        if first_line.startswith(_USES_DIRECTIVE):
            for name in (
                first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
            ):
                collect_dependencies(_read_sql_file(name))
                ctes.setdefault(name, _read_sql_file(name))

    collect_dependencies(query)
    ctes["result"] = query
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
        + "\nSELECT * FROM result"
    )


def _read_sql_file(name: str) -> str:
    sql = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)}}", lambda match: load_statement(match[1]), sql)
