"""Reference implementations of the queries in plain DuckDB SQL.

The statements expect each table to be registered as a view of the same name, and the time zone to
be UTC. A leading ``-- uses: a, b`` comment declares dependencies on the common table expressions
(CTEs) in ``sql/shared``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def exists(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load(name: str) -> str:
    """Return the SQL statement for a query, including the shared CTEs it depends on."""
    statement = (_SQL_DIR / f"{name}.sql").read_text()
    ctes = _resolve_shared_tables(statement)
    if not ctes:
        return statement
    definitions = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})"


def _resolve_shared_tables(statement: str) -> dict[str, str]:
    """Recursively resolve the shared CTEs that a statement uses, in dependency order."""
    header = re.match(r"-- uses: (.+)", statement)
    ctes = {}
    for name in header.group(1).split(", ") if header else ():
        body = (_SQL_DIR / "shared" / f"{name}.sql").read_text()
        ctes |= {**_resolve_shared_tables(body), name: body}
    return ctes
