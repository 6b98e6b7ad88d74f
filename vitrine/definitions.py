"""Reference SQL definitions for validating query results against a second engine.

Each package keeps them in its ``sql`` folder, in DuckDB's dialect and written for clarity, not for
scale. A definition references source tables and other definitions by name. The ``grown_`` prefix
selects the same result with each source's delta batch appended to that source.
"""

import re
from functools import cache
from pathlib import Path

from vitrine.sources.files import DELTA_SUFFIX, SOURCES

_GROWN_PREFIX = "grown_"
_TABLE_NAME = re.compile(r"(?<=\bFROM |\bJOIN )\w+")


def definition(name: str) -> str:
    """Build a SQL statement that computes the named result from the source tables alone."""
    ctes: dict[str, str] = {}
    _add_cte(name, ctes)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def is_defined(name: str) -> bool:
    """Return whether the named result has a SQL definition. Approximate and ML results do not."""
    return name in _find_sql_files()


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _add_cte(name: str, ctes: dict[str, str]) -> None:
    body = _load_sql_body(name)
    for table in _TABLE_NAME.findall(body):
        if table not in ctes and (is_defined(table) or table.startswith(_GROWN_PREFIX)):
            _add_cte(table, ctes)
    ctes[name] = body


def _load_sql_body(name: str) -> str:
    base_name = name.removeprefix(_GROWN_PREFIX)
    if base_name == name:
        return _find_sql_files()[name].read_text(encoding="utf-8")
    if base_name in SOURCES:
        return f"SELECT * FROM {base_name} UNION ALL SELECT * FROM {base_name}{DELTA_SUFFIX}\n"
    return _TABLE_NAME.sub(_grown_name, _load_sql_body(base_name))


def _grown_name(match: re.Match) -> str:
    table = match.group()
    return _GROWN_PREFIX + table if table in SOURCES or is_defined(table) else table
