"""Read-only SQL over the gold tables, for analysts and assistants."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from vitrine.errors import StatementError, reported_as
from vitrine.models.catalog import GOLD, Tables

_QUERY_START = re.compile(
    r"(?:[\s(]|--[^\n]*+|/\*.*?\*/)*+(?:select|with)\b", re.I | re.S
)


def run_adhoc_query(
    tables: Tables, statement: str, params: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a ``SELECT`` or ``WITH`` query that refers to the nine gold tables by unqualified name.

    Statements that modify tables or settings are rejected. This is not a sandbox: a query can read
    any data and call any function available to the session.

    Args:
        params: Values for the ``:name`` parameter markers. They are bound, never interpolated.

    Raises:
        StatementError: The statement is invalid or is not a read-only query.
    """
    if not _QUERY_START.match(statement):
        raise StatementError("only SELECT and WITH queries are allowed")
    params = dict(params or {})
    # Loading an unmaterialized model may trigger Spark jobs, so load only the referenced ones.
    tokens = set(
        re.findall(r"\w+", " ".join([statement, *map(str, params.values())]).lower())
    )
    referenced_tables = {
        name: tables[name].select("*") for name in GOLD if name in tokens
    }
    # CTEs scope the table names to this statement, which isolates concurrent callers.
    ctes = ", ".join(
        f"{name} AS (SELECT * FROM {{{name}}})" for name in referenced_tables
    )
    # Only queries can be parenthesized, so Spark's parser rejects `WITH ... INSERT`.
    wrapped_sql = f"(\n{statement.strip().rstrip(';')}\n)"
    if referenced_tables:
        wrapped_sql = f"WITH {ctes} " + wrapped_sql.replace("{", "{{").replace(
            "}", "}}"
        )
    with reported_as(StatementError, "not a valid read-only query"):
        return tables.spark.sql(wrapped_sql, args=params, **referenced_tables)
