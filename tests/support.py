"""Shared test helpers for sample tables, DuckDB reference queries and result comparisons."""

import io
import math
import os
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitrine.definitions import definition
from vitrine.sources.files import DELTA_SUFFIX, SOURCE_SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}

SCHEMAS = {
    **SOURCE_SCHEMAS,
    **{name + DELTA_SUFFIX: schema for name, schema in SOURCE_SCHEMAS.items()},
    "custos_produtos": "id_produto bigint, custo_unitario decimal(10,3), data_custo timestamp_ntz",
    "vendas_texto": (
        "id_venda string, data_venda string, id_cliente string, id_produto string, "
        "canal_venda string, quantidade string, preco_unitario string"
    ),
    "vendas_float": (
        "id_venda double, data_venda timestamp_ntz, id_cliente double, id_produto double, "
        "canal_venda string, quantidade double, preco_unitario double"
    ),
}


def sample_folder(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write source rows to a single Parquet file. Timestamps and prices may be strings."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    columns = [
        pa.array([row[index] for row in rows]).cast(field.type)
        for index, field in enumerate(schema)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns, schema=schema), path)


def write_sources(folder: Path, **tables: list[tuple]) -> str:
    """Write all source tables to ``folder``, leaving unspecified tables empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def run_sql(folder: str, statement: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL statement in DuckDB with the Parquet files in ``folder`` registered as views."""
    connection = duckdb.connect()
    for table in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table.stem} AS FROM '{table}'")
    return connection.sql(statement)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only ``columns``."""
    return _sort_rows(map(tuple, df.select(*columns or "*").collect()))


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan (the final AQE plan if ``df`` has been collected)."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_shuffle_sizes(df: DataFrame) -> list[tuple[int, int]]:
    """Execute ``df`` and return the column count and row count of each shuffle."""

    def find_shuffles(node) -> list[tuple[int, int]]:
        if node.nodeName().endswith("QueryStage"):
            return find_shuffles(node.plan())
        children = node.children()
        sizes = [
            size
            for i in range(children.size())
            for size in find_shuffles(children.apply(i))
        ]
        if node.nodeName() == "Exchange":
            row_count = node.metrics().apply("shuffleRecordsWritten").value()
            sizes.append((node.output().size(), row_count))
        return sizes

    df.collect()
    return find_shuffles(df._jdf.queryExecution().executedPlan().executedPlan())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows are equal, ignoring order and floating-point rounding error."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        _sort_rows(actual), _sort_rows(expected), strict=True
    ):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_definition(result: DataFrame, name: str, folder: str) -> None:
    """Assert that ``result`` matches the schema and rows of the named SQL definition."""
    expected = run_sql(folder, definition(name))
    types = [
        _SPARK_TYPES.get(dtype, dtype)
        for dtype in (str(t).lower() for t in expected.types)
    ]
    expected_dtypes = list(zip(expected.columns, types, strict=True))
    assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
    assert_same_rows(collect_rows(result), expected.fetchall())


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        rounded = (
            round(value, 6) if isinstance(value, float) else value for value in row
        )
        return [(value is None, value) for value in rounded]

    return sorted(rows, key=sort_key)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
