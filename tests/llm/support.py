"""Test helpers and small synthetic corpora."""

import random
import re
import zlib
from importlib.resources import files

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, collect_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "rank",
        "count",
        "document",
        "lines",
        "copy",
        "number",
        "sender",
        "first",
    ),
    *(
        "score",
        "n_tokens",
        "n_lines",
        "copies",
        "kept",
        "fingerprint",
        "length",
        "others",
        "a.b",
    ),
)

_SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ta", "ré", "vo", "pi", "du", "ße", "xa")


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic words with a skewed frequency distribution, twelve per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "ÉCOLE école\N{NO-BREAK SPACE}x \x00 \x1c \N{GRINNING FACE}\x85y\r\n\n#|<>&",
    "again " * 40,
    "x" * 3000,
    generate_text(1, 30_000),
]

# Every edge-case text, plus null IDs and sources, a duplicate row and an ID with two texts.
EDGE_CASE_DOCUMENTS = [
    *((i - 2, text, "ab"[i % 2]) for i, text in enumerate(EDGE_CASE_TEXTS)),
    (None, generate_text(2, 40), None),
    (None, None, None),
    *[(2**62, generate_text(3, 40), "a")] * 2,
    (50, generate_text(4, 40), "b"),
    (50, generate_text(5, 40), None),
]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace (reference implementation)."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Create an Arrow table from rows and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with at most three partitions. Missing trailing columns are null."""
    return spark.createDataFrame(make_arrow_table(rows, schema)).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def assert_matches_sql(
    result_df: DataFrame, query_name: str, **tables: pa.Table
) -> None:
    """Assert that the result's columns, types and rows match the reference SQL run in DuckDB."""
    connection = duckdb.connect()
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), [str], int
    )
    for table_name, table in tables.items():
        connection.register(table_name, table)
    expected = connection.sql(
        (files("vitrine.llm") / "sql" / f"{query_name}.sql").read_text()
    )
    duckdb_to_spark = {"varchar": "string", "integer": "int"}
    expected_types = [
        duckdb_to_spark.get(dtype, dtype)
        for dtype in (str(dtype).lower() for dtype in expected.types)
    ]
    assert result_df.dtypes[: len(expected_types)] == list(
        zip(expected.columns, expected_types, strict=True)
    )
    assert_same_rows(collect_rows(result_df, *expected.columns), expected.fetchall())
