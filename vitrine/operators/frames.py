"""Helpers for creating, combining and repartitioning DataFrames."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

_MIN_ROWS_PER_TASK = 50_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def spread(
    df: DataFrame, columns: str | Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Repartition by ``columns`` with an explicit partition count that AQE will not coalesce.

    AQE sizes tasks by their input, so it would give a small input to one task even before a step
    that multiplies the rows. All shuffle partitions are used unless ``row_count`` needs fewer.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if row_count is not None:
        num_partitions = min(num_partitions, row_count // _MIN_ROWS_PER_TASK + 1)
    return df.repartition(
        num_partitions, *([columns] if isinstance(columns, str) else columns)
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from rows embedded as a literal in the query plan.

    Unlike ``createDataFrame`` on a list, this starts no Python worker and has a known size.
    """
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    rows_array = F.from_json(F.lit(rows_json), ArrayType(row_type))
    return spark.range(1, numPartitions=1).select(F.inline(rows_array))


def literal_array(numbers: Iterable[object], element_type: str) -> Column:
    """Build a numeric array literal, passing all elements to the JVM in a single call."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast(
        f"array<{element_type}>"
    )
