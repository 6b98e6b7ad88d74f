"""The four data quality checks. Each returns its violations, so an empty result is a pass.

Nulls fail only the not-null check.
"""

import operator
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.joins import measured_lookup_join


def null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in ``columns``, with ``column_name`` prepended.

    The filter is pushed down to Parquet, skipping row groups whose statistics show no nulls.
    """
    is_null = {column: F.col(column).isNull() for column in columns}
    null_columns = F.array(
        *(F.when(condition, column) for column, condition in is_null.items())
    )
    return (
        df.where(reduce(operator.or_, is_null.values()))
        .select(F.explode(null_columns).alias("column_name"), "*")
        .dropna(subset="column_name")
    )


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicate values in ``column`` with their row counts."""
    return _value_counts(df.dropna(subset=column), column).where(F.col("n_records") > 1)


def unaccepted_values(
    df: DataFrame, column: str, accepted: Collection[str]
) -> DataFrame:
    """Return the values that are not in ``accepted`` with their row counts."""
    return _value_counts(df.where(~F.col(column).isin(*accepted)), column)


def orphan_rows(
    df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return the rows whose foreign key ``column`` has no match in ``parent_df``."""
    keys_df = parent_df.select(F.col(parent_column).alias(column)).distinct()
    return measured_lookup_join(
        df.where(F.col(column).isNotNull()), keys_df, column, "left_anti"
    )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.count("*").alias("n_records"))
