"""Pushdown predicates that let Parquet scans skip data that cannot match a small set of rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_RANGES = 100
_MAX_PREFIX_LENGTH = 24


def distinct_days(dates_df: DataFrame) -> list[str]:
    """Collect the distinct dates of a single-column DataFrame. Date cardinality keeps this small."""
    days_df = dates_df.toDF("day").distinct().select(F.col("day").cast("string"))
    return [day for (day,) in days_df.collect()]


def is_in_dates(column: str, days: list[str]) -> Column:
    """Build a predicate that checks whether the date in ``column`` is one of ``days``."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return F.expr(f"{column} IN ({date_literals})") if days else F.lit(False)


def on_same_days(rows: DataFrame, column: str) -> Column:
    """Build a predicate matching the dates found in ``column`` of ``rows``."""
    return is_in_dates(column, distinct_days(rows.select(column)))


def in_same_ranges(rows: DataFrame, column: str) -> Column:
    """Build a predicate matching every string in ``column`` of ``rows``, with few false positives.

    Values are grouped by the longest prefix that yields at most about ``_MAX_RANGES`` groups, each
    giving one min/max range. An outlier such as an old id therefore adds its own narrow range
    instead of widening a shared one.
    """
    prefixes = [
        f"substr({column}, 1, {length})" for length in range(_MAX_PREFIX_LENGTH + 1)
    ]
    prefix_counts = (
        rows.selectExpr(f"posexplode(array({', '.join(prefixes)})) AS (length, prefix)")
        .groupBy("length")
        .agg(F.approx_count_distinct("prefix", 0.1))
        .collect()
    )
    length = max(
        (length for length, count in prefix_counts if count <= _MAX_RANGES), default=0
    )
    ranges = (
        rows.groupBy(F.expr(prefixes[length]))
        .agg(F.min(column), F.max(column))
        .collect()
    )
    return _any_of([F.col(column).between(low, high) for _, low, high in ranges])


def _any_of(conditions: list[Column]) -> Column:
    """Combine ``conditions`` with OR, using a balanced tree to keep the expression shallow."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])
