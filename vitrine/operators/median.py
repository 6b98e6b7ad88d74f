"""Exact medians from histograms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_median(
    histogram_df: DataFrame, key: str, value_col: str, count_col: str
) -> DataFrame:
    """Add a per-key ``median`` column to a histogram of decimal values.

    For an even count, the median is the mean of the two middle values. Because the input is
    pre-aggregated, each key's window holds one row per distinct value rather than every source row.
    """
    key_window = Window.partitionBy(key)
    running_window = key_window.orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, 0
    )
    midpoint_offset = F.col("_past_half")
    lower = F.min(F.when(midpoint_offset >= 0, F.col(value_col))).over(key_window)
    upper = F.min(F.when(midpoint_offset > 0, F.col(value_col))).over(key_window)
    return (
        histogram_df.withColumn(
            "_past_half",
            2 * F.sum(count_col).over(running_window)
            - F.sum(count_col).over(key_window),
        )
        .withColumn("median", (lower + upper) / 2)
        .drop("_past_half")
    )
