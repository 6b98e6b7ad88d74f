"""Global ranks, running totals and quantiles that avoid a single-partition window.

The table is range-partitioned into slices. Each slice is processed independently, then offset by
the totals of the preceding slices. Only one row per slice is collected. Slices are checkpointed
because their boundaries come from sampling and must not change between the two passes.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.frames import literal_array
from vitrine.scratch import checkpoint

SLICE_COLUMN = "_slice"

# monotonically_increasing_id() stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def with_ordered_slice_id(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition evenly and add ``SLICE_COLUMN``, an id that is non-decreasing in ``order``."""
    return checkpoint(
        df.repartitionByRange(*order).withColumn(SLICE_COLUMN, F.spark_partition_id())
    )


def with_rank(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number the rows from 1 to N by ``order``, which should have no ties."""
    local_rank = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK) + 1
    sliced_df = checkpoint(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns({SLICE_COLUMN: F.spark_partition_id(), output_col: local_rank})
    )
    return sliced_df.withColumn(
        output_col, F.col(output_col) + _earlier_slices(sliced_df, F.lit(1))
    ).drop(SLICE_COLUMN)


def with_running_totals(
    df: DataFrame, order: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add an inclusive running total of each non-null amount, named after its keyword."""
    sliced_df = with_ordered_slice_id(df, order)
    running_window = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(amount).over(running_window) + _earlier_slices(sliced_df, amount)
        for name, amount in amounts.items()
    }
    return sliced_df.withColumns(totals).drop(SLICE_COLUMN)


def exact_quantiles(
    df: DataFrame, measures: Mapping[str, Column], parts: int
) -> dict[str, list]:
    """Return the cut points that split each non-null numeric measure into equal-sized ``parts``.

    All measures share one histogram sorted by measure and value, so each occupies N consecutive
    ranks, where N is the row count. Only the ``parts`` - 1 cut points per measure are collected.
    """
    row_count = df.count()
    values_df = df.select(
        F.posexplode(F.array(*measures.values())).alias("measure", "value")
    )
    histogram_df = values_df.groupBy("measure", "value").count()
    last_rank = F.col("reached") - F.col("measure").cast("bigint") * row_count
    first_rank = last_rank - F.col("count") + 1
    target_ranks = [(row_count * part + parts - 1) // parts for part in range(1, parts)]
    cut_points = (
        with_running_totals(histogram_df, ["measure", "value"], reached=F.col("count"))
        .withColumn("place", F.explode(F.lit(target_ranks)))
        .where(F.col("place").between(first_rank, last_rank))
        .collect()
    )
    return {
        name: sorted(row.value for row in cut_points if row.measure == index)
        for index, name in enumerate(measures)
    }


def _earlier_slices(sliced_df: DataFrame, amount: Column) -> Column:
    """Return the sum of ``amount`` over all slices preceding the current row's slice."""
    totals_df = sliced_df.groupBy(SLICE_COLUMN).agg(F.sum(amount).alias("total"))
    totals = dict(totals_df.collect())
    preceding_totals = (
        totals.get(slice_id, 0) for slice_id in range(max(totals, default=0))
    )
    offsets = literal_array(
        accumulate(preceding_totals, initial=0), dict(totals_df.dtypes)["total"]
    )
    return F.get(offsets, F.col(SLICE_COLUMN))
