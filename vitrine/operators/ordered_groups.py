"""Window functions over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vitrine.operators.ranking import SLICE_COLUMN, with_ordered_slice_id

_CARRIED = "_carried"

_SortDirection = Callable[[str], Column]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by a non-null ``key`` and ordered within each group.

    Rows are range-partitioned by key and order into balanced slices, so a large group spans many.
    Windows run within a slice, and values from neighbouring slices are joined in from a carry-over
    table with at most two rows per slice.

    Attributes:
        split_keys: Keys that span multiple slices. There are always fewer of these than slices.
    """

    sliced: DataFrame
    key: str
    order: tuple[str, ...]
    split_keys: list

    @classmethod
    def of(cls, df: DataFrame, key: str, *order: str) -> OrderedGroups:
        """Range-partition ``df`` into slices by ``key``, then by ascending ``order`` columns."""
        sliced_df = with_ordered_slice_id(df, [key, *order])
        bounds_df = sliced_df.groupBy(SLICE_COLUMN).agg(
            F.min(key).alias("low"), F.max(key).alias("high")
        )
        adjacent_slices = pairwise(sorted(bounds_df.collect()))
        return cls(
            sliced_df,
            key,
            order,
            sorted({a.high for a, b in adjacent_slices if a.high == b.low}),
        )

    def rows(self) -> DataFrame:
        """Return the DataFrame with all added columns and without the slice id."""
        return self.sliced.drop(SLICE_COLUMN)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by ``condition``, preserving the grouping."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_previous(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the previous non-null ``value`` in the group (``lag``, ignoring nulls)."""
        return self._with_nearest(output_col, value, F.asc, F.max_by)

    def with_next(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the next non-null ``value`` in the group (``lead``, ignoring nulls)."""
        return self._with_nearest(output_col, value, F.desc, F.min_by)

    def with_number(self, output_col: str) -> OrderedGroups:
        """Add a 1-based row number within each group."""
        local_number = F.row_number().over(
            Window.partitionBy(self.key, SLICE_COLUMN).orderBy(*self.order)
        )
        df = self._carry(
            F.count("*"), F.sum(_CARRIED).over(self._earlier_slices(F.asc))
        )
        row_number = local_number + F.coalesce(_CARRIED, F.lit(0)).cast("bigint")
        return replace(
            self, sliced=df.withColumn(output_col, row_number).drop(_CARRIED)
        )

    def _with_nearest(
        self,
        output_col: str,
        value: Column,
        direction: _SortDirection,
        agg_fn: Callable[..., Column],
    ) -> OrderedGroups:
        preceding_window = (
            Window.partitionBy(self.key, SLICE_COLUMN)
            .orderBy(*map(direction, self.order))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        df = self._carry(
            agg_fn(value, F.when(value.isNotNull(), F.struct(*self.order))),
            F.last(_CARRIED, ignorenulls=True).over(self._earlier_slices(direction)),
        )
        nearest = F.coalesce(
            F.last(value, ignorenulls=True).over(preceding_window), _CARRIED
        )
        return replace(self, sliced=df.withColumn(output_col, nearest).drop(_CARRIED))

    def _earlier_slices(self, direction: _SortDirection) -> WindowSpec:
        window = Window.partitionBy(self.key).orderBy(direction(SLICE_COLUMN))
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def _carry(self, slice_agg: Column, cross_slice_agg: Column) -> DataFrame:
        if not self.split_keys:
            return self.sliced.withColumn(_CARRIED, F.lit(None))
        carry_over_df = (
            self.sliced.where(F.col(self.key).isin(self.split_keys))
            .groupBy(self.key, SLICE_COLUMN)
            .agg(slice_agg.alias(_CARRIED))
            .withColumn(_CARRIED, cross_slice_agg)
        )
        return self.sliced.join(
            F.broadcast(carry_over_df), [self.key, SLICE_COLUMN], "left"
        )
