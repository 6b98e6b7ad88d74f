"""Exact item co-occurrence that scales even if one basket contains a third of all lines.

Enumerating a basket's pairs is quadratic in its size, so it is done only for small baskets. Large
baskets are rare. Items that appear in exactly the same large baskets form an equivalence *class*,
and two items share as many large baskets as their classes do. Large baskets therefore generate
class pairs instead of item pairs, and the sixteen largest, which may contain every class, are only
counted. Class pairs are expanded to item pairs only once they are known to belong in the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.money import zero_if_null
from vitrine.operators.frames import literal_array, spread, union_all
from vitrine.operators.giant_baskets import MAX_GIANT_BASKETS, GiantBaskets
from vitrine.operators.joins import KeySet, lookup_join, sized_lookup_join
from vitrine.scratch import checkpoint

# Total weight that a line distributes across the other lines in its basket. Integer weights keep
# sums order-independent, and this value is divisible by every integer from 1 to 16.
WEIGHT_SCALE = 720_720

# Baskets with up to this many lines are always small, regardless of the size distribution.
MIN_SMALL_BASKET_LIMIT = 64


@dataclass(frozen=True)
class Baskets:
    """Item baskets, split by size for co-occurrence queries.

    Attributes:
        small_limit: The maximum number of lines in a small basket.
        small: One row per small basket, with its ``size`` in lines and its sorted ``items``.
        large: One row per large basket, with its id (``number``) and ``size``, or ``None`` if
            there are no large baskets.
        members: One row per ``item`` in any large basket, with the ids of those baskets in
            ``large``, or ``None`` if there are no large baskets.
        large_count: The number of large baskets.
    """

    small_limit: int
    small: DataFrame
    large: DataFrame | None = None
    members: DataFrame | None = None
    large_count: int = 0

    @classmethod
    def of(
        cls,
        lines: DataFrame,
        basket_keys: Sequence[str],
        item_column: str,
        min_small_limit: int = MIN_SMALL_BASKET_LIMIT,
    ) -> Baskets:
        """Group lines by ``basket_keys`` and collect the distinct values of ``item_column``.

        ``lines`` is scanned up to three times, so it should be cheap to compute.
        """
        lines = lines.select(*basket_keys, F.col(item_column).alias("item"))
        sizes = lines.groupBy(*basket_keys).agg(F.count("*").alias("size"))
        oversized = sizes.where(F.col("size") > min_small_limit)
        oversized = checkpoint(
            oversized.withColumn("number", F.monotonically_increasing_id())
        )
        # Safe to collect: n lines produce at most sqrt(2n) distinct basket sizes.
        histogram = dict(oversized.groupBy("size").count().collect())
        limit = _choose_small_basket_limit(histogram, min_small_limit)
        large_baskets = oversized.where(F.col("size") > limit)
        large_keys = KeySet(
            large_baskets.select(*basket_keys),
            sum(histogram[n] for n in histogram if n > limit),
        )
        small_baskets = _collect_basket_items(large_keys.outside(lines), basket_keys)
        if not large_keys.size:
            return cls(limit, small_baskets)
        members = checkpoint(
            sized_lookup_join(
                lines, large_baskets, large_keys.size, basket_keys, "inner"
            )
            .groupBy("item")
            .agg(F.sort_array(F.collect_set("number")).alias("large"))
        )
        return cls(
            limit,
            small_baskets,
            large_baskets.select("number", "size"),
            members,
            large_keys.size,
        )

    @cached_property
    def count(self) -> int:
        """The number of baskets."""
        return self.small.count() + self.large_count

    def item_counts(self) -> DataFrame:
        """Return each ``item`` with the number of ``baskets`` that contain it."""
        counts = self.small.select(
            F.explode("items").alias("item"), F.lit(1).alias("baskets")
        )
        if self.members is not None:
            counts = counts.union(self.members.select("item", F.size("large")))
        return counts.groupBy("item").agg(F.sum("baskets").alias("baskets"))

    def small_pairs(self) -> DataFrame:
        """Return small-basket pairs ``a`` < ``b`` with count ``shared`` and weight ``points``."""
        items = F.col("items")
        later_items = F.slice(items, F.col("position") + 2, F.size(items))
        exploded = self.small.select("*", F.posexplode(items).alias("position", "a"))
        return _aggregate_cooccurrences(
            exploded.select("a", F.explode(later_items).alias("b"), "size")
        )

    def repeated_pairs(self) -> DataFrame:
        """Return pairs ``a`` < ``b`` with two or more ``shared`` baskets of any size."""
        # The largest basket can be skipped: a pair in two baskets must also occur in another one.
        return self._repeated_pairs(
            self.members, F.col("a") < F.col("b"), self._giants.numbers[:1]
        )

    def connecting_pairs(self, thresholds: DataFrame) -> DataFrame:
        """Return a sparse subset of the edges ``a``, ``b`` that preserves connected components.

        Within large baskets, an item is paired only with the lowest-threshold item of each class,
        which does not change connectivity.

        Args:
            thresholds: For each ``item``, the number of shared baskets ``needed`` for an edge,
                at least 2. A pair forms an edge if it meets the thresholds of both items.
        """
        if self.members is None:
            pairs = self.repeated_pairs()
            giant_basket_edges = []
        else:
            members = checkpoint(self.members.join(thresholds, "item"))
            min_threshold_item = F.min_by("item", F.struct("needed", "item")).alias(
                "item"
            )
            representatives = members.groupBy("large").agg(min_threshold_item)
            not_self_pair = F.col("a") != F.col("b")
            pairs = self._repeated_pairs(
                representatives, not_self_pair, self._giants.numbers
            )
            giant_basket_edges = [self._giants.links(members)]
        for side in "ab":
            meets_threshold = F.col("shared") >= F.col("needed")
            pairs = lookup_join(
                pairs,
                thresholds.toDF(side, "needed"),
                side,
                "left_semi",
                meets_threshold,
            )
        return union_all([pairs.select("a", "b"), *giant_basket_edges])

    def companions(self, max_companions: int) -> DataFrame:
        """Pair each ``item`` with every ``companion`` with >= 1/``max_companions`` of its weight.

        An item distributes ``WEIGHT_SCALE`` within each of its baskets, so a bulk order adds little
        to any one pair, and no item can exceed ``max_companions`` companions. A pair must also
        co-occur at least twice. Large baskets add weight, but too little to qualify a pair alone.
        """
        if max_companions >= self.small_limit:
            raise ValueError(
                f"one_in must be below the size of large baskets, {self.small_limit}"
            )
        pairs = self.small_pairs()
        if self.members is not None:
            basket_id = F.explode(F.array_intersect("large_a", "large_b")).alias(
                "number"
            )
            cooccurrences = self._with_classes(pairs).select("a", "b", basket_id)
            large_pairs = _aggregate_cooccurrences(
                sized_lookup_join(
                    cooccurrences, self.large, self.large_count, "number", "inner"
                )
            )
            totals = pairs.union(large_pairs).groupBy("a", "b").sum("shared", "points")
            pairs = totals.toDF(*pairs.columns)
        directed_pairs = pairs.where(F.col("shared") >= 2).selectExpr(
            "stack(2, a, b, b, a) AS (item, companion)", "points"
        )
        meets_threshold = (
            F.col("points") / WEIGHT_SCALE >= F.col("baskets") / max_companions
        )
        qualifying_pairs = lookup_join(
            directed_pairs, self.item_counts(), "item", "inner", meets_threshold
        )
        return qualifying_pairs.select("item", "companion")

    def neighbour_counts(self, small_pairs: DataFrame) -> DataFrame:
        """Count the distinct co-occurring items (``neighbours``) of each ``item`` that has any.

        Args:
            small_pairs: The result of ``small_pairs``, which callers have usually already computed.
        """
        endpoint_columns = (
            F.explode(F.array("a", "b")).alias("item"),
            F.lit(1).alias("neighbours"),
        )
        if self.members is None:
            counts = small_pairs.select(*endpoint_columns)
        else:
            small_only_pairs = self._with_classes(small_pairs).where(
                _count_shared_large_baskets() == 0
            )
            counts = small_only_pairs.select(*endpoint_columns).union(
                self._neighbours_in_large()
            )
        return counts.groupBy("item").agg(F.sum("neighbours").alias("neighbours"))

    def _repeated_pairs(
        self,
        candidates: DataFrame | None,
        pair_filter: Column,
        excluded_baskets: Sequence[int],
    ) -> DataFrame:
        """Return repeated pairs found in a small basket or a large one not in ``excluded_baskets``.

        Large-basket pairs combine a member with one of ``candidates`` and satisfy ``pair_filter``.
        """
        pairs = self.small_pairs().drop("points")
        is_repeated = F.col("shared") >= 2
        if candidates is None:
            return pairs.where(is_repeated)
        recurring_items = self.members.where(F.size("large") >= 2)
        class_pairs = _cooccurring_class_pairs(recurring_items, excluded_baskets)
        repeated_class_pairs = class_pairs.withColumn(
            "shared", _count_shared_large_baskets()
        ).where(is_repeated)
        left = spread(
            lookup_join(
                _select_pair_side(recurring_items, "a"),
                repeated_class_pairs,
                "large_a",
                "inner",
            ),
            "a",
        )
        membership_count = self.members.select(F.explode("large")).count()
        right = _select_pair_side(candidates, "b")
        large_pairs = sized_lookup_join(
            left, right, membership_count, "large_b", "inner"
        ).where(pair_filter)
        small_pair_totals = self._with_classes(pairs).withColumn(
            "shared", F.col("shared") + _count_shared_large_baskets()
        )
        return (
            union_all(
                df.select("a", "b", "shared") for df in (small_pair_totals, large_pairs)
            )
            .where(is_repeated)
            .groupBy("a", "b")
            .agg(F.max("shared").alias("shared"))
        )

    def _neighbours_in_large(self) -> DataFrame:
        """Count the large-basket ``neighbours`` of each ``item`` that has any."""
        giant_baskets = self._giants
        non_giant_counts = (
            _cooccurring_class_pairs(self.members, giant_baskets.numbers)
            .where(
                giant_baskets.mask("large_a").bitwiseAND(giant_baskets.mask("large_b"))
                == 0
            )
            .groupBy(F.col("large_a").alias("large"))
            .agg(F.sum("items_b").alias("others"))
        )
        count_including_self = giant_baskets.crowd(self.members) + zero_if_null(
            "others"
        )
        return (
            lookup_join(self.members, non_giant_counts, "large")
            .select("item", (count_including_self - 1).alias("neighbours"))
            .where(F.col("neighbours") > 0)
        )

    @cached_property
    def _giants(self) -> GiantBaskets:
        """The largest baskets, in descending order of size."""
        if self.large is None:
            return GiantBaskets([])
        return GiantBaskets(
            [
                row.number
                for row in self.large.orderBy(F.desc("size")).take(MAX_GIANT_BASKETS)
            ]
        )

    def _with_classes(self, pairs: DataFrame) -> DataFrame:
        return lookup_join(
            lookup_join(pairs, _select_pair_side(self.members, "a"), "a"),
            _select_pair_side(self.members, "b"),
            "b",
        )


def _choose_small_basket_limit(
    histogram: Mapping[int, int], min_small_limit: int
) -> int:
    """Choose a size limit so that the number of large baskets is at most the size of each one.

    Neither the items per small basket nor the large baskets per item can then exceed the square
    root of the line count, which bounds every array built in this module.
    """
    cumulative_count = 0
    for size in sorted(histogram, reverse=True):
        cumulative_count += histogram[size]
        if cumulative_count > size:
            return max(size, min_small_limit)
    return min_small_limit


def _collect_basket_items(
    small_lines: DataFrame, basket_keys: Sequence[str]
) -> DataFrame:
    # A window sorts once, whereas a groupBy aggregation would sort and serialize twice.
    ordered_window = Window.partitionBy(*basket_keys).orderBy("item")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    collected = small_lines.select(
        F.count("*").over(unbounded_window).alias("size"),
        F.collect_set("item").over(unbounded_window).alias("items"),
        F.row_number().over(ordered_window).alias("line"),
    )
    return checkpoint(
        collected.where("line = 1").selectExpr("size", "sort_array(items) AS items")
    )


def _cooccurring_class_pairs(
    members: DataFrame, excluded_baskets: Sequence[int]
) -> DataFrame:
    """Return ordered class pairs that co-occur outside ``excluded_baskets``, with ``items_b``."""
    basket_id = F.explode(
        F.array_except("large", literal_array(excluded_baskets, "bigint"))
    )
    classes = members.groupBy("large").count().withColumn("number", basket_id)
    left, right = (
        classes.toDF(f"large_{side}", f"items_{side}", "number") for side in "ab"
    )
    pairs = lookup_join(left, right, "number", "inner")
    return pairs.select("large_a", "large_b", "items_b").distinct()


def _aggregate_cooccurrences(cooccurrences: DataFrame) -> DataFrame:
    """Count co-occurrences of ``a`` and ``b`` and sum their weights, based on basket ``size``."""
    total_weight = F.sum(F.expr(f"greatest({WEIGHT_SCALE} DIV (size - 1), 1)"))
    return cooccurrences.groupBy("a", "b").agg(
        F.count("*").alias("shared"), total_weight.alias("points")
    )


def _select_pair_side(members: DataFrame, side: str) -> DataFrame:
    return members.select("item", "large").toDF(side, f"large_{side}")


def _count_shared_large_baskets() -> Column:
    return zero_if_null(F.array_size(F.array_intersect("large_a", "large_b")))
