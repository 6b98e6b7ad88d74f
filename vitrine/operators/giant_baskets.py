"""Bitmask-based co-occurrence for the largest baskets, which avoids generating their item pairs.

An item's mask encodes which giant baskets contain it. There are at most 65,536 masks, so overlaps
between masks are precomputed in one lookup table of that size, regardless of the number of items.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.frames import literal_array
from vitrine.operators.joins import sized_lookup_join
from vitrine.scratch import checkpoint

MAX_GIANT_BASKETS = 16


@dataclass(frozen=True)
class GiantBaskets:
    """Up to ``MAX_GIANT_BASKETS`` large baskets, identified by their ``numbers``."""

    numbers: Sequence[int]

    def mask(self, baskets_col: str) -> Column:
        """Encode an array of basket numbers as a bitmask with one bit per giant basket."""
        bit_exprs = (
            f"if(array_contains({baskets_col}, {number}L), {1 << bit}, 0)"
            for bit, number in enumerate(self.numbers)
        )
        return F.expr(" + ".join(bit_exprs))

    def crowd(self, members_df: DataFrame) -> Column:
        """Count the items that share a giant basket with each item, including the item itself."""
        counts = np.zeros(1 << len(self.numbers), np.int64)
        for mask, item_count in (
            members_df.groupBy(self.mask("large")).count().collect()
        ):
            counts[mask] = item_count
        for bit in range(len(self.numbers)):
            halves = counts.reshape(-1, 2, 1 << bit)
            halves[:, 1] += halves[:, 0]
        # Subtract the disjoint items: those whose mask is a subset of this mask's complement.
        return F.get(
            literal_array(counts[-1] - counts[::-1], "bigint"), self.mask("large")
        )

    def links(self, members_df: DataFrame) -> DataFrame:
        """Return sparse edges (``a``, ``b``) connecting items that share enough giant baskets.

        The overlap must meet both items' thresholds. Items with the same mask and threshold are
        linked to one representative. For each subset of exactly ``needed`` of its baskets, a
        representative is linked to the lowest-threshold item found in all of them. Two qualifying
        items therefore both reach lower-threshold items whose overlap still qualifies.

        Args:
            members_df: Each ``item``, its ``large`` baskets and its overlap threshold ``needed``.
        """
        max_groups = MAX_GIANT_BASKETS << MAX_GIANT_BASKETS
        eligible_df = members_df.withColumn("mask", self.mask("large")).where(
            "bit_count(mask) >= needed"
        )
        representatives_df = checkpoint(
            eligible_df.groupBy("mask", "needed").agg(F.min("item").alias("delegate"))
        )
        intra_group_df = sized_lookup_join(
            eligible_df, representatives_df, max_groups, ["mask", "needed"]
        )

        group_key = F.shiftleft("needed", MAX_GIANT_BASKETS) + F.col("mask")
        min_group_keys = np.full(1 << len(self.numbers), 2 * max_groups)
        for mask, min_key in (
            representatives_df.groupBy("mask").agg(F.min(group_key)).collect()
        ):
            min_group_keys[mask] = min_key
        for bit in range(len(self.numbers)):
            halves = min_group_keys.reshape(-1, 2, 1 << bit)
            np.minimum(halves[:, 0], halves[:, 1], out=halves[:, 0])
        lookup = literal_array(min_group_keys, "bigint")
        target_keys = F.array_distinct(
            F.transform(_enumerate_submasks(), lambda s: F.get(lookup, s))
        )
        inter_group_df = sized_lookup_join(
            representatives_df.select("delegate", F.explode(target_keys).alias("kind")),
            representatives_df.select(
                group_key.cast("bigint").alias("kind"), F.col("delegate").alias("item")
            ),
            max_groups,
            "kind",
        )
        edge_cols = ["item AS a", "delegate AS b"]
        return (
            intra_group_df.selectExpr(*edge_cols)
            .union(inter_group_df.selectExpr(*edge_cols))
            .where("a <> b")
        )


def _enumerate_submasks() -> Column:
    """Return all submasks of ``mask`` with exactly ``needed`` bits set."""
    return F.expr(f"""filter(
            aggregate(
                filter(transform(sequence(0, {MAX_GIANT_BASKETS - 1}), n -> 1 << n), bit -> mask & bit > 0),
                array(0),
                (found, bit) -> found
                    || transform(filter(found, s -> bit_count(s) < needed), s -> s | bit)
            ),
            s -> bit_count(s) = needed
        )""")
