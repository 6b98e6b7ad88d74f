"""Deduplicate records by keeping the latest version per key."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Precedence:
    """Deduplication rule: prefer the latest ``time``, then the smallest ``ties`` values.

    Nulls always sort last. If ``ties`` covers all other columns, the result is deterministic
    regardless of row order or how the versions are split across batches.
    """

    key: tuple[str, ...]
    time: str
    ties: tuple[str, ...] = ()

    def order(self) -> list[Column]:
        """Return the sort order that puts the preferred version first."""
        return [F.desc_nulls_last(self.time), *map(F.asc_nulls_last, self.ties)]

    def per_time(self) -> "Precedence":
        """Return a rule that deduplicates per key and timestamp, preserving history."""
        return replace(self, key=(*self.key, self.time))


def keep_latest(versions: DataFrame, precedence: Precedence) -> DataFrame:
    """Return the latest row for each key according to ``precedence``.

    Spark also applies this top-1 filter before the shuffle, so a key with millions of versions
    shuffles only one row per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*precedence.key).orderBy(*precedence.order())
    )
    return (
        versions.withColumn("_place", row_number)
        .where(F.col("_place") == 1)
        .drop("_place")
    )
