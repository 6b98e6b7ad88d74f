"""Equi-joins that tolerate key skew on the left side.

All three lookup joins return the same rows. They differ in when the right side's size is known:

- ``lookup_join`` relies on adaptive query execution (AQE) to measure it after shuffling both sides;
- ``sized_lookup_join`` is given the size, and broadcasts a small table to avoid the shuffle;
- ``measured_lookup_join`` measures it first, which pays off when the fact table is far larger.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.frames import union_all
from vitrine.scratch import checkpoint

# Broadcast threshold in narrow rows (a few ids and numbers each): roughly 100 MB.
BROADCAST_ROWS = 2_000_000

# Bytes of string data that count as one narrow row in size estimates.
_TEXT_BYTES_PER_ROW = 32

Keys = str | Sequence[str]


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Keys,
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` and an optional ``condition``, allowing AQE to split skewed partitions.

    AQE broadcasts ``lookup_df`` if it is small, and otherwise splits oversized partitions of
    ``fact_df``. However, it only splits when both sides come directly from a shuffle, which is not
    the case if ``lookup_df`` was just grouped or deduplicated by the same keys. Adding a hash of
    the keys to the join forces a separate shuffle of that side without changing the result.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    return _join(fact_df, lookup_df, keys, how, condition, broadcast=False)


def sized_lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, size: int, keys: Keys, how: str = "left"
) -> DataFrame:
    """Join to a narrow lookup table of at most ``size`` rows, broadcasting it if small enough."""
    return _join(fact_df, lookup_df, keys, how, None, broadcast=fits_broadcast(size))


def measured_lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Keys,
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Checkpoint and join a flat lookup table, broadcasting it if its rows and string bytes fit."""
    lookup_df = checkpoint(lookup_df)
    row_text = F.concat_ws(
        "", *(name for name, dtype in lookup_df.dtypes if dtype == "string")
    )
    row_count, text_bytes = lookup_df.agg(
        F.count("*"), F.sum(F.octet_length(row_text))
    ).first()
    size = max(row_count, (text_bytes or 0) // _TEXT_BYTES_PER_ROW)
    return _join(
        fact_df, lookup_df, keys, how, condition, broadcast=fits_broadcast(size)
    )


def fits_broadcast(size: int) -> bool:
    """Return whether ``size`` narrow rows are within the broadcast threshold."""
    return size <= BROADCAST_ROWS


@dataclass(frozen=True)
class KeySet:
    """Checkpointed distinct keys and their count, used to filter large tables."""

    keys: DataFrame
    size: int

    @classmethod
    def of(cls, rows: DataFrame) -> "KeySet":
        """Build a key set by deduplicating ``rows``, using all columns as the key."""
        keys = checkpoint(rows.distinct())
        return cls(keys, keys.count())

    def inside(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Semi-join ``rows`` to the keys on ``columns``, which default to the key column names."""
        return self._filter(rows, columns, "left_semi") if self.size else rows.limit(0)

    def outside(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Anti-join ``rows`` to the keys, returning the complement of ``inside``."""
        return self._filter(rows, columns, "left_anti") if self.size else rows

    def _filter(self, rows: DataFrame, columns: Sequence[str], how: str) -> DataFrame:
        columns = columns or self.keys.columns
        return sized_lookup_join(
            rows, self.keys.toDF(*columns), self.size, columns, how
        )


def missing_keys(
    dimension_df: DataFrame, fact_dfs: Sequence[DataFrame], key: str
) -> DataFrame:
    """Return non-null fact keys missing from the dimension, with row counts in ``mentions``."""
    known_keys_df = dimension_df.select(key, F.lit(True).alias("known"))
    # One aggregation replaces a count and an anti join, so only one shuffle is needed.
    return (
        union_all([known_keys_df, *(fact_df.select(key) for fact_df in fact_dfs)])
        .groupBy(key)
        .agg(F.count("*").alias("mentions"), F.max("known").alias("known"))
        .where(F.isnotnull(key) & F.isnull("known"))
        .drop("known")
    )


def _join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Keys,
    how: str,
    condition: Column | None,
    broadcast: bool,
) -> DataFrame:
    key_aliases = {
        key: f"_their_{key}" for key in ([keys] if isinstance(keys, str) else keys)
    }
    lookup_df = lookup_df.withColumnsRenamed(key_aliases)
    join_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    if broadcast:
        lookup_df = F.broadcast(lookup_df)
    else:
        join_conditions.append(
            F.xxhash64(*key_aliases) == F.xxhash64(*key_aliases.values())
        )
    return fact_df.join(lookup_df, join_conditions, how).drop(*key_aliases.values())
