"""Surrogate keys. Each depends on its own row only, so it is stable across builds."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def competitor_key(name: Column | str) -> Column:
    """Return the case-insensitive MD5 hash of a cleaned competitor name."""
    return F.md5(F.lower(name))


def composite_key(first_col: Column, *other_cols: Column) -> Column:
    """Return the MD5 hash of the columns, cast to strings and joined by ``|``.

    Any null input gives a null key. ``concat_ws`` would skip nulls and allow key collisions.
    """
    parts = [first_col.cast("string")]
    for column in other_cols:
        parts += [F.lit("|"), column.cast("string")]
    return F.md5(F.concat(*parts))
