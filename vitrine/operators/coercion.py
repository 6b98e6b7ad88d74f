"""Cast raw input to its declared column types, failing on or quarantining malformed rows."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.errors import MalformedValueError
from vitrine.functions.casts import Cast, CastResult


def coerce(raw_df: DataFrame, casts: Mapping[str, Cast]) -> DataFrame:
    """Select and cast the columns named in ``casts``.

    Columns whose source type can hold malformed values are scanned first, so a build fails before
    overwriting anything. Correctly typed input needs no extra scan.

    Raises:
        MalformedValueError: A value cannot be cast, even in a row that cleaning would drop.
    """
    cast_results = _apply_casts(raw_df, casts)
    if _malformed_flags(cast_results):
        first_malformed = malformed_values(raw_df, casts).first()
        if first_malformed is not None:
            raise MalformedValueError(
                f"malformed {first_malformed.column_name} {first_malformed.raw_value!r}"
            )
    return raw_df.select(*_typed_columns(cast_results))


def split_malformed(
    raw_df: DataFrame, casts: Mapping[str, Cast]
) -> tuple[DataFrame, DataFrame]:
    """Split the input into well-formed rows (cast) and malformed rows (unchanged)."""
    cast_results = _apply_casts(raw_df, casts)
    is_malformed = reduce(
        operator.or_, _malformed_flags(cast_results).values(), F.lit(False)
    )
    return raw_df.where(~is_malformed).select(
        *_typed_columns(cast_results)
    ), raw_df.where(is_malformed)


def malformed_values(raw_df: DataFrame, casts: Mapping[str, Cast]) -> DataFrame:
    """Return one row of ``column_name`` and ``raw_value`` for each value that cannot be cast."""
    flags = _malformed_flags(_apply_casts(raw_df, casts)) or dict.fromkeys(
        casts, F.lit(False)
    )
    malformed_columns = [
        F.when(flag, raw_df[name].cast("string")).alias(name)
        for name, flag in flags.items()
    ]
    return (
        raw_df.select(*malformed_columns)
        .unpivot([], list(flags), "column_name", "raw_value")
        .where(F.col("raw_value").isNotNull())
    )


def _apply_casts(raw_df: DataFrame, casts: Mapping[str, Cast]) -> dict[str, CastResult]:
    fields = raw_df.select(*casts).schema
    return {
        name: cast(F.col(name), field.dataType)
        for (name, cast), field in zip(casts.items(), fields, strict=True)
    }


def _typed_columns(cast_results: Mapping[str, CastResult]) -> list[Column]:
    return [result.value.alias(name) for name, result in cast_results.items()]


def _malformed_flags(cast_results: Mapping[str, CastResult]) -> dict[str, Column]:
    return {
        name: result.malformed
        for name, result in cast_results.items()
        if result.malformed is not None
    }
