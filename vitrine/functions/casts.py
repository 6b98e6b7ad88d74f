"""Type casts for source values that arrive as strings, floats, decimals or integers.

A plain ``cast`` is not enough: it formats the float id 1 as ``1.0``, truncates quantities, parses
``2024`` as a timestamp, and handles invalid values differently depending on ANSI mode. Each cast
here also flags malformed values, so the caller can fail or quarantine those rows.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    NullType,
    NumericType,
    ShortType,
    TimestampNTZType,
    TimestampType,
)

from vitrine.functions.money import PRICE
from vitrine.functions.text import is_not_blank

_FLOATS = (FloatType, DoubleType)
_FITS_INTEGER = (ByteType, ShortType, IntegerType, NullType)
_TIMES = (TimestampNTZType, TimestampType, DateType, NullType)

# A double holds 15 decimal digits exactly; a longer id may already have lost precision.
_EXACT_FLOAT_LIMIT = 1e15

# Accepted string formats for numbers and timestamps.
_INTEGER_TEXT = r"\A[+-]?[0-9]++\z"
_DECIMAL_TEXT = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)\z"
_TIME_TEXT = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?\z"
)


@dataclass(frozen=True)
class CastResult:
    """A cast value and its validation flag.

    Attributes:
        value: The cast value. Undefined where ``malformed`` is true.
        malformed: A non-null flag, or ``None`` if values of the source type are always valid.
    """

    value: Column
    malformed: Column | None = None


Cast = Callable[[Column, DataType], CastResult]


def to_text(raw: Column, source_type: DataType) -> CastResult:
    """Cast to string without cleaning, treating a float NaN as null."""
    return CastResult(_nan_to_null(raw, source_type).cast("string"))


def to_key(raw: Column, source_type: DataType) -> CastResult:
    """Cast an id to a trimmed string, or null if blank. Floats must be whole and drop the ``.0``."""
    compact_key = to_compact_key(raw, source_type)
    return CastResult(compact_key.value.cast("string"), compact_key.malformed)


def to_compact_key(raw: Column, source_type: DataType) -> CastResult:
    """Cast like ``to_key``, but keep whole numbers as integers for faster sorts and shuffles."""
    if isinstance(source_type, IntegralType):
        return CastResult(raw)
    if isinstance(source_type, _FLOATS):
        number = _nan_to_null(raw, source_type)
        is_exact_integer = (F.abs(number) < _EXACT_FLOAT_LIMIT) & (
            number == F.rint(number)
        )
        return CastResult(
            number.try_cast("bigint"), number.isNotNull() & ~is_exact_integer
        )
    text = raw.cast("string")
    return CastResult(F.when(is_not_blank(text), F.trim(text)))


def to_integer(raw: Column, source_type: DataType) -> CastResult:
    """Cast to a 32-bit integer, rounding floats with HALF_EVEN and decimals with HALF_UP."""
    if isinstance(source_type, _FITS_INTEGER):
        return CastResult(raw.cast("int"))
    if not isinstance(source_type, NumericType):
        return _parse_string(raw, _INTEGER_TEXT, IntegerType())
    round_fn = F.rint if isinstance(source_type, _FLOATS) else F.round
    return _cast_numeric(round_fn(_nan_to_null(raw, source_type)), IntegerType())


def to_money(raw: Column, source_type: DataType) -> CastResult:
    """Cast to a price rounded HALF_UP to cents, using a float's shortest decimal representation."""
    if _always_fits_price(source_type):
        return CastResult(raw.cast(PRICE))
    if not isinstance(source_type, NumericType):
        return _parse_string(raw, _DECIMAL_TEXT, PRICE)
    number = _nan_to_null(raw, source_type)
    if isinstance(source_type, FloatType):
        # Cast via string: widening to double would turn the float 1.005 into 1.00499999.
        number = number.cast("string")
    return _cast_numeric(number, PRICE)


def to_wall_clock(raw: Column, source_type: DataType) -> CastResult:
    """Cast to ``timestamp_ntz``, using the session zone for zoned values and midnight for dates."""
    if isinstance(source_type, _TIMES):
        return CastResult(raw.cast("timestamp_ntz"))
    return _parse_string(raw, _TIME_TEXT, TimestampNTZType())


def _always_fits_price(source_type: DataType) -> bool:
    if not isinstance(source_type, DecimalType):
        return isinstance(source_type, NullType)
    rounding_carry = source_type.scale > PRICE.scale
    integer_digits = source_type.precision - source_type.scale + rounding_carry
    return integer_digits <= PRICE.precision - PRICE.scale


def _nan_to_null(raw: Column, source_type: DataType) -> Column:
    return F.when(~F.isnan(raw), raw) if isinstance(source_type, _FLOATS) else raw


def _cast_numeric(number: Column, target_type: DataType) -> CastResult:
    value = number.try_cast(target_type)
    return CastResult(value, number.isNotNull() & value.isNull())


def _parse_string(raw: Column, pattern: str, target_type: DataType) -> CastResult:
    text = F.trim(raw.cast("string"))
    value = text.try_cast(target_type)
    return CastResult(value, raw.isNotNull() & (~text.rlike(pattern) | value.isNull()))
