"""Money arithmetic. Sums and comparisons use exact decimals; only quotients are doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

PRICE = DecimalType(10, 2)
LINE_REVENUE = DecimalType(21, 2)
TOTAL_REVENUE = DecimalType(31, 2)


def line_revenue(quantity: Column, unit_price: Column) -> Column:
    """Compute the revenue of a single sale."""
    return (quantity * unit_price).cast(LINE_REVENUE)


def total_revenue(revenue: Column | str = "receita_total") -> Column:
    """Sum revenue as an exact decimal, returning 0 for empty input."""
    return revenue_or_zero(F.sum(revenue))


def revenue_or_zero(revenue: Column | str) -> Column:
    """Cast revenue to ``TOTAL_REVENUE``, replacing null with 0."""
    return zero_if_null(revenue).cast(TOTAL_REVENUE)


def zero_if_null(column: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(column, F.lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null for a zero denominator.

    Decimal division and decimal ``avg`` would round to six places.
    """
    return F.try_divide(_to_double(numerator), _to_double(denominator))


def percent_above(value: Column, base: Column) -> Column:
    """Return the percent change from ``base`` to ``value``; null for a zero base or null input."""
    return ratio((value - base) * 100, base)


def magnitude(amount: Column) -> Column:
    """Round an amount down to a power of two. Amounts below 1 give 0, and nulls stay null."""
    floored = F.floor(amount).cast("bigint")
    power = F.pow(2.0, F.length(F.bin(floored)) - 1).cast("bigint")
    return F.when(floored >= 1, power).when(floored < 1, 0)


def _to_double(column: Column | str) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("double")
