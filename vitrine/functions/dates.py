"""Date part expressions. None converts to a zoned timestamp, so the session zone has no effect."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Published weekday labels, starting on Sunday.
WEEKDAY_NAMES = ("Domingo", "Segunda", "Terca", "Quarta", "Quinta", "Sexta", "Sabado")

# Default month labels.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def weekday_number(day: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day) - 1


def weekday_name(day: Column | str) -> Column:
    """Return the Portuguese weekday name, without accents."""
    return F.get(F.lit(list(WEEKDAY_NAMES)), weekday_number(day))


def is_weekend(day: Column | str) -> Column:
    """Return true for Saturday and Sunday."""
    return weekday_number(day).isin(0, 6)


def month_name(day: Column | str, names: Sequence[str] = MONTH_NAMES) -> Column:
    """Look up a date's month in ``names``, which must have twelve entries."""
    return F.get(F.lit(list(names)), F.month(day) - 1)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_label(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring_index(day.cast("string"), "-", 2)


def calendar_month_diff(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
