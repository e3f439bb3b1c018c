"""Ratios that return null for a zero or null denominator, and rounding with exact tie handling."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, try_divide, when

from deskpulse.functions.columns import ColumnLike, as_column, integer_divide

Rounding = Callable[[Column], Column]

HALF_AWAY_FROM_ZERO: Rounding = F.round
HALF_TO_EVEN: Rounding = bround


def percent(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Compute an unrounded percentage."""
    return try_divide(as_column(numerator) * 100.0, denominator)


def rounded_ratio(
    numerator: ColumnLike,
    denominator: ColumnLike,
    digits: int,
    rounding: Rounding = HALF_AWAY_FROM_ZERO,
) -> Column:
    """Compute a ratio rounded to `digits` decimal places.

    The numerator is scaled before dividing to avoid floating-point error on ties: a double represents 81.5
    exactly, whereas a computed 8.15 may be slightly too high or too low.
    """
    scale = 10**digits
    return (
        rounding(try_divide((as_column(numerator) * scale).cast("double"), denominator))
        / scale
    )


def rounded_percent(
    numerator: ColumnLike,
    denominator: ColumnLike,
    digits: int = 1,
    rounding: Rounding = HALF_AWAY_FROM_ZERO,
) -> Column:
    """Compute a percentage rounded to `digits` decimal places."""
    return rounded_ratio(as_column(numerator) * 100, denominator, digits, rounding)


def tenths_of_minutes(whole_seconds: ColumnLike) -> Column:
    """Round seconds to integer tenths of a minute, so downstream medians and means stay exact."""
    whole_seconds = as_column(whole_seconds)
    return integer_divide(whole_seconds + when(whole_seconds < 0, -3).otherwise(3), 6)
