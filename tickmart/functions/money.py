"""Casts to the mart's numeric types. NaN, infinite and out-of-range values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_price(number: Column) -> Column:
    """Cast a price to two decimal places, rounding half away from zero."""
    return number.try_cast("decimal(18,2)")


def to_rate(number: Column) -> Column:
    """Cast a percentage to four decimal places, rounding half away from zero."""
    return number.try_cast("decimal(9,4)")


def to_volume(number: Column) -> Column:
    """Cast a share count to an integer, rounding half to even."""
    return F.bround(number).try_cast("bigint")


def price_text(price: Column) -> Column:
    """Format a price for display, e.g. ``51,230원`` or ``1,250.5원``."""
    return F.concat(
        F.regexp_replace(F.format_number(price, 2), r"\.00$|0$", ""), F.lit("원")
    )
