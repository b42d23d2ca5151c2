"""Price arithmetic. Expressions return null for a null operand or a zero divisor."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import log, rint, try_divide, when


def cents(price: Column) -> Column:
    """Convert a price to whole cents, rounding half to even.

    Doubles represent integers exactly, so sums of cents are independent of summation order and
    comparisons give the same result as on the decimal prices.
    """
    return rint(price * 100)


def round_price(price: Column) -> Column:
    """Round a downloaded price to two decimal places, e.g. 1.015 to 1.01 and 2.675 to 2.68."""
    return cents(price) / 100


def price_of_cents(amount: Column) -> Column:
    """Convert a mean of whole cents to a two-decimal price, rounding half away from zero.

    The scale factor pushes exact ties just past the midpoint and is too small to change how any
    other mean rounds. This is much cheaper than ``round``, which converts via a decimal string.
    Adding 0.0 normalizes negative zero.
    """
    return rint(amount * (1 + 2**-50)) / 100 + 0.0


def round_report(value: Column) -> Column:
    """Round a value to two decimal places for display, rounding half away from zero."""
    return F.round(value, 2)


def pct_diff(value: Column, base: Column) -> Column:
    """Return the signed percentage difference of ``value`` relative to ``base``."""
    return try_divide(value - base, base) * 100


def range_pct(high: Column, low: Column) -> Column:
    """Return the high-low range as a percentage of the low."""
    return pct_diff(high, low)


def gain_pct(end_price: Column, start_price: Column) -> Column:
    """Compute the percentage return from ``start_price`` to ``end_price``."""
    return (try_divide(end_price, start_price) - 1) * 100


def growth_pct(current: Column, previous: Column) -> Column:
    """Return percentage growth over ``abs(previous)``, so a narrowing loss counts as growth."""
    return try_divide(current - previous, F.abs(previous)) * 100


def log_ratio(value: Column, base: Column) -> Column:
    """Return the natural log of ``value / base``, or null unless both are positive."""
    return when((value > 0) & (base > 0), log(try_divide(value, base)))
