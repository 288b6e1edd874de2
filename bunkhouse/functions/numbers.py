"""Exact arithmetic for report metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, when


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Divide integers, truncating towards zero, without converting to floating point."""
    return call_function("div", numerator, lit(denominator))


def divide_to_hundredths(numerator: Column, denominator: Column | int) -> Column:
    """Divide an integer by a positive integer and return integer hundredths, rounding half away from zero.

    A mean such as 201 / 200 is an exact rounding tie, which floating-point error could push either way.
    """
    rounding_offset = when(numerator < 0, -denominator).otherwise(denominator)
    return integer_divide(200 * numerator + rounding_offset, 2 * denominator)


def divide_to_decimal(numerator: Column, denominator: Column | int) -> Column:
    """Divide and round as in ``divide_to_hundredths``, returning a two-place decimal such as ``24.50``."""
    return (
        divide_to_hundredths(numerator, denominator).cast("decimal(10,0)")
        * expr("0.01BD")
    ).cast("decimal(10,2)")
