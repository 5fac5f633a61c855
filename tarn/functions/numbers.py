"""Exact arithmetic helpers that tolerate nulls and non-finite values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, pmod, when

from tarn.functions.columns import ColumnOrName, column

MIB = 1024 * 1024
BLOCK_BYTES = 128 * MIB


def or_zero(value: ColumnOrName) -> Column:
    return coalesce(column(value), lit(0))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return or_zero(F.sum(value))


def to_wide_decimal(value: ColumnOrName) -> Column:
    """Cast to ``decimal(38,0)`` to allow products that would overflow 64 bits."""
    return column(value).cast("decimal(38,0)")


def floor_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division by a positive divisor, rounding toward negative infinity."""
    dividend = column(dividend)
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def ceil_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    return -floor_div(-column(dividend), divisor)


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinities. Relies on Spark ordering NaN above all other numbers."""
    return F.abs(value) < float("inf")


def finite_or_null(value: ColumnOrName) -> Column:
    return when(is_finite(value), column(value))
