"""Quantity, revenue and sales channel expressions. Amounts stay decimal so that sums are exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    pmod,
    struct,
    try_divide,
    when,
)

from tillcast.schema import AMOUNT_TYPE

_PLAIN_DECIMAL = r"\A-?\d{1,14}(?:\.\d{1,4})?\z"
_SCALE_FACTOR = 10_000


def is_online(flag: Column) -> Column:
    """Return true if the flag is exactly ``Y``; any other value, including null, means in-store."""
    return flag.eqNullSafe("Y")


def parse_amount(text: Column) -> Column:
    """Parse an amount, returning null unless ``text`` is a plain decimal that casts losslessly."""
    return when(text.rlike(_PLAIN_DECIMAL), text.try_cast(AMOUNT_TYPE))


def total_quantity() -> Column:
    """Return core plus other quantity, or null if either is null."""
    return col("core_quantity") + col("other_quantity")


def total_revenue() -> Column:
    """Return core plus other revenue, or null if either is null."""
    return col("core_revenue") + col("other_revenue")


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def mean_from_total(total: Column, count: Column) -> Column:
    """Return an exact total divided by its count as a double, or null if the count is 0."""
    return try_divide(total.cast("double"), count)


def exact_mean_sort_key(total: Column, count: Column) -> Column:
    """Build a sort key for ``total / count`` that ties if and only if the means are equal.

    Doubles can both break and create ties: 0.3 / 3 is not 0.1. The key is the integer part of the
    mean, in ten-thousandths, followed by its fractional part to 25 decimal places.
    """
    scaled_total = (total * _SCALE_FACTOR).cast("decimal(33,0)")
    divisor = nullif(count, lit(0)).cast("decimal(13,0)")
    remainder = pmod(scaled_total, divisor)
    quotient = ((scaled_total - remainder) / divisor).cast("decimal(20,0)")
    fraction = remainder.cast("decimal(24,11)") / divisor
    return when(count > 0, struct(quotient.alias("whole"), fraction.alias("fraction")))
