"""Size conversions, ratios and sums that handle nulls and zero divisors safely."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES_PER_MB = 1 << 20
MICROS_PER_SECOND = 1_000_000


def bytes_to_mb(size: Column) -> Column:
    return size / BYTES_PER_MB


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Return the aggregate sum, or 0 when every value is null."""
    return coalesce_zero(F.sum(value))


def list_sum(values: Column) -> Column:
    """Sum an integer array. Like SQL's SUM, this skips nulls and returns null if there are no non-null values."""
    initial_value = F.lit(None).cast("bigint")
    return F.aggregate(
        values, initial_value, lambda acc, x: F.coalesce(acc + x, acc, x)
    )


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null when `total` is 0."""
    return F.try_divide(100.0 * part, total)


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Return the exact quotient of two integers, rounded half away from zero, or null if the divisor is 0.

    Floating-point division could turn a value just below a rounding tie into a tie. Truncating the
    exact quotient after one extra digit avoids this.
    """
    scale = 10 ** (digits + 1)
    divisor = F.nullif(denominator, F.lit(0)).cast("decimal(32, 0)")
    truncated = F.call_function(
        "div", numerator.cast("decimal(32, 0)") * scale, divisor
    )
    return F.round(truncated, -1) / scale


def rounded_minutes(seconds: Column) -> Column:
    """Convert integer seconds to minutes with two decimals. Ties cannot occur, so the cheaper `rint` is exact."""
    return F.rint(seconds / 60 * 100) / 100
