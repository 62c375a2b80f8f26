"""Numeric expressions whose results do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Enough optional digits to format any double without scientific notation.
_PLAIN_PATTERN = "0." + "#" * 340


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return F.nanvl(value, F.lit(None))


def to_cents(amount: Column) -> Column:
    """Convert an amount to whole cents, stored as a double."""
    return F.rint(amount * 100)


def exact_sum(amount: Column | str) -> Column:
    """Return a sum that is exact to the cent regardless of addition order, or null if there are no values.

    Doubles add whole cents exactly up to 2**53 and are much cheaper than decimals.
    Sub-cent remainders are summed separately, so they are not lost to rounding.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    cents = to_cents(amount)
    remainder = F.nanvl(amount - cents / 100, F.lit(0.0))
    return F.sum(cents) / 100 + F.sum(remainder)


def exact_mean(amount: Column | str) -> Column:
    """Return the mean of the non-null values using :func:`exact_sum`."""
    return F.try_divide(exact_sum(amount), F.count(amount))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the frequency-weighted mean of the non-null values. The result is exact if all values are equal."""
    mean = F.sum(value * weight) / F.sum(F.when(value.isNotNull(), weight))
    return F.when(F.min(value) == F.max(value), F.min(value)).otherwise(mean)


def weighted_stddev(value: Column, weight: Column, mean: Column) -> Column:
    """Return the sample standard deviation around the :func:`weighted_mean`, or null for fewer than two values."""
    sum_of_squares = F.sum(weight * (value - mean) ** 2)
    return F.sqrt(
        F.try_divide(sum_of_squares, F.sum(F.when(value.isNotNull(), weight)) - 1)
    )


def round_half_even(value: Column, places: int) -> Column:
    """Scale, round half to even, and scale back in floating point: 0.125 gives 0.12 and 1.015 gives 1.01."""
    scale = 10.0**places
    return F.rint(value * scale) / scale


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total``, or null if the total is zero."""
    return F.try_divide(part * 100.0, total)


def exceeds_tolerance(actual: Column, expected: Column, tolerance_pct: float) -> Column:
    """Check whether two counts differ by over ``tolerance_pct`` percent. Decimals keep the threshold exact."""
    actual = actual.cast("decimal(20,0)")
    expected = expected.cast("decimal(20,0)")
    return F.abs(actual - expected) * 100 > expected * F.lit(tolerance_pct).cast(
        "decimal(12,6)"
    )


def bin_number(value: Column, width: float, n_bins: int, start: float = 0.0) -> Column:
    """Return the left-closed, equal-width bin from 1 to ``n_bins``; 0 is underflow and ``n_bins + 1`` overflow."""
    return (
        F.when(value < start, 0)
        .when(value >= start + n_bins * width, n_bins + 1)
        .otherwise(F.floor((value - start) / width) + 1)
        .cast("int")
    )


def to_plain_string(number: Column) -> Column:
    """Format a number without scientific notation or trailing zeros: 99.0 gives '99'."""
    number = number.cast("double") + 0.0
    formatted = F.call_function("format_number", number, F.lit(_PLAIN_PATTERN))
    return F.when(F.abs(number) < float("inf"), formatted).otherwise(
        number.cast("string")
    )
