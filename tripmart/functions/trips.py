"""Trip validation rules, derived metrics and anomaly checks.

Frequently used expressions are cached because each step of building one requires a JVM call.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.times import minute_index

# Thresholds for row-level checks. A value exactly at the threshold passes.
MAX_PASSENGERS = 10
MAX_PLAUSIBLE_MPH = 100
MAX_POSSIBLE_MPH = 150
DISTANCE_RANGE_MILES = (0, 200)
DURATION_RANGE_MINUTES = (0, 500)


def _validation_rules() -> dict[str, Column]:
    """Return the conditions a valid trip must satisfy, keyed by rejection reason.

    The comparisons use raw columns so that the predicates are pushed down to the Parquet scan.
    """
    return {
        "missing_pickup": F.col("pickup_datetime").isNotNull(),
        "missing_dropoff": F.col("dropoff_datetime").isNotNull(),
        "bad_total": (F.col("total_amount") > 0) & ~F.isnan("total_amount"),
        "bad_distance": (F.col("trip_distance") >= 0) & ~F.isnan("trip_distance"),
    }


@cache
def is_valid() -> Column:
    """Check that a trip has both timestamps, a positive total and a non-negative distance."""
    has_pickup, has_dropoff, valid_total, valid_distance = _validation_rules().values()
    return has_pickup & has_dropoff & valid_total & valid_distance


def rejection_reason() -> Column:
    """Return the reason for the first failed validation rule, or null for a valid trip."""
    return F.coalesce(
        *(
            F.when(condition, None).otherwise(reason)
            for reason, condition in _validation_rules().items()
        )
    )


@cache
def duration_minutes() -> Column:
    """Count the minute boundaries between pickup and dropoff: 10:00:59 to 10:01:01 gives 1. May be negative."""
    return minute_index("dropoff_datetime") - minute_index("pickup_datetime")


@cache
def speed_mph() -> Column:
    """Return the average speed in mph, or null if the duration is not positive."""
    minutes = F.col("trip_duration_min")
    return F.when(minutes > 0, F.col("trip_distance") / (minutes / 60.0))


@cache
def tip_pct() -> Column:
    """Return the tip as a percentage of the fare, or 0 if the fare is not positive."""
    fare = F.col("fare_amount")
    return F.when(fare > 0, F.col("tip_amount") / fare * 100).otherwise(0.0)


def too_many_passengers(limit: int = MAX_PASSENGERS) -> Column:
    """Flag trips whose passenger count exceeds ``limit``."""
    return F.col("passenger_count") > limit


def implausible() -> Column:
    """Flag trips with a non-positive duration or an average speed above :data:`MAX_PLAUSIBLE_MPH`."""
    return (F.col("trip_duration_min") <= 0) | (
        F.col("avg_speed_mph") > MAX_PLAUSIBLE_MPH
    )


def impossible() -> Column:
    """Flag trips with a negative duration or an average speed above :data:`MAX_POSSIBLE_MPH`."""
    return (F.col("trip_duration_min") < 0) | (
        F.col("avg_speed_mph") > MAX_POSSIBLE_MPH
    )


def distance_out_of_range() -> Column:
    """Flag trips with a distance outside :data:`DISTANCE_RANGE_MILES`."""
    return ~F.col("trip_distance").between(*DISTANCE_RANGE_MILES)


def duration_out_of_range() -> Column:
    """Flag trips with a duration outside :data:`DURATION_RANGE_MINUTES`."""
    return ~F.col("trip_duration_min").between(*DURATION_RANGE_MINUTES)
