"""Baseline models fitted to trip data: fare regression, per-zone bounds and weekly seasonality.

Every model is fitted from grouped aggregates, so a heavily skewed month or zone costs no more than its scan.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.times import (
    date_literal,
    day_of_week,
    explode_date_range,
    in_date_range,
)
from tripmart.operators.distributions import compute_quantiles
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.models import with_pickup_month
from tripmart.operators.relational import unpivot_metrics

METERED_RATE_CODE = 1
MAX_METERED_FARE = 250
MAX_METERED_MINUTES = 120

# Distance and duration are treated as collinear when 1 - r^2 between them is at or below this tolerance.
_COLLINEARITY_TOLERANCE = 1e-12


def filter_metered_trips(trips: DataFrame) -> DataFrame:
    """Keep standard-rate trips with a plausible fare, duration and speed (up to 60 mph). Requires derived measures."""
    fare = F.col("fare_amount")
    miles = F.col("trip_distance")
    minutes = F.col("trip_duration_min")
    return with_pickup_month(trips).filter(
        (F.col("ratecodeid") == METERED_RATE_CODE)
        & ((fare > 0) & (fare <= MAX_METERED_FARE))
        & minutes.between(1, MAX_METERED_MINUTES)
        & ((miles > 0) & (miles <= minutes))
    )


def fit_fare_models(metered_trips: DataFrame, min_trips: int = 100) -> DataFrame:
    """Fit ``fare = base_fare + per_mile * miles + per_minute * minutes`` by least squares for each month."""
    fare = "fare_amount"
    miles = "trip_distance"
    minutes = "trip_duration_min"
    moments = {
        "trips": F.count("*"),
        "fare": F.avg(fare),
        "miles": F.avg(miles),
        "minutes": F.avg(minutes),
        "fare_fare": F.var_pop(fare),
        "miles_miles": F.var_pop(miles),
        "minutes_minutes": F.var_pop(minutes),
        "miles_minutes": F.covar_pop(miles, minutes),
        "miles_fare": F.covar_pop(miles, fare),
        "minutes_fare": F.covar_pop(minutes, fare),
    }
    stats = metered_trips.groupBy("pickup_month").agg(
        *(moment.alias(name) for name, moment in moments.items())
    )

    # Solve with Cramer's rule. If the system is singular, one non-constant predictor explains as much as both.
    variance_product = stats.miles_miles * stats.minutes_minutes
    determinant = variance_product - stats.miles_minutes**2
    is_full_rank = determinant > variance_product * _COLLINEARITY_TOLERANCE
    per_mile_determinant = (
        stats.miles_fare * stats.minutes_minutes
        - stats.minutes_fare * stats.miles_minutes
    )
    per_mile = (
        F.when(is_full_rank, per_mile_determinant / determinant)
        .when(stats.miles_miles > 0, stats.miles_fare / stats.miles_miles)
        .otherwise(0.0)
    )
    per_minute = F.zeroifnull(
        F.try_divide(
            stats.minutes_fare - F.col("per_mile") * stats.miles_minutes,
            stats.minutes_minutes,
        )
    )
    base_fare = (
        stats.fare
        - F.col("per_mile") * stats.miles
        - F.col("per_minute") * stats.minutes
    )
    explained_variance = (
        F.col("per_mile") * stats.miles_fare + F.col("per_minute") * stats.minutes_fare
    )
    rmse = F.sqrt(F.greatest(stats.fare_fare - explained_variance, F.lit(0.0)))
    return (
        stats.filter(stats.trips >= min_trips)
        .withColumn("per_mile", per_mile)
        .withColumn("per_minute", per_minute)
        .select(
            "pickup_month",
            "trips",
            base_fare.alias("base_fare"),
            "per_mile",
            "per_minute",
            rmse.alias("rmse"),
        )
    )


def find_fare_outliers(
    metered_trips: DataFrame,
    fare_models: DataFrame,
    rmse_multiplier: float = 3.0,
    min_residual: float = 1.0,
) -> DataFrame:
    """Return trips whose fare differs from ``expected_fare`` by over ``max(rmse * rmse_multiplier, min_residual)``."""
    expected_fare = (
        F.col("base_fare")
        + F.col("per_mile") * F.col("trip_distance")
        + F.col("per_minute") * F.col("trip_duration_min")
    )
    threshold = F.greatest(F.col("rmse") * rmse_multiplier, F.lit(min_residual))
    return (
        metered_trips.join(broadcast_if_small(fare_models), "pickup_month")
        .filter(F.abs(F.col("fare_amount") - expected_fare) > threshold)
        .select(*metered_trips.columns, expected_fare.alias("expected_fare"))
    )


def fit_bounds(
    df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    tail_pct: float = 1,
    min_samples: int = 50,
) -> DataFrame:
    """Fit bounds excluding at most ``tail_pct`` percent per tail, for each group and metric with enough samples."""
    percentiles = {"lower_bound": tail_pct, "upper_bound": 100 - tail_pct}
    bounds = compute_quantiles(
        unpivot_metrics(df, keys, metrics), [*keys, "metric"], "value", percentiles
    )
    return bounds.withColumnRenamed("size", "trained").filter(
        F.col("trained") >= min_samples
    )


def count_bound_violations(
    df: DataFrame, bounds: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Return the fitted bounds with counts of ``checked`` values and ``violations`` per group and metric."""
    group_cols = [*keys, "metric"]
    out_of_bounds = ~F.col("value").between(F.col("lower_bound"), F.col("upper_bound"))
    counts = (
        unpivot_metrics(df, keys, metrics)
        .join(broadcast_if_small(bounds), group_cols)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("checked"), F.count_if(out_of_bounds).alias("violations")
        )
    )
    bounds_with_counts = bounds.join(counts, group_cols, "left").fillna(
        0, ["checked", "violations"]
    )
    return bounds_with_counts.select(
        *group_cols, "trained", "checked", "lower_bound", "upper_bound", "violations"
    )


def forecast_by_weekday(
    trips: DataFrame,
    key: str,
    history_start: date,
    history_end: date,
    horizon_days: int,
) -> DataFrame:
    """Return ``predicted`` and ``actual`` trip counts per group for each day of the forecast horizon.

    The prediction is the historical median for the same weekday, which is robust to outages.
    Days without trips count as 0, and groups with no history are excluded.
    """
    forecast_end = history_end + timedelta(days=horizon_days)
    in_history = F.col("pickup_date") <= date_literal(history_end)
    daily_counts = (
        trips.filter(in_date_range("pickup_date", history_start, forecast_end))
        .groupBy(key, "pickup_date")
        .count()
    )
    # Each group's map is bounded: at most one entry per day in the date range.
    daily_series = (
        daily_counts.groupBy(key)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("pickup_date", "count"))).alias(
                "by_day"
            ),
            F.bool_or(in_history).alias("has_history"),
        )
        .filter("has_history")
        .select(
            key,
            "by_day",
            explode_date_range(history_start, forecast_end).alias("pickup_date"),
        )
        .select(
            key,
            "pickup_date",
            F.zeroifnull(F.try_element_at("by_day", "pickup_date")).alias("actual"),
        )
    )
    weekday_window = Window.partitionBy(key, day_of_week("pickup_date"))
    predicted = F.zeroifnull(
        F.median(F.when(in_history, F.col("actual"))).over(weekday_window)
    )
    forecast = daily_series.withColumn("predicted", predicted).filter(~in_history)
    return forecast.withColumnRenamed("pickup_date", "forecast_date")
