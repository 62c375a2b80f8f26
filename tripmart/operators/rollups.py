"""Additive rollups: partial aggregates of counts and sums that can be merged in any order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.conditions import null_to_false
from tripmart.functions.numbers import exact_sum


def aggregate_trip_totals(trips: DataFrame, *keys: str) -> DataFrame:
    """Count ``trips`` and sum ``revenue`` per key."""
    return trips.groupBy(*keys).agg(
        F.count("*").alias("trips"), exact_sum("total_amount").alias("revenue")
    )


def merge_rollup(
    partials: DataFrame, keys: Sequence[str], measures: Sequence[str] | None = None
) -> DataFrame:
    """Merge partial aggregates by summing the measures per key. ``measures`` defaults to all non-key columns."""
    dtypes = dict(partials.dtypes)
    measures = measures or [name for name in dtypes if name not in keys]
    sums = (
        (exact_sum if dtypes[name] == "double" else F.sum)(name).alias(name)
        for name in measures
    )
    return partials.groupBy(*keys).agg(*sums)


def compute_revenue_partials(trips: DataFrame, *batch_keys: str) -> DataFrame:
    """Compute each batch's partial aggregates for the daily revenue rollup."""
    return trips.groupBy(*batch_keys, "pickup_date").agg(
        F.count("*").alias("trip_count"),
        exact_sum("fare_amount").alias("total_fare"),
        exact_sum("tip_amount").alias("total_tips"),
        exact_sum("total_amount").alias("total_revenue"),
    )


def compute_tip_partials(
    trips: DataFrame, keys: Sequence[str], batch_key: str
) -> DataFrame:
    """Compute partial aggregates per batch and key. The mean is not additive, so it is stored as a sum and a count."""
    partials = trips.groupBy(batch_key, *keys).agg(
        F.lit(1).cast("bigint").alias("partials"),
        F.count("*").alias("trip_count"),
        exact_sum("total_amount").alias("total_revenue"),
        exact_sum("tip_amount").alias("total_tips"),
        F.count("tip_amount").alias("tip_count"),
    )
    return partials.drop(batch_key)


def with_mean_tip(merged: DataFrame) -> DataFrame:
    """Derive ``avg_tip`` from the sum and count in merged :func:`compute_tip_partials` output."""
    return merged.withColumn("avg_tip", F.try_divide("total_tips", "tip_count")).drop(
        "tip_count"
    )


def daily_revenue_from_fact(fact: DataFrame) -> DataFrame:
    """Compute daily ``trip_count`` and ``total_revenue`` directly from the fact table."""
    return compute_revenue_partials(fact).select(
        "pickup_date", "trip_count", "total_revenue"
    )


def daily_revenue_from_rollup(partials: DataFrame) -> DataFrame:
    """Compute the same metrics as :func:`daily_revenue_from_fact` by merging each day's partial aggregates."""
    return merge_rollup(partials, ["pickup_date"], ["trip_count", "total_revenue"])


def compare_daily_revenue(
    fact_totals: DataFrame, rollup_totals: DataFrame
) -> DataFrame:
    """Compare daily totals from the fact table and the rollup.

    ``agree`` is true if trip counts match and revenue differs by less than a cent, and false if a side is missing.
    """
    fact_totals = fact_totals.toDF("pickup_date", "live_trips", "live_revenue")
    rollup_totals = rollup_totals.toDF("pickup_date", "rollup_trips", "rollup_revenue")
    counts_match = F.col("live_trips") == F.col("rollup_trips")
    revenue_matches = F.abs(F.col("live_revenue") - F.col("rollup_revenue")) < 0.01
    return fact_totals.join(rollup_totals, "pickup_date", "full").withColumn(
        "agree", null_to_false(counts_match & revenue_matches)
    )
