"""Reconcile trips between two sources. Large inputs are unioned and aggregated to avoid row-level joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.numbers import exceeds_tolerance, round_half_even
from tripmart.operators.checks import TRIP_KEY
from tripmart.operators.models import with_pickup_date

HALF_CENT = 0.005


def reconcile_daily_counts(
    fact: DataFrame,
    daily_rollup: DataFrame,
    tolerance_pct: float = 1,
    how: str = "inner",
) -> DataFrame:
    """Return days where the rollup's summed trip count differs from the fact table's beyond the tolerance.

    The default inner join ignores days missing from either side; use ``how="full"`` to report them too.
    """
    fact_counts = fact.groupBy("pickup_date").agg(F.count("*").alias("source_count"))
    rollup_counts = daily_rollup.groupBy("pickup_date").agg(
        F.sum("trip_count").alias("agg_count")
    )
    source_count = F.col("source_count")
    agg_count = F.col("agg_count")
    count_diff = F.abs(source_count - agg_count)
    pct_diff = round_half_even(F.try_divide(count_diff, source_count) * 100, 2)
    return (
        fact_counts.join(rollup_counts, "pickup_date", how)
        .fillna(0)
        .filter(exceeds_tolerance(agg_count, source_count, tolerance_pct))
        .withColumns({"count_diff": count_diff, "pct_diff": pct_diff})
    )


def reconcile_trips(feed_trips: DataFrame, file_trips: DataFrame) -> DataFrame:
    """Count staged trips per pickup date that are in both sources, are in only one, or have mismatched totals.

    Trips are deduplicated within each source, keeping the greatest total.
    """
    feed_amounts = feed_trips.select(
        *TRIP_KEY, F.col("total_amount").alias("feed_total")
    )
    file_amounts = file_trips.select(
        *TRIP_KEY, F.col("total_amount").alias("file_total")
    )
    trips = (
        feed_amounts.unionByName(file_amounts, allowMissingColumns=True)
        .groupBy(*TRIP_KEY)
        .agg(
            F.max("feed_total").alias("feed_total"),
            F.max("file_total").alias("file_total"),
        )
    )
    feed_total = F.col("feed_total")
    file_total = F.col("file_total")
    return (
        with_pickup_date(trips)
        .groupBy("pickup_date")
        .agg(
            F.count_if(feed_total.isNotNull() & file_total.isNotNull()).alias(
                "in_both"
            ),
            F.count_if(F.abs(feed_total - file_total) > HALF_CENT).alias(
                "amount_differs"
            ),
            F.count_if(file_total.isNull()).alias("feed_only"),
            F.count_if(feed_total.isNull()).alias("files_only"),
        )
    )


def diff_rows(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the multiset diff: rows 'added' or 'removed' in ``new``, with the count difference as ``copies``."""
    deltas = old.select(*columns, F.lit(-1).alias("sign")).union(
        new.select(*columns, F.lit(1))
    )
    net_change = F.col("net")
    change_type = F.when(net_change > 0, "added").otherwise("removed")
    return (
        deltas.groupBy(*columns)
        .agg(F.sum("sign").alias("net"))
        .filter(net_change != 0)
        .select(
            *columns,
            change_type.alias("change_type"),
            F.abs(net_change).alias("copies")
        )
    )
