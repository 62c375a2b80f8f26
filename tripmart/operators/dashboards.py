"""Queries for the dashboard charts. Trips are aggregated before being joined to any large table."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import times
from tripmart.functions.numbers import (
    bin_number,
    exact_mean,
    exact_sum,
    round_half_even,
)
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.models import with_zone_labels
from tripmart.operators.relational import (
    filter_equals,
    explode_records,
    top_n_per_group,
    union_all,
)
from tripmart.operators.rollups import merge_rollup, aggregate_trip_totals

HISTOGRAM_BINS = 20
BIN_WIDTHS = {"fare_amount": 5.0, "tip_amount": 1.0}


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Return up to ``n`` arbitrary rows without a full scan."""
    return df.limit(n)


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(F.count("*").alias("row_count"))


def latest_days(fact: DataFrame, days: int = 30) -> DataFrame:
    """Return trip counts and revenue for the latest pickup dates, in descending date order."""
    totals = aggregate_trip_totals(fact, "pickup_date").withColumn(
        "revenue", round_half_even(F.col("revenue"), 2)
    )
    return totals.orderBy(F.desc("pickup_date")).limit(days)


def revenue_trend(daily: DataFrame) -> DataFrame:
    """Roll up the daily mart to day, week (starting Monday) and month grains."""
    pickup_date = F.col("pickup_date")
    period_starts = {
        "day": pickup_date,
        "week": F.trunc(pickup_date, "week"),
        "month": F.trunc(pickup_date, "month"),
    }
    periods = explode_records(
        [
            {"grain": grain, "period_start": start}
            for grain, start in period_starts.items()
        ]
    )
    return merge_rollup(
        daily.select(periods, "trip_count", "total_revenue"), ["grain", "period_start"]
    )


def borough_summary(fact: DataFrame) -> DataFrame:
    """Return the trip count and average fare per pickup borough, ordered by descending trip count."""
    return (
        fact.groupBy("pickup_borough")
        .agg(
            F.count("*").alias("trips"),
            round_half_even(exact_mean("fare_amount"), 2).alias("avg_fare"),
        )
        .orderBy(F.desc("trips"), "pickup_borough")
    )


def borough_heatmap(fact: DataFrame) -> DataFrame:
    """Aggregate trip counts and revenue by pickup and dropoff borough."""
    return aggregate_trip_totals(fact, "pickup_borough", "dropoff_borough")


def pivot_borough_heatmap(
    heatmap: DataFrame, boroughs: Sequence[str], measure: str = "trips"
) -> DataFrame:
    """Pivot the heatmap to wide format, with one column for each of the given dropoff boroughs."""
    return (
        heatmap.groupBy("pickup_borough")
        .pivot("dropoff_borough", list(boroughs))
        .sum(measure)
    )


def zone_density(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count pickups and dropoffs for every zone that appears in the lookup table or in a trip."""
    endpoints = trips.select(
        F.posexplode(F.array("pickup_zone_id", "dropoff_zone_id")).alias(
            "end", "zone_id"
        )
    )
    counts = endpoints.groupBy("zone_id").agg(
        F.count_if(F.col("end") == 0).alias("pickups"),
        F.count_if(F.col("end") == 1).alias("dropoffs"),
    )
    return (
        zones.select("zone_id", "zone_name", "borough")
        .join(counts, "zone_id", "full")
        .fillna("")
        .fillna(0)
    )


def histogram(
    trips: DataFrame,
    bin_widths: Mapping[str, float] = BIN_WIDTHS,
    group_col: str = "payment_type",
    bins: int = HISTOGRAM_BINS,
    start: float = 0.0,
) -> DataFrame:
    """Count trips per metric, group and bin. Bins 0 and ``bins + 1`` are the underflow and overflow bins."""
    records = []
    for metric, width in bin_widths.items():
        bin_no = bin_number(F.col(metric), width, bins, start)
        records.append({"metric": metric, "bin_no": bin_no, "width": float(width)})
    bin_start = F.when(
        F.col("bin_no") > 0, start + (F.col("bin_no") - 1) * F.min("width")
    )
    return (
        trips.select(group_col, explode_records(records))
        .filter(F.col("bin_no").isNotNull())
        .groupBy("metric", group_col, "bin_no")
        .agg(bin_start.alias("bin_start"), F.count("*").alias("trips"))
    )


def zone_drilldown(fact: DataFrame, zones: DataFrame, service_zone: str) -> DataFrame:
    """Aggregate the pickups in one service zone by zone, day of week and hour."""
    zone_ids = filter_equals(zones, "service_zone", service_zone).select(
        F.col("zone_id").alias("pickup_zone_id")
    )
    return (
        fact.join(broadcast_if_small(zone_ids), "pickup_zone_id", "left_semi")
        .groupBy(
            "pickup_zone_id",
            times.day_of_week("pickup_date").alias("day_of_week"),
            F.hour("pickup_datetime").alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("trips"),
            exact_sum("total_amount").alias("revenue"),
            F.avg("trip_duration_min").alias("avg_duration_min"),
        )
    )


def top_routes(trips: DataFrame, zones: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` zone-to-zone routes by trip count per pickup borough, with their share of its trips."""
    route_cols = ["pickup_zone_id", "dropoff_zone_id"]
    routes = with_zone_labels(
        aggregate_trip_totals(trips, *route_cols), zones, ["pickup"], ["borough"]
    )
    # Each borough's subtotal row ranks ahead of its routes, which avoids a second pass to compute their share.
    group_cols = ["pickup_borough", *route_cols]
    with_subtotals = routes.groupingSets(
        [group_cols, ["pickup_borough"]], *group_cols
    ).agg(F.sum("trips").alias("trips"), exact_sum("revenue").alias("revenue"))
    ranked = top_n_per_group(
        with_subtotals,
        ["pickup_borough"],
        [F.desc("trips"), *route_cols],
        n + 1,
        "place",
    )
    share = F.col("trips") / F.max("trips").over(Window.partitionBy("pickup_borough"))
    rank = (F.col("place") - 1).alias("route_rank")
    return ranked.select(
        "pickup_borough",
        rank,
        *route_cols,
        "trips",
        "revenue",
        share.alias("trip_share")
    ).filter(F.col("route_rank") > 0)


def calendar_revenue(
    daily_zone_totals: DataFrame, dates: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compute revenue per calendar day, including days without trips, by month, weekend flag and service zone.

    ``daily_zone_totals`` holds the trip totals per ``pickup_date`` and ``pickup_zone_id``.
    """
    period_cols = ["pickup_month", "is_weekend"]
    calendar = dates.select(
        F.col("date_day").alias("pickup_date"),
        times.month_key("date_day").alias("pickup_month"),
        "is_weekend",
    )
    day_counts = calendar.groupBy(*period_cols).agg(
        F.count("*").cast("int").alias("calendar_days")
    )
    totals = (
        with_zone_labels(daily_zone_totals, zones, ["pickup"], ["service_zone"])
        .join(calendar, "pickup_date")
        .groupBy(*period_cols, F.col("pickup_service_zone").alias("service_zone"))
        .agg(
            F.sum("trips").alias("trips"),
            exact_sum("revenue").alias("revenue"),
            F.count_distinct("pickup_date").cast("int").alias("active_days"),
        )
    )
    revenue_per_day = (F.col("revenue") / F.col("calendar_days")).alias(
        "revenue_per_day"
    )
    return totals.join(day_counts, period_cols).select(
        *period_cols,
        "service_zone",
        "trips",
        "revenue",
        "calendar_days",
        "active_days",
        revenue_per_day
    )


def mart_freshness(
    marts: Mapping[str, tuple[DataFrame, str | None]], as_of: date
) -> DataFrame:
    """Return the row count, latest date and age of each mart, given as a DataFrame and its date column or None.

    Rows dated after ``as_of`` are counted separately, so an erroneous future date cannot make a stale mart look fresh.
    """

    def compute_freshness(name: str, df: DataFrame, date_col: str | None) -> DataFrame:
        row_date = F.col(date_col) if date_col else F.lit(None).cast("date")
        latest_date = F.max(F.when(row_date <= times.date_literal(as_of), row_date))
        return df.agg(
            F.lit(name).alias("mart"),
            F.count("*").alias("row_count"),
            latest_date.alias("latest_date"),
            F.datediff(times.date_literal(as_of), latest_date).alias("age_days"),
            F.count_if(row_date > times.date_literal(as_of)).alias("future_rows"),
        )

    return union_all(*(compute_freshness(name, *mart) for name, mart in marts.items()))
