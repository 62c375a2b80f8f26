"""The star schema: staged trips and zones, the trip fact, its dimensions and the daily mart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import times
from tripmart.functions import trips as trip
from tripmart.functions.numbers import exact_mean, exact_sum, round_half_even
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.layouts import conform_to_schema, rename_to_lake_columns
from tripmart.schemas import LAKE_TRIPS

TRIP_ENDPOINTS = ("pickup", "dropoff")

STAGED_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pickup_zone_id",
    "dropoff_zone_id",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "vendor_id",
)

LABEL_COLUMNS = (
    "pickup_zone_name",
    "pickup_borough",
    "dropoff_zone_name",
    "dropoff_borough",
)

FACT_COLUMNS = (
    "pickup_date",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "pickup_zone_id",
    "dropoff_zone_id",
    *LABEL_COLUMNS,
    "payment_type",
    "vendor_id",
    "trip_duration_min",
    "tip_pct",
    "avg_speed_mph",
)


def select_trip_columns(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Map raw or lake rows to the staging schema without filtering. Null zone ids default to 0.

    ``keep`` lists additional columns to pass through, such as ``source_file``.
    """
    dtypes = dict(rename_to_lake_columns(rows).dtypes) if keep else {}
    conformed = conform_to_schema(
        rows, {**LAKE_TRIPS, **{name: dtypes[name] for name in keep}}
    )
    zone_ids = {
        "pickup_zone_id": F.coalesce("pu_location_id", F.lit(0)),
        "dropoff_zone_id": F.coalesce("do_location_id", F.lit(0)),
    }
    return conformed.withColumns(zone_ids).select(*STAGED_COLUMNS, *keep)


def stage_trips(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stage valid trips from raw or lake rows. Duplicates, negative durations and negative fares are retained."""
    return select_trip_columns(
        rename_to_lake_columns(rows).filter(trip.is_valid()), keep
    )


def stage_zones(lookup: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Map the zone lookup to the staging schema, dropping rows with a null id."""
    return lookup.filter(F.col("locationid").isNotNull()).select(
        *keep,
        F.col("locationid").alias("zone_id"),
        "borough",
        F.col("zonename").alias("zone_name"),
        "service_zone",
    )


def with_pickup_date(trips: DataFrame) -> DataFrame:
    """Add ``pickup_date``, the trip's reporting date."""
    return trips.withColumn("pickup_date", F.to_date("pickup_datetime"))


def with_pickup_month(trips: DataFrame) -> DataFrame:
    """Add the ``pickup_month`` partition column."""
    return trips.withColumn("pickup_month", times.month_key("pickup_date"))


def with_measures(trips: DataFrame) -> DataFrame:
    """Add each trip's duration, tip percentage and average speed."""
    with_duration = trips.withColumns(
        {"trip_duration_min": trip.duration_minutes(), "tip_pct": trip.tip_pct()}
    )
    return with_duration.withColumn("avg_speed_mph", trip.speed_mph())


def with_zone_labels(
    rows: DataFrame,
    zones: DataFrame,
    endpoints: Sequence[str] = TRIP_ENDPOINTS,
    labels: Sequence[str] = ("zone_name", "borough"),
    unmatched: str | None = "",
) -> DataFrame:
    """Look up ``<endpoint>_<label>`` by ``<endpoint>_zone_id``. Unknown zones and null labels get ``unmatched``."""
    lookup = broadcast_if_small(zones.select("zone_id", *labels))
    output_columns: list = list(rows.columns)
    for endpoint in endpoints:
        label_columns = [f"{endpoint}_{label}" for label in labels]
        rows = rows.join(
            lookup.toDF(f"{endpoint}_zone_id", *label_columns),
            f"{endpoint}_zone_id",
            "left",
        )
        output_columns += [
            F.coalesce(name, F.lit(unmatched)).alias(name) for name in label_columns
        ]
    return rows.select(*output_columns)


def enrich_trips(
    staged: DataFrame, zones: DataFrame, unmatched: str | None = ""
) -> DataFrame:
    """Add derived measures and pickup and dropoff zone labels to staged trips."""
    return with_zone_labels(with_measures(staged), zones, unmatched=unmatched)


def trip_fact(enriched: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the fact table: one row per enriched trip, with its pickup date."""
    return with_pickup_date(enriched).select(*FACT_COLUMNS, *keep)


def zone_dimension(zones: DataFrame) -> DataFrame:
    """Build the zone dimension: one row per staged zone. Zones with the same name are not merged."""
    return zones.select("zone_id", "zone_name", "borough", "service_zone")


def date_dimension(dated: DataFrame) -> DataFrame:
    """Build the date dimension: one row per day from the first to the last ``pickup_date``, empty for empty input."""
    date_range = dated.agg(
        F.min("pickup_date").alias("first"), F.max("pickup_date").alias("last")
    )
    day = F.col("date_day")
    return date_range.select(
        F.explode(F.sequence("first", "last")).alias("date_day")
    ).withColumns(
        {
            "year": F.year(day),
            "month": F.month(day),
            "day_of_week": times.day_of_week(day),
            "day_of_month": F.dayofmonth(day),
            "quarter": F.quarter(day),
            "is_weekend": times.is_weekend(day),
            "month_name": times.month_name(day),
            "day_name": times.day_name(day),
        }
    )


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Aggregate trip counts, revenue and rounded averages for each day that has trips."""
    return fact.groupBy("pickup_date").agg(
        F.count("*").alias("trip_count"),
        exact_sum("fare_amount").alias("total_fare"),
        exact_sum("tip_amount").alias("total_tips"),
        exact_sum("total_amount").alias("total_revenue"),
        round_half_even(exact_mean("trip_distance"), 4).alias("avg_trip_distance"),
        round_half_even(F.avg("trip_duration_min"), 2).alias("avg_trip_duration_min"),
        round_half_even(F.avg("tip_pct"), 2).alias("avg_tip_pct"),
    )
