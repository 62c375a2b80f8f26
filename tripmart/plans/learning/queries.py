"""Entry points for the ML-based data quality checks, run on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.times import date_literal
from tripmart.operators.anomalies import FEATURES
from tripmart.operators.learning import forecast_by_weekday
from tripmart.operators.models import with_zone_labels
from tripmart.operators.ordered import with_running_aggregates
from tripmart.plans.base import read_staged_zones, read_valid_trips
from tripmart.plans.learning import training
from tripmart.sources.inputs import read_input
from tripmart.sources.warehouse import Warehouse


def learn_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of metered fare on distance and duration for each month, and count its outliers."""
    trips = training.prepare_training_data(read_input(spark, data_dir, "raw_trips"))
    return training.check_fares(Warehouse.scratch(spark), trips)


def learn_range_bounds(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 2, 28)
) -> DataFrame:
    """Fit per-zone fare and distance bounds on loads up to ``cutoff``, and validate later loads against them."""
    warehouse = Warehouse.scratch(spark)
    trips = read_valid_trips(spark, data_dir, ["load_date"])
    in_training_set = F.col("load_date") <= date_literal(cutoff)
    training.train_zone_bounds(warehouse, trips.filter(in_training_set))
    return training.check_zone_bounds(warehouse, trips.filter(~in_training_set))


def forecast_daily_trips(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 1, 1),
    last_day: date = date(2023, 3, 17),
    horizon_days: int = 14,
) -> DataFrame:
    """Return forecast and actual daily trip counts per borough for the days after the training window."""
    trips = with_zone_labels(
        read_valid_trips(spark, data_dir),
        read_staged_zones(spark, data_dir),
        ["pickup"],
        ["borough"],
    )
    return forecast_by_weekday(
        trips, "pickup_borough", first_day, last_day, horizon_days
    )


def score_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the anomalous trips that pass every single-column check, and rank them by score within each borough."""
    warehouse = Warehouse.scratch(spark)
    trips = training.prepare_training_data(read_input(spark, data_dir, "raw_trips"))
    training.train_anomaly_model(warehouse, trips)
    anomalous_trips = training.write_anomalous_trips(warehouse, trips)
    scored = with_zone_labels(
        anomalous_trips, read_staged_zones(spark, data_dir), ["pickup"]
    )
    detail_columns = [
        "source_file",
        "pickup_datetime",
        "pickup_zone_name",
        "segment",
        *FEATURES,
    ]
    # Use narrow buckets because most scores are just above the threshold.
    score_bucket = F.floor(F.col("score") * -1000)
    rank_increment = F.lit(1).cast("bigint")
    ranked = with_running_aggregates(
        scored,
        ["pickup_borough"],
        [F.desc("score"), *detail_columns],
        score_bucket,
        F.sum,
        {"anomaly_rank": rank_increment},
    )
    return ranked.select(
        "pickup_borough",
        "anomaly_rank",
        *detail_columns,
        "score",
        "odd_feature",
        "expected_value"
    )
