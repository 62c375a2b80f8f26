"""Train the models behind the ML-based data quality checks and persist them for later runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators import anomalies, learning, models
from tripmart.sources.warehouse import Table, Warehouse

FARE_MODELS = Table("fare_models")
FARE_OUTLIERS = Table("fare_outliers")
ZONE_BOUNDS = Table("zone_bounds")
ANOMALY_MODEL = Table("anomaly_model")
ANOMALOUS_TRIPS = Table("unusual_trips")

BOUNDED_METRICS = ("fare_amount", "trip_distance")


def prepare_training_data(raw_trips: DataFrame) -> DataFrame:
    """Return valid trips with derived measures, keeping the rate code and source file that the fact table omits."""
    return models.with_measures(
        models.with_pickup_date(
            models.stage_trips(raw_trips, ["ratecodeid", "source_file"])
        )
    )


def check_fares(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Write the monthly fare models and their outlier trips, and return the models with an ``outliers`` count."""
    metered_trips = learning.filter_metered_trips(trips)
    txn = warehouse.draft()
    fare_models = txn.replace(FARE_MODELS, learning.fit_fare_models(metered_trips))
    txn.replace(FARE_OUTLIERS, learning.find_fare_outliers(metered_trips, fare_models))
    outlier_counts = (
        txn.publish()
        .read(FARE_OUTLIERS)
        .groupBy("pickup_month")
        .agg(F.count("*").alias("outliers"))
    )
    return (
        warehouse.read(FARE_MODELS)
        .join(outlier_counts, "pickup_month", "left")
        .fillna({"outliers": 0})
    )


def train_zone_bounds(warehouse: Warehouse, trips: DataFrame) -> None:
    """Fit and save the expected fare and distance bounds for each pickup zone."""
    warehouse.replace(
        ZONE_BOUNDS, learning.fit_bounds(trips, ["pickup_zone_id"], BOUNDED_METRICS)
    )


def check_zone_bounds(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Count violations of the saved zone bounds without refitting them."""
    return learning.count_bound_violations(
        trips, warehouse.read(ZONE_BOUNDS), ["pickup_zone_id"], BOUNDED_METRICS
    )


def train_anomaly_model(warehouse: Warehouse, trips: DataFrame) -> None:
    """Fit and save a multivariate anomaly model of distance, duration, fare and tip."""
    warehouse.replace(
        ANOMALY_MODEL,
        anomalies.fit_anomaly_model(anomalies.select_scorable_trips(trips)),
    )


def score_anomalies(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Use the saved anomaly model to score the trips that pass every single-column check."""
    return anomalies.score(
        anomalies.select_scorable_trips(trips), warehouse.read(ANOMALY_MODEL)
    )


def write_anomalous_trips(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Write and return the trips that the saved model flags as anomalous."""
    return warehouse.replace(
        ANOMALOUS_TRIPS,
        score_anomalies(warehouse, trips).filter(anomalies.is_anomalous()),
    )
