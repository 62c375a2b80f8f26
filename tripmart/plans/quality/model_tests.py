"""Define and run the 24 data tests for the star schema models, and log their results."""

from datetime import datetime

from pyspark.sql import DataFrame

from tripmart.functions import trips as trip
from tripmart.functions.times import timestamp_literal, utc_now
from tripmart.operators.reconciliation import reconcile_daily_counts
from tripmart.operators.suites import (
    Models,
    QueryTest,
    RowTest,
    not_null,
    run_suite,
    unique,
)
from tripmart.schemas import TEST_LOG
from tripmart.sources.inputs import create_dataframe
from tripmart.sources.warehouse import Table, Warehouse

TEST_RESULT_LOG = Table("test_log")

MODEL_TESTS = (
    *not_null(
        "stg_taxi_trips",
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_zone_id",
        "total_amount",
    ),
    *not_null("stg_taxi_zones", "zone_id", "zone_name"),
    unique("stg_taxi_zones", "zone_id"),
    *not_null("int_trips_enriched", "trip_duration_min"),
    RowTest("int_trips_enriched", "passenger_limit", trip.too_many_passengers),
    RowTest("int_trips_enriched", "trip_physics", trip.impossible, severity="warn"),
    *not_null("dim_zones", "zone_id", "borough"),
    unique("dim_zones", "zone_id"),
    *not_null(
        "fct_trips",
        "pickup_date",
        "pickup_zone_id",
        "dropoff_zone_id",
        "total_amount",
        "trip_duration_min",
    ),
    RowTest("fct_trips", "trip_plausible", trip.implausible, severity="warn"),
    *not_null("agg_daily_revenue", "pickup_date", "trip_count", "total_revenue"),
    unique("agg_daily_revenue", "pickup_date"),
    QueryTest(
        "agg_daily_revenue",
        "daily_counts",
        lambda models: reconcile_daily_counts(
            models["fct_trips"], models["agg_daily_revenue"]
        ),
    ),
)


def to_log_rows(results: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Convert test results to the log schema, adding ``run_at`` (default: now) truncated to the second."""
    run_timestamp = timestamp_literal((run_at or utc_now()).replace(microsecond=0))
    return results.withColumn("run_at", run_timestamp).select(*TEST_LOG)


def run_and_log_tests(
    warehouse: Warehouse, models: Models, run_at: datetime | None = None
) -> DataFrame:
    """Run all tests without stopping on failure, append the results to the log, and return the logged rows."""
    txn = warehouse.draft()
    logged_rows = txn.append(
        TEST_RESULT_LOG, to_log_rows(run_suite(models, MODEL_TESTS), run_at)
    ).collect()
    txn.publish()
    return create_dataframe(warehouse.spark, logged_rows, TEST_LOG)
