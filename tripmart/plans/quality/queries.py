"""Entry points that run the data quality checks and jobs on a directory of input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import trips as trip
from tripmart.functions.times import seconds_between
from tripmart.operators import (
    checks,
    distributions,
    health,
    models,
    profiles,
    result_history,
    rules,
)
from tripmart.operators.layouts import conform_to_schema
from tripmart.operators.messages import OFFSET_KEY, find_offset_gaps, parse_messages
from tripmart.operators.reconciliation import reconcile_trips
from tripmart.operators.relational import union_all
from tripmart.operators.sampling import sample_failures
from tripmart.operators.zones import parse_zone_lines
from tripmart.plans.base import (
    read_trips_with_measures,
    read_staged_zones,
    read_valid_trips,
)
from tripmart.plans.marts.build import (
    DAILY_REVENUE,
    FACT,
    TRIP_MODELS,
    define_models,
    write_fact,
)
from tripmart.plans.quality import checkpoints, model_tests, quarantine, sketches
from tripmart.schemas import DELIVERY_METADATA, LAKE_TRIPS, select_schema
from tripmart.sources.inputs import read_input
from tripmart.sources.scratch import materialize
from tripmart.sources.warehouse import Warehouse

# Documented code values for each raw column.
ACCEPTED_CODES = {
    "vendorid": (1, 2),
    "payment_type": (1, 2, 3, 4, 5, 6),
    "ratecodeid": (1, 2, 3, 4, 5, 6),
    "store_and_fwd_flag": ("Y", "N"),
}

# Expected (min, max) for each fare percentile within a load.
FARE_QUANTILE_RANGES = {
    5: (4, 9),
    25: (8, 14),
    50: (12, 16),
    75: (18, 30),
    95: (45, 75),
}


def run_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 24 model tests, assign statuses by severity, and return the rows appended to the test log."""
    warehouse = Warehouse.scratch(spark)
    model_dfs = define_models(
        read_input(spark, data_dir, "raw_trips"),
        read_input(spark, data_dir, "taxi_zones"),
    )
    # The three trip models have the same rows, so their tests can share one materialized DataFrame.
    trips = materialize(read_trips_with_measures(spark, data_dir))
    model_dfs |= {
        **dict.fromkeys(TRIP_MODELS, trips),
        DAILY_REVENUE.name: materialize(models.daily_revenue(trips)),
    }
    return model_tests.run_and_log_tests(warehouse, model_dfs).drop("run_at")


def physics_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, run the distance and duration range checks, and store the results."""
    warehouse = Warehouse.scratch(spark)
    write_fact(warehouse, read_trips_with_measures(spark, data_dir))
    return checkpoints.run_range_checkpoint(warehouse, FACT)


def run_rule_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the suites in the rules table on the fact table, and return the status of every rule and suite."""
    suite_rules = read_input(spark, data_dir, "suite_rules")
    return checkpoints.run_rule_checkpoint(
        Warehouse.scratch(spark), read_trips_with_measures(spark, data_dir), suite_rules
    )


def zone_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the updated zone lookup, and count the trips that joining it would duplicate or leave unlabeled."""
    zone_updates = models.stage_zones(
        parse_zone_lines(read_input(spark, data_dir, "zone_csv"))
    )
    return checkpoints.run_zone_lookup_checkpoint(
        Warehouse.scratch(spark), zone_updates, read_valid_trips(spark, data_dir)
    )


def check_distance_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every trip distance is between 0 and 200 miles, without storing the result."""
    range_rule = ("trip_distance", *trip.DISTANCE_RANGE_MILES)
    return rules.check_between(read_valid_trips(spark, data_dir), [range_rule]).drop(
        "suite_success"
    )


def check_duration_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every trip duration is between 0 and 500 minutes, without storing the result."""
    range_rule = ("trip_duration_min", *trip.DURATION_RANGE_MINUTES)
    return rules.check_between(
        read_trips_with_measures(spark, data_dir), [range_rule]
    ).drop("suite_success")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a null timestamp, zone or total, before staging drops them or fills in the zone."""
    required_columns = [
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_zone_id",
        "dropoff_zone_id",
        "total_amount",
    ]
    raw_trips = conform_to_schema(
        read_input(spark, data_dir, "raw_trips"), {**DELIVERY_METADATA, **LAKE_TRIPS}
    ).withColumnsRenamed(
        {"pu_location_id": "pickup_zone_id", "do_location_id": "dropoff_zone_id"}
    )
    return checks.check_not_null(
        raw_trips.select("source_file", *required_columns), required_columns
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event ids that appear in more than one message, ignoring redeliveries of the same offset."""
    messages = parse_messages(
        read_input(spark, data_dir, "trip_messages"), ["event_id"]
    )
    distinct_messages = messages.select(*OFFSET_KEY, "event_id").distinct()
    return checks.check_unique(distinct_messages, "event_id").withColumnRenamed(
        "copies", "messages"
    )


def check_compound_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips by the composite key of vendor, timestamps and zones."""
    return checks.find_duplicate_trips(
        read_valid_trips(spark, data_dir, ["source_file"])
    )


def check_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trips with more than ten passengers, from the original files and every reissued version."""
    input_dfs = (
        read_input(spark, data_dir, name) for name in ("raw_trips", "reissued_trips")
    )
    trips = union_all(*(models.stage_trips(df, ["source_file"]) for df in input_dfs))
    return checks.check_passenger_count(trips, keep=["source_file"])


def check_plausible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips without a positive duration, or with a speed above 100 mph."""
    return checks.check_plausible(read_trips_with_measures(spark, data_dir))


def check_physics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a negative duration or a speed above 150 mph."""
    return checks.check_physical_limits(read_trips_with_measures(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickup and dropoff zone ids that are missing from the zone dimension."""
    trips = read_valid_trips(spark, data_dir)
    zones = read_staged_zones(spark, data_dir)
    orphan_keys = checks.check_relationships(
        trips, ["pickup_zone_id", "dropoff_zone_id"], zones, "zone_id"
    )
    return orphan_keys.withColumnRenamed("row_count", "trips")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return undocumented vendor, payment, rate and flag codes with their trip counts."""
    trips = read_valid_trips(spark, data_dir, ["ratecodeid", "store_and_fwd_flag"])
    invalid_codes = checks.check_accepted_values(
        trips.withColumnRenamed("vendor_id", "vendorid"), ACCEPTED_CODES
    )
    return invalid_codes.withColumnRenamed("row_count", "trips")


def check_pair_greater(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose dropoff is not after their pickup, with the gap in seconds."""
    pickup_col = "pickup_datetime"
    dropoff_col = "dropoff_datetime"
    violations = checks.check_pair_greater(
        read_valid_trips(spark, data_dir), dropoff_col, pickup_col
    )
    return violations.select(
        "vendor_id",
        pickup_col,
        dropoff_col,
        seconds_between(pickup_col, dropoff_col).alias("gap_seconds"),
    )


def check_total_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per load and vendor, trips whose total differs from the sum of their charges by more than a cent."""
    trips = read_valid_trips(spark, data_dir, ["load_date", *checks.SURCHARGE_COLUMNS])
    return checks.check_total_components(trips, ["load_date", "vendor_id"])


def check_quantiles(
    spark: SparkSession,
    data_dir: str,
    ranges: Mapping[int, tuple[float, float]] = FARE_QUANTILE_RANGES,
) -> DataFrame:
    """Check that each load's exact fare quantiles are within their expected ranges."""
    trips = read_valid_trips(spark, data_dir, ["load_date"])
    return distributions.check_quantiles(trips, ["load_date"], "fare_amount", ranges)


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each load's row count is within 5% of the previous load's."""
    return checks.check_load_sizes(read_input(spark, data_dir, "raw_trips"))


def check_rolling_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per day, fares more than three standard deviations from the mean of the previous seven days."""
    return distributions.check_rolling_bounds(
        read_valid_trips(spark, data_dir), "pickup_date", "fare_amount"
    )


def check_fare_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in the fare distribution between consecutive loads and flag drift."""
    drift = distributions.detect_distribution_drift(
        read_valid_trips(spark, data_dir, ["load_date"]), "load_date", "fare_amount"
    )
    return drift.withColumnsRenamed(
        {
            "previous_day": "previous_load",
            "size": "fares",
            "previous_size": "previous_fares",
        }
    )


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw rows into staged and quarantine tables, and return the rejected rows with their reasons."""
    warehouse = quarantine.quarantine_rows(
        Warehouse.scratch(spark), read_input(spark, data_dir, "raw_trips")
    )
    trip_schema = select_schema(
        LAKE_TRIPS,
        "pickup_datetime",
        "dropoff_datetime",
        "trip_distance",
        "total_amount",
    )
    return conform_to_schema(
        warehouse.read(quarantine.REJECTED_TRIPS),
        {"source_file": "string", **trip_schema, "reason": "string"},
    )


def file_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each source file, load those that do not fail, and report the accepted row count per file."""
    raw_trips = read_input(spark, data_dir, "raw_trips")
    warehouse = quarantine.validate_and_load_files(
        Warehouse.scratch(spark), raw_trips, read_staged_zones(spark, data_dir)
    )
    accepted_counts = (
        warehouse.read(quarantine.ACCEPTED_TRIPS)
        .groupBy("source_file")
        .agg(F.count("*").alias("admitted_rows"))
    )
    return (
        warehouse.read(quarantine.FILE_GRADES)
        .join(accepted_counts, "source_file", "left")
        .fillna(0)
    )


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failures of each row-level check per load and vendor."""
    return health.build_quality_scorecard(read_input(spark, data_dir, "raw_trips"))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of every numeric raw column."""
    return profiles.profile_columns(read_input(spark, data_dir, "raw_trips"))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-load and cumulative distinct counts for five raw columns from stored HLL sketches."""
    raw_trips = read_input(spark, data_dir, "raw_trips")
    return sketches.update_distinct_profile(Warehouse.scratch(spark), raw_trips)


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fare quantiles per pickup zone using bounded-size sketches."""
    percentiles = (5, 25, 50, 75, 95, 99)
    estimates = profiles.approx_quantiles(
        read_valid_trips(spark, data_dir),
        ["pickup_zone_id"],
        "fare_amount",
        percentiles,
    )
    return estimates.withColumnRenamed("size", "fares")


def sample_failing_rows(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of the trips that fail each row-level check, for the validation report."""
    failure_conditions = {
        "implausible": trip.implausible(),
        "impossible": trip.impossible(),
        "distance_range": trip.distance_out_of_range(),
        "duration_range": trip.duration_out_of_range(),
    }
    output_columns = [
        "source_file",
        "pickup_datetime",
        "dropoff_datetime",
        "trip_distance",
    ]
    return sample_failures(
        read_trips_with_measures(spark, data_dir, ["source_file"]),
        failure_conditions,
        output_columns,
        size,
        seed,
    )


def reconcile_feed_with_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the live feed with the source files, reporting matched, missing and price-mismatched trips per day."""
    feed_trips = models.stage_trips(
        parse_messages(read_input(spark, data_dir, "trip_messages"))
    )
    return reconcile_trips(feed_trips, read_valid_trips(spark, data_dir))


def feed_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing from the live feed."""
    return find_offset_gaps(read_input(spark, data_dir, "trip_messages"))


def summarize_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pass, warn and fail counts per test run and model."""
    return result_history.summarize_results(read_input(spark, data_dir, "test_log"))


def latest_test_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest result of each test and when it last passed."""
    return result_history.get_latest_status(read_input(spark, data_dir, "test_log"))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failing runs in the test log into incidents, and report when each ended."""
    return result_history.failure_streaks(read_input(spark, data_dir, "test_log"))


def validation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every load with all suites, and return each suite's runs with failure counts and a latest-run flag."""
    warehouse = Warehouse.scratch(spark)
    load_dates = read_input(spark, data_dir, "raw_trips").select("load_date").distinct()
    fact = read_trips_with_measures(spark, data_dir, ["load_date"])
    checkpoints.validate_loads(
        warehouse, fact, load_dates, read_input(spark, data_dir, "suite_rules")
    )
    return checkpoints.validation_history(warehouse).drop("run_id")
