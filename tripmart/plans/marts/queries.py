"""Entry points that run the star schema jobs on a directory of input tables."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.times import date_literal
from tripmart.operators import models
from tripmart.operators.relational import union_all
from tripmart.operators.rollups import aggregate_trip_totals
from tripmart.operators.zones import parse_zone_lines, count_trips_per_zone
from tripmart.plans.base import (
    read_fact_trips,
    read_trips_with_measures,
    read_staged_zones,
    read_valid_trips,
)
from tripmart.plans.lake.reissues import FileUpsert
from tripmart.plans.marts import gate, maintenance
from tripmart.plans.marts.build import (
    DAILY_REVENUE,
    DIM_DATES,
    DIM_ZONES,
    FACT,
    REVENUE_ROLLUP,
    attach_rollup,
    build_models,
    compute_control_totals,
    summarize_catalog_marts,
    write_fact,
)
from tripmart.plans.marts.refresh import RefreshJob, build_refresh_report
from tripmart.sources.catalog import create_temp_view
from tripmart.sources.inputs import get_input_path, read_input
from tripmart.sources.scratch import materialize
from tripmart.sources.warehouse import Warehouse


def _is_refund_or_before(first_day: date) -> Column:
    return (F.col("fare_amount") < 0) | (F.col("pickup_date") < date_literal(first_day))


def _snapshot_stage(stage: str, df: DataFrame) -> DataFrame:
    """Label the rows with their stage and materialize them before a later stage modifies the source tables."""
    return materialize(df.select(F.lit(stage).alias("stage"), "*"))


def stg_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the valid trips, with standardized column names, as the view ``stg_taxi_trips``."""
    return create_temp_view(
        models.stage_trips(read_input(spark, data_dir, "raw_trips")), "stg_taxi_trips"
    )


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged trips with their measures and zone labels as the view ``int_trips_enriched``."""
    enriched = models.enrich_trips(
        stg_trips(spark, data_dir), read_staged_zones(spark, data_dir)
    )
    return create_temp_view(enriched, "int_trips_enriched")


def fct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, partitioned by pickup month and sorted by date and pickup zone, and read it back."""
    fact = models.trip_fact(enrich_trips(spark, data_dir))
    return write_fact(Warehouse.scratch(spark), fact).select(*models.FACT_COLUMNS)


def dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the zone dimension and read it back."""
    zones = create_temp_view(read_staged_zones(spark, data_dir), "stg_taxi_zones")
    return Warehouse.scratch(spark).replace(DIM_ZONES, models.zone_dimension(zones))


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a date dimension covering every day in the pickup date range and read it back."""
    return Warehouse.scratch(spark).replace(
        DIM_DATES, models.date_dimension(read_valid_trips(spark, data_dir))
    )


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily revenue mart and read it back."""
    return Warehouse.scratch(spark).replace(
        DAILY_REVENUE, models.daily_revenue(read_trips_with_measures(spark, data_dir))
    )


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three views and four tables without running tests, and return control totals for each."""
    raw_trips = read_input(spark, data_dir, "raw_trips")
    zone_lookup = read_input(spark, data_dir, "taxi_zones")
    return compute_control_totals(
        build_models(Warehouse.scratch(spark), raw_trips, zone_lookup)
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest, build, tests and lineage end to end, and report the status and row count of each table."""
    job = RefreshJob(Warehouse.scratch(spark))
    outcomes = job.run(
        get_input_path(data_dir, "raw_trips"), read_input(spark, data_dir, "taxi_zones")
    )
    return build_refresh_report(spark, outcomes)


def gated_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run write-audit-publish before and after upserting the corrected files, and report both attempts."""
    warehouse = Warehouse.scratch(spark)
    raw_trips = read_input(spark, data_dir, "raw_trips")
    zones = read_staged_zones(spark, data_dir)
    gate.write_audit_publish(warehouse, raw_trips, zones)
    gate.write_audit_publish(
        warehouse,
        FileUpsert(read_input(spark, data_dir, "reissued_trips")).applied_to(raw_trips),
        zones,
    )
    return warehouse.read(gate.PUBLISH_ATTEMPTS).drop("failed_tests")


def incremental_fact_load(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 2, 28)
) -> DataFrame:
    """Run three fact loads (up to the cutoff, the remainder, a no-op replay) and return totals by month and load."""
    warehouse = Warehouse.scratch(spark)
    raw_trips = read_input(spark, data_dir, "raw_trips")
    zones = read_staged_zones(spark, data_dir)
    for batch in (
        raw_trips.filter(F.col("load_date") <= date_literal(cutoff)),
        raw_trips,
        raw_trips,
    ):
        maintenance.load_new_trips(warehouse, batch, zones)
    return aggregate_trip_totals(warehouse.read(FACT), "pickup_month", "load_date")


def delete_bad_trips(
    spark: SparkSession, data_dir: str, first_day: date = date(2023, 1, 1)
) -> DataFrame:
    """Delete fact rows with a negative fare or a pickup before ``first_day``, and report the effect per month."""
    warehouse = Warehouse.scratch(spark)
    fact = write_fact(warehouse, read_trips_with_measures(spark, data_dir))
    warehouse.replace(DAILY_REVENUE, models.daily_revenue(fact))
    delete_condition = _is_refund_or_before(first_day)
    counts = F.count("*").alias("rows_before"), F.count_if(delete_condition).alias(
        "rows_deleted"
    )
    counts_before = materialize(fact.groupBy("pickup_month").agg(*counts))
    maintenance.delete_trips(warehouse, delete_condition)
    totals_after = aggregate_trip_totals(warehouse.read(FACT), "pickup_month").toDF(
        "pickup_month", "rows_after", "revenue_after"
    )
    return counts_before.join(totals_after, "pickup_month", "left").fillna(0)


def upsert_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the updated zone lookup, relabel the fact table, and return each zone's merge outcome and trip count."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        DIM_ZONES, models.zone_dimension(read_staged_zones(spark, data_dir))
    )
    write_fact(warehouse, read_fact_trips(spark, data_dir))
    zone_updates = models.stage_zones(
        parse_zone_lines(read_input(spark, data_dir, "zone_csv")), keep=["line_no"]
    )
    merged = maintenance.upsert_zone_dimension(warehouse, zone_updates)
    return merged.join(
        count_trips_per_zone(warehouse.read(FACT)), "zone_id", "left"
    ).fillna({"trips": 0})


def serve_named_marts(
    spark: SparkSession,
    data_dir: str,
    cutoffs: tuple[date, date] = (date(2023, 1, 31), date(2023, 2, 28)),
    first_day: date = date(2023, 1, 1),
) -> DataFrame:
    """Summarize the catalog's marts from a separate session after each of two builds, a load and a delete."""
    warehouse = Warehouse.scratch(spark)
    snapshots = []
    raw_trips = read_input(spark, data_dir, "raw_trips")
    zone_lookup = read_input(spark, data_dir, "taxi_zones")

    def snapshot_totals(stage: str) -> None:
        totals = summarize_catalog_marts(spark.newSession(), warehouse.database).select(
            F.lit(stage).alias("stage"), "*"
        )
        snapshots.append(spark.createDataFrame(totals.toArrow(), totals.schema))

    for stage, cutoff in zip(("built", "rebuilt"), cutoffs):
        build_models(
            warehouse,
            raw_trips.filter(F.col("load_date") <= date_literal(cutoff)),
            zone_lookup,
        )
        snapshot_totals(stage)
    maintenance.load_new_trips(warehouse, raw_trips, models.stage_zones(zone_lookup))
    snapshot_totals("loaded")
    maintenance.delete_trips(warehouse, _is_refund_or_before(first_day))
    snapshot_totals("deleted")
    return union_all(*snapshots)


def load_fact_and_rollup(
    spark: SparkSession, data_dir: str, first_load: date = date(2023, 3, 6)
) -> DataFrame:
    """Compare the rollup with daily fact counts after a build, loading one file, loading all files, and a replay."""
    warehouse = Warehouse.scratch(spark)
    raw_trips = read_input(spark, data_dir, "raw_trips")
    zone_lookup = read_input(spark, data_dir, "taxi_zones")
    next_load = raw_trips.filter(F.col("load_date") == date_literal(first_load))
    first_file = next_load.filter(
        F.col("source_file") == next_load.agg(F.min("source_file")).first()[0]
    )

    def join_rollup_with_fact_counts() -> DataFrame:
        fact_counts = (
            warehouse.read(FACT)
            .groupBy("pickup_date")
            .agg(F.count("*").alias("fact_trips"))
        )
        return REVENUE_ROLLUP.read(warehouse).join(fact_counts, "pickup_date", "right")

    build_models(
        warehouse,
        raw_trips.filter(F.col("load_date") < date_literal(first_load)),
        zone_lookup,
        [FACT.name],
    )
    attach_rollup(warehouse)
    snapshots = [_snapshot_stage("built", join_rollup_with_fact_counts())]
    for stage, batch in {
        "first_file": first_file,
        "all_files": raw_trips,
        "replayed": raw_trips,
    }.items():
        maintenance.load_new_trips(warehouse, batch, models.stage_zones(zone_lookup))
        snapshots.append(_snapshot_stage(stage, join_rollup_with_fact_counts()))
    return union_all(*snapshots)
