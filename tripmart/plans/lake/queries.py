"""Entry points that run the lake jobs on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.times import date_literal
from tripmart.operators.layouts import conform_to_schema
from tripmart.operators.models import stage_trips, with_pickup_date
from tripmart.operators.reconciliation import diff_rows
from tripmart.operators.rollups import aggregate_trip_totals
from tripmart.plans.lake import drift, ingest, reissues, snapshots
from tripmart.schemas import LAKE_TRIPS
from tripmart.sources.catalog import refresh_table
from tripmart.sources.files import parquet_writer
from tripmart.sources.inputs import get_input_path, read_input
from tripmart.sources.scratch import materialize
from tripmart.sources.warehouse import Warehouse

DIFF_COLUMNS = (
    "source_file",
    "pickup_datetime",
    "dropoff_datetime",
    "pu_location_id",
    "do_location_id",
    "trip_distance",
    "total_amount",
)


def ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the eleven-column lake table from the raw files and read it back from the catalog."""
    return ingest.reload_lake(
        Warehouse.scratch(spark), get_input_path(data_dir, "raw_trips"), recreate=True
    )


def seed_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone lookup from its CSV lines and return the staged zones with their line numbers."""
    return ingest.load_zone_lookup(
        Warehouse.scratch(spark), read_input(spark, data_dir, "zone_csv")
    )


def ingest_drifted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files with the old and then the new schema into one table, and read it with the evolved schema."""
    warehouse = Warehouse.scratch(spark)
    for delivery_name in ("raw_trips", "reissued_trips"):
        drift.append_with_schema_evolution(
            warehouse, delivery_name, read_input(spark, data_dir, delivery_name)
        )
    return warehouse.read(drift.EVOLVING_LAKE)


def replace_reissued_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrected files over their earlier versions, and report the outcome for each file."""
    warehouse = Warehouse.scratch(spark)
    reissues.initialize_delivered_table(
        warehouse, read_input(spark, data_dir, "raw_trips")
    )
    return reissues.upsert_and_report(
        warehouse, read_input(spark, data_dir, "reissued_trips")
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that corrected files add to or remove from the lake. Only reissued files are compared."""
    upsert = reissues.FileUpsert(read_input(spark, data_dir, "reissued_trips"))
    target_df = conform_to_schema(
        read_input(spark, data_dir, "raw_trips"), reissues.DELIVERED_SCHEMA
    )
    return diff_rows(upsert.superseded(target_df), upsert.rows, DIFF_COLUMNS)


def refresh_lake_table(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 2, 28)
) -> DataFrame:
    """Summarize an external table loaded up to ``cutoff``, then again after appending later loads and refreshing."""
    warehouse = Warehouse.scratch(spark)
    table_name = warehouse.catalog_name("external_trips")
    table_path = warehouse.path("external_trips")
    raw_df = read_input(spark, data_dir, "raw_trips")
    within_cutoff = F.col("load_date") <= date_literal(cutoff)

    def append_and_refresh(stage: str, df: DataFrame) -> DataFrame:
        parquet_writer(conform_to_schema(df)).mode("append").save(table_path)
        return refresh_table(spark, table_name, table_path, LAKE_TRIPS).agg(
            F.lit(stage).alias("stage"),
            F.count("*").alias("row_count"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )

    before_df = materialize(append_and_refresh("before", raw_df.filter(within_cutoff)))
    return before_df.unionByName(
        append_and_refresh("after", raw_df.filter(~within_cutoff))
    )


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit each load as a snapshot and return the snapshot history with added file and row counts."""
    warehouse = snapshots.commit_loads(
        Warehouse.scratch(spark), read_input(spark, data_dir, "raw_trips")
    )
    return warehouse.read(snapshots.SNAPSHOTS)


def read_as_of(
    spark: SparkSession, data_dir: str, as_of: date = date(2023, 2, 15)
) -> DataFrame:
    """Compare daily trip counts and revenue between the ``as_of`` snapshot and the current snapshot."""
    warehouse = snapshots.commit_loads(
        Warehouse.scratch(spark), read_input(spark, data_dir, "raw_trips")
    )

    def aggregate_daily_totals(snapshot_df: DataFrame, suffix: str) -> DataFrame:
        totals_df = aggregate_trip_totals(
            with_pickup_date(stage_trips(snapshot_df)), "pickup_date"
        )
        return totals_df.toDF("pickup_date", f"trips_{suffix}", f"revenue_{suffix}")

    historical_df = aggregate_daily_totals(
        snapshots.read_snapshot(warehouse, as_of), "then"
    )
    current_df = aggregate_daily_totals(snapshots.read_snapshot(warehouse), "now")
    return historical_df.join(current_df, "pickup_date", "right").fillna(0)
