"""Queries that run the streaming jobs to completion on input tables replayed as micro-batches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.times import date_literal
from tripmart.operators.messages import OFFSET_KEY, with_feed_alert
from tripmart.operators.relational import union_all
from tripmart.operators.runs import derive_run_states
from tripmart.plans.base import read_staged_zones
from tripmart.sources.inputs import get_input_path, read_input
from tripmart.sources.warehouse import Warehouse
from tripmart.streaming import jobs, merged_fact
from tripmart.streaming.feeds import replay_as_stream
from tripmart.streaming.sink import StreamJob


def _replay_input(
    spark: SparkSession, data_dir: str, name: str, job: StreamJob
) -> Warehouse:
    return job.catch_up(
        Warehouse.scratch(spark),
        replay_as_stream(spark, get_input_path(data_dir, name), job.reads),
    )


def _replay_and_compact(
    spark: SparkSession, data_dir: str, name: str, job: StreamJob
) -> DataFrame:
    """Replay an input through the job and return its single output table, compacted to one row per key."""
    (target,) = job.outputs
    return target.compact(_replay_input(spark, data_dir, name, job))


def incremental_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily revenue rollup incrementally from batches of raw trips."""
    return _replay_and_compact(
        spark, data_dir, "raw_trips", jobs.build_revenue_rollup_job()
    )


def stream_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one enriched fact row for each valid message in the live feed."""
    job = jobs.build_feed_job(jobs.LIVE_FACT, zones=read_staged_zones(spark, data_dir))
    return jobs.LIVE_FACT.read(
        _replay_input(spark, data_dir, "trip_messages", job)
    ).drop("pickup_month")


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live feed's invalid messages with their rejection reasons."""
    return jobs.DEAD_LETTERS.read(
        _replay_input(
            spark, data_dir, "trip_messages", jobs.build_feed_job(jobs.DEAD_LETTERS)
        )
    )


def stream_upsert_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each trip event after upserting retries and tip settlements."""
    return _replay_and_compact(
        spark, data_dir, "trip_messages", jobs.build_feed_job(jobs.CURRENT_TRIPS)
    ).drop(*OFFSET_KEY)


def stream_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly pickups and revenue per zone from the live feed."""
    job = jobs.build_feed_job(
        jobs.ZONE_DEMAND, zones=read_staged_zones(spark, data_dir)
    )
    return _replay_and_compact(spark, data_dir, "trip_messages", job)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed quality metrics per arrival date, with an alert on days when over 5% of messages are bad."""
    return with_feed_alert(
        _replay_and_compact(
            spark, data_dir, "trip_messages", jobs.build_feed_job(jobs.FEED_HEALTH)
        )
    )


def stream_feed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update all five feed tables from one stream, and return each table's row and message counts."""
    job = jobs.build_feed_job(
        *jobs.FEED_TABLES, zones=read_staged_zones(spark, data_dir)
    )
    warehouse = _replay_input(spark, data_dir, "trip_messages", job)
    message_count_cols = {
        jobs.ZONE_DEMAND: F.col("trips"),
        jobs.FEED_HEALTH: F.col("messages"),
    }
    totals = (
        target.read(warehouse).agg(
            F.lit(target.table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum(message_count_cols.get(target, F.lit(1)))).alias(
                "messages"
            ),
        )
        for target in jobs.FEED_TABLES
    )
    return union_all(*totals)


def stream_run_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state and duration of each job run after all its events have been processed."""
    return derive_run_states(
        _replay_and_compact(
            spark, data_dir, "run_events", jobs.build_run_progress_job()
        )
    )


def merge_feed_into_fact(
    spark: SparkSession,
    data_dir: str,
    arrivals: Sequence[date] = (date(2023, 1, 23), date(2023, 3, 13)),
) -> DataFrame:
    """Return file-sourced trips merged with the live trips they do not supersede, loading files between batches."""
    raw_df = read_input(spark, data_dir, "raw_trips")
    zones = read_staged_zones(spark, data_dir)

    def get_available_trips(batch_id: int) -> DataFrame:
        return raw_df.filter(
            F.col("load_date")
            <= date_literal(arrivals[min(batch_id, len(arrivals) - 1)])
        )

    warehouse = _replay_input(
        spark,
        data_dir,
        "trip_messages",
        merged_fact.build_merged_fact_job(zones, get_available_trips),
    )
    merged_fact.ingest_new_files(warehouse, raw_df, zones)
    key_cols = [
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_zone_id",
        "dropoff_zone_id",
    ]
    measure_cols = [
        "trip_distance",
        "trip_duration_min",
        "fare_amount",
        "tip_amount",
        "total_amount",
    ]
    fact_df = warehouse.read(merged_fact.MERGED_FACT)
    return fact_df.select(
        "origin",
        "event_id",
        *key_cols,
        "pickup_borough",
        "dropoff_borough",
        *measure_cols
    )
