"""Streaming jobs and their target tables. No job sets a watermark, so late-arriving trips are never dropped."""

from functools import partial

from pyspark.sql import DataFrame

from tripmart.operators import messages, models, runs
from tripmart.operators.rollups import merge_rollup, compute_revenue_partials
from tripmart.operators.zones import require_unique_ids
from tripmart.plans.marts.build import FACT, REVENUE_ROLLUP
from tripmart.schemas import RAW_TRIPS, RUN_EVENTS, TRIP_MESSAGES, select_schema
from tripmart.sources.merging import (
    COMPACTED_COLUMN,
    KeyedMergeOnReadTable,
    MergeOnReadTable,
)
from tripmart.sources.scratch import materialize
from tripmart.sources.warehouse import Table
from tripmart.streaming.sink import StreamJob

# Spark does not apply column pruning to micro-batches, so each job declares only the columns it needs.
MESSAGE_SCHEMA = select_schema(
    TRIP_MESSAGES, *messages.OFFSET_KEY, "msg_time", "payload"
)
_RUN_EVENT_SCHEMA = select_schema(RUN_EVENTS, *runs.RUN_KEY, "event_type", "event_time")
_REVENUE_INPUT_SCHEMA = select_schema(
    RAW_TRIPS,
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
)

LIVE_FACT = MergeOnReadTable(
    Table("live_trips", partition_by=FACT.partition_by, sort_by=FACT.sort_by)
)
DEAD_LETTERS = MergeOnReadTable(Table("dead_letters"))
CURRENT_TRIPS = KeyedMergeOnReadTable(
    Table("current_trips", COMPACTED_COLUMN), messages.latest_per_event, ("event_id",)
)
ZONE_DEMAND = MergeOnReadTable(
    Table("zone_demand"), partial(merge_rollup, keys=messages.DEMAND_KEY)
)
FEED_HEALTH = MergeOnReadTable(
    Table("feed_health"), partial(merge_rollup, keys=["msg_date"])
)
RUN_PROGRESS = KeyedMergeOnReadTable(
    Table("run_progress", COMPACTED_COLUMN), runs.merge_progress, runs.RUN_KEY
)

FEED_TABLES = (LIVE_FACT, DEAD_LETTERS, CURRENT_TRIPS, ZONE_DEMAND, FEED_HEALTH)
LIVE_TABLES = {
    target.table.name: target for target in (REVENUE_ROLLUP, *FEED_TABLES, RUN_PROGRESS)
}


def build_revenue_rollup_job() -> StreamJob:
    """Build a job that adds each batch of raw trips to the daily revenue rollup."""

    def aggregate_batch(raw_df: DataFrame) -> DataFrame:
        return compute_revenue_partials(
            models.with_pickup_date(models.stage_trips(raw_df))
        )

    return StreamJob(_REVENUE_INPUT_SCHEMA, {REVENUE_ROLLUP: aggregate_batch})


def build_feed_job(
    *tables: MergeOnReadTable, zones: DataFrame | None = None
) -> StreamJob:
    """Build a job that updates the given :data:`FEED_TABLES` from trip messages.

    Each message is read and parsed once regardless of the number of tables, and all tables are published together.
    :data:`LIVE_FACT` and :data:`ZONE_DEMAND` require ``zones``.
    """
    if {LIVE_FACT, ZONE_DEMAND} & set(tables):
        if zones is None:
            raise ValueError("trips cannot be labelled without zones")
        # Snapshot the lookup table, since its files may be replaced while the job is running.
        zones = require_unique_ids(materialize(zones))

    def parse_batch(batch_df: DataFrame) -> DataFrame:
        parsed_df = messages.parse_messages(batch_df)
        return (
            messages.clear_valid_payloads(parsed_df)
            if DEAD_LETTERS in tables
            else parsed_df.drop("payload")
        )

    transforms = {
        LIVE_FACT: lambda parsed_df: models.with_pickup_month(
            messages.build_streaming_fact(parsed_df, zones)
        ),
        DEAD_LETTERS: messages.dead_letters,
        CURRENT_TRIPS: messages.trip_updates,
        ZONE_DEMAND: partial(messages.hourly_demand, zones=zones),
        FEED_HEALTH: messages.feed_health,
    }
    outputs = {table: transforms[table] for table in tables}
    needs_deduplication = any(table != CURRENT_TRIPS for table in tables)
    return StreamJob(
        MESSAGE_SCHEMA, outputs, parse_batch, drop_redeliveries=needs_deduplication
    )


def build_run_progress_job() -> StreamJob:
    """Build a job that tracks each job run's progress from lineage events, which may arrive out of order."""
    return StreamJob(_RUN_EVENT_SCHEMA, {RUN_PROGRESS: runs.run_progress})
