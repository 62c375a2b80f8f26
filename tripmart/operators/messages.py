"""Parse trips from the streaming feed's JSON messages and build the tables derived from them."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import trips as trip
from tripmart.functions.conditions import any_of, null_to_false
from tripmart.functions.parsing import parse_json_object, strict_timestamp, variant_text
from tripmart.functions.times import truncate_to_hour
from tripmart.operators import models
from tripmart.operators.ordered import with_running_aggregates
from tripmart.operators.relational import evaluate_once
from tripmart.operators.rollups import aggregate_trip_totals
from tripmart.schemas import LAKE_TRIPS, select_schema

# Uniquely identifies a message; rows with the same key are duplicate deliveries.
OFFSET_KEY = ("msg_partition", "msg_offset")

DEMAND_KEY = ("window_start", "pickup_zone_id", "pickup_borough")

# Sort each broker partition in buckets of 2**18 offsets to spread a hot partition across tasks.
_OFFSET_BUCKET_BITS = 18

_TIMESTAMP_COLUMNS = ("pickup_datetime", "dropoff_datetime")
_SETTLEMENT_FIELDS = ("pickup_datetime", "tip_amount", "total_amount")

# Parse the id as a variant, because a string field would coerce any JSON value to text.
PAYLOAD_SCHEMA = {
    "event_id": "variant",
    **LAKE_TRIPS,
    **dict.fromkeys(_TIMESTAMP_COLUMNS, "string"),
}
_DECODERS = {
    "event_id": variant_text,
    **dict.fromkeys(_TIMESTAMP_COLUMNS, strict_timestamp),
}


def parse_messages(
    messages: DataFrame, fields: Collection[str] = tuple(PAYLOAD_SCHEMA)
) -> DataFrame:
    """Add ``readable`` and the payload's fields: by default ``event_id`` and the eleven lake columns.

    A payload is readable if it is one complete JSON object. Missing and mistyped fields are null.
    """
    body = F.col("_body")
    parsed = messages.withColumn(
        "_body",
        evaluate_once(
            parse_json_object(F.col("payload"), select_schema(PAYLOAD_SCHEMA, *fields))
        ),
    )
    columns = {
        name: _DECODERS[name](body[name]) if name in _DECODERS else body[name]
        for name in fields
    }
    return parsed.withColumns({"readable": body.isNotNull(), **columns}).drop("_body")


def clear_valid_payloads(parsed: DataFrame) -> DataFrame:
    """Set the payload of valid trips to null, since only dead letters need it after parsing."""
    return parsed.withColumn(
        "payload", F.when(~null_to_false(trip.is_valid()), F.col("payload"))
    )


def build_streaming_fact(parsed: DataFrame, zones: DataFrame) -> DataFrame:
    """Build one fact row per valid trip message, enriched like a batch trip, with its partition and offset."""
    enriched = models.enrich_trips(models.stage_trips(parsed, OFFSET_KEY), zones)
    return models.trip_fact(enriched, OFFSET_KEY).select(
        *OFFSET_KEY, *models.FACT_COLUMNS
    )


def dead_letters(parsed: DataFrame) -> DataFrame:
    """Return the raw messages rejected by :func:`build_streaming_fact`, each with its first rejection reason."""
    reason = (
        F.when(~F.col("readable"), "unreadable")
        .when(any_of(map(F.isnull, _TIMESTAMP_COLUMNS)), "missing_time")
        .otherwise(trip.rejection_reason())
    )
    return parsed.filter(~null_to_false(trip.is_valid())).select(
        *OFFSET_KEY, "msg_time", "payload", reason.alias("reason")
    )


def trip_updates(
    parsed: DataFrame, fields: Collection[str] = _SETTLEMENT_FIELDS
) -> DataFrame:
    """Return the latest valid message per trip event. Results can be merged with :func:`latest_per_event`."""
    valid_trips = parsed.filter(trip.is_valid() & F.col("event_id").isNotNull())
    return latest_per_event(
        valid_trips.withColumnRenamed("msg_time", "updated_at"), fields
    )


def latest_per_event(
    updates: DataFrame, fields: Collection[str] = _SETTLEMENT_FIELDS
) -> DataFrame:
    """Keep the latest update per event, so a settled tip replaces an earlier one regardless of arrival order."""
    order_columns = ["updated_at", *OFFSET_KEY]
    latest_update = F.max_by(
        F.struct(*fields, *order_columns), F.struct(*order_columns)
    )
    return (
        updates.groupBy("event_id")
        .agg(latest_update.alias("winner"))
        .select("event_id", "winner.*")
    )


def hourly_demand(parsed: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate pickups and revenue by hour and pickup zone."""
    trips = models.stage_trips(parsed).withColumn(
        "window_start", truncate_to_hour("pickup_datetime")
    )
    totals = aggregate_trip_totals(trips, "window_start", "pickup_zone_id")
    return models.with_zone_labels(totals, zones, ["pickup"], ["borough"]).select(
        *DEMAND_KEY, "trips", "revenue"
    )


def feed_health(parsed: DataFrame) -> DataFrame:
    """Count total, unreadable, rejected, implausible and late messages per arrival date."""
    is_readable = F.col("readable")
    is_valid = F.col("valid")
    is_late = F.col("msg_time") - F.col("dropoff_datetime") > F.expr("INTERVAL 1 HOUR")
    return (
        models.with_measures(parsed)
        .withColumn("valid", null_to_false(trip.is_valid()))
        .groupBy(F.to_date("msg_time").alias("msg_date"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(~is_readable).alias("unreadable"),
            F.count_if(is_readable & ~is_valid).alias("rejected"),
            F.count_if(is_valid & trip.implausible()).alias("implausible"),
            F.count_if(is_valid & is_late).alias("late"),
        )
    )


def with_feed_alert(health: DataFrame, threshold_pct: float = 5) -> DataFrame:
    """Set ``alert`` on days when the share of unreadable, rejected or implausible messages exceeds the threshold."""
    error_count = F.col("unreadable") + F.col("rejected") + F.col("implausible")
    return health.withColumn(
        "alert", error_count * 100 > F.col("messages") * threshold_pct
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges per partition, with the time the feed ``resumed_at``. Gaps may be lost trips."""
    offset = F.col("msg_offset")
    previous_offset = F.col("previous")
    deduplicated = messages.select(*OFFSET_KEY, "msg_time").distinct()
    bucket_id = F.shiftright(offset, _OFFSET_BUCKET_BITS)
    with_previous = with_running_aggregates(
        deduplicated,
        ["msg_partition"],
        [offset],
        bucket_id,
        F.max,
        {"previous": offset},
        include_current=False,
    )
    return with_previous.filter(offset - 1 > previous_offset).select(
        "msg_partition",
        (previous_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - previous_offset - 1).alias("missing"),
        F.col("msg_time").alias("resumed_at"),
    )
