"""Parse zone lookup updates, validate them against trips, and merge them into the zone dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.conditions import any_of
from tripmart.functions.parsing import parse_csv_record, parse_strict_integer
from tripmart.operators.checks import check_unique
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.models import TRIP_ENDPOINTS
from tripmart.operators.relational import explode_records, top_n_per_group, union_all
from tripmart.schemas import TAXI_ZONES

ZONE_TEXT_COLUMNS = ("zone_name", "borough", "service_zone")


def parse_zone_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into the four lookup columns, skipping the header and empty lines.

    Invalid lines have a null ID and a rejection reason in ``problem``: 'malformed', 'missing_id' or 'bad_id'.
    """
    header_line_no = lines.agg(F.min("line_no")).scalar()
    record = parse_csv_record(F.col("csv_line"), dict.fromkeys(TAXI_ZONES, "string"))
    parsed_df = lines.filter(
        (F.col("line_no") > header_line_no) & (F.col("csv_line") != "")
    ).withColumn("record", record)
    zone_id = parse_strict_integer(F.col("record.locationid"))
    rejection_reason = (
        F.when(F.col("record").isNull(), "malformed")
        .when(F.col("record.locationid").isNull(), "missing_id")
        .when(zone_id.isNull(), "bad_id")
    )
    return parsed_df.select(
        "line_no",
        "csv_line",
        zone_id.alias("locationid"),
        "record.borough",
        "record.zonename",
        "record.service_zone",
        rejection_reason.alias("problem"),
    )


def merge_zones(dimension_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert updates into the dimension, keeping the last line per zone ID. Nulls overwrite existing values.

    ``outcome`` is 'inserted', 'updated', 'unchanged', or 'kept' for a zone that is absent from the updates.
    """
    deduplicated_df = top_n_per_group(
        updates_df, ["zone_id"], [F.desc("line_no")], 1, "_rank"
    )
    old_df = dimension_df.select("zone_id", F.struct(*ZONE_TEXT_COLUMNS).alias("old"))
    new_df = deduplicated_df.select(
        "zone_id", F.struct(*ZONE_TEXT_COLUMNS).alias("new")
    )
    outcome = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "kept")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    merged_columns = (
        F.coalesce("new", "old")[name].alias(name) for name in ZONE_TEXT_COLUMNS
    )
    return old_df.join(new_df, "zone_id", "full").select(
        "zone_id", *merged_columns, outcome.alias("outcome")
    )


def require_unique_ids(zones: DataFrame) -> DataFrame:
    """Return ``zones`` unchanged, or raise ValueError on a duplicate ID, which would fan out the join to trips."""
    if duplicate := check_unique(zones, "zone_id").first():
        raise ValueError(
            f"zone {duplicate.zone_id} is listed twice and would multiply its trips"
        )
    return zones


def count_trips_per_zone(trips: DataFrame) -> DataFrame:
    """Count the ``trips`` that start or end in each ``zone_id``, counting a trip once per zone."""
    zone_ids = F.array_distinct(F.array("pickup_zone_id", "dropoff_zone_id"))
    return (
        trips.select(F.explode(zone_ids).alias("zone_id"))
        .groupBy("zone_id")
        .agg(F.count("*").alias("trips"))
    )


def with_unknown_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``unknown_zone``, true if the pickup or dropoff zone is missing from ``zones``. Zone IDs must be unique."""
    lookup_df = broadcast_if_small(zones.select("zone_id", F.lit(True)))
    flags = [f"_{endpoint}_known" for endpoint in TRIP_ENDPOINTS]
    for endpoint, flag in zip(TRIP_ENDPOINTS, flags):
        trips = trips.join(
            lookup_df.toDF(f"{endpoint}_zone_id", flag), f"{endpoint}_zone_id", "left"
        )
    return trips.withColumn(
        "unknown_zone", any_of(F.col(flag).isNull() for flag in flags)
    ).drop(*flags)


def check_zone_update(updates_df: DataFrame, trips: DataFrame) -> DataFrame:
    """Check a lookup update for null boroughs, null zone names, duplicate IDs, join fan-out and unmatched trips."""
    id_counts_df = updates_df.groupBy("zone_id").agg(F.count("*").alias("copies"))
    routes_df = trips.groupBy("pickup_zone_id", "dropoff_zone_id").agg(
        F.count("*").alias("trips")
    )
    for endpoint in TRIP_ENDPOINTS:
        routes_df = routes_df.join(
            id_counts_df.toDF(f"{endpoint}_zone_id", f"{endpoint}_copies"),
            f"{endpoint}_zone_id",
            "left",
        )

    def count_trips_where(predicate):
        is_affected = any_of(
            predicate(F.col(f"{endpoint}_copies")) for endpoint in TRIP_ENDPOINTS
        )
        return F.zeroifnull(F.sum(F.when(is_affected, F.col("trips"))))

    def count_failures(df, **count_exprs):
        records = [
            {"check_name": name, "failures": F.col(name)} for name in count_exprs
        ]
        return df.agg(*(expr.alias(name) for name, expr in count_exprs.items())).select(
            explode_records(records)
        )

    return union_all(
        count_failures(
            updates_df,
            not_null_borough=F.count_if(F.col("borough").isNull()),
            not_null_zone_name=F.count_if(F.col("zone_name").isNull()),
        ),
        count_failures(id_counts_df, unique_zone_id=F.count_if(F.col("copies") > 1)),
        count_failures(
            routes_df,
            trips_multiplied=count_trips_where(lambda match_count: match_count > 1),
            trips_unmatched=count_trips_where(lambda match_count: match_count.isNull()),
        ),
    ).withColumn("success", F.col("failures") == 0)
