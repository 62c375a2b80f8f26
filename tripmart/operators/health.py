"""Data quality reporting on raw rows, both valid and invalid, by load and source file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import trips as trip
from tripmart.functions.conditions import (
    any_of,
    null_to_false,
    matching_condition_names,
)
from tripmart.functions.numbers import percent
from tripmart.operators.layouts import rename_to_lake_columns
from tripmart.operators.models import select_trip_columns, with_measures
from tripmart.operators.zones import with_unknown_zone


def get_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the rows rejected by staging, with their original columns and the rejection ``reason``."""
    flagged_df = rename_to_lake_columns(raw_df).withColumn(
        "reason", trip.rejection_reason()
    )
    return flagged_df.filter(F.col("reason").isNotNull()).toDF(
        *raw_df.columns, "reason"
    )


def build_quality_scorecard(raw_df: DataFrame) -> DataFrame:
    """Compute each check's failure count and the percentage of rows passing all checks, per load and vendor."""
    is_valid = F.col("valid")
    failure_conditions = {
        "too_many_passengers": trip.too_many_passengers(),
        "implausible": trip.implausible(),
        "impossible": trip.impossible(),
        "distance_out_of_range": trip.distance_out_of_range(),
        "duration_out_of_range": trip.duration_out_of_range(),
    }
    is_clean = is_valid & ~null_to_false(any_of(failure_conditions.values()))
    return (
        with_measures(select_trip_columns(raw_df, ["load_date"]))
        .withColumn("valid", trip.is_valid())
        .groupBy("load_date", "vendor_id")
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(is_valid).alias("valid_trips"),
            *(
                F.count_if(is_valid & condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
            percent(F.count_if(is_clean), F.count("*")).alias("clean_pct"),
        )
    )


def grade_files(
    raw_df: DataFrame, zones: DataFrame, warn_pct: float = 3, fail_pct: float = 10
) -> DataFrame:
    """Grade each file by the percentage of rows that are invalid, implausible or in an unknown zone."""
    is_bad = (
        ~null_to_false(trip.is_valid()) | trip.implausible() | F.col("unknown_zone")
    )
    counts = (
        _prepare_for_checks(raw_df, zones, ["source_file"])
        .groupBy("source_file")
        .agg(F.count("*").alias("row_count"), F.count_if(is_bad).alias("bad_rows"))
    )
    bad_row_count = F.col("bad_rows")
    row_count = F.col("row_count")
    status = (
        F.when(bad_row_count * 100 > row_count * fail_pct, "fail")
        .when(bad_row_count * 100 > row_count * warn_pct, "warn")
        .otherwise("pass")
    )
    return counts.withColumn("status", status)


def find_bad_rows(
    raw_df: DataFrame, zones: DataFrame, extra_cols: Sequence[str] = ("source_file",)
) -> DataFrame:
    """Return each bad row once per ``reason``, with its source file. Invalid trips are reported only as 'rejected'."""
    is_valid = null_to_false(trip.is_valid())
    failure_conditions = {
        "implausible": trip.implausible(),
        "impossible": trip.impossible(),
        "negative_fare": F.col("fare_amount") < 0,
        "unknown_zone": F.col("unknown_zone"),
    }
    reasons = F.when(is_valid, matching_condition_names(failure_conditions)).otherwise(
        F.array(F.lit("rejected"))
    )
    bad_rows_df = _prepare_for_checks(raw_df, zones, extra_cols).filter(
        ~is_valid | any_of(failure_conditions.values())
    )
    return bad_rows_df.withColumn("reason", F.explode(reasons)).drop("unknown_zone")


def summarize_bad_rows_by_file(bad_rows_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Count bad rows per file and reason, with the file's row count and its share of that reason's bad rows."""
    counts = bad_rows_df.groupBy("source_file", "reason").agg(
        F.count("*").alias("bad_rows")
    )
    # Safe to broadcast: there are only five reasons.
    reason_totals = F.broadcast(
        counts.groupBy("reason").agg(F.sum("bad_rows").alias("reason_rows"))
    )
    file_totals = raw_df.groupBy("source_file").agg(F.count("*").alias("file_rows"))
    reason_share = (F.col("bad_rows") / F.col("reason_rows")).alias("reason_share")
    return (
        counts.join(reason_totals, "reason")
        .join(file_totals, "source_file")
        .select("source_file", "reason", "bad_rows", "file_rows", reason_share)
    )


def _prepare_for_checks(
    raw_df: DataFrame, zones: DataFrame, extra_cols: Sequence[str]
) -> DataFrame:
    return with_unknown_zone(
        with_measures(select_trip_columns(raw_df, extra_cols)), zones
    )
