"""Data quality checks. Most return violations, so an empty result is a pass. Null conditions are not violations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import trips as trip
from tripmart.functions.conditions import any_of, null_to_false
from tripmart.functions.numbers import (
    to_cents,
    exceeds_tolerance,
    exact_sum,
    percent,
    to_plain_string,
)
from tripmart.operators.profiles import get_numeric_columns
from tripmart.operators.relational import explode_records

# Composite natural key, since trips have no ID column.
TRIP_KEY = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_zone_id",
    "dropoff_zone_id",
)

# Charges included in a trip's total in addition to the fare and tip.
SURCHARGE_COLUMNS = (
    "extra",
    "mta_tax",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in any of the columns, with the comma-separated column names in ``null_columns``."""
    null_checks = {name: F.col(name).isNull() for name in columns}
    null_columns = F.concat_ws(
        ",", *(F.when(is_null, name) for name, is_null in null_checks.items())
    )
    return df.filter(any_of(null_checks.values())).withColumn(
        "null_columns", null_columns
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values, with their row count in ``copies``."""
    return check_compound_unique(df.filter(F.col(column).isNotNull()), [column])


def check_compound_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate composite keys, with their row count in ``copies``. Nulls are treated as equal."""
    return (
        df.groupBy(*columns)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )


def find_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Return duplicate trips, with the number of source files they appear in and the overcounted revenue."""
    per_file = trips.groupBy(*TRIP_KEY, "source_file").agg(
        F.count("*").alias("copies"),
        exact_sum("total_amount").alias("amount"),
        F.max("total_amount").alias("greatest"),
    )
    return (
        per_file.groupBy(*TRIP_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("source_file").alias("files"),
            (exact_sum("amount") - F.max("greatest")).alias("excess_amount"),
        )
        .filter(F.col("copies") > 1)
    )


def check_passenger_count(
    trips: DataFrame, limit: int = trip.MAX_PASSENGERS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return trips whose passenger count exceeds the limit."""
    return trips.filter(trip.too_many_passengers(limit)).select(
        *keep, "vendor_id", "passenger_count"
    )


def check_plausible(fact: DataFrame) -> DataFrame:
    """Return trips with a non-positive duration or a speed above 100 mph."""
    return fact.filter(trip.implausible()).select(
        "pickup_datetime",
        "dropoff_datetime",
        "trip_distance",
        "trip_duration_min",
        "avg_speed_mph",
        "total_amount",
    )


def check_physical_limits(fact: DataFrame) -> DataFrame:
    """Return trips with a negative duration or a speed above 150 mph."""
    return fact.filter(trip.impossible()).select(
        "vendor_id",
        "pickup_datetime",
        "trip_duration_min",
        "trip_distance",
        "avg_speed_mph",
    )


def check_pair_greater(df: DataFrame, greater_col: str, lesser_col: str) -> DataFrame:
    """Return rows where ``greater_col`` is less than or equal to ``lesser_col``."""
    return df.filter(F.col(greater_col) <= F.col(lesser_col))


def check_relationships(
    child: DataFrame,
    columns: Sequence[str],
    parent: DataFrame,
    key: str,
    date_col: str = "pickup_date",
) -> DataFrame:
    """Return foreign key values missing from the parent, with their ``row_count`` and date range.

    The child is aggregated to distinct keys before the join, so hot keys do not cause skew.
    """
    child_keys = (
        child.unpivot(date_col, list(columns), "column_name", key)
        .groupBy("column_name", key)
        .agg(
            F.count("*").alias("row_count"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
        )
        .filter(F.col(key).isNotNull())
    )
    parent_keys = parent.select(key, F.lit(True).alias("_known"))
    return (
        child_keys.join(parent_keys, key, "left")
        .filter(F.col("_known").isNull())
        .select(*child_keys.columns)
    )


def check_accepted_values(
    df: DataFrame, accepted_values: Mapping[str, Sequence]
) -> DataFrame:
    """Return values outside each column's accepted set, as strings in ``bad_value``, with their ``row_count``."""
    numeric_cols = get_numeric_columns(df)
    violations = {
        name: ~F.col(name).isin(*values) for name, values in accepted_values.items()
    }
    records = []
    for name, is_invalid in violations.items():
        value_str = (
            to_plain_string(F.col(name))
            if name in numeric_cols
            else F.col(name).cast("string")
        )
        records.append(
            {"column_name": name, "bad_value": F.when(is_invalid, value_str)}
        )
    return (
        df.filter(any_of(violations.values()))
        .select(explode_records(records))
        .filter(F.col("bad_value").isNotNull())
        .groupBy("column_name", "bad_value")
        .agg(F.count("*").alias("row_count"))
    )


def check_total_components(
    trips: DataFrame, group_cols: Sequence[str], tolerance_cents: int = 1
) -> DataFrame:
    """Per group, count trips whose total differs from the sum of their charges, and sum the differences in cents."""
    charges = sum(
        F.zeroifnull(to_cents(F.col(name)))
        for name in ("fare_amount", "tip_amount", *SURCHARGE_COLUMNS)
    )
    with_gap = trips.withColumn("gap", F.abs(to_cents(F.col("total_amount")) - charges))
    is_mismatch = F.col("gap") > tolerance_cents
    return with_gap.groupBy(*group_cols).agg(
        F.count("*").alias("trips"),
        F.count_if(is_mismatch).alias("mismatched"),
        F.sum(F.when(is_mismatch, F.col("gap")).otherwise(0.0))
        .try_cast("bigint")
        .alias("gap_cents"),
    )


def check_row_count(
    df: DataFrame, expected: int, tolerance_pct: float = 5
) -> DataFrame:
    """Check that the row count is within ``tolerance_pct`` percent of the expected count."""
    counts = df.agg(
        F.count("*").alias("row_count"),
        F.lit(expected).cast("bigint").alias("expected"),
    )
    return _evaluate_row_counts(counts, tolerance_pct)


def check_load_sizes(
    df: DataFrame, date_col: str = "load_date", tolerance_pct: float = 5
) -> DataFrame:
    """Check that each load's row count is within ``tolerance_pct`` percent of the previous one. The first passes."""
    counts = df.groupBy(date_col).agg(F.count("*").alias("row_count"))
    # An unpartitioned window is safe here because there is only one row per day.
    previous_count = F.lag("row_count").over(Window.orderBy(date_col))
    return _evaluate_row_counts(
        counts.withColumn("expected", previous_count), tolerance_pct
    )


def _evaluate_row_counts(counts: DataFrame, tolerance_pct: float) -> DataFrame:
    actual = F.col("row_count")
    expected = F.col("expected")
    return counts.withColumns(
        {
            "change_pct": percent(actual - expected, expected),
            "success": ~null_to_false(
                exceeds_tolerance(actual, expected, tolerance_pct)
            ),
        }
    )
