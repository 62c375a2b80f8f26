"""Maintain approximate distinct counts across loads with HLL sketches, reading each file only once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmart.operators.profiles import distinct_sketches, estimate_cumulative_distinct
from tripmart.plans.lake.deliveries import register_new_files
from tripmart.sources.warehouse import Table, Warehouse

SKETCHES = Table("distinct_sketches")
SKETCHED_FILES = Table("sketched_files")

PROFILED_COLUMNS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "pulocationid",
    "total_amount",
)


def update_distinct_profile(
    warehouse: Warehouse,
    raw_trips: DataFrame,
    columns: Sequence[str] = PROFILED_COLUMNS,
) -> DataFrame:
    """Append sketches for unprocessed files, and estimate distinct counts for all loads from the stored sketches."""
    txn = warehouse.draft()
    new_trips, _ = register_new_files(txn, SKETCHED_FILES, raw_trips)
    txn.append(SKETCHES, distinct_sketches(new_trips, "load_date", columns))
    return estimate_cumulative_distinct(txn.publish().read(SKETCHES), "load_date")
