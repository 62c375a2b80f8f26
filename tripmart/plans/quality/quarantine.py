"""Route invalid rows and files that fail quality checks to quarantine tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.health import grade_files, get_rejected_rows
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.layouts import conform_to_schema
from tripmart.operators.models import stage_trips
from tripmart.schemas import DELIVERY_METADATA, LAKE_TRIPS
from tripmart.sources.warehouse import Table, Warehouse

STAGED_TRIPS = Table("staged_trips")
REJECTED_TRIPS = Table("rejected_trips")

FILE_GRADES = Table("file_grades")
ACCEPTED_TRIPS = Table("admitted_trips")
REJECTED_FILES = Table("rejected_files")


def quarantine_rows(warehouse: Warehouse, raw_trips: DataFrame) -> Warehouse:
    """Split the raw rows into staged and rejected tables. Nothing is published unless the row counts reconcile."""
    txn = warehouse.draft()
    txn.replace(STAGED_TRIPS, stage_trips(raw_trips))
    txn.replace(REJECTED_TRIPS, get_rejected_rows(raw_trips))
    raw_count, staged_count, rejected_count = (
        df.count()
        for df in (raw_trips, txn.read(STAGED_TRIPS), txn.read(REJECTED_TRIPS))
    )
    if staged_count + rejected_count != raw_count:
        raise RuntimeError(
            f"{staged_count} staged and {rejected_count} rejected rows do not add up to {raw_count}"
        )
    return txn.publish()


def validate_and_load_files(
    warehouse: Warehouse, raw_trips: DataFrame, zones: DataFrame
) -> Warehouse:
    """Validate each file, load those that pass or warn into the lake, and quarantine all rows of those that fail."""
    txn = warehouse.draft()
    txn.replace(FILE_GRADES, grade_files(raw_trips, zones))
    failed_files = broadcast_if_small(
        txn.read(FILE_GRADES).filter(F.col("status") == "fail").select("source_file")
    )
    txn.replace(
        ACCEPTED_TRIPS,
        conform_to_schema(
            raw_trips.join(failed_files, "source_file", "left_anti"),
            {**DELIVERY_METADATA, **LAKE_TRIPS},
        ),
    )
    txn.replace(
        REJECTED_FILES, raw_trips.join(failed_files, "source_file", "left_semi")
    )
    return txn.publish()
