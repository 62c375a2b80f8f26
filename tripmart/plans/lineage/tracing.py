"""Trace bad rows back to their source files."""

from pyspark.sql import DataFrame

from tripmart.operators.health import find_bad_rows, summarize_bad_rows_by_file
from tripmart.sources.warehouse import Table, Warehouse

BAD_ROWS = Table("bad_trips")


def trace_to_files(
    warehouse: Warehouse, raw_trips: DataFrame, zones: DataFrame
) -> DataFrame:
    """Write each rejected or failing row with its source file and reason, and return counts per file and reason."""
    return summarize_bad_rows_by_file(
        warehouse.replace(BAD_ROWS, find_bad_rows(raw_trips, zones)), raw_trips
    )
