"""Time travel: a lake table with one cumulative snapshot per load.

Each load is a partition, so snapshots share data files and reading an older snapshot prunes all later loads.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.times import date_literal
from tripmart.operators.layouts import conform_to_schema
from tripmart.operators.relational import collect_distinct_values
from tripmart.plans.lake.deliveries import register_new_files
from tripmart.schemas import DELIVERY_METADATA, LAKE_TRIPS
from tripmart.sources.warehouse import Table, Warehouse

LOADED_TRIPS = Table("loaded_trips", partition_by="load_date")
LOADED_FILES = Table("loaded_files")
SNAPSHOTS = Table("snapshots")


def commit_loads(warehouse: Warehouse, raw_df: DataFrame) -> Warehouse:
    """Commit all loads in ``raw_df`` that have no snapshot yet, in a single pass.

    Raises ValueError if a new file is dated on or before the latest committed load, as it would alter a snapshot.
    """
    txn = warehouse.draft()
    committed_dates = warehouse.partitions(LOADED_TRIPS)
    new_rows_df, load_dates = register_new_files(txn, LOADED_FILES, raw_df)
    if committed_dates and not (
        load_dates and load_dates[0].isoformat() > max(committed_dates)
    ):
        txn.discard()
        if load_dates:
            raise ValueError(
                f"a new file of {load_dates[0]} is as old as or older than the snapshot of {max(committed_dates)}"
            )
        return warehouse

    load_stats_df = (
        txn.append(
            LOADED_TRIPS,
            conform_to_schema(new_rows_df, {**LAKE_TRIPS, **DELIVERY_METADATA}),
        )
        .groupBy("load_date")
        .agg(
            F.count_distinct("source_file").alias("added_files"),
            F.count("*").alias("added_rows"),
        )
    )
    if committed_dates:
        load_stats_df = load_stats_df.unionByName(
            warehouse.read(SNAPSHOTS).select(*load_stats_df.columns)
        )
    txn.replace(SNAPSHOTS, _build_snapshot_records(load_stats_df))
    return txn.publish()


def read_snapshot(warehouse: Warehouse, as_of: date = date.max) -> DataFrame:
    """Read the latest snapshot on or before ``as_of``, or return an empty DataFrame if there is none."""
    snapshots_df = warehouse.read(SNAPSHOTS).filter(
        F.col("load_date") <= date_literal(as_of)
    )
    return warehouse.read(
        LOADED_TRIPS, collect_distinct_values(snapshots_df, "load_date")
    )


def _build_snapshot_records(load_stats_df: DataFrame) -> DataFrame:
    """Build one snapshot record per load. An unpartitioned window is safe because there is only one row per day."""
    window = Window.orderBy("load_date")
    snapshot_no = F.row_number().over(window)
    return load_stats_df.select(
        snapshot_no.alias("snapshot_no"),
        "load_date",
        F.when(snapshot_no > 1, snapshot_no - 1).alias("parent_no"),
        "added_files",
        "added_rows",
        F.sum("added_rows").over(window).alias("total_rows"),
    )
