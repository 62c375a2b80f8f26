"""Fault injection drill: add corrupt rows to a copy of the raw table, trace them to their files, and delete them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators import models
from tripmart.plans.lake.edits import append_rows, delete_where
from tripmart.plans.marts.build import write_fact
from tripmart.sources.inputs import create_dataframe
from tripmart.sources.warehouse import Transaction, Table, Warehouse

RAW_COPY = Table("drill_raw_trips", partition_by="load_date")
CORRUPT_FILES = Table("drill_corrupt_files")

_COUNT_COLUMNS = (
    "raw_rows",
    "sentinel_rows",
    "sentinel_files",
    "fact_rows",
    "rejected_rows",
)
_STAGE_SCHEMA = {"stage": "string", **dict.fromkeys(_COUNT_COLUMNS, "bigint")}


def run_fault_injection(
    warehouse: Warehouse,
    raw_trips: DataFrame,
    injected_trips: DataFrame,
    is_corrupt: Column,
) -> DataFrame:
    """Return row counts at three stages: 'baseline', 'injected', and 'repaired' (all corrupt rows deleted).

    Each stage rebuilds the fact table, so use a warehouse with no other readers. ``raw_trips`` is not modified.
    The source files of the corrupt rows are recorded in ``CORRUPT_FILES``.
    """
    txn = warehouse.draft()
    txn.replace(RAW_COPY, raw_trips)
    baseline_counts = _rebuild_and_count(txn, "baseline", is_corrupt)

    txn = warehouse.draft()
    append_rows(txn, RAW_COPY, injected_trips)
    injected_counts = _rebuild_and_count(txn, "injected", is_corrupt)

    txn = warehouse.draft()
    delete_where(txn, RAW_COPY, is_corrupt)
    repaired_counts = _rebuild_and_count(txn, "repaired", is_corrupt)
    return create_dataframe(
        warehouse.spark,
        [baseline_counts, injected_counts, repaired_counts],
        _STAGE_SCHEMA,
    )


def _rebuild_and_count(txn: Transaction, stage: str, is_corrupt: Column) -> tuple:
    raw_copy = txn.publish().read(RAW_COPY)
    fact = write_fact(
        txn.warehouse,
        models.with_measures(models.with_pickup_date(models.stage_trips(raw_copy))),
    )
    corrupt_counts = (
        raw_copy.filter(is_corrupt)
        .groupBy("source_file")
        .agg(F.count("*").alias("corrupt_rows"))
    )
    txn = txn.warehouse.draft()
    files = txn.append(CORRUPT_FILES, corrupt_counts.withColumn("stage", F.lit(stage)))
    corrupt_row_count, corrupt_file_count = files.agg(
        F.zeroifnull(F.sum("corrupt_rows")), F.count("source_file")
    ).first()
    txn.publish()
    raw_count = raw_copy.count()
    fact_count = fact.count()
    return (
        stage,
        raw_count,
        corrupt_row_count,
        corrupt_file_count,
        fact_count,
        raw_count - fact_count,
    )
