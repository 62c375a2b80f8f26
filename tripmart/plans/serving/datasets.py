"""Read the fact table for dashboards and refresh their pre-aggregated datasets."""

import math
import time
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.numbers import bin_number, exact_sum
from tripmart.functions.times import month_of, in_date_range
from tripmart.operators import rollups
from tripmart.operators.dashboards import BIN_WIDTHS, HISTOGRAM_BINS
from tripmart.operators.relational import union_all
from tripmart.plans.marts.build import FACT, REVENUE_ROLLUP
from tripmart.sources.scratch import materialize
from tripmart.sources.warehouse import Table, Warehouse

DATASET_KEYS = {
    "by_date": ("pickup_date",),
    "by_boroughs": ("pickup_borough", "dropoff_borough"),
    "by_zone": ("pickup_zone_id",),
    "by_fare": ("payment_type", "fare_bin"),
}


def get_dataset_table(dataset: str) -> Table:
    """Return the table that stores a dashboard dataset."""
    return Table(f"dashboard_{dataset}", in_catalog=True)


def read_fact_range(
    warehouse: Warehouse, start_date: date, end_date: date
) -> DataFrame:
    """Read the trips in an inclusive date range, pruning the monthly partitions outside it."""
    start_month = month_of(start_date)
    end_month = month_of(end_date)
    partitions = [
        month
        for month in warehouse.partitions(FACT)
        if start_month <= int(month) <= end_month
    ]
    partition_filter = F.col("pickup_month").between(start_month, end_month)
    return warehouse.read(FACT, partitions).filter(
        partition_filter & in_date_range("pickup_date", start_date, end_date)
    )


def benchmark_rollup_vs_fact(
    warehouse: Warehouse,
) -> tuple[DataFrame, dict[str, float]]:
    """Query daily revenue from the fact table and the rollup, and return the comparison and timings in seconds."""
    queries = {
        "live": rollups.daily_revenue_from_fact(warehouse.read(FACT)),
        "rollup": rollups.daily_revenue_from_rollup(
            warehouse.read(REVENUE_ROLLUP.table)
        ),
    }
    results, elapsed_seconds = {}, {}
    for name, query in queries.items():
        start_time = time.perf_counter()
        results[name] = materialize(query)
        elapsed_seconds[name] = time.perf_counter() - start_time
    return (
        rollups.compare_daily_revenue(results["live"], results["rollup"]),
        elapsed_seconds,
    )


def refresh_datasets(warehouse: Warehouse) -> DataFrame:
    """Rebuild all dashboard datasets from a single scan of one fact table snapshot, and return their control totals.

    Nothing is published unless every dataset's totals reconcile with the fact rows it covers.
    """
    txn = warehouse.draft()
    fact = txn.read(FACT)
    aggregates = materialize(_aggregate_all_datasets(fact))
    for dataset, keys in DATASET_KEYS.items():
        dataset_df = aggregates.filter(F.col(keys[-1]).isNotNull()).select(
            *keys, "trips", "revenue"
        )
        txn.replace(get_dataset_table(dataset), dataset_df)

    totals = materialize(
        union_all(
            *(
                _compute_control_totals(dataset, txn.read(get_dataset_table(dataset)))
                for dataset in DATASET_KEYS
            )
        )
    )
    _validate_control_totals(totals, fact)
    txn.publish()
    return totals


def _aggregate_all_datasets(fact: DataFrame) -> DataFrame:
    """Aggregate with one grouping set per dataset. A row belongs to the dataset whose last key is non-null."""
    binned = fact.withColumn(
        "fare_bin",
        bin_number(F.col("fare_amount"), BIN_WIDTHS["fare_amount"], HISTOGRAM_BINS),
    )
    all_keys = [key for keys in DATASET_KEYS.values() for key in keys]
    return binned.groupingSets(list(DATASET_KEYS.values()), *all_keys).agg(
        F.count("*").alias("trips"), exact_sum("total_amount").alias("revenue")
    )


def _compute_control_totals(dataset: str, df: DataFrame) -> DataFrame:
    return df.agg(
        F.lit(dataset).alias("dataset"),
        F.count("*").alias("row_count"),
        F.zeroifnull(F.sum("trips")).alias("trips"),
        F.zeroifnull(exact_sum("revenue")).alias("revenue"),
    )


def _validate_control_totals(totals: DataFrame, fact: DataFrame) -> None:
    fact_totals = rollups.aggregate_trip_totals(
        fact.withColumn("has_fare", F.isnotnull("fare_amount")), "has_fare"
    ).collect()
    for actual in totals.collect():
        subtotals = [
            row for row in fact_totals if row.has_fare or actual.dataset != "by_fare"
        ]
        expected_trips = sum(row.trips for row in subtotals)
        expected_revenue = sum(row.revenue for row in subtotals)
        if actual.trips != expected_trips or not math.isclose(
            actual.revenue, expected_revenue, rel_tol=1e-12, abs_tol=0.005
        ):
            raise RuntimeError(
                f"{actual} does not match the fact's {expected_trips} trips and revenue of {expected_revenue}"
            )
