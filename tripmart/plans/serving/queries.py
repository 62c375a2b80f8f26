"""Dashboard, alert and report queries, run on a folder of input tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.numbers import exact_sum
from tripmart.operators import alerts, dashboards, distributions, models, rollups
from tripmart.plans.base import (
    read_fact_trips,
    read_trips_with_measures,
    read_staged_zones,
    read_valid_trips,
)
from tripmart.plans.marts.build import (
    DAILY_REVENUE,
    DIM_DATES,
    DIM_ZONES,
    FACT,
    REVENUE_ROLLUP,
    write_fact,
)
from tripmart.plans.serving import datasets, exports
from tripmart.sources.merging import MergeOnReadTable
from tripmart.sources.scratch import materialize, create_scratch_folder
from tripmart.sources.sql_warehouse import SqlTable
from tripmart.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)


def _with_boroughs(spark: SparkSession, data_dir: str, *ends: str) -> DataFrame:
    return models.with_zone_labels(
        read_valid_trips(spark, data_dir),
        read_staged_zones(spark, data_dir),
        ends,
        ["borough"],
    )


def _compute_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.daily_revenue_from_fact(read_valid_trips(spark, data_dir))


def preview_trips(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return a preview of the fact table."""
    return dashboards.preview(read_fact_trips(spark, data_dir), count)


def fact_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of the fact table."""
    return dashboards.row_count(read_valid_trips(spark, data_dir))


def latest_days(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Return trip count and revenue for the most recent pickup dates."""
    return dashboards.latest_days(read_valid_trips(spark, data_dir), days)


def borough_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and mean fare per pickup borough, ordered by descending trip count."""
    return dashboards.borough_summary(_with_boroughs(spark, data_dir, "pickup"))


def borough_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and revenue for each pair of pickup and dropoff boroughs."""
    return dashboards.borough_heatmap(
        _with_boroughs(spark, data_dir, "pickup", "dropoff")
    )


def daily_revenue_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily trip count and revenue directly from the trips, without a stored aggregate."""
    return _compute_daily_totals(spark, data_dir).orderBy("pickup_date")


def daily_revenue_from_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write partial aggregates per load and day, then compute daily trip count and revenue from them."""
    txn = Warehouse.scratch(spark).draft()
    partials_df = rollups.compute_revenue_partials(
        read_valid_trips(spark, data_dir, ["load_date"]), "load_date"
    )
    REVENUE_ROLLUP.add(txn, partials_df.drop("load_date"))
    return rollups.daily_revenue_from_rollup(
        txn.publish().read(REVENUE_ROLLUP.table)
    ).orderBy("pickup_date")


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and revenue by day, week and month."""
    return dashboards.revenue_trend(_compute_daily_totals(spark, data_dir))


def zone_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickup and dropoff counts per zone for the zone map."""
    return dashboards.zone_density(
        read_valid_trips(spark, data_dir), read_staged_zones(spark, data_dir)
    )


def fare_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of fares and tips by payment type."""
    return dashboards.histogram(read_valid_trips(spark, data_dir))


def fare_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact five-number summaries of fares and tips by payment type."""
    return distributions.compute_box_plot_stats(
        read_valid_trips(spark, data_dir),
        ["fare_amount", "tip_amount"],
        ["payment_type"],
    )


def zone_drilldown(
    spark: SparkSession, data_dir: str, service_zone: str = "Airfields"
) -> DataFrame:
    """Aggregate the pickups of one service zone by zone, weekday and hour."""
    return dashboards.zone_drilldown(
        read_trips_with_measures(spark, data_dir),
        read_staged_zones(spark, data_dir),
        service_zone,
    )


def top_routes(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the busiest zone-to-zone routes for each pickup borough."""
    return dashboards.top_routes(
        read_valid_trips(spark, data_dir), read_staged_zones(spark, data_dir), count
    )


def calendar_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per calendar day by month, weekend and service zone, using the date and zone dimensions."""
    daily_zone_totals_df = materialize(
        rollups.aggregate_trip_totals(
            read_valid_trips(spark, data_dir), "pickup_date", "pickup_zone_id"
        )
    )
    return dashboards.calendar_revenue(
        daily_zone_totals_df,
        models.date_dimension(daily_zone_totals_df),
        read_staged_zones(spark, data_dir),
    )


def mart_freshness(
    spark: SparkSession, data_dir: str, as_of: date = date(2023, 4, 10)
) -> DataFrame:
    """Return the row count, latest date and age of each mart as of a given date."""
    fact_df = read_valid_trips(spark, data_dir)
    daily_df = materialize(rollups.daily_revenue_from_fact(fact_df))
    marts = {
        FACT.name: (fact_df, "pickup_date"),
        DAILY_REVENUE.name: (daily_df, "pickup_date"),
        DIM_DATES.name: (models.date_dimension(daily_df), "date_day"),
        DIM_ZONES.name: (read_staged_zones(spark, data_dir), None),
    }
    return dashboards.mart_freshness(marts, as_of)


def scan_fact_range(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 1, 25),
    last_day: date = date(2023, 2, 7),
) -> DataFrame:
    """Write the fact table, then aggregate a date range by date and borough, pruning partitions by month."""
    warehouse = Warehouse.scratch(spark)
    write_fact(warehouse, read_fact_trips(spark, data_dir))
    in_range_df = datasets.read_fact_range(warehouse, first_day, last_day)
    return rollups.aggregate_trip_totals(in_range_df, "pickup_date", "pickup_borough")


def refresh_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, refresh the four dashboard datasets from it, and return their control totals."""
    warehouse = Warehouse.scratch(spark)
    write_fact(warehouse, read_fact_trips(spark, data_dir))
    return datasets.refresh_datasets(warehouse)


def merge_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write partial aggregates per file, day and payment type, then compact them to one row per day and type."""
    keys = ["pickup_date", "payment_type"]
    rollup_table = MergeOnReadTable(
        Table("payment_rollup"), lambda df: rollups.merge_rollup(df, keys)
    )
    txn = Warehouse.scratch(spark).draft()
    rollup_table.add(
        txn,
        rollups.compute_tip_partials(
            read_valid_trips(spark, data_dir, ["source_file"]), keys, "source_file"
        ),
    )
    return rollups.with_mean_tip(rollup_table.compact(txn.publish()))


def rollup_vs_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily revenue from the stored rollup and the stored fact table, and log both query durations."""
    warehouse = Warehouse.scratch(spark)
    fact_df = write_fact(warehouse, read_valid_trips(spark, data_dir, ["load_date"]))
    txn = warehouse.draft()
    REVENUE_ROLLUP.add(
        txn, rollups.compute_revenue_partials(fact_df, "load_date").drop("load_date")
    )
    comparison_df, elapsed_seconds = datasets.benchmark_rollup_vs_fact(txn.publish())
    logger.info(
        "daily revenue took %(live).3f s from the fact and %(rollup).3f s from the rollup",
        elapsed_seconds,
    )
    return comparison_df


def warehouse_table_sync(
    spark: SparkSession, data_dir: str, target: SqlTable | None = None
) -> DataFrame:
    """Write daily totals per pickup zone to a SQL warehouse table and read it back by name.

    ``target`` defaults to the table in the session config, falling back to a scratch table in the session catalog.
    """
    totals_df = (
        read_valid_trips(spark, data_dir)
        .groupBy("pickup_date", "pickup_zone_id")
        .agg(
            F.count("*").alias("trips"),
            exact_sum("total_amount").alias("revenue"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
    )
    mart_df = models.with_zone_labels(
        totals_df, read_staged_zones(spark, data_dir), ["pickup"], ["zone_name"]
    ).select(
        "pickup_date",
        "pickup_zone_id",
        F.col("pickup_zone_name").alias("zone_name"),
        "trips",
        "revenue",
        "last_pickup",
    )
    target = (
        target
        or SqlTable.configured(spark)
        or SqlTable(Warehouse.scratch(spark).catalog_name("zone_days"))
    )
    target.replace(mart_df)
    return target.read(spark)


def low_trip_alert(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 1, 1),
    last_day: date = date(2023, 3, 31),
    threshold: int = 100,
) -> DataFrame:
    """Check whether each day in a range had fewer trips than the threshold, including days with no trips."""
    daily_df = materialize(_compute_daily_totals(spark, data_dir))
    return exports.write_low_trip_alerts(
        daily_df, create_scratch_folder(spark), first_day, last_day, threshold
    )


def zone_volume_alerts(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 1, 29),
    last_day: date = date(2023, 3, 31),
) -> DataFrame:
    """Return the days on which a zone's pickup count was under half or over twice its weekday baseline."""
    return alerts.zone_volume_alerts(
        read_valid_trips(spark, data_dir), first_day, last_day
    )


def export_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily revenue report as CSV and read it back."""
    return exports.export_revenue(
        _compute_daily_totals(spark, data_dir), create_scratch_folder(spark)
    )
