"""Dashboard queries against a built warehouse. Each reads the smallest mart that has the data it needs."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from tripmart.functions.times import utc_now
from tripmart.operators import dashboards, distributions, rollups
from tripmart.plans.marts.build import (
    DAILY_REVENUE,
    DIM_DATES,
    DIM_ZONES,
    FACT,
    MART_DATE_COLUMNS,
)
from tripmart.plans.marts.staleness import mart_lag
from tripmart.plans.quality.checkpoints import latest_validations, validation_history
from tripmart.sources.warehouse import Warehouse


def freshness(warehouse: Warehouse, as_of: date | None = None) -> DataFrame:
    """Return the row count, latest date and age of each stored mart as of the given date (default: today)."""
    marts = {
        table.name: (warehouse.read(table), date_col)
        for table, date_col in MART_DATE_COLUMNS.items()
    }
    return dashboards.mart_freshness(marts, as_of or utc_now().date())


def calendar_revenue(warehouse: Warehouse) -> DataFrame:
    """Return revenue per calendar day, grouped by month, weekend flag and service zone."""
    daily_zone_totals = rollups.aggregate_trip_totals(
        warehouse.read(FACT), "pickup_date", "pickup_zone_id"
    )
    return dashboards.calendar_revenue(
        daily_zone_totals, warehouse.read(DIM_DATES), warehouse.read(DIM_ZONES)
    )


CHARTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "revenue_trend": lambda warehouse: dashboards.revenue_trend(
        warehouse.read(DAILY_REVENUE)
    ),
    "borough_summary": lambda warehouse: dashboards.borough_summary(
        warehouse.read(FACT)
    ),
    "borough_heatmap": lambda warehouse: dashboards.borough_heatmap(
        warehouse.read(FACT)
    ),
    "zone_density": lambda warehouse: dashboards.zone_density(
        warehouse.read(FACT), warehouse.read(DIM_ZONES)
    ),
    "top_routes": lambda warehouse: dashboards.top_routes(
        warehouse.read(FACT), warehouse.read(DIM_ZONES)
    ),
    "fare_histogram": lambda warehouse: dashboards.histogram(warehouse.read(FACT)),
    "fare_boxplot": lambda warehouse: distributions.compute_box_plot_stats(
        warehouse.read(FACT), [*dashboards.BIN_WIDTHS], ["payment_type"]
    ),
    "calendar_revenue": calendar_revenue,
    "mart_freshness": freshness,
    "mart_lag": mart_lag,
    "validation_history": validation_history,
    "latest_validations": latest_validations,
}
