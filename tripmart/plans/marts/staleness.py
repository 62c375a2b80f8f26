"""Detect and rebuild the marts that lag behind the lake table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.times import utc_now
from tripmart.operators import dashboards, models
from tripmart.operators.relational import collect_distinct_values, union_all
from tripmart.operators.rollups import (
    daily_revenue_from_rollup,
    daily_revenue_from_fact,
)
from tripmart.plans.lake.ingest import LAKE, LAKE_FILES, ZONE_LOOKUP
from tripmart.plans.marts.build import (
    DAILY_REVENUE,
    DIM_DATES,
    FACT,
    MART_DATE_COLUMNS,
    build_models,
    sum_revenue,
)
from tripmart.sources.scratch import materialize
from tripmart.sources.warehouse import Warehouse


def mart_lag(warehouse: Warehouse, as_of: date | None = None) -> DataFrame:
    """Return each dated mart's row count, latest date up to ``as_of``, revenue, ``days_behind`` and ``stale`` flag.

    ``days_behind`` counts the days with fewer trips in the mart than in the lake, or missing from the date dimension.
    """
    lake_daily = materialize(
        daily_revenue_from_fact(
            models.with_pickup_date(models.stage_trips(warehouse.read(LAKE)))
        )
    )
    marts = {table: warehouse.read(table) for table in (FACT, DAILY_REVENUE, DIM_DATES)}

    def find_incomplete_days(mart_daily: DataFrame) -> DataFrame:
        mart_counts = mart_daily.select(
            "pickup_date", F.col("trip_count").alias("held")
        )
        return lake_daily.join(mart_counts, "pickup_date", "left").filter(
            F.zeroifnull("held") < F.col("trip_count")
        )

    incomplete_days = {
        FACT: find_incomplete_days(daily_revenue_from_fact(marts[FACT])),
        DAILY_REVENUE: find_incomplete_days(
            daily_revenue_from_rollup(marts[DAILY_REVENUE])
        ),
        DIM_DATES: models.date_dimension(lake_daily).join(
            marts[DIM_DATES], "date_day", "left_anti"
        ),
    }
    mart_metrics = (
        dashboards.mart_freshness(
            {table.name: (df, MART_DATE_COLUMNS[table])}, as_of or utc_now().date()
        ).select(
            "mart",
            "row_count",
            "latest_date",
            df.agg(sum_revenue(df)).scalar().alias("revenue"),
            incomplete_days[table].agg(F.count("*")).scalar().alias("days_behind"),
        )
        for table, df in marts.items()
    )
    return materialize(
        union_all(*mart_metrics).withColumn("stale", F.col("days_behind") > 0)
    )


def rebuild_stale_marts(warehouse: Warehouse, as_of: date | None = None) -> DataFrame:
    """Rebuild the stale marts from the stored lake and zone lookup, and return the pre-rebuild :func:`mart_lag`."""
    lag_report = mart_lag(warehouse, as_of)
    if stale_marts := collect_distinct_values(lag_report.filter("stale"), "mart"):
        lake, zone_lookup, files = map(warehouse.read, (LAKE, ZONE_LOOKUP, LAKE_FILES))
        build_models(warehouse, lake, zone_lookup, stale_marts, files=files)
    return lag_report
