"""Commands for serving data to dashboards, analysts and downstream systems."""

from datetime import date

from pyspark.sql import SparkSession

from tripmart.cli.common import (
    LAKE_ARG,
    OUTPUT_ARG,
    argument,
    command,
    write_or_show,
    read_lake,
    read_table,
    show,
)
from tripmart.functions.times import utc_now
from tripmart.plans.lake.ingest import LAKE, ZONE_LOOKUP
from tripmart.plans.marts.build import DAILY_REVENUE, VIEW_NAMES, define_models
from tripmart.plans.serving import datasets, exports
from tripmart.plans.serving.charts import CHARTS
from tripmart.registry import QUERIES
from tripmart.sources.catalog import create_temp_view
from tripmart.sources.sql_warehouse import SETTINGS_PREFIX, SqlTable
from tripmart.sources.warehouse import Warehouse


@command()
def dashboards(warehouse: Warehouse) -> None:
    """Refresh the dashboard datasets from the current fact table."""
    show(datasets.refresh_datasets(warehouse))


@command(argument("reports_dir"))
def report(warehouse: Warehouse, reports_dir: str) -> None:
    """Export the daily revenue report as CSV."""
    print(
        f"exported {exports.export_revenue(warehouse.read(DAILY_REVENUE), reports_dir).count()} days"
    )


@command(
    argument("reports_dir"),
    argument("--first-day", type=date.fromisoformat, help="default: the last day"),
    argument("--last-day", type=date.fromisoformat, help="default: today in UTC"),
    argument("--threshold", type=int, default=100),
)
def alert(
    warehouse: Warehouse,
    reports_dir: str,
    first_day: date | None,
    last_day: date | None,
    threshold: int,
) -> None:
    """Write a CSV alert row for each day with a trip count below the threshold."""
    last_day = last_day or utc_now().date()
    alerts_df = exports.write_low_trip_alerts(
        warehouse.read(DAILY_REVENUE),
        reports_dir,
        first_day or last_day,
        last_day,
        threshold,
    )
    show(alerts_df.filter("fired").orderBy("as_of"))


@command(argument("table"))
def sync(warehouse: Warehouse, table: str) -> None:
    """Copy a table to the SQL warehouse specified in the Spark session config."""
    target = SqlTable.configured(warehouse.spark)
    if not target:
        raise LookupError(
            f"set {SETTINGS_PREFIX}table, and the options of its connection under the same prefix"
        )
    target.replace(read_table(warehouse, table))


@command(
    argument(
        "name", choices=sorted(CHARTS), metavar="name", help="one of: %(choices)s"
    ),
    OUTPUT_ARG,
)
def chart(warehouse: Warehouse, name: str, output: str | None) -> None:
    """Run a dashboard chart query against the stored marts."""
    write_or_show(CHARTS[name](warehouse), output)


@command(argument("statement"), LAKE_ARG, OUTPUT_ARG)
def sql(warehouse: Warehouse, statement: str, lake: str, output: str | None) -> None:
    """Run a SQL query against the warehouse's tables and views."""
    for table in warehouse.tables():
        create_temp_view(read_table(warehouse, table.name), table.name)
    if warehouse.has(ZONE_LOOKUP) and (lake != LAKE.name or warehouse.has(LAKE)):
        models = define_models(read_lake(warehouse, lake), warehouse.read(ZONE_LOOKUP))
        for view_name in VIEW_NAMES:
            create_temp_view(models[view_name], view_name)
    write_or_show(warehouse.spark.sql(statement), output)


@command(
    argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    ),
    argument("data_dir", help="a folder with one <table>.parquet per input table"),
    OUTPUT_ARG,
    on_warehouse=False,
)
def query(spark: SparkSession, name: str, data_dir: str, output: str | None) -> None:
    """Run a registered query on a directory of input tables."""
    write_or_show(QUERIES[name](spark, data_dir), output)
