"""CSV exports of the scheduled report and the daily alert for downstream delivery."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.numbers import round_half_even
from tripmart.operators.alerts import check_daily_trip_threshold
from tripmart.sources.reports import export_report, read_report

REVENUE_REPORT_SCHEMA = {
    "pickup_date": "date",
    "trip_count": "bigint",
    "total_revenue": "double",
}


def export_revenue(daily_df: DataFrame, reports_dir: str) -> DataFrame:
    """Export the daily revenue chart data with amounts rounded to two decimals, and read the report back."""
    formatted_revenue = F.format_string(
        "%.2f", round_half_even(F.col("total_revenue"), 2)
    )
    report_df = daily_df.select(
        "pickup_date", "trip_count", formatted_revenue.alias("total_revenue")
    )
    folder = export_report(
        report_df, reports_dir, "daily_revenue", order_by="pickup_date"
    )
    return read_report(daily_df.sparkSession, folder, REVENUE_REPORT_SCHEMA)


def write_low_trip_alerts(
    daily_df: DataFrame,
    reports_dir: str,
    first_day: date,
    last_day: date,
    threshold: int = 100,
) -> DataFrame:
    """Check each day's trip count against the threshold, export the fired alerts, and return all results."""
    checks_df = check_daily_trip_threshold(daily_df, first_day, last_day, threshold)
    export_report(
        checks_df.filter("fired"), reports_dir, "low_trip_alerts", order_by="as_of"
    )
    return checks_df
