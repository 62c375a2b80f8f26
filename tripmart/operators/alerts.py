"""Trip volume alerts. Days without trips have no input rows, so each alert fills them in with a zero count."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.times import explode_date_range, in_date_range

BASELINE_WEEKS = 4


def check_daily_trip_threshold(
    daily: DataFrame, first_day: date, last_day: date, threshold: int = 100
) -> DataFrame:
    """Flag each ``as_of`` date in the range on which the daily mart's trip count is below the threshold."""
    dates = daily.sparkSession.range(1, numPartitions=1).select(
        explode_date_range(first_day, last_day).alias("as_of")
    )
    counts = (
        daily.filter(in_date_range("pickup_date", first_day, last_day))
        .groupBy(F.col("pickup_date").alias("as_of"))
        .agg(F.count("*").alias("row_count"), F.sum("trip_count").alias("trip_count"))
    )
    return (
        dates.join(counts, "as_of", "left")
        .fillna(0)
        .withColumn("fired", F.col("trip_count") < threshold)
    )


def zone_volume_alerts(
    trips: DataFrame,
    first_day: date,
    last_day: date,
    factor: float = 2.0,
    min_baseline: float = 3.0,
) -> DataFrame:
    """Return the days on which a zone's pickup count deviates from its baseline by more than ``factor``.

    The baseline is the same-weekday mean of the previous four weeks. Baselines below ``min_baseline`` are skipped.
    """
    counts = (
        trips.filter(
            in_date_range(
                "pickup_date", first_day - timedelta(weeks=BASELINE_WEEKS), last_day
            )
        )
        .groupBy("pickup_zone_id", "pickup_date")
        .count()
    )
    # Explode each count to its own date and to the later dates whose baseline includes it.
    weeks_later = F.col("weeks_later")
    with_baseline = (
        counts.withColumn(
            "weeks_later", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_WEEKS)))
        )
        .groupBy(
            "pickup_zone_id",
            F.date_add("pickup_date", weeks_later * 7).alias("pickup_date"),
        )
        .agg(
            F.sum(F.when(weeks_later == 0, F.col("count")).otherwise(0)).alias("trips"),
            (
                F.sum(F.when(weeks_later > 0, F.col("count")).otherwise(0))
                / BASELINE_WEEKS
            ).alias("baseline"),
        )
        .filter(
            in_date_range("pickup_date", first_day, last_day)
            & (F.col("baseline") >= min_baseline)
        )
    )
    trip_count = F.col("trips")
    baseline = F.col("baseline")
    direction = F.when(trip_count < baseline / factor, "drop").when(
        trip_count > baseline * factor, "spike"
    )
    return with_baseline.withColumn("direction", direction).filter(
        F.col("direction").isNotNull()
    )
