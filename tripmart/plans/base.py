"""Lazy base DataFrames shared by most queries over a directory of input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import models
from tripmart.sources.inputs import read_input


def read_staged_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup with its staging column names."""
    return models.stage_zones(read_input(spark, data_dir, "taxi_zones"))


def read_valid_trips(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Read staged trips with their pickup date and any raw columns listed in ``keep``."""
    return models.with_pickup_date(
        models.stage_trips(read_input(spark, data_dir, "raw_trips"), keep)
    )


def read_trips_with_measures(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the trip fact table without zone labels. Spark would run the zone joins even if their columns were unused."""
    return models.with_measures(read_valid_trips(spark, data_dir, keep))


def read_fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full trip fact table, including zone labels."""
    staged_df = models.stage_trips(read_input(spark, data_dir, "raw_trips"))
    return models.trip_fact(
        models.enrich_trips(staged_df, read_staged_zones(spark, data_dir))
    )
