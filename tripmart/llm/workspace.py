"""Intermediate table storage for jobs with corpus-sized steps.

Tables are written to the cluster's shared folder, so losing an executor costs at most the current step. Shuffle files
are cleaned up after each step's write, and tables after each job, so disk usage does not accumulate.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tripmart.sources.files import TemporaryFolder, parquet_writer
from tripmart.sources.scratch import create_scratch_folder, get_shared_folder

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Texts and hashes have high cardinality, so Parquet would build dictionaries only to fall back to plain encoding.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
}


class Workspace:
    """Temporary tables that are deleted when the ``with`` block exits. Use :func:`keep` for longer-lived results."""

    def __init__(self, spark: SparkSession):
        self._folder = TemporaryFolder(spark, get_shared_folder(spark))
        self._tables = 0

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def new_location(self) -> str:
        """Return a unique path for a new table."""
        self._tables += 1
        return f"{self._folder.location}/{self._tables}"

    def store(self, rows: DataFrame) -> DataFrame:
        """Write a DataFrame and read it back, truncating its lineage and giving the join planner size statistics."""
        return _write(rows, self.new_location())

    def store_with_total(self, rows: DataFrame, total: Column) -> tuple[DataFrame, int]:
        """Store a DataFrame and compute a count or sum in the same pass. The total is 0 for empty input."""
        observation = Observation()
        stored_df = self.store(rows.observe(observation, total.alias("total")))
        return stored_df, observation.get.get("total") or 0


def keep(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for the lifetime of the application."""
    return _write(rows, f"{create_scratch_folder(rows.sparkSession)}/rows")


def _write(rows: DataFrame, location: str) -> DataFrame:
    with shuffles_released(rows.sparkSession):
        parquet_writer(rows).options(**PARQUET_OPTIONS).save(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup within the block, so each query's files are deleted as soon as it finishes."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
