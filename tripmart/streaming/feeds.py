"""Streaming sources: a landing folder, a message broker, or a replay of a stored table."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.times import to_utc_ntz
from tripmart.schemas import Schema, to_ddl
from tripmart.sources.files import parquet_writer
from tripmart.sources.inputs import read_with_schema
from tripmart.sources.scratch import create_scratch_folder

# A replayed batch is split into up to one file per core, provided each file gets at least this many rows.
_MIN_ROWS_PER_FILE = 15_000


def read_file_stream(
    spark: SparkSession, folder: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files in a folder: existing files first, then new ones as they arrive."""
    reader = spark.readStream.schema(to_ddl(schema))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_as_stream(
    spark: SparkSession, path: str, schema: Schema, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches, for backfills and testing.

    A folder with enough files is streamed in place. Otherwise the data is first split into files in the
    scratch folder, preserving row order.
    """
    source_df = read_with_schema(spark, path, schema)
    if len(source_df.inputFiles()) < num_batches:
        path = f"{create_scratch_folder(spark)}/playback"
        rows_per_batch = math.ceil(source_df.count() / num_batches)
        files_per_batch = max(
            min(
                spark.sparkContext.defaultParallelism,
                rows_per_batch // _MIN_ROWS_PER_FILE,
            ),
            1,
        )
        parquet_writer(source_df).option(
            "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
        ).save(path)
        source_df = read_with_schema(spark, path, schema)
    return read_file_stream(
        spark, path, schema, math.ceil(len(source_df.inputFiles()) / num_batches)
    )


def read_kafka_stream(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Stream trip messages from Kafka, passing ``options`` to the source. The connector must be on the classpath."""
    return to_trip_messages(spark.readStream.format("kafka").options(**options).load())


def to_trip_messages(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the :data:`tripmart.schemas.TRIP_MESSAGES` schema."""
    return kafka_df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        to_utc_ntz("timestamp").alias("msg_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )
