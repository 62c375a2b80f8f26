"""Readers for the input tables. Each uses an explicit schema to avoid a schema inference job."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.schemas import INPUT_TABLES, LAKE_TRIPS, Schema, to_ddl


def read_with_schema(
    spark: SparkSession, path: str, schema: Schema, file_format: str = "parquet"
) -> DataFrame:
    """Read a file or folder with an explicit schema. Text formats fail on malformed records."""
    return spark.read.load(path, file_format, to_ddl(schema), mode="FAILFAST")


def read_lake_trips(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read an external lake table of trips with the ``LAKE_TRIPS`` schema."""
    return read_with_schema(spark, path, LAKE_TRIPS, file_format)


def get_input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in :data:`tripmart.schemas.INPUT_TABLES`."""
    return read_with_schema(spark, get_input_path(data_dir, name), INPUT_TABLES[name])


def read_lookup_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a single hand-edited lookup file as numbered lines, with columns ``line_no`` and ``csv_line``."""
    lines_df = spark.read.text(path, wholetext=True).select(
        F.posexplode(F.split("value", r"\r?\n"))
    )
    return lines_df.select(
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        F.col("col").alias("csv_line"),
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow so that actions do not need a Python worker."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
