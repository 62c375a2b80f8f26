"""Catalog helpers for registering temporary views and external tables."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.schemas import Schema, to_ddl
from tripmart.sources import files


def create_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register a DataFrame as a temporary view and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def create_table_alias_view(
    spark: SparkSession, table_name: str, view_name: str
) -> DataFrame:
    """Create and return a temporary view that always reflects the current contents of a catalog table."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {view_name} AS SELECT * FROM {table_name}"
    )
    return spark.table(view_name)


def ensure_database(spark: SparkSession, name: str, folder: str) -> None:
    """Create a database if it does not exist."""
    if not spark.catalog.databaseExists(name):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION {_quote_sql_string(folder)}",
            {"name": name},
        )


def refresh_table(
    spark: SparkSession,
    name: str,
    folder: str,
    schema: Schema,
    file_format: str = "parquet",
    partition_by: str | None = None,
) -> DataFrame:
    """Recreate an external table over a folder so that readers see its current files and partitions.

    Data files are not modified. Raises ``ValueError`` for a managed table, as dropping it would delete its data.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    storage_clauses = f"USING {file_format}" + (
        f" PARTITIONED BY ({partition_by})" if partition_by else ""
    )
    location = _quote_sql_string(files.qualify_path(spark, folder))
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({to_ddl(schema)}) {storage_clauses} LOCATION {location}",
        {"name": name},
    )
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
