"""Human-readable CSV reports, each written as a single sorted file with a header."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.schemas import Schema, to_ddl


def export_report(
    report_df: DataFrame, reports_dir: str, name: str, order_by: str
) -> str:
    """Write a report to its own folder under ``reports_dir``, overwriting any previous export, and return the path.

    A single task writes the file, so use this only for summaries of bounded size, such as one row per day.
    """
    folder = f"{reports_dir.rstrip('/')}/report={name}"
    report_df.repartition(1).sortWithinPartitions(order_by).write.csv(
        folder, mode="overwrite", header=True
    )
    return folder


def read_report(spark: SparkSession, folder: str, schema: Schema) -> DataFrame:
    """Read a report, failing if the header or any row does not match the schema."""
    return spark.read.csv(
        folder, to_ddl(schema), header=True, enforceSchema=False, mode="FAILFAST"
    )
