"""Reader for the input tables of a corpus."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources.inputs import get_input_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``embeddings`` from a directory of Parquet tables."""
    return spark.read.parquet(get_input_path(data_dir, name))
