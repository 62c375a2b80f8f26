"""Scratch space on the cluster's shared storage, so that intermediate results survive executor loss."""

import itertools
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmart.sources.files import TemporaryFolder, parquet_writer


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on a single machine may leave it unset."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark_context.master.split("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="tripmart-"))
    return spark_context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted on application exit, and return its path."""
    return TemporaryFolder(spark, get_shared_folder(spark)).location


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back.

    This truncates the lineage like a checkpoint, and also gives the optimizer size statistics for downstream joins.
    """
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame and delete its files on exit, so long-running jobs do not accumulate scratch tables."""
    folder = TemporaryFolder(rows.sparkSession, get_shared_folder(rows.sparkSession))
    try:
        yield _write_and_read_back(rows, folder.location)
    finally:
        folder.remove()


def materialize_and_check_any(
    rows: DataFrame, condition: Column
) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether any row matches the condition."""
    return _write_and_check_any(
        rows, create_scratch_folder(rows.sparkSession), condition
    )


def materialize_if_nonempty(rows: DataFrame) -> DataFrame | None:
    """Return the materialized DataFrame, or None if it is empty."""
    materialized_df, has_rows = materialize_and_check_any(rows, F.lit(True))
    return materialized_df if has_rows else None


def iterate_until_converged(
    state_df: DataFrame, step_fn: Callable[[DataFrame, int], DataFrame], while_any: str
) -> DataFrame:
    """Apply ``step_fn(state_df, iteration)`` until no row has the ``while_any`` flag set, then drop that column.

    Each iteration is materialized to keep query plans small. The previous iteration's files are then deleted.
    """
    spark = state_df.sparkSession
    previous_folder = None
    for iteration in itertools.count():
        folder = TemporaryFolder(spark, get_shared_folder(spark))
        state_df, has_active_rows = _write_and_check_any(
            step_fn(state_df, iteration), folder.location, F.col(while_any)
        )
        if previous_folder:
            previous_folder.remove()
        if not has_active_rows:
            return state_df.drop(while_any)
        previous_folder = folder


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    parquet_writer(rows).save(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def _write_and_check_any(
    rows: DataFrame, folder: str, condition: Column
) -> tuple[DataFrame, bool]:
    """Write a DataFrame and check in the same pass whether any row matches the condition."""
    observation = Observation()
    materialized_df = _write_and_read_back(
        rows.observe(observation, F.count_if(condition).alias("matches")), folder
    )
    return materialized_df, bool(observation.get.get("matches"))
