"""Entry points for the lineage and tracing queries, run on a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.times import timestamp_literal
from tripmart.operators import lineage, models, result_history, runs
from tripmart.operators.layouts import conform_to_schema
from tripmart.operators.profiles import count_nulls
from tripmart.operators.relational import union_all
from tripmart.plans.base import read_staged_zones
from tripmart.plans.lake.ingest import LAKE, reload_lake
from tripmart.plans.lineage import links, tracing
from tripmart.plans.lineage.column_links import COLUMN_LINEAGE_EDGES
from tripmart.plans.marts.build import (
    DAILY_REVENUE,
    FACT,
    MART_DATE_COLUMNS,
    build_models,
)
from tripmart.sources.inputs import get_input_path, read_input
from tripmart.sources.run_log import RunLog
from tripmart.sources.scratch import materialize
from tripmart.sources.warehouse import Warehouse


def _read_dataset_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.build_dataset_edges(read_input(spark, data_dir, "run_events"))


def audited_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lake table, fact table and daily mart, and return the lineage events emitted by those writes."""
    log = RunLog(Warehouse.scratch(spark))
    lake = log.audited_write(
        "ingest",
        ["raw_trips"],
        LAKE,
        conform_to_schema(read_input(spark, data_dir, "raw_trips")),
    )
    trips = models.trip_fact(
        models.enrich_trips(
            models.stage_trips(lake), read_staged_zones(spark, data_dir)
        )
    )
    fact = log.audited_write(
        "build_fact", [LAKE.name, "taxi_zones"], FACT, models.with_pickup_month(trips)
    )
    log.audited_write(
        "build_daily", [FACT.name], DAILY_REVENUE, models.daily_revenue(fact)
    )
    output = F.get("outputs", 0)
    return log.events().select(
        *runs.JOB_KEY,
        "event_type",
        F.array_join("inputs", ",").alias("input_names"),
        output["dataset"].alias("output_name"),
        output["row_count"].alias("row_count"),
        "run_id",
        "event_time",
    )


def job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run counts and latest state of each job in each namespace."""
    return runs.job_runs(read_input(spark, data_dir, "run_events"))


def job_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median, 95th percentile and maximum duration of each job's completed runs."""
    return runs.job_durations(read_input(spark, data_dir, "run_events"))


def scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheduler run with its task outcomes and first failed task."""
    return runs.summarize_scheduled_runs(read_input(spark, data_dir, "run_events"))


def recent_events(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the latest ``count`` lineage events for each namespace."""
    return runs.recent_events(read_input(spark, data_dir, "run_events"), count)


def output_volume_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find writes whose row count changed by more than 5% from the previous write."""
    return runs.detect_volume_shifts(read_input(spark, data_dir, "run_events"))


def lineage_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the lineage edge table, merging events in two batches split at the arrival time midpoint."""
    warehouse = Warehouse.scratch(spark)
    events = read_input(spark, data_dir, "run_events")
    min_ts, max_ts = events.agg(F.min("received_at"), F.max("received_at")).first()
    in_first_batch = F.col("received_at") <= timestamp_literal(
        min_ts + (max_ts - min_ts) / 2 if min_ts else datetime.max
    )
    for batch in (events.filter(in_first_batch), events.filter(~in_first_batch)):
        links.merge_events(warehouse, batch)
    return warehouse.read(links.LINEAGE_EDGES)


def reconcile_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edges where a job's run events and declared column lineage disagree, which can make traces misleading."""
    events = read_input(spark, data_dir, "run_events")
    declared_edges = read_input(spark, data_dir, "column_edges")
    return lineage.reconcile_edges(events, declared_edges)


def stale_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find datasets that need a rebuild because an input was written after their last build."""
    return lineage.find_stale_datasets(read_input(spark, data_dir, "run_events"))


def trace_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each rejected or failing row with its source file and reason, and summarize them by file."""
    raw_trips = read_input(spark, data_dir, "raw_trips")
    return tracing.trace_to_files(
        Warehouse.scratch(spark), raw_trips, read_staged_zones(spark, data_dir)
    )


def failed_test_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed test with the job run that last wrote the tested model."""
    failed_runs = result_history.failed_runs(read_input(spark, data_dir, "test_log"))
    return runs.with_last_writer(failed_runs, read_input(spark, data_dir, "run_events"))


def upstream_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitive upstream dependencies of each dataset, back to the raw sources."""
    return lineage.get_upstream_lineage(_read_dataset_edges(spark, data_dir))


def column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source columns of each derived column."""
    return lineage.find_column_origins(
        lineage.build_column_edges(read_input(spark, data_dir, "column_edges"))
    )


def trace_failed_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage path from each raw source to each model with currently failing tests."""
    failing_models = materialize(
        result_history.get_failing_models(read_input(spark, data_dir, "test_log"))
    )
    traces = lineage.trace_to_sources(
        failing_models, _read_dataset_edges(spark, data_dir)
    )
    return traces.select(
        "model_name", "source_dataset", "failing_tests", "hops", "trace_path"
    )


def trace_failed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the column checked by each currently failing test to its raw source columns."""
    failing_tests = result_history.get_failing_tests(
        read_input(spark, data_dir, "test_log")
    )
    edges = lineage.build_column_edges(read_input(spark, data_dir, "column_edges"))
    return lineage.trace_columns(
        materialize(result_history.with_tested_column(failing_tests)), edges
    )


def blocked_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the cross-team quality gate: return currently failing models and the downstream datasets they block."""
    failing_models = result_history.get_failing_models(
        read_input(spark, data_dir, "test_log")
    )
    return lineage.find_blocked_datasets(
        failing_models, _read_dataset_edges(spark, data_dir)
    )


def downstream_impact(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "core.lake_trips",
    since: datetime = datetime(2023, 1, 15, 10),
) -> DataFrame:
    """Find the downstream datasets that a bad load may have affected, with the earliest impact time for each."""
    return lineage.find_impacted_datasets(
        read_input(spark, data_dir, "run_events"), dataset, since
    )


def rebuild_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all datasets into topological levels for a rebuild, reporting dependency cycles as groups."""
    return lineage.compute_rebuild_order(_read_dataset_edges(spark, data_dir))


def lineage_components(
    spark: SparkSession, data_dir: str, anchor: str = "core.fct_trips"
) -> DataFrame:
    """Find the connected components of the lineage graph, and flag the datasets connected to ``anchor``."""
    return lineage.find_lineage_components(_read_dataset_edges(spark, data_dir), anchor)


def untested_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find datasets that were never tested or were written after their last test, and count their dependents."""
    return lineage.find_untested_datasets(
        read_input(spark, data_dir, "run_events"),
        read_input(spark, data_dir, "test_log"),
    )


def model_column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and trace each mart column to its raw source columns, with their row and null counts."""
    warehouse = Warehouse.scratch(spark)
    sources = {
        name: read_input(spark, data_dir, name) for name in ("raw_trips", "taxi_zones")
    }
    build_models(
        warehouse,
        reload_lake(warehouse, get_input_path(data_dir, "raw_trips")),
        sources["taxi_zones"],
    )
    origins = lineage.find_column_origins(
        lineage.build_column_edges(warehouse.read(COLUMN_LINEAGE_EDGES))
    ).drop("hops")
    origins = origins.toDF("mart", "column_name", "origin_table", "origin_column")
    is_mart_column = F.col("mart").isin([mart.name for mart in MART_DATE_COLUMNS]) & (
        F.col("column_name") != FACT.partition_by
    )
    null_counts = union_all(
        *(
            count_nulls(df).withColumn("origin_table", F.lit(name))
            for name, df in sources.items()
        )
    )
    null_counts = null_counts.toDF(
        "origin_column", "origin_rows", "origin_nulls", "origin_table"
    )
    origins_with_counts = origins.filter(is_mart_column).join(
        null_counts, ["origin_table", "origin_column"]
    )
    return origins_with_counts.select(*origins.columns, "origin_rows", "origin_nulls")
