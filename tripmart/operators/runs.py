"""Job and run summaries derived from lineage events, which may be duplicated, late or out of order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.numbers import exceeds_tolerance, percent
from tripmart.functions.times import seconds_between
from tripmart.operators.distributions import compute_quantiles
from tripmart.operators.ordered import as_of_join, with_running_aggregates, time_bucket
from tripmart.operators.relational import top_n_per_group

JOB_KEY = ("job_namespace", "job_name")
RUN_KEY = (*JOB_KEY, "run_id")

# Tie-break order for equal timestamps: types listed later are treated as more recent.
EVENT_TYPES = ("START", "RUNNING", "COMPLETE", "ABORT", "FAIL")
TERMINAL_EVENT_TYPES = ("COMPLETE", "ABORT", "FAIL")


def filter_completed_events(events: DataFrame) -> DataFrame:
    """Return COMPLETE events, which report the actual inputs and outputs of successful runs."""
    return events.filter(F.col("event_type") == "COMPLETE")


def _event_type_rank() -> Column:
    return F.array_position(F.lit(list(EVENT_TYPES)), F.col("event_type"))


def run_progress(events: DataFrame, keys: Sequence[str] = RUN_KEY) -> DataFrame:
    """Aggregate events into per-run progress records that :func:`merge_progress` can combine."""
    event_type = F.col("event_type")
    event_time = F.col("event_time")
    progress = events.filter(event_type.isin(*EVENT_TYPES)).select(
        *keys,
        F.struct(event_time, _event_type_rank().alias("rank"), event_type).alias(
            "latest"
        ),
        F.when(event_type == "START", event_time).alias("started_at"),
        F.when(event_type.isin(*TERMINAL_EVENT_TYPES), event_time).alias("ended_at"),
        (event_type == "FAIL").alias("has_failed"),
    )
    return merge_progress(progress, keys)


def merge_progress(progress: DataFrame, keys: Sequence[str] = RUN_KEY) -> DataFrame:
    """Merge progress into one row per run. Uses only min and max, so duplicates and arrival order have no effect."""
    return progress.groupBy(*keys).agg(
        F.max("latest").alias("latest"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.max("has_failed").alias("has_failed"),
    )


def derive_run_states(progress: DataFrame) -> DataFrame:
    """Derive each run's state, start time, end time and duration from its merged progress."""
    return progress.select(
        *RUN_KEY,
        F.col("latest.event_type").alias("run_state"),
        "started_at",
        "ended_at",
        seconds_between("started_at", "ended_at").alias("duration_seconds"),
    )


def job_runs(events: DataFrame) -> DataFrame:
    """Return the run count, failed run count and latest event for each job."""
    jobs_df = (
        run_progress(events)
        .groupBy(*JOB_KEY)
        .agg(
            F.count("*").alias("runs"),
            F.count_if("has_failed").alias("failed_runs"),
            F.max(F.struct("latest", "run_id")).alias("last"),
        )
    )
    return jobs_df.select(
        *JOB_KEY,
        "runs",
        "failed_runs",
        F.col("last.run_id").alias("latest_run_id"),
        F.col("last.latest.event_type").alias("latest_state"),
        F.col("last.latest.event_time").alias("latest_time"),
    )


def job_durations(events: DataFrame) -> DataFrame:
    """Compute duration percentiles of each job's completed runs, excluding missing starts and negative durations."""
    timed_runs_df = derive_run_states(run_progress(events)).filter(
        (F.col("run_state") == "COMPLETE") & (F.col("duration_seconds") >= 0)
    )
    percentiles = {"median_seconds": 50, "p95_seconds": 95, "max_seconds": 100}
    return compute_quantiles(
        timed_runs_df, JOB_KEY, "duration_seconds", percentiles
    ).withColumnRenamed("size", "timed_runs")


def summarize_scheduled_runs(events: DataFrame) -> DataFrame:
    """Return each top-level run with counts of its child tasks by latest state.

    If a parent's own events are missing, its tasks are reported under its run ID with a null job and state.
    """
    progress = run_progress(events, ["parent_run_id", *RUN_KEY])
    is_task = F.col("parent_run_id").isNotNull()
    state = F.col("latest.event_type")
    is_failed = state.isin("ABORT", "FAIL")
    count_exprs = {
        "tasks": F.count("*"),
        "completed": F.count_if(state == "COMPLETE"),
        "failed": F.count_if(is_failed),
        "unfinished": F.count_if(~state.isin(*TERMINAL_EVENT_TYPES)),
    }
    first_failed_job = F.min(F.when(is_failed, F.struct("ended_at", "job_name")))[
        "job_name"
    ]
    task_counts_df = (
        progress.filter(is_task)
        .groupBy(F.col("parent_run_id").alias("run_id"))
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            first_failed_job.alias("first_failed_job"),
        )
    )
    return (
        derive_run_states(progress.filter(~is_task))
        .join(task_counts_df, "run_id", "full")
        .fillna(0, list(count_exprs))
    )


def recent_events(events: DataFrame, limit: int = 5) -> DataFrame:
    """Return the ``limit`` most recent distinct events in each namespace."""
    event_columns = ["job_name", "run_id", "event_type", "event_time"]
    order_by = [
        F.desc("event_time"),
        "run_id",
        "job_name",
        F.asc_nulls_last("event_type"),
    ]
    distinct_df = events.select("job_namespace", *event_columns).distinct()
    latest_df = top_n_per_group(
        distinct_df, ["job_namespace"], order_by, limit, "event_rank"
    )
    return latest_df.select("job_namespace", "event_rank", *event_columns)


def _extract_dataset_writes(events: DataFrame) -> DataFrame:
    writes_df = filter_completed_events(events).select(
        *RUN_KEY, "event_time", F.inline("outputs")
    )
    return writes_df.filter(F.col("dataset").isNotNull())


def detect_volume_shifts(events: DataFrame, tolerance_pct: float = 5) -> DataFrame:
    """Return writes whose row count differs from the dataset's previous write by more than ``tolerance_pct``."""
    order_by = ["event_time", "run_id", "row_count"]
    row_count = F.col("row_count")
    previous_count = F.col("previous.row_count")
    writes_df = (
        _extract_dataset_writes(events)
        .filter(row_count.isNotNull())
        .select("dataset", *order_by)
        .distinct()
    )
    agg_inputs = {"previous": F.struct(*order_by)}
    return (
        with_running_aggregates(
            writes_df,
            ["dataset"],
            order_by,
            time_bucket("event_time"),
            F.max,
            agg_inputs,
            include_current=False,
        )
        .filter(exceeds_tolerance(row_count, previous_count, tolerance_pct))
        .select(
            "dataset",
            "run_id",
            "event_time",
            "row_count",
            previous_count.alias("previous_count"),
            percent(row_count.cast("double") - previous_count, previous_count).alias(
                "change_pct"
            ),
        )
    )


def with_last_writer(results_df: DataFrame, events: DataFrame) -> DataFrame:
    """Join each test result to the job run that last wrote its model at or before ``run_at``, if any."""
    writer = F.struct("run_id", *JOB_KEY, F.col("event_time").alias("written_at"))
    writers_df = _extract_dataset_writes(events).select(
        F.col("dataset").alias("model_name"),
        F.col("event_time").alias("run_at"),
        writer.alias("writer"),
    )
    joined_df = as_of_join(results_df, writers_df, ["model_name"], "run_at", "writer")
    return joined_df.select(
        *results_df.columns, *(f"writer.{name}" for name in (*RUN_KEY, "written_at"))
    )
