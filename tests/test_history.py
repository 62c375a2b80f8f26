"""Test time-ordered queries over logs with duplicate, late or missing rows."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import parse_timestamp, make_lineage_event, result, table
from tests.comparison import rows
from tripmart.operators import lineage, ordered, result_history, runs
from tripmart.schemas import RUN_EVENTS, TEST_LOG
from tripmart.sources.inputs import create_dataframe
from tripmart.sources.run_log import RunLog
from tripmart.sources.warehouse import Table

TIMELINE_SCHEMA = {"key": "string", "time": "timestamp_ntz", "value": "bigint"}


def generate_timeline(seed, num_rows):
    """Generate rows spanning many time buckets, skewed toward one hot key."""
    rng = random.Random(seed)
    timestamps = (
        parse_timestamp("10:00:00") + timedelta(minutes=rng.randrange(300))
        for _ in range(num_rows)
    )
    return [
        (rng.choice(["hot", "hot", "hot", "cold"]), ts, index)
        for index, ts in enumerate(timestamps)
    ]


def test_running_totals_accumulate_across_time_buckets(spark):
    data = [
        *generate_timeline(1, 200),
        (None, parse_timestamp("10:00:00"), 1),
        (None, parse_timestamp("12:00:00"), 2),
    ]
    input_df = create_dataframe(spark, data, TIMELINE_SCHEMA)
    bucket = ordered.time_bucket("time")
    actual_df = ordered.with_running_aggregates(
        input_df, ["key"], ["time", "value"], bucket, F.sum, {"total": F.col("value")}
    )
    expected = [
        (
            *row,
            sum(
                other[2]
                for other in data
                if other[0] == row[0] and other[1:] <= row[1:]
            ),
        )
        for row in data
    ]
    assert rows(actual_df) == rows(expected)


def test_running_total_spreads_single_key_across_partitions(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    input_df = create_dataframe(
        spark, generate_timeline(4, 1000), TIMELINE_SCHEMA
    ).filter("key = 'hot'")
    actual_df = ordered.with_running_aggregates(
        input_df,
        ["key"],
        ["time"],
        ordered.time_bucket("time"),
        F.sum,
        {"total": F.col("value")},
    )
    partition_sizes = [
        count
        for _, count in actual_df.filter("total >= 0")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_running_total_spreads_short_burst_across_partitions(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    burst = [
        ("hot", parse_timestamp("10:00:00") + timedelta(milliseconds=300 * index), 1)
        for index in range(1000)
    ]
    input_df = create_dataframe(spark, burst, TIMELINE_SCHEMA)
    actual_df = ordered.with_running_aggregates(
        input_df,
        ["key"],
        ["time"],
        ordered.time_bucket("time"),
        F.sum,
        {"total": F.col("value")},
    )
    _, totals, partition_ids = zip(
        *sorted(actual_df.select("time", "total", F.spark_partition_id()).collect())
    )
    assert totals == tuple(range(1, 1001))
    assert max(Counter(partition_ids).values()) < len(burst) / 3


def test_time_buckets_are_monotonic_across_epoch_and_dst_transition(spark):
    start_times = (
        datetime(1900, 1, 1),
        datetime(1969, 12, 31, 23, 58),
        datetime(2023, 3, 12, 1, 58),
    )
    data = [
        ("key", start + timedelta(seconds=step / 2), 0)
        for start in start_times
        for step in range(480)
    ]
    actual_df = create_dataframe(spark, data, TIMELINE_SCHEMA).select(
        "time", ordered.time_bucket("time")
    )
    buckets = [bucket for _, bucket in sorted(actual_df.collect())]
    assert buckets == sorted(buckets) and set(Counter(buckets).values()) == {
        2 * ordered.TIME_BUCKET_SECONDS
    }


def test_as_of_join(spark):
    left = [*generate_timeline(2, 100), ("unmatched", parse_timestamp("12:00:00"), 0)]
    right = generate_timeline(3, 60)
    left_df = create_dataframe(spark, left, TIMELINE_SCHEMA).drop("value")
    actual_df = ordered.as_of_join(
        left_df,
        create_dataframe(spark, right, TIMELINE_SCHEMA),
        ["key"],
        "time",
        "value",
    )
    expected = [
        (
            key,
            ts,
            max(
                (row[1:] for row in right if row[0] == key and row[1] <= ts),
                default=(None, None),
            )[1],
        )
        for key, ts, _ in left
    ]
    assert rows(actual_df) == rows(expected)


def test_failure_streak_ends_on_warning_but_not_on_passing_retry(spark):
    log = [
        result("01:00:00", "fail", 3),
        result("02:00:00", "fail", 8),
        result("02:00:00", "pass"),
        result("03:00:00", "warn", 99),
        *[result("04:00:00", "fail", 1)] * 2,
    ]
    assert rows(
        result_history.failure_streaks(table(spark, TEST_LOG, log)).drop(
            *result_history.TEST_KEY
        )
    ) == [
        (
            parse_timestamp("01:00:00"),
            parse_timestamp("02:00:00"),
            2,
            8,
            parse_timestamp("03:00:00"),
        ),
        (parse_timestamp("04:00:00"), parse_timestamp("04:00:00"), 1, 1, None),
    ]


def test_tested_column_is_derived_from_test_name(spark):
    log_df = table(
        spark,
        TEST_LOG,
        [
            result("01:00:00", "fail", test=name)
            for name in ("unique_zone_id", "daily_counts")
        ],
    )
    tests_df = result_history.with_tested_column(
        result_history.get_failing_tests(log_df)
    )
    assert rows(tests_df) == [
        ("fact", "daily_counts", None),
        ("fact", "unique_zone_id", "zone_id"),
    ]


def test_impact_propagates_through_runs_in_time_order(spark):
    events = [
        make_lineage_event("1", "COMPLETE", "09:00:00", ["lake"], ["built_before"]),
        make_lineage_event("2", "COMPLETE", "11:00:00", ["lake"], ["fact"]),
        make_lineage_event("3", "COMPLETE", "10:30:00", ["fact"], ["read_too_early"]),
        make_lineage_event("4", "COMPLETE", "11:00:00", ["fact"], ["daily"]),
        make_lineage_event("5", "FAIL", "12:00:00", ["fact"], ["never_written"]),
        make_lineage_event("6", "COMPLETE", "13:00:00", ["daily"], ["lake"]),
    ]
    impacted_df = lineage.find_impacted_datasets(
        table(spark, RUN_EVENTS, events), "lake", parse_timestamp("10:00:00")
    )
    assert rows(impacted_df) == [
        ("daily", parse_timestamp("11:00:00")),
        ("fact", parse_timestamp("11:00:00")),
        ("lake", parse_timestamp("10:00:00")),
    ]


def test_staleness_considers_only_inputs_of_latest_build(spark):
    events = [
        make_lineage_event("1", "COMPLETE", "08:00:00", ["dropped_input"], ["daily"]),
        make_lineage_event("2", "COMPLETE", "09:00:00", ["fact", "daily"], ["daily"]),
        make_lineage_event("3", "COMPLETE", "10:00:00", [], ["fact"]),
        make_lineage_event("4", "COMPLETE", "11:00:00", [], ["dropped_input"]),
    ]
    stale_df = lineage.find_stale_datasets(table(spark, RUN_EVENTS, events))
    assert rows(stale_df) == [("daily", parse_timestamp("09:00:00"), 1, "fact", 3600.0)]


def test_tasks_are_counted_per_scheduled_run(spark):
    events = [
        make_lineage_event("night", "START", "01:00:00", job="schedule"),
        make_lineage_event(
            "a", "COMPLETE", "01:05:00", job="load", parent_run_id="night"
        ),
        make_lineage_event("a", "FAIL", "01:05:00", job="load", parent_run_id="night"),
        make_lineage_event(
            "b", "START", "01:06:00", job="model", parent_run_id="night"
        ),
        make_lineage_event("c", "COMPLETE", "02:00:00", parent_run_id="lost"),
    ]
    summary_df = runs.summarize_scheduled_runs(table(spark, RUN_EVENTS, events))
    assert rows(
        summary_df.select(
            "run_id",
            "run_state",
            "completed",
            "failed",
            "unfinished",
            "first_failed_job",
        )
    ) == [
        ("lost", None, 1, 0, 0, None),
        ("night", "START", 0, 1, 1, "load"),
    ]


def test_failed_write_is_logged_and_leaves_table_unchanged(spark, warehouse):
    run_log = RunLog(warehouse)
    numbers_table = Table("numbers")
    run_log.audited_write("good", ["source"], numbers_table, spark.range(3))
    with pytest.raises(Exception, match="broken on purpose"):
        run_log.audited_write(
            "bad",
            ["source"],
            numbers_table,
            spark.range(3).filter(F.raise_error("broken on purpose").isNull()),
        )

    assert warehouse.read(numbers_table).count() == 3
    assert rows(
        run_log.events().select("job_name", "event_type", F.col("outputs")[0].row_count)
    ) == [
        ("bad", "FAIL", None),
        ("bad", "START", None),
        ("good", "COMPLETE", 3),
        ("good", "START", None),
    ]
    states = runs.derive_run_states(runs.run_progress(run_log.events())).collect()
    assert len({state.run_id for state in states}) == 2 and all(
        state.duration_seconds >= 0 for state in states
    )
