"""Tie-breaking and boundary tests for the registered queries, using synthetic rows and hand-computed results."""

from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.builders import (
    NAN,
    ZONES,
    parse_timestamp,
    make_lineage_event,
    make_message,
    make_payload,
    raw_trip,
    result,
)
from tests.comparison import assert_same_rows, rows
from tripmart.registry import QUERIES
from tripmart.schemas import INPUT_TABLES, to_ddl
from tripmart.sources.inputs import get_input_path


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that writes the given input tables to Parquet and runs a registered query on them."""

    def run_query(query_name, **tables):
        for table_name, records in {"taxi_zones": ZONES, **tables}.items():
            schema = to_arrow_schema(
                StructType.fromDDL(to_ddl(INPUT_TABLES[table_name]))
            )
            pq.write_table(
                pa.Table.from_pylist(records, schema),
                get_input_path(tmp_path, table_name),
            )
        return QUERIES[query_name](spark, str(tmp_path))

    return run_query


def make_trip_on_day(day, **overrides):
    return raw_trip(f"{day} 10:00:00", **overrides)


def make_column_edge(source, target):
    fields = ["src_dataset", "src_column", "dst_dataset", "dst_column"]
    return {
        "job_namespace": "made_up",
        "job_name": "build",
        **dict(zip(fields, f"{source}.{target}".split("."))),
    }


def test_latest_days_returns_30_days_and_rounds_half_to_even(ask):
    days = [date(2023, 1, 1) + timedelta(offset) for offset in range(31)]
    actual_df = ask(
        "latest_days",
        raw_trips=[make_trip_on_day(day, total_amount=0.125) for day in days],
    )
    assert actual_df.collect() == [(day, 1, 0.12) for day in reversed(days[1:])]


def test_revenue_trend_weeks_start_on_monday(ask):
    actual_df = ask(
        "revenue_trend",
        raw_trips=[
            make_trip_on_day(day) for day in ("2023-01-29", "2023-01-30", "2023-02-05")
        ],
    )
    assert rows(actual_df.where("grain <> 'day'")) == [
        ("month", date(2023, 1, 1), 2, 50.0),
        ("month", date(2023, 2, 1), 1, 25.0),
        ("week", date(2023, 1, 23), 1, 25.0),
        ("week", date(2023, 1, 30), 2, 50.0),
    ]


def test_zone_density_includes_zero_trip_and_unknown_zones(ask):
    actual_df = ask(
        "zone_density",
        raw_trips=[raw_trip(dolocationid=132), raw_trip(pulocationid=None)],
    )
    assert rows(actual_df.drop("zone_name")) == [
        (0, "", 1, 0),
        (132, "Harbour", 1, 1),
        (236, "Old Town", 0, 1),
        (264, "Unknown", 0, 0),
    ]


def test_zone_drilldown_splits_at_midnight_and_filters_to_one_service_zone(ask):
    trips = [
        raw_trip("23:59:59"),
        raw_trip("2023-01-16 00:00:00"),
        raw_trip(pulocationid=236),
    ]
    assert rows(ask("zone_drilldown", raw_trips=trips)) == [
        (132, 1, 0, 1, 25.0, 30.0),
        (132, 7, 23, 1, 25.0, 30.0),
    ]


def test_top_routes_breaks_ties_by_zone_and_computes_share_before_limit(ask):
    actual_df = ask(
        "top_routes",
        raw_trips=[raw_trip(dolocationid=zone_id) for zone_id in [*range(1, 12), 11]],
    )
    expected = [
        (1, 11, 2 / 12),
        *((zone_id + 1, zone_id, 1 / 12) for zone_id in range(1, 10)),
    ]
    assert_same_rows(
        actual_df.select("route_rank", "dropoff_zone_id", "trip_share"), expected
    )


def test_calendar_revenue_counts_days_without_trips(ask):
    actual_df = ask(
        "calendar_revenue",
        raw_trips=[
            make_trip_on_day(day) for day in ("2023-01-13", "2023-01-15", "2023-01-17")
        ],
    )
    assert_same_rows(
        actual_df,
        [
            (202301, False, "Airfields", 2, 50.0, 3, 2, 50 / 3),
            (202301, True, "Airfields", 1, 25.0, 2, 1, 12.5),
        ],
    )


def test_future_dated_trips_do_not_count_toward_mart_freshness(ask):
    assert rows(
        ask(
            "mart_freshness",
            raw_trips=[make_trip_on_day("2023-04-07"), make_trip_on_day("2023-04-11")],
        )
    ) == [
        ("agg_daily_revenue", 2, date(2023, 4, 7), 3, 1),
        ("dim_dates", 5, date(2023, 4, 10), 0, 1),
        ("dim_zones", 3, None, None, 0),
        ("fct_trips", 2, date(2023, 4, 7), 3, 1),
    ]


def test_no_volume_alert_at_exactly_half_or_double_baseline(ask):
    counts_by_zone = {1: (4, 2), 2: (4, 1), 3: (3, 6), 4: (3, 7), 5: (2, 9)}
    trips = [
        make_trip_on_day(date(2023, 1, day), pulocationid=zone_id)
        for zone_id, (baseline_count, current_count) in counts_by_zone.items()
        for day in [1, 8, 15, 22] * baseline_count + [29] * current_count
    ]
    actual_df = (
        ask("zone_volume_alerts", raw_trips=trips)
        .where("pickup_date = '2023-01-29'")
        .drop("pickup_date")
    )
    assert rows(actual_df) == [(2, 1, 4.0, "drop"), (4, 7, 3.0, "spike")]


def test_rollup_sums_day_split_across_two_loads(ask):
    trips = [
        raw_trip(total_amount=0.1),
        raw_trip(total_amount=0.2, load_date=date(2023, 1, 23)),
    ]
    assert rows(ask("rollup_vs_live", raw_trips=trips)) == [
        (date(2023, 1, 15), 2, 0.3, 2, 0.3, True)
    ]


def test_summarize_results_deduplicates_and_counts_retries_separately(ask):
    test_log = [
        *[result("06:00:00", "warn", 2)] * 2,
        result("06:00:00", "pass"),
        result("06:00:00", "fail", 1, "Fact"),
    ]
    actual_df = ask("summarize_results", test_log=test_log).drop("run_at")
    assert rows(actual_df) == [
        ("Fact", 1, 0, 0, 1, 1, False),
        ("fact", 2, 1, 1, 0, 2, True),
    ]


def test_latest_test_status_picks_retry_with_most_failures(ask):
    retries = [
        result("07:00:00", *outcome)
        for outcome in [("pass", 0), ("warn", 3), ("fail", 3), ("fail", 2)]
    ]
    actual_df = ask(
        "latest_test_status", test_log=[result("06:00:00", "fail", 9), *retries]
    )
    assert rows(actual_df.drop("model_name", "test_name")) == [
        (parse_timestamp("07:00:00"), "fail", 3, parse_timestamp("07:00:00"))
    ]


def test_job_runs_breaks_timestamp_ties_by_failure_then_highest_run_id(ask):
    outcomes = [("a", "FAIL"), ("b", "FAIL"), ("b", "FAIL"), ("c", "COMPLETE")]
    events = [
        *(make_lineage_event(*outcome, "10:00:00") for outcome in outcomes),
        make_lineage_event("d", None, "11:00:00"),
    ]
    assert rows(ask("job_runs", run_events=events)) == [
        ("made_up", "build", 3, 2, "b", "FAIL", parse_timestamp("10:00:00"))
    ]


def test_job_durations_includes_only_completed_runs_with_non_negative_duration(ask):
    end_times = {
        "instant": "10:00:00",
        "short": "10:00:10",
        "long": "10:00:30",
        "backwards": "09:59:59",
    }
    events = [
        make_lineage_event(run_id, "COMPLETE", end_time)
        for run_id, end_time in [*end_times.items(), ("no_start", "12:00:00")]
    ]
    events += [
        *(
            make_lineage_event(run_id, "START", "10:00:00")
            for run_id in [*end_times, "failed"]
        ),
        make_lineage_event("failed", "FAIL", "11:00:00"),
    ]
    actual_df = ask("job_durations", run_events=events).select(
        "timed_runs", "median_seconds", "max_seconds"
    )
    assert rows(actual_df) == [(3, 10.0, 30.0)]


def test_recent_events_breaks_ties_and_limits_to_five(ask):
    tied_events = [
        ("a", None),
        ("a", "START"),
        ("a", "START"),
        ("a", "FAIL"),
        ("b", "ABORT"),
        ("c", "ABORT"),
    ]
    events = [
        *(make_lineage_event(*event, "10:00:00") for event in tied_events),
        make_lineage_event("z", "START", "10:00:01"),
    ]
    actual_df = ask("recent_events", run_events=events)
    assert rows(actual_df.select("event_rank", "run_id", "event_type")) == [
        (1, "z", "START"),
        (2, "a", "FAIL"),
        (3, "a", "START"),
        (4, "a", None),
        (5, "b", "ABORT"),
    ]


def test_volume_shifts_ignores_exactly_five_percent_and_reports_increase_from_zero(ask):
    row_counts = [100, 105, None, 99, 0, 1]
    events = [
        make_lineage_event(
            f"run{i}", "COMPLETE", f"1{i}:00:00", outputs=[("fact", count)]
        )
        for i, count in enumerate(row_counts)
    ]
    actual_df = ask("output_volume_shifts", run_events=events).select(
        "row_count", "previous_count", "change_pct"
    )
    assert_same_rows(actual_df, [(99, 105, -600 / 105), (0, 99, -100.0), (1, 0, None)])


def test_reconcile_lineage_reports_unobserved_and_undeclared_edges(ask):
    events = [
        make_lineage_event("1", "COMPLETE", "10:00:00", ["both", "seen"], ["out"])
    ]
    events += [make_lineage_event("2", "FAIL", "11:00:00", ["said"], ["out"])]
    actual_df = ask(
        "reconcile_lineage",
        run_events=events,
        column_edges=[
            make_column_edge("both.x", "out.x"),
            make_column_edge("said.x", "out.x"),
        ],
    )
    assert rows(actual_df.select("src_dataset", "finding")) == [
        ("said", "unobserved"),
        ("seen", "undeclared"),
    ]


def test_traces_only_currently_failing_columns_by_shortest_path(ask):
    test_log = [
        result("06:00:00", "fail", 1),
        result("06:00:00", "fail", 1, test="not_null_tip"),
    ]
    edges = [
        make_column_edge("raw.amount", "staged.fare"),
        make_column_edge("staged.fare", "fact.fare"),
        make_column_edge("raw.amount", "fact.fare"),
    ]
    test_log += [result("07:00:00", "pass", test="not_null_tip")]
    actual_df = ask("trace_failed_columns", test_log=test_log, column_edges=edges)
    origins_df = actual_df.select(
        "column_name", "origin_dataset", "origin_column", "hops"
    )
    assert rows(origins_df) == [("fare", "raw", "amount", 1)]


def test_feed_reconciliation_compares_max_total_with_half_cent_tolerance(ask):
    vendor_totals = [(1, 24.0), (1, 25.004), (None, 25.006), (3, 25.0)]
    messages = [
        make_message(offset, make_payload(vendor_id=vendor_id, total_amount=total))
        for offset, (vendor_id, total) in enumerate(vendor_totals)
    ]
    trips = [raw_trip(vendorid=vendor_id) for vendor_id in (1, None, 2)]
    actual_df = ask(
        "reconcile_feed_with_files", trip_messages=messages, raw_trips=trips
    )
    assert rows(actual_df) == [(date(2023, 1, 15), 2, 1, 1, 1)]


def test_snapshot_diff_counts_duplicates_against_latest_reissue(ask):
    def make_reissued_trip(day, miles):
        copied_columns = (
            "source_file",
            "tpep_pickup_datetime",
            "tpep_dropoff_datetime",
            "pulocationid",
            "dolocationid",
        )
        return {name: raw_trip()[name] for name in copied_columns} | {
            "load_date": date(2023, 4, day),
            "trip_distance": miles,
        }

    original_trips = [raw_trip(total_amount=NAN)] * 3 + [raw_trip(source_file="other")]
    reissued_trips = [
        make_reissued_trip(17, 9.0),
        make_reissued_trip(24, 5.0),
        make_reissued_trip(24, 6.0),
    ]
    actual_df = ask(
        "snapshot_diff", raw_trips=original_trips, reissued_trips=reissued_trips
    )
    assert rows(actual_df.select("change_type", "trip_distance", "copies")) == [
        ("added", 6.0, 1),
        ("removed", 5.0, 2),
    ]


def test_quality_scorecard_thresholds_are_inclusive(ask):
    trips = [raw_trip(passenger_count=count) for count in (10.0, 11.0)]
    trips += [raw_trip(trip_distance=miles) for miles in (50.0, 50.1, 75.0, 75.1, -1.0)]
    trips += [
        raw_trip("10:00:00", "18:20:00", trip_distance=miles)
        for miles in (200.0, 200.1)
    ]
    actual_df = ask(
        "quality_scorecard", raw_trips=[*trips, raw_trip("10:00:00", "18:21:00")]
    )
    assert rows(actual_df.drop("load_date", "vendor_id")) == [
        (10, 9, 1, 3, 1, 1, 1, 30.0)
    ]


def test_dropoff_must_be_at_least_one_microsecond_after_pickup(ask):
    trips = [
        raw_trip("10:00:00", dropoff)
        for dropoff in ("10:00:00.000001", "10:00:00", "09:59:59.5")
    ]
    assert rows(ask("check_pair_greater", raw_trips=trips).select("gap_seconds")) == [
        (-0.5,),
        (0.0,),
    ]
