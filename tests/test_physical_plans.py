"""Check physical query plans for properties that affect performance at scale."""

import contextlib
import io
import re

import pytest

from tests.builders import raw_trip, raw_trips
from tests.comparison import assert_same_rows
from tripmart.operators import models, rules
from tripmart.operators.joins import BROADCAST_LIMIT_SETTING
from tripmart.plans.base import read_fact_trips, read_trips_with_measures
from tripmart.registry import QUERIES
from tripmart.sources.inputs import read_input
from tripmart.streaming.merged_fact import _exclude_superseded_trips


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def get_query_plan(df, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode=mode)
    return stdout.getvalue()


def test_daily_revenue_pushes_down_filters_prunes_columns_and_shuffles_once(
    spark, data_dir
):
    daily_df = models.daily_revenue(read_trips_with_measures(spark, data_dir))
    formatted_plan = get_query_plan(daily_df, "formatted")
    (pushed_filters,), (read_schema,) = (
        re.findall(rf"{label}: (.*)", formatted_plan)
        for label in ("PushedFilters", "ReadSchema")
    )
    assert (
        "GreaterThan(total_amount,0.0)" in pushed_filters
        and "GreaterThanOrEqual(trip_distance,0.0)" in pushed_filters
    )
    assert read_schema.count(":") == 6
    assert get_query_plan(daily_df).count("Exchange") == 1


def test_zones_are_broadcast_only_within_size_limit(spark, data_dir, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    broadcast_df = read_fact_trips(spark, data_dir)
    assert get_query_plan(broadcast_df).count(
        "BroadcastHashJoin"
    ) == 2 and "hashpartitioning" not in get_query_plan(broadcast_df)

    setting(BROADCAST_LIMIT_SETTING, "10")
    shuffled_df = read_fact_trips(spark, data_dir)
    assert "Broadcast" not in get_query_plan(shuffled_df)
    assert_same_rows(shuffled_df, broadcast_df)


def test_live_and_batch_trip_join_sorts_by_hash_when_neither_side_is_broadcast(
    spark, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting(BROADCAST_LIMIT_SETTING, "0")

    def make_staged_trips_df(*vendor_ids):
        return models.stage_trips(
            raw_trips(
                spark, *(raw_trip(vendorid=vendor_id) for vendor_id in vendor_ids)
            )
        )

    remaining_df = _exclude_superseded_trips(
        make_staged_trips_df(None, 1, 2, 2), make_staged_trips_df(None, 1, 1, 3)
    )
    leading_sort_keys = re.findall(r"Sort \[(\w+)", get_query_plan(remaining_df))
    assert leading_sort_keys and set(leading_sort_keys) <= {"_hash", "xxhash64"}
    assert [row.vendor_id for row in remaining_df.collect()] == [2, 2]


def test_configured_rules_share_single_trips_scan(spark, data_dir):
    results_df = rules.run_rules(
        read_trips_with_measures(spark, data_dir),
        read_input(spark, data_dir, "suite_rules"),
    )
    assert get_query_plan(results_df, "formatted").count("raw_trips.parquet") == 1


def test_json_payload_is_not_parsed_once_per_field(spark, data_dir):
    # One from_json call extracts all fields; the second runs only for flagged payloads.
    assert (
        get_query_plan(QUERIES["reconcile_feed_with_files"](spark, data_dir)).count(
            "from_json"
        )
        == 2
    )


@pytest.mark.parametrize("name", ["recent_events", "top_routes", "sample_failing_rows"])
def test_top_n_per_group_applies_limit_before_shuffle(spark, data_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_query_plan(QUERIES[name](spark, data_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "fare_boxplot",
        "check_fare_drift",
        "failed_test_runs",
        "failure_streaks",
        "output_volume_shifts",
    ],
)
def test_order_dependent_queries_avoid_cross_joins_collection_aggregates_and_python_udfs(
    spark, data_dir, name
):
    assert not re.search(
        "Cartesian|NestedLoop|collect_list|percentile|Python",
        get_query_plan(QUERIES[name](spark, data_dir)),
    )
