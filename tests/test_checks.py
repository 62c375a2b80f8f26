"""Test each data quality check with passing, failing and boundary cases."""

from datetime import date

from pyspark.sql import functions as F

from tests import builders
from tests.builders import NAN, make_fact_df, make_message, raw_trip, raw_trips, table
from tests.comparison import rows
from tripmart.operators import (
    alerts,
    checks,
    health,
    profiles,
    reconciliation,
    rules,
    suites,
)
from tripmart.operators.messages import find_offset_gaps
from tripmart.plans.marts.build import define_models
from tripmart.plans.quality.model_tests import MODEL_TESTS
from tripmart.schemas import SUITE_RULES, TRIP_MESSAGES
from tripmart.sources.inputs import create_dataframe

DAY = date(2023, 1, 15)


def make_single_column_df(spark, *values, data_type="int"):
    return create_dataframe(spark, [(value,) for value in values], {"id": data_type})


def test_nulls_fail_not_null_check_but_not_single_column_unique_check(spark):
    ids_df = make_single_column_df(spark, 1, None, None, 2, 2, 2)
    assert rows(checks.check_not_null(ids_df, ["id"])) == [(None, "id")] * 2
    assert rows(checks.check_unique(ids_df, "id")) == [(2, 3)]
    assert rows(checks.check_compound_unique(ids_df, ["id"])) == [(2, 3), (None, 2)]


def test_duplicate_trips_report_file_count_and_excess_revenue(spark):
    duplicates = [
        raw_trip(),
        raw_trip(),
        raw_trip(source_file="week_2", total_amount=30.0),
    ]
    duplicates_df = checks.find_duplicate_trips(
        make_fact_df(spark, *duplicates, raw_trip(vendorid=2), keep=["source_file"])
    )
    assert rows(duplicates_df.select("copies", "files", "excess_amount")) == [
        (3, 2, 50.0)
    ]


def test_orphaned_foreign_keys_are_reported_per_column(spark):
    trips_df = make_fact_df(
        spark, raw_trip(), raw_trip(pulocationid=None, dolocationid=None)
    )
    orphans_df = checks.check_relationships(
        trips_df,
        ["pickup_zone_id", "dropoff_zone_id"],
        builders.zones(spark),
        "zone_id",
    )
    assert rows(orphans_df) == [
        ("dropoff_zone_id", 0, 1, DAY, DAY),
        ("pickup_zone_id", 0, 1, DAY, DAY),
    ]


def test_counts_values_outside_accepted_set(spark):
    codes_df = make_single_column_df(
        spark, 1.0, 99.0, 99.0, 1.5, None, data_type="double"
    )
    assert rows(checks.check_accepted_values(codes_df, {"id": (1, 2)})) == [
        ("id", "1.5", 1),
        ("id", "99", 2),
    ]


def test_total_components_check_has_one_cent_tolerance(spark):
    trips = [
        raw_trip(total_amount=25.01),
        raw_trip(total_amount=25.5, extra=0.5),
        raw_trip(total_amount=24.98),
    ]
    results_df = checks.check_total_components(
        make_fact_df(spark, *trips, keep=checks.SURCHARGE_COLUMNS), ["vendor_id"]
    )
    assert rows(results_df) == [(1, 3, 1, 2)]


def test_row_count_check_has_inclusive_five_percent_tolerance(spark):
    assert [
        checks.check_row_count(spark.range(size), 100).first().success
        for size in (95, 106)
    ] == [True, False]


def test_reconciliation_sums_partial_counts_and_needs_full_join_for_missing_days(spark):
    days = [date(2023, 1, day) for day in (1, 2, 3)]
    trips_df = create_dataframe(
        spark, [(day,) for day in days] * 100, {"pickup_date": "date"}
    )
    partial_counts = [(days[0], 60), (days[0], 39), (days[1], 98)]
    daily_df = create_dataframe(
        spark, partial_counts, {"pickup_date": "date", "trip_count": "bigint"}
    )
    assert rows(reconciliation.reconcile_daily_counts(trips_df, daily_df)) == [
        (days[1], 100, 98, 2, 2.0)
    ]
    assert rows(reconciliation.reconcile_daily_counts(trips_df, daily_df, how="full"))[
        1:
    ] == [(days[2], 100, 0, 100, 100.0)]


def test_range_check_is_inclusive_and_ignores_nulls(spark):
    results_df = rules.check_between(
        make_single_column_df(spark, 0, 5, 10, 11, None), [("id", 0, 11), ("id", 0, 10)]
    )
    assert results_df.collect() == [
        ("id", 0.0, 11.0, 5, 0, 0.0, True, False),
        ("id", 0.0, 10.0, 5, 1, 25.0, False, False),
    ]


def test_run_rules_reports_statuses_and_continues_past_invalid_rules(
    spark, monkeypatch
):
    monkeypatch.setattr(rules, "RULES_PER_SCAN", 2)
    rule_configs = [
        {"suite_name": "a", "rule_kind": "between", "max_value": 3.0, "mostly": 0.75},
        {"suite_name": "a", "rule_kind": "not_null", "severity": "warn"},
        {"suite_name": "b", "rule_kind": "in_set", "allowed": [1.0, 2.0]},
        {"suite_name": "c", "rule_kind": "regex"},
        {"suite_name": "c", "rule_kind": "not_null", "target_column": "absent"},
    ]
    rule_rows = [
        {"rule_id": rule_id, "target_column": "id", **rule}
        for rule_id, rule in enumerate(rule_configs)
    ]
    assert rows(
        rules.run_rules(
            make_single_column_df(spark, 1, 2, 3, 4, None),
            table(spark, SUITE_RULES, rule_rows),
        )
    ) == [
        (0, "a", 4, 1, "pass", True),
        (1, "a", 5, 1, "warn", True),
        (2, "b", 4, 2, "fail", False),
        (3, "c", None, None, "invalid", False),
        (4, "c", None, None, "invalid", False),
    ]


def test_suite_supports_query_tests_and_warnings_pass_quality_gate(spark):
    odd_id_test = suites.QueryTest(
        "ids", "odd", lambda models: models["ids"].filter("id % 2 = 1"), severity="warn"
    )
    large_id_test = suites.RowTest("ids", "large", lambda: F.col("id") > 2)
    results_df = suites.run_suite(
        {"ids": make_single_column_df(spark, 1, 2, 3, None)},
        [odd_id_test, large_id_test],
    )
    assert rows(results_df) == [("ids", "large", "fail", 1), ("ids", "odd", "warn", 2)]
    assert not suites.passes_quality_gate(results_df)
    assert suites.passes_quality_gate(results_df.filter("test_name = 'odd'"))


def test_model_tests_detect_corrupt_lookup_and_mart(spark):
    zones_df = builders.make_zones_df(spark, [*builders.ZONES, {"locationid": 264}])
    models = define_models(
        raw_trips(spark, raw_trip(passenger_count=11.0), raw_trip(trip_distance=60.0)),
        zones_df,
    )
    models["agg_daily_revenue"] = models["agg_daily_revenue"].withColumn(
        "trip_count", F.lit(1)
    )
    results = suites.run_suite(models, MODEL_TESTS).collect()
    assert len(results) == 24
    assert rows(result for result in results if result.status != "pass") == [
        ("agg_daily_revenue", "daily_counts", "fail", 1),
        ("dim_zones", "not_null_borough", "fail", 1),
        ("dim_zones", "unique_zone_id", "fail", 1),
        ("fct_trips", "trip_plausible", "warn", 1),
        ("int_trips_enriched", "passenger_limit", "fail", 1),
        ("stg_taxi_zones", "not_null_zone_name", "fail", 1),
        ("stg_taxi_zones", "unique_zone_id", "fail", 1),
    ]


def test_files_are_graded_by_invalid_row_rate(spark):
    trips = [
        raw_trip(
            source_file=f"bad_{n_invalid:02}",
            pulocationid=999 if index < n_invalid else 132,
        )
        for n_invalid in (3, 4, 10, 11)
        for index in range(100)
    ]
    grades = rows(health.grade_files(raw_trips(spark, *trips), builders.zones(spark)))
    assert [status for *_, status in grades] == ["pass", "warn", "warn", "fail"]


def test_low_trip_count_alert_fires_for_missing_day(spark):
    days = [date(2023, 1, day) for day in (1, 2, 3)]
    daily_df = create_dataframe(
        spark,
        [(days[0], 100), (days[1], 99)],
        {"pickup_date": "date", "trip_count": "bigint"},
    )
    assert rows(alerts.check_daily_trip_threshold(daily_df, days[0], days[2])) == [
        (days[0], 1, 100, False),
        (days[1], 1, 99, True),
        (days[2], 0, 0, True),
    ]


def test_profile_distinguishes_null_from_nan_and_preserves_bigint_precision(spark):
    values = [(2**60, 0.0), (2**60 + 1, -0.0), (None, NAN), (None, None)]
    profile_df = profiles.profile_columns(
        create_dataframe(spark, values, {"whole": "bigint", "real": "double"})
    )
    counts_df = profile_df.select(
        "column_name", "row_count", "null_count", "nan_count", "distinct_count"
    )
    assert rows(counts_df) == [("real", 4, 1, 1, 1), ("whole", 4, 2, 0, 2)]


def test_detects_offset_gaps_across_bucket_boundaries(spark):
    partition_offsets = [(0, 5), (0, 6), (0, 6), (0, 9), (0, 2**20), (1, 7)]
    messages_df = table(
        spark,
        TRIP_MESSAGES,
        [
            make_message(offset, partition=partition)
            for partition, offset in partition_offsets
        ],
    )
    assert rows(find_offset_gaps(messages_df).drop("resumed_at")) == [
        (0, 10, 2**20 - 1, 2**20 - 10),
        (0, 7, 8, 2),
    ]
