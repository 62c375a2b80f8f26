from datetime import date

import pytest
from pyspark.sql import functions as F

from tests import builders
from tests.builders import NAN, make_fact_df, raw_trip, raw_trips
from tests.comparison import rows
from tripmart.functions import trips as trip
from tripmart.functions.conditions import matching_condition_names
from tripmart.operators import dashboards, models, relational
from tripmart.operators.health import get_rejected_rows
from tripmart.operators.layouts import conform_to_schema, diff_schemas
from tripmart.sources.inputs import create_dataframe

# Each case pairs a raw trip with its hand-calculated (duration in minutes, speed, tip percentage, failed checks).
VALID_CASES = {
    "ordinary": (raw_trip(), (30, 10.0, 25.0, [])),
    "two seconds across a minute": (
        raw_trip("10:00:59", "10:01:01", trip_distance=0.5),
        (1, 30.0, 25.0, []),
    ),
    "within one minute": (
        raw_trip("10:00:01", "10:00:59"),
        (0, None, 25.0, ["implausible"]),
    ),
    "reversed": (
        raw_trip("10:00:00", "09:00:00"),
        (-60, None, 25.0, ["implausible", "impossible", "duration"]),
    ),
    "100 mph": (raw_trip(trip_distance=50.0), (30, 100.0, 25.0, [])),
    "150 mph": (raw_trip(trip_distance=75.0), (30, 150.0, 25.0, ["implausible"])),
    "200 miles": (
        raw_trip(trip_distance=200.0),
        (30, 400.0, 25.0, ["implausible", "impossible"]),
    ),
    "201 miles": (
        raw_trip("10:00:00", "13:00:00", trip_distance=201.0),
        (180, 67.0, 25.0, ["distance"]),
    ),
    "at the limits": (
        raw_trip("10:00:00", "18:20:00", trip_distance=0.0, passenger_count=10.9),
        (500, 0.0, 25.0, []),
    ),
    "over the limits": (
        raw_trip("10:00:00", "18:21:00", trip_distance=0.0, passenger_count=11.0),
        (501, 0.0, 25.0, ["passengers", "duration"]),
    ),
    "zero fare": (raw_trip(fare_amount=0.0), (30, 10.0, 0.0, [])),
    "no fare": (raw_trip(fare_amount=NAN, passenger_count=None), (30, 10.0, 0.0, [])),
    "no tip": (raw_trip(tip_amount=None), (30, 10.0, None, [])),
    "across a clock change": (
        raw_trip("2023-03-12 01:50:00", "2023-03-12 03:50:00"),
        (120, 2.5, 25.0, []),
    ),
}

REJECTED_CASES = [
    (raw_trip(tpep_pickup_datetime=None, total_amount=None), "missing_pickup"),
    (raw_trip(tpep_dropoff_datetime=None), "missing_dropoff"),
    *(
        (raw_trip(total_amount=total, trip_distance=-1.0), "bad_total")
        for total in (None, NAN, 0.0, -99999.0)
    ),
    *((raw_trip(trip_distance=miles), "bad_distance") for miles in (None, NAN, -0.01)),
]


@pytest.fixture(scope="module")
def measured(spark):
    checks = {
        "passengers": trip.too_many_passengers(),
        "implausible": trip.implausible(),
        "impossible": trip.impossible(),
        "distance": trip.distance_out_of_range(),
        "duration": trip.duration_out_of_range(),
    }
    trips_df = make_fact_df(
        spark,
        *(row | {"source_file": case} for case, (row, _) in VALID_CASES.items()),
        keep=["source_file"]
    )
    result_df = trips_df.select(
        "source_file",
        "trip_duration_min",
        "avg_speed_mph",
        "tip_pct",
        matching_condition_names(checks),
    )
    return {row[0]: row[1:] for row in result_df.collect()}


@pytest.mark.parametrize("case", VALID_CASES)
def test_measures_and_checks(measured, case):
    assert measured[case] == VALID_CASES[case][1]


def test_raw_rows_are_staged_or_rejected_with_first_failure_reason(spark):
    raw_df = raw_trips(
        spark, raw_trip(), raw_trip(), *(row for row, _ in REJECTED_CASES)
    )
    assert models.stage_trips(raw_df).count() == 2
    assert [row.reason for row in get_rejected_rows(raw_df).collect()] == [
        reason for _, reason in REJECTED_CASES
    ]


def test_trips_with_unknown_or_missing_zones_are_retained(spark):
    trips_df = make_fact_df(
        spark, raw_trip(pulocationid=None, dolocationid=264), raw_trip(pulocationid=999)
    )
    assert rows(trips_df.select("pickup_zone_id", *models.LABEL_COLUMNS)) == [
        (0, "", "", "N/A", "Unknown"),
        (999, "", "", "King's Côte/East", "Old Town"),
    ]


def test_unmatched_labels_can_stay_null(spark):
    staged_df = models.stage_trips(raw_trips(spark, raw_trip(pulocationid=999)))
    assert (
        models.enrich_trips(staged_df, builders.zones(spark), unmatched=None)
        .first()
        .pickup_borough
        is None
    )


def test_zones_with_null_id_are_not_staged(spark):
    zones_df = builders.make_zones_df(spark, [*builders.ZONES, {"zonename": "Nowhere"}])
    assert rows(models.stage_zones(zones_df).select("zone_id")) == [
        (132,),
        (236,),
        (264,),
    ]


def test_date_dimension_has_no_gaps(spark):
    trips_df = make_fact_df(
        spark, raw_trip("2023-01-15 10:00:00"), raw_trip("2023-01-31 23:50:00")
    )
    date_rows = rows(models.date_dimension(trips_df).orderBy("date_day"))
    assert len(date_rows) == 17
    assert date_rows[0] == (
        date(2023, 1, 15),
        2023,
        1,
        7,
        15,
        1,
        True,
        "January",
        "Sunday",
    )
    assert models.date_dimension(make_fact_df(spark)).isEmpty()


def test_daily_tip_pct_is_per_trip_average_including_zeros(spark):
    trips_df = make_fact_df(
        spark,
        raw_trip(),
        raw_trip(fare_amount=None),
        raw_trip(tip_amount=None, trip_distance=0.0),
    )
    assert rows(models.daily_revenue(trips_df)) == [
        (date(2023, 1, 15), 3, 40.0, 10.0, 75.0, 3.3333, 30.0, 12.5)
    ]


def test_conform_to_schema_matches_columns_by_name(spark):
    source_schema = {
        "payment_type": "string",
        "PULocationID": "int",
        "passenger_count": "double",
    }
    source_df = create_dataframe(
        spark, [(" 02 ", 7, 2.9), ("CARD", None, 1e12), ("-1", 8, NAN)], source_schema
    )
    target_schema = {
        "pu_location_id": "bigint",
        "passenger_count": "int",
        "payment_type": "int",
        "tip_amount": "double",
    }
    conformed_df = conform_to_schema(source_df, target_schema)
    assert dict(conformed_df.dtypes) == target_schema
    assert rows(conformed_df) == [
        (7, 2, 2, None),
        (8, None, None, None),
        (None, None, None, None),
    ]


def test_diff_schemas_reports_retyped_missing_and_added_columns():
    assert diff_schemas(
        {"a": "int", "b": "int", "c": "int"}, {"d": "date", "b": "string", "a": "int"}
    ) == [
        ("b", "retyped", "int", "string"),
        ("c", "missing", "int", None),
        ("d", "added", None, "date"),
    ]


def test_heatmap_pivots_to_one_column_per_dropoff_borough(spark):
    heatmap_df = dashboards.borough_heatmap(
        make_fact_df(spark, raw_trip(), raw_trip(), raw_trip(dolocationid=132))
    )
    assert rows(
        dashboards.pivot_borough_heatmap(heatmap_df, ["Harbour", "Old Town", "Unknown"])
    ) == [("Harbour", 1, 2, None)]


def test_union_all_keeps_duplicates_and_filter_equals_never_matches_null(spark):
    ids_df = relational.union_all(
        *(spark.range(1).select(F.lit(value).alias("id")) for value in (1, None, 1))
    )
    assert rows(ids_df) == [(1,), (1,), (None,)]
    assert rows(relational.filter_equals(ids_df, "id", 1)) == [(1,), (1,)]
    assert relational.filter_equals(ids_df, "id", None).isEmpty()
