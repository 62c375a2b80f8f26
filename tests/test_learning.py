"""Test the model-based data quality checks on synthetic trips with a known ground truth."""

from datetime import date, timedelta

import numpy as np
import pytest

from tests.builders import parse_timestamp, make_fact_df, raw_trip
from tests.comparison import rows
from tripmart.operators import learning
from tripmart.plans.learning import training
from tripmart.sources.inputs import create_dataframe

PASSTHROUGH_COLUMNS = ["ratecodeid", "source_file"]


def make_metered_trip(miles, minutes, fare, pickup="10:00:00", **overrides):
    dropoff = parse_timestamp(pickup) + timedelta(minutes=int(minutes))
    return raw_trip(
        pickup,
        str(dropoff),
        trip_distance=float(miles),
        fare_amount=float(fare),
        **overrides
    )


def generate_normal_trips(seed, count):
    rng = np.random.default_rng(seed)
    miles = rng.lognormal(0.8, 0.6, count)
    minutes = np.ceil(miles * rng.uniform(3, 6, count))
    fares = 3 + 2.5 * miles + 0.5 * minutes + rng.normal(0, 0.3, count)
    tips = fares * rng.uniform(0.15, 0.25, count)
    return [
        make_metered_trip(*values, tip_amount=float(tip))
        for *values, tip in zip(miles, minutes, fares, tips)
    ]


def test_fare_model_matches_least_squares_and_stores_outliers(spark, warehouse):
    metered = [
        *generate_normal_trips(1, 300),
        make_metered_trip(2, 10, 60, source_file="overcharged"),
    ]
    unmetered = [
        make_metered_trip(2, 10, 70, ratecodeid=2.0),
        make_metered_trip(2, 10, 251),
        make_metered_trip(11, 10, 30),
    ]
    below_min_samples = [make_metered_trip(2, 10, 13, "2023-02-01 10:00:00")] * 99
    (fare_model,) = training.check_fares(
        warehouse,
        make_fact_df(
            spark, *metered, *unmetered, *below_min_samples, keep=PASSTHROUGH_COLUMNS
        ),
    ).collect()

    minutes = [
        (trip["tpep_dropoff_datetime"] - trip["tpep_pickup_datetime"]).seconds / 60
        for trip in metered
    ]
    design_matrix = np.column_stack(
        [np.ones(301), [trip["trip_distance"] for trip in metered], minutes]
    )
    coefficients, (sum_squared_residuals,), *_ = np.linalg.lstsq(
        design_matrix, [trip["fare_amount"] for trip in metered]
    )
    assert tuple(fare_model) == pytest.approx(
        (202301, 301, *coefficients, (sum_squared_residuals / 301) ** 0.5, 1)
    )
    assert rows(warehouse.read(training.FARE_OUTLIERS).select("source_file")) == [
        ("overcharged",)
    ]


def test_fare_model_fits_collinear_and_constant_features(spark):
    collinear = [
        make_metered_trip(miles, 4 * miles, 3 + 5 * miles) for miles in range(1, 11)
    ] * 10
    constant = [make_metered_trip(2, 10, 13, "2023-02-01 10:00:00")] * 100
    metered_df = learning.filter_metered_trips(
        make_fact_df(spark, *collinear, *constant, keep=PASSTHROUGH_COLUMNS)
    )
    fare_models_df = learning.fit_fare_models(metered_df)
    assert [model.rmse for model in fare_models_df.collect()] == pytest.approx(
        [0, 0], abs=1e-5
    )
    assert learning.find_fare_outliers(metered_df, fare_models_df).isEmpty()


def test_zone_bounds_generalize_to_unseen_trips_without_retraining(spark, warehouse):
    training.train_zone_bounds(
        warehouse,
        make_fact_df(
            spark, *generate_normal_trips(2, 1000), *[raw_trip(pulocationid=236)] * 49
        ),
    )
    trained_bounds = rows(warehouse.read(training.ZONE_BOUNDS))
    check_results = training.check_zone_bounds(
        warehouse, make_fact_df(spark, *generate_normal_trips(3, 1000))
    ).collect()
    assert [
        (row.pickup_zone_id, row.trained, row.checked) for row in check_results
    ] == [(132, 1000, 1000)] * 2
    assert all(5 <= row.violations <= 40 for row in check_results)
    assert rows(warehouse.read(training.ZONE_BOUNDS)) == trained_bounds


def test_forecast_captures_weekly_seasonality_and_ignores_outage(spark):
    train_start = date(2023, 1, 2)
    train_end = date(2023, 2, 5)
    days = [train_start + timedelta(offset) for offset in range(42)]
    pickups = [
        ("Harbour", day)
        for day in days
        if day != date(2023, 1, 17)
        for _ in range(10 + 3 * day.weekday())
    ]
    trips_df = create_dataframe(
        spark,
        [*pickups, ("New", days[-1])],
        {"borough": "string", "pickup_date": "date"},
    )
    forecast_df = learning.forecast_by_weekday(
        trips_df, "borough", train_start, train_end, horizon_days=7
    )
    assert rows(forecast_df) == rows(
        ("Harbour", day, *[10 + 3 * day.weekday()] * 2) for day in days[35:]
    )


def test_injected_anomalies_score_highest_among_unseen_trips(spark, warehouse):
    training.train_anomaly_model(
        warehouse,
        make_fact_df(
            spark,
            *generate_normal_trips(4, 1000),
            make_metered_trip(1, 5, 9e4),
            keep=PASSTHROUGH_COLUMNS
        ),
    )
    anomalies = [
        make_metered_trip(0.5, 22, 27, source_file="trip_distance", tip_amount=5.4),
        make_metered_trip(2, 9, 12.5, source_file="tip_amount", tip_amount=25.0),
        make_metered_trip(2, 9, 45, source_file="fare_amount", tip_amount=2.5),
        make_metered_trip(2, 9, 60, source_file="fare_amount", tip_amount=None),
        {
            **make_metered_trip(2, 9, 0, source_file="tip_amount", tip_amount=30.0),
            "fare_amount": None,
        },
    ]
    ineligible = [
        make_metered_trip(201, 300, 600),
        make_metered_trip(2, 9, -12.5),
        make_metered_trip(2, 0, 12.5),
    ]
    scored_df = training.score_anomalies(
        warehouse,
        make_fact_df(
            spark,
            *generate_normal_trips(5, 500),
            *anomalies,
            *ineligible,
            keep=PASSTHROUGH_COLUMNS
        ),
    )
    ranked = sorted(scored_df.collect(), key=lambda trip: -trip.score)
    assert len(ranked) == 505
    assert [trip.odd_feature for trip in ranked[:5]] == [
        trip.source_file for trip in ranked[:5]
    ]
