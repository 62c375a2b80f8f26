from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import builders
from tests.builders import parse_timestamp, make_fact_df, raw_trip, raw_trips
from tests.comparison import rows
from tests.failures import crash_on_publish, inject_task_failures
from tripmart.operators import models
from tripmart.operators.layouts import conform_to_schema
from tripmart.operators.rollups import compute_revenue_partials
from tripmart.plans.lake.ingest import LAKE
from tripmart.plans.marts import gate, maintenance
from tripmart.plans.marts.build import (
    DAILY_REVENUE,
    DIM_DATES,
    DIM_ZONES,
    FACT,
    REVENUE_ROLLUP,
    attach_rollup,
    build_models,
    write_fact,
)
from tripmart.plans.marts.refresh import RefreshJob
from tripmart.plans.quality import checkpoints, quarantine
from tripmart.plans.quality.model_tests import TEST_RESULT_LOG
from tripmart.plans.serving import charts, datasets
from tripmart.sources.inputs import create_dataframe
from tripmart.sources.run_log import RunLog
from tripmart.streaming import jobs

JANUARY, FEBRUARY, MARCH = (f"2023-{month:02}-15 10:00:00" for month in (1, 2, 3))


def build(warehouse, *trips, **options):
    return build_models(
        warehouse,
        raw_trips(warehouse.spark, *trips),
        builders.make_zones_df(warehouse.spark),
        **options,
    )


def list_month_files(warehouse, month):
    return sorted(warehouse.read(FACT, [month]).inputFiles())


def load(warehouse, *trips):
    return maintenance.load_new_trips(
        warehouse, raw_trips(warehouse.spark, *trips), builders.zones(warehouse.spark)
    )


def test_fact_files_are_partitioned_by_month_and_sorted(spark, warehouse):
    pickups = [
        f"2023-{month:02}-{day:02} 10:00:00" for day in (20, 3, 11) for month in (2, 1)
    ]
    fact_df = write_fact(
        warehouse,
        make_fact_df(
            spark,
            *(
                raw_trip(pickup, pulocationid=zone)
                for zone in (9, 2)
                for pickup in pickups
            ),
        ),
    )
    assert fact_df.count() == 12
    for file_uri in fact_df.inputFiles():
        columns = pq.ParquetFile(urlparse(file_uri).path).read().to_pydict()
        sort_keys = list(zip(columns["pickup_date"], columns["pickup_zone_id"]))
        assert sort_keys == sorted(sort_keys)
        assert all(f"/pickup_month={day:%Y%m}/" in file_uri for day, _ in sort_keys)


def test_outlier_month_writes_one_file_regardless_of_input_partitions(spark, warehouse):
    regular_trips = [
        raw_trip(f"2023-01-{day:02} 10:00:00") for day in range(1, 29)
    ] * 60
    outlier_trips = [
        raw_trip(f"{month}-{day:02} 10:00:00")
        for month in ("2008-12", "2023-06")
        for day in range(1, 29)
    ]
    write_fact(
        warehouse, make_fact_df(spark, *regular_trips, *outlier_trips).repartition(32)
    )
    assert [len(list_month_files(warehouse, month)) for month in (200812, 202306)] == [
        1,
        1,
    ]


def test_new_session_reads_marts_from_catalog_with_partition_pruning(spark, warehouse):
    build(warehouse, raw_trip(MARCH))
    build(warehouse, raw_trip(JANUARY), raw_trip(JANUARY, fare_amount=-5.0))
    load(warehouse, raw_trip(FEBRUARY, source_file="week_7"))
    maintenance.delete_trips(warehouse, F.col("fare_amount") < 0)

    new_session = spark.newSession()
    new_session.catalog.setCurrentDatabase(warehouse.database)
    assert [
        new_session.table(mart.name).count()
        for mart in (FACT, DAILY_REVENUE, DIM_DATES, DIM_ZONES)
    ] == [2, 2, 32, 3]
    assert (
        new_session.read.parquet(warehouse.path(FACT.name)).count()
        == spark.table(FACT.name).count()
        == 2
    )
    for file_uri in list_month_files(warehouse, 202301):
        Path(urlparse(file_uri).path).write_text("corrupted on purpose")
    assert rows(
        new_session.sql("SELECT pickup_date FROM fct_trips WHERE pickup_month = 202302")
    ) == [(date(2023, 2, 15),)]


def test_task_failures_during_write_do_not_drop_or_duplicate_trips(spark, warehouse):
    trips = [
        raw_trip(JANUARY),
        raw_trip(JANUARY),
        raw_trip(FEBRUARY),
        raw_trip(total_amount=0.0),
    ]
    flaky_df = inject_task_failures(raw_trips(spark, *trips).coalesce(2))
    build_models(warehouse, flaky_df, builders.make_zones_df(spark))
    assert rows(warehouse.read(FACT).select(*models.FACT_COLUMNS)) == rows(
        make_fact_df(spark, *trips)
    )
    assert (
        quarantine.quarantine_rows(warehouse, flaky_df)
        .read(quarantine.STAGED_TRIPS)
        .count()
        == 3
    )


def test_rebuild_replaces_only_selected_models(spark, warehouse):
    build(warehouse, raw_trip(JANUARY))
    build(warehouse, raw_trip(FEBRUARY), raw_trip(FEBRUARY), select=["fct_trips"])
    assert rows(spark.sql("SELECT pickup_month FROM fct_trips")) == [(202302,)] * 2
    assert warehouse.read(DAILY_REVENUE).first().pickup_date == date(2023, 1, 15)
    with pytest.raises(ValueError, match="no such models"):
        build(warehouse, select=["fct_trip"])


def test_build_logs_complete_only_after_publish(warehouse):
    log = RunLog(warehouse)
    selected_models = ["stg_taxi_zones", "dim_zones"]
    with crash_on_publish():
        build(warehouse, select=selected_models, log=log)
    build(warehouse, select=selected_models[1:], log=log)
    assert rows(
        log.events()
        .filter("event_type <> 'START'")
        .select("job_name", "event_type", "inputs")
    ) == [
        ("build_dim_zones", "COMPLETE", ["stg_taxi_zones"]),
        ("build_dim_zones", "FAIL", ["stg_taxi_zones"]),
        ("build_stg_taxi_zones", "FAIL", ["taxi_zones"]),
    ]


def test_refresh_resumes_after_crash_and_keeps_last_good_marts_on_failure(
    spark, warehouse, tmp_path
):
    valid_path = str(tmp_path / "good")
    invalid_path = str(tmp_path / "crowded")
    zones_df = builders.make_zones_df(spark)
    raw_trips(
        spark, raw_trip(), raw_trip(trip_distance=99.0), raw_trip(total_amount=0.0)
    ).write.parquet(valid_path)
    raw_trips(spark, raw_trip(passenger_count=11.0)).write.parquet(invalid_path)

    with crash_on_publish(after=6):
        RefreshJob(warehouse, "night", parse_timestamp("23:00:00")).run(
            valid_path, zones_df
        )
    assert not warehouse.has(FACT)
    outcomes = RefreshJob(warehouse, "night", parse_timestamp("23:00:00")).run(
        valid_path, zones_df
    )
    assert {outcome.status for outcome in outcomes.values()} == {"ok"}
    assert (outcomes["lake_trips"].row_count, outcomes["fct_trips"].row_count) == (3, 2)
    assert rows(
        warehouse.read(TEST_RESULT_LOG).groupBy("run_at", "status").count()
    ) == [
        (parse_timestamp("23:00:00"), "pass", 22),
        (parse_timestamp("23:00:00"), "warn", 2),
    ]
    terminal_counts_df = (
        RunLog(warehouse)
        .events()
        .filter("event_type <> 'START'")
        .groupBy("event_type")
        .count()
    )
    assert rows(terminal_counts_df) == [("COMPLETE", 8), ("FAIL", 1)]

    outcomes = RefreshJob(warehouse).run(invalid_path, zones_df)
    assert {
        name: outcome.status
        for name, outcome in outcomes.items()
        if outcome.status != "ok"
    } == {
        "int_trips_enriched": "failed",
        "fct_trips": "skipped",
        "agg_daily_revenue": "skipped",
        "dim_dates": "skipped",
    }
    assert warehouse.read(FACT).count() == 2


def test_blocked_or_interrupted_build_is_not_published(spark, warehouse):
    def attempt_publish(*trips):
        return gate.write_audit_publish(
            warehouse, raw_trips(spark, *trips), builders.zones(spark)
        )

    assert attempt_publish(raw_trip(trip_distance=99.0))
    assert not attempt_publish(raw_trip(), raw_trip(passenger_count=11.0))
    with crash_on_publish():
        attempt_publish(raw_trip(), raw_trip(), raw_trip())

    assert (
        warehouse.read(FACT).count()
        == warehouse.read(DAILY_REVENUE).first().trip_count
        == 1
    )
    assert rows(warehouse.read(gate.PUBLISH_ATTEMPTS)) == [
        (1, 1, 0, 1, True, 1, []),
        (2, 2, 1, 0, False, 1, ["passenger_limit"]),
    ]
    assert rows(
        warehouse.read(gate.BLOCKING_TRIPS).select("attempt", "passenger_count")
    ) == [(2, 11)]


def test_incremental_loads_match_full_rebuild_despite_late_data_and_crash(
    spark, warehouse, tmp_path
):
    initial_trips = [raw_trip(MARCH), raw_trip(JANUARY)]
    weekly_trips = [
        raw_trip(pickup, source_file="week_7", load_date=date(2023, 2, 20))
        for pickup in (JANUARY, FEBRUARY)
    ]
    same_day_trips = [
        raw_trip(FEBRUARY, source_file="week_7b", load_date=date(2023, 2, 20))
    ]
    raw_trips(spark, *initial_trips).write.parquet(str(tmp_path / "raw"))
    RefreshJob(warehouse).run(str(tmp_path / "raw"), builders.make_zones_df(spark))
    attach_rollup(warehouse)

    assert load(warehouse, *initial_trips) == []
    with crash_on_publish():
        load(warehouse, *initial_trips, *weekly_trips)
    assert (
        load(warehouse, *weekly_trips)
        == load(warehouse, *initial_trips, *weekly_trips, *same_day_trips)
        == [date(2023, 2, 20)]
    )
    assert load(warehouse, *initial_trips, *weekly_trips, *same_day_trips) == []

    expected_df = make_fact_df(spark, *initial_trips, *weekly_trips, *same_day_trips)
    assert rows(warehouse.read(FACT).select(*models.FACT_COLUMNS)) == rows(expected_df)
    assert rows(warehouse.read(DAILY_REVENUE)) == rows(
        models.daily_revenue(expected_df)
    )
    assert rows(REVENUE_ROLLUP.read(warehouse)) == rows(
        compute_revenue_partials(expected_df)
    )
    assert warehouse.read(DIM_DATES).count() == 60


def test_incremental_load_fails_when_fact_source_files_are_unknown(spark, warehouse):
    load(warehouse, raw_trip())
    write_fact(warehouse, make_fact_df(spark, raw_trip(MARCH)))
    with pytest.raises(LookupError, match="which files"):
        load(warehouse, raw_trip(source_file="week_2"))


def test_jobs_reject_zone_lookup_with_duplicate_ids(spark, warehouse):
    build(warehouse, raw_trip())
    raw_df = raw_trips(spark, raw_trip(source_file="week_2"))
    zones_df = builders.make_zones_df(spark, builders.ZONES * 2)
    for job in (
        lambda: build_models(warehouse, raw_df, zones_df),
        lambda: gate.write_audit_publish(
            warehouse, raw_df, models.stage_zones(zones_df)
        ),
        lambda: maintenance.load_new_trips(
            warehouse, raw_df, models.stage_zones(zones_df)
        ),
        lambda: jobs.build_feed_job(jobs.LIVE_FACT, zones=models.stage_zones(zones_df)),
    ):
        with pytest.raises(ValueError, match="twice"):
            job()
    assert warehouse.read(FACT).count() == 1


def test_charts_read_stored_marts_and_detect_stale_data(spark, warehouse):
    build(warehouse, raw_trip(JANUARY))
    attach_rollup(warehouse)
    warehouse.replace(LAKE, conform_to_schema(raw_trips(spark, raw_trip(JANUARY))))
    warehouse.append(
        FACT,
        models.with_pickup_month(
            make_fact_df(spark, raw_trip(JANUARY), raw_trip(FEBRUARY))
        ),
    )
    freshness_df = charts.freshness(warehouse, date(2023, 2, 15)).select(
        "mart", "age_days"
    )
    assert rows(freshness_df) == [
        ("agg_daily_revenue", 31),
        ("dim_dates", 31),
        ("dim_zones", None),
        ("fct_trips", 0),
    ]
    assert [
        name for name, chart in charts.CHARTS.items() if chart(warehouse).isEmpty()
    ] == [
        "validation_history",
        "latest_validations",
    ]

    comparison_df, elapsed_seconds = datasets.benchmark_rollup_vs_fact(warehouse)
    assert rows(comparison_df.select("live_trips", "rollup_trips", "agree")) == [
        (1, None, False),
        (2, 1, False),
    ]
    assert (
        elapsed_seconds.keys() == {"live", "rollup"}
        and min(elapsed_seconds.values()) > 0
    )


def test_latest_suite_run_is_selected_by_timestamp(spark, warehouse):
    for run_id, miles in [("z", 5.0), ("a", 201.0)]:
        write_fact(warehouse, make_fact_df(spark, raw_trip(trip_distance=miles)))
        checkpoints.run_range_checkpoint(warehouse, FACT, run_id)
    assert checkpoints.validation_history(warehouse).count() == 2
    latest_df = checkpoints.latest_validations(warehouse)
    assert rows(latest_df.select("suite_name", "run_id", "failed", "failed_runs")) == [
        ("physics", "a", 1, 1)
    ]


def test_delete_rewrites_only_affected_partitions_and_recomputes_daily_revenue(
    warehouse,
):
    refunds = [raw_trip(pickup, fare_amount=-5.0) for pickup in (JANUARY, FEBRUARY)]
    build(warehouse, *refunds, raw_trip(FEBRUARY, fare_amount=None), raw_trip(MARCH))
    march_files = list_month_files(warehouse, 202303)
    is_refund = F.col("fare_amount") < 0

    with crash_on_publish():
        maintenance.delete_trips(warehouse, is_refund)
    assert warehouse.read(FACT).count() == 4
    assert [maintenance.delete_trips(warehouse, is_refund) for _ in range(2)] == [2, 0]

    assert (
        list_month_files(warehouse, 202301),
        list_month_files(warehouse, 202303),
    ) == ([], march_files)
    assert rows(
        warehouse.read(DAILY_REVENUE).select(F.month("pickup_date"), "trip_count")
    ) == [(2, 1), (3, 1)]


def test_zone_upsert_updates_labels_only_in_affected_partitions(spark, warehouse):
    build(
        warehouse,
        raw_trip(JANUARY),
        raw_trip(FEBRUARY, pulocationid=264, dolocationid=300),
    )
    january_files = list_month_files(warehouse, 202301)
    schema = {
        "line_no": "bigint",
        "zone_id": "bigint",
        "zone_name": "string",
        "borough": "string",
    }
    records = [
        (2, 264, "Overruled", "x"),
        (3, 264, "Renamed", None),
        (4, 300, "New", "Hills"),
    ]
    updates_df = create_dataframe(spark, records, schema).withColumn(
        "service_zone", F.lit("Outer")
    )

    merged_df = maintenance.upsert_zone_dimension(warehouse, updates_df)
    assert {zone.zone_id: zone.outcome for zone in merged_df.collect()} == {
        132: "kept",
        236: "kept",
        264: "updated",
        300: "inserted",
    }
    labels_df = warehouse.read(FACT, [202302]).select(*models.LABEL_COLUMNS)
    assert rows(labels_df) == [("Renamed", "", "New", "Hills")]
    assert list_month_files(warehouse, 202301) == january_files

    dim_zones_files = warehouse.read(DIM_ZONES).inputFiles()
    maintenance.upsert_zone_dimension(warehouse, updates_df)
    assert warehouse.read(DIM_ZONES).inputFiles() == dim_zones_files

    warehouse.append(DIM_ZONES, warehouse.read(DIM_ZONES))
    with pytest.raises(ValueError, match="twice"):
        maintenance.upsert_zone_dimension(warehouse, updates_df)


def test_compaction_rewrites_only_fragmented_partitions(spark, warehouse):
    write_fact(warehouse, make_fact_df(spark, raw_trip(MARCH)))
    for zone in (9, 2, 5):
        warehouse.append(
            FACT,
            models.with_pickup_month(
                make_fact_df(spark, raw_trip(JANUARY, pulocationid=zone))
            ),
        )
    rows_before = rows(warehouse.read(FACT))
    march_files = list_month_files(warehouse, 202303)

    assert maintenance.compact_fact(warehouse) == [202301]
    assert maintenance.compact_fact(warehouse) == []
    january_df = warehouse.read(FACT, [202301])
    assert len(january_df.inputFiles()) == 1 and [
        trip.pickup_zone_id for trip in january_df.collect()
    ] == [2, 5, 9]
    assert (rows(warehouse.read(FACT)), list_month_files(warehouse, 202303)) == (
        rows_before,
        march_files,
    )


def test_date_range_read_prunes_month_partitions(spark, warehouse):
    pickups = [JANUARY, "2023-02-14 23:59:59", FEBRUARY, MARCH]
    write_fact(warehouse, make_fact_df(spark, *map(raw_trip, pickups)))
    in_range_df = datasets.read_fact_range(
        warehouse, date(2023, 2, 1), date(2023, 2, 14)
    )
    assert rows(in_range_df.select("pickup_date")) == [(date(2023, 2, 14),)]
    assert all(
        "pickup_month=202302" in file_uri for file_uri in in_range_df.inputFiles()
    )


def test_dashboard_datasets_can_be_queried_by_name(spark, warehouse):
    write_fact(
        warehouse,
        make_fact_df(spark, raw_trip(payment_type=None), raw_trip(fare_amount=None)),
    )
    datasets.refresh_datasets(warehouse)
    assert rows(spark.table(f"{warehouse.database}.dashboard_by_fare")) == [
        (None, 5, 1, 25.0)
    ]
    assert rows(spark.table(f"{warehouse.database}.dashboard_by_zone")) == [
        (132, 2, 50.0)
    ]
