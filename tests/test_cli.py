import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import make_message, raw_trip, raw_trips, table
from tests.comparison import rows
from tripmart import cli
from tripmart.operators.layouts import conform_to_schema
from tripmart.plans.lake.ingest import LAKE
from tripmart.plans.learning.training import ANOMALOUS_TRIPS
from tripmart.plans.lineage.links import LINEAGE_EDGES
from tripmart.plans.marts.build import DIM_ZONES, FACT
from tripmart.plans.quality.checkpoints import RANGE_RESULTS, RANGE_SUITES, RULE_RESULTS
from tripmart.plans.quality.model_tests import TEST_RESULT_LOG
from tripmart.schemas import TRIP_MESSAGES
from tripmart.sources.warehouse import Table
from tripmart.streaming.jobs import CURRENT_TRIPS

# Synthetic zone lookup table.
ZONES_CSV = 'id,borough,zone,service\n132,"Harbour","Airfield","Airfields"\n236,"Old Town","Quay","Core"\n'


@pytest.fixture
def tripmart(spark, warehouse):
    """Return a function that runs a CLI command against the test warehouse and returns its exit code."""

    def run_command(*args):
        argv = [
            *map(str, args),
            "--warehouse",
            warehouse.root,
            "--database",
            warehouse.database,
        ]
        return cli.run(spark, cli.build_parser().parse_args(argv))

    return run_command


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes raw trips as Parquet and returns the output path."""

    def write_raw_trips(name, *trips):
        raw_trips(spark, *trips).write.parquet(str(tmp_path / name))
        return tmp_path / name

    return write_raw_trips


@pytest.fixture
def zones_csv(tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text(ZONES_CSV)
    return path


def test_nightly_pipeline_end_to_end(
    tripmart, deliver, zones_csv, warehouse, tmp_path, capsys
):
    raw_path = deliver(
        "raw", raw_trip(total_amount=12345678.9), raw_trip(trip_distance=250.0)
    )
    assert tripmart("refresh", raw_path, "--zones", zones_csv) == 0

    assert (
        tripmart("validate", "--run-id", "first")
        == tripmart("validate", "--run-id", "second")
        == 0
    )
    assert "success: False" in capsys.readouterr().out
    assert (
        warehouse.read(RANGE_RESULTS).count()
        == warehouse.read(RANGE_SUITES).count()
        == 4
    )

    reports_dir = tmp_path / "reports"
    assert tripmart("report", reports_dir) == 0
    assert (
        tripmart(
            "alert",
            reports_dir,
            "--first-day",
            "2023-01-15",
            "--last-day",
            "2023-01-16",
            "--threshold",
            2,
        )
        == 0
    )
    assert [path.read_text() for path in sorted(reports_dir.glob("*/*.csv"))] == [
        "pickup_date,trip_count,total_revenue\n2023-01-15,2,12345703.90\n",
        "as_of,row_count,trip_count,fired\n2023-01-16,0,0,true\n",
    ]

    assert tripmart("upstream", "fct_trips") == tripmart("history") == 0
    stdout = capsys.readouterr().out
    assert (
        f"{raw_path} > lake_trips > stg_taxi_trips > int_trips_enriched > fct_trips"
        in stdout
    )
    assert "build_dim_dates" in stdout


def test_column_lineage_traces_mart_column_to_raw_columns(
    spark, tripmart, deliver, zones_csv, warehouse, tmp_path
):
    tripmart("seed", zones_csv)
    tripmart("ingest", deliver("raw", raw_trip()))
    tripmart("build")
    column_edges = rows(warehouse.read(Table("column_links")))
    tripmart("build", "--select", "stg_taxi_trips")
    assert rows(warehouse.read(Table("column_links"))) == column_edges
    tripmart(
        "upstream", "fct_trips", "--column", "tip_pct", "--output", tmp_path / "origins"
    )
    origins_df = spark.read.parquet(str(tmp_path / "origins")).select(
        "origin_dataset", "origin_column", "hops"
    )
    assert rows(origins_df) == [
        ("raw_trips", "fare_amount", 4),
        ("raw_trips", "tip_amount", 4),
    ]


def test_ingests_files_with_different_schemas_together(
    spark, tripmart, deliver, warehouse, tmp_path
):
    retyped_df = raw_trips(spark, raw_trip()).withColumn(
        "VendorID", F.lit(2).cast("bigint")
    )
    retyped_df.write.parquet(str(tmp_path / "retyped"))
    assert (
        tripmart(
            "ingest", deliver("raw", raw_trip()), tmp_path / "retyped", "--own-layouts"
        )
        == 0
    )
    assert rows(warehouse.read(LAKE).select("vendor_id")) == [(1,), (2,)]


def test_manual_row_insert_and_delete(tripmart, deliver, warehouse):
    tripmart("ingest", deliver("raw", raw_trip()))
    # Synthetic, deliberately invalid row.
    tripmart("insert", "lake_trips", "SELECT 2 AS vendor_id, -99999 AS fare_amount")
    assert rows(warehouse.read(LAKE).select("vendor_id", "total_amount")) == [
        (1, 25.0),
        (2, None),
    ]
    tripmart("delete-from", "lake_trips", "fare_amount = -99999")
    assert rows(warehouse.read(LAKE).select("vendor_id")) == [(1,)]


def test_views_read_external_lake_by_table_name_or_path(
    spark, tripmart, zones_csv, tmp_path
):
    conform_to_schema(raw_trips(spark, raw_trip())).write.saveAsTable(
        "outside_lake", path=str(tmp_path / "lake")
    )
    tripmart("seed", zones_csv)
    for i, lake in enumerate(["default.outside_lake", tmp_path / "lake"]):
        output_path = tmp_path / f"{i}.csv"
        tripmart(
            "sql",
            "SELECT dropoff_zone_name FROM int_trips_enriched",
            "--lake",
            lake,
            "--output",
            output_path,
        )
        assert [path.read_text() for path in output_path.glob("*.csv")] == [
            "dropoff_zone_name\nQuay\n"
        ]


def test_check_command_fails_only_on_error_severity(
    tripmart, deliver, zones_csv, warehouse
):
    tripmart("seed", zones_csv)
    tripmart("ingest", deliver("speeding", raw_trip(trip_distance=99.0)))
    tripmart("build")
    assert tripmart("check", "--run-at", "2023-01-16T06:00:00") == 0

    over_capacity_path = deliver("crowded", raw_trip(passenger_count=11.0))
    tripmart("ingest", over_capacity_path)
    assert tripmart("check", "--run-at", "2023-01-17T06:00:00") == 1
    assert [
        count
        for _, count in warehouse.read(TEST_RESULT_LOG)
        .groupBy("run_at")
        .count()
        .collect()
    ] == [24, 24]

    assert tripmart("republish", over_capacity_path) == 1
    assert (
        tripmart(
            "republish",
            over_capacity_path,
            "--reissued",
            deliver("corrected", raw_trip(passenger_count=1.0)),
        )
        == 0
    )


def test_maintenance_commands_between_builds(
    tripmart, deliver, zones_csv, warehouse, capsys
):
    raw_path = deliver("raw", raw_trip(), raw_trip(fare_amount=-99999.0))
    tripmart("seed", zones_csv)
    tripmart("ingest", raw_path)
    tripmart("build", "--select", "dim_zones")
    tripmart("load", raw_path)

    tripmart("delete", "fare_amount = -99999")
    zones_csv.write_text(ZONES_CSV.replace("Quay", "New Quay"))
    tripmart("merge-zones", zones_csv)
    assert rows(warehouse.read(FACT).select("dropoff_zone_name", "load_date")) == [
        ("New Quay", date(2023, 1, 16))
    ]

    tripmart(
        "sql", "SELECT concat(count(*), ' at ', max(dropoff_zone_name)) FROM fct_trips"
    )
    tripmart("rollup")
    tripmart("chart", "borough_summary")
    stdout = capsys.readouterr().out
    assert (
        "deleted 1 trips" in stdout
        and "1 at New Quay" in stdout
        and "avg_fare" in stdout
    )

    tripmart("build", "--select", "dim_zones")
    assert rows(warehouse.read(DIM_ZONES).select("zone_name")) == [
        ("Airfield",),
        ("New Quay",),
    ]


def test_corrupt_file_is_detected_quarantined_and_replaced(
    tripmart, deliver, zones_csv, warehouse, capsys
):
    raw_path = deliver(
        "raw", raw_trip(), raw_trip(total_amount=-1.0, source_file="week_2")
    )
    tripmart("seed", zones_csv)
    assert tripmart("trace", raw_path) == tripmart("quarantine", raw_path) == 0
    stdout = capsys.readouterr().out
    assert "week_2" in stdout and "week_1" not in stdout and "bad_total" in stdout

    assert tripmart("admit", raw_path) == 1
    tripmart("build", "--select", "fct_trips", "--lake", "admitted_trips")
    assert warehouse.read(FACT).count() == 1

    tripmart("reissue", raw_path, "--first")
    tripmart("reissue", deliver("corrected", raw_trip(source_file="week_2")))
    assert "replaced" in capsys.readouterr().out
    tripmart("build", "--select", "fct_trips", "--lake", "delivered_trips")
    assert warehouse.read(FACT).count() == 2


@pytest.mark.parametrize(
    "name, stored, size",
    [
        ("evolve", "evolving_trips", 1),
        ("snapshot", "loaded_trips", 1),
        ("profile", "distinct_sketches", 5),
    ],
)
def test_reloading_same_batch_is_idempotent(
    tripmart, deliver, warehouse, name, stored, size
):
    raw_path = deliver("raw", raw_trip())
    assert tripmart(name, raw_path) == tripmart(name, raw_path) == 0
    assert warehouse.read(Table(stored)).count() == size


def test_trained_model_flags_anomalies_in_new_trips(tripmart, deliver, warehouse):
    tripmart("learn", deliver("usual", *[raw_trip()] * 100))
    tripmart("screen", deliver("new", raw_trip(), raw_trip(fare_amount=90.0)))
    assert rows(
        warehouse.read(ANOMALOUS_TRIPS).select("fare_amount", "odd_feature")
    ) == [(90.0, "fare_amount")]


def test_validate_accepts_jsonl_rules(spark, tripmart, warehouse, tmp_path):
    warehouse.replace(Table("numbers"), spark.range(5))
    rule = {
        "rule_id": 1,
        "suite_name": "small",
        "rule_kind": "between",
        "target_column": "id",
        "max_value": 2,
    }
    (tmp_path / "rules.jsonl").write_text(json.dumps(rule))
    tripmart("validate", "--table", "numbers", "--rules", tmp_path / "rules.jsonl")
    assert rows(
        warehouse.read(RULE_RESULTS).select("checked", "failures", "status")
    ) == [(5, 2, "fail")]


def test_lineage_edges_are_derived_from_warehouse_run_log(tripmart, deliver, warehouse):
    assert tripmart("history") == 0
    raw_path = deliver("raw", raw_trip())
    tripmart("ingest", raw_path)
    tripmart("links")
    assert rows(warehouse.read(LINEAGE_EDGES).select("src_dataset", "dst_dataset")) == [
        (str(raw_path), "lake_trips")
    ]


def test_sql_and_sync_deduplicate_streaming_table_by_key(
    spark, tripmart, warehouse, tmp_path, setting
):
    landing_dir = str(tmp_path / "landing")
    output_path = str(tmp_path / "answer")
    for message in (make_message(1), make_message(2, time="12:00:00")):
        table(spark, TRIP_MESSAGES, [message]).write.mode("append").parquet(landing_dir)
        assert (
            tripmart(
                "stream-feed", "--tables", "current_trips", "--folder", landing_dir
            )
            == 0
        )

    tripmart(
        "sql", "SELECT event_id, msg_offset FROM current_trips", "--output", output_path
    )
    assert rows(spark.read.parquet(output_path)) == [("ev-1", 2)]

    setting("spark.tripmart.sync.table", "synced_trips")
    tripmart("sync", "current_trips")
    assert rows(spark.table("synced_trips").select("event_id", "msg_offset")) == [
        ("ev-1", 2)
    ]

    assert warehouse.read(CURRENT_TRIPS.table).count() == 2
    tripmart("compact", "current_trips")
    assert rows(
        warehouse.read(CURRENT_TRIPS.table).select("event_id", "msg_offset")
    ) == [("ev-1", 2)]


def test_sql_can_query_all_tables_of_multi_sink_stream(spark, tripmart, tmp_path):
    landing_dir = str(tmp_path / "landing")
    output_path = str(tmp_path / "answer")
    table(spark, TRIP_MESSAGES, [make_message(1), make_message(2, None)]).write.parquet(
        landing_dir
    )
    tripmart(
        "stream-feed",
        "--tables",
        "dead_letters",
        "feed_health",
        "--folder",
        landing_dir,
    )
    tripmart(
        "sql",
        "SELECT messages, (SELECT count(*) FROM dead_letters) AS dead FROM feed_health",
        "--output",
        output_path,
    )
    assert rows(spark.read.parquet(output_path)) == [(2, 1)]


def test_repair_rebuilds_only_stale_marts(tripmart, deliver, zones_csv, warehouse):
    tripmart("seed", zones_csv)
    tripmart("ingest", deliver("first", raw_trip()))
    tripmart("build")
    dim_dates_files = warehouse.read(Table("dim_dates")).inputFiles()
    tripmart("ingest", deliver("second", raw_trip(), raw_trip()))
    assert tripmart("repair") == 0
    assert (
        warehouse.read(FACT).count()
        == warehouse.read(Table("agg_daily_revenue")).first().trip_count
        == 2
    )
    assert warehouse.read(Table("dim_dates")).inputFiles() == dim_dates_files


def test_stream_and_file_trips_are_merged_into_one_fact_table(
    spark, tripmart, deliver, zones_csv, warehouse, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    table(spark, TRIP_MESSAGES, [make_message(1)]).write.parquet(landing_dir)
    tripmart("seed", zones_csv)
    assert (
        tripmart("stream-merged", landing_dir, deliver("raw", raw_trip(vendorid=2)))
        == 0
    )
    merged_df = spark.table(f"{warehouse.database}.merged_trips")
    assert rows(merged_df.select("origin", "vendor_id")) == [("feed", 1), ("file", 2)]


def test_ingest_events_catalogs_datasets_from_json(tripmart, tmp_path, capsys):
    # A synthetic event followed by a deliberately malformed line.
    event = {
        "eventTime": "2023-01-15 10:00:00",
        "dataset": {"name": "sales", "facets": {"tests": [{"name": "a"}]}},
    }
    (tmp_path / "events.json").write_text(f"{json.dumps(event)}\n{{")
    assert tripmart("ingest-events", tmp_path) == 0
    stdout = capsys.readouterr().out
    assert "unreadable_events: 1 lines" in stdout and "sales" in stdout


def test_predefined_query_runs_without_warehouse(spark, data_root, capsys):
    assert (
        cli.run(
            spark,
            cli.build_parser().parse_args(
                ["query", "borough_summary", f"{data_root}/sf0.001"]
            ),
        )
        == 0
    )
    assert "avg_fare" in capsys.readouterr().out


def test_job_error_exit_code_differs_from_data_quality_failure(
    warehouse, setting, caplog
):
    # The CLI reuses the active session and sets the library's time zone on it, which must not leak into other tests.
    setting("spark.sql.session.timeZone", "UTC")
    assert cli.main(["check", "--warehouse", warehouse.root]) == 2
    assert "lake_trips has not been built" in caplog.text


def test_rejects_malformed_conf_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["history", "--warehouse", "anywhere", "--conf", "no_value"])
    assert "KEY=VALUE" in capsys.readouterr().err
