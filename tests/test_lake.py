import os
from datetime import date, datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import raw_trip, raw_trips
from tests.comparison import rows
from tests.failures import crash_on_publish
from tripmart.plans.lake import drift, edits, ingest, reissues, snapshots
from tripmart.plans.lake.deliveries import Deliveries, register_new_files
from tripmart.plans.quality import quarantine, sketches
from tripmart.schemas import RAW_TRIPS
from tripmart.sources.warehouse import Table

MONDAYS = [date(2023, 1, day) for day in (9, 16, 23, 30)]


def test_reload_overwrites_lake_and_requires_recreate_to_change_schema(
    spark, warehouse, tmp_path
):
    source_path = str(tmp_path / "raw")
    raw_trips(spark, raw_trip(), raw_trip(total_amount=None)).write.parquet(source_path)
    warehouse.replace(ingest.LAKE, spark.range(5))
    with pytest.raises(ValueError, match="recreate"):
        ingest.reload_lake(warehouse, source_path)
    ingest.reload_lake(warehouse, source_path, recreate=True)
    ingest.reload_lake(warehouse, source_path)
    assert rows(
        spark.table(f"{warehouse.database}.lake_trips").select("total_amount")
    ) == [(25.0,), (None,)]


def test_missing_source_file_and_load_date_default_to_file_metadata(spark, tmp_path):
    columns_by_file = {
        "january.parquet": {
            "VendorID": pa.array([1], pa.int64()),
            "airport_fee": [1.25],
            "unknown": ["dropped"],
        },
        "february.parquet": {
            "Airport_fee": pa.array([2], pa.int32()),
            "VendorID": ["02"],
        },
    }
    mtime = datetime(2023, 3, 6, 0, 30, tzinfo=timezone.utc).timestamp()
    for name, columns in columns_by_file.items():
        pq.write_table(pa.table(columns), tmp_path / name)
        os.utime(tmp_path / name, (mtime, mtime))

    raw_df = Deliveries(
        tuple(str(tmp_path / name) for name in columns_by_file), own_layouts=True
    ).read(spark)
    assert dict(raw_df.dtypes) == RAW_TRIPS
    assert rows(
        raw_df.select("vendorid", "airport_fee", "source_file", "load_date")
    ) == [
        (1, 1.25, "january.parquet", date(2023, 3, 6)),
        (2, 2.0, "february.parquet", date(2023, 3, 6)),
    ]


@pytest.mark.parametrize("file_format", ["orc", "json"])
def test_raw_trip_source_reads_non_parquet_formats(spark, tmp_path, file_format):
    raw_df = raw_trips(
        spark, raw_trip("2023-03-12 02:30:00"), raw_trip(fare_amount=None)
    )
    raw_df.write.save(f"{tmp_path}/raw", file_format)
    assert rows(
        Deliveries((f"{tmp_path}/raw",), file_format=file_format).read(spark)
    ) == rows(raw_df)


def test_invalid_lookup_lines_are_stored_with_rejection_reason(warehouse, tmp_path):
    # Synthetic lookup file; the last three lines are deliberately invalid.
    lines = [
        "id,borough,zone,service",
        '1,"N/A","Bay, ""Old""",',
        "",
        '2,"short"',
        ',"a","b","c"',
        'x,"a","b","c"',
    ]
    path = tmp_path / "zones.csv"
    path.write_text("\r\n".join(lines))
    assert rows(ingest.seed_lookup(warehouse, str(path))) == [
        (2, 1, "N/A", 'Bay, "Old"', None)
    ]
    rejected_df = warehouse.read(ingest.REJECTED_ZONE_LINES).select(
        "line_no", "problem"
    )
    assert rows(rejected_df) == [(4, "malformed"), (5, "missing_id"), (6, "bad_id")]


def test_schema_drift_evolves_table_once_and_is_logged(spark, warehouse):
    old_df = raw_trips(spark, raw_trip(airport_fee=1.25))
    drifted_columns = {
        "payment_type": F.lit(" 02"),
        "cordon_fee": F.lit("0.75").cast("decimal(10,2)"),
    }
    new_df = old_df.drop("airport_fee").withColumns(drifted_columns)
    for name, batch_df in [("old", old_df), ("new", new_df), ("new", new_df)]:
        drift.append_with_schema_evolution(warehouse, name, batch_df)

    stored_df = warehouse.read(drift.EVOLVING_LAKE).select(
        "payment_type", "airport_fee", "cordon_fee"
    )
    assert rows(stored_df) == [(1, 1.25, None), (2, None, 0.75)]
    assert rows(
        warehouse.read(drift.SCHEMA_CHANGES).select("column_name", "change")
    ) == [
        ("airport_fee", "missing"),
        ("cordon_fee", "added"),
        ("payment_type", "retyped"),
    ]


def test_new_file_in_existing_delivery_is_ingested(spark, warehouse):
    for file_names in (["week_1"], ["week_1", "week_2"]):
        drift.append_with_schema_evolution(
            warehouse,
            "landing",
            raw_trips(spark, *(raw_trip(source_file=name) for name in file_names)),
        )
    assert rows(warehouse.read(drift.EVOLVING_LAKE).select("source_file")) == [
        ("week_1",),
        ("week_2",),
    ]


def test_upsert_replaces_whole_files_despite_crash_and_out_of_order_reissues(
    spark, warehouse
):
    reissues.initialize_delivered_table(
        warehouse,
        raw_trips(spark, raw_trip(), raw_trip(), raw_trip(source_file="other")),
    )
    original_files = set(warehouse.read(reissues.DELIVERED).inputFiles())
    older_df = raw_trips(
        spark,
        raw_trip(load_date=MONDAYS[2]),
        raw_trip(load_date=MONDAYS[2], source_file="new"),
    )
    newer_df = raw_trips(spark, raw_trip(load_date=MONDAYS[3]))

    with crash_on_publish():
        reissues.upsert_reissued_files(warehouse, newer_df)
    assert warehouse.read(reissues.DELIVERED).count() == 3
    for reissued_df in (newer_df, older_df, newer_df):
        stored_df = reissues.upsert_reissued_files(warehouse, reissued_df)

    assert rows(stored_df.select("source_file", "load_date")) == [
        ("new", MONDAYS[2]),
        ("other", MONDAYS[1]),
        ("week_1", MONDAYS[3]),
    ]
    assert len(original_files & set(stored_df.inputFiles())) == 1


def test_register_new_files_raises_on_null_load_date(spark, warehouse):
    with pytest.raises(Exception, match="no load_date"):
        register_new_files(
            warehouse.draft(),
            Table("files"),
            raw_trips(spark, raw_trip(load_date=None)),
        )


def test_snapshot_commits_are_idempotent_and_immutable(spark, warehouse):
    first_df, second_df, late_df = (
        raw_trips(spark, raw_trip(load_date=MONDAYS[index])) for index in (1, 3, 2)
    )
    snapshots.commit_loads(warehouse, first_df)
    snapshots.commit_loads(warehouse, first_df.union(second_df).union(second_df))
    snapshots.commit_loads(warehouse, second_df)
    for rejected_df in (
        late_df,
        second_df.withColumn("source_file", F.lit("same_day")),
    ):
        with pytest.raises(ValueError, match="older than"):
            snapshots.commit_loads(warehouse, rejected_df)

    assert rows(warehouse.read(snapshots.SNAPSHOTS)) == [
        (1, MONDAYS[1], None, 1, 1, 1),
        (2, MONDAYS[3], 1, 1, 2, 3),
    ]
    assert [snapshots.read_snapshot(warehouse, day).count() for day in MONDAYS] == [
        0,
        1,
        1,
        3,
    ]


@pytest.mark.parametrize("partition_by", [None, "load_date"])
def test_append_matches_columns_by_name_and_delete_skips_null_predicate(
    spark, warehouse, partition_by
):
    trips_table = Table("trips", partition_by)
    draft = warehouse.draft()
    warehouse.replace(
        trips_table, raw_trips(spark, raw_trip(), raw_trip(fare_amount=None))
    )
    edits.append_rows(
        draft, trips_table, spark.range(1).select(F.lit(-99999).alias("fare_amount"))
    )
    with pytest.raises(ValueError, match="no columns"):
        edits.append_rows(draft, trips_table, spark.range(1))

    draft = draft.publish().draft()
    deleted_df = edits.delete_where(draft, trips_table, F.col("fare_amount") == -99999)
    assert rows(deleted_df.select("fare_amount", "load_date")) == [(-99999.0, None)]
    assert rows(draft.read(trips_table).select("fare_amount")) == [(20.0,), (None,)]


def test_quarantine_is_idempotent(spark, warehouse):
    raw_df = raw_trips(spark, raw_trip(), *[raw_trip(trip_distance=-1.0)] * 2)
    quarantine.quarantine_rows(warehouse, raw_df)
    quarantine.quarantine_rows(warehouse, raw_df)
    rejected_df = warehouse.read(quarantine.REJECTED_TRIPS)
    assert rejected_df.columns == [*raw_df.columns, "reason"]
    assert (warehouse.read(quarantine.STAGED_TRIPS).count(), rejected_df.count()) == (
        1,
        2,
    )


def test_distinct_profile_updates_incrementally_from_stored_sketches(spark, warehouse):
    def make_batch(load_date, *distances):
        return raw_trips(
            spark,
            *(
                raw_trip(load_date=load_date, trip_distance=miles)
                for miles in distances
            ),
        )

    sketches.update_distinct_profile(
        warehouse, make_batch(MONDAYS[0], 1.0, 1.0, 0.0, -0.0), ["trip_distance"]
    )
    later_df = (
        make_batch(MONDAYS[0], 9.0)
        .union(make_batch(MONDAYS[1], None, float("nan")))
        .union(make_batch(MONDAYS[2], 1.0, 2.0))
    )
    profile_df = sketches.update_distinct_profile(
        warehouse, later_df, ["trip_distance"]
    ).drop("column_name")
    assert sorted(profile_df.collect()) == [
        (MONDAYS[0], 4, 2, 2),
        (MONDAYS[1], 0, 0, 2),
        (MONDAYS[2], 2, 2, 3),
    ]

    second_file_df = make_batch(MONDAYS[2], 2.0, 3.0).withColumn(
        "source_file", F.lit("second")
    )
    profile_df = sketches.update_distinct_profile(
        warehouse, second_file_df, ["trip_distance"]
    ).drop("column_name")
    assert max(profile_df.collect()) == (MONDAYS[2], 4, 3, 4)
