from contextlib import nullcontext
from datetime import date
from functools import partial
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.builders import parse_timestamp, raw_trip, raw_trips
from tests.comparison import rows
from tripmart.operators.layouts import conform_to_schema
from tripmart.operators.rollups import merge_rollup
from tripmart.plans.lake.edits import append_rows
from tripmart.plans.quality.checkpoints import store_validation_results
from tripmart.schemas import LAKE_TRIPS
from tripmart.sources import catalog, files, merging, run_log, sql_warehouse
from tripmart.sources.inputs import create_dataframe, read_lake_trips
from tripmart.sources.reports import export_report, read_report
from tripmart.sources.scratch import iterate_until_converged, materialize
from tripmart.sources.sql_warehouse import SqlTable
from tripmart.sources.warehouse import Table, Warehouse

FIRST, SECOND = Table("first"), Table("second")
PARTITIONED_TABLE = Table("by_part", partition_by="part")


def ids(spark, *values, **literal_columns):
    df = create_dataframe(spark, [(value,) for value in values], {"id": "int"})
    return df.withColumns(
        {name: F.lit(value) for name, value in literal_columns.items()}
    )


def test_partitioned_write_does_not_buffer_all_task_rows(spark, tmp_path):
    table_dir = tmp_path / "table"

    def generate_batches(_):
        # Yield far more than the connection to Spark can buffer, so early rows are consumed before the last are generated.
        for _ in range(40):
            file_count = len(list(table_dir.rglob("part-*.parquet")))
            yield pa.record_batch(
                {
                    "part": [0, 1] * 50,
                    "begun": [file_count] * 100,
                    "filler": ["x" * 10_000] * 100,
                }
            )

    input_df = spark.range(1, numPartitions=1).mapInArrow(
        generate_batches, "part bigint, begun bigint, filler string"
    )
    PARTITIONED_TABLE.write(input_df, str(table_dir))
    partition_stats_df = (
        spark.read.parquet(str(table_dir))
        .groupBy("part")
        .agg(F.count("*"), F.max("begun"))
    )
    assert rows(partition_stats_df) == [(0, 2000, 2), (1, 2000, 2)]


def test_draft_tables_become_visible_together_only_after_publish(spark, warehouse):
    warehouse.replace(FIRST, ids(spark, 1))
    draft = warehouse.draft()
    draft.replace(FIRST, ids(spark, 2))
    draft.replace(SECOND, draft.read(FIRST))
    assert rows(warehouse.read(FIRST)) == [(1,)]
    with pytest.raises(LookupError, match="second"):
        warehouse.read(SECOND)

    draft.publish()
    assert rows(warehouse.read(FIRST)) == rows(warehouse.read(SECOND)) == [(2,)]
    assert rows(spark.read.parquet(warehouse.path("first"))) == [(2,)]
    assert rows(spark.read.parquet(warehouse.path("_retired/*/first"))) == [(1,)]
    assert files.list_visible_names(spark, warehouse.path("_staged")) == []


@pytest.mark.parametrize("moves_made", range(5))
def test_interrupted_publish_is_recovered_when_warehouse_is_reopened(
    spark, warehouse, moves_made
):
    warehouse.replace(FIRST, ids(spark, 1))
    warehouse.replace(
        PARTITIONED_TABLE, ids(spark, 1, part=1).union(ids(spark, 2, part=2))
    )
    draft = warehouse.draft()
    original_move = files.move_once
    completed_moves = []
    draft.replace(FIRST, ids(spark, 3))
    draft.replace_partitions(PARTITIONED_TABLE, ids(spark, 3, part=1), [1])
    draft.notes["batch"] = 7

    def failing_move(*args, **kwargs):
        if len(completed_moves) == moves_made:
            raise OSError("stopped on purpose")
        completed_moves.append(original_move(*args, **kwargs))

    with mock.patch.object(files, "move_once", failing_move), pytest.raises(
        OSError, match="on purpose"
    ):
        draft.publish()
    reopened = Warehouse(spark, warehouse.root)
    assert (
        rows(reopened.read(FIRST)),
        rows(reopened.read(PARTITIONED_TABLE)),
        reopened.note("batch"),
    ) == ([(3,)], [(2, 2), (3, 1)], 7)


def test_concurrent_drafts_on_different_tables_both_publish(spark, warehouse):
    drafts = [warehouse.draft() for _ in range(2)]
    for index, (draft, table) in enumerate(zip(drafts, [FIRST, SECOND])):
        draft.replace(table, ids(spark, index))
    for draft in drafts:
        draft.publish()
    assert (rows(warehouse.read(FIRST)), rows(warehouse.read(SECOND))) == (
        [(0,)],
        [(1,)],
    )


def test_reader_sees_data_published_by_another_writer(spark, warehouse):
    warehouse.replace(FIRST, ids(spark, 1))
    other_warehouse = Warehouse(spark, warehouse.root)
    other_warehouse.append(FIRST, ids(spark, 2))
    other_warehouse.append(FIRST, ids(spark, 3))
    assert rows(warehouse.read(FIRST)) == [(1,), (2,), (3,)]


def test_append_allows_new_columns_but_rejects_type_changes(spark, warehouse):
    warehouse.replace(FIRST, ids(spark, 1))
    warehouse.append(FIRST, ids(spark, 2, note="new"))
    assert rows(warehouse.read(FIRST)) == [(1, None), (2, "new")]
    with pytest.raises(ValueError, match="first.note"):
        warehouse.append(FIRST, ids(spark, 3, note=3))


def test_table_retains_original_partitioning(spark, warehouse):
    warehouse.replace(PARTITIONED_TABLE, ids(spark, 1, part=1))
    assert warehouse.tables() == [PARTITIONED_TABLE]
    with pytest.raises(ValueError, match="partitioned by part"):
        warehouse.append(Table(PARTITIONED_TABLE.name), ids(spark, 2, part=1))


@pytest.mark.parametrize("keyed", [False, True])
def test_partial_aggregates_are_merged_before_and_after_compaction(
    spark, warehouse, keyed
):
    rollup = merging.MergeOnReadTable(FIRST, partial(merge_rollup, keys=["id"]))
    if keyed:
        rollup = merging.KeyedMergeOnReadTable(
            Table("keyed", merging.COMPACTED_COLUMN), rollup.merge, ("id",)
        )

    def publish_partial(key):
        rollup.add(draft := warehouse.draft(), ids(spark, key, trips=2**40))
        draft.publish()

    for batch in range(5):
        publish_partial(batch % 2)
    assert (
        rows(rollup.read(warehouse))
        == rows(rollup.compact(warehouse))
        == [(0, 3 * 2**40), (1, 2 * 2**40)]
    )
    publish_partial(1)
    assert rows(rollup.read(warehouse)) == [(0, 3 * 2**40), (1, 3 * 2**40)]
    append_rows(draft := warehouse.draft(), rollup.table, ids(spark, 0, trips=2**40))
    assert rows(rollup.read(draft.publish())) == [(0, 4 * 2**40), (1, 3 * 2**40)]


def test_validation_results_are_stored_per_run_for_any_run_id_format(spark, warehouse):
    results_table = Table("results", partition_by="run_id")
    for run_id, value in [
        ("007", 1),
        ("daily/2023-01-15T10:00 *%41", 2),
        ("daily/2023-01-15T10:00 *%41", 3),
    ]:
        assert rows(
            store_validation_results(
                warehouse, results_table, ids(spark, value), run_id
            )
        ) == [(value,)]
    assert rows(warehouse.read(results_table).drop("run_at")) == [
        (1, "007"),
        (3, "daily/2023-01-15T10:00 *%41"),
    ]


def test_old_run_events_are_compacted_into_table_without_duplicates(spark, warehouse):
    log = run_log.RunLog(warehouse)
    log._record(
        run_log.JobRun("old", ["input"], "output"), "START", parse_timestamp("10:00:00")
    )
    with log.run("new", [], "output"):
        pass
    events_before = rows(log.events())
    log.gather()
    assert rows(log.events()) == events_before and len(events_before) == 3
    assert warehouse.read(
        run_log.HISTORICAL_RUN_EVENTS
    ).count() == 1 and "2023-01-15" not in files.list_visible_names(spark, log.folder)


def test_create_text_file_does_not_overwrite(spark, tmp_path):
    files.create_text_file(spark, f"{tmp_path}/note.json", "première")
    with pytest.raises(FileExistsError):
        files.create_text_file(spark, f"{tmp_path}/note.json", "second")
    assert files.read_text(spark, f"{tmp_path}/note.json") == "première"


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(ids(spark, 1))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        checkpoint_dir in Path(urlparse(file_uri).path).parents
        for file_uri in materialized_df.inputFiles()
    )
    assert not materialized_df.is_cached


def test_iterate_until_converged_keeps_only_last_checkpoint(spark):
    def halve(df, _):
        return df.select(
            F.shiftright("id", 1).alias("id"), (F.col("id") > 3).alias("large")
        )

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    assert rows(
        iterate_until_converged(ids(spark, 1, 16), halve, while_any="large")
    ) == [(0,), (1,)]
    assert (
        paths_before <= set(checkpoint_dir.iterdir())
        and len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    )


def test_refresh_external_table_picks_up_new_files(spark, warehouse, tmp_path):
    table_name = warehouse.catalog_name("trips")
    table_dir = str(tmp_path)
    lake_df = conform_to_schema(raw_trips(spark, raw_trip()))
    for expected_count in (1, 2):
        lake_df.write.mode("append").parquet(table_dir)
        assert (
            catalog.refresh_table(spark, table_name, table_dir, LAKE_TRIPS).count()
            == expected_count
        )
    assert rows(read_lake_trips(spark, table_dir)) == rows(lake_df) * 2


def test_refresh_does_not_drop_managed_table(spark, warehouse, tmp_path):
    table_name = warehouse.catalog_name("managed")
    ids(spark, 1).write.saveAsTable(table_name)
    with pytest.raises(ValueError, match="not an external table"):
        catalog.refresh_table(spark, table_name, str(tmp_path), {"id": "int"})
    assert rows(spark.table(table_name)) == [(1,)]


def test_sql_table_sync_round_trips_and_is_idempotent(spark, warehouse):
    records = [
        (
            date(2023, 3, 12),
            parse_timestamp("2023-03-12 02:30:00.000001"),
            'King\'s "Côte"',
            0.1,
        ),
        (None, None, "", None),
    ]
    mart_df = create_dataframe(
        spark,
        records,
        {"day": "date", "time": "timestamp_ntz", "name": "string", "amount": "double"},
    )
    target = SqlTable(warehouse.catalog_name("synced"))
    target.replace(mart_df)
    target.replace(mart_df)
    assert rows(target.read(spark)) == rows(records)


def test_sync_connection_is_read_from_config_and_password_is_hidden_from_repr(
    spark, setting
):
    assert SqlTable.configured(spark) is None
    # The URL and password are dummy values; no connection is opened.
    setting("spark.tripmart.sync.url", "jdbc:example://warehouse.invalid/marts")
    setting("spark.tripmart.sync.password", "made-up")
    with pytest.raises(ValueError, match="table must be set"):
        SqlTable.configured(spark)
    setting("spark.tripmart.sync.table", "marts.daily")
    target = SqlTable.configured(spark)
    assert (target.name, sorted(target.connection)) == (
        "marts.daily",
        ["password", "url"],
    )
    assert "made-up" not in repr(target)


def test_jdbc_write_is_retried_when_target_has_duplicate_rows(spark, monkeypatch):
    # The URL is a dummy value, and both the JDBC write and read are mocked.
    target = SqlTable("marts.daily", {"url": "jdbc:example://warehouse.invalid/marts"})
    read_results = [ids(spark, 1, 1), ids(spark, 1), *[ids(spark)] * 3]
    monkeypatch.setattr(sql_warehouse, "materialized", nullcontext)
    with mock.patch.object(DataFrameWriter, "save") as mock_save, mock.patch.object(
        SqlTable, "read", side_effect=read_results
    ):
        target.replace(ids(spark, 1))
        assert [call.kwargs["dbtable"] for call in mock_save.call_args_list] == [
            "marts.daily"
        ] * 2
        with pytest.raises(RuntimeError, match="does not hold"):
            target.replace(ids(spark, 1))


def test_export_report_writes_one_sorted_file_and_overwrites_only_previous_export(
    spark, tmp_path
):
    (tmp_path / "other.txt").write_text("kept")
    export_report(ids(spark, 9), str(tmp_path), "ids", order_by="id")
    report_dir = export_report(ids(spark, 3, 1, 2), str(tmp_path), "ids", order_by="id")
    assert [path.read_text() for path in Path(report_dir).glob("*.csv")] == [
        "id\n1\n2\n3\n"
    ]
    assert rows(read_report(spark, report_dir, {"id": "int"})) == [(1,), (2,), (3,)]
    assert (tmp_path / "other.txt").exists()
