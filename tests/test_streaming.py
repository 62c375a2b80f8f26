from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests import builders
from tests.builders import (
    parse_timestamp,
    make_lineage_event,
    make_message,
    make_payload,
    raw_trip,
    table,
)
from tests.comparison import rows
from tests.failures import crash_on_publish
from tripmart.operators import messages, runs
from tripmart.plans.lineage import events as reported
from tripmart.plans.lineage import links
from tripmart.schemas import RUN_EVENTS, TRIP_MESSAGES
from tripmart.sources.warehouse import Table
from tripmart.streaming import jobs, merged_fact
from tripmart.streaming.feeds import (
    to_trip_messages,
    read_file_stream,
    replay_as_stream,
)


class FileStreamHarness:
    """Writes input files to a landing directory and runs a streaming job over them on demand."""

    def __init__(self, warehouse, folder, job):
        self.warehouse = warehouse
        self.folder = str(folder)
        self.job = job

    def land(self, *records):
        table(self.warehouse.spark, self.job.reads, records).coalesce(1).write.mode(
            "append"
        ).parquet(self.folder)

    def catch_up(self):
        stream_df = read_file_stream(
            self.warehouse.spark, self.folder, self.job.reads, files_per_batch=1
        )
        return read_first_output(self.job, self.job.catch_up(self.warehouse, stream_df))


def read_first_output(job, warehouse):
    return next(iter(job.outputs)).read(warehouse)


def apply_batches(warehouse, job, *batches):
    for batch_id, records in enumerate(batches):
        job.apply_batch(
            warehouse, table(warehouse.spark, job.reads, records), "test", batch_id
        )
    return read_first_output(job, warehouse)


def test_rollup_counts_late_rows_and_replayed_batches_once(warehouse, tmp_path):
    harness = FileStreamHarness(warehouse, tmp_path, jobs.build_revenue_rollup_job())
    assert harness.catch_up().isEmpty()
    harness.land(raw_trip(), raw_trip("2023-03-01 10:00:00", tip_amount=None))
    harness.catch_up()

    # Delete the checkpoint's commit files so Spark treats the batch as incomplete and replays it.
    commits_dir = Path(
        urlparse(warehouse.path("_checkpoints/mv_daily_revenue/commits")).path
    )
    for commit_file in list(commits_dir.iterdir()):
        commit_file.unlink()
    harness.land(raw_trip(), raw_trip(total_amount=0.0))
    assert rows(harness.catch_up()) == [
        (date(2023, 1, 15), 2, 40.0, 10.0, 50.0),
        (date(2023, 3, 1), 1, 20.0, None, 25.0),
    ]


def test_mid_batch_crash_does_not_lose_or_duplicate_trips(spark, warehouse, tmp_path):
    harness = FileStreamHarness(
        warehouse,
        tmp_path,
        jobs.build_feed_job(
            jobs.LIVE_FACT, jobs.DEAD_LETTERS, zones=builders.zones(spark)
        ),
    )
    harness.land(
        make_message(1), make_message(1), make_message(2, "{ corrupt on purpose")
    )
    harness.land(
        make_message(1),
        make_message(3, make_payload(pickup_datetime="2022-12-31 23:00:00")),
        make_message(1, partition=1),
    )
    with crash_on_publish(after=1):
        harness.catch_up()
    fact_df = harness.catch_up().select(
        "msg_partition", "msg_offset", "pickup_month", "pickup_borough"
    )
    assert rows(fact_df) == [
        (0, 1, 202301, "Harbour"),
        (0, 3, 202212, "Harbour"),
        (1, 1, 202301, "Harbour"),
    ]
    assert rows(jobs.DEAD_LETTERS.read(warehouse).select("msg_offset", "reason")) == [
        (2, "unreadable")
    ]


def test_concurrent_streams_write_to_same_warehouse(spark, warehouse, tmp_path):
    trip_harness = FileStreamHarness(
        warehouse, tmp_path / "trips", jobs.build_revenue_rollup_job()
    )
    event_harness = FileStreamHarness(
        warehouse, tmp_path / "events", jobs.build_run_progress_job()
    )
    trip_harness.land(raw_trip())
    event_harness.land(make_lineage_event("a", "START", "10:00:00"))
    queries = [
        harness.job.start(
            warehouse,
            read_file_stream(spark, harness.folder, harness.job.reads),
            every="200 milliseconds",
        )
        for harness in (trip_harness, event_harness)
    ]
    try:
        queries[0].processAllAvailable()
        trip_harness.land(raw_trip())
        event_harness.land(make_lineage_event("a", "COMPLETE", "10:01:00"))
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert rows(trip_harness.catch_up().select("trip_count")) == [(2,)]
    assert rows(
        runs.derive_run_states(event_harness.catch_up()).select(
            "run_state", "duration_seconds"
        )
    ) == [("COMPLETE", 60.0)]


def test_multi_table_batch_cleans_up_temp_tables(spark, warehouse):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    dead_letters_df = apply_batches(
        warehouse,
        jobs.build_feed_job(jobs.DEAD_LETTERS, jobs.FEED_HEALTH),
        [make_message(1, None)],
    )
    assert (
        dead_letters_df.count() == 1 and set(checkpoint_dir.iterdir()) == paths_before
    )


def test_table_rejects_writes_from_second_job(warehouse):
    apply_batches(warehouse, jobs.build_feed_job(jobs.FEED_HEALTH), [make_message(1)])
    with pytest.raises(ValueError, match="feed_health is fed by another job"):
        apply_batches(
            warehouse,
            jobs.build_feed_job(jobs.DEAD_LETTERS, jobs.FEED_HEALTH),
            [make_message(1)],
        )
    assert not warehouse.has(jobs.DEAD_LETTERS.table)


def test_json_injection_payloads_are_dead_lettered(warehouse):
    # Synthetic payloads that try to break out of the JSON wrapper used for parsing.
    suffixes = [",null]} junk", ',{"_seal":0}]} junk', "]}", ',{}],"values":[{}', ""]
    batch = [
        make_message(offset, make_payload(vendor_id="mistyped") + suffix)
        for offset, suffix in enumerate(suffixes)
    ]
    batch += [
        make_message(offset, make_payload() + suffix)
        for offset, suffix in enumerate(suffixes, 10)
    ]
    dead_letters_df = apply_batches(
        warehouse, jobs.build_feed_job(jobs.DEAD_LETTERS), batch
    )
    assert rows(dead_letters_df.select("msg_offset", "reason")) == rows(
        (offset, "unreadable") for offset in (0, 1, 2, 3, 10, 11, 12, 13)
    )


def test_batch_is_evaluated_once_and_prunes_offset_table_partitions(spark, warehouse):
    job = jobs.build_feed_job(jobs.FEED_HEALTH, jobs.DEAD_LETTERS)
    read_count = spark.sparkContext.accumulator(0)
    apply_batches(
        warehouse, job, [make_message(1), make_message(2, time="2023-01-16 10:00:00")]
    )
    for file_uri in warehouse.read(
        Table(f"{job.name}_offsets"), ["2023-01-16"]
    ).inputFiles():
        Path(urlparse(file_uri).path).write_text("corrupted on purpose")

    count_reads_udf = F.udf(
        lambda offset: read_count.add(1) or offset, "bigint"
    ).asNondeterministic()
    batch_df = table(spark, job.reads, [make_message(1), make_message(3)]).withColumn(
        "msg_offset", count_reads_udf("msg_offset")
    )
    job.apply_batch(warehouse, batch_df, "test", 1)
    assert read_count.value == 2 and rows(
        jobs.FEED_HEALTH.read(warehouse).select("messages")
    ) == [(1,), (2,)]


def test_deduplicates_redelivered_messages_at_any_offset_and_age(warehouse):
    offsets = [-1, 0, 63, 64, 2**62]
    first_batch = [make_message(offset, None) for offset in offsets]
    later_batch = [make_message(65, None, "2024-01-01 00:00:00")]
    dead_letters_df = apply_batches(
        warehouse,
        jobs.build_feed_job(jobs.DEAD_LETTERS),
        first_batch,
        later_batch,
        [],
        [*first_batch, make_message(62, None)],
    )
    assert sorted(row.msg_offset for row in dead_letters_df.collect()) == sorted(
        [*offsets, 62, 65]
    )


def test_older_message_does_not_overwrite_latest_tip(warehouse):
    latest_message = make_message(
        9, make_payload(tip_amount=None, total_amount=30.0), "11:00:00"
    )
    invalid_message = make_message(10, make_payload(total_amount=-1), "12:00:00")
    trips_df = apply_batches(
        warehouse,
        jobs.build_feed_job(jobs.CURRENT_TRIPS),
        [latest_message],
        [make_message(1), invalid_message],
    )
    assert rows(trips_df.select("event_id", "tip_amount", "total_amount")) == [
        ("ev-1", None, 30.0)
    ]


def test_file_trip_supersedes_streamed_trip_in_any_order_and_after_crash(
    spark, warehouse
):
    zones_df = builders.zones(spark)
    job = merged_fact.build_merged_fact_job(zones_df, arrived=None)

    def make_trip_message(offset, event_id, vendor_id, time="11:00:00"):
        return make_message(
            offset, make_payload(event_id=event_id, vendor_id=vendor_id), time
        )

    def read_merged_rows():
        return rows(
            warehouse.read(merged_fact.MERGED_FACT).select(
                "origin", "event_id", "vendor_id"
            )
        )

    apply_batches(
        warehouse,
        job,
        [make_trip_message(1, "filed", None), make_trip_message(2, "corrected", None)],
    )
    raw_df = builders.raw_trips(spark, raw_trip(vendorid=None))
    with crash_on_publish():
        merged_fact.ingest_new_files(warehouse, raw_df, zones_df)
    assert read_merged_rows() == [("feed", "corrected", None), ("feed", "filed", None)]
    merged_fact.ingest_new_files(warehouse, raw_df, zones_df)
    assert read_merged_rows() == [("file", None, None)]

    later_batch = [
        make_trip_message(3, "filed", 2, "10:59:00"),
        make_trip_message(4, "corrected", 2),
        make_trip_message(5, "after_its_file", None),
    ]
    job.apply_batch(warehouse, table(spark, job.reads, later_batch), "test", 1)
    assert read_merged_rows() == [("feed", "corrected", 2), ("file", None, None)]


def test_malformed_lineage_events_are_quarantined(warehouse, tmp_path):
    # Synthetic events: all but the first are deliberately malformed.
    valid_line = '{"eventTime": "2023-01-15T10:00:00.5", "run": {"runId": "1"}, "job": {"namespace": "a", "name": "b"}}'
    malformed_lines = [
        valid_line[:-1],
        valid_line.replace("2023", "year"),
        '{"eventTime": "2023-01-15 10:00:00"}',
        "[]",
    ]
    (tmp_path / "events.json").write_text("\n".join([valid_line, *malformed_lines]))
    reported.ingest_events(warehouse, str(tmp_path))
    assert rows(warehouse.read(reported.MALFORMED_EVENTS)) == rows(
        (line,) for line in malformed_lines
    )
    events_df = warehouse.read(reported.REPORTED_RUN_EVENTS)
    assert events_df.schema == table(warehouse.spark, RUN_EVENTS, []).schema
    assert rows(events_df.select("job_name", "event_time")) == [
        ("b", parse_timestamp("10:00:00.5"))
    ]


def test_feed_health_counts_each_error_type(warehouse):
    bad_messages = [
        make_message(0, ""),
        make_message(1, "{}"),
        make_message(2, make_payload(trip_distance=99)),
    ]
    on_time_message = make_message(3, time="11:30:00")
    late_message = make_message(4, time="11:30:01")
    health_df = apply_batches(
        warehouse,
        jobs.build_feed_job(jobs.FEED_HEALTH),
        [*bad_messages, on_time_message],
        [late_message, on_time_message],
    )
    assert rows(messages.with_feed_alert(health_df)) == [
        (date(2023, 1, 15), 5, 1, 1, 1, 1, True)
    ]


@pytest.mark.parametrize("step", [1, -1])
def test_run_states_are_independent_of_arrival_order(warehouse, step):
    batches = [
        [
            make_lineage_event("a", "START", "10:00:00"),
            make_lineage_event("b", "RUNNING", "10:00:00"),
        ],
        [
            make_lineage_event("a", "FAIL", "10:00:01.5"),
            make_lineage_event("a", "COMPLETE", "10:00:01.5"),
            make_lineage_event("a", None, "11:00:00"),
        ],
    ]
    states_df = runs.derive_run_states(
        apply_batches(warehouse, jobs.build_run_progress_job(), *batches[::step])
    )
    actual_df = states_df.select("run_id", "run_state", "duration_seconds")
    assert rows(actual_df) == [("a", "FAIL", 1.5), ("b", "RUNNING", None)]


def test_merging_lineage_events_is_idempotent(spark, warehouse):
    batches = [
        [make_lineage_event("1", "COMPLETE", "10:00:00", ["a"], ["b"])],
        [make_lineage_event("2", "COMPLETE", "11:00:00", [], ["b"])],
    ]
    snapshots = []
    for batch in batches + batches:
        links.merge_events(warehouse, table(spark, RUN_EVENTS, batch))
        snapshots.append(
            [rows(warehouse.read(stored_table)) for stored_table in warehouse.tables()]
        )
    assert snapshots[1] == snapshots[2] == snapshots[3]
    edges_df = warehouse.read(links.LINEAGE_EDGES).select(
        "src_dataset", "dst_dataset", "runs", "is_current"
    )
    assert rows(edges_df) == [("a", "b", 1, False)]

    links.merge_events(
        warehouse,
        table(
            spark,
            RUN_EVENTS,
            [make_lineage_event("2", "COMPLETE", "12:00:00", ["a"], ["b"])],
        ),
    )
    assert rows(
        warehouse.read(links.LINEAGE_EDGES).select("runs", "first_seen", "is_current")
    ) == [(2, parse_timestamp("10:00:00"), True)]


def test_replay_splits_file_into_micro_batches_without_losing_rows(spark, tmp_path):
    spark.range(10, numPartitions=1).write.parquet(f"{tmp_path}/stored")
    batch_sizes = []
    writer = replay_as_stream(
        spark, f"{tmp_path}/stored", {"id": "bigint"}
    ).writeStream.trigger(availableNow=True)
    writer.foreachBatch(lambda batch_df, _: batch_sizes.append(batch_df.count())).start(
        checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    assert sorted(batch_sizes) == [2, 4, 4]


def test_kafka_records_map_to_trip_message_schema(spark):
    kafka_df = spark.range(7, 8).select(
        F.col("id").alias("offset"),
        F.lit(3).alias("partition"),
        F.lit("2023-03-12 02:30:00Z").cast("timestamp").alias("timestamp"),
        F.lit(b"132").alias("key"),
        F.lit(b"{}").alias("value"),
    )
    assert dict(to_trip_messages(kafka_df).dtypes) == TRIP_MESSAGES
    assert rows(to_trip_messages(kafka_df)) == [
        (7, 3, parse_timestamp("2023-03-12 02:30:00"), "132", "{}")
    ]
