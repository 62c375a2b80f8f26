"""Parse the JSON Lines lineage events that tools emit into the three tables used by the lineage queries.

A *run* event describes a job run, and its outputs may include a column lineage facet.
A *dataset* event contains the results of the tests run on one dataset at the event time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.parsing import parse_json_object
from tripmart.operators.relational import evaluate_once
from tripmart.schemas import COLUMN_EDGES, RUN_EVENTS, TEST_LOG
from tripmart.sources.scratch import materialized
from tripmart.sources.warehouse import Table, Warehouse

REPORTED_RUN_EVENTS = Table("reported_run_events")
REPORTED_COLUMN_EDGES = Table("reported_column_edges")
REPORTED_TEST_LOG = Table("reported_test_log")
MALFORMED_EVENTS = Table("unreadable_events")

_COLUMN_LINEAGE_DDL = "columnLineage: array<struct<inputDataset: string, inputColumn: string, outputColumn: string>>"
_TESTS_DDL = "tests: array<struct<name: string, status: string, failures: bigint>>"
EVENT_SCHEMA = {
    "eventType": "string",
    "eventTime": "string",
    "receivedAt": "string",
    "producer": "string",
    "run": "struct<runId: string, parentRunId: string, errorMessage: string>",
    "job": "struct<namespace: string, name: string>",
    "inputs": "array<struct<name: string>>",
    "outputs": f"array<struct<name: string, rowCount: bigint, facets: struct<{_COLUMN_LINEAGE_DDL}>>>",
    "dataset": f"struct<name: string, facets: struct<{_TESTS_DDL}>>",
}


def ingest_events(warehouse: Warehouse, events_dir: str) -> Warehouse:
    """Overwrite the run event, column edge and test log tables from ``events_dir``, parsing each line once.

    A line is quarantined if it is not a JSON object, has no valid event time, or identifies neither a job run nor a dataset.
    """
    event = evaluate_once(parse_json_object(F.col("value"), EVENT_SCHEMA)).alias(
        "event"
    )
    events = (
        warehouse.spark.read.text(events_dir)
        .select("value", event)
        .select("value", "event.*")
    )
    typed_events = events.withColumns(
        {
            name: F.col(name).try_cast("timestamp_ntz")
            for name in ("eventTime", "receivedAt")
        }
    )
    is_run = (
        F.isnotnull("run.runId")
        & F.isnotnull("job.namespace")
        & F.isnotnull("job.name")
    )
    kind = F.when(
        F.isnotnull("eventTime"),
        F.when(is_run, "run").when(F.isnotnull("dataset.name"), "dataset"),
    )
    classified_events = typed_events.withColumn("kind", kind).withColumn(
        "value", F.when(F.isnull("kind"), F.col("value"))
    )

    txn = warehouse.draft()
    with materialized(classified_events) as parsed:
        txn.replace(
            REPORTED_RUN_EVENTS, _extract_run_events(parsed.filter("kind = 'run'"))
        )
        txn.replace(
            REPORTED_COLUMN_EDGES, _extract_column_edges(parsed.filter("kind = 'run'"))
        )
        txn.replace(
            REPORTED_TEST_LOG, _extract_test_results(parsed.filter("kind = 'dataset'"))
        )
        txn.replace(
            MALFORMED_EVENTS,
            parsed.filter("kind IS NULL").select(F.col("value").alias("line")),
        )
    return txn.publish()


def _extract_run_events(run_events: DataFrame) -> DataFrame:
    def to_output_struct(output):
        return F.when(output.isNotNull(), F.struct(output["name"], output["rowCount"]))

    columns = {
        "run_id": F.col("run.runId"),
        "parent_run_id": F.col("run.parentRunId"),
        "job_namespace": F.col("job.namespace"),
        "job_name": F.col("job.name"),
        "event_type": F.col("eventType"),
        "event_time": F.col("eventTime"),
        "received_at": F.coalesce("receivedAt", "eventTime"),
        "inputs": F.col("inputs.name"),
        "outputs": F.transform("outputs", to_output_struct).cast(RUN_EVENTS["outputs"]),
        "error_message": F.col("run.errorMessage"),
    }
    return run_events.withColumns(columns).select(*RUN_EVENTS)


def _extract_column_edges(run_events: DataFrame) -> DataFrame:
    outputs = run_events.select("job", F.inline("outputs"))
    edges = outputs.select("job", "name", F.inline("facets.columnLineage"))
    return (
        edges.select("job.*", "inputDataset", "inputColumn", "name", "outputColumn")
        .toDF(*COLUMN_EDGES)
        .distinct()
    )


def _extract_test_results(dataset_events: DataFrame) -> DataFrame:
    results = dataset_events.select(
        "eventTime",
        F.col("dataset.name").alias("model_name"),
        F.inline("dataset.facets.tests"),
    )
    return results.toDF(*TEST_LOG)
