"""Run validation suites and store their results by run id. Suite failures are recorded rather than raised."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.times import timestamp_literal, utc_now
from tripmart.functions.trips import DISTANCE_RANGE_MILES, DURATION_RANGE_MINUTES
from tripmart.operators.relational import collect_distinct_values, union_all
from tripmart.operators.rules import (
    RESULT_COLUMNS,
    check_between,
    count_rule_failures,
    with_rule_status,
    run_rules,
)
from tripmart.operators.zones import check_zone_update
from tripmart.schemas import SUITE_RULES, select_schema
from tripmart.sources.inputs import create_dataframe
from tripmart.sources.scratch import materialize
from tripmart.sources.warehouse import Table, Warehouse

RANGE_SUITES = Table("range_suites", partition_by="run_id")
RANGE_RESULTS = Table("range_results", partition_by="run_id")
RULE_RESULTS = Table("rule_results", partition_by="run_id")
ZONE_RESULTS = Table("zone_results", partition_by="run_id")

TRIP_RANGE_SUITE_NAME = "physics"
TRIP_RANGE_SUITE = (
    ("trip_distance", *DISTANCE_RANGE_MILES),
    ("trip_duration_min", *DURATION_RANGE_MINUTES),
)

_SUITE_SCHEMA = {
    "table_name": "string",
    "column_name": "string",
    "min_value": "double",
    "max_value": "double",
}
_CHECK_SCHEMA = {
    "run_id": "string",
    "run_at": "timestamp_ntz",
    "suite_name": "string",
    "trips": "bigint",
    "status": "string",
}
_STATUS_COUNTS = {
    "passed": "pass",
    "warned": "warn",
    "failed": "fail",
    "invalid": "invalid",
}


def store_validation_results(
    warehouse: Warehouse, table: Table, results: DataFrame, run_id: str | None = None
) -> DataFrame:
    """Write the results to the run's partition and return them. Reusing a run id overwrites only that partition."""
    run_id = run_id or str(uuid.uuid4())
    txn = warehouse.draft()
    run_columns = {"run_at": timestamp_literal(utc_now()), "run_id": F.lit(run_id)}
    txn.replace_partitions(table, results.withColumns(run_columns), [run_id])
    return txn.publish().read(table, [run_id]).drop(*run_columns)


def validate_loads(
    warehouse: Warehouse, fact: DataFrame, load_dates: DataFrame, rules: DataFrame
) -> None:
    """Run the configured suites and the range suite on the fact rows of each ``load_date`` in a single scan.

    Each load is stored as a run timestamped at the start of its load date, overwriting any earlier run for that load.
    """
    rule_statuses = with_rule_status(
        count_rule_failures(fact, _with_range_rules(rules), load_dates), ["load_date"]
    )
    run_columns = {
        "run_at": F.col("load_date").cast("timestamp_ntz"),
        "run_id": F.concat(F.lit("load-"), "load_date"),
    }
    results = materialize(
        rule_statuses.withColumns(run_columns).select(
            *RESULT_COLUMNS, "row_count", *run_columns
        )
    )
    txn = warehouse.draft()
    txn.replace_partitions(
        RULE_RESULTS, results, collect_distinct_values(results, "run_id")
    )
    txn.publish()


def validation_history(warehouse: Warehouse) -> DataFrame:
    """Return every stored suite run with its check counts by status, cumulative failed runs and last success time."""
    status = F.when(F.col("success"), "pass").otherwise("fail")
    null_row_count = F.lit(None).cast("bigint")
    projections = {
        RANGE_RESULTS: (F.lit(TRIP_RANGE_SUITE_NAME), F.col("element_count"), status),
        ZONE_RESULTS: (F.lit("zone_edition"), null_row_count, status),
        RULE_RESULTS: ("suite_name", "row_count", "status"),
    }
    check_dfs = [create_dataframe(warehouse.spark, [], _CHECK_SCHEMA)]
    for table in filter(warehouse.has, projections):
        check_dfs.append(
            warehouse.read(table)
            .select("run_id", "run_at", *projections[table])
            .toDF(*_CHECK_SCHEMA)
        )
    status_counts = (
        F.count_if(F.col("status") == value).alias(name)
        for name, value in _STATUS_COUNTS.items()
    )
    runs = (
        union_all(*check_dfs)
        .groupBy("suite_name", "run_id", "run_at", "trips")
        .agg(*status_counts)
    )

    suite_window = Window.partitionBy("suite_name").orderBy("run_at", "run_id")
    success = F.col("success")
    history_columns = {
        "failed_runs": F.count_if(~success).over(suite_window),
        "last_success_at": F.max(F.when(success, F.col("run_at"))).over(suite_window),
        "is_latest": F.lead("run_at").over(suite_window).isNull(),
    }
    return runs.withColumn(
        "success", F.col("failed") + F.col("invalid") == 0
    ).withColumns(history_columns)


def latest_validations(warehouse: Warehouse) -> DataFrame:
    """Return the latest run of each suite in :func:`validation_history`."""
    return validation_history(warehouse).filter("is_latest").drop("is_latest")


def run_range_checkpoint(
    warehouse: Warehouse,
    table: Table,
    run_id: str | None = None,
    suite: Sequence[tuple[str, float, float]] = TRIP_RANGE_SUITE,
) -> DataFrame:
    """Run a suite of range checks on a stored table, and save the suite definition along with the results."""
    run_id = run_id or str(uuid.uuid4())
    suite_df = create_dataframe(
        warehouse.spark, [(table.name, *rule) for rule in suite], _SUITE_SCHEMA
    )
    store_validation_results(warehouse, RANGE_SUITES, suite_df, run_id)
    return store_validation_results(
        warehouse, RANGE_RESULTS, check_between(warehouse.read(table), suite), run_id
    )


def run_rule_checkpoint(
    warehouse: Warehouse, fact: DataFrame, rules: DataFrame, run_id: str | None = None
) -> DataFrame:
    """Evaluate the configured suites on the fact table and store the results."""
    return store_validation_results(
        warehouse, RULE_RESULTS, run_rules(fact, rules, "row_count"), run_id
    ).drop("row_count")


def run_zone_lookup_checkpoint(
    warehouse: Warehouse,
    zone_updates: DataFrame,
    trips: DataFrame,
    run_id: str | None = None,
) -> DataFrame:
    """Validate an updated zone lookup before it is used to label trips."""
    return store_validation_results(
        warehouse, ZONE_RESULTS, check_zone_update(zone_updates, trips), run_id
    )


def _with_range_rules(rules: DataFrame) -> DataFrame:
    """Append the range suite to ``rules``, assigning each new rule an unused id."""
    spark = rules.sparkSession
    unused_ids = (
        spark.range(rules.count() + len(TRIP_RANGE_SUITE))
        .subtract(rules.select("rule_id"))
        .orderBy("id")
    )
    range_rules = [
        (row.id, TRIP_RANGE_SUITE_NAME, "between", *rule)
        for row, rule in zip(unused_ids.take(len(TRIP_RANGE_SUITE)), TRIP_RANGE_SUITE)
    ]
    schema = select_schema(
        SUITE_RULES,
        "rule_id",
        "suite_name",
        "rule_kind",
        "target_column",
        "min_value",
        "max_value",
    )
    return rules.unionByName(
        create_dataframe(spark, range_rules, schema), allowMissingColumns=True
    )
