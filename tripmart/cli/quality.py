"""Commands for data quality tests, quality gates and profiling."""

from datetime import datetime

from tripmart.cli.common import (
    LAKE_ARG,
    RUN_AT_ARG,
    argument,
    command,
    deliveries,
    read_lake,
    read_table,
    show,
    read_stored_zones,
)
from tripmart.operators.suites import passes_quality_gate
from tripmart.plans.lake.deliveries import Deliveries
from tripmart.plans.lake.ingest import ZONE_LOOKUP
from tripmart.plans.learning import training
from tripmart.plans.marts.build import FACT, define_models
from tripmart.plans.quality import checkpoints, model_tests
from tripmart.plans.quality.quarantine import (
    FILE_GRADES,
    REJECTED_TRIPS,
    validate_and_load_files,
    quarantine_rows,
)
from tripmart.plans.quality.sketches import update_distinct_profile
from tripmart.schemas import SUITE_RULES
from tripmart.sources.inputs import read_with_schema
from tripmart.sources.warehouse import Table, Warehouse


@command(RUN_AT_ARG, LAKE_ARG)
def check(warehouse: Warehouse, run_at: datetime | None, lake: str) -> bool:
    """Run the model tests on the stored tables and log the results. Warnings do not fail the command."""
    warehouse = warehouse
    models = define_models(
        read_lake(warehouse, lake), warehouse.read(ZONE_LOOKUP), warehouse
    )
    results_df = model_tests.run_and_log_tests(warehouse, models, run_at)
    show(results_df.orderBy("model_name", "test_name"))
    return passes_quality_gate(results_df)


@command(
    argument("--table", default=FACT.name),
    argument(
        "--rules",
        help="a Parquet table or .jsonl file of rules (default: the distance and duration ranges)",
    ),
    argument("--run-id", help="the id to keep the results under (default: a new one)"),
)
def validate(
    warehouse: Warehouse, table: str, rules: str | None, run_id: str | None
) -> None:
    """Validate a table against the range suite or configured rules. Failures are reported but do not fail the command."""
    if rules:
        rules_df = read_with_schema(
            warehouse.spark,
            rules,
            SUITE_RULES,
            "json" if rules.endswith(".jsonl") else "parquet",
        )
        results_df = checkpoints.run_rule_checkpoint(
            warehouse, read_table(warehouse, table), rules_df, run_id
        )
    else:
        results_df = checkpoints.run_range_checkpoint(warehouse, Table(table), run_id)
    show(results_df)
    print(f"success: {results_df.filter('NOT suite_success').isEmpty()}")


@command(deliveries)
def admit(warehouse: Warehouse, source: Deliveries) -> bool:
    """Validate each source file, quarantine those that fail and load the rest. Fails if any file is quarantined."""
    grades_df = validate_and_load_files(
        warehouse, source.read(warehouse.spark), read_stored_zones(warehouse)
    ).read(FILE_GRADES)
    show(grades_df.filter("status <> 'pass'").orderBy("status", "source_file"))
    return passes_quality_gate(grades_df)


@command(deliveries)
def quarantine(warehouse: Warehouse, source: Deliveries) -> None:
    """Store rows rejected by staging separately from valid rows, and count them by rejection reason."""
    show(
        quarantine_rows(warehouse, source.read(warehouse.spark))
        .read(REJECTED_TRIPS)
        .groupBy("reason")
        .count()
    )


@command(deliveries)
def profile(warehouse: Warehouse, source: Deliveries) -> None:
    """Profile new loads, and show approximate distinct counts per load and cumulatively."""
    estimates_df = update_distinct_profile(warehouse, source.read(warehouse.spark))
    show(estimates_df.orderBy("load_date", "column_name", ascending=[False, True]))


@command(deliveries)
def learn(warehouse: Warehouse, source: Deliveries) -> None:
    """Fit the fare model, the per-zone bounds and the multivariate anomaly model."""
    trips_df = training.prepare_training_data(source.read(warehouse.spark))
    training.train_zone_bounds(warehouse, trips_df)
    training.train_anomaly_model(warehouse, trips_df)
    show(training.check_fares(warehouse, trips_df).orderBy("pickup_month"))


@command(deliveries)
def screen(warehouse: Warehouse, source: Deliveries) -> None:
    """Score new trips against the fitted zone bounds and anomaly model, and store the anomalous trips."""
    trips_df = training.prepare_training_data(source.read(warehouse.spark))
    show(
        training.check_zone_bounds(warehouse, trips_df)
        .filter("violations > 0")
        .orderBy("violations", ascending=False)
    )
    print(
        f"{training.ANOMALOUS_TRIPS.name}: {training.write_anomalous_trips(warehouse, trips_df).count()} rows"
    )
