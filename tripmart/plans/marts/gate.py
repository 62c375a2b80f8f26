"""Write-audit-publish: publish a rebuilt fact table and daily mart only if they pass their tests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import trips as trip
from tripmart.operators import models
from tripmart.operators.suites import run_suite
from tripmart.operators.zones import require_unique_ids
from tripmart.plans.lake.deliveries import get_source_files
from tripmart.plans.marts.build import (
    DAILY_REVENUE,
    FACT,
    TRIP_MODELS,
    replace_daily_mart,
    replace_fact,
)
from tripmart.plans.quality.model_tests import MODEL_TESTS
from tripmart.sources.inputs import create_dataframe
from tripmart.sources.warehouse import Table, Warehouse

PUBLISH_ATTEMPTS = Table("publish_attempts")
BLOCKING_TRIPS = Table("blocking_trips")

_ATTEMPT_SCHEMA = {
    "attempt": "int",
    "trip_count": "bigint",
    "blocking_rows": "bigint",
    "warning_rows": "bigint",
    "published": "boolean",
    "served_trips": "bigint",
    "failed_tests": "array<string>",
}


def write_audit_publish(
    warehouse: Warehouse,
    raw_trips: DataFrame,
    zones: DataFrame,
    files: DataFrame | None = None,
) -> bool:
    """Stage a build in an uncommitted transaction, test it, and return whether it was published.

    A failing error-severity test on the trips or daily mart blocks publishing, and trips over the passenger limit are
    quarantined for inspection; implausible trips only warn. Both tables are published atomically, and every attempt is
    logged. ``files`` lists the source files the build covers, by default those referenced in ``raw_trips``.
    """
    fact = models.trip_fact(
        models.enrich_trips(models.stage_trips(raw_trips), require_unique_ids(zones))
    )
    build_txn = warehouse.draft()
    staged_fact = replace_fact(
        build_txn, fact, get_source_files(raw_trips) if files is None else files
    )
    datasets = {
        **dict.fromkeys(TRIP_MODELS, staged_fact),
        DAILY_REVENUE.name: replace_daily_mart(
            build_txn, models.daily_revenue(staged_fact)
        ),
    }
    results = run_suite(
        datasets, [test for test in MODEL_TESTS if test.model in datasets]
    ).collect()
    failures = {result.test_name: result.failures for result in results}
    failed_tests = sorted(
        {result.test_name for result in results if result.status == "fail"}
    )

    publish_txn = warehouse.draft() if failed_tests else build_txn
    attempt = publish_txn.notes["publish_attempts"] = (
        warehouse.note("publish_attempts", 0) + 1
    )
    served_count = trip_count = staged_fact.count()
    if failed_tests:
        publish_txn.append(
            BLOCKING_TRIPS,
            staged_fact.filter(trip.too_many_passengers()).withColumn(
                "attempt", F.lit(attempt)
            ),
        )
        served_count = warehouse.read(FACT).count() if warehouse.has(FACT) else 0
    record = (
        attempt,
        trip_count,
        failures["passenger_limit"],
        failures["trip_plausible"],
        not failed_tests,
        served_count,
        failed_tests,
    )
    publish_txn.append(
        PUBLISH_ATTEMPTS, create_dataframe(warehouse.spark, [record], _ATTEMPT_SCHEMA)
    )
    publish_txn.publish()
    build_txn.discard()
    return not failed_tests
