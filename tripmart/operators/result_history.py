"""Run summaries, test statuses and failure streaks derived from the append-only test result log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.times import interval_since_year_one
from tripmart.operators.ordered import with_running_aggregates, time_bucket

TEST_KEY = ("model_name", "test_name")

# Column-level tests are named <kind>_<column>, for example not_null_zone_id.
COLUMN_TEST_KINDS = ("not_null", "unique", "accepted_values", "in_range")


def summarize_results(test_results: DataFrame) -> DataFrame:
    """Count pass, warn and fail results per run and model, ignoring duplicate rows."""
    status = F.col("status")
    return (
        test_results.distinct()
        .groupBy("run_at", "model_name")
        .agg(
            F.count("*").alias("results"),
            F.count_if(status == "pass").alias("passed"),
            F.count_if(status == "warn").alias("warned"),
            F.count_if(status == "fail").alias("failed"),
            F.sum("failures").alias("failures"),
        )
        .withColumn("success", F.col("failed") == 0)
    )


def get_latest_status(test_results: DataFrame) -> DataFrame:
    """Return each test's latest result and last pass time. Among retries, keep the one with the most failures."""
    sort_key = F.struct(
        -interval_since_year_one("run_at"), F.bitwise_not("failures"), "status"
    )
    return (
        test_results.groupBy(*TEST_KEY)
        .agg(
            F.min_by(F.struct("run_at", "status", "failures"), sort_key).alias(
                "latest"
            ),
            F.max(F.when(F.col("status") == "pass", F.col("run_at"))).alias(
                "last_pass_at"
            ),
        )
        .select(*TEST_KEY, "latest.*", "last_pass_at")
    )


def failed_runs(test_results: DataFrame) -> DataFrame:
    """Return one row per test and run with a 'fail' result, with the maximum ``failures`` among those results."""
    failed = test_results.filter(F.col("status") == "fail")
    return failed.groupBy("run_at", *TEST_KEY).agg(F.max("failures").alias("failures"))


def get_failing_tests(test_results: DataFrame) -> DataFrame:
    """Return the tests that failed in their latest run."""
    last_failed_at = F.max(F.when(F.col("status") == "fail", F.col("run_at")))
    tests = test_results.groupBy(*TEST_KEY).agg(
        (last_failed_at == F.max("run_at")).alias("failing")
    )
    return tests.filter("failing").drop("failing")


def get_failing_models(test_results: DataFrame) -> DataFrame:
    """Return the models with tests that failed in their latest run, with a ``failing_tests`` count."""
    return (
        get_failing_tests(test_results)
        .groupBy("model_name")
        .agg(F.count("*").alias("failing_tests"))
    )


def with_tested_column(tests: DataFrame) -> DataFrame:
    """Add ``column_name``, parsed from the test name suffix, or null if the test is not column-level."""
    column_name = F.regexp_extract(
        "test_name", rf"(?s)\A(?:{'|'.join(COLUMN_TEST_KINDS)})_(.+)", 1
    )
    return tests.withColumn("column_name", F.nullif(column_name, F.lit("")))


def failure_streaks(test_results: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive failed runs of a test, with its recovery time.

    Failed runs are grouped into streaks by the time of the next non-failing run.
    """
    max_failures = F.max(F.when(F.col("status") == "fail", F.col("failures")))
    runs = test_results.groupBy(*TEST_KEY, "run_at").agg(max_failures.alias("failures"))
    is_failing = F.col("failures").isNotNull()
    recovery = {"recovered_at": F.when(~is_failing, F.col("run_at"))}
    streaks = (
        with_running_aggregates(
            runs, TEST_KEY, [F.desc("run_at")], -time_bucket("run_at"), F.min, recovery
        )
        .filter(is_failing)
        .groupBy(*TEST_KEY, "recovered_at")
        .agg(
            F.min("run_at").alias("started_at"),
            F.max("run_at").alias("last_failed_at"),
            F.count("*").alias("failed_runs"),
            F.max("failures").alias("max_failures"),
        )
    )
    return streaks.select(
        *TEST_KEY,
        "started_at",
        "last_failed_at",
        "failed_runs",
        "max_failures",
        "recovered_at",
    )
