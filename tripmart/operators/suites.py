"""Run data test suites against named models and assign a status to each result."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.checks import check_unique
from tripmart.operators.relational import explode_records, union_all

Models = Mapping[str, DataFrame]


@dataclass(frozen=True)
class RowTest:
    """A row-level test. All row-level tests on the same DataFrame share one scan."""

    model: str
    name: str
    fails: Callable[[], Column]
    severity: str = "error"


@dataclass(frozen=True)
class QueryTest:
    """A test defined by a query over the models that returns the failing rows."""

    model: str
    name: str
    offenders: Callable[[Models], DataFrame]
    severity: str = "error"


def not_null(model: str, *columns: str) -> list[RowTest]:
    """Build a not-null test for each column."""
    return [
        RowTest(model, f"not_null_{name}", lambda name=name: F.isnull(name))
        for name in columns
    ]


def unique(model: str, column: str) -> QueryTest:
    """Build a uniqueness test for the column."""
    return QueryTest(
        model, f"unique_{column}", lambda models: check_unique(models[model], column)
    )


def result_status(passed: Column, severity: Column) -> Column:
    """Return 'pass' if the test passed; otherwise 'warn' for severity 'warn' and 'fail' for any other severity."""
    return F.when(passed, "pass").when(severity == "warn", "warn").otherwise("fail")


def run_suite(models: Models, tests: Sequence[RowTest | QueryTest]) -> DataFrame:
    """Return one row per test with ``model_name``, ``test_name``, ``status`` and the number of ``failures``."""
    scans: list[tuple[DataFrame, list]] = []
    row_tests_by_df = defaultdict(list)
    for test in tests:
        if isinstance(test, RowTest):
            row_tests_by_df[models[test.model]].append((test, F.count_if(test.fails())))
        else:
            scans.append((test.offenders(models), [(test, F.count("*"))]))
    scans += row_tests_by_df.items()

    results_df = union_all(*(_count_failures(df, counters) for df, counters in scans))
    status = result_status(F.col("failures") == 0, F.col("severity"))
    return results_df.select(
        "model_name", "test_name", status.alias("status"), "failures"
    )


def passes_quality_gate(results_df: DataFrame) -> bool:
    """Return True if no test has status 'fail'. Warnings do not block a build."""
    return results_df.filter(F.col("status") == "fail").isEmpty()


def _count_failures(
    df: DataFrame, counters: Sequence[tuple[RowTest | QueryTest, Column]]
) -> DataFrame:
    counts_df = df.agg(F.array(*(expr for _, expr in counters)).alias("counts"))
    records = [
        {
            "model_name": test.model,
            "test_name": test.name,
            "severity": test.severity,
            "failures": counts_df.counts[index],
        }
        for index, (test, _) in enumerate(counters)
    ]
    return counts_df.select(explode_records(records))
