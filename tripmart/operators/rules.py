"""Config-driven data quality checks: one row per rule, with the schema :data:`tripmart.schemas.SUITE_RULES`."""

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tripmart.functions.numbers import percent
from tripmart.operators.profiles import get_numeric_columns
from tripmart.operators.relational import union_all
from tripmart.operators.suites import result_status

RULE_KINDS = ("not_null", "between", "in_set")
RESULT_COLUMNS = (
    "rule_id",
    "suite_name",
    "checked",
    "failures",
    "status",
    "suite_success",
)

# Each batch of rules is evaluated in one aggregation. Larger batches would disable whole-stage code generation.
RULES_PER_SCAN = 80


def count_rule_failures(
    df: DataFrame, rules: DataFrame, groups: DataFrame | None = None
) -> DataFrame:
    """Add ``row_count``, ``checked`` (values evaluated) and ``failures`` counts to each rule.

    The last two are null if the rule kind is unknown or its target is not a numeric column. If ``groups``, a DataFrame
    of grouping keys, is given, the result has one row per rule and group, including empty groups.
    Only the rules are fetched to the driver, to build the expressions; the data stays on the executors.
    """
    is_runnable = F.col("rule_kind").isin(*RULE_KINDS) & F.col("target_column").isin(
        get_numeric_columns(df)
    )
    df = df.withColumn("_present", F.lit(True))
    keys = [] if groups is None else groups.columns
    if keys:
        df = df.unionByName(groups, allowMissingColumns=True)
    rule_iter = rules.withColumn("runnable", is_runnable).toLocalIterator()
    batch_counts = [
        _aggregate_rule_counts(df, keys, list(islice(rule_iter, RULES_PER_SCAN)))
    ]
    while batch := list(islice(rule_iter, RULES_PER_SCAN)):
        batch_counts.append(_aggregate_rule_counts(df, keys, batch))
    return rules.join(union_all(*batch_counts), "rule_id")


def with_rule_status(counts_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add each rule's ``status`` and ``suite_success``, which is false if any rule in the suite failed or is invalid."""
    checked = F.col("checked")
    failures = F.col("failures")
    passed = (failures == 0) | (
        F.try_divide(checked - failures, checked) >= F.coalesce("mostly", F.lit(1.0))
    )
    status = F.when(checked.isNull(), "invalid").otherwise(
        result_status(passed, F.col("severity"))
    )
    suite_success = F.bool_and(F.col("status").isin("pass", "warn")).over(
        Window.partitionBy("suite_name", *keys)
    )
    return counts_df.withColumn("status", status).withColumn(
        "suite_success", suite_success
    )


def run_rules(df: DataFrame, rules: DataFrame, *keep: str) -> DataFrame:
    """Evaluate all rules and return rule and suite statuses. Invalid rules are reported without stopping the run."""
    results_df = with_rule_status(count_rule_failures(df, rules))
    return results_df.select(*RESULT_COLUMNS, *keep)


def check_between(
    df: DataFrame, ranges: Sequence[tuple[str, float, float]]
) -> DataFrame:
    """Check ``(column, min, max)`` ranges in one scan. Bounds are inclusive and nulls are ignored."""

    def build_result_struct(column: str, min_value: float, max_value: float) -> Column:
        unexpected_count = F.count_if(
            _is_out_of_range(F.col(column), min_value, max_value)
        )
        return F.struct(
            F.lit(column).alias("column_name"),
            F.lit(min_value).cast("double").alias("min_value"),
            F.lit(max_value).cast("double").alias("max_value"),
            F.count("*").alias("element_count"),
            unexpected_count.alias("unexpected_count"),
            percent(unexpected_count, F.count(column)).alias("unexpected_pct"),
            (unexpected_count == 0).alias("success"),
        )

    results_df = df.agg(
        F.array(*(build_result_struct(*bounds) for bounds in ranges)).alias("results")
    )
    return results_df.select(
        F.inline("results"), F.array_min("results.success").alias("suite_success")
    )


def _is_out_of_range(
    value: Column, min_value: float | None, max_value: float | None
) -> Column:
    return (value < F.lit(min_value)) | (value > F.lit(max_value))


def _aggregate_rule_counts(
    df: DataFrame, keys: Sequence[str], rules: Sequence[Row]
) -> DataFrame:
    counts = F.array(*map(_build_rule_counters, rules)).cast(
        "array<struct<rule_id: bigint, checked: bigint, failures: bigint>>"
    )
    totals_df = df.groupBy(*keys).agg(
        F.count("_present").alias("row_count"), counts.alias("counts")
    )
    return totals_df.select(*keys, "row_count", F.inline("counts"))


def _build_rule_counters(rule: Row) -> Column:
    if not rule.runnable:
        return _rule_counts_struct(rule, F.lit(None), F.lit(None))
    value = F.col(rule.target_column)
    checked = non_null_count = F.count(value)
    if rule.rule_kind == "not_null":
        checked = F.count("_present")
        failures = checked - non_null_count
    elif rule.rule_kind == "between":
        failures = F.count_if(_is_out_of_range(value, rule.min_value, rule.max_value))
    else:
        failures = non_null_count - F.count_if(value.isin(rule.allowed or []))
    return _rule_counts_struct(rule, checked, failures)


def _rule_counts_struct(rule: Row, checked: Column, failures: Column) -> Column:
    return F.struct(
        F.lit(rule.rule_id).alias("rule_id"),
        checked.alias("checked"),
        failures.alias("failures"),
    )
