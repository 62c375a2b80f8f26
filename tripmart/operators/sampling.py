"""Deterministic random sampling of rows that fail data quality checks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.conditions import any_of, matching_condition_names
from tripmart.operators.relational import top_n_per_group

_UNIFORM_STEPS = 2**52


def sample_failures(
    df: DataFrame,
    checks: Mapping[str, Column],
    columns: Sequence[str],
    size: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``size`` failing rows per check, uniformly and without replacement.

    The sample depends only on the data and the seed, not on row order or partitioning.
    """
    failing_df = df.filter(any_of(checks.values())).select(
        F.explode(matching_condition_names(checks)).alias("check_name"), *columns
    )
    distinct_df = failing_df.groupBy("check_name", *columns).agg(
        F.count("*").alias("copies")
    )
    totals_df = distinct_df.groupBy("check_name").agg(F.sum("copies").alias("failures"))

    row_hash = F.xxhash64(F.lit(seed).cast("bigint"), "check_name", *columns)
    keyed_df = distinct_df.withColumn(
        "ticket", F.explode(_smallest_sampling_keys(row_hash, F.col("copies"), size))
    )
    sampled_df = top_n_per_group(
        keyed_df, ["check_name"], ["ticket", *columns], size, "sample_no"
    )
    return sampled_df.join(totals_df, "check_name").select(
        "check_name", "sample_no", "failures", *columns
    )


def _smallest_sampling_keys(row_hash: Column, occurrences: Column, size: int) -> Column:
    """Return a row's smallest sampling keys, up to ``size``, given one exponentially distributed key per occurrence.

    Hashing the row alone would select all of its duplicates or none. By Renyi's representation, the gap
    between consecutive keys is also exponential, with a rate equal to the number of remaining occurrences.
    """

    def sample_gap(index: Column) -> Column:
        uniform = (
            F.pmod(F.xxhash64(row_hash, index), _UNIFORM_STEPS) + 0.5
        ) / _UNIFORM_STEPS
        return -F.log(uniform) / (occurrences - index)

    gaps = F.transform(
        F.sequence(F.lit(0), F.least(occurrences, F.lit(size)) - 1), sample_gap
    )
    return F.aggregate(
        gaps,
        F.array().cast("array<double>"),
        lambda acc, gap: F.array_append(
            acc, F.coalesce(F.array_max(acc), F.lit(0.0)) + gap
        ),
    )
