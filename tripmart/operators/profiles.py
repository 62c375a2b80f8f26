"""Column profiling: exact statistics and estimates from mergeable sketches."""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tripmart.functions.numbers import nan_to_null, weighted_stddev, weighted_mean
from tripmart.operators.relational import explode_records, union_all

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null, NaN and distinct counts, min, max, mean and standard deviation for each numeric column.

    Each column is scanned once to build its value counts, from which all statistics are derived.
    """
    numeric_columns = get_numeric_columns(df)
    dtypes = dict(df.dtypes)
    columns_by_type = groupby(sorted(numeric_columns, key=dtypes.get), dtypes.get)
    counts = union_all(
        *(_value_counts(df, list(columns)) for _, columns in columns_by_type)
    )

    value = F.col("value")
    frequency = F.col("copies")
    non_nan_value = nan_to_null("value")
    count_exprs = {
        "row_count": F.sum(frequency),
        "null_count": F.sum(F.when(value.isNull(), frequency)),
        "nan_count": F.sum(F.when(F.isnan(value), frequency)),
        "distinct_count": F.count(non_nan_value),
    }
    summaries = counts.groupBy("column_name").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.min(non_nan_value).alias("min_value"),
        F.max(non_nan_value).alias("max_value"),
        weighted_mean(non_nan_value, frequency).alias("mean_value"),
    )
    # Safe to broadcast: there is one summary row per column regardless of input size.
    profiles = (
        counts.join(F.broadcast(summaries), "column_name")
        .groupBy(*summaries.columns)
        .agg(
            weighted_stddev(non_nan_value, frequency, F.col("mean_value")).alias(
                "stddev_value"
            )
        )
    )
    column_names = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(numeric_columns)).alias("column_name")
    )
    return column_names.join(profiles, "column_name", "left").fillna(
        0, list(count_exprs)
    )


def _value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count occurrences of each value in columns that share a data type.

    Values are grouped before casting, as doubles would merge neighbouring integers beyond 2**53.
    """
    counts = df.select(F.posexplode(F.array(*columns))).groupBy("pos", "col").count()
    name = F.lit(columns)[F.col("pos")]
    value = F.col("col").cast("double")
    return counts.select(
        name.alias("column_name"), value.alias("value"), F.col("count").alias("copies")
    )


def _normalize_column(df: DataFrame, name: str) -> Column:
    """Normalize NaN to null and -0.0 to 0.0 if the column is floating point."""
    return (
        nan_to_null(name) + 0.0
        if dict(df.dtypes)[name] in ("float", "double")
        else F.col(name)
    )


def distinct_sketches(
    df: DataFrame, date_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compute the exact ``value_count`` and a HyperLogLog ``sketch`` per day and column."""

    def summarize_column(name: str) -> Column:
        value = _normalize_column(df, name)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("value_count"),
            F.hll_sketch_agg(
                F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS
            ).alias("sketch"),
        )

    return (
        df.groupBy(date_col)
        .agg(F.array(*map(summarize_column, columns)).alias("all"))
        .select(date_col, F.inline("all"))
    )


def estimate_cumulative_distinct(sketches: DataFrame, date_col: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts using only the sketches."""
    running_window = Window.partitionBy("column_name").orderBy(date_col)
    daily_aggs = F.sum("value_count").alias("value_count"), F.hll_union_agg(
        "sketch"
    ).alias("sketch")
    return (
        sketches.groupBy(date_col, "column_name")
        .agg(*daily_aggs)
        .select(
            date_col,
            "column_name",
            "value_count",
            F.hll_sketch_estimate("sketch").alias("distinct_in_load"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(running_window)).alias(
                "distinct_to_date"
            ),
        )
    )


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate percentiles per group, with the exact group ``size``. Each ``estimate`` is an observed value."""
    estimates = F.percentile_approx(
        column, [pct / 100 for pct in percentiles], round(1 / rank_error)
    )
    summaries = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*keys)
        .agg(F.count("*").alias("size"), estimates.alias("estimates"))
    )
    records = [
        {"pct": pct, "size": F.col("size"), "estimate": F.col("estimates")[index]}
        for index, pct in enumerate(percentiles)
    ]
    return summaries.select(*keys, explode_records(records))


def count_nulls(df: DataFrame) -> DataFrame:
    """Compute ``row_count`` and ``nulls`` for each ``column_name`` in a single scan, treating NaN as null."""
    count_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(_normalize_column(df, name).isNull()).alias("nulls"),
        )
        for name in df.columns
    )
    return df.agg(F.array(*count_structs).alias("all")).select(F.inline("all"))
