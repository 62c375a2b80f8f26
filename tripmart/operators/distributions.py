"""Exact statistics of a numeric column per group, computed from its value counts.

Pre-aggregating reduces billions of fares to a few thousand distinct amounts before any shuffle,
and no step needs to collect all of a group's values in a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.numbers import weighted_mean
from tripmart.operators.joins import join_skewed
from tripmart.operators.ordered import with_running_aggregates, value_bucket
from tripmart.operators.relational import unpivot_metrics, explode_records
from tripmart.sources.scratch import materialize

# Critical value of the two-sample Kolmogorov-Smirnov test at the 1% level.
KS_COEFFICIENT = 1.63


def compute_value_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count the occurrences (``copies``) of each non-null ``value`` per group.

    The counts are materialized so that two-pass statistics scan the input only once.
    """
    non_null_df = df.filter(F.col(column).isNotNull())
    return materialize(
        non_null_df.groupBy(*keys, F.col(column).alias("value")).agg(
            F.count("*").alias("copies")
        )
    )


def compute_cumulative_counts(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return value counts with the cumulative count (``at_or_below``) and the group total (``size``)."""
    counts = compute_value_counts(df, keys, column)
    sum_exprs = {"at_or_below": F.col("copies")}
    return with_running_aggregates(
        counts,
        keys,
        ["value"],
        value_bucket("value"),
        F.sum,
        sum_exprs,
        totals={"size": "at_or_below"},
    )


def _value_at(position: Column) -> Column:
    """Aggregate cumulative counts to the value at a zero-based position in the sorted group."""
    return F.min(F.when(F.col("at_or_below") > position, F.col("value")))


def _interpolated_quantile(quantile: float) -> Column:
    position = (F.col("size") - 1) * quantile
    lower = _value_at(F.floor(position))
    upper = _value_at(F.ceil(position))
    return F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.min(position % 1)
    )


def _discrete_quantile(pct: float) -> Column:
    return F.min(
        F.when(F.col("at_or_below") * 100 >= F.col("size") * pct, F.col("value"))
    )


def compute_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Mapping[str, float]
) -> DataFrame:
    """Compute each group's ``size`` and named percentiles (0-100), with ``percentile_disc`` semantics."""
    quantile_exprs = (
        _discrete_quantile(pct).alias(name) for name, pct in percentiles.items()
    )
    return (
        compute_cumulative_counts(df, keys, column)
        .groupBy(*keys)
        .agg(F.min("size").alias("size"), *quantile_exprs)
    )


def compute_box_plot_stats(
    trips: DataFrame, metrics: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute the min, max and linearly interpolated quartiles of each metric per group."""
    keys = ["metric", *group_cols]
    cumulative_counts = compute_cumulative_counts(
        unpivot_metrics(trips, group_cols, metrics), keys, "value"
    )
    return cumulative_counts.groupBy(*keys).agg(
        F.min("size").alias("trips"),
        F.min("value").alias("min_value"),
        _interpolated_quantile(0.25).alias("q1"),
        _interpolated_quantile(0.5).alias("median_value"),
        _interpolated_quantile(0.75).alias("q3"),
        F.max("value").alias("max_value"),
    )


def check_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    expected_ranges: Mapping[int, tuple[float, float]],
) -> DataFrame:
    """Check each group's exact quantiles against inclusive ranges, keyed by percentile."""
    quantiles = compute_quantiles(
        df, keys, column, {f"p{pct}": pct for pct in expected_ranges}
    )
    records = [
        {
            "pct": pct,
            "observed": F.col(f"p{pct}"),
            "min_value": float(low),
            "max_value": float(high),
        }
        for pct, (low, high) in expected_ranges.items()
    ]
    in_range = F.col("observed").between(F.col("min_value"), F.col("max_value"))
    return quantiles.select(*keys, explode_records(records)).withColumn(
        "success", in_range
    )


def detect_distribution_drift(
    df: DataFrame, date_col: str, column: str, min_distance: float = 0.03
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov ``distance`` between each day and the previous day with data.

    A day has ``drifted`` if the distance is both significant and above ``min_distance``, since among
    billions of rows even a trivial difference is significant.
    """
    counts = compute_value_counts(
        df.filter(F.col(date_col).isNotNull()), [date_col], column
    )
    # An unpartitioned window is safe here because there is only one row per day.
    date_window = Window.orderBy(date_col)
    adjacent_days = {
        "previous_day": F.lag(date_col).over(date_window),
        "next_day": F.lead(date_col).over(date_window),
    }
    days = counts.select(date_col).distinct().withColumns(adjacent_days)

    # Each count is used twice: as the current sample for its own day and as the baseline for the next.
    pair_keys = [date_col, "previous_day"]
    comparison_records = [
        {
            date_col: F.col(date_col),
            "previous_day": F.col("previous_day"),
            "now": F.col("copies"),
            "before": 0,
        },
        {
            date_col: F.col("next_day"),
            "previous_day": F.col(date_col),
            "now": 0,
            "before": F.col("copies"),
        },
    ]
    paired_counts = (
        join_skewed(counts, days, date_col)
        .select("value", explode_records(comparison_records))
        .dropna(subset=pair_keys)
        .groupBy(*pair_keys, "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    sum_exprs = {"now": F.col("now"), "before": F.col("before")}
    size_cols = {"size": "now", "previous_size": "before"}
    cumulative_counts = with_running_aggregates(
        paired_counts,
        pair_keys,
        ["value"],
        value_bucket("value"),
        F.sum,
        sum_exprs,
        totals=size_cols,
    )

    size = F.col("size")
    previous_size = F.col("previous_size")
    cdf_diff = F.abs(F.col("now") / size - F.col("before") / previous_size)
    critical_value = KS_COEFFICIENT * F.sqrt(1 / size + 1 / previous_size)
    return (
        cumulative_counts.groupBy(*pair_keys, "size", "previous_size")
        .agg(F.max(cdf_diff).alias("distance"))
        .withColumn(
            "drifted",
            F.col("distance") > F.greatest(F.lit(min_distance), critical_value),
        )
    )


def check_rolling_bounds(
    df: DataFrame,
    date_col: str,
    column: str,
    lookback_days: int = 7,
    num_stddevs: float = 3.0,
) -> DataFrame:
    """Count each day's values more than ``num_stddevs`` standard deviations from the preceding window's mean.

    A day with fewer than two values in the preceding ``lookback_days`` has no bounds and no violations.
    """
    counts = compute_value_counts(
        df.filter(F.col(date_col).isNotNull()), [date_col], column
    )
    value, frequency = F.col("value"), F.col("copies")

    daily_means = counts.groupBy(date_col).agg(
        weighted_mean(value, frequency).alias("mean")
    )
    sum_squares = F.sum(frequency * F.pow(value - F.col("mean"), 2)).alias("squares")
    daily_moments = (
        join_skewed(counts, daily_means, date_col)
        .groupBy(date_col, "mean")
        .agg(F.sum(frequency).alias("n"), sum_squares)
    )

    # The window has one row per day. Shift the means by the first one so that constant data has no rounding error.
    lookback_window = Window.orderBy(F.unix_date(date_col)).rangeBetween(
        -lookback_days, -1
    )
    history = daily_moments.select(
        date_col,
        F.collect_list(F.struct("n", "mean", "squares"))
        .over(lookback_window)
        .alias("days"),
    )

    def sum_over_days(term_fn) -> Column:
        return F.aggregate("days", F.lit(0.0), lambda acc, day: acc + term_fn(day))

    n = sum_over_days(lambda day: day["n"])
    shift = F.get("days", 0)["mean"]
    mean = shift + F.try_divide(
        sum_over_days(lambda day: day["n"] * (day["mean"] - shift)), n
    )
    total_sum_squares = sum_over_days(
        lambda day: day["squares"] + day["n"] * F.pow(day["mean"] - F.col("mean"), 2)
    )
    margin = F.when(n > 1, num_stddevs * F.sqrt(total_sum_squares / (n - 1)))
    bounds = history.withColumn("mean", mean).select(
        date_col,
        n.cast("bigint").alias("history_rows"),
        (F.col("mean") - margin).alias("lower_bound"),
        (F.col("mean") + margin).alias("upper_bound"),
    )

    out_of_bounds = (value < F.col("lower_bound")) | (value > F.col("upper_bound"))
    return (
        join_skewed(counts, bounds, date_col, "left")
        .groupBy(date_col)
        .agg(
            F.sum(frequency).alias("checked"),
            F.zeroifnull(F.min("history_rows")).alias("history_rows"),
            F.min("lower_bound").alias("lower_bound"),
            F.min("upper_bound").alias("upper_bound"),
            F.sum(F.when(out_of_bounds, frequency).otherwise(0)).alias("violations"),
        )
    )
