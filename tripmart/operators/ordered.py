"""Skew-resistant running aggregates and as-of joins, for groups too large for one task.

A window partitioned by key sends all rows of a hot key to one task. These operators instead split each group
into range buckets along its sort order, so the group-level window processes only one summary row per bucket.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.times import minute_index

# Short enough to spread a burst over many tasks, and long enough to cap a key at about three million buckets a year.
TIME_BUCKET_SECONDS = 10


def time_bucket(time_col: str) -> Column:
    """Return a bucket id that is non-decreasing in the timestamp."""
    return F.floor(
        (minute_index(time_col) * 60 + F.second(time_col)) / TIME_BUCKET_SECONDS
    )


def value_bucket(value_col: str) -> Column:
    """Return a log-scale bucket id that is non-decreasing in the value. Buckets are about 2% wide."""
    return F.rint(F.signum(value_col) * F.log1p(F.abs(value_col)) * 50)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    bucket_id: Column,
    agg_func: Callable[[str], Column],
    values: Mapping[str, Column],
    include_current: bool = True,
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a per-group running aggregate for each output name and expression in ``values``.

    ``agg_func`` must be able to merge its own partial results: ``sum``, ``min`` or ``max``.
    ``bucket_id`` must be non-decreasing when rows are sorted by ``order_by``.
    ``totals`` maps additional output columns to names in ``values`` to aggregate over the whole group.
    """
    totals = totals or {}
    bucketed = df.withColumns({**values, "_slice": bucket_id, "_is_row": F.lit(True)})

    # Seed each bucket with a row holding the aggregate of all preceding buckets in its group.
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seed_rows = (
        bucketed.groupBy(*keys, "_slice")
        .agg(*(agg_func(name).alias(name) for name in values))
        .withColumns(
            {
                total_col: agg_func(name).over(group_window)
                for total_col, name in totals.items()
            }
        )
        .withColumns({name: agg_func(name).over(preceding_window) for name in values})
    )

    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(F.asc_nulls_first("_is_row"), *order_by)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    return (
        bucketed.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {name: agg_func(name).over(running_window) for name in [*values, *totals]}
        )
        .filter("_is_row")
        .drop("_slice", "_is_row")
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` to each left row from the latest right row with the same keys at or before its ``time_col``.

    Timestamp ties resolve to the greatest value, and unmatched rows get null.
    Both sides are unioned into one timeline to avoid the row explosion of a range join.
    """
    lookup_times = left.select(*keys, time_col).withColumn("_asked", F.lit(True))
    timeline = (
        right.select(*keys, time_col, F.struct(time_col, value_col).alias("_latest"))
        .unionByName(lookup_times, allowMissingColumns=True)
        .groupBy(*keys, time_col)
        .agg(F.max("_latest").alias("_latest"), F.max("_asked").alias("_asked"))
    )
    forward_filled = with_running_aggregates(
        timeline,
        keys,
        [time_col],
        time_bucket(time_col),
        F.max,
        {"_latest": F.col("_latest")},
    )
    matches = forward_filled.filter("_asked").select(
        *keys, time_col, F.col("_latest")[value_col].alias(value_col)
    )
    return left.join(matches, [*keys, time_col], "left")
