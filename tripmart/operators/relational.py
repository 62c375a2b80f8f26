"""Generic DataFrame helpers for unions, filtering and reshaping."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def filter_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Return the rows where ``column`` equals ``value``. Nulls never match."""
    return df.filter(F.col(column) == F.lit(value))


def collect_distinct_values(df: DataFrame, column: str) -> list:
    """Collect distinct values to the driver. Use only for low-cardinality columns, such as dates or partitions."""
    return [value for (value,) in df.select(column).distinct().collect()]


def explode_records(records: Sequence[Mapping[str, object]]) -> Column:
    """Return a generator expression that emits one row per record. Values may be columns or literals.

    Use it to reshape a wide aggregate, computed in a single scan, into long format.
    """
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return F.inline(F.array(*structs))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression in a generator so Spark does not inline it into each filter."""
    return F.explode_outer(F.array(expr))


def unpivot_metrics(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot the metric columns into rows of keys, ``metric`` and ``value``, dropping null values."""
    return df.unpivot(list(keys), list(metrics), "metric", "value").filter(
        F.col("value").isNotNull()
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1.

    Spark applies the limit within each input partition before the shuffle, which limits skew from hot keys.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)
