"""Skew-aware joins for keys that account for a large share of the input or output rows."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.tripmart.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 8 * 1024 * 1024

HOT_KEY_SETTING = "spark.tripmart.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 250_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the size estimated from the underlying files is within the broadcast limit.

    Larger DataFrames fall back to a shuffle join, where adaptive query execution (AQE) handles skew.
    """
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return (
        F.broadcast(df)
        if size_bytes
        <= _get_int_setting(df, BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT)
        else df
    )


class Skewed:
    """The left side of a salted join. Rows must be distinct, but may be arbitrarily skewed on ``keys``.

    AQE cannot split a hot key if the other side comes directly from an aggregate, so the key is salted
    here: its rows are hashed into as many salt buckets as needed, and the matching rows on the other side are
    replicated to each bucket. Other keys are not replicated. Hot keys are computed once and reused across joins.

    Set ``many_partners`` if the other side may be equally skewed; each salt bucket then gets far fewer rows.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], many_partners: bool = False):
        self.rows = df
        self.keys = list(keys)
        hot_key_threshold = _get_int_setting(df, HOT_KEY_SETTING, DEFAULT_HOT_KEY_ROWS)
        self._rows_per_salt = (
            math.isqrt(hot_key_threshold) if many_partners else hot_key_threshold
        )

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Perform a salted inner, left, semi or anti join, with the same result as an unsalted join."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join would keep the copies made for salting")
        return _salted_join(self.rows, other, self.keys, self._hot_keys, how)

    def with_rows(self, df: DataFrame) -> "Skewed":
        """Reuse the hot keys for ``df`` without recounting. Its per-key row counts must not exceed the original's."""
        derived = Skewed(df, self.keys)
        derived._hot_keys = self._hot_keys
        return derived

    @cached_property
    def _hot_keys(self) -> DataFrame | None:
        num_salts = F.ceil(F.count("*") / self._rows_per_salt)
        return _hot_keys(
            self.rows.groupBy(*self.keys).agg(
                num_salts.alias("_left_parts"), F.lit(1).alias("_right_parts")
            )
        )


def join_skewed(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a skewed DataFrame of distinct rows to another DataFrame, salting hot keys. See :class:`Skewed`."""
    return Skewed(left, [key]).join(right, how)


def join_many_to_many(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two DataFrames of distinct rows, salting each key according to its output row count."""
    hot_key_threshold = _get_int_setting(left, HOT_KEY_SETTING, DEFAULT_HOT_KEY_ROWS)
    tagged_keys = left.select(key, F.lit(True).alias("_left")).unionByName(
        right.select(key, F.lit(False).alias("_left"))
    )
    n_left = F.count_if("_left")
    n_right = F.count_if(~F.col("_left"))
    # Buckets with similar left and right row counts minimize replication.
    num_buckets = F.greatest(
        n_left.cast("double") * n_right / hot_key_threshold, F.lit(1.0)
    )
    num_left_salts = F.ceil(
        F.greatest(
            F.least(n_left / math.sqrt(hot_key_threshold), num_buckets), F.lit(1.0)
        )
    )
    salt_counts = tagged_keys.groupBy(key).agg(
        num_left_salts.alias("_left_parts"),
        F.ceil(num_buckets / num_left_salts).alias("_right_parts"),
    )
    return _salted_join(left, right, [key], _hot_keys(salt_counts), "inner")


def _hot_keys(salt_counts: DataFrame) -> DataFrame | None:
    hot_keys = salt_counts.filter("_left_parts * _right_parts > 1")
    return None if hot_keys.isEmpty() else broadcast_if_small(materialize(hot_keys))


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    hot_keys: DataFrame | None,
    how: str,
) -> DataFrame:
    """Salt hot keys on both sides and join, distributing the (left salt, right salt) pairs across tasks."""
    if hot_keys is None:
        return left.join(right, keys, how)

    def build_salt_column(df: DataFrame, side: str, is_own_side: bool) -> Column:
        num_salts = F.coalesce(f"_{side}_parts", F.lit(1)).cast("bigint")
        salt = (
            F.pmod(F.xxhash64(*df.columns), num_salts)
            if is_own_side
            else F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salt.alias(f"_{side}_salt")

    # Set the partition count explicitly: on tiny inputs, Spark would coalesce partitions or broadcast one side.
    salted_keys = [*keys, "_left_salt", "_right_salt"]
    num_partitions = _get_int_setting(left, "spark.sql.shuffle.partitions", 200)
    left, right = (
        df.join(hot_keys, keys, "left")
        .select(
            *df.columns,
            build_salt_column(df, "left", is_left),
            build_salt_column(df, "right", not is_left),
        )
        .repartition(num_partitions, *salted_keys)
        for df, is_left in ((left, True), (right, False))
    )
    return left.join(right, salted_keys, how).drop("_left_salt", "_right_salt")


def _get_int_setting(df: DataFrame, name: str, default: int) -> int:
    return int(df.sparkSession.conf.get(name, str(default)))
