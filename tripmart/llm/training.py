"""Shared model training utilities: the holdout split, bounded-size sampling and the optimizer."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

N_FOLDS = 5
MAX_CLASSES = 256


def held_out() -> Column:
    """Flag the rows in the evaluation fold: one fifth of all ids, plus any row with a null id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == 0, F.lit(True)
    ).alias("held_out")


def balanced_sample(df: DataFrame, class_col: str, sample_size: int) -> DataFrame:
    """Sample distinct rows by hash, giving each non-null class an equal share of ``sample_size`` (at least one row)."""
    df = df.filter(F.col(class_col).isNotNull())
    class_counts = dict(df.groupBy(class_col).count().limit(MAX_CLASSES + 1).collect())
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"{class_col} has more than {MAX_CLASSES} values")
    if not class_counts:
        return df
    quota = max(1, sample_size // len(class_counts))
    sample_key = F.shiftrightunsigned(F.xxhash64(*df.columns), 11) / float(2**53)
    # Downsample first, so that only about twice the sample size is shuffled.
    count_map = F.create_map(
        *(F.lit(item) for entry in class_counts.items() for item in entry)
    )
    downsampled_df = df.filter(
        sample_key < (2 * quota + 20) / count_map[F.col(class_col)]
    ).distinct()
    ranked_df = downsampled_df.select(
        F.struct("*").alias("row"),
        F.row_number().over(Window.partitionBy(class_col).orderBy(sample_key)),
    )
    return ranked_df.toDF("row", "rank").filter(F.col("rank") <= quota).select("row.*")


class Adagrad:
    """Gradient descent with per-weight learning rates that decay with the accumulated squared gradients."""

    def __init__(
        self,
        weights: Sequence[np.ndarray],
        learning_rate: float,
        accumulators: Sequence[np.ndarray] | None = None,
    ):
        self.weights, self.rate = weights, learning_rate
        self.squares = accumulators or [np.full_like(array, 1e-2) for array in weights]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Update the weights in place."""
        for weights, accumulator, gradient in zip(
            self.weights, self.squares, gradients, strict=True
        ):
            accumulator += np.square(gradient)
            weights -= self.rate * gradient / np.sqrt(accumulator)
