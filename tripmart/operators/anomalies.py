"""Multivariate outlier detection for trips whose distance, duration, fare and tip are only plausible individually.

The four log-transformed features are approximately jointly normal within a tariff. A mean and covariance are fitted
per segment and refitted with outliers excluded, then every trip is scored by its Mahalanobis distance.
A trip with a null fare or tip is scored on its remaining features.
"""

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import trips as trip
from tripmart.functions.conditions import any_of, null_to_false
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.relational import evaluate_once
from tripmart.sources.inputs import create_dataframe

FEATURES = ("trip_distance", "trip_duration_min", "fare_amount", "tip_amount")
_FEATURE_INDICES = range(len(FEATURES))

# Rate codes with non-metered fares.
FIXED_TARIFFS = {2: "flat", 5: "negotiated"}
SEGMENTS = [
    *map(
        "_".join, product(["metered", *FIXED_TARIFFS.values()], ["tipped", "untipped"])
    )
]

MODEL_SCHEMA = {
    "segment": "string",
    "has_fare": "boolean",
    "has_tip": "boolean",
    "trained": "bigint",
    "centre": "array<double>",
    "precision": "array<array<double>>",
}

# About 0.1% of samples from a four-dimensional normal distribution exceed this Mahalanobis distance.
ANOMALY_SCORE_THRESHOLD = 4.3

# Added to every variance, so that a constant feature still has a tolerance of about 5%.
VARIANCE_FLOOR = 0.05**2

# Weight of the prior, in trips, when shrinking a segment's covariance towards the pooled covariance.
PRIOR_TRIPS = 10


def select_scorable_trips(trips: DataFrame) -> DataFrame:
    """Filter trips with derived metrics to those that pass every single-column check, and add their ``segment``."""
    out_of_range = [
        trip.too_many_passengers(),
        trip.distance_out_of_range(),
        trip.duration_out_of_range(),
    ]
    invalid_amounts = [
        (F.col(name) < 0) | (F.col(name) == float("inf"))
        for name in ("fare_amount", "tip_amount")
    ]
    is_invalid = any_of(
        [*out_of_range, *invalid_amounts, F.col("trip_duration_min") <= 0]
    )
    tariff = F.coalesce(
        *(
            F.when(F.col("ratecodeid") == code, name)
            for code, name in FIXED_TARIFFS.items()
        ),
        F.lit("metered"),
    )
    tip_status = F.when(F.col("tip_amount") > 0, "tipped").otherwise("untipped")
    return trips.filter(~null_to_false(is_invalid)).withColumn(
        "segment", F.concat_ws("_", tariff, tip_status)
    )


def fit_anomaly_model(trips: DataFrame, n_refits: int = 2) -> DataFrame:
    """Fit each segment's mean and precision matrix on complete trips, with variants for a missing fare or tip."""
    features = _with_log_features(trips).filter("has_fare AND has_tip")
    model = _fit_gaussian(features)
    for _ in range(n_refits):
        model = _fit_gaussian(
            _with_mahalanobis_distance(features, model).filter(~is_anomalous())
        )
    return model


def score(trips: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``score``, ``odd_feature`` (the feature least consistent with the others) and its ``expected_value``."""
    residuals = []
    for index, name in enumerate(FEATURES):
        gradient = F.col(f"pull_{index}")
        precision = F.nullifzero(f"precision_{index}_{index}")
        residuals.append(
            F.struct(
                (F.abs(gradient) / F.sqrt(precision)).alias("surprise"),
                F.lit(name).alias("odd_feature"),
                F.expm1(
                    F.greatest(F.col(f"log_{index}") - gradient / precision, F.lit(0.0))
                ).alias("expected_value"),
            )
        )
    scored = _with_mahalanobis_distance(_with_log_features(trips), model).withColumn(
        "suspect", F.greatest(*residuals)
    )
    return scored.select(
        *trips.columns, "score", "suspect.odd_feature", "suspect.expected_value"
    )


def is_anomalous() -> Column:
    """Return whether a trip's score exceeds the anomaly threshold."""
    return F.col("score") > ANOMALY_SCORE_THRESHOLD


def _with_log_features(trips: DataFrame) -> DataFrame:
    log_cols = {
        f"log_{index}": F.log1p(F.zeroifnull(name))
        for index, name in enumerate(FEATURES)
    }
    return trips.withColumns(
        {
            **log_cols,
            "has_fare": F.isnotnull("fare_amount"),
            "has_tip": F.isnotnull("tip_amount"),
        }
    )


def _fit_gaussian(features: DataFrame) -> DataFrame:
    """Fit a Gaussian per segment from sums and cross-products. Log values are small, so cancellation error is low."""
    sums = F.array(*(F.sum(f"log_{i}") for i in _FEATURE_INDICES))
    products = F.array(
        *(
            F.array(*(F.expr(f"sum(log_{i} * log_{j})") for j in _FEATURE_INDICES))
            for i in _FEATURE_INDICES
        )
    )
    moments = {}
    for segment, count, total, gram in (
        features.groupBy("segment").agg(F.count("*"), sums, products).collect()
    ):
        mean = np.array(total) / count
        moments[segment] = count, mean, np.array(gram) - count * np.outer(mean, mean)

    n_samples = sum(count for count, _, _ in moments.values())
    pooled_cov = sum(scatter / n_samples for _, _, scatter in moments.values())
    global_mean = sum(mean * count / n_samples for count, mean, _ in moments.values())
    rows = []
    for segment, has_fare, has_tip in product(
        SEGMENTS if moments else [], (True, False), (True, False)
    ):
        count, mean, scatter = moments.get(segment, (0, global_mean, 0))
        cov = (scatter + pooled_cov * PRIOR_TRIPS) / (
            count + PRIOR_TRIPS
        ) + VARIANCE_FLOOR * np.eye(len(FEATURES))
        # Missing features get zero precision, and the observed features use their marginal distribution.
        precision = np.zeros_like(cov)
        observed = np.ix_(*[[True, True, has_fare, has_tip]] * 2)
        precision[observed] = np.linalg.inv(cov[observed])
        rows.append(
            (segment, has_fare, has_tip, count, mean.tolist(), precision.tolist())
        )
    return create_dataframe(features.sparkSession, rows, MODEL_SCHEMA)


def _with_mahalanobis_distance(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add the offsets from the mean, their product with the precision matrix (``pull_*``), and the ``score``."""
    join_keys = ["segment", "has_fare", "has_tip"]
    flat_model = model.selectExpr(
        *join_keys,
        *(f"centre[{i}] AS centre_{i}" for i in _FEATURE_INDICES),
        *(
            f"precision[{i}][{j}] AS precision_{i}_{j}"
            for i in _FEATURE_INDICES
            for j in _FEATURE_INDICES
        ),
    )

    def dot_offsets(prefix: str) -> Column:
        return F.expr(
            " + ".join(f"{prefix}_{j} * offset_{j}" for j in _FEATURE_INDICES)
        )

    return (
        features.join(broadcast_if_small(flat_model), join_keys)
        .withColumns(
            {f"offset_{i}": F.expr(f"log_{i} - centre_{i}") for i in _FEATURE_INDICES}
        )
        .withColumns(
            {f"pull_{i}": dot_offsets(f"precision_{i}") for i in _FEATURE_INDICES}
        )
        .withColumn(
            "score", evaluate_once(F.sqrt(F.greatest(dot_offsets("pull"), F.lit(0.0))))
        )
    )
