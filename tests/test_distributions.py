"""Compare statistics computed from value counts with the same statistics computed from raw values."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, rows
from tripmart.operators import distributions
from tripmart.operators.sampling import sample_failures
from tripmart.sources.inputs import create_dataframe

FIRST_DAY = date(2023, 1, 1)


@pytest.fixture(scope="module")
def by_day():
    """Return daily samples covering a single value, constant values, mixed signs and magnitudes, and a gap of over a week."""
    rng = np.random.default_rng(1)
    samples = {
        0: [7.0],
        1: [0.1] * 9,
        2: rng.normal(0, 50, 300).round(1),
        3: [*rng.lognormal(3, 1, 400).round(0), *[70.0] * 200, 1e9, -99999.0],
        20: rng.normal(20, 5, 500).round(2),
        21: rng.normal(22, 5, 500).round(2),
    }
    return {
        FIRST_DAY + timedelta(offset): np.array(values)
        for offset, values in samples.items()
    }


@pytest.fixture(scope="module")
def fares(spark, by_day):
    fare_rows = [
        (day, float(fare)) for day, sample in by_day.items() for fare in sample
    ]
    return create_dataframe(
        spark,
        [*fare_rows, (FIRST_DAY + timedelta(5), None)],
        {"day": "date", "fare": "double"},
    )


def test_box_plot_stats_match_numpy(fares, by_day):
    expected = [
        (
            "fare",
            day,
            len(sample),
            *np.quantile(sample, [0, 0.25, 0.5, 0.75, 1]).tolist(),
        )
        for day, sample in by_day.items()
    ]
    assert_same_rows(
        distributions.compute_box_plot_stats(fares, ["fare"], ["day"]), expected
    )


def test_quantiles_match_nearest_rank(fares, by_day):
    percentiles = [1, 50, 95, 100]
    expected = [
        (
            day,
            len(sample),
            *(
                float(np.sort(sample)[-(-pct * len(sample) // 100) - 1])
                for pct in percentiles
            ),
        )
        for day, sample in by_day.items()
    ]
    assert_same_rows(
        distributions.compute_quantiles(
            fares, ["day"], "fare", {f"p{pct}": pct for pct in percentiles}
        ),
        expected,
    )


def test_drift_matches_kolmogorov_smirnov_statistic(fares, by_day):
    expected = []
    for (previous_day, previous), (day, current) in zip(
        by_day.items(), list(by_day.items())[1:]
    ):
        ks_statistic = float(
            max(
                abs(np.mean(current <= value) - np.mean(previous <= value))
                for value in [*current, *previous]
            )
        )
        threshold = max(0.03, 1.63 * (1 / len(current) + 1 / len(previous)) ** 0.5)
        expected.append(
            (
                day,
                previous_day,
                len(current),
                len(previous),
                ks_statistic,
                ks_statistic > threshold,
            )
        )
    assert_same_rows(
        distributions.detect_distribution_drift(fares, "day", "fare"), expected
    )


def test_rolling_bounds_match_numpy(fares, by_day):
    expected = []
    for day, sample in by_day.items():
        history = [
            fare
            for prior_day, values in by_day.items()
            if 1 <= (day - prior_day).days <= 7
            for fare in values
        ]
        if len(history) < 2:
            expected.append((day, len(sample), len(history), None, None, 0))
            continue
        lower, upper = (
            float(np.mean(history) + sign * 3 * np.std(history, ddof=1))
            for sign in (-1, 1)
        )
        expected.append(
            (
                day,
                len(sample),
                len(history),
                lower,
                upper,
                int(np.sum((sample < lower) | (sample > upper))),
            )
        )
    assert_same_rows(distributions.check_rolling_bounds(fares, "day", "fare"), expected)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def collect_sample(n_partitions, seed):
        ids_df = spark.range(500, numPartitions=n_partitions)
        return rows(
            sample_failures(
                ids_df,
                {"many": F.col("id") >= 100, "few": F.col("id") < 3},
                ["id"],
                20,
                seed,
            )
        )

    sampled_rows = collect_sample(1, seed=0)
    assert sampled_rows == collect_sample(7, seed=0) != collect_sample(1, seed=1)
    assert Counter((check, failures) for check, _, failures, _ in sampled_rows) == {
        ("few", 3): 3,
        ("many", 400): 20,
    }
    assert len({(check, value) for check, _, _, value in sampled_rows}) == 23


def test_duplicate_rows_are_sampled_in_proportion_to_frequency(spark):
    values_df = spark.range(90).select(
        F.when(F.col("id") < 30, -1).otherwise(F.col("id")).alias("value")
    )
    sampled_df = sample_failures(
        values_df, {f"draw_{i}": F.lit(True) for i in range(60)}, ["value"], size=9
    )
    duplicate_counts = defaultdict(int)
    for row in sampled_df.collect():
        duplicate_counts[row.check_name] += row.value == -1
    # Sampling 9 of 90 rows, 30 of them duplicates, yields 3 duplicates on average with a standard deviation of 1.35.
    assert np.mean(list(duplicate_counts.values())) == pytest.approx(3, abs=0.55)
    assert np.std(list(duplicate_counts.values())) == pytest.approx(1.35, abs=0.4)
