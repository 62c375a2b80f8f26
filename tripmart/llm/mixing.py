"""Mix sources to target weights by upsampling and downsampling their documents, in plain Spark SQL.

Word counts are summed per source, and each source's target determines its sampling rate. A document is emitted
``floor(rate)`` times, plus once more if a hash-seeded Bernoulli trial on the rate's fractional part succeeds.
Texts are never shuffled as long as the sources table is small enough to broadcast, so source skew adds no cost.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.workspace import Workspace, keep
from tripmart.operators.joins import broadcast_if_small

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DEFAULT_WEIGHTS = (5, 2, 1)

Weights = Sequence[float] | Mapping[str | None, float]


def mix_sources(
    docs: DataFrame, weights: Weights = DEFAULT_WEIGHTS, **options
) -> DataFrame:
    """Resample rows to the target source weights, keeping all columns. See :func:`compute_sampling_rates` for options.

    A null source is treated as a separate source. Null and empty texts have no words and are sampled at their source's
    rate; a source with no words is dropped. Rows with the same ``doc_id`` and text are all counted and get the same
    number of copies. The result is independent of row order and partitioning. Empty input produces empty output.
    """
    with Workspace(docs.sparkSession) as workspace:
        rates = compute_sampling_rates(
            workspace.store(measure_documents(docs)), weights, **options
        )
    rows = docs.select(F.struct("*").alias("row"), "source", _sampling_hash())
    return explode_copies(with_sampling_rates(rows, rates)).select("row.*")


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, word count (``size``) and sampling hash (``coin``)."""
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    return docs.select("doc_id", "source", word_count.alias("size"), _sampling_hash())


def compute_sampling_rates(
    doc_sizes: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    budget: float = 1.0,
    max_rate: float = 3.0,
    seeds: Sequence[int] = range(16),
) -> DataFrame:
    """Compute ``source_size``, ``target``, ``rate`` and ``seed`` per ``source`` from :func:`measure_documents` output.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence assigned round-robin
    to the sources in code-point order, nulls last. ``budget`` times the total word count is allocated by weight. Each
    target is capped at ``max_rate`` times its source's size, and the excess is redistributed by weight.

    A single random sample can miss a small source's target by a wide margin, so each source uses whichever of ``seeds``
    comes closest to its target. Pass a single seed for strictly independent Bernoulli trials.
    """
    sources = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", _source_weight(weights))
    )
    rates = keep(_compute_capped_targets(sources, budget, max_rate))
    seed_errors = [
        F.struct(
            F.abs(
                F.sum(F.col("size") * _copy_count(F.lit(seed))) - F.col("target")
            ).alias("miss"),
            F.lit(seed),
        )
        for seed in seeds
    ]
    best_seed = F.array_min(F.array(*seed_errors)).cast(
        "struct<miss: double, seed: int>"
    )["seed"]
    return keep(
        with_sampling_rates(doc_sizes, rates)
        .groupBy(*rates.columns)
        .agg(best_seed.alias("seed"))
    )


def with_sampling_rates(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the columns of ``rates`` to each row with a null-safe join on ``source``."""
    source_rates = broadcast_if_small(rates).withColumnRenamed(
        "source", "planned_source"
    )
    return rows.join(
        source_rates, F.col("source").eqNullSafe(F.col("planned_source"))
    ).drop("planned_source")


def explode_copies(rows: DataFrame) -> DataFrame:
    """Replicate each row according to its ``coin``, ``rate`` and ``seed`` columns, adding a 0-based ``copy`` index."""
    copies = F.array_repeat(F.lit(True), _copy_count(F.col("seed")).cast("int"))
    return rows.select("*", F.posexplode(copies).alias("copy", "emitted")).drop(
        "emitted"
    )


def _sampling_hash() -> Column:
    return F.xxhash64("doc_id", "text").alias("coin")


def _copy_count(seed: Column) -> Column:
    uniform = F.shiftrightunsigned(F.xxhash64("coin", seed), 11) / float(2**53)
    return F.floor("rate") + (uniform < F.col("rate") - F.floor("rate")).cast("int")


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.lit([float(weight) for weight in values])[position % len(values)]


def _compute_capped_targets(
    sources: DataFrame, budget: float, max_rate: float
) -> DataFrame:
    """Allocate the budget by non-iterative water-filling. The unpartitioned windows process only one row per source.

    Sources reach their caps in ascending order of cap per unit of weight. Assuming that all preceding sources are capped
    gives a candidate level (words per unit of weight) for the rest, and the maximum candidate is the true level.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    window = Window.orderBy(F.try_divide(size, weight).asc_nulls_last(), "source")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative = window.rowsBetween(Window.unboundedPreceding, 0)
    all_rows = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    remaining_words = (
        F.sum(size).over(all_rows) * budget
        - F.coalesce(F.sum(size).over(preceding), F.lit(0)) * max_rate
    )
    remaining_weight = (
        F.sum(weight).over(all_rows) - F.sum(weight).over(cumulative) + weight
    )
    levels = sources.withColumn(
        "level", F.when(weight > 0, remaining_words / remaining_weight)
    )
    uncapped_target = F.coalesce(F.max("level").over(all_rows), F.lit(0.0)) * weight
    targets = levels.select(
        "source", size, F.least(uncapped_target, size * float(max_rate)).alias("target")
    )
    rate = F.when(size == 0, 0.0).when(
        F.col("target") >= size * float(max_rate), float(max_rate)
    )
    return targets.withColumn("rate", rate.otherwise(F.col("target") / size))
