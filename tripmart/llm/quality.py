"""A quality classifier based on random-indexing word vectors (Kanerva et al., 2000; Sahlgren, 2005).

Every token has a fixed sparse random *index* vector, and a word's vector is the sum of its neighbours' index vectors
over the whole corpus. This is unsupervised and purely additive, so tasks compute partial sums independently.
Document features are pooled from the vectors of all its tokens. A two-layer network maps them to a logit, and
temperature scaling, fitted on held-out rows, converts the logit to a calibrated probability.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm import batches
from tripmart.llm.batches import ColumnarData, map_chunks, to_strings
from tripmart.llm.training import Adagrad, balanced_sample
from tripmart.llm.words import SYMBOL, TokenizedTexts

DIMENSIONS, INDEX_ENTRIES, REACH = 128, 4, 2
# Words are hashed into a fixed number of buckets. Each token shape has its own bucket range, so rare tokens only
# collide with tokens of the same shape: lower case, capitalised, all caps, numbers and symbols.
BUCKETS_BY_SHAPE = np.array([24576, 4096, 2048, 1024, 1024])
N_BUCKETS = int(BUCKETS_BY_SHAPE.sum())
N_SUMMARIES = 4
N_FEATURES = 2 * DIMENSIONS + N_SUMMARIES
TOKEN_BATCH_SIZE = 1024

# Weights applied after standardisation. Per-dimension features are numerous and easy to overfit, so they are scaled down.
FEATURE_SCALES = np.repeat([DIMENSIONS**-0.5, 1], [2 * DIMENSIONS, N_SUMMARIES])
HIDDEN_UNITS = 32
STEPS = 3000
BATCH_SIZE = 128
LEARNING_RATE = 0.1
WEIGHT_DECAY = 0.05
CALIBRATION_FRACTION = 0.2
TEMPERATURES = np.geomspace(0.25, 16, 121)


@dataclass
class MLPClassifier:
    """A binary classifier with standardised inputs, one ReLU hidden layer and ``temperature`` scaling."""

    center: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return the standardised inputs, hidden activations and uncalibrated logits."""
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        inputs = (features - self.center) / self.scale
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, hidden, hidden @ output_weights + output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.layers(features)[2] / self.temperature)


@dataclass
class QualityModel:
    """Word ``vectors`` (16 MiB regardless of corpus size) and the classifier ``network`` trained on them."""

    vectors: np.ndarray
    network: MLPClassifier


def train_quality_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 20_000, seed: int = 0
) -> QualityModel:
    """Train word vectors on all texts, and the classifier on at most ``sample_size`` labelled documents.

    ``labels`` has the columns ``doc_id`` and ``quality`` (0 or 1). Null labels and labels without a matching document
    are ignored, and multiple labels for the same id are averaged. With no labels, every document scores 0.5.
    """
    texts = docs.select("doc_id", "text")
    vectors = train_word_vectors(docs)
    mean_label = F.avg(F.col("quality").cast("int")).alias("label")
    doc_labels = labels.filter("quality IS NOT NULL").groupBy("doc_id").agg(mean_label)
    sample_key = F.xxhash64("doc_id", F.lit(seed)).alias("draw")
    matched_labels = doc_labels.join(texts.select("doc_id").distinct(), "doc_id")
    # Sample from a single stratum to preserve the label distribution, which calibration depends on.
    sampled_labels = balanced_sample(
        matched_labels.withColumn("everything", F.lit(seed)), "everything", sample_size
    )

    def extract_features(chunk: pa.RecordBatch) -> ColumnarData:
        features = [
            row.tobytes()
            for row in pool_word_vectors(to_strings(chunk["text"]), vectors)
        ]
        return {"draw": chunk["draw"], "label": chunk["label"], "features": features}

    # The broadcast side has at most sample_size rows. The limit reapplies that cap if duplicate ids fan out the join.
    labelled_docs = texts.join(F.broadcast(sampled_labels), "doc_id").select(
        sample_key, "label", "text"
    )
    examples = map_chunks(
        labelled_docs, extract_features, "draw bigint, label double, features binary"
    )
    sample = examples.orderBy("draw", "features").limit(sample_size).toArrow()
    features = batches.unpack_segments(sample["features"], np.float32)[0].reshape(
        -1, N_FEATURES
    )
    return QualityModel(
        vectors,
        fit_classifier(features, sample["label"].to_numpy(), FEATURE_SCALES, seed),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability of label 1 based solely on its full text.

    Null and empty texts have all-zero features, so they all get the same score. The output has one row per input row,
    and no shuffle is needed.
    """

    def score_chunk(chunk: pa.RecordBatch) -> ColumnarData:
        features = pool_word_vectors(to_strings(chunk["text"]), model.vectors)
        return {
            "doc_id": chunk["doc_id"],
            "score": model.network.probabilities(features),
        }

    return map_chunks(
        docs.select(F.col("doc_id").cast("bigint"), "text"),
        score_chunk,
        "doc_id bigint, score double",
    )


def train_word_vectors(docs: DataFrame) -> np.ndarray:
    """Compute an L2-normalised context vector for each hash bucket from all texts."""

    def accumulate_partition(
        chunks: Iterator[pa.RecordBatch],
    ) -> Iterator[ColumnarData]:
        sums = np.zeros(N_BUCKETS * DIMENSIONS, np.int32)
        for chunk in chunks:
            accumulate_context_vectors(to_strings(chunk["text"]), sums)
        if sums.any():
            yield batches.to_array_slices(sums)

    partial_sums = batches.map_partition_chunks(
        docs.select("text"), accumulate_partition, batches.ARRAY_SLICES_SCHEMA
    )
    sums = batches.sum_arrays(partial_sums, N_BUCKETS * DIMENSIONS).reshape(
        N_BUCKETS, DIMENSIONS
    )
    # The signed square root stops the most frequent neighbours from dominating the vector.
    vectors = np.copysign(np.sqrt(np.abs(sums)), sums)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    return vectors


def accumulate_context_vectors(texts: Sequence[str], sums: np.ndarray) -> None:
    """Add each token's index vector to the buckets of its neighbours within :data:`REACH` positions in the same text.

    ``sums`` is the flattened word vector table and is updated in place.
    """
    tokens = TokenizedTexts(texts, symbols=True)
    row_offsets = assign_buckets(tokens) * DIMENSIONS
    doc_indices = batches.bounds_to_segment_ids(tokens.bounds)
    # Each low byte of the hash encodes one non-zero entry of the index vector: a dimension and a sign.
    entries = (
        tokens.hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T[:INDEX_ENTRIES]
    )
    for distance in range(1, REACH + 1):
        left = slice(-distance)
        right = slice(distance, None)
        same_doc = doc_indices[left] == doc_indices[right]
        for entry in entries:
            dimensions = entry % DIMENSIONS
            signs = (entry >> 7).astype(sums.dtype) * 2 - 1
            for target, context in ((left, right), (right, left)):
                np.add.at(
                    sums,
                    row_offsets[target] + dimensions[context],
                    signs[context] * same_doc,
                )


def assign_buckets(tokens: TokenizedTexts) -> np.ndarray:
    """Return each token's hash bucket, which is its row index in the word vector table."""
    first, last = tokens.starts, tokens.ends - 1
    is_capitalized = tokens.chars[first] != tokens.lowered[first]
    is_all_caps = (tokens.chars[last] != tokens.lowered[last]) & (last > first)
    is_number = (tokens.chars[first] >= ord("0")) & (tokens.chars[first] <= ord("9"))
    shapes = np.select(
        [tokens.kinds == SYMBOL, is_number, is_all_caps, is_capitalized],
        [4, 3, 2, 1],
        0,
    )
    bucket_offsets = (
        (tokens.hashes >> 32).view(np.int64) * BUCKETS_BY_SHAPE[shapes]
    ) >> 32
    return batches.lengths_to_bounds(BUCKETS_BY_SHAPE)[shapes] + bucket_offsets


def pool_word_vectors(texts: Sequence[str], vectors: np.ndarray) -> np.ndarray:
    """Return the per-dimension mean and standard deviation of each text's token vectors, plus four summary features.

    These are the norm of the mean vector, the mean cosine similarity of adjacent tokens, the ratio of distinct buckets
    to tokens, and the log token count. They capture repetition regardless of which word is repeated.
    """
    tokens = TokenizedTexts(texts, symbols=True)
    buckets = assign_buckets(tokens).astype(np.int32)
    features = np.zeros((len(texts), N_FEATURES), np.float32)
    adjacent_similarities = np.zeros(max(len(buckets) - 1, 0), np.float32)
    for start in range(0, len(adjacent_similarities), TOKEN_BATCH_SIZE):
        batch_vectors = vectors.take(
            buckets[start : start + TOKEN_BATCH_SIZE + 1], axis=0
        )
        adjacent_similarities[start : start + TOKEN_BATCH_SIZE] = np.einsum(
            "nd,nd->n", batch_vectors[:-1], batch_vectors[1:]
        )
    for doc_features, start, end in zip(
        features, tokens.bounds[:-1], tokens.bounds[1:]
    ):
        if n_tokens := end - start:
            distinct_buckets, counts = np.unique(buckets[start:end], return_counts=True)
            frequencies = (counts / n_tokens).astype(np.float32)
            doc_vectors = vectors.take(distinct_buckets, axis=0)
            mean = doc_features[:DIMENSIONS] = frequencies @ doc_vectors
            doc_features[DIMENSIONS:-N_SUMMARIES] = np.sqrt(
                np.maximum(
                    frequencies @ np.square(doc_vectors, out=doc_vectors) - mean**2, 0
                )
            )
            mean_similarity = adjacent_similarities[start : end - 1].sum() / n_tokens
            doc_features[-N_SUMMARIES:] = (
                np.linalg.norm(mean),
                mean_similarity,
                len(distinct_buckets) / n_tokens,
                np.log1p(n_tokens),
            )
    return features


def fit_classifier(
    features: np.ndarray,
    labels: np.ndarray,
    feature_scales: np.ndarray | float = 1.0,
    seed: int = 0,
) -> MLPClassifier:
    """Fit the network on a training split and the temperature on a calibration split, both by minimising cross-entropy."""
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    calibration_indices, train_indices = np.split(
        rng.permutation(len(labels)), [int(len(labels) * CALIBRATION_FRACTION)]
    )
    hidden_weights = rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS))
    weights = [
        hidden_weights,
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.zeros(1),
    ]
    if not len(train_indices):
        return MLPClassifier(np.zeros(n_features), np.ones(n_features), weights)

    network = MLPClassifier(
        features.mean(axis=0), (features.std(axis=0) + 1e-4) / feature_scales, weights
    )
    optimizer = Adagrad(weights, LEARNING_RATE)
    for batch in rng.choice(train_indices, (STEPS, BATCH_SIZE)):
        inputs, hidden, logits = network.layers(features[batch])
        errors = _sigmoid(logits) - labels[batch]
        hidden_errors = np.outer(errors, weights[2]) * (hidden > 0)
        gradients = [
            inputs.T @ hidden_errors,
            hidden_errors.sum(axis=0),
            errors @ hidden,
            errors.sum(keepdims=True),
        ]
        optimizer.step(
            [
                gradient + WEIGHT_DECAY * param
                for gradient, param in zip(gradients, weights)
            ]
        )

    if len(calibration_indices):
        # Platt's smoothed targets stop a small, perfectly separable calibration set from driving the temperature to zero.
        y_true = labels[calibration_indices]
        scaled_logits = (
            network.layers(features[calibration_indices])[2] / TEMPERATURES[:, None]
        )
        targets = y_true * (y_true.sum() + 1) / (y_true.sum() + 2) + (1 - y_true) / (
            (1 - y_true).sum() + 2
        )
        network.temperature = float(
            TEMPERATURES[
                (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
                .sum(axis=1)
                .argmin()
            ]
        )
    return network


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
