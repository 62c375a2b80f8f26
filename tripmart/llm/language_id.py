"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes, suffixes and character n-grams, its identity, and its lexicon memberships.
Documents have only one label each, so the CRF is trained on synthetic code-switched text built by concatenating
passages of labelled documents, from which it also learns the transition weights between languages. Forward-backward
gives each word's marginal probabilities, and a document's language is the one with the highest expected word count.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import (
    ColumnarData,
    to_list_array,
    map_chunks,
    bounds_to_segment_ids,
    concat_ranges,
    to_strings,
)
from tripmart.llm.chains import ChainPosterior
from tripmart.llm.training import Adagrad, balanced_sample
from tripmart.llm.words import TokenizedTexts, factorize, mix64, hash_tokens

UNDETERMINED = "und"
LETTER_PATTERN = regex.compile(r"\p{L}")

FEATURE_BITS = 17
AFFIX_LENGTHS = (1, 2, 3, 4)
NGRAM_LENGTHS = (1, 2, 3)
LEXICON_MIN_COUNT = 3
PASSAGES_PER_DOCUMENT = 8
MAX_PASSAGE_WORDS = 24
MAX_PASSAGE_CHARS = 400
PASSAGES_PER_CHAIN, PASSAGES_PER_STEP = 6, 360

PREDICTIONS_SCHEMA = "doc_id bigint, lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"


@dataclass
class LanguageModel:
    """A trained CRF. Its size depends on the number of languages and the sample size limit, not on the corpus size."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicons: list[np.ndarray]

    def label(self, texts: Sequence[str]) -> ColumnarData:
        """Predict the ``lang_pred``, ``score`` and ``spans`` columns described in :func:`identify_languages`."""
        words = TokenizedTexts(
            [
                text if self.languages and LETTER_PATTERN.search(text) else ""
                for text in texts
            ]
        )
        lang_names = np.array([*self.languages, UNDETERMINED])
        word_counts = np.diff(words.bounds)
        text_ids = bounds_to_segment_ids(words.bounds)
        is_start = np.diff(text_ids, prepend=-1) != 0
        marginals = (
            self.posterior(_Features(words, self.lexicons), is_start).marginals
            if len(text_ids)
            else np.ones((1, 0))
        )
        scores = np.array(
            [np.bincount(text_ids, row, len(texts)) for row in marginals]
        ) / np.maximum(word_counts, 1)

        labels = marginals.argmax(axis=0)
        span_bounds = np.flatnonzero(
            np.append(is_start | (np.diff(labels, prepend=-1) != 0), True)
        )
        first = span_bounds[:-1]
        last = span_bounds[1:] - 1
        offsets = words.text_starts[text_ids[first]]
        spans = {
            "start": words.starts[first] - offsets,
            "end": words.ends[last] - offsets,
            "lang": lang_names[labels[first]],
        }
        return {
            "lang_pred": lang_names[
                np.where(word_counts > 0, scores.argmax(axis=0), -1)
            ],
            "score": np.minimum(scores.max(axis=0), 1.0),
            "spans": to_list_array(spans, np.searchsorted(first, words.bounds)),
        }

    def posterior(self, features: "_Features", is_start: np.ndarray) -> ChainPosterior:
        """Run forward-backward over word sequences, where ``is_start`` marks the first word of each sequence."""
        type_scores = [
            np.bincount(features.owners, weights.take(features.ids))
            for weights in self.weights
        ]
        return ChainPosterior(
            np.array(type_scores, np.float32).take(features.types, axis=1),
            self.transitions,
            is_start,
        )


def train_language_model(
    docs: DataFrame, sample_size: int = 4000, epochs: int = 2, seed: int = 0
) -> LanguageModel:
    """Fit a model on the ``text`` and non-null ``lang`` of a class-balanced sample of up to ``sample_size`` documents.

    Each sampled document contributes :data:`PASSAGES_PER_DOCUMENT` short passages from random positions, so the
    training set is bounded regardless of text length. If there are no labelled words, the model has no languages.
    """
    sample = balanced_sample(
        docs.select("doc_id", F.col("lang").cast("string"), "text"), "lang", sample_size
    )
    sample = sample.withColumn(
        "seed", F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 1)
    )
    passages = map_chunks(
        sample, _sample_passages, "lang string, text string"
    ).toArrow()
    passages = passages.sort_by([("lang", "ascending"), ("text", "ascending")])
    languages, labels = np.unique(
        np.array(passages["lang"].to_pylist(), object), return_inverse=True
    )
    return _fit_crf(
        languages.tolist(),
        np.array(passages["text"].to_pylist(), object),
        labels,
        epochs,
        seed,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` for each row, predicted from its full text alone.

    ``score`` is the expected fraction of words in the predicted language. ``spans`` are runs of consecutive words in
    one language, as character offsets from ``start`` to ``end`` (exclusive). Texts that are null or have no letters get
    ``und`` with score 0, as do all texts if the model has no languages. Ties are broken by language name.
    Produces one output row per input row, without a shuffle.
    """

    def predict_chunk(chunk: pa.RecordBatch) -> ColumnarData:
        return {"doc_id": chunk["doc_id"], **model.label(to_strings(chunk["text"]))}

    return map_chunks(
        docs.select(F.col("doc_id").cast("bigint"), "text"),
        predict_chunk,
        PREDICTIONS_SCHEMA,
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: all the model's) with a score of at least ``min_score``."""
    allowed_languages = list(model.languages if languages is None else languages)

    def filter_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        predictions = model.label(to_strings(chunk["text"]))
        return chunk.filter(
            np.isin(predictions["lang_pred"], allowed_languages)
            & (predictions["score"] >= min_score)
        )

    return map_chunks(docs, filter_chunk, docs.schema)


class _Features:
    """Hashed features of each word type (distinct word).

    ``ids`` holds the feature indices, ``owners`` the word type of each feature, and ``types`` the type of each token.
    """

    def __init__(self, words: TokenizedTexts, lexicons: Sequence[np.ndarray]):
        vocab, self.types = factorize(words.hashes)
        token_indices = np.empty(len(vocab), np.int64)
        token_indices[self.types] = np.arange(len(self.types))
        starts = words.starts[token_indices]
        ends = words.ends[token_indices]
        type_ids = np.arange(len(vocab))
        templates = [(type_ids, vocab)]
        for length in AFFIX_LENGTHS:
            templates.append(
                (
                    type_ids,
                    words.hasher.spans(starts, np.minimum(starts + length, ends)),
                )
            )
            templates.append(
                (type_ids, words.hasher.spans(np.maximum(ends - length, starts), ends))
            )
        for length in NGRAM_LENGTHS:
            counts = np.maximum(ends - starts - length + 1, 0)
            ngram_starts = concat_ranges(starts, counts)
            templates.append(
                (
                    np.repeat(type_ids, counts),
                    words.hasher.spans(ngram_starts, ngram_starts + length),
                )
            )
        for lexicon in lexicons:
            matched_ids = np.flatnonzero(np.isin(vocab, lexicon, assume_unique=True))
            templates.append((matched_ids, np.zeros(len(matched_ids), np.uint64)))
        salts = mix64(np.arange(1, len(templates) + 1, dtype=np.uint64))
        hashes = np.concatenate(
            [values ^ salt for (_, values), salt in zip(templates, salts)]
        )
        self.ids = (hashes >> (64 - FEATURE_BITS)).view(np.int64)
        self.owners = np.concatenate([owners for owners, _ in templates])


def _sample_passages(chunk: pa.RecordBatch) -> ColumnarData:
    languages, passages = [], []
    for language, text, seed in zip(
        chunk["lang"].to_pylist(), to_strings(chunk["text"]), chunk["seed"].to_pylist()
    ):
        if LETTER_PATTERN.search(text):
            words, rng = TokenizedTexts([text]), np.random.default_rng(seed)
            n_words = len(words.starts)
            for first in rng.integers(
                n_words, size=min(PASSAGES_PER_DOCUMENT, n_words)
            ):
                last = min(first + rng.integers(MAX_PASSAGE_WORDS), n_words - 1)
                start, end = (
                    offset - words.text_starts[0]
                    for offset in (words.starts[first], words.ends[last])
                )
                languages.append(language)
                passages.append(text[start : min(end, start + MAX_PASSAGE_CHARS)])
    return {"lang": languages, "text": passages}


def _fit_crf(
    languages: list[str],
    passages: np.ndarray,
    labels: np.ndarray,
    epochs: int,
    seed: int,
) -> LanguageModel:
    """Fit the CRF by maximising the conditional likelihood of word labels in randomly concatenated passages."""
    n_labels = len(languages)
    rng = np.random.default_rng(seed)
    word_counts = (
        np.unique(hash_tokens(passages[labels == label])[0], return_counts=True)
        for label in range(n_labels)
    )
    lexicons = [words[counts >= LEXICON_MIN_COUNT] for words, counts in word_counts]
    weights = np.zeros((n_labels, 1 << FEATURE_BITS), np.float32)
    transitions = np.zeros((n_labels,) * 2, np.float32)
    model = LanguageModel(languages, weights, transitions, lexicons)
    # A word's score sums dozens of feature weights but only one transition, so transitions use a higher learning rate.
    weight_optimizer = Adagrad([weights], 0.05)
    transition_optimizer = Adagrad([transitions], 0.5)

    for _ in range(epochs):
        order = rng.permutation(len(passages))
        for start in range(0, len(order), PASSAGES_PER_STEP):
            batch = order[start : start + PASSAGES_PER_STEP]
            words = TokenizedTexts(passages[batch])
            passage_ids, features = bounds_to_segment_ids(words.bounds), _Features(
                words, lexicons
            )
            targets = labels[batch][passage_ids]
            is_start = np.diff(passage_ids // PASSAGES_PER_CHAIN, prepend=-1) != 0
            posterior = model.posterior(features, is_start)

            errors = posterior.marginals - (np.arange(n_labels)[:, None] == targets)
            feature_errors = (
                np.bincount(features.types, row)[features.owners] for row in errors
            )
            weight_optimizer.step(
                [
                    np.array(
                        [
                            np.bincount(features.ids, row, 1 << FEATURE_BITS)
                            for row in feature_errors
                        ],
                        "f",
                    )
                ]
            )
            transition_counts = np.bincount(
                (targets[:-1] * n_labels + targets[1:])[~is_start[1:]],
                minlength=n_labels**2,
            )
            transition_optimizer.step(
                [
                    posterior.expected_transitions()
                    - transition_counts.reshape(n_labels, n_labels)
                ]
            )
    return model
