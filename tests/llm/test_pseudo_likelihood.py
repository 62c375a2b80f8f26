import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tripmart.llm.pseudo_likelihood import (
    SQUARES,
    VOCABULARY,
    WEIGHTS,
    _StoredModel,
    score_documents,
)
from tripmart.llm.window_network import (
    N_SLOTS,
    N_WEIGHTS,
    PADDING_SLOT,
    WindowNetwork,
    windows,
)


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    return WindowNetwork(rng.integers(1, 50, N_SLOTS), rng.normal(0, 0.3, N_WEIGHTS))


def test_context_window_excludes_target_token_and_respects_text_boundaries():
    contexts = windows(np.array([1, 2, 3, 4]), np.array([0, 0, 0, 2]))
    assert np.where(contexts == PADDING_SLOT, 0, contexts).tolist() == [
        [0, 0, 2, 3],
        [0, 1, 3, 0],
        [1, 2, 0, 0],
        [0, 0, 0, 0],
    ]


def test_slot_probabilities_sum_to_one(network):
    contexts = np.tile([5, 9, PADDING_SLOT, 77], (N_SLOTS, 1))
    assert np.exp(
        network.log_probabilities(contexts, np.arange(N_SLOTS))
    ).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    contexts = rng.integers(20, size=(30, 4))
    slots = rng.integers(N_SLOTS, size=30)
    gradient = network.gradient(contexts, slots)
    initial_loss = -network.log_probabilities(contexts, slots).sum()
    network.weights += (delta := rng.normal(0, 1e-8, N_WEIGHTS))
    assert -network.log_probabilities(
        contexts, slots
    ).sum() - initial_loss == pytest.approx(gradient @ delta, rel=1e-3)


def test_untrained_model_matches_unigram_frequencies_for_full_vocabulary(spark):
    texts = [generate_text(400, n) for n in range(30)] + [generate_text(400, 0)]
    counts = Counter(word for text in texts for word in text.split())
    assert len(counts) > N_SLOTS
    documents = [(n % 30, text) for n, text in enumerate(texts)]
    scored_rows = score_documents(
        make_documents_df(spark, documents), epochs=0, block_tokens=3000
    ).collect()
    assert len(scored_rows) == len(documents)
    for row in scored_rows:
        expected = sum(
            math.log(counts[word] / counts.total())
            for word in texts[row.doc_id].split()
        )
        assert (row.n_tokens, row.log_likelihood) == (
            400,
            pytest.approx(expected, rel=1e-5),
        )


def test_shuffled_and_foreign_texts_have_highest_perplexity(spark):
    rng = random.Random(0)
    phrases = [generate_text(6, n) for n in range(30)]
    texts = [" ".join(rng.choices(phrases, k=25)) for _ in range(600)]
    texts += [" ".join(rng.sample(texts[0].split(), 150)), generate_text(150, 0, "bb")]
    scored_rows = (
        score_documents(make_documents_df(spark, enumerate(texts)))
        .orderBy("perplexity")
        .collect()
    )
    assert {row.doc_id for row in scored_rows[-2:]} == {600, 601}
    assert scored_rows[-3].perplexity < 20 and scored_rows[-2].perplexity > 180


def test_context_distinguishes_rarer_words_with_same_suffix(spark):
    # Synthetic texts: the frequent words outnumber the smallest network's slots, and two rarer words share a suffix.
    frequent_words = " ".join(f"w{i}" for i in range(N_SLOTS))
    texts = [frequent_words] * 61 + ["w1 w2 walking w3 w4", "w5 w6 talking w7 w8"] * 55
    texts += [
        "w1 w2 walking w3 w4",
        "w5 w6 talking w7 w8",
        "w1 w2 talking w3 w4",
        "w5 w6 walking w7 w8",
    ]
    scored_rows = (
        score_documents(make_documents_df(spark, enumerate(texts), 1), epochs=2)
        .orderBy("doc_id")
        .collect()
    )
    scores = [row.log_likelihood for row in scored_rows[-4:]]
    assert scores[0] > scores[2] + 1 and scores[1] > scores[3] + 1


@pytest.mark.parametrize("n_slots", [N_SLOTS + 1, 70_000])
def test_larger_network_has_normalized_probabilities_and_correct_gradient_step(n_slots):
    rng = np.random.default_rng(2)
    network = WindowNetwork.untrained(rng.integers(1, 50, n_slots), 0)
    network.weights = rng.normal(0, 0.3, len(network.weights))
    contexts = np.tile([5, n_slots - 1, PADDING_SLOT, 77], (n_slots, 1))
    assert np.exp(
        network.log_probabilities(contexts, np.arange(n_slots))
    ).sum() == pytest.approx(1)

    contexts = contexts[:30]
    slots = rng.integers(n_slots, size=30)
    gradient = network.gradient(contexts, slots)
    initial_loss = -network.log_probabilities(contexts, slots).sum()
    network.weights += (delta := rng.normal(0, 1e-8, len(gradient)))
    assert -network.log_probabilities(
        contexts, slots
    ).sum() - initial_loss == pytest.approx(gradient @ delta, rel=1e-3)
    expected = network.weights - 0.1 * gradient / np.sqrt(1 + gradient**2)
    network.descend(contexts, slots, np.ones_like(gradient), 0.1)
    np.testing.assert_allclose(network.weights, expected, atol=1e-5)


@pytest.mark.parametrize("size", [255, 256])
def test_batch_results_match_per_token_results(network, size):
    rng = np.random.default_rng(3)
    contexts = rng.integers(PADDING_SLOT, 200, size=(size, 4))
    slots = rng.integers(N_SLOTS, size=size)
    examples = list(zip(contexts[:, None], slots[:, None]))
    expected = np.concatenate(
        [network.log_probabilities(*example) for example in examples]
    )
    np.testing.assert_allclose(
        network.log_probabilities(contexts, slots), expected, rtol=1e-12
    )
    gradient = sum(network.gradient(*example) for example in examples)
    expected = network.weights - 0.1 * gradient / np.sqrt(1 + gradient**2)
    network.descend(contexts, slots, np.ones_like(gradient), 0.1)
    np.testing.assert_allclose(network.weights, expected, atol=1e-12)


def test_gradient_peak_memory_per_token_is_bounded():
    rng = np.random.default_rng(4)
    batch_size = 2048
    n_slots = 500_000
    network = WindowNetwork(
        np.ones(n_slots), rng.normal(0, 0.3, N_WEIGHTS).astype(np.float32)
    )
    contexts = rng.integers(1000, size=(batch_size, 4))
    slots = rng.integers(n_slots, size=batch_size)
    tracemalloc.start()
    try:
        network.gradient(contexts, slots)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1600 * batch_size


def test_squared_gradients_are_stored_only_during_training(spark, monkeypatch):
    stored_parts = []
    original_train = _StoredModel.train

    def train_spy(model, *args, **kwargs):
        original_train(model, *args, **kwargs)
        stored_parts.append({row.part for row in model._parts.select("part").collect()})

    monkeypatch.setattr(_StoredModel, "train", train_spy)
    assert (
        score_documents(
            make_documents_df(spark, [(n, generate_text(5, n)) for n in range(200)]),
            epochs=2,
        ).count()
        == 200
    )
    assert stored_parts == [{VOCABULARY, WEIGHTS, SQUARES}] * 5 + [
        {VOCABULARY, WEIGHTS}
    ]


def test_vocabulary_and_weights_are_not_collected_to_driver(spark, fetched):
    # Synthetic texts of 20,000 words, each frequent enough to get its own slot.
    texts = [" ".join(f"w{i}" for i in range(20_000))] * 6
    scored_rows = score_documents(
        make_documents_df(spark, enumerate(texts)), block_tokens=30_000
    ).collect()
    assert sum(table.nbytes for table in fetched) < 50_000
    assert [row.n_tokens for row in scored_rows] == [20_000] * 6
    assert [row.perplexity for row in scored_rows] == pytest.approx(
        [scored_rows[0].perplexity] * 6
    )


def test_handles_corpus_without_tokens(spark):
    scored_rows = score_documents(
        make_documents_df(spark, [(1, None), (2, " ")])
    ).collect()
    assert sorted(map(tuple, scored_rows)) == [(1, 0, 0.0, None), (2, 0, 0.0, None)]


def test_handles_edge_case_rows(odd_docs):
    scored_rows = score_documents(odd_docs).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    assert sorted(tuple(row) for row in scored_rows if not row.n_tokens) == [
        (n, 0, 0.0, None) for n in (2, 3, 4)
    ]
    assert all(1 < row.perplexity < math.inf for row in scored_rows if row.n_tokens)


def test_handles_empty_input(no_docs):
    assert score_documents(no_docs).collect() == []
