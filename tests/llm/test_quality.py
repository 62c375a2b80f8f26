import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text, words
from tripmart.llm import quality
from tripmart.llm.words import TokenizedTexts
from tripmart.sources.inputs import create_dataframe

LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int"}

# Transforms that produce synthetic, deliberately corrupted text.
TEXT_CORRUPTIONS = [
    lambda tokens: " | ".join(tokens),
    lambda tokens: "!! ".join(tokens).upper(),
    lambda tokens: " ".join([tokens[0]] * len(tokens)),
]


def test_distinguishes_corrupted_text_from_prose_on_held_out_data(spark):
    texts = [
        (
            TEXT_CORRUPTIONS[n % 3](words(20 + n % 50, n))
            if n % 4 == 0
            else generate_text(20 + n % 50, n)
        )
        for n in range(500)
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    labels = [(n, int(n % 4 > 0)) for n in range(400)]
    model = quality.train_quality_model(
        docs_df, create_dataframe(spark, labels, LABELS_SCHEMA), sample_size=300
    )
    scored_rows = quality.score_quality(
        docs_df.filter("doc_id >= 400"), model
    ).collect()
    assert (
        np.mean([(row.score >= 0.5) == (row.doc_id % 4 > 0) for row in scored_rows])
        >= 0.97
    )


def test_word_vectors_sum_neighbour_index_vectors_across_partitions(spark):
    texts = [generate_text(7, n) + ", THE 12" for n in range(20)] + ["alone"]
    sums = np.zeros((quality.N_BUCKETS, quality.DIMENSIONS))
    for text in texts:
        tokens = TokenizedTexts([text], symbols=True)
        for i, bucket in enumerate(quality.assign_buckets(tokens)):
            for neighbour_hash in [
                *tokens.hashes[max(i - 2, 0) : i],
                *tokens.hashes[i + 1 : i + 3],
            ]:
                for hash_byte in int(neighbour_hash).to_bytes(8, "little")[:4]:
                    sums[bucket, hash_byte % 128] += 1 if hash_byte >= 128 else -1
    signed_sqrt = np.sign(sums) * np.sqrt(np.abs(sums))
    expected = signed_sqrt / np.maximum(
        np.linalg.norm(signed_sqrt, axis=1, keepdims=True), 1
    )
    assert np.allclose(
        quality.train_word_vectors(make_documents_df(spark, enumerate(texts))),
        expected,
        atol=1e-6,
    )


def test_temperature_scaling_calibrates_overfitted_network():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(3000, 40))
    labels = (rng.random(3000) < np.where(features[:, 0] > 0, 0.8, 0.2)).astype(float)
    network = quality.fit_classifier(features[:1000], labels[:1000])
    logits = network.layers(features[1000:])[2]
    test_labels = labels[1000:]
    raw_loss, calibrated_loss = (
        (np.logaddexp(0, z) - test_labels * z).mean()
        for z in (logits, logits / network.temperature)
    )
    assert network.temperature > 1 and calibrated_loss < min(raw_loss, np.log(2))


def test_handles_edge_case_rows(spark, odd_docs):
    labels_df = create_dataframe(
        spark,
        [(1, 1), (1, 0), (2, 0), (5, 0), (6, None), (7, 1), (None, 1), (99, 0)],
        LABELS_SCHEMA,
    )
    scored_rows = quality.score_quality(
        odd_docs, quality.train_quality_model(odd_docs, labels_df)
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert dict(scored_rows)[2] == pytest.approx(dict(scored_rows)[3])


def test_handles_empty_documents_and_labels(spark, no_docs, odd_docs):
    model = quality.train_quality_model(
        no_docs, create_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert quality.score_quality(no_docs, model).collect() == []
    assert {row.score for row in quality.score_quality(odd_docs, model).collect()} == {
        0.5
    }
