import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.comparison import rows
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    generate_text,
    split_words,
)
from tripmart.llm import near_duplicates
from tripmart.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from tripmart.llm.weighted_minhash import compute_minhash_signature
from tripmart.llm.words import mix64


def brute_force_clusters(texts):
    """Label each text with the smallest index in its cluster, using all-pairs weighted Jaccard similarity."""
    shingle_counts = {}
    for text in texts:
        tokens = split_words(text)
        shingle_counts[text] = Counter(
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))
        )
    doc_freq = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    idf = {
        shingle: math.sqrt(1 + math.log((1 + len(shingle_counts)) / (1 + count)))
        for shingle, count in doc_freq.items()
    }
    weighted_sets = [
        {
            shingle: count * idf[shingle]
            for shingle, count in shingle_counts[text].items()
        }
        for text in texts
    ]
    labels = list(range(len(texts)))
    for (left_idx, left), (right_idx, right) in itertools.combinations(
        enumerate(weighted_sets), 2
    ):
        intersection = sum(
            min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
        )
        if intersection >= 0.8 * (
            sum(left.values()) + sum(right.values()) - intersection
        ):
            min_label, max_label = sorted((labels[left_idx], labels[right_idx]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def test_minhash_collision_rate_approximates_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    elements = mix64(np.arange(1, 901, dtype=np.uint64))
    weights = rng.uniform(0.2, 9, 900)
    for sigma in (0.1, 0.4, 1.5):
        perturbed = weights * np.exp(rng.normal(0, sigma, 900))
        collision_rate = np.mean(
            compute_minhash_signature(elements, weights, 600)
            == compute_minhash_signature(elements, perturbed, 600)
        )
        assert collision_rate == pytest.approx(
            np.minimum(weights, perturbed).sum() / np.maximum(weights, perturbed).sum(),
            abs=0.06,
        )


@pytest.mark.parametrize(
    "settings",
    [
        NearDuplicateSettings(),
        NearDuplicateSettings(block_bytes=30_000, tile_shingles=600),
    ],
)
def test_clusters_match_brute_force(spark, settings):
    rng, texts = random.Random(0), []
    for seed, n_variants in enumerate([0, 1, 8, 40] * 4):
        variants = [generate_text(rng.choice([30, 80, 150]), seed)]
        for _ in range(n_variants):
            variants.append(
                replace_random_words(
                    rng.choice(variants[-4:]), rng.randint(0, 4), rng.randrange(10**6)
                )
            )
        texts += variants
    texts += [
        generate_text(60, 100 + n) + " " + generate_text(60, 99) for n in range(10)
    ]
    rng.shuffle(texts)
    labels = brute_force_clusters(texts)
    assert 30 < len(set(labels)) < len(texts) - 50
    expected = [
        (doc_id, label, labels.count(label)) for doc_id, label in enumerate(labels)
    ]
    assert rows(
        find_near_duplicates(make_documents_df(spark, enumerate(texts)), settings)
    ) == rows(expected)


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    probe_counts = []
    original_verify = near_duplicates._verify

    def verify_spy(workspace, members_df, *args):
        probe_counts.append(members_df.filter("probe").count())
        return original_verify(workspace, members_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    variants = [
        (doc_id, replace_random_words(generate_text(400, 0), 1, doc_id))
        for doc_id in range(1200)
    ]
    assert drop_near_duplicates(make_documents_df(spark, variants)).select(
        "doc_id"
    ).collect() == [(0,)]
    assert sum(probe_counts) < len(variants) / 3


def test_edge_case_rows(odd_docs):
    uppercase_df = odd_docs.filter("doc_id IN (6, 7)").selectExpr(
        "doc_id * 10", "upper(text) || '!'", *odd_docs.columns[2:]
    )
    docs_df = odd_docs.union(uppercase_df)
    singletons = [(doc_id, doc_id, 1) for doc_id in (1, 4, 5, 8, 9, None, -5)]
    duplicates = [
        (1, 1, 2),
        (1, 1, 2),
        (2, 2, 2),
        (3, 2, 2),
        (6, 6, 2),
        (60, 6, 2),
        (7, 7, 2),
        (70, 7, 2),
    ]
    assert rows(find_near_duplicates(docs_df)) == rows(singletons + duplicates)
    assert rows(drop_near_duplicates(docs_df)) == rows(
        odd_docs.filter("NOT doc_id <=> 3").distinct()
    )


def test_empty_input(no_docs):
    assert find_near_duplicates(no_docs).collect() == []
