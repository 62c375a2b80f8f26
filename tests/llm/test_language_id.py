import itertools

import numpy as np
import pytest

from tests.comparison import rows
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, make_documents_df, generate_text
from tripmart.llm.chains import ChainPosterior
from tripmart.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tripmart.llm.training import balanced_sample


@pytest.fixture(scope="module")
def labelled(spark):
    langs = ["aa"] * 200 + ["bb"] * 40 + ["cc"] * 40
    return make_documents_df(
        spark, [(n, generate_text(80, n, lang), lang) for n, lang in enumerate(langs)]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(3, 6))
    transitions = rng.normal(size=(3, 3))
    is_start = np.arange(6) % 4 == 0
    marginals = np.zeros((3, 6))
    transition_counts = np.zeros((3, 3))
    for path in itertools.product(range(3), repeat=6):
        steps = [(path[i - 1], path[i]) for i in range(6) if not is_start[i]]
        weight = np.exp(
            emissions[path, range(6)].sum() + sum(transitions[step] for step in steps)
        )
        marginals[path, range(6)] += weight
        for step in steps:
            transition_counts[step] += weight
    posterior = ChainPosterior(emissions, transitions, is_start)
    total = marginals[:, 0].sum()
    assert posterior.marginals == pytest.approx(marginals / total, abs=1e-5)
    assert posterior.expected_transitions() == pytest.approx(
        transition_counts / total, abs=1e-5
    )


def test_evidence_propagates_across_many_segments():
    emissions = np.zeros((2, 1500))
    emissions[0, 700] = 3
    marginals = ChainPosterior(
        emissions, 25 * np.eye(2), np.arange(1500) == 0
    ).marginals
    assert marginals[0] == pytest.approx(1 / (1 + np.exp(-3)), abs=1e-4)


def test_identifies_language_of_unseen_texts(spark, model):
    records = [
        (n, generate_text(4 + n % 30, 1000 + n, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 30)
    ]
    predictions_df = identify_languages(
        make_documents_df(spark, records).drop("lang"), model
    )
    assert rows(predictions_df.select("doc_id", "lang_pred")) == rows(
        [(doc_id, lang) for doc_id, _, lang in records]
    )
    assert (model.transitions.argmax(axis=1) == range(3)).all()


def test_splits_code_switched_text_at_language_boundaries(spark, model):
    parts = [
        generate_text(10, 1, "bb"),
        generate_text(30, 2, "cc"),
        generate_text(10, 3, "aa"),
    ]
    result = identify_languages(
        make_documents_df(spark, [(1, text := ". ".join(parts))]), model
    ).first()
    assert [(span.lang, text[span.start : span.end]) for span in result.spans] == list(
        zip(["bb", "cc", "aa"], parts)
    )
    assert (result.lang_pred, result.score) == ("cc", pytest.approx(0.6, abs=0.03))


def test_sample_is_bounded_and_balanced(labelled):
    assert rows(balanced_sample(labelled, "lang", 60).groupBy("lang").count()) == [
        ("aa", 20),
        ("bb", 20),
        ("cc", 20),
    ]


def test_edge_case_rows(odd_docs, model):
    predictions = identify_languages(odd_docs, train_language_model(odd_docs)).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    } == {(2, 0), (3, 0), (4, 0), (5, 0)}
    prose_df = odd_docs.filter("doc_id IS NULL OR doc_id NOT IN (6, 8, 9)")
    assert rows(filter_by_language(prose_df, model, ["bb", "cc"])) == rows(
        prose_df.filter("lang IN ('bb', 'cc')")
    )


def test_empty_input_and_untrained_model(no_docs, odd_docs):
    untrained_model = train_language_model(no_docs)
    assert identify_languages(no_docs, untrained_model).collect() == []
    assert {
        row.lang_pred for row in identify_languages(odd_docs, untrained_model).collect()
    } == {"und"}
