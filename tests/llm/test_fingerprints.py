from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tripmart.llm.fingerprints import (
    PADDING,
    Anchors,
    SyncmerScheme,
    compare_texts,
    fingerprint_documents,
)
from tripmart.llm.words import SpanHasher, to_code_points

SMALL_SCHEME = SyncmerScheme(k=7, s=3)
TEXTS_STRATEGY = st.lists(st.text("abc é😀", max_size=40), max_size=4)


def is_closed_syncmer(kmer, s):
    smer_hashes = [
        SpanHasher(to_code_points(kmer[i : i + s])).windows(s)[0] >> 32
        for i in range(len(kmer) - s + 1)
    ]
    return min(smer_hashes) in (smer_hashes[0], smer_hashes[-1])


@settings(deadline=None, database=None, max_examples=50)
@given(TEXTS_STRATEGY)
def test_anchors_are_closed_syncmers_and_encoding_round_trips(texts):
    anchors = SMALL_SCHEME.anchors(texts)
    for text, start, end in zip(
        texts, anchors.bounds[:-1], anchors.bounds[1:], strict=True
    ):
        padded = text and PADDING * 4 + text + PADDING * 4
        expected = [
            i
            for i in range(len(padded) - 6)
            if i == 0 or is_closed_syncmer(padded[i : i + 7], 3)
        ]
        assert (
            anchors.positions[start:end].tolist() == expected
            and np.diff(expected).max(initial=0) <= 4
        )
    decoded = Anchors.decode(anchors.encode())
    assert all(
        np.array_equal(*pair)
        for pair in zip(vars(decoded).values(), vars(anchors).values())
    )


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_match_returns_anchor_jaccard_similarity_and_shared_spans(texts):
    other_texts = [
        text[len(text) // 3 :] + other for text, other in zip(texts, reversed(texts))
    ]
    similarities, spans = SMALL_SCHEME.match(
        SMALL_SCHEME.anchors(texts), SMALL_SCHEME.anchors(other_texts)
    )
    for text, other, similarity, shared_spans in zip(
        texts, other_texts, similarities, spans.to_pylist(), strict=True
    ):
        left, right = (
            Counter(SMALL_SCHEME.anchors([value]).hashes.tolist())
            for value in (text, other)
        )
        assert similarity == pytest.approx(
            (left & right).total() / (left | right).total() if text or other else 1
        )
        for span in shared_spans:
            assert (
                text[span["start"] :][: span["length"]]
                == other[span["other_start"] :][: span["length"]]
                != ""
            )


def test_reports_both_offsets_of_moved_passage(spark):
    passage = generate_text(60, 1)
    prefix = generate_text(30, 2, "bb")
    other_prefix = generate_text(70, 3, "cc")
    docs_df = make_documents_df(spark, [(1, prefix + passage)]).withColumn(
        "revision", F.lit(other_prefix + passage + "!")
    )
    match = compare_texts(docs_df, ["revision"]).first().revision
    (span,) = match.spans
    assert span.other_start - span.start == len(other_prefix) - len(prefix)
    assert span.length > len(passage) - 60 and 0.15 < match.likeness < 0.5


def test_edge_case_rows(odd_docs):
    expected = [
        (doc_id, SyncmerScheme().anchors([text or ""]).encode()[0])
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert rows(fingerprint_documents(odd_docs).drop("n_anchors")) == rows(expected)
    assert [doc_id for doc_id, fingerprint in expected if not fingerprint] == [2, 3]
    self_match_df = compare_texts(
        odd_docs.withColumn("again", F.col("text")), ["again"]
    )
    assert rows(self_match_df.select("again.likeness")) == [(1.0,)] * len(
        EDGE_CASE_ROWS
    )


def test_empty_input(no_docs):
    assert fingerprint_documents(no_docs).collect() == []
