from collections import Counter

import pytest

from tests.comparison import rows
from tests.llm.corpus import make_documents_df, generate_text
from tripmart.llm.mixing import measure_documents, mix_sources, compute_sampling_rates


def make_corpus_df(spark, doc_counts, partitions=3):
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return make_documents_df(
        spark,
        [(n, generate_text(10, n), "aa", source) for n, source in enumerate(sources)],
        partitions,
    )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # Of 1,000 words, 'B' would get 385 but is capped at 30. The null source would then get 606 but is capped at 450.
    docs_df = make_corpus_df(spark, {"B": 1, "a": 40, "b": 44, None: 15})
    targets = {
        row.source: row.target
        for row in compute_sampling_rates(measure_documents(docs_df)).collect()
    }
    assert targets == pytest.approx(
        {"B": 30, "a": 520 * 2 / 3, "b": 520 / 3, None: 450}
    )


def test_repeat_count_is_stochastically_rounded_sampling_rate(spark):
    doc_counts = {"hot": 1500, "small": 300, "unlisted": 200}
    weights = {"hot": 1325, "small": 675}
    mixed_rows = rows(
        mix_sources(make_corpus_df(spark, doc_counts), weights).select(
            "source", "doc_id"
        )
    )
    repeat_counts = Counter(mixed_rows)
    assert {
        count for (source, _), count in repeat_counts.items() if source == "small"
    } == {2, 3}
    assert {
        count for (source, _), count in repeat_counts.items() if source == "hot"
    } == {1}
    assert Counter(source for source, _ in mixed_rows) == pytest.approx(
        weights, rel=0.005
    )
    assert mixed_rows == rows(
        mix_sources(make_corpus_df(spark, doc_counts, partitions=7), weights).select(
            "source", "doc_id"
        )
    )


def test_edge_case_rows(odd_docs):
    sizes = {row.doc_id: row.size for row in measure_documents(odd_docs).collect()}
    assert [sizes[doc_id] for doc_id in (2, 3, 4, 5, 7, 9)] == [0, 0, 0, 3, 60_000, 8]
    mixed_df = mix_sources(odd_docs)
    repeat_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert mixed_df.columns == odd_docs.columns and set(rows(mixed_df)) <= set(
        rows(odd_docs)
    )
    assert (
        repeat_counts[1],
        repeat_counts[3],
        repeat_counts[None],
        repeat_counts[2],
    ) == (9, 3, 3, 0)


def test_empty_input(no_docs):
    assert mix_sources(no_docs).collect() == []
