import random
from fractions import Fraction

import pytest

from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    generate_text,
    split_words,
)
from tripmart.llm import line_dedup, workspace
from tripmart.llm.line_dedup import dedup_lines, remove_repeated_lines


def brute_force_dedup(texts, threshold):
    seen_sets, results = [], []
    for doc_id, text in enumerate(texts):
        lines, removed_lines = text.split("\n"), []
        for line_no, line in enumerate(lines):
            if word_set := set(split_words(line)):
                if any(
                    len(word_set & other) >= threshold * len(word_set | other)
                    for other in seen_sets
                ):
                    removed_lines.append(line_no)
                seen_sets.append(word_set)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed_lines
        )
        results.append((doc_id, deduped_text, len(lines), removed_lines))
    return results


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_dedup_matches_brute_force(spark, threshold):
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(150)]
    base_lines = [
        rng.sample(vocabulary, rng.choice([1, 2, 4, 5, 9, 20, 45])) for _ in range(40)
    ]

    def make_variant():
        sampled_words = [word for word in rng.choice(base_lines) if rng.random() > 0.1]
        return " ".join(sampled_words + rng.choices(vocabulary, k=rng.randint(0, 3)))

    texts = [
        "\n".join(make_variant() for _ in range(rng.randint(1, 8))) for _ in range(130)
    ]
    result_df = dedup_lines(
        make_documents_df(spark, enumerate(texts)), float(threshold)
    )
    assert rows(result_df) == rows(brute_force_dedup(texts, threshold))


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    texts = [
        "a b c d",
        "A, b. C d e!",
        "keep this\nb c d e\n---\n---",
        "a b c",
        "B_c d—Ē2é e",
    ]
    assert rows(
        dedup_lines(make_documents_df(spark, enumerate(texts))).select("doc_id", "text")
    ) == [
        (0, "a b c d"),
        (1, ""),
        (2, "keep this\n---\n---"),
        (3, "a b c"),
        (4, ""),
    ]


def test_tokenization_is_independent_of_separators_and_line_length(spark):
    long_line = " ".join(f"ž{n}é" for n in range(30_000))
    texts = [
        "naïve кот ٣x 𐐨b",
        "  NAÏVE,\tКот   ٣x\u00a0𐐀b\r",
        "   ",
        " , ",
        long_line,
        long_line.replace(" ", "; "),
    ]
    result_df = dedup_lines(make_documents_df(spark, enumerate(texts)), threshold=1.0)
    assert rows(result_df.filter("size(removed_lines) > 0").select("doc_id")) == [
        (1,),
        (5,),
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_verify = line_dedup._SimilarityJoin._verified

    def verify_spy(join, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_verify(join, pairs_df)

    monkeypatch.setattr(line_dedup._SimilarityJoin, "_verified", verify_spy)
    variants = [
        (doc_id, replace_random_words(generate_text(40, 0), 1, doc_id))
        for doc_id in range(1500)
    ]
    assert remove_repeated_lines(make_documents_df(spark, variants)).select(
        "doc_id"
    ).collect() == [(0,)]
    assert sum(pair_counts) < 30 * len(variants)


def test_preserves_line_numbers_in_long_documents(spark):
    duplicate_line_nos = {0, 62, 63, 64, 127, 199}
    first_text = "\n".join(f"a{line_no}" for line_no in range(200))
    second_text = "\n".join(
        f"{'a' if line_no in duplicate_line_nos else 'b'}{line_no}"
        for line_no in range(200)
    )
    texts = [first_text, second_text, first_text + "\n", first_text + "\nnew"]
    docs_df = make_documents_df(spark, enumerate(texts))
    assert rows(dedup_lines(docs_df)) == rows(brute_force_dedup(texts, Fraction(4, 5)))
    assert rows(remove_repeated_lines(docs_df).select("doc_id")) == [(0,), (1,), (3,)]


def test_cluster_and_removal_plans_avoid_sorting_all_lines(spark, monkeypatch):
    plans, original_write = {}, workspace._write

    def write_spy(df, location):
        plans[frozenset(df.columns), location] = (
            df._jdf.queryExecution().executedPlan().toString()
        )
        return original_write(df, location)

    monkeypatch.setattr(workspace, "_write", write_spy)
    dedup_lines(make_documents_df(spark, enumerate(["a b", "a b"])))
    (cluster_plan,) = (
        plan
        for (columns, _), plan in plans.items()
        if columns == {"line"} and "anchor" in plan
    )
    (removal_plan,) = (
        plan for (columns, _), plan in plans.items() if "removed_lines" in columns
    )
    assert "Sort" not in cluster_plan
    assert "Join [doc_order" not in removal_plan


def test_sorts_only_candidate_duplicate_lines(spark):
    texts = [" ".join(f"w{n}x{position}" for position in range(8)) for n in range(50)]
    docs_df = make_documents_df(spark, enumerate([*texts, texts[3].upper(), texts[3]]))
    keyed_df = docs_df.selectExpr(
        "struct(text) AS row", "doc_id AS doc_order", "0L AS doc_hash"
    )
    with workspace.Workspace(spark) as ws:
        lines_df = ws.store(line_dedup._build_word_sets(keyed_df))
        groups_df, duplicates_df = line_dedup._group_identical_sets(lines_df, ws)
        assert rows(groups_df.select("doc_order", "copies")) == [(3, 3)]
        assert rows(lines_df.join(duplicates_df, "line").select("doc_order")) == [
            (50,),
            (51,),
        ]


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 5)])
def test_lines_match_across_size_buckets(spark, threshold):
    size_pairs = [
        (min_size, int(min_size / threshold) + extra)
        for min_size in range(1, 70)
        for extra in (0, 1)
    ]
    texts = [
        " ".join(f"w{n}x{position}" for position in range(size))
        for n, pair in enumerate(size_pairs)
        for size in pair
    ]
    result_df = dedup_lines(
        make_documents_df(spark, enumerate(texts)), float(threshold)
    )
    assert rows(result_df) == rows(brute_force_dedup(texts, threshold))


def test_join_excludes_pairs_with_very_different_sizes(spark):
    sizes_df = spark.range(3).selectExpr("id AS line", "array(15, 16, 100)[id] AS size")
    sets_df = sizes_df.selectExpr(
        "*", "array(7) AS prefix", "0L AS low_bits", "0L AS high_bits"
    )
    join = line_dedup._SimilarityJoin(None, sets_df, Fraction(4, 5))
    pairs_df = (
        join._sized_probes(sets_df)
        .alias("a")
        .join(join._sized_index(sets_df).alias("b"), "word")
    )
    assert rows(
        pairs_df.filter("a.line != b.line").selectExpr(
            "a.size AS larger", "b.size AS smaller"
        )
    ) == [(16, 15)]


def test_edge_case_rows(odd_docs):
    result_df = remove_repeated_lines(
        odd_docs.union(odd_docs.filter("doc_id = 7").replace(7, 70, "doc_id"))
    )
    assert result_df.columns == odd_docs.columns and len(EDGE_CASE_ROWS) == len(
        actual := rows(result_df)
    )
    assert actual == rows(odd_docs)


def test_empty_input(no_docs):
    assert dedup_lines(no_docs).collect() == []
