import math

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tripmart.llm.neighbours import build_index, measure_recall, search
from tripmart.sources.inputs import create_dataframe

VECTORS_SCHEMA = {"vec_id": "bigint", "embedding": "array<double>"}


def test_recall_against_brute_force_with_dense_cluster_and_duplicate_vectors(
    spark, tmp_path
):
    matrix = np.random.default_rng(0).normal(size=(4000, 48))
    matrix[:600] = matrix[0] + 0.05 * matrix[600:1200]
    matrix[3000:] = matrix[3000]
    vectors_df = create_dataframe(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    build_index(vectors_df, shard_rows=1500).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    assert index_df.selectExpr(
        "sum(size(vec_ids))", "count(DISTINCT shard)", "max(level) > 0"
    ).first() == (4000, 3, True)

    hits_df = search(index_df, queries_df, block_rows=50)
    hits = hits_df.orderBy("query_id", "rank").collect()
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    assert [hit.rank for hit in hits] == [1, 2, 3, 4, 5] * 80
    assert all(
        abs(hit.score - normalized[hit.query_id] @ normalized[hit.vec_id]) <= 1e-14
        for hit in hits
    )
    ground_truth = set()
    for query_id in range(0, 4000, 50):
        ranked_ids = np.argsort(
            -(normalized * normalized[query_id]).sum(axis=1), kind="stable"
        )
        ground_truth |= {
            (query_id, vec_id) for vec_id in ranked_ids[ranked_ids != query_id][:5]
        }
    recall = np.mean([(hit.query_id, hit.vec_id) in ground_truth for hit in hits])
    assert recall >= 0.98 and measure_recall(
        index_df, queries_df, hits_df
    ) == pytest.approx(recall)


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    records = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (4, [2.0, 0.0]),
        (3, [1e300, 0.0]),
        (2, [0.0, -1e-300]),
    ]
    records += [
        (5, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_conflicting_columns(
        create_dataframe(spark, records, VECTORS_SCHEMA)
    )
    hits_df = search(
        build_index(vectors_df),
        vectors_df.filter("vec_id IS NULL OR vec_id NOT IN (3, 4)"),
    )
    assert sorted(map(tuple, hits_df.collect())) == [
        (1, 1, 3, 1.0),
        (1, 2, 4, 1.0),
        (1, 3, 2, 0.0),
        (2, 1, 1, 0.0),
        (2, 2, 3, 0.0),
        (2, 3, 4, 0.0),
    ]


def test_empty_input(spark):
    empty_df = create_dataframe(spark, [], VECTORS_SCHEMA)
    assert search(build_index(empty_df), empty_df).collect() == []
