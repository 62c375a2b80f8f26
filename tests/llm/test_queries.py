"""Test the predefined queries against the sample tables."""

import zlib
from importlib import resources

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tripmart.llm import queries
from tripmart.llm.tables import read_table


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_source_mix_targets_match_reference_sql_and_are_met_within_tolerance(
    spark, data_dir
):
    conn = duckdb.connect()
    mix_df = queries.source_mix(spark, data_dir)
    conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    reference_sql = (
        resources.files("tripmart.llm").joinpath("source_targets.sql").read_text()
    )
    assert_same_rows(mix_df.drop("taken"), conn.sql(reference_sql).fetchall())
    assert mix_df.filter("taken > 3 * size").isEmpty()
    for _, target, sampled_size in (
        mix_df.groupBy("source_size", "target").sum("taken").collect()
    ):
        assert sampled_size == pytest.approx(target, rel=0.1)


def test_language_detection_accuracy_on_held_out_documents(spark, data_dir):
    docs_df = read_table(spark, data_dir, "documents")
    predictions = (
        queries.document_languages(spark, data_dir).join(docs_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    is_correct = [row.lang_pred == row.lang for row in predictions if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_quality_classifier_recall_on_held_out_documents(spark, data_dir):
    labels_df = read_table(spark, data_dir, "labels")
    predictions_df = (
        queries.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    recalls = (
        predictions_df.groupBy("quality")
        .agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
        .collect()
    )
    assert len(recalls) == 2 and all(recall >= 0.8 for _, recall in recalls)


def test_packed_lengths_match_document_token_counts(spark, data_dir, tokenizer_dir):
    packed_lengths_df = (
        queries.packed_pieces(spark, data_dir)
        .groupBy("doc_id")
        .agg(F.sum("length") - 1)
    )
    assert_same_rows(
        packed_lengths_df,
        queries.document_tokens(spark, data_dir).select("doc_id", "n_tokens"),
    )
