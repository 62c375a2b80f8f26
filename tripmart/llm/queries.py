"""Predefined queries. Each applies one operator, with its default parameters, to a full table in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import (
    language_id,
    line_dedup,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    pseudo_likelihood,
    quality,
    token_counts,
)
from tripmart.llm.tables import read_table
from tripmart.llm.training import held_out
from tripmart.llm.workspace import keep
from tripmart.sources.scratch import create_scratch_folder

TOKEN_CACHE_SETTING = "spark.tripmart.llm.tokenCache"
TOKEN_LIMIT = 1024
QUALITY_CUTOFF = 0.3
QUERY_ID_STRIDE = 50


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with near-duplicates of earlier lines in the corpus removed."""
    return line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights cycling through 5, 2 and 1."""
    sizes = mixing.measure_documents(read_table(spark, data_dir, "documents"))
    sizes = keep(sizes.withColumn("row_id", F.monotonically_increasing_id()))
    sampling_plan = mixing.with_sampling_rates(
        sizes, mixing.compute_sampling_rates(sizes)
    )
    sampled_sizes = (
        mixing.explode_copies(sampling_plan)
        .groupBy("row_id")
        .agg(F.sum("size").alias("taken"))
    )
    return sampling_plan.join(sampled_sizes, "row_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).alias("taken"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    return packing.pack_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "seed_score",
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts. Uses an empty cache unless :data:`TOKEN_CACHE_SETTING` is set."""
    cache_dir = spark.conf.get(TOKEN_CACHE_SETTING, None) or create_scratch_folder(
        spark
    )
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), cache_dir
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicates.find_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's masked pseudo-likelihood under a network trained on the corpus."""
    return pseudo_likelihood.score_documents(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained without the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language_id.identify_languages(
        docs, language_id.train_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out(), "lang_pred", "score", F.size("spans").alias("n_spans")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality, using a model trained without the holdout labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    scores = quality.score_quality(
        docs, quality.train_quality_model(docs, labels.filter(~held_out()))
    )
    predicted_label = (F.col("score") >= QUALITY_CUTOFF).cast("int")
    return scores.select(
        "doc_id", held_out(), "score", predicted_label.alias("predicted")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors),
        vectors.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0),
    )
