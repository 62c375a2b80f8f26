"""Token counting with a cache keyed by content hash, so the same tokenizer never encodes a text twice."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.batches import ColumnarData, map_chunks, to_strings
from tripmart.llm.tokenizer import Tokenizer
from tripmart.llm.workspace import Workspace, keep
from tripmart.operators.joins import broadcast_if_small
from tripmart.sources.files import exists, parquet_writer
from tripmart.sources.inputs import create_dataframe, read_with_schema

CACHE_SCHEMA = {"digest": "binary", "n_tokens": "bigint"}


def count_tokens(
    docs: DataFrame, cache_dir: str, tokenizer: Tokenizer | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 ``n_bytes``, ``n_tokens``, and whether the count was already ``cached``.

    The SHA-256 digest of each text is joined to the counts stored under ``cache_dir`` for this tokenizer version.
    Each distinct cache miss is encoded once, in full, and its count is appended to the cache. Runs can share a
    cache, even concurrently: duplicate cache entries are deduplicated on read.

    Texts are normalized only in ways that cannot change a count: null becomes the empty string, which has no tokens,
    and invalid UTF-8 bytes become replacement characters. Every input row produces one output row, including
    duplicates and rows with a null id.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer or Tokenizer.from_file()
    cache_path = f"{cache_dir.rstrip('/')}/tokenizer={tokenizer.version}"
    normalized_text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    texts_df = docs.select("doc_id", normalized_text.alias("text")).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    digests_df = keep(
        texts_df.select(
            "doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), "digest"
        )
    )

    with Workspace(spark) as workspace:
        joined_df = (
            digests_df.select("digest")
            .distinct()
            .join(_read_cache(spark, cache_path), "digest", "left")
        )
        lookup_df = workspace.store(
            joined_df.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
        )
        counts_df = lookup_df.filter("n_tokens IS NOT NULL").withColumn(
            "cached", F.lit(True)
        )
        misses_df, n_misses = workspace.store_with_total(
            lookup_df.filter("n_tokens IS NULL").select("digest"), F.count("*")
        )
        if n_misses:
            # Duplicates are dropped before the shuffle. With few misses, Spark filters out cache hits even earlier.
            uncached_df = (
                texts_df.drop("doc_id")
                .dropDuplicates(["digest"])
                .join(broadcast_if_small(misses_df), "digest", "semi")
            )
            new_counts_df = workspace.store(_encode(uncached_df, tokenizer))
            parquet_writer(new_counts_df).mode("append").save(cache_path)
            counts_df = counts_df.unionByName(
                new_counts_df.withColumn("cached", F.lit(False))
            )
        counts_df = keep(counts_df)
    return digests_df.join(counts_df, "digest").select(
        "doc_id", "n_bytes", "n_tokens", "cached"
    )


def _read_cache(spark: SparkSession, path: str) -> DataFrame:
    return (
        read_with_schema(spark, path, CACHE_SCHEMA)
        if exists(spark, path)
        else create_dataframe(spark, [], CACHE_SCHEMA)
    )


def _encode(texts_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    def count_chunk_tokens(chunk: pa.RecordBatch) -> ColumnarData:
        return {
            "digest": chunk["digest"],
            "n_tokens": np.diff(tokenizer.encode(to_strings(chunk["text"]))[1]),
        }

    return map_chunks(texts_df, count_chunk_tokens, "digest binary, n_tokens bigint")
