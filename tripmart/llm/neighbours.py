"""Approximate nearest neighbour search by cosine similarity, using one small-world graph per shard.

The index is a regular table with one row per node, so it can be persisted, reloaded and searched later. Queries are
sent to every shard in blocks, the candidate nodes are scored exactly, and the per-shard top results are merged.

A row is ignored, as both query and candidate, if its ``vec_id`` is null or its ``embedding`` is null, empty, all zeros,
or contains a null or non-finite component. Vectors are only compared with vectors of the same dimensionality.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.batches import (
    ColumnarData,
    lengths_to_bounds,
    to_list_array,
    map_cogroups,
    map_groups,
    concat_ranges,
)
from tripmart.llm.small_world import NO_NODE, SEARCH_BATCH_SIZE, SmallWorld
from tripmart.llm.workspace import keep
from tripmart.operators.joins import broadcast_if_small

NODES_SCHEMA = "dimensions int, shard int, node int, vec_ids array<bigint>, embedding array<double>, level int, links array<int>"
HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"

SearchFunction = Callable[[SmallWorld, np.ndarray], np.ndarray]


def build_index(
    vectors: DataFrame, shard_rows: int = 8192, degree: int = 16, beam_width: int = 64
) -> DataFrame:
    """Build an index of the vectors in shards of about ``shard_rows`` rows.

    Each node links to ``degree`` neighbours, found by a search of width ``beam_width``. A node stores its
    ``embedding``, the ``vec_ids`` of all rows in the shard with that exact vector, its ``level``, and in ``links``
    the neighbour slots of all its layers, bottom layer first. The shard hash includes the id, so a very common
    vector is spread across all shards. Duplicate rows are indexed once.
    """
    if degree < 2:
        raise ValueError("a node needs at least two links")

    def build_shard(shard: pa.Table) -> ColumnarData:
        unique_vectors, inverse = np.unique(
            _to_embedding_matrix(shard), axis=0, return_inverse=True
        )
        order = np.random.default_rng(0).permutation(len(unique_vectors))
        node_ids = np.argsort(order)[inverse.ravel()]
        vec_ids = shard["vec_id"].to_numpy()
        layers = SmallWorld.build(
            _l2_normalize(unique_vectors[order]).astype(np.float32), degree, beam_width
        ).layers
        levels = sum(np.arange(len(order)) < len(layer) for layer in layers) - 1
        bounds = lengths_to_bounds((levels + 2) * degree)
        links = np.empty(bounds[-1], np.int32)
        for level, layer in enumerate(layers):
            links[_layer_link_indices(bounds[: len(layer)], level, degree)] = layer
        return {
            **{name: shard[name][: len(order)] for name in ("dimensions", "shard")},
            "node": np.arange(len(order)),
            "vec_ids": to_list_array(
                vec_ids[np.lexsort((vec_ids, node_ids))],
                lengths_to_bounds(np.bincount(node_ids)),
            ),
            "embedding": to_list_array(
                unique_vectors[order].ravel(),
                np.arange(len(order) + 1) * unique_vectors.shape[1],
            ),
            "level": levels,
            "links": to_list_array(links, bounds),
        }

    return keep(
        map_groups(
            _assign_hash_partitions(
                _filter_valid_vectors(vectors), shard_rows, "shard"
            ),
            ["dimensions", "shard"],
            build_shard,
            NODES_SCHEMA,
        )
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    beam_width: int = 128,
    block_rows: int = 16384,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    A query never matches its own id, and returns fewer rows if there are fewer candidates. Ties are broken by the
    smaller ``vec_id``. Rows that share an id are deduplicated, keeping the best score. A larger ``beam_width``
    improves recall but takes longer.
    """
    return _search_shards(
        index,
        queries,
        k,
        block_rows,
        lambda graph, query_vectors: graph.search(
            query_vectors, max(beam_width, 2 * k + 2)
        ),
    )


def measure_recall(
    index: DataFrame, queries: DataFrame, results: DataFrame, k: int = 5
) -> float | None:
    """Return the fraction of the true ``k`` nearest neighbours, found by brute force, that appear in ``results``."""

    def brute_force_search(graph: SmallWorld, query_vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-(query_vectors @ graph.vectors.T), axis=1)[:, : 8 * k]

    hits = results.select("query_id", "vec_id", F.lit(1).alias("hit"))
    ground_truth = _search_shards(index, queries, k, 16384, brute_force_search).join(
        hits, ["query_id", "vec_id"], "left"
    )
    return ground_truth.agg(F.avg(F.coalesce("hit", F.lit(0)))).first()[0]


def _search_shards(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_rows: int,
    search_fn: SearchFunction,
) -> DataFrame:
    def search_shard(nodes: pa.Table, query_block: pa.Table) -> ColumnarData:
        nodes = nodes.sort_by("node")
        graph = _load_graph(nodes)
        exact_vectors = _l2_normalize(_to_embedding_matrix(nodes))
        vec_ids = pc.list_flatten(nodes["vec_ids"]).to_numpy()
        id_counts = pc.list_value_length(nodes["vec_ids"]).to_numpy()
        hits = []
        for start in range(0, len(query_block), SEARCH_BATCH_SIZE):
            query_batch = query_block.slice(start, SEARCH_BATCH_SIZE)
            query_vectors = _l2_normalize(_to_embedding_matrix(query_batch))
            candidates = search_fn(graph, query_vectors.astype(np.float32))
            query_indices = np.nonzero(candidates != NO_NODE)[0]
            candidates = candidates[candidates != NO_NODE]
            scores = (
                (exact_vectors[candidates] * query_vectors[query_indices])
                .sum(axis=1)
                .clip(-1, 1)
            )
            # All rows of a node tie, so only its smallest ids can rank. Take k + 1, as one may be the query's own id.
            counts = np.minimum(id_counts[candidates], k + 1)
            query_ids = np.repeat(
                query_batch["vec_id"].to_numpy()[query_indices], counts
            )
            hits.append(
                _top_k(
                    query_ids,
                    vec_ids[
                        concat_ranges(lengths_to_bounds(id_counts)[candidates], counts)
                    ],
                    np.repeat(scores, counts),
                    k,
                )
            )
        return pa.concat_tables(hits)

    shards = index.groupBy("dimensions").agg(F.collect_set("shard").alias("shards"))
    queries = keep(
        _assign_hash_partitions(_filter_valid_vectors(queries), block_rows, "block")
    )
    blocks = queries.groupBy("dimensions").agg(F.collect_set("block").alias("blocks"))
    grid = broadcast_if_small(keep(shards.join(blocks, "dimensions")))
    replicated_nodes = index.join(grid, "dimensions").select(
        *index.columns, F.explode("blocks").alias("block")
    )
    replicated_queries = queries.join(grid, "dimensions").select(
        *queries.columns, F.explode("shards").alias("shard")
    )
    hits = map_cogroups(
        replicated_nodes,
        replicated_queries,
        ["dimensions", "shard", "block"],
        search_shard,
        HITS_SCHEMA,
    )

    best_scores = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _top_k(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    """Return the ``k`` highest-scoring distinct ids per query, excluding self-matches."""
    hits = pa.table({"query_id": query_ids, "vec_id": vec_ids, "score": scores}).filter(
        query_ids != vec_ids
    )
    hits = hits.group_by(["query_id", "vec_id"], use_threads=False).aggregate(
        [("score", "max")]
    )
    hits = hits.rename_columns({"score_max": "score"})
    hits = hits.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    sorted_query_ids = hits["query_id"].to_numpy()
    return hits.filter(
        np.arange(len(hits)) - np.searchsorted(sorted_query_ids, sorted_query_ids) < k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    df = df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda component: component != 0)
    )
    return df.withColumn("dimensions", F.size("embedding"))


def _assign_hash_partitions(
    df: DataFrame, partition_rows: int, output_col: str
) -> DataFrame:
    """Deduplicate rows and hash them into partitions of about ``partition_rows``, separately per dimensionality."""
    partition_counts = keep(
        df.groupBy("dimensions").agg(
            F.ceil(F.count("*") / partition_rows).alias(output_col)
        )
    )
    partition_id = F.pmod(F.xxhash64("vec_id", "embedding"), F.col(output_col)).cast(
        "int"
    )
    return (
        df.distinct()
        .join(broadcast_if_small(partition_counts), "dimensions")
        .withColumn(output_col, partition_id)
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["embedding"]).to_numpy().reshape(len(table), -1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length. Dividing by the largest component first avoids overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.square(scaled).sum(axis=1, keepdims=True))


def _layer_link_indices(starts: np.ndarray, level: int, degree: int) -> np.ndarray:
    """Return the indices of a layer's links for the nodes at offsets ``starts``. The bottom layer is twice as wide."""
    return starts[:, None] + np.arange(
        (level + 1) * degree if level else 0, (level + 2) * degree
    )


def _load_graph(nodes: pa.Table) -> SmallWorld:
    links = pc.list_flatten(nodes["links"]).to_numpy()
    levels = nodes["level"].to_numpy()
    bounds = lengths_to_bounds(pc.list_value_length(nodes["links"]).to_numpy())
    degree = bounds[1] // (levels[0] + 2)
    layers = [
        links[_layer_link_indices(bounds[:-1][levels >= level], level, degree)]
        for level in range(levels[0] + 1)
    ]
    return SmallWorld(
        _l2_normalize(_to_embedding_matrix(nodes)).astype(np.float32), layers
    )
