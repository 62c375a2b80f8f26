"""Near-duplicate document clustering using weighted MinHash over TF-IDF shingles.

1. Remove exact duplicates and weight each shingle by its inverse document frequency across the distinct texts.
2. Split the consistent weighted samples into LSH bands. Texts that share a band key are candidates.
3. Verify each text in a bucket against the bucket's leader using exact weighted Jaccard similarity.
4. Verify each text left outside its leader's cluster against all texts that share a bucket led by that cluster.

Every pair that shares a bucket is therefore verified, already connected, or pruned by its weights, while a cluster
of near duplicates of any size needs only a few comparisons per text.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import (
    ColumnarData,
    to_list_array,
    map_groups,
    to_strings,
    unpack_segments,
)
from tripmart.llm.counting import map_blocks_with_totals
from tripmart.llm.weighted_minhash import (
    compute_band_keys,
    shingle_hashes,
    compute_minhash_signature,
)
from tripmart.llm.words import TermMatrix, hash_in_batches
from tripmart.llm.workspace import Workspace, keep
from tripmart.operators.graphs import connected_components
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.relational import union_all

# Similarities are ratios of floating-point sums; the tolerance ensures that one exactly at the threshold matches.
ROUNDING_TOLERANCE = 1e-9
BYTES_PER_DOCUMENT = 64

WEIGHTED_SETS_SCHEMA = (
    "node bigint, tie binary, total double, shared double, size int,"
    " bands array<bigint>, shingles binary, weights binary"
)


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity and partitioning settings for near-duplicate detection.

    A shingle's weight is its term frequency times ``(1 + ln((1 + n_texts) / (1 + doc_frequency))) ** idf_power``.
    The default square root keeps large clusters together, as their common shingles would otherwise be down-weighted
    like boilerplate. With 32 bands of 6 samples, a pair with similarity 0.8 has a 1 in 17,000 chance of sharing no
    bucket.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_power: float = 0.5
    n_bands: int = 32
    band_samples: int = 6
    block_bytes: int = 4 << 20
    tile_shingles: int = 100_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"the threshold must lie above 0 and at most at 1, not at {self.threshold}"
            )


def find_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return each row's ``doc_id`` with its cluster's minimum id (``class_id``) and row count (``class_size``).

    A cluster contains the texts connected, directly or transitively, by a weighted Jaccard similarity at or above
    the threshold. Case and punctuation are ignored. A text shorter than a shingle counts as one shingle. A text with
    no words is grouped only with its exact duplicates, and null is treated as the empty string. Every input row yields
    one output row, including duplicate rows and null ids; ``class_id`` is null if all ids in the cluster are null.
    """
    hashed_docs = docs.select("doc_id", "text", _text_digest())
    with Workspace(docs.sparkSession) as work:
        dedup_aggs = (
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("text").alias("text"),
        )
        texts = work.store(
            hashed_docs.groupBy("digest")
            .agg(*dedup_aggs)
            .withColumn("node", F.monotonically_increasing_id())
        )
        members = work.store(
            _with_components(work, texts, settings).select(
                "digest", "doc_id", "copies", "component"
            )
        )
        cluster_aggs = F.min("doc_id").alias("class_id"), F.sum("copies").alias(
            "class_size"
        )
        clusters = keep(
            members.join(
                work.store(members.groupBy("component").agg(*cluster_aggs)), "component"
            ).drop("doc_id")
        )
    return hashed_docs.join(clusters, "digest").select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return exactly one row, with all its columns, per cluster found by :func:`find_near_duplicates`.

    Keeps the row with the smallest ``doc_id``, nulls last. The other columns break ties, so reruns are deterministic.
    """
    tiebreaker = F.struct("*").withField("text", F.lit("")).cast("string")
    rank = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        tiebreaker.alias("others"),
        _text_digest(),
    )
    ranked_docs = docs.select(F.struct("*").alias("row"), rank.alias("rank"))
    distinct_docs = ranked_docs.groupBy("rank.digest").agg(
        F.min_by("row", "rank").alias("row"), F.min("rank").alias("rank")
    )
    distinct_docs = keep(
        distinct_docs.withColumn("node", F.monotonically_increasing_id())
    )
    with Workspace(docs.sparkSession) as work:
        members = _with_components(
            work, distinct_docs.withColumn("text", F.col("row.text")), settings
        )
        members = work.store(
            members.filter("linked").select("node", "rank", "component")
        )
        representatives = members.groupBy("component").agg(
            F.min_by("node", "rank").alias("node")
        )
        duplicates = keep(
            members.select("node").join(representatives, "node", "left_anti")
        )
    return distinct_docs.join(
        broadcast_if_small(duplicates), "node", "left_anti"
    ).select("row.*")


def _text_digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")


def _with_components(
    work: Workspace, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Add ``component`` and ``linked`` (has a near duplicate) to ``texts``, which must be distinct and materialized."""
    sets = work.store(_build_weighted_sets(texts, settings))
    # The text with the smallest share of unique weight is the most likely source of the others in its bucket.
    leader_priority = F.struct(
        (F.col("shared") / F.col("total")).alias("share"), "tie", "node"
    )
    band_entries = sets.select(
        "node", leader_priority.alias("merit"), F.explode("bands").alias("band")
    )
    buckets = band_entries.groupBy("band").agg(
        F.max("merit")["node"].alias("leader"), F.count("*").alias("n")
    )
    buckets = work.store(buckets.filter("n > 1").drop("n"))
    leader_pairs = work.store(
        band_entries.drop("merit")
        .join(buckets, "band")
        .select("node", "leader")
        .distinct()
    )

    initial_component = F.col("node").alias("component")
    leader_groups = leader_pairs.select(
        F.col("leader").alias("arena"),
        "node",
        initial_component,
        F.expr("node = leader AS probe"),
    )
    components = work.store(
        connected_components(_verify(work, leader_groups, sets, settings))
    )

    unresolved, n_unresolved = work.store_with_total(
        _find_unresolved_candidates(work, leader_pairs, components, sets, settings),
        F.count("*"),
    )
    if n_unresolved:
        known_edges = components.filter("node != component").toDF("src", "dst")
        components = connected_components(
            union_all(known_edges, _verify(work, unresolved, sets, settings))
        )
    return _label(texts, components)


def _label(df: DataFrame, components: DataFrame) -> DataFrame:
    label_columns = {
        "linked": F.col("component").isNotNull(),
        "component": F.coalesce("component", "node"),
    }
    return df.join(components, "node", "left").withColumns(label_columns)


def _build_weighted_sets(
    texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Compute the band keys, ``total`` weight, and ``shared`` shingles and weights of each text that could match.

    A shingle unique to one text contributes to every union and to no intersection. Texts with too much weight in
    unique shingles cannot match and are dropped. For the rest, verification needs only the sum of those weights.
    """
    doc_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + BYTES_PER_DOCUMENT
    n_texts, total_bytes = texts.agg(F.count("*"), F.sum(doc_bytes)).first()
    n_blocks = math.ceil((total_bytes or 1) / settings.block_bytes)

    def count_shingles(block: pa.Table) -> TermMatrix:
        hashes, bounds = hash_in_batches(
            partial(shingle_hashes, length=settings.shingle_words),
            to_strings(block["text"]),
        )
        return TermMatrix(*np.unique(hashes, return_inverse=True), bounds)

    def build_sketches(
        block: pa.Table, matrix: TermMatrix, doc_freqs: np.ndarray
    ) -> ColumnarData:
        idf = (1 + np.log((1 + n_texts) / (1 + doc_freqs))) ** settings.idf_power
        weights = (matrix.frequencies * idf[matrix.terms]).astype(np.float32)
        is_shared = (doc_freqs > 1)[matrix.terms]
        total = np.bincount(matrix.texts, weights, len(block))
        shared = np.bincount(matrix.texts, weights * is_shared, len(block))
        candidates = np.flatnonzero(
            (total > 0) & (shared >= (settings.threshold - ROUNDING_TOLERANCE) * total)
        )
        bands = np.empty((len(candidates), settings.n_bands), np.int64)
        shingles = []
        shared_weights = []
        for band_keys, text_idx in zip(bands, candidates):
            text_slice = slice(matrix.bounds[text_idx], matrix.bounds[text_idx + 1])
            text_shingles = matrix.keys[matrix.terms[text_slice]]
            signature = compute_minhash_signature(
                text_shingles,
                weights[text_slice],
                settings.n_bands * settings.band_samples,
            )
            band_keys[:] = compute_band_keys(signature, settings.n_bands)
            shingles.append(text_shingles[is_shared[text_slice]])
            shared_weights.append(weights[text_slice][is_shared[text_slice]])
        return {
            "node": block["node"].take(candidates),
            "tie": block["tie"].take(candidates),
            "total": total[candidates],
            "shared": shared[candidates],
            "size": [len(segment) for segment in shingles],
            "bands": to_list_array(
                bands.ravel(), np.arange(len(candidates) + 1) * settings.n_bands
            ),
            "shingles": [segment.tobytes() for segment in shingles],
            "weights": [segment.tobytes() for segment in shared_weights],
        }

    block_id = F.pmod(F.xxhash64("digest"), F.lit(n_blocks)).alias("block")
    blocked_texts = texts.select(
        "node", F.substring("digest", 1, 8).alias("tie"), "text", block_id
    )
    return map_blocks_with_totals(
        blocked_texts, n_blocks, count_shingles, build_sketches, WEIGHTED_SETS_SCHEMA
    )


def _find_unresolved_candidates(
    work: Workspace,
    leader_pairs: DataFrame,
    components: DataFrame,
    sets: DataFrame,
    settings: NearDuplicateSettings,
) -> DataFrame:
    """Return the candidate groups (``arena``) that could still produce new edges.

    Each component's group contains all texts paired with one of its leaders. The intersection of text x with any y
    is at most ``shared(x)``, and their union is at least ``total(y) + total(x) - shared(x)``. A text outside the
    component is not used as a probe if this bound rules out even the group's lowest-weight text.
    """
    labeled_pairs = _label(
        leader_pairs.select(
            F.col("leader").alias("node"), F.col("node").alias("member")
        ),
        components,
    )
    members = labeled_pairs.select(
        F.col("component").alias("arena"), F.col("member").alias("node")
    ).distinct()
    members = work.store(
        _label(members, components).join(sets.select("node", "total", "shared"), "node")
    )
    is_external = F.col("component") != F.col("arena")
    max_match_weight = F.col("shared") / (settings.threshold - ROUNDING_TOLERANCE) - (
        F.col("total") - F.col("shared")
    )
    group_bounds = members.groupBy("arena").agg(
        F.min("total").alias("lightest"),
        F.max(F.when(is_external, max_match_weight)).alias("farthest"),
        F.count("*").alias("n"),
    )
    # A group of two has already been verified, because one of its texts is the leader.
    unresolved_groups = work.store(
        group_bounds.filter("n > 2 AND farthest >= lightest")
    )
    is_probe = (is_external & (max_match_weight >= F.col("lightest"))).alias("probe")
    return members.join(unresolved_groups, "arena").select(
        "arena", "node", "component", is_probe
    )


def _verify(
    work: Workspace,
    members: DataFrame,
    sets: DataFrame,
    settings: NearDuplicateSettings,
) -> DataFrame:
    """Compare each ``probe`` with the rest of its group (``arena``) and return edges between matching components.

    Each group is partitioned into a grid of bounded-size tiles. Probes are hashed to rows and all members to columns,
    and each tile covers one row and one column. Most groups fit in a single tile.
    """
    members = work.store(members.join(sets.select("node", "size"), "node"))
    grids = members.groupBy("arena").agg(
        F.ceil(
            F.sum(F.when(F.col("probe"), F.col("size"))) / settings.tile_shingles
        ).alias("n_rows"),
        F.ceil(F.sum("size") / settings.tile_shingles).alias("n_columns"),
    )
    n_rows = F.col("n_rows")
    n_columns = F.col("n_columns")
    row = F.pmod(F.xxhash64("node"), n_rows)
    column = F.pmod(F.xxhash64("node"), n_columns)
    member_tiles = F.sequence(column, n_rows * n_columns - 1, n_columns)
    probe_tiles = F.sequence(row * n_columns, (row + 1) * n_columns - 1)
    tiles = F.when(F.col("probe"), F.array_union(member_tiles, probe_tiles)).otherwise(
        member_tiles
    )
    tiled = members.join(work.store(grids), "arena").join(
        sets.select("node", "total", "shingles", "weights"), "node"
    )
    tiled = tiled.withColumn("tile", F.explode(tiles))
    tiled = tiled.withColumn(
        "probe", F.col("probe") & (F.floor(F.col("tile") / n_columns) == row)
    )
    tiled = tiled.select(
        "arena", "tile", "component", "probe", "total", "shingles", "weights"
    )
    find_edges = partial(
        _find_tile_edges, threshold=settings.threshold - ROUNDING_TOLERANCE
    )
    return work.store(
        map_groups(
            tiled, ["arena", "tile"], find_edges, "src bigint, dst bigint"
        ).distinct()
    )


def _find_tile_edges(tile: pa.Table, threshold: float) -> ColumnarData:
    """Return a minimal set of edges connecting each probe's component to the components of its similar members."""
    (shingles, bounds), (weights, _) = unpack_segments(
        tile["shingles"], np.uint64
    ), unpack_segments(tile["weights"], np.float32)
    unique_shingles, codes = np.unique(shingles, return_inverse=True)
    totals = tile["total"].to_numpy()
    labels = tile["component"].to_numpy().copy()
    probe_weights = np.zeros(len(unique_shingles), np.float32)
    edges = []
    for probe in np.flatnonzero(tile["probe"].to_numpy()):
        probe_slice = slice(bounds[probe], bounds[probe + 1])
        probe_weights[codes[probe_slice]] = weights[probe_slice]
        intersections = np.add.reduceat(
            np.minimum(probe_weights.take(codes), weights),
            bounds[:-1],
            dtype=np.float64,
        )
        probe_weights[codes[probe_slice]] = 0
        is_similar = intersections >= threshold * (
            totals + totals[probe] - intersections
        )
        labels_to_merge = np.unique(labels[is_similar & (labels != labels[probe])])
        edges.extend((labels[probe], label) for label in labels_to_merge)
        labels[np.isin(labels, labels_to_merge)] = labels[probe]
    return dict(zip(("src", "dst"), np.array(edges, np.int64).reshape(-1, 2).T))
