"""Exact BM25 search over a full corpus, using some of its own documents as queries.

The corpus is stored as shards of term counts. An inverted index is built for a block of queries and broadcast to all
shards. Each eligible document gets a score upper bound per query, and an exact score only where that bound could make
it a hit. Executors merge the top hits of the tasks. The cost is O(queries * documents).
"""

import io
import math
import pickle
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tripmart.llm.batches import (
    SINGLE_ROW_BATCH_CONF,
    ColumnarData,
    lengths_to_bounds,
    map_partition_batches,
    bounds_to_segment_ids,
    concat_ranges,
    to_strings,
)
from tripmart.llm.counting import map_blocks_with_totals
from tripmart.llm.tokenizer import unload_tokenizers
from tripmart.llm.words import TermMatrix, factorize, hash_tokens
from tripmart.llm.workspace import Workspace, shuffles_released
from tripmart.session import overridden

# Standard BM25 parameters: term frequency saturation and document length normalization.
K1, B = 1.2, 0.75
# Weights are quantized to multiples of this, so sums are independent of summation order and ties are preserved.
WEIGHT_STEP = 2.0**-36
# Terms in more than this fraction of the queries are cheaper to score with a 2-bit field per query than with postings.
DENSE_SHARE, MAX_DENSE_WORDS = 0.016, 8192
# A uint16 packs the fields of eight queries, and each field can count the matches in a group of three terms.
FIELD_SHIFTS = np.arange(0, 16, 2, dtype=np.uint16)
GROUP_WORDS = 3
TEXTS_AT_ONCE = 64
POSTINGS_AT_ONCE = 1 << 15
MERGE_FAN_IN = 16
# Safety margin, in standard deviations, that a task keeps on top of the hits expected in its share of the corpus.
MARGIN_STDDEVS = 5
# Above this many hits across all tasks, executors merge the results before the driver collects them.
HITS_AT_ONCE = 1 << 19
# Building the inverted index takes about 40 bytes per term for 2 bytes of output, so terms are processed in batches.
INVERSION_BATCH_SIZE = 1 << 17

RESULTS_SCHEMA = "answer binary"
SHARDS_SCHEMA = "words binary, counts binary"

# Per query: the top hits (unsorted, padded with infinity) and a cutoff. Every pruned hit is worse than the cutoff.
Hits = tuple[np.ndarray, np.ndarray]


def build_index_shards(
    docs: DataFrame, texts: DataFrame, n_shards: int, copies: Column | int = 1
) -> DataFrame:
    """Index ``row_id`` and ``text`` into one row per shard, with its ``words`` and their shard and corpus ``counts``.

    ``texts`` maps the ``row_id`` of each row to index to a document ``number``. Each indexed row counts as ``copies``
    rows of the corpus, both in the document frequencies and in the shard's ``n_words`` total.
    """

    def join_texts(shard: pa.Table) -> pa.Table:
        numbered = shard.select(["row_id", "number", "copies"]).drop_null()
        text_ids = pc.if_else(shard["number"].is_null(), shard["row_id"], None)
        return numbered.append_column(
            "text", shard["text"].take(pc.index_in(numbered["row_id"], text_ids))
        )

    def count_terms(shard: pa.Table) -> TermMatrix:
        _release_worker_memory()
        shard_docs = join_texts(shard)
        hashes, bounds = hash_tokens(to_strings(shard_docs["text"]))
        matrix = TermMatrix(*factorize(hashes), bounds)
        matrix.counts = np.bincount(
            matrix.terms, shard_docs["copies"].to_numpy()[matrix.texts]
        ).astype(np.int64)
        return matrix

    def serialize_shard(
        shard: pa.Table, matrix: TermMatrix, doc_freqs: np.ndarray
    ) -> ColumnarData:
        shard_docs = join_texts(shard)
        return {
            "words": [
                _serialize_arrays(
                    shard_docs["number"].to_numpy(),
                    matrix.keys,
                    matrix.bounds,
                    _downcast(matrix.terms),
                )
            ],
            "counts": [
                _serialize_arrays(
                    matrix.lengths, _downcast(matrix.frequencies), _downcast(doc_freqs)
                )
            ],
            "n_words": [matrix.lengths @ shard_docs["copies"].to_numpy()],
        }

    # Union the document numbers in as rows without text, since a join would shuffle the texts a second time.
    numbers_df = texts.select("row_id", "number", F.lit(copies).alias("copies"))
    combined_df = docs.select("row_id", "text").unionByName(
        numbers_df, allowMissingColumns=True
    )
    blocks_df = combined_df.withColumn(
        "block", F.pmod(F.xxhash64("row_id"), F.lit(n_shards))
    )
    return map_blocks_with_totals(
        blocks_df,
        n_shards,
        count_terms,
        serialize_shard,
        f"{SHARDS_SCHEMA}, n_words bigint",
    )


class CorpusIndex:
    """Searches the stored output of :func:`build_index_shards`. Seeds and hits are identified by document number."""

    def __init__(self, shards: DataFrame, n_docs: int, avg_doc_length: float):
        self._context = shards.sparkSession.sparkContext
        self._statistics = (n_docs, avg_doc_length)
        self._n_shards = shards.count()
        # A single-shard corpus is searched on the driver, which saves a Spark job per search.
        self._only_shard = shards.collect() if self._n_shards == 1 else None
        self._n_tasks = self._context.defaultParallelism
        self._stored, self._shards = shards, shards.coalesce(self._n_tasks)
        self._queries: dict[int, np.ndarray] = {}

    def retain(self, wanted: np.ndarray, workspace: Workspace) -> None:
        """Rewrite the shards with only the documents still ``wanted`` as seeds or hits. Scores are unaffected."""
        packed_mask = np.packbits(wanted)

        def filter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnarData]:
            mask = np.unpackbits(packed_mask).view(bool)
            return (
                _filter_shard(Row(**shard), mask)
                for batch in batches
                for shard in batch.to_pylist()
            )

        with overridden(self._stored.sparkSession, SINGLE_ROW_BATCH_CONF):
            self._stored = workspace.store(
                map_partition_batches(self._stored, filter_shards, SHARDS_SCHEMA)
            )
        self._shards = self._stored.coalesce(self._n_tasks)

    def search(
        self,
        seeds: Sequence[int],
        eligible: np.ndarray,
        excluded: Sequence[Collection[int]],
        top_k: int,
    ) -> Iterator[list[tuple[int, float]]]:
        """Return the ``top_k`` eligible documents and their scores for each seed, skipping those excluded for it.

        A seed's query is its set of distinct terms. Ties are broken by the lowest document number.
        """
        if missing := set(seeds) - self._queries.keys():
            self._queries |= self._ask(
                self._shards.select("words"),
                _lookup_terms,
                np.array(list(missing)),
                or_,
            )
        self._queries = {seed: self._queries[seed] for seed in seeds}
        hits, cutoffs = self._hits(seeds, eligible, excluded, top_k, 1 / self._n_shards)
        # If a task may have pruned some of a query's top hits, retry that query with room for all of them.
        if to_retry := np.flatnonzero(hits.max(axis=1) > cutoffs).tolist():
            hits[to_retry], _ = self._hits(
                [seeds[i] for i in to_retry],
                eligible,
                [excluded[i] for i in to_retry],
                top_k,
                1,
            )
        ranked = (np.sort(row[np.isfinite(row)]) for row in hits)
        return (
            list(zip(row.imag.astype(np.int64).tolist(), np.abs(row.real).tolist()))
            for row in ranked
        )

    def _hits(
        self, seeds, eligible: np.ndarray, excluded, top_k: int, shard_fraction: float
    ) -> Hits:
        excluded_pairs = [
            (doc, query)
            for query, docs in enumerate(excluded)
            for doc in docs
            if eligible[doc]
        ]
        postings = _build_inverted_index([self._queries[seed] for seed in seeds])
        request = (
            len(seeds),
            postings,
            np.packbits(eligible),
            excluded_pairs,
            top_k,
            *self._statistics,
            shard_fraction,
        )
        max_results = max(1, HITS_AT_ONCE // (len(seeds) * top_k))
        return self._ask(
            self._shards, _search_shards, request, _merge_hits, max_results
        )

    def _ask(
        self,
        shards: DataFrame,
        map_fn: Callable,
        question,
        merge_fn: Callable,
        max_results: float = math.inf,
    ):
        """Run ``map_fn`` on each task's shards and merge the results, on executors until at most ``max_results`` remain."""
        if self._only_shard:
            return map_fn(question, self._only_shard)
        spark = shards.sparkSession
        broadcast_request = self._context.broadcast(question)

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            _release_worker_memory()
            task_shards = (
                Row(**shard) for batch in batches for shard in batch.to_pylist()
            )
            yield pa.record_batch(
                {"answer": [pickle.dumps(map_fn(broadcast_request.value, task_shards))]}
            )

        def merge_results(batches: Iterable[pa.RecordBatch]):
            return reduce(
                merge_fn,
                (
                    pickle.loads(result.as_buffer())
                    for batch in batches
                    for result in batch["answer"]
                ),
            )

        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if received := list(batches):
                yield pa.record_batch(
                    {"answer": [pickle.dumps(merge_results(received))]}
                )

        results_df = shards.mapInArrow(map_partition, RESULTS_SCHEMA)
        n_partitions = self._n_tasks
        while n_partitions > min(max_results, MERGE_FAN_IN):
            n_partitions = math.ceil(n_partitions / MERGE_FAN_IN)
            keyed_df = results_df.withColumn(
                "part", F.spark_partition_id() % n_partitions
            )
            results_df = keyed_df.repartitionById(n_partitions, "part").mapInArrow(
                merge_partition, RESULTS_SCHEMA
            )
        try:
            with overridden(spark, SINGLE_ROW_BATCH_CONF), shuffles_released(spark):
                return merge_results(results_df.toArrow().to_batches())
        finally:
            broadcast_request.destroy()


class _QueryBlockSearch:
    """Top-k search for an indexed query block. Hits are encoded as ``-score + doc * 1j``, so the best sort first."""

    def __init__(
        self,
        size: int,
        postings,
        eligible,
        excluded,
        top_k: int,
        n_docs: int,
        avg_doc_length: float,
        shard_fraction: float,
    ):
        self.size = size
        self.eligible = np.unpackbits(eligible).view(bool)
        self.depth = top_k
        self.n_docs = n_docs
        self.mean_words = avg_doc_length
        self.shard_share = shard_fraction
        self.excluded = np.array(sorted(excluded), np.int64).reshape(-1, 2).T.copy()
        self.keys, counts, self.owners = postings
        self.counts = np.append(counts, 0)
        self.starts = lengths_to_bounds(self.counts)

        dense_terms = np.flatnonzero(self.counts > max(DENSE_SHARE * size, 1))
        dense_terms = dense_terms[
            np.argsort(-self.counts[dense_terms])[:MAX_DENSE_WORDS]
        ]
        # Row 0 is a placeholder for all sparse terms, which keep their postings.
        self.dense_rows = np.zeros(len(self.counts), np.int32)
        self.dense_rows[dense_terms] = np.arange(len(dense_terms)) + 1
        width = math.ceil(size / len(FIELD_SHIFTS))
        self.shifts = np.repeat(FIELD_SHIFTS, width)
        self.columns = np.arange(size) % width
        self.askers = np.zeros((len(dense_terms) + 1, width), np.uint16)
        for chunk, queries in self._postings(dense_terms, self.counts[dense_terms]):
            row_offsets = np.repeat(
                self.dense_rows[dense_terms[chunk]] * width,
                self.counts[dense_terms[chunk]],
            )
            np.add.at(
                self.askers.reshape(-1),
                row_offsets + self.columns.take(queries),
                1 << self.shifts.take(queries),
            )
        self.counts[dense_terms] = 0

    def best_hits(self, shards: Iterable[Row]) -> Hits:
        """Return these shards' likely share of the global top hits, given that documents are sharded at random."""
        hits = np.full((self.size, 2 * self.depth + TEXTS_AT_ONCE), np.inf, complex)
        hit_counts = np.zeros(self.size, np.int64)
        cutoffs = np.full(self.size, np.inf, complex)
        for n_seen, shard in enumerate(shards, 1):
            expected_hits = self.depth * n_seen * self.shard_share
            limit = min(
                self.depth,
                math.ceil(
                    expected_hits + MARGIN_STDDEVS * (math.sqrt(expected_hits) + 1)
                ),
            )
            for doc_numbers, *entries in self._weights(shard):
                queries, new_hits = self._hits_within(cutoffs, doc_numbers, *entries)
                new_counts = np.bincount(queries, minlength=self.size)
                hits[queries, concat_ranges(hit_counts, new_counts)] = new_hits
                hit_counts += new_counts
                to_prune = np.flatnonzero(hit_counts > limit + limit // 4)
                width = hit_counts[to_prune].max(initial=limit)
                top_hits = np.partition(hits[to_prune, :width], limit - 1)
                top_hits[:, limit:] = np.inf
                hits[to_prune, :width], hit_counts[to_prune], cutoffs[to_prune] = (
                    top_hits,
                    limit,
                    top_hits[:, limit - 1],
                )
        to_prune = hit_counts > self.depth
        hits[to_prune] = np.partition(hits[to_prune], self.depth - 1)
        return hits[:, : self.depth], cutoffs

    def _hits_within(
        self, cutoffs: np.ndarray, doc_numbers, doc_indices, terms, weights
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the queries and hits of a document batch that meet their query's cutoff, sorted by query."""
        min_scores = np.maximum(-cutoffs.real, 0)
        rows = self.dense_rows.take(terms)
        score_gaps = self._lacking(min_scores, doc_numbers, doc_indices, terms, weights)
        bounds, rows, weights = _group_terms_by_weight(
            len(doc_numbers), doc_indices, rows, weights
        )
        upper_bounds, step_sizes = self._dense_bounds(bounds, rows, weights)
        candidates = np.flatnonzero(upper_bounds * step_sizes[:, None] >= score_gaps)
        doc_indices, queries = np.divmod(candidates, self.size)
        scores = min_scores[queries] - score_gaps.take(candidates)
        dense_matches = np.flatnonzero(upper_bounds.take(candidates))
        for start, end in pairwise(
            np.flatnonzero(
                np.diff(doc_indices[dense_matches], prepend=-1, append=-2)
            ).tolist()
        ):
            pairs = dense_matches[start:end]
            doc_groups = slice(*bounds[doc_indices[pairs[0]] :][:2])
            scores[pairs] += self._dense_scores(
                rows[doc_groups].ravel(), weights[doc_groups].ravel(), queries[pairs]
            )
        hits = doc_numbers[doc_indices] * 1j - scores
        selected = np.flatnonzero(hits <= cutoffs[queries])
        selected = selected[np.argsort(_downcast(queries[selected]), kind="stable")]
        return queries[selected], hits[selected]

    def _lacking(
        self, min_scores: np.ndarray, doc_numbers, doc_indices, terms, weights
    ) -> np.ndarray:
        """Return each query's minimum score minus each document's sparse-term score, or infinity if excluded."""
        score_gaps = np.tile(min_scores, (len(doc_numbers), 1))
        counts = self.counts.take(terms)
        sparse = np.flatnonzero(counts > 0)
        row_offsets = doc_indices.take(sparse) * self.size
        counts = counts.take(sparse)
        weights = weights.take(sparse)
        for chunk, queries in self._postings(terms.take(sparse), counts):
            flat_indices = np.repeat(row_offsets[chunk], counts[chunk])
            flat_indices += queries
            np.subtract.at(
                score_gaps.reshape(-1),
                flat_indices,
                np.repeat(weights[chunk], counts[chunk]),
            )
        low, high = np.searchsorted(self.excluded[0], [doc_numbers, doc_numbers + 1])
        score_gaps[
            bounds_to_segment_ids(lengths_to_bounds(high - low)),
            self.excluded[1, concat_ranges(low, high - low)],
        ] = np.inf
        return score_gaps

    def _postings(
        self, terms: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield slices of ``terms``, each with the concatenated posting lists (query indices) of its terms."""
        splits = np.searchsorted(
            np.cumsum(counts),
            np.arange(POSTINGS_AT_ONCE, counts.sum(), POSTINGS_AT_ONCE),
        )
        for chunk in map(slice, [0, *splits], [*splits, None]):
            yield chunk, self.owners.take(
                concat_ranges(self.starts.take(terms[chunk]), counts[chunk])
            )

    def _dense_bounds(
        self, bounds: np.ndarray, rows: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return quantized upper bounds on the dense-term score per document and query, and each document's step size.

        Every term in a group is counted at the group's maximum weight, rounded up.
        """
        max_weights = reduce(np.maximum, weights.T) + WEIGHT_STEP
        n_groups = np.diff(bounds)
        step_sizes = np.add.reduceat(max_weights, bounds[:-1]) / (
            0xFFFF // GROUP_WORDS - n_groups
        )
        quantized = (max_weights / np.repeat(step_sizes, n_groups)).astype(
            np.uint16
        ) + 1
        sums = np.empty(
            (len(step_sizes), len(FIELD_SHIFTS), self.askers.shape[1]), np.uint16
        )
        for doc_sums, (start, end) in zip(sums, pairwise(bounds.tolist())):
            counts = reduce(np.add, self.askers.take(rows[start:end].T, axis=0))
            np.einsum(
                "g,fgc->fc",
                quantized[start:end],
                counts >> FIELD_SHIFTS[:, None, None],
                out=doc_sums,
            )
        # Each field's sum includes four times the next field's sum. Subtracting it also cancels any overflow.
        sums[:, :-1] -= sums[:, 1:] << 2
        return (
            np.ascontiguousarray(sums.reshape(len(step_sizes), -1)[:, : self.size]),
            step_sizes,
        )

    def _dense_scores(
        self, rows: np.ndarray, weights: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Return one document's exact dense-term score for each of the given queries."""
        fields = self.askers.take(rows, axis=0).take(self.columns[queries], axis=1)
        return weights.dot(fields >> self.shifts[queries] & 1)

    def _weights(self, shard: Row) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of eligible documents, with each term's document index, index in ``keys`` and BM25 weight."""
        doc_numbers, keys, bounds, terms = _deserialize_arrays(shard.words)
        lengths, term_freqs, doc_freqs = _deserialize_arrays(shard.counts)
        rows = np.flatnonzero(self.eligible[doc_numbers])
        # Long documents tend to score highest, so processing them first leaves fewer that need an exact score.
        rows = rows[np.argsort(-lengths[rows])]
        idf = np.log1p((self.n_docs + 0.5 - doc_freqs) / (doc_freqs + 0.5))
        length_norm = K1 * (1 - B + B * lengths / self.mean_words)
        key_indices = _find_sorted_indices(self.keys, keys)
        sizes = np.diff(bounds)
        # Start with small batches, since every document is scored exactly until the queries have a cutoff.
        splits = [
            TEXTS_AT_ONCE // 4,
            TEXTS_AT_ONCE // 2,
            *range(TEXTS_AT_ONCE, len(rows), TEXTS_AT_ONCE),
        ]
        for batch in filter(len, np.split(rows, splits)):
            entries = concat_ranges(bounds[batch], sizes[batch])
            doc_indices = bounds_to_segment_ids(lengths_to_bounds(sizes[batch]))
            batch_terms = terms.take(entries).astype(np.int64)
            tf = term_freqs.take(entries).astype(float)
            weights = (
                idf.take(batch_terms)
                * tf
                * (K1 + 1)
                / (tf + np.repeat(length_norm[batch], sizes[batch]))
            )
            weights = np.rint(weights * (1 / WEIGHT_STEP)) * WEIGHT_STEP
            yield doc_numbers[batch], doc_indices, key_indices.take(
                batch_terms
            ), weights


def _group_terms_by_weight(
    n_docs: int, doc_indices: np.ndarray, rows: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Pack dense terms into padded groups of similar weight. Return document bounds, group rows and group weights."""
    dense = np.flatnonzero(rows > 0)
    doc_indices = doc_indices.take(dense)
    buckets = (weights.take(dense) * (1023 / weights.max(initial=1))).astype(np.int64)
    dense = dense.take(
        np.argsort(_downcast(doc_indices << 10 | buckets), kind="stable")
    )
    counts = np.diff(np.searchsorted(doc_indices, np.arange(n_docs + 1)))
    bounds = lengths_to_bounds(counts // GROUP_WORDS + 1)
    flat_indices = concat_ranges(bounds[:-1] * GROUP_WORDS, counts)
    group_rows, group_weights = (
        np.zeros((bounds[-1], GROUP_WORDS), dtype) for dtype in (np.intp, float)
    )
    group_rows.reshape(-1)[flat_indices], group_weights.reshape(-1)[flat_indices] = (
        rows.take(dense),
        weights.take(dense),
    )
    return bounds, group_rows, group_weights


def _release_worker_memory() -> None:
    """Free the tokenizers and unused Arrow buffers left by earlier tasks, since Spark reuses Python workers."""
    unload_tokenizers()
    pa.default_memory_pool().release_unused()


def _build_inverted_index(queries: Sequence[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct terms, their query counts and the concatenated postings. Each query must be sorted."""
    n_ranges = sum(map(len, queries)) // INVERSION_BATCH_SIZE + 1
    range_starts = np.array([2**64 * i // n_ranges for i in range(n_ranges)], np.uint64)
    splits = np.array(
        [
            np.append(np.searchsorted(query, range_starts), len(query))
            for query in queries
        ]
    ).T
    query_ids = _downcast(np.arange(len(queries)))
    parts = []
    for starts, ends in zip(splits, splits[1:]):
        terms = np.concatenate(
            [query[start:end] for query, start, end in zip(queries, starts, ends)]
        )
        keys, counts = np.unique(terms, return_counts=True)
        parts.append(
            (
                keys,
                _downcast(counts),
                np.repeat(query_ids, ends - starts)[np.argsort(terms)],
            )
        )
    return tuple(map(np.concatenate, zip(*parts)))


def _search_shards(question: tuple, shards: Iterable[Row]) -> Hits:
    return _QueryBlockSearch(*question).best_hits(shards)


def _merge_hits(one: Hits, other: Hits) -> Hits:
    hits, cutoffs = zip(one, other)
    top_k = hits[0].shape[1]
    return np.partition(np.hstack(hits), top_k - 1)[:, :top_k], np.minimum(*cutoffs)


def _lookup_terms(wanted: np.ndarray, shards: Iterable[Row]) -> dict[int, np.ndarray]:
    terms_by_doc = {}
    for shard in shards:
        doc_numbers, keys, bounds, terms = _deserialize_arrays(shard.words)
        for row in np.flatnonzero(np.isin(doc_numbers, wanted)):
            terms_by_doc[int(doc_numbers[row])] = keys[
                terms[bounds[row] : bounds[row + 1]]
            ]
    return terms_by_doc


def _filter_shard(shard: Row, wanted: np.ndarray) -> ColumnarData:
    doc_numbers, keys, bounds, terms = _deserialize_arrays(shard.words)
    lengths, term_freqs, doc_freqs = _deserialize_arrays(shard.counts)
    doc_mask = wanted[doc_numbers]
    sizes = np.diff(bounds)
    entry_mask = np.repeat(doc_mask, sizes)
    terms = terms[entry_mask].astype(np.int64)
    key_mask = np.bincount(terms, minlength=len(keys)) > 0
    return {
        "words": [
            _serialize_arrays(
                doc_numbers[doc_mask],
                keys[key_mask],
                lengths_to_bounds(sizes[doc_mask]),
                _downcast(lengths_to_bounds(key_mask)[terms]),
            )
        ],
        "counts": [
            _serialize_arrays(
                lengths[doc_mask], term_freqs[entry_mask], doc_freqs[key_mask]
            )
        ],
    }


def _find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or the array's length if the value is missing."""
    indices = np.searchsorted(sorted_array, values)
    return (
        np.where(
            sorted_array.take(indices, mode="clip") == values,
            indices,
            len(sorted_array),
        )
        if len(sorted_array)
        else indices
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _serialize_arrays(*arrays: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array)
    return buffer.getvalue()


def _deserialize_arrays(content: bytes) -> Iterator[np.ndarray]:
    stream = io.BytesIO(content)
    while stream.tell() < len(content):
        yield np.load(stream)
