"""Document scoring by masked pseudo-likelihood (Salazar et al., "Masked Language Model Scoring", 2020).

Each token is masked in turn and predicted from its left and right context; a document's score is the sum of
these conditional log-probabilities. The network predicts a token's *slot* (output class). Tokens that occur at least
:data:`MIN_COUNT` times get a dedicated slot, so the network grows with the vocabulary, while tokens too rare to learn
are hashed into shared slots by suffix. Within a slot, a token's probability is its exact relative frequency in the
corpus, so there are no out-of-vocabulary tokens and the vocabulary size is unbounded.

The vocabulary and the network are stored as tables in shared storage. A shuffle delivers one copy to each task,
ahead of that task's tokens, so the driver never holds them in memory.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm import batches
from tripmart.llm.batches import SINGLE_ROW_BATCH_CONF, ColumnarData, to_strings
from tripmart.llm.training import Adagrad
from tripmart.llm.window_network import N_SLOTS, WindowNetwork, windows
from tripmart.llm.words import TokenizedTexts, factorize, hash_in_batches
from tripmart.llm.workspace import Workspace, keep
from tripmart.operators.relational import union_all
from tripmart.session import overridden

SHARED_SLOTS, ENDING_LENGTH = 1024, 3
MIN_COUNT = 5
# In a small corpus, tokens below MIN_COUNT also get dedicated slots, up to the minimum network size.
MIN_DEDICATED_SLOTS = N_SLOTS - SHARED_SLOTS

# Corpus fractions after which weights are averaged across tasks. Averaging is more frequent early on, while they diverge.
AVERAGING_POINTS = (1 / 32, 1 / 4, 1)
BATCH_SIZE, LEARNING_RATE = 2048, 0.1
CHUNKS_PER_COUNT, WEIGHTS_PER_ROW = 16, 1 << 16

# Values of the "part" column, in the order each task receives them.
VOCABULARY, WEIGHTS, SQUARES, TOKENS = range(4)
PARTS_SCHEMA = "part int, place bigint, values binary"
SLOT_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, log_likelihood double, rare_keys array<bigint>"
)


class MaskedModel:
    """An in-memory masked language model: a token-to-slot mapping and an initially untrained ``network``.

    ``common`` holds the sorted keys of the frequent tokens, and ``own_slots`` their dedicated slots, numbered after
    the shared slots. ``vocabulary`` contains a serialised (key, count) pair per frequent token, in any order.
    """

    def __init__(self, vocabulary: bytes, shared_counts: np.ndarray, seed: int):
        keys, counts = np.frombuffer(vocabulary, np.int64).reshape(-1, 2).T
        frequency_order = np.lexsort([keys, -counts])
        common_keys = keys[frequency_order].view(np.uint64)
        self.common = np.sort(common_keys)
        self.own_slots = SHARED_SLOTS + np.argsort(common_keys)
        self.slot_counts = np.concatenate(
            [
                shared_counts,
                counts[frequency_order],
                np.zeros(max(MIN_DEDICATED_SLOTS - len(keys), 0)),
            ]
        )
        # Clamp the counts of empty slots to a small epsilon to avoid log(0).
        self.network = WindowNetwork.untrained(np.maximum(self.slot_counts, 1e-6), seed)

    @cached_property
    def squares(self) -> np.ndarray:
        """Adagrad's accumulated squared gradients, allocated lazily because only training needs them."""
        return Adagrad([self.network.weights], LEARNING_RATE).squares[0]

    def rows(self, part: int) -> list[np.ndarray]:
        """Split the weights or the squared gradients into views, one per stored row."""
        array = self.network.weights if part == WEIGHTS else self.squares
        return np.split(array, range(WEIGHTS_PER_ROW, len(array), WEIGHTS_PER_ROW))


class _TokenizedChunk:
    """Tokenized documents: sorted distinct ``keys``, per-token indices into them (``types``), and document ``bounds``."""

    def __init__(self, chunk: pa.RecordBatch):
        keys, self.bounds = hash_in_batches(_hash_tokens, to_strings(chunk["text"]))
        self.keys, types = factorize(keys)
        self.types = types.astype(np.min_scalar_type(len(self.keys)))
        self.doc_ids = chunk["doc_id"].to_pylist()


def score_documents(
    docs: DataFrame, epochs: int = 1, seed: int = 0, block_tokens: int = 1 << 19
) -> DataFrame:
    """Train on all texts and return each row's ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``perplexity``.

    Tokens are lower-cased words and runs of symbols. Each epoch trains on every token once. Tasks run gradient descent
    on their own partitions and average their weights, so scores vary slightly with the partitioning, but identical
    texts get the same score. ``perplexity`` is ``exp(-log_likelihood / n_tokens)``; lower is more typical of the
    corpus. A null or empty text has no tokens, a log-likelihood of 0 and a null perplexity. The output has one row per
    input row, and texts are not truncated. Scoring uses one task per ``block_tokens`` tokens, up to one per core.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    # Each task receives a full copy of the network, so cap the number of tasks at the number of cores.
    n_tasks = docs.sparkSession.sparkContext.defaultParallelism
    with Workspace(docs.sparkSession) as workspace:
        splits = _tokenize(workspace, texts, n_tasks, seed, 0)
        counts, n_tokens = _count_tokens(workspace, union_all(*splits))
        model = _StoredModel(workspace, counts, seed)
        for epoch in range(epochs):
            with Workspace(docs.sparkSession) as epoch_workspace:
                *earlier_splits, last_split = (
                    _tokenize(epoch_workspace, texts, n_tasks, seed, epoch)
                    if epoch
                    else splits
                )
                for split in earlier_splits:
                    model.train(split, n_tasks)
                model.train(last_split, n_tasks, final=epoch == epochs - 1)
        slot_scores = model.score(
            union_all(*splits), min(n_tasks, math.ceil((n_tokens + 1) / block_tokens))
        )
        return keep(_with_rare_counts(slot_scores, counts))


def _tokenize(
    workspace: Workspace, texts: DataFrame, n_tasks: int, seed: int, epoch: int
) -> list[DataFrame]:
    """Randomly split the corpus at :data:`AVERAGING_POINTS` for one epoch and tokenize each split.

    Each split has one :data:`PARTS_SCHEMA` row per chunk, plus the ``task`` that trains on it.
    """
    uniform_hash = F.shiftrightunsigned(
        F.xxhash64("doc_id", F.lit(seed), F.lit(epoch)), 11
    ) / float(2**53)
    routing_columns = {
        "part": F.lit(TOKENS),
        "place": F.monotonically_increasing_id(),
        "task": F.spark_partition_id(),
    }

    def tokenize_split(low: float, high: float) -> DataFrame:
        split_texts = texts.filter(
            (uniform_hash >= low) & (uniform_hash < high)
        ).coalesce(n_tasks)
        chunks = batches.map_chunks(
            split_texts,
            lambda chunk: {"values": [pickle.dumps(_TokenizedChunk(chunk))]},
            "values binary",
        )
        return workspace.store(chunks.withColumns(routing_columns))

    return list(map(tokenize_split, (0, *AVERAGING_POINTS), AVERAGING_POINTS))


def _count_tokens(workspace: Workspace, chunks: DataFrame) -> tuple[DataFrame, int]:
    """Return the count ``n`` of each distinct token ``key``, and the total number of tokens."""

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[ColumnarData]:
        tokenized_chunks = (
            pickle.loads(values.as_buffer())
            for batch in record_batches
            for values in batch["values"]
        )
        chunk_counts = (
            pa.table({"key": chunk.keys.view(np.int64), "n": np.bincount(chunk.types)})
            for chunk in tokenized_chunks
        )
        while tables := list(islice(chunk_counts, CHUNKS_PER_COUNT)):
            sums = (
                pa.concat_tables(tables)
                .group_by("key", use_threads=False)
                .aggregate([("n", "sum")])
            )
            yield {"key": sums["key"], "n": sums["n_sum"]}

    partial_counts = batches.map_partition_batches(
        chunks.select("values"), count_partition, "key bigint, n bigint"
    )
    with overridden(chunks.sparkSession, SINGLE_ROW_BATCH_CONF):
        return workspace.store_with_total(
            partial_counts.groupBy("key").agg(F.sum("n").alias("n")), F.sum("n")
        )


class _StoredModel:
    """A :class:`MaskedModel` stored as :data:`PARTS_SCHEMA` rows. The driver holds only the shared slot counts."""

    def __init__(self, workspace: Workspace, counts: DataFrame, seed: int):
        common_counts = counts.filter(F.col("n") >= MIN_COUNT)
        if common_counts.count() < MIN_DEDICATED_SLOTS:
            common_counts = counts.orderBy(F.desc("n"), "key").limit(
                MIN_DEDICATED_SLOTS
            )

        def serialize_vocabulary(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[ColumnarData]:
            for batch in record_batches:
                pairs = np.column_stack(
                    [batch["key"].to_numpy(), batch["n"].to_numpy()]
                )
                yield {"part": [VOCABULARY], "place": [0], "values": [pairs.tobytes()]}

        self._work = workspace
        self._seed = seed
        self._shared_counts = _count_by_suffix(counts) - _count_by_suffix(common_counts)
        self._parts = self._vocabulary = workspace.store(
            batches.map_partition_batches(
                common_counts, serialize_vocabulary, PARTS_SCHEMA
            )
        )

    def train(self, chunks: DataFrame, n_tasks: int, final: bool = False) -> None:
        """Run gradient descent in each task, then average the networks, weighted by each task's token count.

        The ``final`` round skips shuffling and storing the updated squared gradients, since no training follows it.
        """
        train_func = partial(
            _train_partition,
            seed=self._seed,
            reported=[WEIGHTS] if final else [WEIGHTS, SQUARES],
        )
        task_weights = self._apply(
            train_func, self._parts, chunks, n_tasks, f"{PARTS_SCHEMA}, seen bigint"
        )
        averaged_weights = batches.map_groups(
            task_weights, ["part", "place"], _average_weights, PARTS_SCHEMA
        )
        with overridden(chunks.sparkSession, SINGLE_ROW_BATCH_CONF):
            network, n_rows = self._work.store_with_total(
                averaged_weights, F.count("*")
            )
        if n_rows:
            self._parts = self._vocabulary.unionByName(network)

    def score(self, chunks: DataFrame, n_tasks: int) -> DataFrame:
        """Return one :data:`SLOT_SCORES_SCHEMA` row per document, with a unique ``row_id``."""
        assigned_chunks = chunks.withColumn(
            "task", ((F.col("task") + F.col("place")) % n_tasks).cast("int")
        )
        slot_scores = self._apply(
            _score_slots,
            self._parts.filter(F.col("part") != SQUARES),
            assigned_chunks,
            n_tasks,
            SLOT_SCORES_SCHEMA,
        )
        with overridden(chunks.sparkSession, SINGLE_ROW_BATCH_CONF):
            return self._work.store(
                slot_scores.withColumn("row_id", F.monotonically_increasing_id())
            )

    def _apply(
        self,
        func: Callable,
        parts: DataFrame,
        chunks: DataFrame,
        n_tasks: int,
        schema: str,
    ) -> DataFrame:
        """Call ``func(model, chunks)`` in each task, after loading the model from ``parts`` one row at a time."""
        shared_counts = self._shared_counts
        seed = self._seed

        def process_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[ColumnarData]:
            model = None
            for part, rows in groupby(
                (row for batch in record_batches for row in batch.to_pylist()),
                itemgetter("part"),
            ):
                values = map(itemgetter("values"), rows)
                model = model or MaskedModel(
                    b"".join(values) if part == VOCABULARY else b"", shared_counts, seed
                )
                if part == TOKENS:
                    yield from func(model, map(pickle.loads, values))
                elif part != VOCABULARY:
                    for row, serialized in zip(model.rows(part), values, strict=True):
                        row[:] = np.frombuffer(serialized, np.float32)

        replicated_parts = parts.withColumn(
            "task", F.explode(F.sequence(F.lit(0), F.lit(n_tasks - 1)))
        )
        partitioned = (
            replicated_parts.unionByName(chunks)
            .repartitionById(n_tasks, "task")
            .sortWithinPartitions("part", "place")
        )
        return batches.map_partition_batches(partitioned, process_partition, schema)


def _count_by_suffix(counts: DataFrame) -> np.ndarray:
    """Sum the token counts by suffix hash, returning one total per shared slot."""
    suffix_slots, sums = (
        counts.groupBy(F.col("key").bitwiseAND(SHARED_SLOTS - 1))
        .sum("n")
        .toArrow()
        .columns
    )
    return np.bincount(suffix_slots.to_numpy(), sums.to_numpy(), SHARED_SLOTS)


def _train_partition(
    model: MaskedModel,
    chunks: Iterator[_TokenizedChunk],
    seed: int,
    reported: Sequence[int],
) -> Iterator[ColumnarData]:
    """Train on one partition and yield the network parts listed in ``reported``, with the token count as ``seen``."""
    rng, n_tokens = np.random.default_rng(seed), 0
    for chunk in chunks:
        slots = _lookup_slots(chunk.keys, model).take(chunk.types)
        contexts = windows(slots, batches.bounds_to_segment_ids(chunk.bounds))
        order = rng.permutation(len(slots))
        for start in range(0, len(slots), BATCH_SIZE):
            batch = order[start : start + BATCH_SIZE]
            model.network.descend(
                contexts.take(batch, axis=0), slots[batch], model.squares, LEARNING_RATE
            )
        n_tokens += len(slots)
    if n_tokens:
        for part in reported:
            for row_index, row in enumerate(model.rows(part)):
                yield {
                    "part": [part],
                    "place": [row_index],
                    "values": [row.tobytes()],
                    "seen": [n_tokens],
                }


def _average_weights(reports: pa.Table) -> ColumnarData:
    """Average one row of the network across tasks, weighted by each task's token count."""
    token_counts = reports["seen"].to_numpy().astype(np.float32)
    weighted = (
        batches.unpack_segments(reports["values"], np.float32)[0].reshape(
            len(token_counts), -1
        )
        * token_counts[:, None]
    )
    mean = weighted.sum(axis=0, dtype=np.float64).astype(np.float32) / np.float32(
        token_counts.sum(dtype=np.float64)
    )
    return {
        "part": reports["part"][:1],
        "place": reports["place"][:1],
        "values": [mean.tobytes()],
    }


def _score_slots(
    model: MaskedModel, chunks: Iterator[_TokenizedChunk]
) -> Iterator[ColumnarData]:
    """Yield each document's log-likelihood, assuming a corpus count of 1 for tokens in shared slots (``rare_keys``)."""
    for chunk in chunks:
        slots = _lookup_slots(chunk.keys, model).take(chunk.types)
        doc_indices = batches.bounds_to_segment_ids(chunk.bounds)
        contexts = windows(slots, doc_indices)
        rare_indices = np.flatnonzero(slots < SHARED_SLOTS)
        log_probabilities = np.zeros(len(slots))
        log_probabilities[rare_indices] = -np.log(
            model.slot_counts[slots[rare_indices]]
        )
        for start in range(0, len(slots), BATCH_SIZE):
            batch = slice(start, start + BATCH_SIZE)
            log_probabilities[batch] += model.network.log_probabilities(
                contexts[batch], slots[batch]
            )
        rare_keys = chunk.keys[chunk.types[rare_indices]].view(np.int64)
        yield {
            "doc_id": chunk.doc_ids,
            "n_tokens": np.diff(chunk.bounds),
            "log_likelihood": np.bincount(
                doc_indices, log_probabilities, len(chunk.doc_ids)
            ).astype(np.float64),
            "rare_keys": batches.to_list_array(
                pa.array(rare_keys), np.searchsorted(rare_indices, chunk.bounds)
            ),
        }


def _with_rare_counts(slot_scores: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute the final scores using the actual counts of rare tokens. These keys are too infrequent to skew the join."""
    n = F.col("n")
    rare_tokens = slot_scores.select("row_id", F.explode("rare_keys").alias("key"))
    repeated_tokens = rare_tokens.join(counts.filter((n > 1) & (n < MIN_COUNT)), "key")
    # Aggregate integer counts instead of summing logarithms, so the result does not depend on row order.
    correction = sum(
        F.count_if(n == count) * math.log(count) for count in range(1, MIN_COUNT)
    )
    corrections = repeated_tokens.groupBy("row_id").agg(correction.alias("gain"))
    log_likelihood = F.col("log_likelihood") + F.zeroifnull("gain")
    perplexity = F.when(
        F.col("n_tokens") > 0, F.exp(-log_likelihood / F.col("n_tokens"))
    ).alias("perplexity")
    return slot_scores.join(corrections, "row_id", "left").select(
        "doc_id", "n_tokens", log_likelihood.alias("log_likelihood"), perplexity
    )


def _hash_tokens(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes, with their low bits replaced by a suffix hash, and the document bounds."""
    tokens = TokenizedTexts(texts, symbols=True)
    suffix_mask = np.uint64(SHARED_SLOTS - 1)
    suffix_hashes = tokens.hasher.spans(
        np.maximum(tokens.ends - ENDING_LENGTH, tokens.starts), tokens.ends
    )
    return (tokens.hashes & ~suffix_mask) | (suffix_hashes & suffix_mask), tokens.bounds


def _lookup_slots(keys: np.ndarray, model: MaskedModel) -> np.ndarray:
    """Map each key to its dedicated slot, falling back to its shared slot. ``keys`` must be sorted."""
    slots = (keys & (SHARED_SLOTS - 1)).view(np.int64)
    positions = np.searchsorted(model.common, keys)
    positions = positions[positions < len(model.common)]
    matched_indices = np.flatnonzero(
        model.common.take(positions) == keys[: len(positions)]
    )
    slots[matched_indices] = model.own_slots[positions[matched_indices]]
    return slots
