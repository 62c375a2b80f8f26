"""Sequence packing that groups lexically related documents into the same training sequence.

The first document in a window is its seed. All of the seed's words form the query, and the window is filled with the
unused documents that have the highest BM25 scores in the corpus. The document that overflows the window seeds the next
window in the same lane (a chain of sequences). Many lanes advance together, so one corpus search serves a batch of
seeds. A lane whose hits were all used by other lanes searches again, so each document is the best remaining match at
the time it is placed.

Executors store the texts, detect duplicates and run the searches. Placement is planned on the driver, which keeps
eight bytes per document and writes the placements incrementally.
"""

import math
from collections import deque
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.batches import (
    ColumnarData,
    lengths_to_bounds,
    map_chunks,
    bounds_to_segment_ids,
    to_strings,
)
from tripmart.llm.retrieval import CorpusIndex, build_index_shards
from tripmart.llm.tokenizer import TOKEN_ID_DTYPE, Tokenizer
from tripmart.llm.workspace import Workspace, keep
from tripmart.operators.joins import broadcast_if_small
from tripmart.sources.files import parquet_writer
from tripmart.sources.inputs import create_dataframe

# Per-document overhead added to the text size, which bounds the number of documents in a shard.
BYTES_PER_DOCUMENT = 256
# Shorter lanes need fewer sequential searches, but each lane ends with a partially filled sequence.
WINDOWS_PER_LANE = 64
SEEDS_PER_SEARCH, HITS_PER_SEARCH = 2048, 128
# Each search scans the whole index, so used texts are pruned once they reach both this fraction and count of tokens.
USED_SHARE, USED_TOKENS = 0.4, 1 << 22
DUPLICATE_SCORE = -1.0
PLACES_PER_WRITE = 1 << 14

PLACEMENTS_SCHEMA = {
    "number": "bigint",
    "sequence_id": "bigint",
    "offset": "bigint",
    "seed_score": "double",
}
PIECES_SCHEMA = (
    "doc_id bigint, row_id bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint,"
    " sequence_id bigint, offset bigint, seed_score double"
)


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer | None = None,
    window: int = 2048,
    eos_id: int = 1,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Pack documents into sequences of at most ``window`` tokens and return one row per document piece.

    A document is encoded as its token ids followed by ``eos_id``, ``doc_tokens`` in total, and each token belongs to
    exactly one piece. A piece covers ``length`` tokens from ``start`` in its document, is placed at ``offset`` in
    ``sequence_id``, and stores its ``token_ids`` as little-endian 32-bit integers. ``seed_score`` is the document's
    BM25 score against the sequence's seed, or null for the seed itself. Every seed searches all index shards, which
    are about ``shard_bytes`` each. Only the last sequence of each lane is partially filled. A single shard uses one
    lane; otherwise there is one lane per shard or one per :data:`WINDOWS_PER_LANE` sequences, whichever gives more.

    A null or empty text is encoded as ``eos_id`` alone. A long text spans as many sequences as needed. Duplicate rows
    and rows with null ids are all packed, and are distinguished by ``row_id``. Copies of a text share a sequence only
    when no other texts remain, in which case they score -1. Ties are broken by the text's smallest ``doc_id``, and
    its copies are used in id order. Empty input returns an empty DataFrame.
    """
    if window < 1:
        raise ValueError("a window must hold at least one token")
    spark, tokenizer = docs.sparkSession, tokenizer or Tokenizer.from_file()

    def count_tokens(chunk: pa.RecordBatch) -> ColumnarData:
        _, _, lengths = _encode_documents(chunk["text"], tokenizer, eos_id)
        return {"doc_id": chunk["doc_id"], "text": chunk["text"], "doc_tokens": lengths}

    corpus = docs.select(F.col("doc_id").cast("bigint"), "text")
    corpus = map_chunks(
        corpus, count_tokens, "doc_id bigint, text string, doc_tokens bigint"
    )
    doc_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + BYTES_PER_DOCUMENT
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    corpus = keep(
        corpus.withColumns(
            {
                "volume": doc_bytes,
                "digest": digest,
                "row_id": F.monotonically_increasing_id(),
            }
        )
    )
    n_docs, total_bytes, n_tokens = corpus.agg(
        F.count("*"), F.sum("volume"), F.sum("doc_tokens")
    ).first()
    if not n_docs:
        return spark.createDataFrame([], PIECES_SCHEMA)
    n_shards = math.ceil(total_bytes / shard_bytes)
    n_lanes = (
        1 if n_shards == 1 else max(n_shards, n_tokens // (window * WINDOWS_PER_LANE))
    )

    with Workspace(spark) as work:
        numbered_docs = _assign_row_numbers(corpus, work)
        shards = work.store(
            build_index_shards(
                corpus,
                numbered_docs.filter(F.col("copies") > 0),
                n_shards,
                F.col("copies"),
            )
        )
        mean_words = shards.agg(F.sum("n_words")).first()[0] / n_docs
        planner = _PackingPlanner(numbered_docs, window, n_lanes, work.new_location())
        numbered_placements = planner.fill(
            CorpusIndex(shards, n_docs, mean_words or 1.0), work
        )
        placements = keep(
            numbered_placements.join(
                numbered_docs.select("number", "row_id"), "number"
            ).drop("number")
        )

    def split_into_pieces(chunk: pa.RecordBatch) -> ColumnarData:
        token_ids, starts, lengths = _encode_documents(chunk["text"], tokenizer, eos_id)
        offsets = chunk["offset"].to_numpy()
        piece_bounds = lengths_to_bounds((offsets + lengths + window - 1) // window)
        doc_idx = bounds_to_segment_ids(piece_bounds)
        piece_idx = np.arange(len(doc_idx)) - piece_bounds[doc_idx]
        start = np.maximum(piece_idx * window - offsets[doc_idx], 0)
        offset = np.where(piece_idx == 0, offsets[doc_idx], 0)
        length = np.minimum(lengths[doc_idx] - start, window - offset)
        return {
            "doc_id": chunk["doc_id"].take(doc_idx),
            "row_id": chunk["row_id"].take(doc_idx),
            "start": start,
            "length": length,
            "token_ids": [
                token_ids[first : first + count].tobytes()
                for first, count in zip(starts[doc_idx] + start, length)
            ],
            "doc_tokens": lengths[doc_idx],
            "sequence_id": chunk["sequence_id"].to_numpy()[doc_idx]
            + piece_idx * n_lanes,
            "offset": offset,
            "seed_score": pa.array(
                chunk["seed_score"].to_numpy()[doc_idx], mask=offset == 0
            ),
        }

    return map_chunks(
        corpus.select("doc_id", "row_id", "text").join(
            broadcast_if_small(placements), "row_id"
        ),
        split_into_pieces,
        PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids``, unpadded ``n_tokens``, and piece ``offsets``.

    Sequences are padded to ``window`` unless their length is a power of two, which can be batched without padding.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens")
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded_bytes = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(window)
        * TOKEN_ID_DTYPE.itemsize
    )
    padded_ids = F.rpad(
        token_ids,
        padded_bytes.cast("int"),
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    ).alias("token_ids")
    return sequences.select(
        "sequence_id", padded_ids, "n_tokens", F.col("parts.offset").alias("offsets")
    )


def _encode_documents(
    texts: pa.Array, tokenizer: Tokenizer, eos_id: int
) -> tuple[np.ndarray, ...]:
    """Tokenize each distinct text once and append ``eos_id``; return the token ids and each row's start and length."""
    text_to_index: dict[str, int] = {}
    text_indices = [
        text_to_index.setdefault(text, len(text_to_index)) for text in to_strings(texts)
    ]
    token_ids, bounds = tokenizer.encode(list(text_to_index))
    token_ids = np.insert(token_ids, bounds[1:], eos_id)
    bounds = bounds + np.arange(len(bounds))
    return token_ids, bounds[text_indices], np.diff(bounds)[text_indices]


def _assign_row_numbers(corpus: DataFrame, work: Workspace) -> DataFrame:
    """Return each ``row_id`` with its ``doc_tokens`` and a consecutive ``number``, ordering texts by smallest id.

    Rows with the same text are adjacent, in descending id order. The first row represents the text and stores its
    row count in ``copies``; the other rows store 0.
    """
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "row_id")
    doc_sizes = corpus.select("row_id", "digest", "doc_tokens", sort_key.alias("order"))
    range_aggs = F.min("order").alias("first"), F.max("order")["row_id"].alias("last")
    text_stats = work.store(
        doc_sizes.groupBy("digest").agg(*range_aggs, F.count("*").alias("copies"))
    )
    copies = (
        F.when(F.col("row_id") == F.col("last"), F.col("copies"))
        .otherwise(0)
        .alias("copies")
    )
    position_cols = F.spark_partition_id().alias(
        "part"
    ), F.monotonically_increasing_id().alias("serial")
    sorted_docs = doc_sizes.join(text_stats, "digest").orderBy("first", F.desc("order"))
    sorted_docs = work.store(
        sorted_docs.select("row_id", "doc_tokens", copies, *position_cols)
    )

    partition_stats = sorted_docs.groupBy("part").agg(
        F.count("*").alias("size"), F.max("serial").alias("last")
    )
    partition_stats = partition_stats.withColumn(
        "end", F.sum("size").over(Window.orderBy("part"))
    )
    row_number = (F.col("end") - 1 - (F.col("last") - F.col("serial"))).alias("number")
    return work.store(
        sorted_docs.join(F.broadcast(partition_stats), "part").select(
            "row_id", "doc_tokens", "copies", row_number
        )
    )


@dataclass
class _PackingLane:
    """State of a lane's current window: its fill ``offset``, its ``seed``, and the texts it contains (``held``)."""

    sequence_id: int
    offset: int = 0
    seed: int = 0
    held: set[int] = field(default_factory=set)


class _PackingPlanner:
    """Assigns each numbered row a starting sequence and offset, and writes these placements to ``location``."""

    def __init__(
        self, numbered_docs: DataFrame, window: int, n_lanes: int, location: str
    ):
        doc_sizes = (
            numbered_docs.orderBy("number")
            .selectExpr("int(copies)", "int(doc_tokens)")
            .toArrow()
        )
        self._copies_left, self._lengths = (
            column.to_numpy().copy() for column in doc_sizes.columns
        )
        self._window, self._n_lanes = window, n_lanes
        self._texts_left = int(np.count_nonzero(self._copies_left))
        self._first = 0
        self._indexed_tokens = self._lengths.sum(where=self._copies_left > 0)
        self._spark = numbered_docs.sparkSession
        self._location = location
        self._unwritten = []

    def fill(self, index: CorpusIndex, work: Workspace) -> DataFrame:
        """Search and fill windows in round-robin batches of lanes; return all rows as :data:`PLACEMENTS_SCHEMA`."""
        lanes = deque(map(_PackingLane, range(self._n_lanes)))
        while self._texts_left:
            self._thin(index, lanes, work)
            lane_batch = [
                lanes.popleft() for _ in range(min(len(lanes), SEEDS_PER_SEARCH))
            ]
            lanes.extend(lane_batch)
            for lane in lane_batch:
                while self._texts_left and not lane.offset:
                    self._place(lane, self._first_unused(), 0.0)
                if self._texts_left and not self._has_choice(lane):
                    self._place(lane, self._first_unused(), DUPLICATE_SCORE)
            if query_lanes := [
                lane for lane in lane_batch if lane.offset and self._has_choice(lane)
            ]:
                seeds = [lane.seed for lane in query_lanes]
                excluded_texts = [lane.held for lane in query_lanes]
                for lane, hits in zip(
                    query_lanes,
                    index.search(
                        seeds, self._copies_left > 0, excluded_texts, HITS_PER_SEARCH
                    ),
                ):
                    for text_idx, score in hits:
                        if self._copies_left[text_idx] and self._place(
                            lane, text_idx, score
                        ):
                            break
        self._write_places()
        return self._spark.read.parquet(self._location)

    def _thin(
        self, index: CorpusIndex, lanes: deque[_PackingLane], work: Workspace
    ) -> None:
        """Prune used texts from the index once enough have accumulated, retaining the lanes' current seeds."""
        retain_mask = self._copies_left > 0
        tokens_left = self._lengths.sum(where=retain_mask)
        if self._indexed_tokens - tokens_left >= max(
            USED_SHARE * self._indexed_tokens, USED_TOKENS
        ):
            retain_mask[[lane.seed for lane in lanes]] = True
            index.retain(retain_mask, work)
            self._indexed_tokens = tokens_left

    def _write_places(self) -> None:
        placements = create_dataframe(self._spark, self._unwritten, PLACEMENTS_SCHEMA)
        parquet_writer(placements.coalesce(1)).mode("append").save(self._location)
        self._unwritten = []

    def _place(self, lane: _PackingLane, text_idx: int, score: float) -> bool:
        """Append the next copy of a text to a lane and return whether it completed the window."""
        if len(self._unwritten) == PLACES_PER_WRITE:
            self._write_places()
        self._copies_left[text_idx] -= 1
        self._texts_left -= not self._copies_left[text_idx]
        self._unwritten.append(
            (
                text_idx + int(self._copies_left[text_idx]),
                lane.sequence_id,
                lane.offset,
                score,
            )
        )
        completed_windows, offset = divmod(
            lane.offset + int(self._lengths[text_idx]), self._window
        )
        if completed_windows or not lane.offset:
            lane.seed, lane.held = text_idx, set()
        lane.held.add(text_idx)
        lane.sequence_id, lane.offset = (
            lane.sequence_id + completed_windows * self._n_lanes,
            offset,
        )
        return completed_windows > 0

    def _has_choice(self, lane: _PackingLane) -> bool:
        return self._texts_left > np.count_nonzero(self._copies_left[list(lane.held)])

    def _first_unused(self) -> int:
        while not self._copies_left[self._first]:
            self._first += 1
        return self._first
