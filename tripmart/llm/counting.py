"""Exact corpus-wide counts of hashed keys, joined back to the document blocks that contain them.

A table of all words or shingles grows with the corpus and cannot be broadcast, and one row per occurrence would be
many times larger than the text. Instead, each block pre-aggregates its keys and emits one row of partial counts per
key range. Reducer groups merge the partial counts and send the totals back. Each group has a bounded fan-in; when
there are more blocks than that, the merge repeats recursively as a tree aggregation. A group therefore holds about
as many keys as a block, regardless of corpus size or key skew.
"""

import math
from collections.abc import Callable
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import (
    ColumnarData,
    lengths_to_bounds,
    map_cogroups,
    map_groups,
)

FAN_IN_BITS = 10
PARTIAL_COUNTS_SCHEMA = (
    "key_range bigint, block bigint, sender bigint, keys binary, counts binary"
)
TOTALS_SCHEMA = "key_range bigint, block bigint, part bigint, totals binary"
GROUP_KEYS = ("key_range", "block")


class KeyCounts(Protocol):
    """A block's sorted, distinct, uniformly distributed 64-bit ``keys`` and their local ``counts``."""

    keys: np.ndarray
    counts: np.ndarray


Block = TypeVar("Block", bound=KeyCounts)


def map_blocks_with_totals(
    df: DataFrame,
    n_blocks: int,
    count_fn: Callable[[pa.Table], Block],
    map_fn: Callable[[pa.Table, Block, np.ndarray], ColumnarData],
    schema: str,
    fan_in_bits: int = FAN_IN_BITS,
) -> DataFrame:
    """Return ``map_fn(rows, count_fn(rows), totals)`` for each block, where ``totals`` sums each key over all blocks.

    ``df`` must have a bigint ``block`` column from 0 to ``n_blocks - 1``. ``count_fn`` may be called more than once
    per block, and the keys it returns must not depend on row order.
    """
    single_range_df = df.withColumn("key_range", F.lit(0).cast("bigint"))
    return _exchange_counts(
        single_range_df, n_blocks, 0, count_fn, map_fn, schema, fan_in_bits
    )


def _exchange_counts(
    df: DataFrame,
    n_blocks: int,
    range_bits: int,
    count_fn,
    map_fn,
    schema: str,
    fan_in_bits: int,
) -> DataFrame:
    """Run one aggregation level, where each group holds only keys whose top ``range_bits`` bits equal ``key_range``."""
    if n_blocks <= 1:
        return map_groups(
            df,
            GROUP_KEYS,
            lambda group: map_fn(
                group, key_counts := count_fn(group), key_counts.counts
            ),
            schema,
        )
    level_bits = min(fan_in_bits, (n_blocks - 1).bit_length())

    def emit_partial_counts(group: pa.Table) -> ColumnarData:
        key_counts = count_fn(group)
        block_id = group["block"][0].as_py()
        key_ranges = (key_counts.keys >> (64 - range_bits - level_bits)).astype(
            np.int64
        )
        bounds = np.flatnonzero(np.diff(key_ranges, prepend=-1, append=-2))
        return {
            "key_range": key_ranges[bounds[:-1]],
            "block": np.full(len(bounds) - 1, block_id >> level_bits),
            "sender": np.full(len(bounds) - 1, block_id),
            "keys": _pack_byte_planes(key_counts.keys, bounds),
            "counts": _pack_byte_planes(key_counts.counts, bounds),
        }

    def emit_totals(
        partials: pa.Table, merged: _MergedCounts, totals: np.ndarray
    ) -> ColumnarData:
        key_ranges = partials["key_range"].to_numpy()
        packed_totals = _pack_byte_planes(totals[merged.places], merged.bounds)
        return {
            "key_range": key_ranges >> level_bits,
            "block": partials["sender"],
            "part": key_ranges,
            "totals": packed_totals,
        }

    def apply_totals(group: pa.Table, totals_table: pa.Table) -> ColumnarData:
        return map_fn(
            group,
            count_fn(group),
            _unpack_byte_planes(totals_table.sort_by("part")["totals"])[0].astype(
                np.int64
            ),
        )

    partials_df = map_groups(df, GROUP_KEYS, emit_partial_counts, PARTIAL_COUNTS_SCHEMA)
    n_groups = math.ceil(n_blocks / 2**level_bits)
    totals_df = _exchange_counts(
        partials_df,
        n_groups,
        range_bits + level_bits,
        _MergedCounts,
        emit_totals,
        TOTALS_SCHEMA,
        fan_in_bits,
    )
    return map_cogroups(df, totals_df, GROUP_KEYS, apply_totals, schema)


class _MergedCounts:
    """Partial counts summed by key. ``places`` maps each input key to its index in the merged arrays."""

    def __init__(self, partials: pa.Table):
        input_keys, self.bounds = _unpack_byte_planes(partials["keys"])
        self.keys, self.places = np.unique(input_keys, return_inverse=True)
        self.counts = np.bincount(
            self.places, _unpack_byte_planes(partials["counts"])[0]
        ).astype(np.int64)


def _pack_byte_planes(values: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Serialize each integer segment as a width byte followed by byte planes, lowest first, for better compression."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
    return [
        bytes([width]) + planes[:, start:end].tobytes()
        for start, end in zip(bounds[:-1], bounds[1:])
    ]


def _unpack_byte_planes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    segments = [
        np.frombuffer(packed, np.uint8, offset=1).reshape(packed[0], -1)
        for packed in column.to_pylist()
    ]
    bounds = lengths_to_bounds(segment.shape[1] for segment in segments)
    values = np.zeros((bounds[-1], 8), np.uint8)
    for segment, start, end in zip(segments, bounds[:-1], bounds[1:]):
        values[start:end, : len(segment)] = segment.T
    return values.view("<u8").ravel(), bounds
