"""Document fingerprinting with closed syncmers (Edgar, "Syncmers are more sensitive than minimizers", 2021).

A k-mer (a substring of ``k`` characters) is an anchor if its minimum-hash s-mer is at the first or last position.
Selection depends only on the k-mer itself, so a passage has the same anchors in any context, and consecutive
anchors are at most ``k - s`` characters apart. A fingerprint encodes the hash and position of each anchor.
"""

import base64
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tripmart.llm.batches import (
    ColumnarData,
    lengths_to_bounds,
    to_list_array,
    map_chunks,
    bounds_to_segment_ids,
    pack_segments,
    to_strings,
)
from tripmart.llm.words import SpanHasher, to_code_points

# A lone surrogate, which cannot occur in valid text. Texts are padded with it so that anchors cover both ends.
PADDING = "\ud800"
ANCHOR_DTYPE = np.dtype([("gap", "u1"), ("hash", "<u4")])
SPAN_TYPE = "struct<start: bigint, other_start: bigint, length: bigint>"
MATCH_TYPE = f"struct<fingerprint: string, likeness: double, spans: array<{SPAN_TYPE}>>"


@dataclass(frozen=True)
class Anchors:
    """Anchors for a batch of texts. The anchors of text ``i`` are in the slice ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    positions: np.ndarray
    bounds: np.ndarray

    def encode(self) -> list[str]:
        """Encode each text's anchors as a base64 fingerprint of delta-encoded positions and hashes."""
        records = np.empty(len(self.hashes), ANCHOR_DTYPE)
        records["gap"], records["hash"] = (
            np.maximum(np.diff(self.positions, prepend=0), 0),
            self.hashes,
        )
        return [
            base64.b64encode(segment).decode()
            for segment in pack_segments(records, self.bounds)
        ]

    @classmethod
    def decode(cls, fingerprints: Sequence[str]) -> "Anchors":
        """Decode stored fingerprints into anchors."""
        segments = [base64.b64decode(fingerprint) for fingerprint in fingerprints]
        records = np.frombuffer(b"".join(segments), ANCHOR_DTYPE)
        bounds = lengths_to_bounds(map(len, segments)) // ANCHOR_DTYPE.itemsize
        offsets = lengths_to_bounds(records["gap"])
        return cls(
            records["hash"],
            offsets[1:] - offsets[bounds[bounds_to_segment_ids(bounds)]],
            bounds,
        )


@dataclass(frozen=True)
class SyncmerScheme:
    """Anchor selection parameters. Texts with a common passage of ``2 * k - s`` characters always share an anchor."""

    k: int = 21
    s: int = 6

    def __post_init__(self):
        if not 0 < 2 * self.s <= self.k < self.s + 256:
            raise ValueError(
                "s must be positive and at most half of k, and k - s below 256"
            )

    def anchors(self, texts: Sequence[str]) -> Anchors:
        """Compute the anchors of each full text. Positions include the padding; only empty texts have no anchors."""
        pad_length = self.k - self.s
        padded = [
            text and PADDING * pad_length + text + PADDING * pad_length
            for text in texts
        ]
        text_bounds = lengths_to_bounds(map(len, padded))
        hasher = SpanHasher(to_code_points("".join(padded)))
        window_min = smer_hashes = (hasher.windows(self.s) >> 32).astype(np.uint32)
        window_size = 1
        while window_size <= pad_length:
            step = min(window_size, pad_length + 1 - window_size)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            window_size = window_size + step
        is_anchor = (window_min == smer_hashes[: len(window_min)]) | (
            window_min == smer_hashes[pad_length:]
        )
        # Always select the first k-mer so that even the shortest text has an anchor.
        is_anchor[text_bounds[:-1][np.diff(text_bounds) > 0]] = True
        starts = np.flatnonzero(is_anchor)
        text_ids = bounds_to_segment_ids(np.searchsorted(starts, text_bounds))
        in_bounds = starts + self.k <= text_bounds[text_ids + 1]
        starts = starts[in_bounds]
        text_ids = text_ids[in_bounds]
        hashes = hasher.spans(starts, starts + self.k).astype(np.uint32)
        return Anchors(
            hashes, starts - text_bounds[text_ids], np.searchsorted(starts, text_bounds)
        )

    def match(self, left: Anchors, right: Anchors) -> tuple[np.ndarray, pa.ListArray]:
        """Return the multiset Jaccard similarity of the anchors and the matching spans for each pair of texts.

        The n-th occurrence of a hash is matched with its n-th occurrence in the other text. Consecutive anchors that
        match at the same shift are merged into a span from the first anchor's position to the last one's.
        """
        text_ids = bounds_to_segment_ids(left.bounds)
        right_indices = _match_occurrences(
            text_ids << 32 | left.hashes,
            bounds_to_segment_ids(right.bounds) << 32 | right.hashes,
        )
        matched = np.flatnonzero(right_indices >= 0)
        text_ids = text_ids[matched]
        positions = left.positions[matched]
        intersection = np.bincount(text_ids, minlength=len(left.bounds) - 1)
        union = np.diff(left.bounds) + np.diff(right.bounds) - intersection
        similarity = np.divide(
            intersection, union, out=np.ones(len(intersection)), where=union > 0
        )

        shifts = right.positions[right_indices[matched]] - positions
        is_boundary = np.ones(len(matched) + 1, bool)
        is_boundary[1:-1] = (
            (np.diff(matched) > 1) | (np.diff(text_ids) != 0) | (np.diff(shifts) != 0)
        )
        first = np.flatnonzero(is_boundary[:-1])
        last = np.flatnonzero(is_boundary[1:])
        starts, ends = (
            np.maximum(positions[indices] - (self.k - self.s), 0)
            for indices in (first, last)
        )
        spans = {
            "start": starts,
            "other_start": starts + shifts[first],
            "length": ends - starts + 1,
        }
        return similarity, to_list_array(
            spans, np.searchsorted(text_ids[first], np.arange(len(left.bounds)))
        )


def fingerprint_documents(
    docs: DataFrame, scheme: SyncmerScheme = SyncmerScheme()
) -> DataFrame:
    """Return each document's ``doc_id``, full-text ``fingerprint`` and ``n_anchors``.

    Identical texts have identical fingerprints, with about one anchor per ``(k - s + 1) / 2`` characters.
    Null and empty texts have an empty fingerprint. Produces one row per input row without a shuffle.
    """
    text_df = docs.select(docs["doc_id"].cast("bigint"), "text")

    def fingerprint_chunk(chunk: pa.RecordBatch) -> ColumnarData:
        anchors = scheme.anchors(to_strings(chunk["text"]))
        return {
            "doc_id": chunk["doc_id"],
            "fingerprint": anchors.encode(),
            "n_anchors": np.diff(anchors.bounds),
        }

    return map_chunks(
        text_df,
        fingerprint_chunk,
        "doc_id bigint, fingerprint string, n_anchors bigint",
    )


def compare_texts(
    df: DataFrame,
    other_cols: Sequence[str],
    keep_cols: Sequence[str] = ("doc_id",),
    scheme: SyncmerScheme = SyncmerScheme(),
) -> DataFrame:
    """Compare each row's ``text`` by fingerprint with the texts in ``other_cols``, such as revisions.

    Returns ``keep_cols``, the text's ``fingerprint``, and one struct per column in ``other_cols`` with that column's
    ``fingerprint``, its similarity to the text from 0 to 1 (``likeness``), and the matching character ``spans``.
    Null is treated as empty, and two empty texts have similarity 1. Produces one row per input row without a shuffle.
    """
    match_schema = StructType.fromDDL(
        ", ".join(
            ["fingerprint string", *(f"`{name}` {MATCH_TYPE}" for name in other_cols)]
        )
    )

    def compare_chunk(chunk: pa.RecordBatch) -> ColumnarData:
        anchors = scheme.anchors(to_strings(chunk["text"]))
        columns = {name: chunk[name] for name in keep_cols} | {
            "fingerprint": anchors.encode()
        }
        for name in other_cols:
            other_anchors = scheme.anchors(to_strings(chunk[name]))
            fields = [
                pa.array(other_anchors.encode()),
                *scheme.match(anchors, other_anchors),
            ]
            columns[name] = pa.StructArray.from_arrays(
                fields, ["fingerprint", "likeness", "spans"]
            )
        return columns

    schema = StructType([*df.select(*keep_cols).schema, *match_schema])
    return map_chunks(
        df.select(*dict.fromkeys([*keep_cols, "text", *other_cols])),
        compare_chunk,
        schema,
    )


def _match_occurrences(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map the n-th occurrence of each key in ``left`` to the index of its n-th occurrence in ``right``, or -1."""
    left_order = np.argsort(left, kind="stable")
    right_order = np.argsort(right, kind="stable")
    left = left[left_order]
    right = np.append(right[right_order], -1)
    occurrence = np.arange(len(left)) - np.searchsorted(left, left)
    candidates = np.minimum(
        np.searchsorted(right[:-1], left) + occurrence, len(right) - 1
    )
    found = right[candidates] == left
    right_indices = np.full(len(left), -1)
    right_indices[left_order[found]] = right_order[candidates[found]]
    return right_indices
