"""Word shingling and weighted MinHash using improved consistent weighted sampling (Ioffe, 2010).

Two weighted sets produce the same sample with probability equal to their weighted Jaccard similarity: the sum of
the element-wise minimum weights divided by the sum of the element-wise maximum weights.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np

from tripmart.llm.batches import lengths_to_bounds, bounds_to_segment_ids, concat_ranges
from tripmart.llm.words import SpanHasher, TokenizedTexts, mix64

TABLE_BITS = 13
ELEMENT_BATCH_SIZE = 512


def shingle_hashes(texts: Sequence[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ``length``-word shingle, and each text's bounds. A shorter text is a single shingle."""
    words = TokenizedTexts(texts)
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - length + 1, n_words > 0)
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    bounds = lengths_to_bounds(n_shingles)
    ends = np.minimum(starts + length, words.bounds[1:][bounds_to_segment_ids(bounds)])
    return SpanHasher(words.hashes).spans(starts, ends), bounds


def compute_minhash_signature(
    elements: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return one hash per sample, where a sample is an element paired with its quantized log weight (Ioffe's t)."""
    r_table, log_c_table, beta_table = _random_tables(n_samples)
    columns = np.arange(n_samples)
    log_weights = np.log(weights, dtype=np.float32)[:, None]
    min_log_a = np.full(n_samples, np.inf, np.float32)
    samples = np.zeros(n_samples, np.uint64)
    table_rows = [
        ((elements >> (TABLE_BITS * i)) & (2**TABLE_BITS - 1)).view(np.int64)
        for i in range(3)
    ]
    for start in range(0, len(elements), ELEMENT_BATCH_SIZE):
        batch = slice(start, start + ELEMENT_BATCH_SIZE)
        r = r_table.take(table_rows[0][batch], axis=0)
        beta = beta_table.take(table_rows[1][batch], axis=0)
        t = log_weights[batch] / r
        t += beta
        np.floor(t, out=t)
        # The logarithm of Ioffe's a = c / exp(r * (t - beta + 1)), computed in place.
        log_a = np.subtract(beta, t, out=beta)
        log_a -= 1
        log_a *= r
        log_a += log_c_table.take(table_rows[2][batch], axis=0)
        min_indices = log_a.argmin(axis=0)
        is_new_min = log_a[min_indices, columns] < min_log_a
        batch_samples = elements[batch][min_indices] + t[min_indices, columns].astype(
            np.int64
        ).view(np.uint64)
        min_log_a[is_new_min], samples[is_new_min] = (
            log_a[min_indices, columns][is_new_min],
            batch_samples[is_new_min],
        )
    return mix64(samples ^ mix64(columns.astype(np.uint64)))


def compute_band_keys(signature: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH key per band. Two sets share a key if all of their samples in that band match."""
    return signature.reshape(n_bands, -1).sum(axis=1).view(np.int64)


@cache
def _random_tables(n_samples: int) -> list[np.ndarray]:
    """Return tables of r, log c and beta, with r, c ~ Gamma(2, 1). Each is indexed by different bits of an element."""
    rng = np.random.default_rng(0)
    shape = (1 << TABLE_BITS, n_samples)
    tables = (
        rng.gamma(2, size=shape),
        np.log(rng.gamma(2, size=shape)),
        rng.random(shape),
    )
    return [table.astype(np.float32) for table in tables]
