"""Vectorized tokenization and token hashing for batches of texts."""

import sys
from collections.abc import Callable, Sequence
from functools import cache
from operator import attrgetter

import numpy as np
import pyarrow as pa
import regex

from tripmart.llm.batches import lengths_to_bounds, bounds_to_segment_ids

SPACE, LETTER, IDEOGRAPH, SYMBOL = range(4)
# Later patterns take precedence. Scripts written without spaces are split into single characters.
KIND_PATTERNS = {
    SYMBOL: r"[^\s\p{Cc}]+",
    LETTER: r"[\p{L}\p{M}\p{N}]+",
    IDEOGRAPH: r"[\p{Han}\p{Hiragana}\p{Katakana}]+",
}

# The fractional part of the golden ratio in 64 bits. It must be odd to be invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15
# Multipliers of the SplitMix64 finalizer.
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
CHAR_BATCH_SIZE = 1 << 17
N_CACHED_POWERS = 3 << 19

HashedTokens = tuple[np.ndarray, np.ndarray]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so that every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(MIX_MULTIPLIERS[0])
    values ^= values >> 27
    values *= np.uint64(MIX_MULTIPLIERS[1])
    values ^= values >> 31
    return values


def to_code_points(text: str) -> np.ndarray:
    """Convert a text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and inverse indices. Hash-based, so best suited to low-cardinality input."""
    encoded = pa.array(values).dictionary_encode()
    uniques, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return uniques, ranks[encoded.indices.to_numpy()]


class SpanHasher:
    """Computes the polynomial rolling hash of any span of an array in constant time."""

    def __init__(self, values: np.ndarray):
        powers, self._inverse_powers = _get_powers(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values, powers[1:], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each span. Equal content has the same hash regardless of position."""
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of the given width."""
        n_windows = max(len(self._sums) - width, 0)
        return mix64(
            (self._sums[width:] - self._sums[:n_windows])
            * self._inverse_powers[:n_windows]
        )


class TokenizedTexts:
    """Tokens of a batch of texts: alphanumeric runs and, if ``symbols`` is set, runs of other visible characters.

    ``hashes`` are case-insensitive. The tokens of text ``i`` range from ``bounds[i]`` to ``bounds[i + 1]``. ``starts``
    and ``ends`` are offsets into ``chars`` and ``lowered``, in which the texts begin at ``text_starts``.
    """

    def __init__(self, texts: Sequence[str], symbols: bool = False):
        self.text_starts = lengths_to_bounds(len(text) + 1 for text in texts) + 1
        self.chars = to_code_points("\n".join(["", *texts, ""]))
        self.lowered = _build_char_table(symbols)[self.chars]
        kinds = (self.lowered >> 24).astype(np.uint8)
        self.lowered &= 0xFFFFFF
        boundaries = (
            np.flatnonzero((kinds[1:] != kinds[:-1]) | (kinds[1:] == IDEOGRAPH)) + 1
        )
        start_indices = np.flatnonzero(kinds[boundaries] != SPACE)
        self.starts = boundaries[start_indices]
        self.ends = boundaries[start_indices + 1]
        self.kinds = kinds[self.starts]
        self.hasher = SpanHasher(self.lowered)
        self.hashes = self.hasher.spans(self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, self.text_starts)


def hash_in_batches(
    hash_fn: Callable[[Sequence[str]], HashedTokens], texts: Sequence[str]
) -> HashedTokens:
    """Apply ``hash_fn`` in batches small enough for the CPU cache, and concatenate the hashes and bounds."""
    splits = (
        np.flatnonzero(
            np.diff(lengths_to_bounds(map(len, texts))[1:] // CHAR_BATCH_SIZE)
        )
        + 1
    )
    hashes, bounds = zip(
        *(
            hash_fn(texts[start:end])
            for start, end in zip([0, *splits], [*splits, len(texts)])
        )
    )
    return np.concatenate(hashes), lengths_to_bounds(
        np.concatenate([np.diff(offsets) for offsets in bounds])
    )


def hash_tokens(texts: Sequence[str]) -> HashedTokens:
    """Tokenize texts and return only the ``hashes`` and ``bounds`` of :class:`TokenizedTexts`."""
    return hash_in_batches(
        lambda batch: attrgetter("hashes", "bounds")(TokenizedTexts(batch)), texts
    )


class TermMatrix:
    """A sparse document-term matrix over the sorted unique ``keys``, with document frequencies in ``counts``.

    Each (text, key) pair that occurs has one entry, ordered by text, in ``texts``, ``terms`` (an index into ``keys``)
    and ``frequencies``. The entries of text ``i`` range from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    def __init__(self, keys: np.ndarray, term_ids: np.ndarray, bounds: np.ndarray):
        entries, self.frequencies = np.unique(
            bounds_to_segment_ids(bounds) << 32 | term_ids, return_counts=True
        )
        self.keys = keys
        self.texts = entries >> 32
        self.terms = entries & 0xFFFFFFFF
        self.bounds = np.searchsorted(self.texts, np.arange(len(bounds)))
        self.lengths = np.diff(bounds)
        self.counts = np.bincount(self.terms, minlength=len(keys))


@cache
def _build_char_table(symbols: bool) -> np.ndarray:
    """Build a lookup table from each code point to its lowercase form, with the character kind in the top byte."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    all_chars = table.tobytes().decode("utf-32-le", "surrogatepass")
    for upper_char in regex.findall(r"[\p{Lu}\p{Lt}]", all_chars):
        table[ord(upper_char)] = ord(upper_char.lower()[0])
    kinds = np.full(len(table), SPACE, np.uint32)
    for kind, pattern in KIND_PATTERNS.items():
        if symbols or kind != SYMBOL:
            for match in regex.finditer(pattern, all_chars):
                kinds[match.start() : match.end()] = kind
    return table | kinds << 24


def _get_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``count`` powers of the hash base and its inverse, cached for all but the longest texts."""
    tables = (
        _get_cached_power_tables()
        if count <= N_CACHED_POWERS
        else _compute_power_tables(count)
    )
    return tables[0, :count], tables[1, :count]


@cache
def _get_cached_power_tables() -> np.ndarray:
    return _compute_power_tables(N_CACHED_POWERS)


def _compute_power_tables(count: int) -> np.ndarray:
    factors = np.repeat(
        np.array([[HASH_BASE], [pow(HASH_BASE, -1, 2**64)]], np.uint64), count, axis=1
    )
    factors[:, 0] = 1
    return np.cumprod(factors, axis=1, out=factors)
