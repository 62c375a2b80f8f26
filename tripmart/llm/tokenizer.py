"""Serializable wrapper for ``tokenizers`` and ``sentencepiece`` tokenizers, for use in Spark tasks."""

import hashlib
import json
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from importlib import metadata
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from tripmart.llm.batches import lengths_to_bounds, pack_segments

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
TOKEN_ID_DTYPE = np.dtype("<u4")

EncodedBatch = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Tokenizer:
    """The contents of a vocabulary file. It is serialized with the task, so executors do not need the file."""

    library: str
    content: bytes = field(repr=False)

    @classmethod
    def from_file(cls, path: str | os.PathLike | None = None) -> "Tokenizer":
        """Read a ``.json`` or ``.model`` file. Defaults to :data:`DEFAULT_TOKENIZER` in ``$TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "give the path of a tokenizer file, or set TOKENIZER_DIR to the folder that holds them"
            )
        path = (
            Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
            if path is None
            else Path(path)
        )
        if path.suffix not in LIBRARY_BY_EXTENSION:
            raise ValueError(f"{path} is neither a .json nor a .model file")
        return cls(LIBRARY_BY_EXTENSION[path.suffix], path.read_bytes())

    @property
    def version(self) -> str:
        """A hash of everything that determines the token ids: the vocabulary, the library and its version."""
        return hashlib.sha256(
            f"{self.library} {metadata.version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def encode(self, texts: Sequence[str]) -> EncodedBatch:
        """Return the concatenated token ids and each text's bounds, without special tokens, truncation or padding."""
        return _load_encoder(self)(texts)


def unload_tokenizers() -> None:
    """Clear this process's cached vocabularies and words. They are reloaded on the next call to encode."""
    _load_encoder.cache_clear()


@lru_cache(maxsize=2)
def _load_encoder(tokenizer: Tokenizer):
    if tokenizer.library == "sentencepiece":
        processor = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.content)
        return lambda texts: _flatten_ids(processor.encode(list(texts), num_threads=1))

    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model = tokenizers.Tokenizer.from_buffer(tokenizer.content)
    model.no_truncation()
    model.no_padding()

    def encode(texts: Sequence[str]) -> EncodedBatch:
        return _flatten_ids(
            [
                encoding.ids
                for encoding in model.encode_batch_fast(texts, add_special_tokens=False)
            ]
        )

    byte_lengths = _token_byte_lengths(json.loads(tokenizer.content))
    return encode if byte_lengths is None else _WordCachingEncoder(encode, byte_lengths)


def _flatten_ids(ids: list[list[int]]) -> EncodedBatch:
    return np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE), lengths_to_bounds(
        map(len, ids)
    )


def _token_byte_lengths(config: dict) -> np.ndarray | None:
    """Return each token's byte length for a byte-level BPE whose tokens never cross a word boundary, else None."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config.get("added_tokens", [])
    if (
        config.get("normalizer")
        or (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE")
        or pre_tokenizer.get("add_prefix_space", True)
        or not pre_tokenizer.get("use_regex", True)
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        or not model["vocab"].keys()
        >= set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(re.search(r"[\s.,]", token["content"]) for token in added_tokens)
    ):
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.bincount(list(byte_lengths), list(byte_lengths.values())).astype(np.int64)


class _WordCachingEncoder:
    """Speeds up encoding by caching token ids per word in this process and calling the library only on cache misses.

    A word includes its leading whitespace. The tokenizer always splits at the end of a word, so concatenating the
    ids of a text's words gives the same result as encoding the whole text.
    """

    MAX_WORDS, MAX_WORD_BYTES, WORDS_PER_CALL = 1 << 19, 48, 256

    def __init__(self, encode, byte_lengths: np.ndarray):
        self._encode, self._widths = encode, byte_lengths
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: Sequence[str]) -> EncodedBatch:
        utf8_texts = [text.encode() for text in texts]
        content = b"".join(utf8_texts)
        text_bounds = lengths_to_bounds(map(len, utf8_texts))
        is_word_end = _word_end_mask(content)
        is_word_end[text_bounds] = True
        word_bounds = np.flatnonzero(is_word_end)
        buffers = [None, pa.py_buffer(word_bounds), pa.py_buffer(content)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_bounds) - 1, buffers
        ).dictionary_encode()
        ids = pa.array(
            self._look_up(words.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        _, offsets, data = ids.take(words.indices).buffers()
        bounds = (
            np.frombuffer(offsets, np.int64)[np.searchsorted(word_bounds, text_bounds)]
            // TOKEN_ID_DTYPE.itemsize
        )
        return np.frombuffer(data or b"", TOKEN_ID_DTYPE, bounds[-1]), bounds

    def _look_up(self, words: np.ndarray) -> list[bytes]:
        ids = list(map(self._known.get, words))
        miss_indices = [i for i, word_ids in enumerate(ids) if word_ids is None]
        new_words = words[miss_indices].tolist()
        for i, word, word_ids in zip(
            miss_indices, new_words, self._encode_words(new_words)
        ):
            ids[i] = word_ids
            if len(self._known) < self.MAX_WORDS and len(word) <= self.MAX_WORD_BYTES:
                self._known[word] = word_ids
        return ids

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words in concatenated chunks to save calls, splitting wherever two adjacent words could merge."""
        content = b"".join(words)
        bounds = lengths_to_bounds(map(len, words))
        split_mask = ~_word_end_mask(content)[bounds]
        split_mask[:: self.WORDS_PER_CALL] = True
        splits = bounds[split_mask].tolist()
        ids, _ = self._encode(
            [content[start:end].decode() for start, end in zip(splits, splits[1:])]
        )
        return pack_segments(
            ids, np.searchsorted(lengths_to_bounds(self._widths[ids]), bounds).tolist()
        )


def _word_end_mask(content: bytes) -> np.ndarray:
    """Mark the byte offsets where a word is guaranteed to end: before whitespace, or between a letter and '.' or ','."""
    data = np.frombuffer(b"  " + content + b"\0", np.uint8)
    second_prev_byte = data[:-2]
    prev_byte = data[1:-1]
    next_byte = data[2:]
    # uint8 subtraction wraps, so each comparison is a range check: visible ASCII, or a two-byte letter's lead byte.
    is_visible = (prev_byte - 0x21 < 0x5E) | (second_prev_byte - 0xC3 < 0x1D)
    is_letter = (prev_byte | 0x20) - ord("a") < 26
    before_space, before_punct = (
        (next_byte == ord(first)) | (next_byte == ord(second))
        for first, second in (" \n", ".,")
    )
    return (is_visible & before_space) | (is_letter & before_punct)
