"""Encode text to token ids with a ``tokenizers`` file, caching the ids of previously seen words."""

import json
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from clicktide.llm.arrays import sizes_to_offsets, concat_ranges, utf8_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

_CACHE_BYTES = 96 * 2**20
_BYTES_PER_ENTRY = 160
_WORDS_PER_CALL = 256
_PUNCTUATION = ".,;:!?"


class Encoder:
    """Caching encoder whose output matches tokenizing each full text without special tokens.

    A plain byte-level tokenizer never merges a word with the following space or punctuation, so
    texts are split at those boundaries and each distinct piece is encoded once. Other tokenizers
    fall back to encoding full texts.
    """

    def __init__(self, tokenizer_file: str) -> None:
        config_json = Path(tokenizer_file).read_text(encoding="utf-8")
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _encodes_words_independently(json.loads(config_json))
        # Each character of a byte-level token represents one byte.
        self._token_bytes = np.zeros(
            max(self._tokenizer.get_vocab().values()) + 1, np.int32
        )
        for token, token_id in self._tokenizer.get_vocab().items():
            self._token_bytes[token_id] = len(token)
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text in order. Nulls are treated as empty strings."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        data, text_offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[2:-1] = _word_boundary_mask(data)
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        pieces = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        ).dictionary_encode()

        encoded = self._look_up(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        lengths = (
            np.fromiter(map(len, encoded), np.int64, len(encoded))
            // TOKEN_ID_DTYPE.itemsize
        )
        indices = pieces.indices.to_numpy()
        positions = concat_ranges(sizes_to_offsets(lengths)[indices], lengths[indices])
        ids = np.frombuffer(b"".join(encoded), TOKEN_ID_DTYPE)[positions]
        for start, stop in pairwise(
            sizes_to_offsets(lengths[indices])[np.searchsorted(offsets, text_offsets)]
        ):
            yield ids[start:stop]

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        if self._known_bytes > _CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        encoded = list(map(self._known.get, pieces))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        entries = dict(self._encode_pieces([pieces[index] for index in cache_misses]))
        for index in cache_misses:
            encoded[index] = entries[pieces[index]]
        self._known.update(entries)
        self._known_bytes += _BYTES_PER_ENTRY * len(entries) + 2 * sum(
            map(len, entries.values())
        )
        return encoded

    def _encode_pieces(self, pieces: list[str]) -> Iterator[tuple[str, bytes]]:
        """Yield each piece with its ids. Space-prefixed words are batched, halving the cost."""
        words = []
        for piece in pieces:
            if self._by_word and piece[0] == " " and piece[-1].isalpha():
                words.append(piece)
            else:
                yield piece, self._ids(piece).tobytes()
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            yield from zip(batch, self._encode_words(batch))

    def _encode_words(self, words: list[str]) -> list[bytes]:
        ids = self._ids("".join(words))
        token_offsets = sizes_to_offsets(self._token_bytes[ids])
        word_offsets = sizes_to_offsets([len(word.encode()) for word in words])
        if token_offsets[-1] != word_offsets[-1]:
            # A byte is missing from the vocabulary, so token lengths cannot locate word boundaries.
            return [self._ids(word).tobytes() for word in words]
        offsets = token_offsets.searchsorted(word_offsets) * TOKEN_ID_DTYPE.itemsize
        id_bytes = ids.tobytes()
        return [id_bytes[start:stop] for start, stop in pairwise(offsets.tolist())]

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Flag spaces after a visible character and punctuation after a letter in ``data[2:]``."""
    current, previous = data[2:], data[1:-1]
    follows_visible = previous - np.uint8(0x21) <= 0x7E - 0x21
    # Two-byte characters from U+00C0 onwards are never whitespace.
    follows_visible |= data[:-2] - np.uint8(0xC3) <= 0xDF - 0xC3
    follows_letter = (previous | 0x20) - np.uint8(ord("a")) < 26
    is_punctuation = np.logical_or.reduce(
        [current == code for code in _PUNCTUATION.encode()]
    )
    return ((current == 0x20) & follows_visible) | (is_punctuation & follows_letter)


def _encodes_words_independently(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or set(token["content"]) & set(" " + _PUNCTUATION)
            for token in config.get("added_tokens", [])
        )
    )
