"""Executor-side array helpers for Arrow string buffers and 64-bit word and n-gram hashing."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in chunks small enough for the temporary arrays to fit in the CPU cache.
CHUNK_BYTES = 2**19

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
_SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(_SPLITMIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_SPLITMIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], *columns: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``limit`` bytes in the given text columns."""
    for batch in batches:
        row_sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy() + 64
            for name in columns
        )
        for row_slice in chunk_slices(row_sizes, limit):
            yield batch[row_slice]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class TokenizedTexts(NamedTuple):
    """Word hashes and offsets for a batch of texts, stored in flat arrays."""

    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def of_text(self, text_index: int) -> slice:
        """Return the slice of words belonging to the given text."""
        return slice(self.bounds[text_index], self.bounds[text_index + 1])

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.hashes)
        )

    def code_points_before(
        self, text_indices: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets from ``starts`` or ``ends`` to code point offsets in each text."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_offsets = self.text_starts[text_indices]
        continuation_counts = np.searchsorted(
            continuation_offsets, byte_offsets
        ) - np.searchsorted(continuation_offsets, text_offsets)
        return byte_offsets - text_offsets - continuation_counts


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace and hash each word."""
    # Padding separates the texts and makes it safe to read eight bytes from anywhere in a word.
    padding, separator = (pa.scalar(text, pa.large_string()) for text in (" " * 8, ""))
    padded = pc.binary_join_element_wise(
        texts.cast(pa.large_string()), padding, separator, null_handling="replace"
    )
    data, text_offsets = utf8_bytes(padded)
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 4)
    word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = word_boundaries[0::2].copy()
    ends = word_boundaries[1::2].copy()
    hashes = _hash_byte_ranges(data, starts, ends - starts)
    return TokenizedTexts(
        hashes, np.searchsorted(starts, text_offsets), data, text_offsets, starts, ends
    )


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each range by summing its 8-byte block hashes, each salted with the remaining length."""
    if not len(starts):
        return np.empty(0, np.uint64)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        unused_bits = ((8 - np.minimum(remaining_bytes, 8)) << 3).view(np.uint64)
        return mix64(
            (uint64_view[offsets] << unused_bits)
            + remaining_bytes.view(np.uint64) * np.uint64(_SPLITMIX_INCREMENT)
        )

    hashes = hash_blocks(starts, lengths)
    multiblock_indices = np.flatnonzero(lengths > 8)
    if len(multiblock_indices):
        tail_counts = (lengths[multiblock_indices] - 1) >> 3
        range_indices = np.repeat(multiblock_indices, tail_counts)
        block_offsets = concat_ranges(np.ones_like(tail_counts), tail_counts) << 3
        tail_hashes = mix64(
            hash_blocks(
                starts[range_indices] + block_offsets,
                lengths[range_indices] - block_offsets,
            )
        )
        hashes[multiblock_indices] += np.add.reduceat(
            tail_hashes, sizes_to_offsets(tail_counts)[:-1]
        )
    return hashes


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every word n-gram by recursively combining the hashes of half-length n-grams."""
    if n == 1:
        return word_hashes
    half = n // 2
    half_hashes = ngram_hashes(word_hashes, n - half)
    return mix64(
        half_hashes[:-half] * np.uint64(_SPLITMIX_INCREMENT) + half_hashes[half:]
    )
