"""Shingle sets, MinHash bands and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit for each MinHash sample. Samples that two documents share cancel in the
XOR of their sketches, so its population count measures only how many differ. Similar documents
differ in few samples, so two bits per sample estimate that count almost as well as full signatures.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clicktide.llm.arrays import sizes_to_offsets, ngram_hashes, mix64, split_words

_MAX_BANDS = 48
# A pair at the threshold exceeds its expected sketch distance by this many standard deviations
# with a probability close to the false negative rate of LSH banding.
_DEVIATIONS = 5.5


@dataclass(frozen=True)
class Similarity:
    """Settings for near-duplicate matching.

    Documents match if the Jaccard similarity of their shingles is at least ``percent``.
    ``miss_rate`` is the probability that a pair exactly at the threshold shares no band. This false
    negative rate falls steeply for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    samples: int = 512
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and self.shingle_words > 0
            and 0 < self.miss_rate < 1
        ):
            raise ValueError("percent, shingle_words or miss_rate is out of range")
        if self.samples % 32 or self._bands_needed(1) > self.samples:
            raise ValueError(
                "samples must be a multiple of 32 and enough to reach miss_rate"
            )

    @property
    def band_size(self) -> int:
        """Samples per band: as many as possible, since wider bands give fewer false positives."""
        feasible_sizes = (
            size
            for size in range(32, 1, -1)
            if self._bands_needed(size) <= min(_MAX_BANDS, self.samples // size)
        )
        return next(feasible_sizes, 1)

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        return self._bands_needed(self.band_size)

    @property
    def sketch_bits(self) -> int:
        """The length of an odd sketch in bits."""
        return 2 * self.samples

    @property
    def lowest_estimate(self) -> float:
        """The minimum odd sketch similarity estimate for a pair to remain a candidate."""
        threshold = self.percent / 100
        flips = 2 * self.samples * (1 - threshold)
        minhash_var = threshold * (1 - threshold) / self.samples
        load = 4 * flips / self.sketch_bits
        sketch_var = (
            self.sketch_bits / 4 * (math.expm1(load) - load) / (2 * self.samples) ** 2
        )
        return (
            threshold
            - _DEVIATIONS * math.sqrt(minhash_var + sketch_var)
            - 4 / self.samples
        )

    def _bands_needed(self, band_size: int) -> int:
        p_match = (self.percent / 100) ** band_size
        return (
            1
            if p_match == 1
            else math.ceil(math.log(self.miss_rate) / math.log1p(-p_match))
        )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit word shingle hashes of each ASCII-lowercased text.

    A text shorter than ``shingle_words`` forms a single shingle, and a text without words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    shingles = ngram_hashes(words.hashes, shingle_words)
    sets = []
    for start, stop in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if stop - start < shingle_words:
            sets.append(ngram_hashes(words.hashes[start:stop], max(stop - start, 1)))
            continue
        ordered = np.sort(shingles[start : stop - shingle_words + 1])
        is_first = np.ones(len(ordered), bool)
        np.not_equal(ordered[1:], ordered[:-1], out=is_first[1:])
        sets.append(ordered[is_first])
    return sets


def minhash(sets: list[np.ndarray], samples: int) -> np.ndarray:
    """Return one MinHash signature per set, hashing each sample together with its position.

    The signature of an empty set is not meaningful.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets).astype(np.uint32)
    starts = sizes_to_offsets(sizes[sizes > 0])[:-1]
    sample_ids = np.arange(1, samples + 1, dtype=np.uint64)
    min_hashes = np.empty((samples, len(starts)), np.uint32)
    permuted = np.empty_like(shingles)
    for row, multiplier in zip(min_hashes, (mix64(sample_ids) | 1).astype(np.uint32)):
        np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), starts, out=row
        )
    signatures = np.zeros((len(sets), samples), np.uint64)
    signatures[sizes > 0] = min_hashes.T
    return mix64(signatures | (sample_ids << 32))


def compute_band_keys(signatures: np.ndarray, similarity: Similarity) -> np.ndarray:
    """Return one LSH bucket key per document and band. Identical bands get the same key."""
    banded = signatures[:, : similarity.bands * similarity.band_size]
    return (
        banded.reshape(len(signatures), similarity.bands, -1).sum(axis=2).view(np.int64)
    )


def compute_odd_sketches(signatures: np.ndarray, bits: int) -> np.ndarray:
    """Compress each MinHash signature into a parity bitmap, packed into 64-bit words."""
    row_offsets = np.arange(len(signatures))[:, None] * bits
    bit_indices = row_offsets + (signatures % np.uint64(bits)).view(np.int64)
    flips = np.bincount(bit_indices.ravel(), minlength=len(signatures) * bits)
    return (
        np.packbits((flips & 1).astype(bool))
        .view(np.int64)
        .reshape(len(signatures), -1)
    )


def estimate_similarities(
    left: np.ndarray, right: np.ndarray, samples: int
) -> np.ndarray:
    """Estimate the Jaccard similarity for each pair of left and right odd sketches."""
    bits = 64 * left.shape[-1]
    distance = np.bitwise_count((left ^ right).view(np.uint64)).sum(
        axis=-1, dtype=np.int32
    )
    flips = -bits / 2 * np.log(np.maximum(1 - 2 * np.arange(bits + 1) / bits, 1e-9))
    return np.maximum(1 - flips / (2 * samples), 0)[distance]


def intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute exact pairwise intersection sizes as a product of membership matrices."""
    shared = np.intersect1d(
        *(_union(side) for side in (left, right)), assume_unique=True
    )
    sizes = np.zeros((len(left), len(right)), np.int64)
    step = max(1, 2**22 // (len(left) + len(right)))
    for start in range(0, len(shared), step):
        lhs, rhs = (
            _membership_matrix(side, shared[start : start + step])
            for side in (left, right)
        )
        sizes += (lhs @ rhs.T).astype(np.int64)
    return sizes


def _union(sets: list[np.ndarray]) -> np.ndarray:
    ordered = np.sort(np.concatenate(sets))
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _membership_matrix(sets: list[np.ndarray], universe: np.ndarray) -> np.ndarray:
    matrix = np.zeros((len(sets), len(universe)), np.float32)
    for row, members in zip(matrix, sets):
        start = members.searchsorted(universe[0])
        stop = members.searchsorted(universe[-1], "right")
        in_range = members[start:stop]
        columns = universe.searchsorted(in_range)
        row[columns[universe[columns] == in_range]] = 1
    return matrix
