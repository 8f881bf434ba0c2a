"""Shingle sets, MinHash signatures, and the LSH band keys and odd sketches derived from the signatures.

Odd sketches are from Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities Using
Odd Sketches" (2014). Each MinHash sample flips one bit. Samples shared by two sets cancel in the XOR of
their bitmaps, so its population count measures only the differences, which are few at high similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from recordmill.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64_windows,
    mix64,
    enumerate_runs,
    lengths_to_offsets,
    sum_runs,
)
from recordmill.llm.texts import SPACE, utf8_bytes

NUM_SAMPLES = 512
SKETCH_BITS = 1024

# These set the approximate false negative rates of LSH banding and the sketch filter for a pair at the threshold.
_BAND_MISS_PROBABILITY = 1e-5
_SKETCH_DEVIATIONS = 5
_MAX_BANDS = 48


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: a Jaccard similarity of at least `percent` over `shingle_words`-word shingles."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 25 <= self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the similarity must be 25 to 100 percent"
            )

    @property
    def banding(self) -> tuple[int, int]:
        """LSH (bands, rows per band): the longest bands (fewest candidates) with a negligible false negative rate."""
        similarity = min(self.percent, 99) / 100
        log_miss_prob = math.log(_BAND_MISS_PROBABILITY)
        options = (
            (math.ceil(log_miss_prob / math.log1p(-(similarity**rows))), rows)
            for rows in range(16, 0, -1)
        )
        return next(
            (bands, rows)
            for bands, rows in options
            if bands <= _MAX_BANDS and bands * rows <= NUM_SAMPLES
        )

    @property
    def max_odd_bits(self) -> int:
        """The maximum plausible Hamming distance between the odd sketches of a near-duplicate pair.

        With z of m bits differing and k samples, the similarity is approximately 1 + m / 4k * ln(1 - 2z / m).
        """
        similarity = self.percent / 100
        unmatched_samples = 2 * NUM_SAMPLES * (1 - similarity)
        slope = math.exp(-2 * unmatched_samples / SKETCH_BITS)
        sampling_variance = 4 * NUM_SAMPLES * similarity * (1 - similarity) * slope**2
        collision_variance = (
            SKETCH_BITS / 4 * (1 - slope**2 * (1 + 4 * unmatched_samples / SKETCH_BITS))
        )
        stddev = math.sqrt(sampling_variance + collision_variance)
        return math.ceil(SKETCH_BITS / 2 * (1 - slope) + _SKETCH_DEVIATIONS * stddev)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, and each text's offset into the hash array."""
    data, offsets = utf8_bytes(
        pc.binary_join_element_wise(pc.ascii_lower(texts).cast(pa.string()), "", " ")
    )
    in_word = (data != SPACE) & ((data < 9) | (data > 13))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    chunk_counts = (ends - starts + 7) // 8
    word_idx, chunk_idx = enumerate_runs(chunk_counts)
    positions = starts[word_idx] + 8 * chunk_idx
    excess_bits = (8 * np.maximum(positions + 8 - ends[word_idx], 0)).astype(np.uint64)
    chunks = (
        sliding_uint64_windows(data)[positions] << excess_bits
    ) + chunk_idx.astype(np.uint64) * GOLDEN_RATIO_64
    hashes = sum_runs(mix64(chunks), lengths_to_offsets(chunk_counts)) + (
        ends - starts
    ).astype(np.uint64)
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. Short texts yield one shingle, blank texts none."""
    words, offsets = word_hashes(texts)
    remaining_words = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(words))
    shingles = mix64(words)
    for step in range(1, shingle_words):
        shingles[:-step] = np.where(
            remaining_words[:-step] > step,
            mix64(shingles[:-step] + words[step:]),
            shingles[:-step],
        )
    stops = np.maximum(
        offsets[1:] - shingle_words + 1, np.minimum(offsets[:-1] + 1, offsets[1:])
    )
    return [
        _deduplicate_sorted(shingles[start:stop])
        for start, stop in zip(offsets.tolist(), stops.tolist())
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def minhash_samples(sets: list[np.ndarray]) -> np.ndarray:
    """Return MinHash signatures of shape (len(sets), NUM_SAMPLES), hashing each minimum with its permutation index."""
    sizes = np.array([len(shingles) for shingles in sets])
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    # Multiplying by an odd number permutes the odd 32-bit numbers.
    elements = np.concatenate(sets).astype(np.uint32) | 1
    multipliers = mix64(np.arange(NUM_SAMPLES)).astype(np.uint32) | 1
    minima = np.zeros((len(sets), NUM_SAMPLES), np.uint64)
    minima[sizes > 0] = np.array(
        [
            np.minimum.reduceat(elements * multiplier, starts)
            for multiplier in multipliers
        ]
    ).T
    return mix64(minima | (np.arange(NUM_SAMPLES, dtype=np.uint64) << np.uint64(32)))


def band_keys(signatures: np.ndarray, num_bands: int, rows_per_band: int) -> np.ndarray:
    return (
        signatures[:, : num_bands * rows_per_band]
        .reshape(-1, num_bands, rows_per_band)
        .sum(axis=2)
        .view(np.int64)
    )


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Return one packed bitmap per signature, where a bit is set if an odd number of samples hash to it."""
    bit_indices = (signatures >> np.uint64(32)).astype(
        np.int64
    ) % SKETCH_BITS + SKETCH_BITS * np.arange(len(signatures))[:, None]
    counts = np.bincount(
        bit_indices.ravel(), minlength=len(signatures) * SKETCH_BITS
    ).astype(np.uint8)
    return np.packbits(counts.reshape(-1, SKETCH_BITS) & 1, axis=1)


def unpack_sketches(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of odd sketches to a uint64 matrix with one row per sketch."""
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(
        -1, SKETCH_BITS // 64
    )


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left ^ right).sum(axis=-1)


def prefix_filter_shingles(
    shingles: np.ndarray, common_shingles: np.ndarray, percent: int
) -> np.ndarray:
    """Return prefix filtering keys, with `common_shingles` ordered last. Any two similar sets share a key.

    If a similar set can be missing at most k of this set's shingles, their first shared shingle must be
    among this set's first k + 1. All common shingles are represented by the sentinel key 0.
    """
    max_missing = len(shingles) * (100 - percent) // 100
    return np.append(
        np.setdiff1d(shingles, common_shingles, assume_unique=True), np.uint64(0)
    )[: max_missing + 1]


def are_similar(
    shingles: np.ndarray, candidates: list[np.ndarray], percent: int
) -> np.ndarray:
    """Check whether the exact Jaccard similarity of a non-empty set with each candidate is at least `percent`."""
    sizes = np.array([len(candidate) for candidate in candidates])
    elements = np.concatenate(candidates)
    is_shared = (
        shingles.take(np.searchsorted(shingles, elements), mode="clip") == elements
    )
    intersections = sum_runs(is_shared.astype(np.int64), lengths_to_offsets(sizes))
    return 100 * intersections >= percent * (len(shingles) + sizes - intersections)
