"""Shingling and MinHash LSH banding, using one-permutation hashing with optimal densification (Shrivastava, 2017)."""

from itertools import count

import numpy as np
import pyarrow as pa

from reelstrata.llm.arrays import (
    GOLDEN_GAMMA,
    distinct_per_segment,
    mix64,
    counts_to_offsets,
    concat_ranges,
    rolling_hashes,
)
from reelstrata.llm.words import LOWER_CASE, Words

NUM_BINS = 256
PARITY_WORDS = 16

_BIN_SHIFT = 64 - 8
_EMPTY_BIN = np.iinfo(np.uint64).max


def compute_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets.

    A shingle is `size` consecutive lowercased words. A shorter text has one shingle, and a text without words has none.
    """
    words = Words.of(texts, LOWER_CASE)
    padding = np.where(words.counts > 0, np.maximum(size - words.counts, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    counts = np.maximum(words.counts + padding - size + 1, 0)
    shingles = rolling_hashes(hashes, size)[
        concat_ranges(counts_to_offsets(words.counts + padding)[:-1], counts)
    ]
    return distinct_per_segment(shingles, counts_to_offsets(counts))


def compute_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature of `NUM_BINS` values for each shingle set.

    Two sets agree in a bin with probability equal to their Jaccard similarity. A hash's leading bits select its bin,
    and each bin keeps its minimum. An empty bin probes other bins in a pseudorandom order, specific to that bin but
    shared by all sets, and copies the first one that was originally non-empty.
    """
    sizes = np.diff(offsets)
    min_hashes = np.full(len(sizes) * NUM_BINS, _EMPTY_BIN, np.uint64)
    np.minimum.at(
        min_hashes,
        np.repeat(np.arange(len(sizes)) * NUM_BINS, sizes)
        + (shingles >> _BIN_SHIFT).view(int),
        shingles,
    )
    signatures = min_hashes.copy()
    empty_bins = np.flatnonzero(
        (min_hashes == _EMPTY_BIN) & np.repeat(sizes > 0, NUM_BINS)
    )
    for attempt in count(1):
        if not len(empty_bins):
            return signatures.reshape(-1, NUM_BINS)
        probe_bins = (
            mix64(
                np.arange(attempt * NUM_BINS, (attempt + 1) * NUM_BINS, dtype=np.uint64)
                * GOLDEN_GAMMA
            )
            >> _BIN_SHIFT
        )
        signatures[empty_bins] = probed = min_hashes[
            empty_bins
            + (probe_bins.view(int) - np.arange(NUM_BINS))[empty_bins % NUM_BINS]
        ]
        empty_bins = empty_bins[probed == _EMPTY_BIN]


def choose_band_width(similarity: float, miss_rate: float) -> int:
    """Return the largest band width, in bins, whose false negative rate at `similarity` is at most `miss_rate`."""
    valid_widths = [
        width
        for width in range(1, NUM_BINS + 1)
        if (1 - similarity**width) ** (NUM_BINS // width) <= miss_rate
    ]
    return max(valid_widths, default=1)


def compute_band_keys(signatures: np.ndarray, width: int) -> np.ndarray:
    """Compute each signature's LSH bucket keys, one per band of `width` bins. Salting keeps the bands' keys distinct."""
    num_bands = NUM_BINS // width
    salted = mix64(
        signatures[:, : num_bands * width]
        + np.arange(num_bands * width, dtype=np.uint64) * GOLDEN_GAMMA
    )
    return salted.reshape(-1, num_bands, width).sum(axis=2).view(np.int64)


def compute_parity_bits(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a parity sketch per set. Hamming distance is a lower bound on the size of the symmetric difference."""
    sizes = np.diff(offsets)
    num_bits = 64 * PARITY_WORDS
    bit_indices = np.repeat(np.arange(len(sizes)) * num_bits, sizes) + (
        shingles % num_bits
    ).view(int)
    return (
        np.packbits(np.bincount(bit_indices, minlength=len(sizes) * num_bits) % 2)
        .view(np.int64)
        .reshape(-1, PARITY_WORDS)
    )
