"""NumPy helpers for hashing, segmented arrays, spans and conversion to and from Arrow."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd number nearest to 2^64 divided by the golden ratio.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash for each full sliding window of `window_size` hashes by repeatedly doubling the width."""
    if len(hashes) < window_size:
        return hashes[:0]
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        width += step
    return hashes


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, with the total length as the last element."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any of the half-open spans."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def is_run_start(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_start[1:])
    return is_start


def distinct_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment delimited by `offsets`, returning the new values and offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    keep_mask = is_run_start(values)
    keep_mask[offsets[offsets < len(values)]] = True
    return values[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )


def find_hash_positions(hashes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes found in `targets`. A prefilter on the low bits avoids most binary searches."""
    mask = 2 ** min(len(targets).bit_length() + 5, 26) - 1
    prefilter = np.zeros(mask + 1, bool)
    prefilter[targets & mask] = True
    indices = np.flatnonzero(prefilter[hashes & mask])
    targets = np.sort(targets)
    return indices[
        targets.take(np.searchsorted(targets, hashes[indices]), mode="clip")
        == hashes[indices]
    ]


def concat_utf8(texts: pa.Array, terminator: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Concatenate texts as UTF-8, each followed by `terminator`. Return the bytes and offsets; nulls count as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    if terminator:
        values = pc.binary_join_element_wise(
            values, *(pa.scalar(part, values.type) for part in (b"", terminator))
        )
    offsets = np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        values.buffers()[2][offsets[0] : offsets[-1]].to_pybytes(),
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment of `values` delimited by `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(column: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Decode an Arrow binary array into values and offsets. This is the inverse of `to_binary_array`."""
    data, offsets = concat_utf8(column)
    values = np.frombuffer(data, dtype)
    return values, offsets // values.itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment of `values` delimited by `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per matrix row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def read_uint64_prefixes(
    padded: bytes, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Read `count` bytes (at most eight) from each start as a uint64. Eight bytes must be readable at each start."""
    strided_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    return strided_view[starts] & _LOW_BYTE_MASKS.take(counts, mode="clip")
