"""Array helpers for comparing the strings in a block within a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PAIRS_PER_CHUNK = 1 << 16


def code_points(strings: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings, and the length of each string."""
    flat_code_points = np.frombuffer(
        "".join(strings.to_pylist()).encode("utf-32-le"), dtype=np.uint32
    )
    return flat_code_points, pc.utf8_length(strings).to_numpy().astype(np.int64)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with a bijective (collision-free) mixing function."""
    values = (values ^ values >> 31) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ values >> 29


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ``[start, start + length)`` ranges."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def iter_range_pairs(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (range ID, index) arrays in chunks of about ``PAIRS_PER_CHUNK``, or more if a single range is larger."""
    range_ids = np.flatnonzero(lengths)
    chunk_ids = (np.cumsum(lengths[range_ids]) - 1) // PAIRS_PER_CHUNK
    for chunk in np.split(range_ids, np.flatnonzero(np.diff(chunk_ids)) + 1):
        if len(chunk):
            yield np.repeat(chunk, lengths[chunk]), expand_ranges(
                starts[chunk], lengths[chunk]
            )
