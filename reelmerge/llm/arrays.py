"""Vectorized helpers for Arrow batches within a task: slicing, word splitting and span hashing."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are many times larger than the text, so batches are processed in slices of about this size.
SLICE_BYTES = 1 << 20
SPANS_PER_BATCH = 1 << 14

# Any odd number has an inverse modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def iter_batch_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices with about ``target_bytes`` of text each. A longer text gets its own slice."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    ends, (ends[start - 1] if start else 0) + target_bytes, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def release_memory() -> None:
    """Release unused memory to the OS. Python workers are reused and would otherwise stay at peak memory usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def flatten_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets of each text. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a string. Nulls become empty strings and malformed bytes become U+FFFD."""
    for text in texts.cast(pa.large_binary()):
        yield (text.as_py() or b"").decode(errors="replace")


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of ``lists`` and the offsets of each list. Nulls are treated as empty."""
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0)
    )


def to_list_array(parts: list[np.ndarray], dtype: type) -> pa.ListArray:
    values = np.concatenate([np.empty(0, dtype), *parts], dtype=dtype, casting="unsafe")
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(part) for part in parts]).astype(np.int32), values
    )


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(np.asarray(lengths, np.int64))])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return (
        values[np.concatenate([[True], values[1:] != values[:-1]])]
        if len(values)
        else values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of each 64-bit value using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class RollingHash:
    """Polynomial rolling hash modulo 2^64 over integer spans, computed from prefix sum differences."""

    def __init__(self) -> None:
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def _prefix_sums(self, values: np.ndarray) -> np.ndarray:
        if len(self._powers) <= len(values):
            self._powers = np.cumprod(
                np.full(len(values) * 5 // 4 + 1, _HASH_BASE, np.uint64)
            )
            self._inverse_powers = np.cumprod(
                np.full(len(self._powers), _HASH_BASE_INVERSE, np.uint64)
            )
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            (values.astype(np.uint64) + 1) * self._powers[: len(values)], out=sums[1:]
        )
        return sums

    def grams(self, values: np.ndarray, k: int) -> np.ndarray:
        """Hash every k-gram in ``values``, which must have at least ``k`` elements."""
        sums = self._prefix_sums(values)
        return mix64((sums[k:] - sums[:-k]) * self._inverse_powers[: len(sums) - k])

    def spans(
        self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Hash ``values[start:end]`` for each span. Fastest when the spans are sorted by position."""
        hashes = np.empty(len(starts), np.uint64)
        for batch_start in range(0, len(starts), SPANS_PER_BATCH):
            batch = slice(batch_start, batch_start + SPANS_PER_BATCH)
            base_offset = starts[batch].min()
            sums = self._prefix_sums(values[base_offset : ends[batch].max()])
            local_starts = starts[batch] - base_offset
            local_ends = ends[batch] - base_offset
            hashes[batch] = mix64(
                (sums[local_ends] - sums[local_starts])
                * self._inverse_powers[local_starts]
            )
        return hashes


def hash_words(
    data: np.ndarray, offsets: np.ndarray, hasher: RollingHash
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes and per-text word offsets for the output of ``flatten_utf8``.

    Words are split on ASCII whitespace. ASCII letters are lowercased before hashing.
    """
    in_word = (data != 32) & ((data < 9) | (data > 13))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    lowered = data | (((data >= 65) & (data <= 90)).view(np.uint8) * 32)
    return hasher.spans(lowered, starts, ends), np.searchsorted(starts, offsets)
