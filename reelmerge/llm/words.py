"""Vectorised word splitting and hashing for batches of texts, without creating a Python object per word."""

import string

import numpy as np
import pyarrow as pa

from reelmerge.llm.arrays import lengths_to_offsets, concat_ranges, mix64, flatten_utf8

WHITE_SPACE = string.whitespace.encode()
# All ASCII bytes except letters and digits.
NON_ALPHANUMERIC_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE
) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words of ``texts`` as ASCII-lowercased bytes, and per-text offsets.

    Words are delimited by ``separators``, which must be ASCII and include the space. Nulls produce no words.
    """
    data, offsets = flatten_utf8(texts)
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    normalized = data.tobytes().translate(
        bytes.maketrans(upper + separators, lower + b" " * len(separators))
    )
    in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts + 1)),
        pa.py_buffer(normalized.translate(None, b" ")),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ), np.searchsorted(starts, offsets)


def hash_strings(values: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each value. Different seeds give independent hashes.

    Each 8-byte block is mixed with a position-dependent key before summing. This avoids structured
    collisions, such as those that Thue-Morse strings cause in a polynomial hash modulo 2^64.
    """
    data, offsets = flatten_utf8(values)
    lengths = np.diff(offsets)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    keys = mix64(
        np.arange(1, lengths.max(initial=0) // 8 + 2, dtype=np.uint64)
        + np.uint64(seed << 32)
    )
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)

    def hash_blocks(
        starts: np.ndarray, ends: np.ndarray, key: np.ndarray
    ) -> np.ndarray:
        return mix64((uint64_view[starts] & masks[np.minimum(ends - starts, 8)]) ^ key)

    sums = hash_blocks(offsets[:-1], offsets[1:], keys[0])
    multi_block_rows = np.flatnonzero(lengths > 8)
    num_extra_blocks = (lengths[multi_block_rows] - 1) // 8
    rows = np.repeat(multi_block_rows, num_extra_blocks)
    block_indices = concat_ranges(np.ones_like(num_extra_blocks), num_extra_blocks)
    np.add.at(
        sums,
        rows,
        hash_blocks(
            offsets[rows] + 8 * block_indices, offsets[rows + 1], keys[block_indices]
        ),
    )
    return mix64(sums + lengths.astype(np.uint64))
