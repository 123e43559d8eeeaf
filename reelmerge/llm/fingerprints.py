"""Document fingerprinting with the winnowing algorithm of Schleimer, Wilkerson and Aiken (2003).

A rolling hash is computed for each k-gram of code points, and the minimum of every ``window``
consecutive hashes is selected. Two texts with a common substring of ``k + window - 1`` code points
are guaranteed to share a hash, while matches shorter than ``k`` are ignored. About 2 / (window + 1)
of the hashes are selected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmerge.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    to_code_points,
    to_list_array,
    iter_strings,
)

# Hashes are compared by their high bits. The low bits are replaced with the position to break ties.
POSITION_BITS = 20
WINDOWS_PER_STEP = 1 << 16


def compute_fingerprint(text: Column | str, k: int = 20, window: int = 31) -> Column:
    """Return a struct of the selected ``hashes`` and their zero-based code point ``positions``, in text order.

    Ties go to the rightmost minimum. A text with fewer than ``window`` hashes is treated as a single
    window, and one shorter than ``k`` is hashed whole. An empty or null text has no hashes. Hashing is
    sensitive to case and whitespace; normalise the text first to ignore them. Requires no shuffle.
    """
    if k < 1 or not 1 <= window <= (1 << POSITION_BITS) - WINDOWS_PER_STEP:
        raise ValueError(f"k = {k} or window = {window} is out of range")

    @F.arrow_udf("struct<hashes: array<bigint>, positions: array<int>>")
    def winnow_texts(texts: pa.Array) -> pa.Array:
        hasher = RollingHash()
        fingerprints = [
            winnow(to_code_points(text), k, window, hasher)
            for text in iter_strings(texts)
        ]
        hashes = [hashes for hashes, _ in fingerprints]
        positions = [positions for _, positions in fingerprints]
        return pa.StructArray.from_arrays(
            [to_list_array(hashes, np.int64), to_list_array(positions, np.int32)],
            ["hashes", "positions"],
        )

    return winnow_texts(text)


def serialize_fingerprint(fingerprint: Column) -> Column:
    """Serialize a fingerprint as space-separated ``position:HASH`` entries, with hashes in hexadecimal."""
    positions = fingerprint["positions"]
    hashes = fingerprint["hashes"]
    return F.array_join(
        F.zip_with(
            positions, hashes, lambda pos, value: F.concat_ws(":", pos, F.hex(value))
        ),
        " ",
    )


def parse_fingerprint(text: Column | str) -> Column:
    """Parse the output of ``serialize_fingerprint`` back into a fingerprint struct."""
    hashes, positions = (
        F.regexp_extract_all(text, F.lit(pattern))
        for pattern in (r":(\w+)", r"(?<!\w)(\d+):")
    )
    signed_hashes = F.transform(
        hashes, lambda hex_hash: F.conv(hex_hash, 16, -10).cast("bigint")
    )
    return F.struct(
        signed_hashes.alias("hashes"), positions.cast("array<int>").alias("positions")
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    overlap = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    return F.coalesce(
        F.try_divide(overlap, F.size(F.array_union(left["hashes"], right["hashes"]))),
        F.lit(1.0),
    )


def shared_hash_positions(left: Column, right: Column) -> Column:
    """Return the first position of each shared hash in the ``left`` and ``right`` texts."""

    @F.arrow_udf("array<struct<left: int, right: int>>")
    def find_shared_positions(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        matches = [
            _first_shared_positions(*pair) for pair in zip(left_batch, right_batch)
        ]
        positions = np.concatenate([np.empty((0, 2), np.int32), *matches])
        pairs = pa.StructArray.from_arrays(list(positions.T.copy()), ["left", "right"])
        return pa.ListArray.from_arrays(
            lengths_to_offsets([len(rows) for rows in matches]).astype(np.int32), pairs
        )

    return find_shared_positions(left, right)


def _first_shared_positions(left: pa.Scalar, right: pa.Scalar) -> np.ndarray:
    if not (left.is_valid and right.is_valid):
        return np.empty((0, 2), np.int32)
    _, left_idx, right_idx = np.intersect1d(
        left["hashes"].values, right["hashes"].values, return_indices=True
    )
    positions = (
        np.asarray(left["positions"].values)[left_idx],
        np.asarray(right["positions"].values)[right_idx],
    )
    return np.column_stack(positions)[np.argsort(left_idx)]


def winnow(
    points: np.ndarray, k: int, window: int, hasher: RollingHash
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected hashes and their positions for one text."""
    chunks = (
        list(_winnow_in_chunks(points, min(k, len(points)), window, hasher))
        if len(points)
        else []
    )
    return (
        np.concatenate([np.empty(0, np.uint64), *[hashes for hashes, _ in chunks]]),
        np.concatenate(
            [np.empty(0, np.int64), *[positions for _, positions in chunks]]
        ),
    )


def _winnow_in_chunks(
    points: np.ndarray, k: int, window: int, hasher: RollingHash
) -> Iterator[tuple]:
    """Winnow a text in overlapping chunks to keep intermediate arrays small."""
    n_hashes = len(points) - k + 1
    window, last_position = min(window, n_hashes), -1
    for start in range(0, n_hashes - window + 1, WINDOWS_PER_STEP):
        hashes = hasher.grams(
            points[start : start + WINDOWS_PER_STEP + window + k - 2], k
        )
        positions = _rightmost_minima(hashes, window)
        positions = positions[np.diff(positions, prepend=last_position - start) != 0]
        if len(positions):
            last_position = start + positions[-1]
            yield hashes[positions], start + positions


def _rightmost_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the position of each sliding window's rightmost minimum. Each pass doubles the width covered."""
    position_mask = np.uint64((1 << POSITION_BITS) - 1)
    minima = (hashes | position_mask) - np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window:
        step = min(width, window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (~minima & position_mask).view(np.int64)
