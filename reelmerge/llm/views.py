"""The two feature views of a document used to train the quality classifiers.

The *content* view covers word frequencies, character classes and repetition. The *page* view has
no lexical features and covers only source metadata and layout.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reelmerge.llm.arrays import (
    RollingHash,
    iter_batch_slices,
    sorted_distinct,
    flatten_utf8,
    hash_words,
)

WORD_BUCKETS = 128
# Hash each source or language into several buckets so that two values rarely collide in all of them.
FIELD_BUCKETS, BUCKETS_PER_FIELD = 64, 3
# Two more classes are implicit: symbols (all remaining ASCII) and non-ASCII.
CHARACTER_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\r\n",
    b".,",
    b"!?",
    b"'\"()-:;",
)
# Each page metric is expanded into a linear spline basis over its range so that its effect can be nonlinear.
NUM_KNOTS = 10
PAGE_METRIC_RANGES = {
    "log2 of the bytes": (2, 18),
    "log2 of the lines": (0, 9),
    "log2 of the bytes per line": (3, 13),
    "share of the longest line": (0, 1),
    "bytes per space": (3, 12),
    "compressed share": (0, 1),
}

_NUM_CHARACTER_CLASSES = len(CHARACTER_CLASSES) + 2
NUM_CONTENT_FEATURES = WORD_BUCKETS + _NUM_CHARACTER_CLASSES + 4
NUM_PAGE_FEATURES = FIELD_BUCKETS + NUM_KNOTS * len(PAGE_METRIC_RANGES)
# Weight of ratio features relative to a single word feature, since they generalise far better to unseen text.
_RATIO_FEATURE_WEIGHT = 4


def extract_view_features(
    texts: pa.Array, field_hashes: list[pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """Return content and page features, one row per text. ``field_hashes`` has one array per metadata column."""
    content_features = np.zeros((len(texts), NUM_CONTENT_FEATURES), np.float16)
    page_metrics = np.zeros((len(texts), len(PAGE_METRIC_RANGES)))
    byte_classes = _build_byte_class_table()
    codec = pa.Codec("lz4_raw")
    for row, (data, word_hashes) in enumerate(_iter_bytes_and_word_hashes(texts)):
        if len(word_hashes):
            byte_counts = np.bincount(data, minlength=256)
            content_features[row] = _content_features(
                word_hashes,
                np.bincount(byte_classes, byte_counts, _NUM_CHARACTER_CLASSES)
                / len(data),
            )
            page_metrics[row] = _page_metrics(data, byte_counts[ord(" ")], codec)

    metadata_features = np.zeros((len(texts), FIELD_BUCKETS))
    for hashes in field_hashes:
        for i in range(BUCKETS_PER_FIELD):
            metadata_features[
                np.arange(len(texts)), (hashes.to_numpy() >> 16 * i) % FIELD_BUCKETS
            ] += 0.5
    low, high = np.array(list(PAGE_METRIC_RANGES.values())).T
    scaled_metrics = ((page_metrics - low) / (high - low)).clip(0, 1) * (NUM_KNOTS - 1)
    layout_features = np.maximum(
        0, 1 - np.abs(scaled_metrics[..., None] - np.arange(NUM_KNOTS))
    ).reshape(len(texts), -1)
    return content_features, np.hstack([metadata_features, 2 * layout_features]).astype(
        np.float16
    )


def _build_byte_class_table() -> np.ndarray:
    byte_classes = np.where(
        np.arange(256) < 128, _NUM_CHARACTER_CLASSES - 2, _NUM_CHARACTER_CLASSES - 1
    )
    for class_id, characters in enumerate(CHARACTER_CLASSES):
        byte_classes[list(characters)] = class_id
    return byte_classes


def _iter_bytes_and_word_hashes(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    rolling_hash = RollingHash()
    for row_slice in iter_batch_slices(texts):
        data, byte_offsets = flatten_utf8(texts[row_slice])
        word_hashes, word_offsets = hash_words(data, byte_offsets, rolling_hash)
        yield from zip(
            np.split(data, byte_offsets[1:-1]),
            np.split(word_hashes, word_offsets[1:-1]),
        )


def _content_features(word_hashes: np.ndarray, class_ratios: np.ndarray) -> np.ndarray:
    n = len(word_hashes)
    bucket_counts = np.bincount(
        (word_hashes % WORD_BUCKETS).view(np.int64), minlength=WORD_BUCKETS
    )
    trigram_hashes = word_hashes[2:] + 3 * word_hashes[1:-1] + 9 * word_hashes[:-2]
    repetition = [
        1 - len(sorted_distinct(word_hashes)) / n,
        (len(trigram_hashes) - len(sorted_distinct(trigram_hashes))) / n,
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / n,
        (bucket_counts.max() - 1) / n,
    ]
    return np.concatenate(
        [
            np.sqrt(bucket_counts / n),
            _RATIO_FEATURE_WEIGHT * np.append(np.sqrt(class_ratios), repetition),
        ]
    )


def _page_metrics(data: np.ndarray, num_spaces: int, codec: pa.Codec) -> list[float]:
    num_bytes = len(data)
    line_lengths = np.diff(
        np.flatnonzero(data == ord("\n")), prepend=0, append=num_bytes
    )
    ratios = (
        line_lengths.max() / num_bytes,
        num_bytes / (num_spaces + 1),
        len(codec.compress(data)) / num_bytes,
    )
    return [
        *np.log2([num_bytes, len(line_lengths), num_bytes / len(line_lengths)]),
        *ratios,
    ]
