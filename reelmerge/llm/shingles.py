"""Shingle sets, bottom-k sketches, and task-local candidate filtering and exact Jaccard verification."""

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from reelmerge.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    to_list_array,
    flatten_lists,
    concat_ranges,
    iter_batch_slices,
    sorted_distinct,
    flatten_utf8,
)
from reelmerge.llm.words import hash_strings, split_words

SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, sketch array<bigint>, parities array<bigint>"
)
VALUES_PER_BATCH = 1 << 20
LISTS_PER_BATCH = 2_048


@dataclass(frozen=True)
class Resemblance:
    """Similarity threshold and false negative tolerance for near-duplicate detection.

    Two texts are near duplicates if their ``shingle_words``-word shingle sets have a Jaccard similarity of
    at least ``percent`` percent. Each of the two probabilistic steps misses a pair exactly at the threshold
    with probability below ``miss_rate``, and misses more similar pairs far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100 or self.min_shared < 1:
            raise ValueError(f"{self} is out of range, or needs a larger sketch")

    @cached_property
    def min_shared(self) -> int:
        """Minimum overlap in a similar pair's bottom-k union sketch, with failure probability at most ``miss_rate``."""
        k = self.sketch_size
        threshold = self.percent / 100
        cdf = 0.0
        for n_shared in range(k):
            cdf += (
                math.comb(k, n_shared)
                * threshold**n_shared
                * (1 - threshold) ** (k - n_shared)
            )
            if cdf > self.miss_rate:
                return n_shared
        return k

    def bands(self, width: int) -> int:
        """Return the number of LSH bands of ``width`` MinHash values needed to stay within ``miss_rate``."""
        mismatch_prob = 1 - (self.percent / 100) ** width
        return (
            math.ceil(math.log(self.miss_rate, mismatch_prob)) if mismatch_prob else 1
        )


def iter_shingle_sets(
    texts: pa.Array, shingle_words: int, hasher: RollingHash
) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct shingle hashes. A word sequence shorter than a shingle forms one shingle."""
    for batch_slice in iter_batch_slices(texts):
        yield from _hash_shingles(
            *split_words(texts[batch_slice]), shingle_words, hasher
        )


def _hash_shingles(
    words: pa.Array, offsets: np.ndarray, shingle_words: int, hasher: RollingHash
) -> list[np.ndarray]:
    widths = np.minimum(np.diff(offsets), shingle_words)
    counts = np.where(widths > 0, np.diff(offsets) - widths + 1, 0)
    starts = concat_ranges(offsets[:-1], counts)
    hashes = hasher.spans(
        hash_strings(words), starts, starts + np.repeat(widths, counts)
    ).view(np.int64)
    return list(
        map(sorted_distinct, np.split(hashes, lengths_to_offsets(counts)[1:-1]))
    )


def sketch_texts(
    texts: pa.Array, rule: Resemblance, hasher: RollingHash
) -> dict[str, pa.Array]:
    """Compute the ``SKETCH_SCHEMA`` columns. Only texts with identical word sequences share a ``digest``."""
    words, offsets = split_words(texts)
    shingle_sets, (data, starts) = _hash_shingles(
        words, offsets, rule.shingle_words, hasher
    ), flatten_utf8(words)
    lengths = np.diff(starts).astype(np.uint32)
    digests = []
    for first, stop in zip(offsets, offsets[1:]):
        digest = hashlib.sha256(hashlib.sha256(lengths[first:stop]).digest())
        digest.update(data[starts[first] : starts[stop]])
        digests.append(digest.digest()[:16])
    return {
        "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
        "digest": pa.array(digests, pa.binary()),
        "sketch": to_list_array(
            [values[: rule.sketch_size] for values in shingle_sets], np.int64
        ),
        "parities": to_list_array(list(map(_parity_bitmap, shingle_sets)), np.int64),
    }


def _parity_bitmap(hashes: np.ndarray) -> np.ndarray:
    """Pack the parity of each bin's hash count into 64-bit words, using two to four times as many bins as hashes."""
    n_bins = max(64, 2 << len(hashes).bit_length())
    return np.packbits(
        np.bincount(hashes & (n_bins - 1), minlength=n_bins).astype(np.uint8) & 1
    ).view(np.int64)


def passes_parity_filter(
    table: pa.Table, left: np.ndarray, right: np.ndarray, rule: Resemblance
) -> np.ndarray:
    """Flag row pairs that may be similar based on ``n_shingles`` and ``parities``, with no false negatives.

    Each bin with differing parity contains a shingle from the symmetric difference. The resulting bound is within
    0.02 to 0.03 of the Jaccard similarity at the threshold. See Sandes, Teodoro and Melo, "Bitmap Filter" (2017).
    """
    sizes, (parities, offsets) = table["n_shingles"].to_numpy(), flatten_lists(
        table["parities"].combine_chunks()
    )
    widths = np.diff(offsets)
    min_distance = np.abs(sizes[left] - sizes[right])
    common_widths = np.minimum(widths[left], widths[right])
    for width in np.unique(common_widths):
        # XOR-fold wider bitmaps to the common width: halving the bin count XORs the two halves together.
        eligible = np.flatnonzero(widths >= width)
        words = parities[concat_ranges(offsets[eligible], widths[eligible])].view(
            np.uint64
        )
        folded = np.bitwise_xor.reduceat(
            words.reshape(-1, width), lengths_to_offsets(widths[eligible] // width)[:-1]
        )
        pairs = np.flatnonzero(common_widths == width)
        folded_index = np.cumsum(widths >= width) - 1
        for batch in np.array_split(pairs, 1 + len(pairs) * width // VALUES_PER_BATCH):
            diff_bits = np.bitwise_count(
                folded[folded_index[left[batch]]] ^ folded[folded_index[right[batch]]]
            )
            min_distance[batch] = np.maximum(
                min_distance[batch], diff_bits.sum(axis=1, dtype=np.int64)
            )
    return (100 + rule.percent) * min_distance <= (100 - rule.percent) * (
        sizes[left] + sizes[right]
    )


class SketchFilter:
    """Finds candidate near-duplicate groups among a task's documents using only their sketches."""

    def __init__(self, docs: pa.Table, rule: Resemblance) -> None:
        self.task, self.rule = docs, rule
        hashes, offsets = flatten_lists(docs["sketch"].combine_chunks())
        # Encoding hashes by dense rank keeps each sketch sorted and lets it be represented as a mask.
        _, hash_ranks, self.list_sizes = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        self.sketch_sizes = np.diff(offsets)
        self.sketches = np.full((len(docs), rule.sketch_size), len(self.list_sizes))
        self.sketches[np.arange(rule.sketch_size) < self.sketch_sizes[:, None]] = (
            hash_ranks
        )

    def groups(self, pair_mask: np.ndarray) -> list[np.ndarray]:
        """Return the row indices of each connected component formed by pairs in ``pair_mask`` that pass all filters."""
        k = self.rule.sketch_size
        min_shared = self.rule.min_shared
        overlaps = self._overlaps()
        left, right = np.nonzero(
            pair_mask & (overlaps >= (min_shared * self.sketch_sizes / k)[:, None])
        )
        is_candidate = passes_parity_filter(self.task, left, right, self.rule)
        rows, edges = np.unique(
            np.stack([left[is_candidate], right[is_candidate]]), return_inverse=True
        )
        adjacency = np.zeros((len(rows), len(rows)), bool)
        adjacency[edges[0], edges[1]] = adjacency[edges[1], edges[0]] = True

        def find_neighbors(node: int, others: np.ndarray) -> np.ndarray:
            others = others[adjacency[node, others]]
            return (
                others[self._estimate_allows(rows[node], rows[others])]
                if others.size
                else others
            )

        roots = label_components(np.arange(len(rows)), find_neighbors)
        return [rows[roots == root] for root in np.flatnonzero(np.bincount(roots) > 1)]

    def _overlaps(self) -> np.ndarray:
        """Count the posting lists shared by each document pair by multiplying the incidence matrix by its transpose."""
        is_shared = np.append(self.list_sizes > 1, False)
        rows, positions = np.nonzero(is_shared[self.sketches])
        list_ids = (np.cumsum(is_shared) - 1)[self.sketches[rows, positions]]
        overlaps = np.zeros((len(self.task), len(self.task)), np.float32)
        for start in range(0, is_shared.sum(), LISTS_PER_BATCH):
            incidence = np.zeros(
                (len(self.task), min(LISTS_PER_BATCH, is_shared.sum() - start)),
                np.float32,
            )
            in_batch = (list_ids >= start) & (list_ids < start + LISTS_PER_BATCH)
            incidence[rows[in_batch], list_ids[in_batch] - start] = 1
            overlaps += incidence @ incidence.T
        return overlaps

    def _estimate_allows(self, row: int, others: np.ndarray) -> np.ndarray:
        """Check whether each pair's bottom-k union sketch has enough hashes common to both sketches."""
        k = self.rule.sketch_size
        sketch = self.sketches[row, : self.sketch_sizes[row]]
        n_smaller = np.searchsorted(sketch, self.sketches[others])
        in_both = sketch.take(n_smaller, mode="clip") == self.sketches[others]
        union_size = np.minimum(
            k, len(sketch) + self.sketch_sizes[others] - in_both.sum(axis=1)
        )
        union_rank = np.arange(k) + n_smaller - in_both.cumsum(axis=1) + 1
        return (in_both & (union_rank < k)).sum(
            axis=1
        ) * k >= self.rule.min_shared * union_size


def group_by_exact_jaccard(
    texts: pa.Array, initial_labels: np.ndarray, rule: Resemblance
) -> np.ndarray:
    """Run ``label_components`` using exact Jaccard similarity on unhashed shingles. Every text must contain a word."""
    shingle_sets = _dictionary_encode_shingles(texts, rule.shingle_words)
    sizes = np.array(list(map(len, shingle_sets)))
    values = np.concatenate(shingle_sets)
    offsets = lengths_to_offsets(sizes)
    in_node_set = np.zeros(values.max() + 1, bool)

    def find_neighbors(node: int, others: np.ndarray) -> np.ndarray:
        in_node_set[shingle_sets[node]], counts = True, []
        for batch in np.array_split(
            others, min(len(others), 1 + sizes[others].sum() // VALUES_PER_BATCH)
        ):
            in_both = in_node_set[values[concat_ranges(offsets[batch], sizes[batch])]]
            counts.append(
                np.add.reduceat(
                    in_both, lengths_to_offsets(sizes[batch])[:-1], dtype=np.int64
                )
            )
        in_node_set[shingle_sets[node]], n_shared = False, np.concatenate(counts)
        return others[
            100 * n_shared >= rule.percent * (sizes[node] + sizes[others] - n_shared)
        ]

    return label_components(initial_labels, find_neighbors)


def _dictionary_encode_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Build collision-free shingle sets by dictionary-encoding the words, then each window of word ids."""
    words, offsets = split_words(texts)
    word_ids = np.insert(
        words.dictionary_encode().indices.to_numpy(),
        np.repeat(offsets[1:], width - 1),
        -1,
    )
    counts = np.maximum(np.diff(offsets) - width + 1, 1)
    starts = concat_ranges(offsets[:-1] + (width - 1) * np.arange(len(texts)), counts)
    shingles = np.ascontiguousarray(
        np.lib.stride_tricks.sliding_window_view(word_ids, width)[starts]
    )
    packed = pa.Array.from_buffers(
        pa.binary(width * word_ids.itemsize),
        len(starts),
        [None, pa.py_buffer(shingles)],
    )
    return list(
        map(
            sorted_distinct,
            np.split(
                packed.dictionary_encode().indices.to_numpy(),
                lengths_to_offsets(counts)[1:-1],
            ),
        )
    )


def label_components(
    initial_labels: np.ndarray, find_neighbors: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Label each row with the smallest row index in its connected component.

    Rows with equal ``initial_labels`` are already connected. Components are expanded one member at a time,
    comparing it only with unlabeled rows, so 1,000 near duplicates take about 1,000 comparisons instead of 500,000.
    """
    roots = np.full(len(initial_labels), -1)

    def add_to_component(members: np.ndarray | list[int], root: int) -> list[int]:
        new_members = np.flatnonzero(np.isin(initial_labels, initial_labels[members]))
        roots[new_members] = root
        return new_members[::-1].tolist()

    for seed in range(len(roots)):
        stack = add_to_component([seed], seed) if roots[seed] < 0 else []
        while stack and (unlabeled := np.flatnonzero(roots < 0)).size:
            if (neighbors := find_neighbors(stack.pop(), unlabeled)).size:
                stack += add_to_component(neighbors, seed)
    return roots
