"""Exact corpus token counts and the word class hierarchy for a class-based language model.

A text's tokens are its words plus an end-of-text token, represented by the empty word. The full token
counts stay in a DataFrame. The *head* is a bounded set of the most frequent tokens. Head tokens are
clustered by the text that uses them most, which separates languages and topics, and each cluster is
subdivided by frequency. All other tokens, including the unknown token, form the *rare* class.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmerge.llm.arrays import iter_batch_slices
from reelmerge.llm.words import hash_strings, split_words
from reelmerge.workspace import materialize

# Maximum number of children (subclasses or words) per class.
BRANCHING_FACTOR = 16
# Number of dimensions in a text's random projection, and quantization bits per dimension.
AXES, AXIS_BITS = 8, 4
KMEANS_ITERATIONS = 10
# Bounds the size of the head in bytes. Longer words are counted and scored as rare.
MAX_HEAD_WORD_LENGTH = 64
# Larger batches contain more repeated words, so deduplication saves more work.
TOKENIZE_BATCH_BYTES = 3 << 20


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a dictionary of the distinct tokens in ``texts``, each token's index into it, and per-text offsets."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    dictionary = pa.concat_arrays([encoded.dictionary, pa.array([b""], words.type)])
    token_indices = np.insert(
        encoded.indices.to_numpy(), offsets[1:], len(dictionary) - 1
    ).astype(np.intp)
    return dictionary, token_indices, offsets + np.arange(len(offsets))


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return each ``word`` with its corpus ``count`` and ``home``.

    ``home`` packs the word's highest count in any one text (high bits) with that text's random projection (low bits).
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"], TOKENIZE_BATCH_BYTES):
                dictionary, token_indices, offsets = tokenize(batch["text"][row_slice])
                projections = _random_projections(
                    hash_strings(dictionary).astype(np.uint8)[token_indices], offsets
                )
                text_indices = np.repeat(np.arange(len(projections)), np.diff(offsets))
                pairs, term_counts = np.unique(
                    token_indices << 32 | text_indices, return_counts=True
                )
                group_starts = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
                top_texts = np.maximum.reduceat(
                    term_counts << AXES * AXIS_BITS | projections[pairs & 0xFFFFFFFF],
                    group_starts,
                )
                columns = [
                    dictionary.cast(pa.binary()),
                    np.add.reduceat(term_counts, group_starts),
                    top_texts,
                ]
                yield pa.record_batch(columns, ["word", "count", "home"])

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "word binary, count bigint, home bigint"
    )
    counts = partial_counts.groupBy("word").agg(
        F.sum("count").alias("count"), F.max("home").alias("home")
    )
    return materialize(counts, "token-counts")


def _random_projections(sign_bits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each text's random token vectors (one sign bit per axis), then L2-normalise and pack into one integer."""
    bit_counts = np.column_stack(
        [
            np.add.reduceat(sign_bits >> axis & 1, offsets[:-1], dtype=np.int64)
            for axis in range(AXES)
        ]
    )
    quantized = np.rint(
        (_normalize_rows(2 * bit_counts - np.diff(offsets)[:, None]) + 1)
        * ((1 << AXIS_BITS) - 1)
        / 2
    )
    return (quantized.astype(np.int64) << AXIS_BITS * np.arange(AXES)).sum(axis=1)


@dataclass(frozen=True)
class WordClasses:
    """Class hierarchy over the head ``words``. A token's id is its index in ``words``; rare tokens share the next id.

    Indexed by token id: ``masses`` holds the add-one smoothed count, ``clusters`` the top-level class,
    and ``word_slots`` the slot in the innermost class. A slot is ``class_id * BRANCHING_FACTOR + branch``.
    Indexed by class id: ``class_slots`` holds the class's slot in its parent, or -1 for the root,
    and ``priors`` holds each branch's fraction of the class's mass.
    """

    words: pa.Array
    masses: np.ndarray
    clusters: np.ndarray
    word_slots: np.ndarray
    class_slots: np.ndarray
    priors: np.ndarray

    @property
    def rare(self) -> int:
        return len(self.words)

    def ids(self, tokens: pa.Array) -> np.ndarray:
        return pc.index_in(tokens, self.words).fill_null(self.rare).to_numpy()

    def paths(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's root slot, then the index into ``ids`` and the slot for every other step on its path."""
        indices = np.arange(len(ids))
        slots = self.word_slots[ids]
        root_slots, levels = slots.copy(), []
        while len(indices):
            parent_slots = self.class_slots[slots // BRANCHING_FACTOR]
            non_root = np.flatnonzero(parent_slots >= 0)
            levels.append((indices[non_root], slots[non_root]))
            indices = indices[non_root]
            slots = parent_slots[non_root]
            root_slots[indices] = slots
        return root_slots, *map(np.concatenate, zip(*levels))


def fit_word_classes(counts: DataFrame, head_size: int) -> WordClasses:
    """Fit classes for up to ``head_size`` of the most frequent tokens from ``count_tokens``, excluding singletons."""
    head, total_mass = _select_head_words(counts, head_size)
    masses = head["count"].to_numpy() + 1
    max_level = (1 << AXIS_BITS) - 1
    quantized = (
        head["home"].to_numpy()[:, None] >> AXIS_BITS * np.arange(AXES) & max_level
    )
    clusters = np.append(
        _weighted_spherical_k_means(
            _normalize_rows(2 * quantized - max_level), masses, BRANCHING_FACTOR - 1
        ),
        BRANCHING_FACTOR - 1,
    )
    words = head["word"].combine_chunks().cast(pa.large_binary())
    masses = np.append(masses, total_mass - masses.sum())
    return WordClasses(words, masses, clusters, *_build_huffman_tree(masses, clusters))


def _select_head_words(counts: DataFrame, head_size: int) -> tuple[pa.Table, int]:
    """Return the head words, selected from a count histogram, and the total mass including the unknown token."""
    is_eligible = (F.col("count") > 1) & (
        F.octet_length("word") <= MAX_HEAD_WORD_LENGTH
    )
    bucket = F.when(is_eligible, F.floor(16 * F.log2("count"))).otherwise(0)
    histogram = counts.groupBy(bucket).agg(F.count("*"), F.sum("count")).collect()
    buckets, num_words, num_tokens = (
        np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 3).T
    )
    head_buckets = buckets[(np.cumsum(num_words) <= head_size) & (buckets > 0)]
    return counts.filter(bucket.isin(head_buckets.tolist())).toArrow().sort_by(
        "word"
    ), int(num_words.sum() + num_tokens.sum() + 1)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _weighted_spherical_k_means(
    points: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Return cluster labels from weighted spherical k-means with weighted farthest-first initialisation."""
    if not len(points):
        return np.zeros(0, np.intp)
    centroids = points[[weights.argmax()]]
    for _ in range(k - 1):
        weighted_distances = weights * (1 - (points @ centroids.T).max(axis=1)) ** 2
        centroids = np.vstack([centroids, points[weighted_distances.argmax()]])
    for _ in range(KMEANS_ITERATIONS):
        labels = (points @ centroids.T).argmax(axis=1)
        centroids = _normalize_rows(
            np.column_stack(
                [np.bincount(labels, weights * coords, k) for coords in points.T]
            )
        )
    return labels


def _build_huffman_tree(
    masses: np.ndarray, clusters: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build one Huffman tree per cluster under a shared root, so that frequent words have the shortest paths."""
    slots, priors = [-1] * len(masses), []

    def add_class(children: list[tuple[int, int]]) -> tuple[int, int]:
        total_mass = sum(mass for mass, _ in children)
        for branch, (_, child) in enumerate(children):
            slots[child] = len(priors) * BRANCHING_FACTOR + branch
        priors.append(
            [mass / total_mass for mass, _ in children]
            + [0] * (BRANCHING_FACTOR - len(children))
        )
        slots.append(-1)
        return total_mass, len(slots) - 1

    cluster_roots = []
    for cluster in np.unique(clusters):
        ids = np.flatnonzero(clusters == cluster)
        heap = sorted(zip(masses[ids].tolist(), ids.tolist()))
        while len(heap) > 1:
            # Only the first class, which holds the rarest words, can have unused branches.
            num_children = (len(heap) - 2) % (BRANCHING_FACTOR - 1) + 2
            heapq.heappush(
                heap, add_class([heapq.heappop(heap) for _ in range(num_children)])
            )
        cluster_roots += heap
    add_class(cluster_roots)
    return (
        np.array(slots[: len(masses)]),
        np.array(slots[len(masses) :]),
        np.array(priors, np.float32),
    )
