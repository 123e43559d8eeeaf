"""Trigram similarity self-join that finds near-duplicate texts without an all-pairs comparison.

MinHash LSH bands hash similar texts to the same buckets. Spark partitions the buckets into cells of
bounded size, and shuffles only the texts, once per band and packed into binary chunks.

Within a cell, small buckets are compared directly. An oversized bucket, typically of texts that share a
common phrase, is split by its rare trigrams, without losing any pairs, until its sub-buckets are small or
contain only near-identical texts. Every candidate pair is then verified with the exact Jaccard similarity.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelmerge.functions.text import jaccard_similarity, trigrams
from reelmerge.operators.blocks import (
    code_points,
    mix_hash64,
    iter_range_pairs,
    expand_ranges,
)
from reelmerge.workspace import materialize

# Up to this many texts, comparing bitsets is cheaper than splitting the bucket.
SMALL_BUCKET_SIZE = 2_048
# Longer texts saturate their bitsets, which then prune few pairs, so they weigh more in the bucket size.
SHORT_TEXT, LONG_TEXT_WEIGHT = 100, 64
BITSET_WORDS = 4
# A trigram is rare in a bucket if it occurs in at most this fraction of the bucket's texts.
RARE_TRIGRAM_FRACTION = 1 / 8
# Approximate number of code points a task holds at a time. Cells over twice this size are split into shards.
POINTS_PER_CELL = 4_000_000
# Approximate number of code points sampled per cell to estimate its size.
SAMPLED_CODE_POINTS = 20_000
PAIRS_PER_BATCH = 10_000
PACKED_TEXTS_SCHEMA = "band int, cell int, texts binary, lengths binary, points bigint"


def similar_pairs(
    texts: DataFrame,
    threshold: float,
    bands: int = 24,
    hashes_per_band: int = 8,
    small_bucket: int = SMALL_BUCKET_SIZE,
) -> DataFrame:
    """Return distinct ``text`` pairs, ``text_a`` < ``text_b``, whose trigram ``similarity`` is at least ``threshold``.

    A pair of similarity s is found with probability 1 - (1 - s ** hashes_per_band) ** bands. With
    the defaults that is 98.8% at 0.8, and 99.9% at 0.85.
    """
    seeds = (
        np.random.default_rng(0).integers(
            1 << 63, size=(bands, hashes_per_band, 2), dtype=np.uint64
        )
        * 2
        + 1
    )

    def find_candidates(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        cell_texts = _unpack_texts(pa.Table.from_batches(batches))
        grams = _Trigrams(cell_texts, seeds)
        for left, right in _iter_candidate_pairs(
            grams, grams.buckets(seeds[key[0].as_py()]), threshold, small_bucket
        ):
            yield from pa.table(
                {"a": cell_texts.take(left), "b": cell_texts.take(right)}
            ).to_batches(PAIRS_PER_BATCH)

    cells_df = _assign_cells(texts.filter(F.length("text") >= 3).select("text"), seeds)
    return (
        cells_df.groupBy("band", "cell", "meeting")
        .applyInArrow(find_candidates, "a string, b string")
        .select(F.least("a", "b").alias("text_a"), F.greatest("a", "b").alias("text_b"))
        .filter(F.col("text_a") != F.col("text_b"))
        .distinct()
        .select(
            "*",
            trigrams(F.col("text_a")).alias("grams_a"),
            trigrams(F.col("text_b")).alias("grams_b"),
        )
        # Wrapping the similarity in explode stops Spark from recomputing it for the filter.
        .select(
            "text_a",
            "text_b",
            F.explode(
                F.array(jaccard_similarity(F.col("grams_a"), F.col("grams_b")))
            ).alias("similarity"),
        )
        .filter(F.col("similarity") >= threshold)
    )


def _assign_cells(texts: DataFrame, seeds: np.ndarray) -> DataFrame:
    """Pack the texts into chunks, keyed by ``band`` and the ``cell`` their bucket hashes to.

    A cell that is too large for one task is split into shards (``lots``). Each chunk is replicated to
    every shard pair (``meeting``) that includes its shard.
    """
    metrics = Observation()
    texts = materialize(
        texts.observe(metrics, F.sum(F.length("text")).alias("points")), "texts"
    )
    spark = texts.sparkSession
    n_cells = max(1, math.ceil((metrics.get["points"] or 0) / POINTS_PER_CELL))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_texts(
            pa.chunked_array([batch["text"] for batch in batches], pa.string()),
            seeds,
            n_cells,
        )

    fraction = min(1.0, SAMPLED_CODE_POINTS / POINTS_PER_CELL)
    sizes_df = (
        texts.sample(fraction, seed=0)
        .mapInArrow(pack, PACKED_TEXTS_SCHEMA)
        .groupBy("band", "cell")
        .sum("points")
    )
    shards_df = sizes_df.select(
        "band",
        "cell",
        F.ceil(F.col("sum(points)") / fraction / POINTS_PER_CELL).alias("lots"),
    )
    n_shards = F.coalesce("lots", F.lit(1))
    shard = F.pmod(F.xxhash64("texts"), n_shards)
    peer_shards = F.when(
        n_shards > 1, F.array_remove(F.sequence(F.lit(0), n_shards - 1), shard)
    ).otherwise(F.array(shard))
    shard_pairs = F.transform(
        peer_shards,
        lambda peer: F.least(shard, peer) * n_shards + F.greatest(shard, peer),
    )
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Sorted texts compress well. Each task packs about one cell's worth, and only a few cells are sorted at once.
    return (
        texts.repartition(max(n_cells, spark.sparkContext.defaultParallelism), "text")
        .sortWithinPartitions("text")
        .mapInArrow(pack, PACKED_TEXTS_SCHEMA)
        .join(
            F.broadcast(shards_df.filter(F.col("lots") > 2)), ["band", "cell"], "left"
        )
        .select(
            "band", "cell", F.explode(shard_pairs).alias("meeting"), "texts", "lengths"
        )
        .repartition(
            max(partitions, n_cells * len(seeds) // 8), "band", "cell", "meeting"
        )
    )


def _pack_texts(
    texts: pa.ChunkedArray, seeds: np.ndarray, n_cells: int
) -> Iterator[pa.RecordBatch]:
    """Serialise the texts into one chunk per band and non-empty cell: the concatenated texts and their lengths."""
    if not len(texts):
        return
    grams = _Trigrams(texts, seeds)
    values = np.array(texts.to_pylist(), dtype=object)
    for band, band_seeds in enumerate(seeds):
        cells = (mix_hash64(grams.buckets(band_seeds)) % n_cells).astype(np.int32)
        order = np.argsort(cells, kind="stable")
        unique_cells, starts = np.unique(cells[order], return_index=True)
        lengths = np.split((grams.counts[order] + 2).astype("<i4"), starts[1:])
        yield pa.record_batch(
            {
                "band": np.full(len(unique_cells), band, dtype=np.int32),
                "cell": unique_cells,
                "texts": [
                    "".join(chunk).encode()
                    for chunk in np.split(values[order], starts[1:])
                ],
                # Split the lengths into byte planes, so the high bytes mostly form one run of zeros.
                "lengths": [
                    chunk.view(np.uint8).reshape(-1, 4).T.tobytes() for chunk in lengths
                ],
                "points": [int(chunk.sum()) for chunk in lengths],
            }
        )


def _unpack_texts(chunks: pa.Table) -> pa.Array:
    text = b"".join(chunks["texts"].to_pylist()).decode()
    byte_planes = [
        np.frombuffer(chunk, np.uint8).reshape(4, -1).T
        for chunk in chunks["lengths"].to_pylist()
    ]
    ends = np.cumsum(
        np.ascontiguousarray(np.concatenate(byte_planes)).view("<i4")
    ).tolist()
    return pa.array(
        [text[start:end] for start, end in zip([0, *ends], ends)], pa.string()
    )


class _Trigrams:
    """Hashed trigrams of a batch of texts in a flat ``values`` array, with per-text ``starts`` and ``counts``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, seeds: np.ndarray):
        points, lengths = code_points(texts)
        points = points.astype(np.uint64)
        self.counts = lengths - 2
        self.starts = np.cumsum(self.counts) - self.counts
        # Skip trigrams that would span two texts.
        offsets = expand_ranges(np.cumsum(lengths) - lengths, self.counts)
        self.values = (points[:-2] << 42 | points[1:-1] << 21 | points[2:])[
            offsets
        ] * seeds[0, 0, 1]
        self.values ^= self.values >> 31

    def buckets(self, band_seeds: np.ndarray) -> np.ndarray:
        return sum(
            np.minimum.reduceat(self.values * seed, self.starts) * weight
            for seed, weight in band_seeds
        )

    def bits(self, chosen: np.ndarray) -> np.ndarray:
        """Return a bitset of ``BITSET_WORDS`` words for each text in ``chosen``, where each trigram sets one bit."""
        counts = self.counts[chosen]
        hashes = mix_hash64(self.values[expand_ranges(self.starts[chosen], counts)])
        word = (hashes >> 6) % BITSET_WORDS
        bit = np.uint64(1) << (hashes & 63)
        starts = np.cumsum(counts) - counts
        return np.array(
            [
                np.bitwise_or.reduceat(bit * (word == i), starts)
                for i in range(BITSET_WORDS)
            ]
        )


def _iter_candidate_pairs(
    grams: _Trigrams, buckets: np.ndarray, threshold: float, small_bucket: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of texts that share a bucket and pass the bitset filter."""
    text, (can_be_shorter, can_split) = np.arange(len(buckets)), np.ones(
        (2, len(buckets)), dtype=bool
    )
    while len(text):
        _, bucket, sizes = np.unique(buckets, return_inverse=True, return_counts=True)
        weight = can_be_shorter * np.where(
            grams.counts[text] + 2 > SHORT_TEXT, LONG_TEXT_WEIGHT, 1
        )
        bucket_weight = np.bincount(bucket, weight)[bucket]
        has_pairs = (sizes[bucket] > 1) & (bucket_weight > 0)
        needs_split = has_pairs & can_split & (bucket_weight > small_bucket)
        is_leaf = has_pairs & ~needs_split
        if is_leaf.any():
            yield from _filter_pairs_by_bitset(
                grams,
                text[is_leaf],
                bucket[is_leaf],
                can_be_shorter[is_leaf],
                threshold,
            )
        if not needs_split.any():
            return
        members = text[needs_split], bucket[needs_split], can_be_shorter[needs_split]
        text, buckets, can_be_shorter, can_split = _split_by_rare_trigrams(
            grams, *members, threshold
        )


def _split_by_rare_trigrams(
    grams: _Trigrams,
    text: np.ndarray,
    bucket: np.ndarray,
    can_be_shorter: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, ...]:
    """Split buckets by prefix filtering, and flag the sub-buckets that can be split again.

    No pair that meets the threshold is lost. With a bucket's trigrams sorted by ascending frequency, two
    similar texts share a trigram in their prefixes, and the text with fewer trigrams needs an even shorter
    prefix (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Each rare prefix
    trigram is the key of a new bucket. Common ones are not selective, so they share one leaf bucket.
    """
    member = np.repeat(np.arange(len(text)), grams.counts[text])
    values, gram = np.unique(
        grams.values[expand_ranges(grams.starts[text], grams.counts[text])],
        return_inverse=True,
    )
    member, gram = np.divmod(_distinct(member * len(values) + gram), len(values))
    _, gram, doc_freq = np.unique(
        bucket[member] * len(values) + gram, return_inverse=True, return_counts=True
    )
    # Renumber trigrams by ascending frequency, so a single sort orders the trigrams of every member.
    by_freq = np.argsort(doc_freq, kind="stable")
    gram = np.sort(member * len(doc_freq) + np.argsort(by_freq)[gram]) % len(doc_freq)
    doc_freq = doc_freq[by_freq]
    counts = np.bincount(member)
    freq_rank = np.arange(len(member)) - (np.cumsum(counts) - counts)[member]

    def is_in_prefix(min_overlap: float) -> np.ndarray:
        """Flag the trigrams in each text's prefix, given the fraction of its trigrams that a match must share."""
        return freq_rank <= (counts - np.ceil(counts * min_overlap - 1e-9))[member]

    is_candidate = is_in_prefix(threshold) & (doc_freq[gram] > 1)
    can_be_shorter = (
        can_be_shorter[member] & is_in_prefix(2 * threshold / (1 + threshold))
    )[is_candidate]
    member, gram = member[is_candidate], gram[is_candidate]
    is_rare = (
        doc_freq[gram] <= np.bincount(bucket)[bucket[member]] * RARE_TRIGRAM_FRACTION
    )
    buckets = np.where(is_rare, gram, -1 - bucket[member])
    # Deduplicate, so each member is added to the leaf bucket once, for the rarest of its common trigrams.
    is_first = np.ones(len(member), dtype=bool)
    is_first[1:] = (member[1:] != member[:-1]) | (buckets[1:] != buckets[:-1])
    return (
        text[member[is_first]],
        buckets[is_first],
        can_be_shorter[is_first],
        is_rare[is_first],
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]


def _filter_pairs_by_bitset(
    grams: _Trigrams,
    text: np.ndarray,
    bucket: np.ndarray,
    can_be_shorter: np.ndarray,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each ``can_be_shorter`` text with the later texts in its bucket, pruning by bitset Hamming distance."""
    order = np.lexsort((~can_be_shorter, bucket))
    text, bucket, next_index = text[order], bucket[order], np.arange(len(text)) + 1
    n_candidates = (
        np.searchsorted(bucket, bucket, side="right") - next_index
    ) * can_be_shorter[order]
    text_ids, inverse = np.unique(text, return_inverse=True)
    bitsets = grams.bits(text_ids)[:, inverse]
    max_diff = grams.counts[text] * ((1 - threshold) / (1 + threshold)) + 1e-9
    for left, right in iter_range_pairs(next_index, n_candidates):
        # Each differing bit implies a trigram that occurs in only one of the two texts.
        diff_budget = max_diff[left] + max_diff[right]
        for word in bitsets:
            diff_budget -= np.bitwise_count(word[left] ^ word[right])
            within_budget = np.flatnonzero(diff_budget >= 0)
            left = left[within_budget]
            right = right[within_budget]
            diff_budget = diff_budget[within_budget]
        if len(left):
            yield text[left], text[right]
